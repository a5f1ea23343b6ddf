"""Tests for the generic operators against plain Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotledger.operators import joins, screens
from lotledger.operators.components import component_roots
from lotledger.operators.medians import (
    COARSE,
    FINE,
    median,
    quantile,
    summarize,
    total,
    trailing_medians,
)
from lotledger.operators.picks import first_per_group
from lotledger.operators.upsert import KeyedTable
from lotledger.schemas import DOUBLE, INT, STRING, schema
from tests.compare import assert_rows_equal
from tests.samples import table

SAMPLE_SCHEMA = schema(key=STRING, period=INT, value=DOUBLE)
KEY_VALUE_SCHEMA = schema(key=STRING, value=INT)


def pairs(spark, rows):
    return table(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA.names, row)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


def generate_samples() -> list[dict]:
    """Generate groups of varying size whose values tie, fall into a single bucket, or span the range of a double."""
    rng = random.Random(11)
    samplers = [
        lambda: float(rng.randrange(-2, 3)),
        lambda: 1e6 + rng.random(),
        lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
        lambda: rng.choice([None, 5.0, math.inf]),
        lambda: None,
    ]
    return [
        {
            "key": f"{i}-{size}" if i or size != 40 else None,
            "period": rng.randrange(-3, 9),
            "value": sampler(),
        }
        for i, sampler in enumerate(samplers)
        for size in (1, 2, 3, 4, 40, 501)
        for _ in range(size)
    ]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("bands", [COARSE, FINE])
def test_summaries_are_exact(spark, bands):
    groups = defaultdict(list)
    for row in generate_samples():
        groups[row["key"]].append(row["value"])
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        median_min_max = (
            (statistics.median(non_null), min(non_null), max(non_null))
            if non_null
            else (None, None, None)
        )
        expected.append(
            (
                key,
                len(non_null),
                *median_min_max,
                len(values),
                -sum(value < 0 for value in non_null),
            )
        )
    actual_df = summarize(
        table(spark, generate_samples(), SAMPLE_SCHEMA),
        ["key"],
        count="known",
        middle=median("value", bands),
        least=quantile("value", 0.0),
        greatest=quantile("value", 1.0),
        size=total(F.lit(1)),
        debts=total(F.when(F.col("value") < 0, -1)),
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("length", [1, 5])
def test_trailing_medians_are_exact(spark, length):
    windows = defaultdict(list)
    for row in (row for row in generate_samples() if row["value"] is not None):
        for window_end in range(row["period"], row["period"] + length):
            windows[row["key"], window_end].append(row["value"])
    actual_df = trailing_medians(
        table(spark, generate_samples(), SAMPLE_SCHEMA),
        ["key"],
        "period",
        "value",
        length,
    )
    assert_rows_equal(
        actual_df,
        [
            (*window, len(values), statistics.median(values))
            for window, values in windows.items()
        ],
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(300, leaf) for leaf in range(200, 260)],
        (400, 400),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    edges_df = table(
        spark,
        [{"left": left, "right": right} for left, right in edges],
        schema(left=INT, right=INT),
    )
    assert_rows_equal(
        component_roots(edges_df),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_key_filters_are_null_safe_and_do_not_duplicate_rows(spark):
    df = pairs(spark, [("a", 1), ("a", 2), (None, 3), ("", 4), ("b", 5)])
    keys_df = pairs(spark, [("a", 0), ("a", 0), (None, 0), ("z", 0)]).select("key")
    assert_rows_equal(joins.anti_join_keys(df, keys_df), [("", 4), ("b", 5)])
    assert_rows_equal(
        joins.prefilter_by_key_hash(df, keys_df, joins.can_broadcast_hashes(keys_df)),
        [("a", 1), ("a", 2), (None, 3)],
    )
    assert joins.anti_join_keys(df, keys_df.filter("false")).count() == 5


@pytest.mark.usefixtures("either_join")
def test_join_does_not_match_on_hash_collision(spark):
    df = table(
        spark,
        [{"a": "x", "b": None}, {"a": None, "b": "x"}],
        schema(a=STRING, b=STRING),
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    joined_df = joins.join_null_safe(
        df, df.filter("a = 'x'").withColumn("mark", F.lit(1)), ["a", "b"]
    )
    assert_rows_equal(joined_df, [("x", None, 1), (None, "x", None)])


def test_join_raises_on_key_type_mismatch(spark):
    with pytest.raises(TypeError, match="id"):
        joins.join_null_safe(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_key_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    def is_broadcast(key: str) -> bool:
        unmatched_df = joins.anti_join_keys(
            pairs(spark, [("a", 1)]), pairs(spark, [(key, 0)]).select("key")
        )
        return "broadcast" in unmatched_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert is_broadcast("short") and not is_broadcast("long" * 50)


@pytest.mark.parametrize(("most_words", "most_strangers"), [(2**21, 400), (1, 20_000)])
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, most_words, most_strangers
):
    monkeypatch.setattr(screens, "MOST_WORDS", most_words)
    bloom_filter = screens.BloomFilter.of(
        spark.range(2_000).select(F.xxhash64("id").alias("_hash")), 2_000
    )
    splits = bloom_filter.split(spark.range(22_000), F.xxhash64("id"))
    candidate_ids, rejected_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert (
        sorted(candidate_ids + rejected_ids) == list(range(22_000))
        and bloom_filter.masks.count() <= most_words
    )
    assert (
        set(range(2_000)) <= set(candidate_ids)
        and len(candidate_ids) <= 2_000 + most_strangers
    )


def test_first_rows_per_group(spark):
    df = pairs(spark, [("a", 1), ("a", 3), ("a", 2), (None, 5), (None, None), ("b", 0)])
    assert_rows_equal(
        first_per_group(df, ["key"], [F.desc("value")]), [("a", 3), (None, 5), ("b", 0)]
    )
    assert first_per_group(df, ["key"], ["value"], count=2).count() == 5


@pytest.mark.usefixtures("either_join")
def test_upserts_write_only_deltas_until_they_exceed_snapshot_size(spark, warehouse):
    keyed_table = KeyedTable(warehouse, "pairs", KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    rng = random.Random(4)

    def upsert_and_verify(revision: int, changes: dict) -> None:
        keyed_table.upsert(pairs(spark, changes.items()).coalesce(1), revision)
        expected.update(changes)
        assert_rows_equal(keyed_table.rows(), expected.items())

    def make_random_pairs(count: int) -> dict:
        return {str(rng.random()): i for i in range(count)}

    assert keyed_table.last_revision() == 0 and keyed_table.rows().count() == 0
    upsert_and_verify(1, {**make_random_pairs(500), "a": 1, None: 1})
    upsert_and_verify(3, {"a": 2, "b": 2})
    upsert_and_verify(4, {"a": 3, None: 3})
    upsert_and_verify(4, {"a": 3, None: 3})
    upsert_and_verify(5, {})
    assert keyed_table.last_revision() == 4
    assert warehouse.read("pairs_changes").count() == 4
    assert warehouse.numbers("pairs_snapshots", "revision") == [1]

    large_batch = {**make_random_pairs(900), "b": 6}
    upsert_and_verify(6, large_batch)
    upsert_and_verify(6, large_batch)
    upsert_and_verify(7, {"a": 7})
    keyed_table.compact()
    assert warehouse.numbers("pairs_snapshots", "revision") == [1, 6, 7]
    assert_rows_equal(keyed_table.rows(), expected.items())
