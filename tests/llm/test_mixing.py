import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import mixing
from lotledger.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from lotledger.llm.mixing import plan_mix
from lotledger.llm.queries import cycling_weights, source_mix
from tests.llm.corpus import documents, read_input_rows, generate_text

TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_apportion(weights, total, caps):
    allocation = [0] * len(weights)
    for _ in range(total):
        eligible = [
            i for i in range(len(weights)) if weights[i] and allocation[i] < caps[i]
        ]
        if eligible:
            allocation[
                max(eligible, key=lambda i: Fraction(weights[i], 2 * allocation[i] + 1))
            ] += 1
    return allocation


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 90)), min_size=1, max_size=7),
    st.integers(0, 200),
)
@settings(deadline=None, database=None, max_examples=300)
def test_apportionment_matches_sequential_allocation(weights_and_caps, total):
    weights, caps = zip(*weights_and_caps)
    assert allocate_sainte_lague(
        np.array(weights, float), total, np.array(caps)
    ).tolist() == brute_force_apportion(weights, total, caps)


def test_apportionment_scales_to_billions_of_units():
    allocation = allocate_sainte_lague(
        np.array([1.0, 2.0, 3.0]), 6 * 10**9, np.array([10**10, 10**10, 3 * 10**8])
    )
    assert allocation.tolist() == [19 * 10**8, 38 * 10**8, 3 * 10**8]


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(100, [1, 2, 3, 0], [90, 45, 10, 50]).tolist() == [
        45,
        45,
        10,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [3, 0]).tolist() == [3, 0]


def test_mix_of_sample_documents_meets_source_targets(spark, given_dir):
    rows = source_mix(spark, given_dir).collect()
    docs = read_input_rows(given_dir, "documents", "doc_id", "text", "source")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(TOKEN_PATTERN.findall(text)) for doc_id, text, _ in docs
    }
    sources = sorted({source for *_, source in docs})
    total_tokens = sum(row.size for row in rows)
    weights = cycling_weights(sources)
    for source, weight in zip(sources, weights):
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(
            total_tokens * weight / sum(weights)
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.02
        )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 90)), "hot" if doc_id % 3 else "b")
        for doc_id in range(150)
    ]
    rows += [
        (200, None, "b"),
        (201, "", "b"),
        (202, " \t\n", "wordless"),
        (203, " one\x0btwo\xa0too\r\n3 ", None),
    ]
    return rows + [
        (204, "  " + generate_text(rng, 30_000), "b"),
        (205, "unweighted", "other"),
        (None, "no id", "b"),
        rows[0],
    ]


def test_mix_handles_edge_cases_and_chunks_match_document_tokens(spark, odd_rows):
    docs_df = documents(spark, odd_rows)
    weights = {"hot": 1, "b": 2, None: 1, "wordless": 1}
    mix = plan_mix(docs_df, weights, block_tokens=16, shard_blocks=100)
    usage = {row.doc_id: row for row in mix.usage().collect()}
    assert len(usage) == 156
    assert [usage[doc_id].taken for doc_id in (200, 201, 202, 203, 205)] == [
        0,
        0,
        0,
        9,
        0,
    ]
    assert (usage[202].target, usage[203].target) == (0, 9)

    tokens = {doc_id: TOKEN_PATTERN.findall(text or "") for doc_id, text, _ in odd_rows}
    sample_counts = defaultdict(Counter)
    for chunk in mix.texts(docs_df).collect():
        assert (
            TOKEN_PATTERN.findall(chunk.text)
            == tokens[chunk.doc_id][chunk.first_token :][: chunk.tokens]
        )
        assert (chunk.n_chars, chunk["a.b"], chunk["size"]) == (
            len(chunk.text),
            "a.b",
            "size",
        )
        sample_counts[chunk.doc_id].update(
            range(chunk.first_token, chunk.first_token + chunk.tokens)
        )
    assert {doc_id: sample_counts[doc_id].total() for doc_id in usage} == {
        doc_id: row.taken for doc_id, row in usage.items()
    }
    hot_counts = [
        sample_counts[doc_id][position]
        for doc_id, row in usage.items()
        if row.source == "hot"
        for position in range(row.size)
    ]
    assert max(hot_counts) - min(hot_counts) <= 1 and max(hot_counts) <= 3

    quotas = defaultdict(Counter)
    for shard, source, num_blocks in mix.quotas.collect():
        quotas[shard][source] = num_blocks
    hot_fraction = usage[1].target / (usage[1].target + usage[0].target)
    assert all(
        quotas[n].total() == 100 and abs(quotas[n]["hot"] - 100 * hot_fraction) < 2
        for n in range(max(quotas))
    )


def test_mix_depends_on_seed_but_not_row_order(spark, odd_rows):
    def get_sampled_token_counts(rows, seed):
        return dict(
            plan_mix(documents(spark, rows), cycling_weights, seed=seed)
            .usage()["doc_id", "taken"]
            .collect()
        )

    assert (
        get_sampled_token_counts(odd_rows[::-1], 0)
        == get_sampled_token_counts(odd_rows, 0)
        != get_sampled_token_counts(odd_rows, 1)
    )


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, []), cycling_weights)
    assert mix.usage().collect() == mix.texts(documents(spark, [])).collect() == []


def test_rejects_negative_weights_and_too_many_sources(spark, monkeypatch):
    docs_df = documents(spark, [(1, "a", "x"), (2, "b", "y")])
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs_df, {"x": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most"):
        plan_mix(docs_df, cycling_weights)
