"""Tests that query plans stay efficient and avoid data skew on a cluster."""

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.analytics import comparables
from lotledger.analytics import queries as analytics
from lotledger.catalog import discover_queries
from lotledger.data_folder import read_staged_sales, read_staged_sale_terms
from lotledger.ingest import audit, diagnostics, layout, parse
from lotledger.operators.joins import join_null_safe, join_skewed
from lotledger.schemas import YEARLY_SALES
from lotledger.sources.record_files import get_canonical_file_ids
from lotledger.sources.tables import read_table
from lotledger.sql_files import load_sql
from tests.compare import assert_matches_sql
from tests.samples import sale, write_data_dir

# The JVM does not JIT-compile larger methods. It interprets them, which is many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_staging_reduces_rows_before_each_shuffle(spark, given_dir, plan):
    def get_exchange_children(df: DataFrame) -> list[str]:
        return re.findall(r"Exchange .*\n(.*)", plan(df))

    window_node, aggregate_node = get_exchange_children(
        read_staged_sales(spark, given_dir)
    )
    assert "WindowGroupLimit" in window_node and "partial_max" in aggregate_node
    (sale_terms_node,) = get_exchange_children(read_staged_sale_terms(spark, given_dir))
    assert "WindowGroupLimit" in sale_terms_node


def test_report_uses_column_pruning_and_predicate_pushdown(spark, given_dir, plan):
    scans = re.findall(
        r"FileScan .*", plan(analytics.median_price_by_year_type(spark, given_dir))
    )
    assert scans
    for scan in scans:
        assert (
            "IsNotNull(contract_date)" in scan
            and "building_name" not in scan
            and "unique_row_id" not in scan
        )


def test_small_lookup_uses_broadcast_join(spark, given_dir, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert re.findall(
        r"\w+Join", plan(analytics.type_mix_by_region(spark, given_dir))
    ) == ["BroadcastHashJoin"]


def test_canonical_file_selection_does_not_read_content(spark, given_dir, plan):
    assert "content" not in plan(
        get_canonical_file_ids(read_table(spark, given_dir, "record_files"))
    )


@pytest.mark.parametrize(
    "query", [analytics.median_price_by_year_type, analytics.rolling_median_price]
)
def test_two_pass_median_scans_ledger_once(spark, given_dir, plan, query):
    medians_df = query(spark, given_dir)
    medians_df.collect()
    final_plan = plan(medians_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan .*sale_ledger", final_plan)) == 1


def test_parsing_codegen_stays_under_jit_method_size_limit(
    spark, given_dir, plan, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    files_df = read_table(spark, given_dir, "record_files")
    lines_df = audit.validate_lines(files_df)
    shuffled_df = lines_df.where("is_kept AND fault IS NULL").repartition(2)
    parsed_dfs = [
        parse.parse_lines(shuffled_df, {}).select(
            "file_id", *YEARLY_SALES.names, layout.failed_fields()
        ),
        parse.parse_lines(shuffled_df, {}, layout.read_leniently).select(
            *YEARLY_SALES.names
        ),
    ]
    for df in [
        *parsed_dfs,
        lines_df.dropna(subset="fault"),
        audit.validate_files(files_df),
        diagnostics.summarise_conversion_errors(files_df),
    ]:
        assert "Python" not in plan(df)
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))))
            < MAX_JIT_METHOD_BYTES
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_aqe_splits_hot_key_when_joining_rows_to_their_aggregate(spark, configure, how):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS load"
    )
    joined_df = join_null_safe(
        df, df.groupBy("key").count().where("count > 0"), ["key"], how
    )
    partition_ids = (
        joined_df.select("load", F.spark_partition_id().alias("task")).toPandas().task
    )
    assert len(partition_ids) == 90_000 and partition_ids.value_counts().max() < 9_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_distributes_duplicate_rows_without_aqe(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(180_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    partition_ids = (
        join_skewed(df, df.distinct(), ["key"], how)
        .select(F.spark_partition_id().alias("task"))
        .toPandas()
    )
    assert (
        len(partition_ids) == 180_000
        and partition_ids.task.value_counts().max() < 18_000
    )


@pytest.mark.usefixtures("hot_keys", "either_join")
@pytest.mark.parametrize(
    "name", ["merge_losses", "price_outliers", "blank_id_recovery"]
)
def test_hot_key_handling_preserves_results(spark, awkward_dir, name):
    assert (
        assert_matches_sql(
            discover_queries()[name](spark, awkward_dir), load_sql(name), awkward_dir
        )
        > 0
    )


def test_market_tiling_preserves_comparables(spark, given_dir, monkeypatch):
    monkeypatch.setattr(comparables, "ROWS_PER_TASK", 60)
    assert assert_matches_sql(
        analytics.comparable_sales(spark, given_dir),
        load_sql("comparable_sales"),
        given_dir,
    )


def test_skewed_market_is_not_shuffled_once_per_tile(
    spark, tmp_path, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(comparables, "ROWS_PER_TASK", 300)
    rng = random.Random(5)
    # Synthetic sales in a single market, dated around a period boundary. Many have an identical or null land area.
    rows = [
        sale(
            unique_row_id=rng.randbytes(200).hex(),
            property_id=str(i),
            contract_date=datetime(2019, 12, 18) + timedelta(rng.randrange(4)),
            area_type="M",
            land_area_sqm=rng.choice(
                [None, 500, rng.randrange(1, 1000), rng.randrange(1, 1000)]
            ),
            sale_price=rng.choice([None, *range(9)]),
        )
        for i in range(3000)
    ]
    input_dir = write_data_dir(tmp_path, sale_ledger=rows)

    def verify_comparables() -> None:
        assert assert_matches_sql(
            analytics.comparable_sales(spark, input_dir),
            load_sql("comparable_sales"),
            input_dir,
        )

    assert shuffled_bytes(verify_comparables) < 8 * sum(
        len(row["unique_row_id"]) for row in rows
    )
