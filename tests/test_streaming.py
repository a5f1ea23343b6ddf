"""Tests that streaming results match batch results across restarts, crashes and replays."""

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from lotledger.ingest.audit import REJECTED_FILES_TABLE
from lotledger.ingest.ledger import LOAD_JOURNAL, Ledger
from lotledger.schemas import RECORD_FILES, SALE_LEDGER, YEARLY_SALES
from lotledger.session import ROCKSDB_STATE_SETTINGS
from lotledger.sources.tables import stream_table
from lotledger.sources.warehouse import Warehouse
from lotledger.sql_files import load_sql
from lotledger.streaming import loading, monitors
from tests import brute_force
from tests.compare import assert_matches_sql, assert_records_equal, assert_rows_equal
from tests.samples import make_arrow_table, read_rows, sale, table


@pytest.fixture
def deliver(warehouse: Warehouse, tmp_path: Path, crash_after: Callable) -> Callable:
    """Run a stream once for each of three input batches, injecting a crash after a table write in the second run."""

    def run(
        start_query: Callable,
        schema: StructType,
        batches: Sequence[list[dict]],
        crashing_table: str,
    ) -> None:
        def process_batch(batch_index: int) -> None:
            pq.write_table(
                make_arrow_table(batches[batch_index], schema),
                input_dir / f"{batch_index}.parquet",
            )
            start_query(
                warehouse,
                warehouse.spark.readStream.schema(schema).parquet(str(input_dir)),
            ).awaitTermination()

        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        process_batch(0)
        with crash_after(crashing_table), pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            process_batch(1)
        process_batch(2)

    return run


def split_into_random_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = random.Random(6).sample(rows, len(rows))
    first_split = len(rows) * 6 // 10
    second_split = len(rows) * 8 // 10
    return [
        shuffled[:first_split],
        shuffled[first_split:second_split],
        shuffled[second_split:],
    ]


def test_current_sales(warehouse, deliver, awkward_dir):
    batches = split_into_random_batches(read_rows(awkward_dir, "sale_ledger"))
    deliver(
        monitors.track_current_sales,
        SALE_LEDGER,
        batches,
        crashing_table="current_sales_changes",
    )
    assert_matches_sql(
        monitors.current_sales(warehouse).rows(),
        load_sql("stream_current_sales"),
        awkward_dir,
    )


def test_monthly_volume(warehouse, deliver, awkward_dir):
    batches = split_into_random_batches(read_rows(awkward_dir, "sale_ledger"))
    deliver(
        monitors.track_monthly_volume,
        SALE_LEDGER,
        batches,
        crashing_table=monitors.MONTHLY_HISTORY_TABLE,
    )
    assert_matches_sql(
        monitors.monthly_volume(warehouse),
        load_sql("stream_monthly_volume"),
        awkward_dir,
    )


def test_quality_counters(warehouse, deliver, awkward_dir):
    batches = split_into_random_batches(read_rows(awkward_dir, "yearly_sales"))
    deliver(
        monitors.track_quality,
        YEARLY_SALES,
        batches,
        crashing_table=monitors.QUALITY_COUNTERS_TABLE,
    )
    assert_matches_sql(
        monitors.read_quality_counters(warehouse),
        load_sql("stream_quality_counters"),
        awkward_dir,
    )


def test_record_files(warehouse, deliver, awkward_dir):
    files = read_rows(awkward_dir, "record_files")
    deliver(
        loading.land_record_files,
        RECORD_FILES,
        split_into_random_batches(files),
        crashing_table=loading.LANDING_TABLE,
    )
    sales = brute_force.parse_files(brute_force.record_files(files))
    keyed_sales = [
        {**row, "unique_row_id": brute_force.compute_row_key(row)} for row in sales
    ]
    assert_records_equal(loading.landed_record_sales(warehouse), keyed_sales)
    file_statuses = [
        (str(file["file_id"]), brute_force.status(file))
        for file in brute_force.record_files(files)
    ]
    rejected_df = warehouse.read(loading.AUDIT_PREFIX + REJECTED_FILES_TABLE).select(
        "file_id", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [entry for entry in file_statuses if entry[1] in brute_force.PARSE_ERRORS],
    )


def test_ledger(spark, warehouse, deliver, awkward_dir):
    sales = read_rows(awkward_dir, "yearly_sales")
    initial_rows = brute_force.merge_into_ledger([], sales[::5])
    ledger = Ledger(warehouse)
    ledger.start_from(table(spark, initial_rows))
    yearly_batches = [
        [row for row in sales if row["archive_year"] == year]
        for year in (2001, 2002, 2024)
    ]
    deliver(
        loading.merge_yearly_sales,
        YEARLY_SALES,
        yearly_batches,
        crashing_table=LOAD_JOURNAL,
    )
    assert_records_equal(
        ledger.rows(), brute_force.merge_into_ledger(initial_rows, sales)
    )


def test_merge_allows_replay_but_rejects_year_split_across_batches(
    spark, warehouse, tmp_path
):
    def process_batch(name: str, section_no: str) -> None:
        pq.write_table(
            make_arrow_table([sale(section_no=section_no)], YEARLY_SALES),
            tmp_path / f"{name}.parquet",
        )
        sales_df = spark.readStream.schema(YEARLY_SALES).parquet(
            f"{tmp_path}/*.parquet"
        )
        loading.merge_yearly_sales(warehouse, sales_df).awaitTermination()

    process_batch("first", section_no="1")
    process_batch("again", section_no="1")
    assert Ledger(warehouse).rows().count() == 1
    with pytest.raises(StreamingQueryException, match="arrived in parts"):
        process_batch("rest", section_no="2")


def test_state_store_defaults_to_rocksdb(spark, warehouse, awkward_dir, configure):
    configure(ROCKSDB_STATE_SETTINGS)
    for key in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(key)
    query = monitors.track_quality(
        warehouse, stream_table(spark, awkward_dir, "yearly_sales")
    )
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)
