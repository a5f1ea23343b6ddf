"""Tests for the ledger's insert-only merge, reconciliation, compaction and incremental models."""

import random
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotledger.ingest import compaction
from lotledger.ingest.compaction import compact_ledger
from lotledger.ingest.ledger import KEYED_TABLE, LEDGER_TABLE, STANDBY_TABLE, Ledger
from lotledger.ingest.reconciliation import reconcile_load
from lotledger.models import incremental
from lotledger.models.live_view import publish_staging_view
from lotledger.models.properties import ATTRIBUTE_COLUMNS
from lotledger.plans.ingest import ingest_sales
from lotledger.schemas import SALE_LEDGER, YEARLY_SALES
from lotledger.sources.warehouse import Warehouse
from lotledger.sql_files import load_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_records_equal, assert_rows_equal
from tests.samples import read_rows, sale, table, write_data_dir


def make_yearly_sales(spark, *rows):
    return table(spark, rows, YEARLY_SALES)


@pytest.mark.usefixtures("either_join")
def test_merge_matches_year_by_year_merge_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    sales = read_rows(awkward_dir, "yearly_sales")
    initial_rows = brute_force.merge_into_ledger([], sales[::5])
    ledger = Ledger(warehouse)
    for _ in range(2):
        ledger.start_from(table(spark, initial_rows))
        ledger.merge(make_yearly_sales(spark, *sales))
        assert_records_equal(
            ledger.rows(), brute_force.merge_into_ledger(initial_rows, sales)
        )
        assert ledger.last_load() == 2


def test_merge_raises_on_null_archive_year(spark, warehouse):
    with pytest.raises(ValueError, match="without an archive_year"):
        Ledger(warehouse).merge(make_yearly_sales(spark, sale(archive_year=None)))


def test_reconciliation_detects_missing_row(spark, warehouse, caplog):
    rows = [
        sale(archive_year=year, property_id=property_id)
        for year, property_id in [(1, "a"), (1, "a"), (2, "a"), (2, "b")]
    ]
    ledger = ingest_sales(warehouse, make_yearly_sales(spark, *rows))
    assert_rows_equal(
        reconcile_load(ledger, 0),
        [(1, 2, 2, 1, 0, 0, 2, 2, True), (2, 2, 2, 2, 0, 1, 1, 3, True)],
    )
    assert "does not balance" not in caplog.text

    incomplete_df = warehouse.read(KEYED_TABLE).filter(
        "archive_year = 2 AND property_id = 'a'"
    )
    warehouse.replace_partitions(KEYED_TABLE, incomplete_df, "archive_year")
    assert_rows_equal(
        reconcile_load(ledger, 0).select("archive_year", "balanced"),
        [(1, True), (2, False)],
    )
    assert "Archive year 2 does not balance" in caplog.text


@pytest.mark.usefixtures("either_join")
def test_incremental_refresh_matches_full_rebuild_after_one_or_more_loads(
    spark, warehouse, awkward_dir, tmp_path
):
    rows = [
        {**row, "archive_year": 2020} for row in read_rows(awkward_dir, "sale_ledger")
    ]
    random.Random(8).shuffle(rows)
    ledger, expected = Ledger(warehouse), []
    for loads in ([rows[:1200]], [rows[1200:1300], rows[1300:1400]], [rows[1400:1500]]):
        for load in loads:
            ledger.merge(make_yearly_sales(spark, *load))
            expected = brute_force.merge_into_ledger(expected, load)
        expected_dir = write_data_dir(tmp_path, sale_ledger=expected)
        assert_matches_sql(
            incremental.refresh_staging(ledger), load_sql("stage_sales"), expected_dir
        )
        properties_df = incremental.refresh_properties(ledger).select(
            "property_id", *ATTRIBUTE_COLUMNS
        )
        assert_matches_sql(properties_df, load_sql("dim_property"), expected_dir)


def test_refresh_writes_only_rows_affected_by_load(spark, warehouse):
    later = datetime(2021, 1, 1)
    earlier = datetime(2019, 1, 1)
    ledger = Ledger(warehouse)
    ledger.merge(
        make_yearly_sales(spark, *[sale(property_id=str(i)) for i in range(400)])
    )
    incremental.refresh_staging(ledger)
    incremental.refresh_properties(ledger)
    incoming_rows = [
        sale(property_id="1", sale_price=1, processed_datetime=later, zoning="B"),
        sale(property_id="2", sale_price=2, processed_datetime=earlier, zoning="B"),
        sale(property_id="3", sale_price=3, contract_date=earlier, zoning="B"),
        sale(property_id="new", sale_price=4),
    ]
    for _ in range(2):
        ledger.merge(make_yearly_sales(spark, *incoming_rows))
        upserted_df = incremental.refresh_staging(ledger).filter("sale_price < 10")
        assert_rows_equal(
            upserted_df.select("property_id", "sale_price"),
            [("1", 1), ("3", 3), ("new", 4)],
        )
        change_types_df = incremental.property_changes(
            incremental.refresh_properties(ledger), after_load=1
        )
        changed_df = change_types_df.filter("change_type != 'unchanged'").select(
            "property_id", "change_type"
        )
        assert_rows_equal(changed_df, [("1", "updated"), ("new", "inserted")])
        assert warehouse.read("live_stage_sales_changes").count() == 4
        assert warehouse.read("live_dim_property_changes").count() == 2


def get_parquet_file_sizes(warehouse: Warehouse) -> dict[Path, int]:
    ledger_dir = Path(warehouse.path(LEDGER_TABLE).removeprefix("file:"))
    return {
        file.relative_to(ledger_dir): file.stat().st_size
        for file in ledger_dir.rglob("*.parquet")
    }


def make_sales_for_contract_year(year: int | None, *property_ids: object) -> list[dict]:
    contract_date = year and datetime(year, 6, 1)
    return [
        sale(
            property_id=str(property_id),
            unique_row_id=str(property_id),
            contract_date=contract_date,
        )
        for property_id in property_ids
    ]


@pytest.mark.usefixtures("either_join")
def test_load_and_refresh_skip_unchanged_year_partitions(spark, warehouse, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    ledger = Ledger(warehouse)
    ledger.start_from(
        table(
            spark,
            make_sales_for_contract_year(2001, *range(300))
            + make_sales_for_contract_year(2020, "a")
            + make_sales_for_contract_year(None, "b"),
        )
    )
    incremental.refresh_staging(ledger)
    incremental.refresh_properties(ledger)
    files_before = get_parquet_file_sizes(warehouse)
    ledger.merge(
        make_yearly_sales(
            spark,
            *make_sales_for_contract_year(2020, "c"),
            *make_sales_for_contract_year(None, "d"),
        )
    )
    assert (
        ledger.years_since(1) == {2020, None}
        and files_before.items() < get_parquet_file_sizes(warehouse).items()
    )

    # Corrupt the unchanged partition so that any attempt to read it fails.
    for file in (
        file
        for file in get_parquet_file_sizes(warehouse)
        if file.parts[0] == "contract_year=2001"
    ):
        Path(warehouse.path(LEDGER_TABLE).removeprefix("file:"), file).write_bytes(
            b"not Parquet"
        )
    sales_df = incremental.refresh_staging(ledger)
    assert sales_df.count() == incremental.refresh_properties(ledger).count() == 304
    plan = sales_df._jdf.queryExecution().executedPlan().toString()
    anti_join_scan = re.search(r"LeftAnti.*?FileScan ([^\n]*)", plan, re.DOTALL)
    assert re.search(
        r"PartitionFilters: \[[^\]]*contract_year#\d+ = 2020", anti_join_scan[1]
    )


def test_staging_view_matches_full_rebuild_after_each_load(
    spark, warehouse, awkward_dir
):
    ledger = Ledger(warehouse)
    view = publish_staging_view(ledger)
    assert spark.sql(f"SELECT * FROM {view}").count() == 0
    ledger.start_from(table(spark, read_rows(awkward_dir, "sale_ledger")))
    assert_matches_sql(
        spark.sql(f"SELECT * FROM {view}"), load_sql("stage_sales"), awkward_dir
    )
    ledger.merge(make_yearly_sales(spark, *read_rows(awkward_dir, "yearly_sales")))
    compact_ledger(ledger)
    new_session_df = spark.newSession().sql(f"SELECT * FROM {view}")
    assert_matches_sql(
        new_session_df, load_sql("staging_incremental_refresh"), awkward_dir
    )
    assert all(column.description for column in spark.catalog.listColumns(view))


@pytest.fixture
def fragmented(spark, warehouse) -> tuple[Ledger, list[dict]]:
    """Return a fragmented ledger and its rows.

    The 2001 partition has one small file and the null partition has seven. The 2020 partition has
    one large file, plus six small files that compact into two.
    """
    rng, ledger = random.Random(9), Ledger(warehouse)
    ids_per_load = [
        [rng.randbytes(40).hex() for _ in range(count)]
        for count in (1500, 200, 200, 200, 200, 200, 200)
    ]
    loads = [
        make_sales_for_contract_year(2020, *ids)
        + make_sales_for_contract_year(None, "twin", "twin")
        for ids in ids_per_load
    ]
    loads[0] += make_sales_for_contract_year(2001, "alone")
    for load in loads:
        ledger.insert(table(spark, load))
    return ledger, sum(loads, [])


def test_compaction_merges_only_small_files_and_is_idempotent(
    spark, warehouse, fragmented
):
    (ledger, rows), target_bytes = fragmented, 90_000
    files_before = get_parquet_file_sizes(warehouse)
    report_df = compact_ledger(ledger, target_bytes).select(
        "contract_year", "row_count", "files_before", "files_after"
    )
    assert_rows_equal(
        report_df, [(2001, 1, 1, 1), (2020, 2700, 7, 3), (None, 14, 7, 1)]
    )
    files_after = get_parquet_file_sizes(warehouse)
    unchanged_files = {(file.parts[0], file.name) for file in files_before} & {
        (file.parts[0], file.name) for file in files_after
    }
    assert sorted(partition for partition, _ in unchanged_files) == [
        "contract_year=2001",
        "contract_year=2020",
    ]
    assert set(
        Counter(
            file.parts[0]
            for file, size in files_after.items()
            if size < target_bytes / 2
        ).values()
    ) == {1}
    assert_records_equal(
        ledger.rows(), [dict.fromkeys(SALE_LEDGER.names) | row for row in rows]
    )
    assert spark.table(warehouse.sql_name(LEDGER_TABLE)).count() == len(rows)
    assert ledger.inserted_since(6).count() == 202
    compact_ledger(ledger, target_bytes)
    assert get_parquet_file_sizes(warehouse) == files_after


def test_failed_or_interrupted_compaction_leaves_all_rows_readable(
    spark, warehouse, fragmented, monkeypatch
):
    ledger, rows = fragmented
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="nothing was replaced"
    ):
        patch.setattr(compaction, "clustered", lambda df, _: df.limit(10))
        compact_ledger(ledger)
    assert ledger.rows().count() == len(rows)

    def crash_after_partial_write(self, name, replacement_df, *partitions):
        original_write(self, name, replacement_df.limit(1), *partitions)
        raise InterruptedError("made-up crash")

    original_write = Warehouse._write
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_write", crash_after_partial_write)
        compact_ledger(ledger)
    assert Ledger(warehouse).rows().count() == len(rows)
    ledger.merge(make_yearly_sales(spark, *make_sales_for_contract_year(2020, "later")))
    assert not warehouse.has(STANDBY_TABLE)
    assert spark.table(warehouse.sql_name(LEDGER_TABLE)).count() == len(rows) + 1


# Total bytes of text in `bulky_ledger`. The text is random so that shuffle compression cannot shrink it.
BULK_ROW_COUNT = 2_000_000


@pytest.fixture
def bulky_ledger(spark, warehouse) -> Ledger:
    rng, ledger = random.Random(3), Ledger(warehouse)
    rows = [
        sale(
            property_id=str(i % 10),
            section_no=str(i),
            building_name=rng.randbytes(BULK_ROW_COUNT // 2000).hex(),
        )
        for i in range(1000)
    ]
    ledger.start_from(table(spark, rows + rows[:20]))
    return ledger


@pytest.mark.usefixtures("no_broadcasts")
def test_staging_build_refresh_and_read_avoid_full_shuffle(
    spark, bulky_ledger, shuffled_bytes
):
    assert (
        0
        < shuffled_bytes(lambda: incremental.refresh_staging(bulky_ledger))
        < BULK_ROW_COUNT / 4
    )
    bulky_ledger.merge(
        make_yearly_sales(
            spark,
            sale(property_id="1", section_no="1", sale_price=1),
            sale(property_id="new"),
        )
    )
    assert (
        0
        < shuffled_bytes(lambda: incremental.refresh_staging(bulky_ledger).collect())
        < BULK_ROW_COUNT / 4
    )
    assert incremental.refresh_staging(bulky_ledger).count() == 1001


@pytest.mark.usefixtures("no_broadcasts")
def test_merge_without_broadcast_does_not_shuffle_all_ledger_keys(
    spark, warehouse, shuffled_bytes
):
    ledger, key_count = Ledger(warehouse), 50_000
    replicated_df = table(spark, [sale()]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(key_count)))
    )
    ledger.start_from(
        replicated_df.withColumn("unique_row_id", F.md5(F.col("copy").cast("string")))
    )
    for _ in range(2):
        assert (
            0
            < shuffled_bytes(
                lambda: ledger.merge(make_yearly_sales(spark, sale(property_id="new")))
            )
            < 4 * key_count
        )
        assert ledger.rows().count() == key_count + 1


@pytest.mark.usefixtures("no_broadcasts")
def test_properties_build_and_refresh_avoid_full_shuffle(
    spark, bulky_ledger, shuffled_bytes
):
    assert (
        0
        < shuffled_bytes(lambda: incremental.refresh_properties(bulky_ledger))
        < BULK_ROW_COUNT / 4
    )
    bulky_ledger.merge(make_yearly_sales(spark, sale(property_id="new")))
    assert (
        0
        < shuffled_bytes(lambda: incremental.refresh_properties(bulky_ledger))
        < BULK_ROW_COUNT / 4
    )
    assert incremental.refresh_properties(bulky_ledger).count() == 11
