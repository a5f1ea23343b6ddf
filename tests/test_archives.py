"""Tests for archive extraction, ledger ingestion and reporting. All corrupt data is synthetic."""

import hashlib
import io
import os
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lotledger.ingest import unpacking
from lotledger.ingest.audit import FILE_AUDIT_TABLE
from lotledger.ingest.parse import QUARANTINE_TABLE
from lotledger.ingest.queries import archive_expand
from lotledger.ingest.run_log import read_run_log
from lotledger.plans import queries
from lotledger.plans.ingest import ingest_archive_folder, ingest_archives
from lotledger.sources import archives as archive_sources
from lotledger.sources import storage, unzip
from lotledger.sql_files import load_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_records_equal, assert_rows_equal
from tests.samples import (
    make_archives_df,
    line,
    read_rows,
    make_text_file,
    write_data_dir,
    make_zip,
)


def test_archive_expand_matches_brute_force(spark, data_dir):
    expected = []
    for archive in read_rows(data_dir, "sale_archives"):
        key = (archive["archive_id"], archive["archive_year"])
        entries = brute_force.list_archive_entries(archive)
        if entries is None:
            expected.append((*key, None, None, None, None, "unreadable"))
        for path, depth, content in entries or []:
            expected.append(
                (
                    *key,
                    path,
                    depth,
                    len(content),
                    hashlib.md5(content).hexdigest(),
                    "ok",
                )
            )
    assert {row[3] for row in expected} == {None, 1, 2, 3}
    assert_rows_equal(archive_expand(spark, data_dir), expected)


def test_annual_ingest_matches_brute_force(spark, data_dir):
    expected = brute_force.merge_into_ledger(
        [], brute_force.parse_archived_sales(read_rows(data_dir, "sale_archives"))
    )
    assert len(expected) > 200
    assert_records_equal(queries.annual_ingest(spark, data_dir), expected)


def test_price_report_matches_sql(spark, given_dir, tmp_path):
    ledger = brute_force.merge_into_ledger(
        [], brute_force.parse_archived_sales(read_rows(given_dir, "sale_archives"))
    )
    folder = write_data_dir(
        tmp_path,
        sale_ledger=ledger,
        postcode_regions=read_rows(given_dir, "postcode_regions"),
    )
    assert assert_matches_sql(
        queries.archives_to_price_report(spark, given_dir),
        load_sql("market_overview"),
        folder,
    )


def make_yearly_archive(*property_ids: str) -> bytes:
    return make_zip(
        (
            "week.zip",
            make_zip(
                (
                    "x.DAT",
                    make_text_file(*[line(property_id=id_) for id_ in property_ids]),
                )
            ),
        )
    )


def test_ingest_filters_by_year_range_and_removes_temp_files(
    spark, warehouse, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(shared_dir))
    archives_df = make_archives_df(
        spark,
        (2001, make_yearly_archive("a")),
        (2002, make_yearly_archive("b")),
        (2002, b"junk"),
        (2003, make_yearly_archive("c")),
    )
    ledger = ingest_archives(warehouse, archives_df, (2002, 2003))
    assert_rows_equal(ledger.rows().select("property_id"), ["b", "c"])
    assert_rows_equal(
        warehouse.read(unpacking.UNREADABLE_ARCHIVES_TABLE), [("3", 2002, 1)]
    )
    assert os.listdir(shared_dir) == []


@pytest.mark.parametrize(
    "table",
    ["file_audit", "yearly_sales", "keyed_sales", "_ledger_loads", "ingest_run_log"],
)
def test_retry_completes_load_interrupted_after_any_write(
    spark, warehouse, crash_after, table
):
    archives_df = make_archives_df(
        spark,
        (2001, make_yearly_archive("a", "a", "b")),
        (2002, make_yearly_archive("b", "c")),
    )
    with crash_after(table), pytest.raises(InterruptedError):
        ingest_archives(warehouse, archives_df)
    stored_df = ingest_archives(warehouse, archives_df).stored()
    assert_rows_equal(
        stored_df.select("property_id", "archive_year"),
        [("a", 2001), ("a", 2001), ("b", 2001), ("c", 2002)],
    )


def test_incremental_ingest_extracts_only_new_and_changed_years(spark, warehouse):
    def read_audited_runs() -> DataFrame:
        return warehouse.read(FILE_AUDIT_TABLE).select("run_id", "archive_year")

    initial_df = make_archives_df(
        spark, (2001, make_yearly_archive("a")), (2002, make_yearly_archive("b"))
    )
    ingest_archives(warehouse, initial_df)
    assert ingest_archives(warehouse, initial_df).last_load() == 1
    assert_rows_equal(read_audited_runs(), [(1, 2001), (1, 2002)])

    updated_df = make_archives_df(
        spark,
        (2001, make_yearly_archive("a")),
        (2002, make_yearly_archive("b", "c")),
        (2003, make_yearly_archive("d")),
    )
    ingest_archives(warehouse, updated_df)
    ledger = ingest_archives(warehouse, updated_df, (2001, 2001), redo=True)
    assert_rows_equal(
        read_audited_runs(), [(1, 2001), (1, 2002), (2, 2002), (2, 2003), (3, 2001)]
    )
    assert_rows_equal(
        ledger.stored().select("property_id", "load_id"),
        [("a", 1), ("b", 1), ("c", 2), ("d", 2)],
    )


def test_corrupt_nested_entry_marks_whole_archive_unreadable(spark, warehouse):
    corrupt = make_zip(("fine.txt", b"fine"), ("x.dat", b"payload")).replace(
        b"payload", b"pAyload"
    )
    nested = b"leaf"
    for level in range(1500):
        nested = make_zip(("n.zip" if level else "leaf.txt", nested))
    archives_df = make_archives_df(
        spark,
        (2001, make_zip(("top.dat", b"top"), ("in.zip", corrupt))),
        (2001, nested),
    )
    entries_df = unpacking.expand_archives(warehouse, archives_df).select(
        "archive_id", "path", "depth", "status"
    )
    assert_rows_equal(
        entries_df,
        [(1, None, None, "unreadable"), (2, "n/" * 1499 + "leaf.txt", 1500, "ok")],
    )


def test_large_archive_is_extracted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(unzip, "BATCH_BYTES", 250)
    content = make_zip(*[(f"{index}.dat", bytes(100)) for index in range(10)])
    input_batch = pa.record_batch(
        [[""], [[]], [unzip.ARCHIVE], [content], [None], [0]], schema=unzip.ENTRY_SCHEMA
    )
    batches = list(
        unzip.unpack_batches(
            [input_batch.add_column(0, "archive_id", [7])], nested=True, limits=None
        )
    )
    assert [batch.num_rows for batch in batches] == [3, 3, 3, 1]
    assert pa.Table.from_batches(batches)["archive_id"].to_pylist() == [7] * 10


def test_arrow_batch_size_is_bounded_with_many_archives_per_task(
    spark, warehouse, monkeypatch
):
    unpack_batches = unzip.unpack_batches

    def check_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 * 2**20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    # Stub the unzip module, wrapping the real unpack_batches with input and output size checks.
    unzip_stub = SimpleNamespace(**vars(unzip))
    unzip_stub.unpack_batches = lambda batches, **options: check_sizes(
        unpack_batches(check_sizes(batches), **options)
    )
    monkeypatch.setattr(archive_sources, "unzip", unzip_stub)
    archives_df = make_archives_df(
        spark, *[(2001, make_zip(("x.dat", bytes(100_000))))] * 100
    ).coalesce(1)
    assert_rows_equal(
        unpacking.expand_archives(warehouse, archives_df).select("size_bytes"),
        [(100_000,)] * 100,
    )


def test_recursive_archive_is_unreadable(monkeypatch):
    # Simulate a zip that contains itself: every opened archive lists the same inner archive.
    open_zip = zipfile.ZipFile
    content = make_zip(("again.zip", b"itself"))
    monkeypatch.setattr(zipfile, "ZipFile", lambda _: open_zip(io.BytesIO(content)))
    input_batch = pa.record_batch(
        [[""], [[]], [unzip.ARCHIVE], [content], [None], [0]], schema=unzip.ENTRY_SCHEMA
    )
    (entries,) = unzip.unpack_batches(
        [input_batch.add_column(0, "archive_id", [7])], nested=True, limits=None
    )
    assert entries["kind"].to_pylist() == [unzip.UNREADABLE]


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path):
    input_batch = pa.record_batch(
        [[""], [[]], [unzip.ARCHIVE], [None], [f"file:{tmp_path}/gone.zip"], [0]],
        unzip.ENTRY_SCHEMA,
    )
    with pytest.raises(unzip.StorageError):
        list(unzip.unpack_batches([input_batch], nested=True, limits=None))


def test_retry_extracts_only_uncommitted_year_groups(spark, warehouse, crash_after):
    archives_df = make_archives_df(
        spark,
        (2003, make_yearly_archive("c")),
        (2002, make_yearly_archive("b")),
        (2001, make_yearly_archive("b")),
    )
    bytes_per_commit = 2 * len(make_yearly_archive("a"))
    with crash_after("finished_years"), pytest.raises(InterruptedError):
        ingest_archives(warehouse, archives_df, bytes_per_commit=bytes_per_commit)
    ledger = ingest_archives(warehouse, archives_df, bytes_per_commit=bytes_per_commit)
    assert_rows_equal(
        warehouse.read(FILE_AUDIT_TABLE).select("run_id", "archive_year"),
        [(1, 2001), (1, 2002), (2, 2003)],
    )
    assert_rows_equal(
        ledger.stored().select("property_id", "archive_year"),
        [("b", 2001), ("c", 2003)],
    )


def test_read_archive_folder_parses_year_from_file_name_or_raises(spark, tmp_path):
    for name in ("20200101.zip", "sales 2021+%.ZIP"):
        (tmp_path / name).write_bytes(make_yearly_archive("a"))
    archives_df = archive_sources.read_archive_folder(spark, str(tmp_path)).select(
        "archive_name", "archive_year"
    )
    assert_rows_equal(archives_df, [("20200101.zip", 2020), ("sales 2021+%.ZIP", 2021)])
    (tmp_path / "latest.zip").write_bytes(make_yearly_archive("a"))
    with pytest.raises(ValueError, match="latest.zip"):
        archive_sources.read_archive_folder(spark, str(tmp_path))


@pytest.mark.parametrize("quarantine", [False, True])
def test_ingests_archives_and_files_exceeding_in_memory_limits(
    warehouse, tmp_path, monkeypatch, quarantine
):
    monkeypatch.setattr(archive_sources, "WHOLE_ARCHIVE_BYTES", 1000)
    monkeypatch.setattr(archive_sources, "ENTRY_BYTES", 97)
    newlines, bom = ("\r\n", "\r", "\n"), "\ufeff"
    # A byte-order mark is stripped only at the start of a file; elsewhere it is part of the line.
    valid = "".join(
        f"{bom * (n % 5 == 0)}{line(property_id=str(n))}{newlines[n % 3]}"
        for n in range(300)
    ).encode()
    malformed = valid.replace(b"2000", b"2001") + b"B;cut"
    folder = tmp_path / "year ly"
    folder.mkdir()
    (folder / "2020.zip").write_bytes(
        make_zip(
            ("a.zip", make_zip(("b.zip", make_zip(("x.DAT", valid))))),
            ("y.DAT", malformed),
        )
    )
    (folder / "2021.zip").write_bytes(make_zip(("z.DAT", valid))[:-30])
    ledger = ingest_archive_folder(warehouse, str(folder), quarantine=quarantine)

    records = [
        record
        for content in [valid, malformed][: 1 + quarantine]
        for record in brute_force.parse_lines({"content": content})
    ]
    assert_records_equal(
        ledger.rows().drop("unique_row_id"),
        [record.values() for record in records if record.kept],
    )
    run_log_df = read_run_log(warehouse).select(
        "file_name", "status", "size_bytes", "parsed_rows"
    )
    assert_rows_equal(
        run_log_df,
        [
            ("x.DAT", "ok", len(valid), 241),
            ("y.DAT", "short_record", len(malformed), 241 * quarantine),
        ],
    )
    assert_rows_equal(
        warehouse.read(unpacking.UNREADABLE_ARCHIVES_TABLE).select("archive_year"),
        [(2021,)],
    )
    if quarantine:
        assert_rows_equal(
            warehouse.read(QUARANTINE_TABLE).select("line_no", "raw_bytes"),
            [(301, b"B;cut")],
        )
