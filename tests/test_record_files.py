"""Tests for record file collection, validation, parsing and reporting. All corrupt data is synthetic."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from lotledger.ingest import audit, parse, quarantine, queries
from lotledger.ingest.layout import CONVERTED_FIELDS
from tests import brute_force
from tests.compare import assert_records_equal, assert_rows_equal
from tests.samples import (
    make_files_df,
    line,
    read_rows,
    sale,
    make_text_file,
    write_data_dir,
)


@pytest.fixture
def files(data_dir) -> list[dict]:
    return brute_force.gathered(read_rows(data_dir, "record_files"))


def test_audit(spark, data_dir, files):
    def build_audit_row(file: dict) -> tuple:
        status = brute_force.status(file)
        lines = brute_force.parse_lines(file)
        sale_count = (
            None if status == "bad_encoding" else sum(line.is_sale for line in lines)
        )
        loaded_count = sum(line.kept for line in lines) if status == "ok" else 0
        return (
            file["file_id"],
            file["archive_year"],
            file["path"],
            status,
            sale_count,
            loaded_count,
        )

    assert {brute_force.status(file) for file in files} == {
        "ok",
        "empty",
        *brute_force.PARSE_ERRORS,
    }
    assert_rows_equal(
        queries.record_file_audit(spark, data_dir), map(build_audit_row, files)
    )


def test_parse(spark, data_dir, files):
    expected = brute_force.parse_files(files)
    assert len(expected) > 200
    assert_records_equal(queries.parse_record_files(spark, data_dir), expected)


def test_lenient_export(spark, data_dir, files):
    expected = brute_force.parse_files(
        files, brute_force.lenient_value, ["bad_encoding", "short_record"]
    )
    assert len(expected) > len(brute_force.parse_files(files))
    assert_records_equal(queries.lenient_csv_export(spark, data_dir), expected)


def test_quarantine(spark, data_dir, files):
    expected = []
    for file in files:
        lines = brute_force.parse_lines(file)
        valid_count = sum(line.kept and not line.fault for line in lines)
        errors = [
            (line_no, line.fault) for line_no, line in enumerate(lines, 1) if line.fault
        ]
        expected += [
            (file["file_id"], line_no, file["archive_year"], error, valid_count)
            for line_no, error in errors
        ]
    assert expected
    assert_rows_equal(queries.record_line_quarantine(spark, data_dir), expected)


def test_conversion_errors(spark, data_dir, files):
    raw_values = defaultdict(list)
    for row in brute_force.parse_files(files, lambda _, text: text):
        for name in CONVERTED_FIELDS:
            raw_values[row["archive_year"], name].append(row[name])
    expected = []
    for (year, name), values in raw_values.items():
        parsed_as_null = [
            text for text in values if brute_force.ledger_value(name, text) is None
        ]
        failed = [text for text in parsed_as_null if text.strip()]
        counts = (
            len(parsed_as_null) - len(failed),
            len(failed),
            len(values) - len(parsed_as_null),
        )
        expected.append((year, name, *counts, min(failed, default=None)))
    assert_rows_equal(queries.conversion_error_report(spark, data_dir), expected)


def test_run_log(spark, data_dir, files):
    expected, ledger = [], []
    for run in (1, 2):
        accepted = {
            file["file_id"]: [
                record
                for record in brute_force.parse_lines(file)
                if record.kept and not record.fault
            ]
            for file in files
            if run == 2 or brute_force.status(file) == "ok"
        }
        sales = [
            {**file, **record.values()}
            for file in files
            for record in accepted.get(file["file_id"], [])
        ]
        initial_count, ledger = len(ledger), brute_force.merge_into_ledger(
            ledger, sales
        )
        inserted = Counter(row["file_id"] for row in ledger[initial_count:])
        for file in files:
            file_id, status, lines = (
                file["file_id"],
                brute_force.status(file),
                brute_force.parse_lines(file),
            )
            raw = {
                name: [record.fields[name] for record in accepted.get(file_id, [])]
                for name in CONVERTED_FIELDS
            }
            failure_counts = [
                sum(
                    text.strip() != "" and brute_force.ledger_value(name, text) is None
                    for text in raw[name]
                )
                for name in CONVERTED_FIELDS
            ]
            sale_lines = (
                None
                if status == "bad_encoding"
                else sum(record.is_sale for record in lines)
            )
            counts = (
                len(accepted.get(file_id, [])),
                inserted[file_id],
                (run - 1) * sum(bool(record.fault) for record in lines),
            )
            name = file["path"].rpartition("/")[2]
            expected.append(
                (
                    run,
                    file_id,
                    file["archive_year"],
                    name,
                    status,
                    sale_lines,
                    *counts,
                    *failure_counts,
                )
            )
    run_log_df = queries.ingest_run_log(spark, data_dir)
    assert_rows_equal(run_log_df, expected)

    totals_df = (
        run_log_df.filter("run_no = 1")
        .groupBy("archive_year")
        .sum(*[f"failed_{name}" for name in CONVERTED_FIELDS])
    )
    by_field = [
        (year, *field)
        for year, *counts in totals_df.collect()
        for field in zip(CONVERTED_FIELDS, counts)
    ]
    assert_rows_equal(
        queries.conversion_error_report(spark, data_dir)[
            "archive_year", "field_name", "failed"
        ],
        by_field,
    )


def test_extreme_exponents_do_not_fail_load(spark, tmp_path):
    extremes = ["1e2147483647", "-12e2147483646", "1e99999999999"]
    content = make_text_file(
        *[
            line(sale_price=text, land_area_sqm=text)
            for text in [*extremes, "7e-2147483648"]
        ]
    )
    file = {"file_id": 1, "archive_year": 2020, "path": "x.dat", "content": content}
    input_dir = write_data_dir(tmp_path, record_files=[file])
    amounts_df = queries.parse_record_files(spark, input_dir).select(
        "sale_price", "land_area_sqm"
    )
    assert_rows_equal(amounts_df, [(None, None)] * 3 + [(0, 0)])
    failures_df = (
        queries.conversion_error_report(spark, input_dir)
        .filter("failed > 0")
        .select("field_name", "failed")
    )
    assert_rows_equal(failures_df, [("sale_price", 3), ("land_area_sqm", 3)])


def test_description_filter(spark, data_dir, files):
    file_ids = defaultdict(list)
    lines_per_year = Counter()
    for file in (file for file in files if brute_force.status(file) in ("ok", "empty")):
        for record in (
            record for record in brute_force.parse_lines(file) if record.is_sale
        ):
            file_ids[file["archive_year"], record.description, record.kept].append(
                file["file_id"]
            )
            lines_per_year[file["archive_year"]] += 1
    expected = [
        (*key, len(ids), len(set(ids)), len(ids) / lines_per_year[key[0]])
        for key, ids in file_ids.items()
    ]
    assert_rows_equal(queries.description_filter_report(spark, data_dir), expected)


def test_reload_latest_year(spark, data_dir, files):
    latest_year = max(
        file["archive_year"] for file in read_rows(data_dir, "record_files")
    )
    reloaded_rows = [
        row
        for row in brute_force.parse_files(files)
        if row["archive_year"] == latest_year
    ]
    unchanged_rows = [
        row
        for row in read_rows(data_dir, "yearly_sales")
        if row["archive_year"] != latest_year
    ]
    assert reloaded_rows
    assert_records_equal(
        queries.yearly_folder_reload(spark, data_dir), unchanged_rows + reloaded_rows
    )


def test_parse_error_rejects_only_affected_file(spark, warehouse):
    sparse = line(
        property_id=" ",
        postcode="",
        settlement_date="",
        sale_price="",
        property_description="vacant land",
    )
    files_df = make_files_df(
        spark,
        (2020, "a/good.DAT", make_text_file("A;header", line(), sparse, "C;detail")),
        (2020, "short.dat", make_text_file(line(), "B;short")),
        (2020, "bytes.dat", make_text_file(line()) + b"C;\xff"),
        (2021, "huge.dat", make_text_file(line(), line(sale_price="4e35"))),
        (
            2021,
            "shop.dat",
            make_text_file(line(sale_price="inf", property_description="SHOP")),
        ),
        (2021, "notes.txt", make_text_file(line())),
        (2020, "A/good.DAT", make_text_file(line(property_id="replaced"))),
    )
    assert parse.land_files(warehouse, files_df) == [2020]

    base_sale = sale(building_name=None, section_no=None)
    blanks = {
        "property_id": "",
        "postcode": None,
        "settlement_date": None,
        "sale_price": None,
    }
    assert_records_equal(
        parse.read_landed_sales(warehouse),
        [base_sale, {**base_sale, **blanks, "property_description": "VACANT LAND"}],
    )
    rejected = [("2", "short_record"), ("3", "bad_encoding"), ("4", "bad_number")]
    assert_rows_equal(
        warehouse.read(audit.REJECTED_FILES_TABLE).select("file_id", "reason"), rejected
    )
    statuses = [("1", "ok"), *rejected, ("5", "empty"), ("7", "replaced")]
    assert_rows_equal(
        warehouse.read(audit.FILE_AUDIT_TABLE).select("file_id", "status"), statuses
    )
    assert not os.path.exists(
        warehouse.path(parse.YEARLY_TABLE).removeprefix("file:") + "/archive_year=2021"
    )


def test_load_overwrites_only_year_partitions_with_new_rows(spark, warehouse):
    def load_batch(*year_lines: tuple[int, str]) -> None:
        parse.land_files(
            warehouse,
            make_files_df(
                spark,
                *[(year, "x.dat", make_text_file(text)) for year, text in year_lines],
            ),
        )

    load_batch(
        (2019, line(property_id="a")),
        (2020, line(property_id="b")),
        (2021, line(property_id="c")),
    )
    load_batch((2020, line(property_id="new")), (2021, "B;short"))
    external_df = spark.table(warehouse.sql_name(parse.YEARLY_TABLE))
    assert_rows_equal(
        external_df.select("archive_year", "property_id"),
        [(2019, "a"), (2020, "new"), (2021, "c")],
    )
    audit_df = warehouse.read(audit.FILE_AUDIT_TABLE).select(
        "run_id", "archive_year", "status"
    )
    first_run = [(1, year, "ok") for year in (2019, 2020, 2021)]
    assert_rows_equal(
        audit_df, [*first_run, (2, 2020, "ok"), (2, 2021, "short_record")]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_parse_handles_large_files_and_skip_lists(
    spark, awkward_dir, configure, monkeypatch
):
    monkeypatch.setattr(parse, "LINES_PER_BLOCK", 20)
    monkeypatch.setattr(parse, "LINES_PER_RUN", 4)
    configure({"spark.sql.ansi.enabled": "false"})
    expected = brute_force.parse_files(
        brute_force.gathered(read_rows(awkward_dir, "record_files"))
    )
    assert_records_equal(queries.parse_record_files(spark, awkward_dir), expected)


def test_quarantine_preserves_raw_bytes_and_loads_valid_lines(spark, warehouse):
    content = (
        b"\xef\xbb\xbf"
        + make_text_file(line(street_name="CAFÉ RD"), "")
        + b"C;\xc3\x28\xff\rB;cut"
    )
    report_df = quarantine.load_by_line(
        warehouse, make_files_df(spark, (2020, "x.dat", content))
    )
    assert_rows_equal(
        report_df,
        [("1", 3, 2020, "bad_encoding", 1), ("1", 4, 2020, "short_record", 1)],
    )
    assert_rows_equal(
        warehouse.read(parse.QUARANTINE_TABLE).select("raw_bytes"),
        [(b"C;\xc3\x28\xff",), (b"B;cut",)],
    )
    valid_df = parse.read_landed_sales(warehouse).select("street_name", "contract_date")
    assert_rows_equal(valid_df, [("CAFÉ RD", datetime(2020, 1, 15))])
