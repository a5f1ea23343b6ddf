"""End-to-end CLI tests, from zip files on disk to published reports."""

from pathlib import Path

import pytest

from lotledger.catalog import discover_queries
from lotledger.cli import main
from lotledger.ingest import exports
from lotledger.ingest.parse import QUARANTINE_TABLE
from lotledger.ingest.reconciliation import RECONCILIATION_TABLE
from lotledger.learning.backtests import VOLUME_FORECAST_TABLE
from lotledger.models import incremental, publish
from lotledger.models.live_view import STAGING_VIEW
from lotledger.plans.reports import REPORTS
from lotledger.session import build_session
from lotledger.sql_files import load_sql, list_sql_names
from lotledger.streaming import monitors
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.samples import line, make_text_file, make_zip


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_pipeline_end_to_end(spark, run, warehouse, tmp_path, caplog):
    weekly_zip = make_zip(
        ("x.DAT", make_text_file(line(), line(property_id="2", sale_price="600000")))
    )
    write_file(tmp_path / "zips/2020.ZIP", make_zip(("week.zip", weekly_zip)))
    write_file(tmp_path / "zips/2021.zip", b"a made-up error page")
    write_file(
        tmp_path / "late/a/y.dat",
        make_text_file(line(sale_price="900000", processed_datetime="20220101 00:00")),
    )
    write_file(tmp_path / "late/z.dat", make_text_file("B;cut"))
    header = "POSTCODE,GCCSA_CODE_2021,GCCSA_NAME_2021,RATIO_FROM_TO"
    header += ",INDIV_TO_REGION_QLTY_INDICATOR,OVERALL_QUALITY_INDICATOR,BMOS_NULL_FLAG"
    write_file(
        tmp_path / "regions.csv",
        make_text_file(header, "2000,1GSYD,Greater Sydney,1,,,"),
    )
    write_file(
        tmp_path / "councils.csv", make_text_file("lga_code,lga_name", "001,First")
    )

    assert run("ingest", "--archives", tmp_path / "zips") == 0
    lookup_args = (
        "--regions",
        tmp_path / "regions.csv",
        "--councils",
        tmp_path / "councils.csv",
    )
    assert run("build", *lookup_args, "--accept-staged-types") == 0
    assert_rows_equal(warehouse.read(publish.DIM_LGA), [("001", "First", True)])
    assert run("refresh") == 0
    publish.read_staging(warehouse)
    assert "behind the ledger" not in caplog.text

    assert (
        run(
            "ingest",
            "--record-files",
            2022,
            tmp_path / "late",
            "--years",
            2022,
            2024,
            "--quarantine",
        )
        == 0
    )
    assert_rows_equal(
        spark.sql(f"SELECT sale_price FROM {warehouse.sql_name(STAGING_VIEW)}"),
        [(600_000,), (900_000,)],
    )
    assert_rows_equal(
        warehouse.read(QUARANTINE_TABLE).select("raw_bytes"), [(b"B;cut",)]
    )
    assert run("compact") == 0
    assert_rows_equal(
        warehouse.read(RECONCILIATION_TABLE), [(2022, 1, 1, 1, 0, 0, 1, 3, True)]
    )
    for options, median in ((), 700_000.0), (("--live",), 750_000.0):
        assert run("report", "--only", "median_price_by_region", *options) == 0
        expected = [
            (2020, "Greater Sydney", property_type, 2, median)
            for property_type in ("HOUSE", "ALL")
        ]
        assert_rows_equal(warehouse.read("median_price_by_region"), expected)
    assert "behind the ledger" in caplog.text
    assert run("refresh", "--compact") == 0
    assert (
        "Join"
        not in incremental.get_staging_table(warehouse)
        .rows()
        ._jdf.queryExecution()
        .toString()
    )

    for options in (
        ["--unix-times"],
        ["--by-contract-year"],
        ["--lenient-csv", 2022, tmp_path / "late"],
    ):
        assert run("export", *options) == 0
    assert (
        warehouse.read(exports.UNIX_TIME_TABLE).count()
        == warehouse.read(exports.LEDGER_BY_YEAR).count()
        == 3
    )
    assert warehouse.has(f"{exports.LENIENT_CSV}/archive_year=2022")
    assert_rows_equal(
        discover_queries()["dedup_funnel"](spark, warehouse.root),
        [(2020, 3, 3, 2, 1 / 3)],
    )

    assert run("train", "volume", "--before", 2021) == 0
    assert (
        warehouse.read(VOLUME_FORECAST_TABLE).filter("year(month) = 2021").count() == 12
    )


def test_failed_check_sets_exit_code_without_blocking_reports(
    run, warehouse, awkward_dir
):
    def get_table_path(name: str) -> str:
        return f"{awkward_dir}/{name}.parquet"

    assert (
        run(
            "build",
            "--ledger",
            get_table_path("sale_ledger"),
            "--regions",
            get_table_path("postcode_regions"),
        )
        == 1
    )
    lookup_args = (
        "--areas",
        get_table_path("postcode_areas"),
        "--councils",
        get_table_path("lga_names"),
    )
    assert run("report", *lookup_args, "--years", 2001, 2024) == 0
    assert all(map(warehouse.has, REPORTS))
    for name in sorted(REPORTS.keys() & list_sql_names()):
        assert_matches_sql(warehouse.read(name), load_sql(name), awkward_dir)


def test_stream_processes_available_files(run, warehouse, awkward_dir, tmp_path):
    write_file(
        tmp_path / "inbox/delivery/first.parquet",
        Path(awkward_dir, "yearly_sales.parquet").read_bytes(),
    )
    assert run("stream", "quality", "--inbox", tmp_path / "inbox") == 0
    assert_matches_sql(
        monitors.read_quality_counters(warehouse),
        load_sql("stream_quality_counters"),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "command",
    ["refresh", "report", "export --unix-times", "build --regions unread.csv"],
)
def test_missing_warehouse_is_not_treated_as_empty(run, command):
    with pytest.raises(SystemExit, match="There is no"):
        run(*command.split())


def test_session_defaults_do_not_override_existing_config(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "7m"})
    assert build_session() is spark
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "7m"
    assert spark.conf.get("spark.sql.session.timeZone") == "Australia/Sydney"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "dominant_region",
                "--data",
                awkward_dir,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), load_sql("dominant_region"), awkward_dir
    )
