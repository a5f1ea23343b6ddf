"""Command-line interface: `python -m lotledger COMMAND`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger import schemas
from lotledger.catalog import discover_queries
from lotledger.functions.classify import PROPERTY_TYPES
from lotledger.ingest import exports
from lotledger.ingest.compaction import TARGET_FILE_BYTES, compact_ledger
from lotledger.ingest.ledger import LEDGER_TABLE, Ledger
from lotledger.ingest.parse import YEARLY_TABLE, read_landed_sales
from lotledger.ingest.reconciliation import reconcile_load
from lotledger.learning import backtests
from lotledger.models import incremental, publish
from lotledger.models.live_view import publish_staging_view
from lotledger.plans.build import build_models, build_star
from lotledger.plans.ingest import (
    ingest_archive_folder,
    ingest_archives,
    ingest_files,
    ingest_sales,
)
from lotledger.plans.reports import (
    REPORTS,
    ReportContext,
    publish_reports,
    get_report_year_range,
)
from lotledger.quality.checks import log_outcomes
from lotledger.quality.suite import DOCUMENTED_TYPES, model_checks
from lotledger.session import build_session
from lotledger.sources.csv_files import read_lookup_csv
from lotledger.sources.record_files import read_record_folder
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming import loading, monitors

# Maps each streaming job to its start function and the schema of its Parquet source.
STREAMS = {
    "record-files": (loading.land_record_files, schemas.RECORD_FILES),
    "ledger": (loading.merge_yearly_sales, schemas.YEARLY_SALES),
    "current-sales": (monitors.track_current_sales, schemas.SALE_LEDGER),
    "monthly-volume": (monitors.track_monthly_volume, schemas.SALE_LEDGER),
    "quality": (monitors.track_quality, schemas.YEARLY_SALES),
}
LEARNERS = {
    "prices": backtests.value_recent_sales,
    "vacant-land": backtests.score_recent_sales,
    "volume": backtests.forecast_past_year,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a load does not balance or a check fails as an error."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    if args.command == "query":
        return _query(spark, args)
    return args.run(Warehouse(spark, args.warehouse, args.database), args)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> int:
    spark, ledger = warehouse.spark, Ledger(warehouse)
    if args.start_from:
        ledger.start_from(_read_input(spark, args.start_from, schemas.SALE_LEDGER))
    previous_load_id = ledger.last_load()
    options = {"years": args.years, "quarantine": args.quarantine}
    if args.archives:
        ingest_archive_folder(warehouse, args.archives, redo=args.redo, **options)
    elif args.archive_table:
        ingest_archives(
            warehouse,
            _read_input(spark, args.archive_table, schemas.SALE_ARCHIVES),
            redo=args.redo,
            **options,
        )
    elif args.record_files:
        ingest_files(
            warehouse, _read_record_files(spark, *args.record_files), **options
        )
    else:
        ingest_sales(
            warehouse,
            _read_input(spark, args.yearly_sales, schemas.YEARLY_SALES),
            args.years,
        )
    publish_staging_view(ledger)
    report = reconcile_load(ledger, previous_load_id, args.years)
    report.orderBy("archive_year").show(100)
    return int(not report.filter("NOT balanced").isEmpty())


def _build(warehouse: Warehouse, args: argparse.Namespace) -> int:
    spark = warehouse.spark
    ledger = (
        _read_input(spark, args.ledger, schemas.SALE_LEDGER)
        if args.ledger
        else _open_ledger(warehouse).rows()
    )
    checks = model_checks(
        PROPERTY_TYPES if args.accept_staged_types else DOCUMENTED_TYPES
    )
    build = build_models(
        warehouse,
        ledger,
        _read_input(spark, args.regions, schemas.POSTCODE_REGIONS),
        checks,
    )
    if not args.ledger:
        publish.record_staging_build(warehouse, _open_ledger(warehouse).last_load())
    if args.councils:
        build_star(
            warehouse,
            build.models[publish.STAGE_SALES],
            _read_input(spark, args.councils, schemas.LGA_NAMES),
        )
    build.summary().show()
    return int(bool(log_outcomes(build.outcomes)))


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    ledger = _open_ledger(warehouse)
    incremental.refresh_staging(ledger)
    incremental.refresh_properties(ledger)
    if args.compact:
        incremental.get_staging_table(warehouse).compact()
        incremental.get_property_table(warehouse).compact()
    return 0


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> int:
    compact_ledger(_open_ledger(warehouse), args.file_mb * 2**20).orderBy(
        "contract_year"
    ).show(300)
    return 0


def _report(warehouse: Warehouse, args: argparse.Namespace) -> int:
    _require_table(warehouse, publish.STAGE_SALES, made_by="build")
    sales = (
        incremental.refresh_staging(_open_ledger(warehouse))
        if args.live
        else publish.read_staging(warehouse)
    )
    context = ReportContext(
        sales=sales,
        regions=warehouse.read(publish.REGION_LOOKUP),
        areas=_read_input(warehouse.spark, args.areas, schemas.POSTCODE_AREAS),
        council_names=_read_input(warehouse.spark, args.councils, schemas.LGA_NAMES),
        years=args.years or get_report_year_range(sales),
    )
    publish_reports(warehouse, context, args.only)
    return 0


def _train(warehouse: Warehouse, args: argparse.Namespace) -> int:
    _require_table(warehouse, publish.STAGE_SALES, made_by="build")
    LEARNERS[args.model](
        warehouse, publish.read_staging(warehouse), args.before, args.years
    )
    return 0


def _export(warehouse: Warehouse, args: argparse.Namespace) -> int:
    if args.lenient_csv:
        exports.export_lenient_csv(
            warehouse, _read_record_files(warehouse.spark, *args.lenient_csv)
        )
    elif args.unix_times:
        _require_table(warehouse, YEARLY_TABLE, made_by="ingest")
        exports.export_unix_times(warehouse, read_landed_sales(warehouse))
    else:
        exports.partition_ledger(warehouse, _open_ledger(warehouse).rows()).orderBy(
            "contract_year"
        ).show(300)
    return 0


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> int:
    start_stream, schema = STREAMS[args.job]
    input_stream = warehouse.spark.readStream.schema(schema).parquet(
        args.inbox, recursiveFileLookup=True
    )
    start_stream(warehouse, input_stream, args.every).awaitTermination()
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)
    return 0


def _require_table(warehouse: Warehouse, table: str, made_by: str) -> None:
    """Exit if a table is missing, so a mistyped warehouse path is not treated as an empty warehouse."""
    if not warehouse.has(table):
        raise SystemExit(f"There is no {warehouse.path(table)}; run `{made_by}` first.")


def _open_ledger(warehouse: Warehouse) -> Ledger:
    _require_table(warehouse, LEDGER_TABLE, made_by="ingest")
    return Ledger(warehouse)


def _read_input(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV input, or return an empty DataFrame if `path` is None."""
    if path is None:
        return spark.createDataFrame([], schema)
    return (
        read_lookup_csv(spark, path, schema)
        if path.endswith(".csv")
        else spark.read.schema(schema).parquet(path)
    )


def _read_record_files(spark: SparkSession, year: str, folder: str) -> DataFrame:
    return read_record_folder(spark, folder, int(year))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotledger", description="Property-sale records on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or the local machine",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the tables"
        )
        subparser.add_argument(
            "--database", help="name under which the catalog lists the tables"
        )
        return subparser

    ingest = add_command(
        "ingest", _ingest, "load deliveries into the ledger and reconcile the load"
    )
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--archives",
        metavar="FOLDER",
        help="zip files of any size, named after their year",
    )
    source.add_argument("--archive-table", metavar="PARQUET", help="archives as rows")
    source.add_argument(
        "--record-files",
        nargs=2,
        metavar=("YEAR", "FOLDER"),
        help="one year's unpacked files",
    )
    source.add_argument(
        "--yearly-sales", metavar="PARQUET", help="sales that are parsed already"
    )
    ingest.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="archive years to load",
    )
    ingest.add_argument(
        "--start-from",
        metavar="PARQUET",
        help="ledger to take over if the warehouse has none",
    )
    ingest.add_argument(
        "--redo",
        action="store_true",
        help="also unpack the archives that were loaded before",
    )
    ingest.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside faulty lines, not their whole files",
    )

    build = add_command("build", _build, "rebuild the models and run their checks")
    build.add_argument(
        "--regions", required=True, help="postcode-to-region lookup, Parquet or .csv"
    )
    build.add_argument(
        "--councils",
        help="council names, Parquet or .csv; adds the rest of the star schema",
    )
    build.add_argument(
        "--ledger", metavar="PARQUET", help="by default the warehouse's own"
    )
    build.add_argument(
        "--accept-staged-types",
        action="store_true",
        help="accept the four types as staged",
    )

    refresh = add_command(
        "refresh", _refresh, "apply new ledger loads to the incrementally kept models"
    )
    refresh.add_argument(
        "--compact",
        action="store_true",
        help="take snapshots, which are cheaper to read",
    )

    compact = add_command(
        "compact", _compact, "merge the ledger's small files into large ones"
    )
    compact.add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES // 2**20, help="size to aim at"
    )

    report = add_command(
        "report", _report, "publish the market reports from the built models"
    )
    report.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        default=(),
        metavar="NAME",
        help="by default all",
    )
    report.add_argument(
        "--areas",
        help="postcode-to-area lookup, Parquet or .csv; without it no sale has an area",
    )
    report.add_argument("--councils", help="council names, Parquet or .csv")
    report.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="span of indexes and growth",
    )
    report.add_argument(
        "--live",
        action="store_true",
        help="refresh and read the incrementally kept sales",
    )

    train = add_command(
        "train",
        _train,
        "fit a model on the earlier years and judge it on the later ones",
    )
    train.add_argument("model", choices=LEARNERS)
    train.add_argument(
        "--before",
        type=int,
        required=True,
        metavar="YEAR",
        help="the first year to hold out",
    )
    train.add_argument(
        "--years",
        nargs=2,
        type=int,
        metavar=("FIRST", "LAST"),
        help="contract years; by default all",
    )

    export = add_command(
        "export", _export, "write copies of the sales for other consumers"
    )
    export_mode = export.add_mutually_exclusive_group(required=True)
    export_mode.add_argument(
        "--lenient-csv",
        nargs=2,
        metavar=("YEAR", "FOLDER"),
        help="record files as CSV, uncleaned",
    )
    export_mode.add_argument(
        "--unix-times", action="store_true", help="the yearly sales as CSV and Parquet"
    )
    export_mode.add_argument(
        "--by-contract-year",
        action="store_true",
        help="the ledger, partitioned by contract year",
    )

    stream = add_command(
        "stream",
        _stream,
        "keep a table up to date from a folder of arriving Parquet files",
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder to watch, with all folders in it"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    subparsers.add_parser("list", help="list the named queries")
    query = subparsers.add_parser(
        "query", help="run a named query over a folder of input tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    query.add_argument(
        "--output", help="a new folder for the result as Parquet; otherwise it is shown"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser
