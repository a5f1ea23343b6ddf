"""Ingest jobs that read tables from a data directory and write any output to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.data_folder import open_temp_ledger
from lotledger.ingest import audit, diagnostics, exports, parse, quarantine, unpacking
from lotledger.ingest.ledger import list_archive_years
from lotledger.ingest.reconciliation import reconcile_load
from lotledger.ingest.run_log import read_run_log
from lotledger.plans.ingest import ingest_files
from lotledger.schemas import YEARLY_SALES
from lotledger.sources.record_files import resolve_duplicate_files
from lotledger.sources.tables import read_table
from lotledger.sources.warehouse import Warehouse


def _numbered(df: DataFrame) -> DataFrame:
    """Cast `file_id` to long. The warehouse stores file IDs as strings, but data directories use numeric IDs."""
    return df.withColumn("file_id", F.col("file_id").cast("long"))


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the nested archives, along with any unreadable archives."""
    return unpacking.expand_archives(
        Warehouse.temporary(spark), read_table(spark, data_dir, "sale_archives")
    )


def record_file_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the canonical record file for each file name and year, and the duplicates it supersedes."""
    files_df = read_table(spark, data_dir, "record_files").withColumn(
        "size_bytes", F.length("content").cast("long")
    )
    return resolve_duplicate_files(files_df).select(
        "file_id",
        "archive_year",
        "file_name",
        "size_bytes",
        "gathered",
        "gathered_file_id",
    )


def record_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical file's audit status and its row counts before and after parsing."""
    files_df = read_table(spark, data_dir, "record_files")
    audit_df = audit.store_audit(
        Warehouse.temporary(spark), audit.audit_delivery(files_df)
    )
    canonical_df = audit_df.filter(F.col("status") != audit.REPLACED)
    return _numbered(
        canonical_df.select(
            "file_id", "archive_year", "path", "status", "sale_lines", "loaded_rows"
        )
    )


def parse_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid record files and return the typed sales read back from the yearly datasets."""
    warehouse = Warehouse.temporary(spark)
    parse.land_files(warehouse, read_table(spark, data_dir, "record_files"))
    return _numbered(
        warehouse.read(parse.YEARLY_TABLE, parse.LANDED_SALES_SCHEMA).select(
            "file_id", *YEARLY_SALES.names
        )
    )


def record_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line with the number of sales still loaded from its record file."""
    return _numbered(
        quarantine.load_by_line(
            Warehouse.temporary(spark), read_table(spark, data_dir, "record_files")
        )
    )


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file metrics for two runs: the first rejects invalid files, the second quarantines invalid lines."""
    warehouse = Warehouse.temporary(spark)
    files_df = read_table(spark, data_dir, "record_files")
    ingest_files(warehouse, files_df)
    ingest_files(warehouse, files_df, quarantine=True)
    return (
        _numbered(read_run_log(warehouse))
        .withColumnRenamed("run_id", "run_no")
        .drop("size_bytes")
    )


def conversion_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values and conversion failures per typed field and year."""
    return diagnostics.summarise_conversion_errors(
        read_table(spark, data_dir, "record_files")
    )


def description_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which property descriptions are loaded or filtered out, per year."""
    return diagnostics.summarise_description_filter(
        read_table(spark, data_dir, "record_files")
    )


def lenient_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the record files to yearly CSV, with text and numbers as published."""
    return exports.export_lenient_csv(
        Warehouse.temporary(spark), read_table(spark, data_dir, "record_files")
    )


def unix_time_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the yearly sales with Unix timestamps and return the rows read back from the CSV."""
    return exports.export_unix_times(
        Warehouse.temporary(spark), read_table(spark, data_dir, "yearly_sales")
    )


def yearly_folder_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the latest year of record files and return the external table of yearly sales."""
    warehouse = Warehouse.temporary(spark)
    parse.land_sales(warehouse, read_table(spark, data_dir, "yearly_sales"))
    files_df = read_table(spark, data_dir, "record_files")
    (latest_year,) = files_df.agg(F.max("archive_year")).first()
    parse.land_files(warehouse, files_df.filter(F.col("archive_year") == latest_year))
    return spark.table(warehouse.sql_name(parse.YEARLY_TABLE)).select(
        *YEARLY_SALES.names
    )


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly batches into the ledger and return its rows."""
    ledger = open_temp_ledger(spark, data_dir)
    ledger.merge(read_table(spark, data_dir, "yearly_sales"))
    return ledger.rows()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's row counts across its landed dataset, its keyed batch and the ledger."""
    ledger = open_temp_ledger(spark, data_dir)
    sales_df = read_table(spark, data_dir, "yearly_sales")
    baseline_load_id = ledger.last_load()
    parse.land_sales(ledger.warehouse, sales_df)
    ledger.merge_landed(list_archive_years(sales_df))
    return reconcile_load(ledger, baseline_load_id)


def ledger_partition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the ledger by contract year and return its control totals."""
    return exports.partition_ledger(
        Warehouse.temporary(spark), read_table(spark, data_dir, "sale_ledger")
    )
