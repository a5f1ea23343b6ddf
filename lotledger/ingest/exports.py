"""Export sales in the formats required by downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.measures import exact_amount
from lotledger.functions.times import unix_time
from lotledger.ingest import audit, layout
from lotledger.ingest.parse import filter_accepted_lines, parse_lines
from lotledger.schemas import TIME_COLUMNS, YEARLY_SALES
from lotledger.sources.csv_files import write_csv
from lotledger.sources.warehouse import Warehouse, clustered

LENIENT_FAULTS = (audit.BAD_ENCODING, audit.SHORT_RECORD)

LENIENT_CSV = "lenient_sales_csv"
UNIX_TIME_TABLE = "unix_time_sales"
UNIX_TIME_CSV = "unix_time_sales_csv"
LEDGER_BY_YEAR = "ledger_by_year"


def export_lenient_csv(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Export record files to yearly CSV with text and numbers as published, and return the rows read back.

    Irregular numeric values are tolerated, so a file is rejected only for bad encoding or truncated records.
    """
    audit_df = audit.store_audit(
        warehouse, audit.audit_delivery(files_df, LENIENT_FAULTS), "lenient_"
    )
    sales_df = parse_lines(
        filter_accepted_lines(files_df, audit_df),
        audit.log_audit(audit_df),
        layout.read_leniently,
    )
    return write_csv(
        sales_df.select(*YEARLY_SALES.names),
        warehouse.path(LENIENT_CSV),
        "archive_year",
    )


def export_unix_times(warehouse: Warehouse, sales_df: DataFrame) -> DataFrame:
    """Export yearly sales to Parquet and CSV with timestamps in Unix seconds, and return the CSV rows."""
    unix_time_df = clustered(sales_df, "archive_year").withColumns(
        {name: unix_time(F.col(name)) for name in TIME_COLUMNS}
    )
    # The Parquet output is already clustered by year, so writing the CSV from it avoids another shuffle.
    stored_df = warehouse.replace_partitions(
        UNIX_TIME_TABLE, unix_time_df, "archive_year"
    )
    return write_csv(stored_df, warehouse.path(UNIX_TIME_CSV), "archive_year")


def partition_ledger(warehouse: Warehouse, ledger_df: DataFrame) -> DataFrame:
    """Write the ledger partitioned by contract year to allow partition pruning, and return control totals."""
    clustered_df = clustered(
        ledger_df.select("*", contract_year("contract_year")), "contract_year"
    )
    return (
        warehouse.replace(LEDGER_BY_YEAR, clustered_df, "contract_year")
        .groupBy("contract_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("unique_row_id").alias("distinct_keys"),
            F.sum(exact_amount("sale_price")).alias("total_price"),
            F.to_date(F.min("contract_date")).alias("first_contract"),
            F.to_date(F.max("contract_date")).alias("last_contract"),
        )
    )
