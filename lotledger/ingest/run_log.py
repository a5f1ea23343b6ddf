"""Log per-file metrics for each ingest run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import exact_amount
from lotledger.ingest import audit
from lotledger.ingest.layout import CONVERTED_FIELDS
from lotledger.ingest.ledger import Ledger
from lotledger.ingest.parse import LANDED_SALES_SCHEMA, YEARLY_TABLE
from lotledger.schemas import INT, LONG, STRING, schema
from lotledger.sources.warehouse import Warehouse

RUN_LOG_TABLE = "ingest_run_log"

FAILURE_COLUMNS = tuple(f"failed_{name}" for name in CONVERTED_FIELDS)
COUNT_COLUMNS = (
    "sale_lines",
    "parsed_rows",
    "inserted_rows",
    "quarantined_lines",
    *FAILURE_COLUMNS,
    "size_bytes",
)
RUN_LOG_SCHEMA = schema(
    run_id=INT,
    file_id=STRING,
    archive_year=INT,
    file_name=STRING,
    status=STRING,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
)


def log_run(
    ledger: Ledger, run_id: int, years: Sequence[int], baseline_load_id: int
) -> None:
    """Append a log row for each canonical file audited in a run whose `years` were merged after `baseline_load_id`.

    Row counts come from the stored yearly datasets and ledger rather than the audit's expected
    counts. Log rows from earlier runs are preserved.
    """
    warehouse = ledger.warehouse
    parsed_df = warehouse.read(YEARLY_TABLE, LANDED_SALES_SCHEMA).filter(
        F.col("archive_year").isin(list(years))
    )
    inserted_df = ledger.inserted_since(baseline_load_id).select("file_id", "load_id")
    failure_aggs = [
        F.sum(F.getbit("failed_fields", F.lit(bit))).alias(name)
        for bit, name in enumerate(FAILURE_COLUMNS)
    ]
    counts_df = (
        parsed_df.select("file_id", "failed_fields")
        .unionByName(inserted_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.count("failed_fields").alias("parsed_rows"),
            F.count("load_id").alias("inserted_rows"),
            *failure_aggs,
        )
    )
    file_metrics_df = (
        audit.read_audit(warehouse, run_id)
        .filter(F.col("status") != audit.REPLACED)
        .withColumn("file_name", F.substring_index("path", "/", -1))
        .join(counts_df, "file_id", "left")
        .fillna(0, ["parsed_rows", "inserted_rows", *FAILURE_COLUMNS])
    )
    warehouse.append(
        RUN_LOG_TABLE,
        file_metrics_df.select(*RUN_LOG_SCHEMA.names[1:]),
        "run_id",
        run_id,
    )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read the log of all runs."""
    return warehouse.read(RUN_LOG_TABLE, RUN_LOG_SCHEMA)


def summarise_ingestion_by_year(ledger: Ledger) -> DataFrame:
    """Sum the bytes, lines and rows ingested across all logged runs, and the sale value inserted, per archive year."""
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("sale_lines", "parsed_rows", "inserted_rows")
    ]
    log_by_year = read_run_log(ledger.warehouse).groupBy("archive_year")
    inserted_value_df = (
        ledger.stored()
        .groupBy("archive_year")
        .agg(F.sum(exact_amount("sale_price")).alias("inserted_value"))
    )
    return log_by_year.agg(F.sum("size_bytes").alias("unpacked_bytes"), *sum_aggs).join(
        inserted_value_df, "archive_year", "left"
    )
