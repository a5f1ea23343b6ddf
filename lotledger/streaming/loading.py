"""Streaming ingestion that applies the same rules as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.keys import row_key
from lotledger.ingest import audit
from lotledger.ingest.ledger import LEDGER_TABLE, Ledger
from lotledger.ingest.parse import filter_accepted_lines, parse_lines
from lotledger.schemas import INT, LONG, SALE_TYPES, STRING, schema
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming.runner import start

LANDING_TABLE = "landed_record_sales"
STREAMED_YEARS_TABLE = "streamed_years"
AUDIT_PREFIX = "landing_"
LANDED_SALES_SCHEMA = schema(
    file_id=LONG, archive_year=INT, unique_row_id=STRING, **SALE_TYPES
)


def land_record_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate and parse a stream of whole record files into a landing table, with row keys and a separate audit.

    Each micro-batch writes its own partition of every table, so a replay overwrites rather than duplicates rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_df = audit.store_audit(
            warehouse, audit.validate_files(batch_df), AUDIT_PREFIX, batch_id
        )
        sales = parse_lines(
            filter_accepted_lines(batch_df, audit_df), audit.log_audit(audit_df)
        )
        keyed_sales = sales.withColumn("unique_row_id", row_key())
        warehouse.append(
            LANDING_TABLE,
            keyed_sales.select(*LANDED_SALES_SCHEMA.names),
            "batch_id",
            batch_id,
        )

    return start(files, warehouse, LANDING_TABLE, write_batch, every=every)


def landed_record_sales(warehouse: Warehouse) -> DataFrame:
    """Read all sales written by `land_record_files`."""
    return warehouse.read(LANDING_TABLE, LANDED_SALES_SCHEMA)


def merge_yearly_sales(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of yearly sales into the ledger. Existing keys are skipped, so replays are idempotent.

    Each year must arrive in a single micro-batch: move its completed directory into the source directory,
    and do not limit files per trigger. The stream fails if a year arrives again with different rows, since
    the merge would drop rows in the second part that share a key with the first.
    """
    ledger = Ledger(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _validate_complete_years(warehouse, batch_df, batch_id)
        ledger.merge(batch_df)

    return start(sales, warehouse, LEDGER_TABLE, write_batch, every=every)


def _validate_complete_years(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> None:
    """Record each year's row count and checksum, raising ValueError if they differ from an earlier micro-batch."""
    checksum = F.sum(F.xxhash64(*SALE_TYPES).cast("decimal(38,0)")).alias("checksum")
    year_stats = batch_df.groupBy("archive_year").agg(
        F.count("*").alias("row_count"), checksum
    )
    materialized_stats = warehouse.spark.createDataFrame(year_stats.toArrow())
    previous_stats = {
        row.archive_year: row
        for row in warehouse.read(
            STREAMED_YEARS_TABLE, materialized_stats.schema
        ).collect()
    }
    if split_years := sorted(
        row.archive_year
        for row in materialized_stats.collect()
        if previous_stats.get(row.archive_year, row) != row
    ):
        raise ValueError(
            f"The archive years {split_years} have arrived in parts; a year must be merged whole."
        )
    warehouse.append(
        STREAMED_YEARS_TABLE, materialized_stats.coalesce(1), "batch_id", batch_id
    )
