"""Parse record files into typed sales and land them as one Parquet dataset per year."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest import audit, layout
from lotledger.operators.joins import anti_join_keys
from lotledger.schemas import INT, SALE_TYPES, STRING, YEARLY_SALES, schema
from lotledger.sources.record_files import explode_file_lines
from lotledger.sources.warehouse import Warehouse, clustered

YEARLY_TABLE = "yearly_sales"
QUARANTINE_TABLE = "quarantined_lines"

# Rows parsed by this module also record their source file and which fields failed conversion.
LANDED_SALES_SCHEMA = schema(
    archive_year=INT, **SALE_TYPES, file_id=STRING, failed_fields=INT
)

# Each year is parsed in blocks of about LINES_PER_BLOCK lines. Long files are spread
# across blocks in chunks of LINES_PER_RUN consecutive lines.
LINES_PER_BLOCK = 200_000
LINES_PER_RUN = 10_000


def filter_accepted_lines(files: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return sale lines with an allowed description from files marked 'ok' in `audit_df`, a stored audit of `files`."""
    return explode_file_lines(
        _exclude_files_by_status(files, audit_df, *audit.FAULTS, audit.REPLACED)
    ).filter(layout.is_kept())


def parse_lines(
    lines_df: DataFrame,
    row_counts_by_year: Mapping[int, int],
    parser: Callable[[DataFrame], DataFrame] = layout.read_for_ledger,
) -> DataFrame:
    """Parse accepted lines into sale columns, partitioned for writing by year. `row_counts_by_year` comes from the audit.

    The only shuffle happens before parsing, so it also reduces skew caused by long files.
    """
    num_blocks = math.ceil(
        max(row_counts_by_year.values(), default=1) / LINES_PER_BLOCK
    )
    block_id = F.pmod(
        F.xxhash64("file_id", F.floor(F.col("line_no") / LINES_PER_RUN)),
        F.lit(num_blocks),
    )
    return parser(
        lines_df.withColumn("_block", block_id).hint(
            "rebalance", "archive_year", "_block"
        )
    )


def land_files(
    warehouse: Warehouse, files: DataFrame, quarantine: bool = False
) -> list[int]:
    """Deduplicate, audit and parse record files, then overwrite the year partitions that receive rows.

    An invalid line rejects its whole file. With `quarantine`, only invalid lines are excluded, and their
    raw bytes are stored. Years with no incoming rows keep their existing data. Returns the years written.
    """
    warehouse.create(YEARLY_TABLE, YEARLY_SALES, "archive_year")
    audit_df = audit.store_audit(
        warehouse, audit.audit_delivery(files, by_line=quarantine)
    )
    row_counts_by_year = audit.log_audit(audit_df)
    files = files.withColumn("file_id", audit.stored_file_id())
    lines_df = (
        _quarantine_invalid_lines(warehouse, files, audit_df)
        if quarantine
        else filter_accepted_lines(files, audit_df)
    )
    sales_df = parse_lines(lines_df, row_counts_by_year).withColumn(
        "failed_fields", layout.failed_fields()
    )
    warehouse.replace_partitions(
        YEARLY_TABLE, sales_df.select(*LANDED_SALES_SCHEMA.names), "archive_year"
    )
    return list(row_counts_by_year)


def land_sales(warehouse: Warehouse, sales: DataFrame) -> None:
    """Write already parsed sales, overwriting their archive year partitions."""
    clustered_df = clustered(sales.select(*YEARLY_SALES.names), "archive_year")
    warehouse.replace_partitions(YEARLY_TABLE, clustered_df, "archive_year")


def read_landed_sales(warehouse: Warehouse) -> DataFrame:
    """Read all yearly datasets with the `YEARLY_SALES` schema."""
    return warehouse.read(YEARLY_TABLE, YEARLY_SALES)


def _exclude_files_by_status(
    files: DataFrame, audit_df: DataFrame, *statuses: str
) -> DataFrame:
    join_key = audit.stored_file_id().alias("_audited_as")
    excluded_keys_df = audit_df.filter(F.col("status").isin(*statuses)).select(join_key)
    return anti_join_keys(files.select("*", join_key), excluded_keys_df).drop(
        "_audited_as"
    )


def _quarantine_invalid_lines(
    warehouse: Warehouse, files: DataFrame, audit_df: DataFrame
) -> DataFrame:
    """Quarantine the deduplicated files' invalid lines under the audit's run ID, and return the valid, accepted lines."""
    lines_df = audit.validate_lines(
        _exclude_files_by_status(files, audit_df, audit.REPLACED)
    )
    invalid_df = lines_df.dropna(subset="fault").selectExpr(
        "file_id",
        "line_no",
        "archive_year",
        "fault AS reason",
        "binary(line) AS raw_bytes",
    )
    warehouse.append(
        QUARANTINE_TABLE,
        invalid_df,
        "run_id",
        warehouse.last_number(audit.FILE_AUDIT_TABLE, "run_id"),
    )
    return lines_df.filter("is_kept AND fault IS NULL")
