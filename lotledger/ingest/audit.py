"""Validation and auditing of record files before parsing.

One invalid line rejects the whole file, since a corrupt file may be incomplete.
Lines are validated map-side, so only one small row per file is shuffled.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import is_oversized
from lotledger.ingest import layout
from lotledger.schemas import INT, LONG, STRING, schema
from lotledger.sources.record_files import (
    explode_file_lines,
    get_canonical_file_ids,
    lines_before,
)
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_AUDIT_TABLE = "file_audit"
REJECTED_FILES_TABLE = "rejected_files"
AUDIT_SCHEMA = schema(
    file_id=STRING,
    archive_year=INT,
    path=STRING,
    status=STRING,
    **dict.fromkeys(
        ("sale_lines", "loaded_rows", "quarantined_lines", "size_bytes"), LONG
    ),
)

# Validation error codes in descending order of severity, followed by the other file statuses.
BAD_ENCODING, SHORT_RECORD, BAD_NUMBER = FAULTS = (
    "bad_encoding",
    "short_record",
    "bad_number",
)
OK, EMPTY, REPLACED = "ok", "empty", "replaced"


def validate_lines(files: DataFrame, error_codes: Sequence[str] = FAULTS) -> DataFrame:
    """Explode files into lines and add `is_sale`, `is_kept` and `fault`, the first of `error_codes` that applies."""
    lines = explode_file_lines(files).withColumns(
        {"is_sale": layout.is_sale(), "is_kept": layout.is_kept()}
    )
    has_overflow = is_oversized(layout.extract_field("land_area_sqm")) | is_oversized(
        layout.extract_field("sale_price")
    )
    error_conditions = {
        BAD_ENCODING: ~F.is_valid_utf8("line"),
        SHORT_RECORD: F.col("is_sale") & layout.is_truncated(),
        BAD_NUMBER: F.col("is_kept") & has_overflow,
    }
    return lines.withColumn(
        "fault",
        F.coalesce(*[F.when(error_conditions[code], code) for code in error_codes]),
    )


def validate_files(
    files: DataFrame, error_codes: Sequence[str] = FAULTS, by_line: bool = False
) -> DataFrame:
    """Return one row per record file with `status`, `sale_lines`, `loaded_rows`, `quarantined_lines` and `size_bytes`.

    An invalid file loads no rows unless `by_line` is set, in which case only its invalid lines are quarantined.
    """
    is_first_line = F.col("line_no") == lines_before(files) + 1
    severity_order = F.lit(list(error_codes))
    file_stats = (
        validate_lines(files.withColumn("size_bytes", F.length("content")), error_codes)
        .groupBy("file_id", "archive_year", "path")
        .agg(
            F.get(
                severity_order,
                F.min(F.array_position(severity_order, F.col("fault"))).cast("int") - 1,
            ).alias("fault"),
            F.count("fault").alias("faulty"),
            F.count_if("is_sale").alias("sales"),
            F.count_if(F.col("is_kept") & F.isnull("fault")).alias("sound"),
            F.sum(F.when(is_first_line, F.col("size_bytes"))).alias("size_bytes"),
        )
    )
    status = F.coalesce("fault", F.when(F.col("sound") > 0, OK).otherwise(EMPTY))
    return file_stats.select(
        "file_id",
        "archive_year",
        "path",
        status.alias("status"),
        F.when(status != BAD_ENCODING, F.col("sales")).alias("sale_lines"),
        F.when((status == OK) | by_line, F.col("sound"))
        .otherwise(0)
        .alias("loaded_rows"),
        (F.col("faulty") * int(by_line)).alias("quarantined_lines"),
        "size_bytes",
    )


def audit_delivery(
    files: DataFrame, error_codes: Sequence[str] = FAULTS, by_line: bool = False
) -> DataFrame:
    """Run `validate_files` and mark files superseded by another of the same name as 'replaced', with no rows loaded."""
    validated = validate_files(files, error_codes, by_line)
    replaced_values = {"status": REPLACED, "loaded_rows": 0, "quarantined_lines": 0}
    overrides = {
        col_name: F.when(F.col("gathered"), F.col(col_name)).otherwise(value)
        for col_name, value in replaced_values.items()
    }
    canonical_ids = get_canonical_file_ids(files).withColumn("gathered", F.lit(True))
    return (
        validated.join(canonical_ids, "file_id", "left")
        .withColumns(overrides)
        .select(*validated.columns)
    )


def get_rejected_files(audit: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the error code as `reason`."""
    rejected = audit.filter(F.col("status").isin(*FAULTS))
    return rejected.select(
        "file_id", "archive_year", "path", F.col("status").alias("reason")
    )


def stored_file_id() -> Column:
    """Cast `file_id` to a string for the audit tables, since the ID type varies by source."""
    return F.col("file_id").cast("string")


def get_next_run_id(warehouse: Warehouse, prefix: str = "") -> int:
    """Return the run ID for the next audit."""
    return warehouse.last_number(prefix + FILE_AUDIT_TABLE, "run_id") + 1


def read_audit(warehouse: Warehouse, run_id: int) -> DataFrame:
    """Read the audit results for one run."""
    return warehouse.read_numbered(FILE_AUDIT_TABLE, AUDIT_SCHEMA, "run_id", [run_id])


def store_audit(
    warehouse: Warehouse, audit: DataFrame, prefix: str = "", run_id: int | None = None
) -> DataFrame:
    """Append a run's results to the audit table and its invalid files to the rejected files table.

    `prefix` namespaces the tables per job, and `run_id` defaults to the next available ID. Returns
    the run's audit results, read back from storage.
    """
    if run_id is None:
        run_id = get_next_run_id(warehouse, prefix)
    stored = warehouse.append(
        prefix + FILE_AUDIT_TABLE,
        audit.withColumn("file_id", stored_file_id()),
        "run_id",
        run_id,
    )
    warehouse.append(
        prefix + REJECTED_FILES_TABLE, get_rejected_files(stored), "run_id", run_id
    )
    return stored


def log_audit(audit: DataFrame) -> dict[int, int]:
    """Log file and row counts per archive year, and return the row count for each year that has rows to load."""
    yearly_stats = audit.groupBy("archive_year").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("status") == REPLACED).alias("replaced"),
        F.count_if(F.col("status").isin(*FAULTS)).alias("rejected"),
        F.sum("loaded_rows").alias("loaded_rows"),
    )
    summary = sorted(yearly_stats.collect())
    for row in summary:
        level = logging.WARNING if row.rejected else logging.INFO
        log.log(level, "%d: %d files, %d replaced, %d rejected, %d rows to load", *row)
    return {row.archive_year: row.loaded_rows for row in summary if row.loaded_rows}
