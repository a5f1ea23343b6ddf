"""Line-level loading that quarantines invalid lines instead of rejecting whole files."""

from pyspark.sql import DataFrame

from lotledger.ingest.audit import get_next_run_id, read_audit
from lotledger.ingest.parse import QUARANTINE_TABLE, land_files
from lotledger.operators.joins import join_null_safe
from lotledger.schemas import INT, LONG, STRING, schema
from lotledger.sources.warehouse import Warehouse

INVALID_LINES_SCHEMA = schema(
    file_id=STRING, line_no=LONG, archive_year=INT, reason=STRING
)


def load_by_line(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    """Quarantine the deduplicated files' invalid lines as raw bytes, and land the sales from their valid lines.

    Returns one row per invalid line, with its `reason` and its file's `salvaged_rows` count.
    """
    run_id = get_next_run_id(warehouse)
    land_files(warehouse, files_df, quarantine=True)
    loaded_counts_df = read_audit(warehouse, run_id).selectExpr(
        "file_id", "loaded_rows AS salvaged_rows"
    )
    return join_null_safe(
        warehouse.read_numbered(
            QUARANTINE_TABLE, INVALID_LINES_SCHEMA, "run_id", [run_id]
        ),
        loaded_counts_df,
        ["file_id"],
    )
