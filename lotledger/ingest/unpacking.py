"""Jobs that ingest zip archives. Corrupt archives are skipped and the rest are still processed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.parse import land_files
from lotledger.session import configured
from lotledger.sources import unzip
from lotledger.sources.archives import (
    get_intact_files,
    unpack_archives,
    unreadable_archives,
)
from lotledger.sources.record_files import is_record_file
from lotledger.sources.storage import materialize, scratch_folder
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNPACKED_FILES_TABLE = "unpacked_files"
UNREADABLE_ARCHIVES_TABLE = "unreadable_archives"

# Limit batch sizes: a row can hold megabytes, and Parquet and Arrow batches default to thousands of rows.
LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.block.size": str(32 * 2**20),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(unzip.BATCH_BYTES),
}


def expand_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Extract and store the archives' contents, and return a manifest with one row per file or unreadable archive."""
    with configured(warehouse.spark, LARGE_ROW_CONF):
        entries_df = warehouse.replace(UNPACKED_FILES_TABLE, unpack_archives(archives))
    files_df = get_intact_files(entries_df).select(
        "file_id.archive_id",
        "archive_year",
        "path",
        F.size("file_id.position").alias("depth"),
        F.length("content").cast("long").alias("size_bytes"),
        F.md5("content").alias("content_md5"),
        F.lit("ok").alias("status"),
    )
    unreadable_df = unreadable_archives(entries_df).withColumn(
        "status", F.lit(unzip.UNREADABLE)
    )
    return files_df.unionByName(unreadable_df, allowMissingColumns=True)


def land_archives(
    warehouse: Warehouse, archives: DataFrame, quarantine: bool = False
) -> list[int]:
    """Unpack archives of any size, land their record files, and return the years written.

    Unreadable archives are recorded in `UNREADABLE_ARCHIVES_TABLE`. The unpacked files are not retained.
    """
    with scratch_folder(warehouse.spark) as scratch_dir, configured(
        warehouse.spark, LARGE_ROW_CONF
    ):
        unpacked_df = unpack_archives(archives, scratch_dir)
        entries_df = materialize(
            unpacked_df.filter(is_record_file() | (F.col("kind") == unzip.UNREADABLE)),
            scratch_dir,
        )
        unreadable_df = unreadable_archives(entries_df).withColumn(
            "archive_id", F.col("archive_id").cast("string")
        )
        if unreadable_count := warehouse.append(
            UNREADABLE_ARCHIVES_TABLE, unreadable_df, "run_id"
        ).count():
            log.warning(
                "%d archives are unreadable; see %s",
                unreadable_count,
                warehouse.path(UNREADABLE_ARCHIVES_TABLE),
            )
        return land_files(warehouse, get_intact_files(entries_df), quarantine)
