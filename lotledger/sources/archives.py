"""Read and extract nested zip archives."""

import logging
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.joins import anti_join_keys
from lotledger.sources import storage, unzip

log = logging.getLogger(__name__)

# Serialize the unzip module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

# Spark loads archives up to this size as a single value. Larger ones are read from storage, member by member.
WHOLE_ARCHIVE_BYTES = 128 * 2**20
# Size limit for loading a whole member into memory. Applies only when a scratch directory is given.
ENTRY_BYTES = 8 * 2**20

# Matches four leading digits, or a 19xx/20xx year with no adjacent digits.
YEAR_IN_NAME = r"^\d{4}|(?<!\d)(?:19|20)\d\d(?!\d)"


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zip files under `folder`. Each file name must contain a year, e.g. 2024.zip or sales_2024.zip.

    The path is used as the archive id. Large archives have a `location` instead of `content`.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[zZ][iI][pP]",
    )
    # Use file metadata so that a filter on the year prunes other files without reading them.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    year = F.regexp_substr(file_name, F.lit(YEAR_IN_NAME)).cast("int")
    path_without_year, file_count = files_df.agg(
        F.min(F.when(year.isNull(), F.col("path"))), F.count("*")
    ).first()
    if path_without_year:
        raise ValueError(f"An archive has no year in its name: {path_without_year}")
    if empty_count := len(files_df.inputFiles()) - file_count:
        log.warning("%d archives under %s have no bytes", empty_count, folder)
    metadata_cols = [
        F.col("path").alias("archive_id"),
        year.alias("archive_year"),
        file_name.alias("archive_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    ]
    small_df = files_df.filter(F.col("length") <= WHOLE_ARCHIVE_BYTES).select(
        *metadata_cols, "content"
    )
    large_df = files_df.filter(F.col("length") > WHOLE_ARCHIVE_BYTES).select(
        *metadata_cols, F.col("path").alias("location")
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def unpack_archives(archives: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Recursively extract archives into entries with `path`, `position`, `kind` and `content`.

    `position` holds the entry's index at each nesting level. `kind` is 'file', or 'unreadable'
    for a corrupt part. Outer archives are opened first and their members are repartitioned with
    inner archives still compressed, so one large archive is extracted by many tasks in parallel.

    With a shared `scratch_dir`, large members are not fully loaded into memory: inner archives are spilled
    there, and large files are split into multiple rows, each with a `lines_before` offset.
    """
    outer_df = archives.select(
        "archive_id",
        "archive_year",
        F.lit("").alias("path"),
        F.array().cast("array<int>").alias("position"),
        F.lit(unzip.ARCHIVE).alias("kind"),
        "content",
        (
            F.col("location")
            if "location" in archives.columns
            else F.lit(None).cast("string").alias("location")
        ),
        F.lit(0).cast("long").alias("lines_before"),
    )
    limits = scratch_dir and unzip.ExtractionLimits(
        storage.qualified(archives.sparkSession, scratch_dir), ENTRY_BYTES
    )
    entry_schema = outer_df.schema.toNullable()
    unpack_batches = partial(unzip.unpack_batches, limits=limits)
    members_df = outer_df.mapInArrow(
        partial(unpack_batches, nested=False), entry_schema
    )
    repartitioned_df = members_df.repartition("archive_id", "position", "lines_before")
    return repartitioned_df.mapInArrow(
        partial(unpack_batches, nested=True), entry_schema
    ).drop("location")


def unreadable_archives(entries_df: DataFrame) -> DataFrame:
    """Return the id and year of each archive that is unreadable at any nesting level."""
    return (
        entries_df.filter(F.col("kind") == unzip.UNREADABLE)
        .select("archive_id", "archive_year")
        .distinct()
    )


def get_intact_files(entries_df: DataFrame) -> DataFrame:
    """Return the files from fully readable archives. `entries_df` should be materialized.

    `file_id` sorts by archive, then by position within the archive.
    """
    return anti_join_keys(
        entries_df,
        entries_df.filter(F.col("kind") == unzip.UNREADABLE).select("archive_id"),
    ).select(
        F.struct("archive_id", "position").alias("file_id"),
        "archive_year",
        "path",
        "content",
        "lines_before",
    )
