"""Read record files, deduplicate them and split them into lines.

Each file is a row with `file_id`, `archive_year`, `path` and `content`. The id can be any orderable
type. A large file may be split at line boundaries into multiple rows, in which case an additional
`lines_before` column holds each chunk's line offset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.joins import join_null_safe

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FILE_DEDUP_KEY = ("archive_year", "file_name")


def read_record_folder(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read the record files under `folder` as a single archive year. The path is used as the file id."""
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[dD][aA][tT]",
    )
    return files_df.select(
        F.col("path").alias("file_id"),
        F.lit(year).alias("archive_year"),
        "path",
        "content",
    )


def is_record_file() -> Column:
    """Return a predicate for paths ending in .dat, ignoring case."""
    return F.col("path").rlike(r"(?i)\.dat\z")


def resolve_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return each record file with its `file_name` and the id of its canonical file, `gathered_file_id`.

    Each year and file name has one canonical file, regardless of directory: the one with the greatest (path, id).
    """
    joined_df = join_null_safe(
        _record_files_with_name(files_df),
        _canonical_id_per_name(files_df),
        FILE_DEDUP_KEY,
    )
    return joined_df.withColumn(
        "gathered", F.col("file_id") == F.col("gathered_file_id")
    )


def get_canonical_file_ids(files_df: DataFrame) -> DataFrame:
    """Return the canonical `file_id` for each year and file name without reading file contents."""
    return _canonical_id_per_name(files_df).select(
        F.col("gathered_file_id").alias("file_id")
    )


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode record files into one row per line with a 1-based `line_no`. An empty file yields one line.

    Lines end at LF, CRLF or CR. `line` preserves the original bytes, even if they are not valid UTF-8.
    """
    line_offset = lines_before(files_df)
    metadata_cols = [name for name in files_df.columns if name != "content"]
    indexed_lines = F.posexplode(
        _split_lines(F.col("content"), line_offset == 0)
    ).alias("index", "line")
    lines_df = files_df.filter(is_record_file()).select(*metadata_cols, indexed_lines)
    return lines_df.select(
        *metadata_cols, (line_offset + F.col("index") + 1).alias("line_no"), "line"
    )


def lines_before(files_df: DataFrame) -> Column:
    """Return each row's line offset within its file, or 0 if there is no `lines_before` column."""
    return (
        F.col("lines_before")
        if "lines_before" in files_df.columns
        else F.lit(0).cast("long")
    )


def _split_lines(content: Column, is_first_chunk: Column) -> Column:
    has_bom = is_first_chunk & F.startswith(content, F.lit(BYTE_ORDER_MARK))
    text = (
        F.when(has_bom, F.substr(content, F.lit(len(BYTE_ORDER_MARK) + 1)))
        .otherwise(content)
        .cast("string")
    )
    # Two literal replacements and a single-character split are several times faster than a regex.
    text = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    # Splitting replaces invalid UTF-8 bytes. Latin-1 maps every byte to a character, so it preserves them.
    latin1_lines = F.split(F.decode(text.cast("binary"), "ISO-8859-1"), "\n")
    return F.when(
        F.is_valid_utf8(content.cast("string")), F.split(text, "\n")
    ).otherwise(
        F.transform(
            latin1_lines, lambda line: F.encode(line, "ISO-8859-1").cast("string")
        )
    )


def _record_files_with_name(files_df: DataFrame) -> DataFrame:
    return files_df.filter(is_record_file()).withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )


def _canonical_id_per_name(files_df: DataFrame) -> DataFrame:
    canonical_id = F.max(F.struct("path", "file_id"))["file_id"]
    return (
        _record_files_with_name(files_df)
        .groupBy(*FILE_DEDUP_KEY)
        .agg(canonical_id.alias("gathered_file_id"))
    )
