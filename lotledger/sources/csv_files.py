"""Lossless CSV reads and writes, plus a reader for manually maintained lookup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.sources.storage import materialize

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only
# if `nullValue` is some other string, so use a sentinel delimited by Unicode noncharacters.
NULL_MARKER = "\ufdd0null\ufdd0"


def write_csv(df: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Write CSV partitioned by `partition_col` with dynamic partition overwrite, and return all rows in `folder`."""
    writer = df.write.options(
        **CSV_OPTIONS, lineSep="\n", partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(partition_col).csv(folder, mode="overwrite")
    return read_csv(df.sparkSession, folder, df.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on any row that does not match the schema."""
    reader = spark.read.options(
        **CSV_OPTIONS,
        lineSep="\n",
        multiLine=True,
        nullValue=NULL_MARKER,
        mode="FAILFAST"
    )
    return reader.schema(schema).csv(folder).select(*schema.names)


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup CSV whose header matches the schema, ignoring case. Empty strings are read as null.

    The result is materialized eagerly, so a malformed file fails the job before any table is overwritten.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return materialize(reader.schema(schema).csv(path))
