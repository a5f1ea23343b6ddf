"""Read input tables from a data directory and build small literal tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotledger.schemas import INPUT_TABLES
from lotledger.sources.storage import exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` (file or directory), or else the warehouse table `<name>`, with its declared schema."""
    schema = INPUT_TABLES[name]
    path = f"{data_dir}/{name}"
    if exists(spark, f"{path}.parquet"):
        path += ".parquet"
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` as a stream with its declared schema, picking up new files as they arrive."""
    # File stream sources accept a directory or glob but not a single file. This glob matches both layouts.
    return spark.readStream.schema(INPUT_TABLES[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan, so no task is needed to produce them."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))
