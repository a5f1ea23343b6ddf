"""Parquet-backed warehouse for the tables that jobs read and write."""

import hashlib
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.descriptions import DESCRIPTIONS
from lotledger.sources import storage

# Spark commits a partition overwrite only after all tasks succeed, but clears an unpartitioned
# directory before writing. Unpartitioned tables are therefore stored under this single partition.
EDITION, CURRENT = "edition", "current"
# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows so that each partition is written as a few evenly sized files.

    Unlike repartitioning by the column, this splits a skewed partition across many tasks.
    """
    return df.hint("rebalance", partition_col)


def partition_value(folder: str) -> int | None:
    """Parse the integer value from a partition directory name, or None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else int(value)


def null_safe_isin(column: str, values: Collection[int | None]) -> Column:
    """Build an IN predicate that can match null. It never evaluates to null and supports partition pruning."""
    non_null_match = F.col(column).isNotNull() & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return non_null_match | F.col(column).isNull() if None in values else non_null_match


class Warehouse:
    """Parquet tables under one root directory, registered in one database of the session catalog.

    The files are the source of truth: jobs read by path, so they work with any catalog, including
    a non-persistent one. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = storage.qualified(spark, root)
        self.database = (
            database
            or "lotledger_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        )
        if not self.database.isidentifier():
            raise ValueError(f"Not a plain database name: {self.database!r}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{root}}",
            root=self.root,
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory for the lifetime of the application."""
        return cls(spark, storage.create_temp_dir(spark))

    def path(self, table: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table}"

    def sql_name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in storage."""
        return storage.exists(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. If a schema is given, a table with no data yet reads as an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(table)).drop(EDITION)
        paths = [self.path(table)] if self.has(table) else []
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def create(self, table: str, schema: StructType, *partition_cols: str) -> None:
        """Register the table and its comments in the catalog, preserving any existing definition and data."""
        column_defs = [
            f"`{field.name}` {field.dataType.simpleString()} {_build_comment_clause(table, field.name)}"
            for field in schema
        ]
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        folder = self.path(table if partition_cols else f"{table}/{EDITION}={CURRENT}")
        storage.make_dirs(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({', '.join(column_defs)}) USING parquet {partition_clause} "
            f"{_build_comment_clause(table)} LOCATION {{folder}}",
            folder=folder,
        )
        self.spark.sql(
            f"{'REPAIR' if partition_cols else 'REFRESH'} TABLE {self.sql_name(table)}"
        )

    def create_view(self, view: str, columns: Sequence[str], query: str) -> None:
        """Create or replace a catalog view, including its view and column comments."""
        column_defs = ", ".join(
            f"`{column}` {_build_comment_clause(view, column)}" for column in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(view)} ({column_defs}) {_build_comment_clause(view)} AS {query}"
        )

    def replace(
        self, table: str, df: DataFrame, partition_col: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and read it back. Existing data is preserved if computing `df` fails."""
        previous_files = self._files_by_partition(table)
        self._write(
            table,
            df if partition_col else df.withColumn(EDITION, F.lit(CURRENT)),
            partition_col or EDITION,
        )
        # File names are unique per write, so a partition with unchanged files received no new rows.
        for folder, _ in previous_files & self._files_by_partition(table):
            df.drop(partition_col or EDITION).limit(0).write.parquet(
                self.path(f"{table}/{folder}"), mode="overwrite"
            )
        self.create(table, df.schema, *filter(None, [partition_col]))
        return self.read(table, df.schema)

    def replace_partitions(
        self, table: str, df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        """Overwrite only the partitions present in `df` and read back the whole table.

        New partitions are staged and renamed into place once all tasks have succeeded,
        so `df` may be derived from the table itself.
        """
        self._write(table, df, *partition_cols)
        self.create(table, df.schema, *partition_cols)
        return self.read(table, df.schema)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        partition_id: int | None = None,
    ) -> DataFrame:
        """Write `df` as one partition, using the next ID by default, and read back only that partition.

        The partition is committed atomically by a single rename. Reusing an ID overwrites that
        partition, so replays are idempotent. Empty input creates no partition.
        Earlier partitions are never scanned, regardless of how many exist.
        """
        if partition_id is None:
            partition_id = self.last_number(table, partition_col) + 1
        partition_df = df.withColumn(partition_col, F.lit(partition_id))
        if not self.spark.catalog.tableExists(self.sql_name(table)):
            self.create(table, partition_df.schema, partition_col)
        self._write(table, partition_df, partition_col)
        if self.has(f"{table}/{partition_col}={partition_id}"):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD IF NOT EXISTS PARTITION ({partition_col} = {partition_id})"
            )
        return self.read_numbered(table, df.schema, partition_col, [partition_id])

    def add_folder(self, folder: str, df: DataFrame, partition_col: str) -> bool:
        """Write `df` to a new partitioned directory, committed atomically by a single rename.

        Return whether any rows were written. Empty input creates no directory.
        """
        with storage.scratch_folder(self.spark, self.path("_incoming")) as staging_dir:
            storage.get_bounded_writer(df).parquet(
                f"{staging_dir}/rows", partitionBy=partition_col
            )
            has_rows = bool(storage.list_dir(self.spark, f"{staging_dir}/rows"))
            if has_rows:
                storage.move(self.spark, f"{staging_dir}/rows", self.path(folder))
        return has_rows

    def children(self, folder: str) -> list[str]:
        """List the partition or file names in a warehouse directory."""
        return storage.list_dir(self.spark, self.path(folder))

    def numbers(self, table: str, partition_col: str) -> list[int]:
        """Return the IDs of the table's appended partitions in ascending order."""
        values = {
            partition_value(name)
            for name in self.children(table)
            if name.startswith(f"{partition_col}=")
        }
        return sorted(values - {None})

    def last_number(self, table: str, partition_col: str) -> int:
        """Return the highest partition ID, or 0 if there is none."""
        return max(self.numbers(table, partition_col), default=0)

    def read_numbered(
        self,
        table: str,
        schema: StructType,
        partition_col: str,
        partition_ids: Sequence[int],
    ) -> DataFrame:
        """Read the given partitions by path. Unlike a filter, this gives the planner an accurate size estimate."""
        partition_dirs = (
            f"{table}/{partition_col}={partition_id}" for partition_id in partition_ids
        )
        paths = [self.path(folder) for folder in partition_dirs if self.has(folder)]
        reader = self.spark.read.schema(schema)
        df = (
            reader.option("basePath", self.path(table)).parquet(*paths)
            if paths
            else reader.parquet()
        )
        return df.select(*schema.names)

    def numbered_bytes(
        self, table: str, partition_col: str, partition_ids: Sequence[int]
    ) -> int:
        """Return the total file size of the given partitions in bytes."""
        return sum(
            storage.size(
                self.spark, self.path(f"{table}/{partition_col}={partition_id}")
            )
            for partition_id in partition_ids
        )

    def _files_by_partition(self, table: str) -> set[tuple[str, tuple[str, ...]]]:
        return {
            (folder, tuple(self.children(f"{table}/{folder}")))
            for folder in self.children(table)
        }

    def _write(self, table: str, df: DataFrame, *partition_cols: str) -> None:
        writer = storage.get_bounded_writer(df).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path(table), mode="overwrite", partitionBy=list(partition_cols)
        )


def _build_comment_clause(table: str, column: str | None = None) -> str:
    """Return the SQL COMMENT clause for a table or column, or an empty string if it has no description."""
    description = DESCRIPTIONS.get(table)
    text = description and (
        description.columns.get(column) if column else description.table
    )
    return "COMMENT '{}'".format(text.replace("'", r"\'")) if text else ""
