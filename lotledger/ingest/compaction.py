"""Compact the small files that loads write to the ledger into fewer, larger files.

Large files are moved to their year's sealed tier without being rewritten. Small files are copied to a
standby directory and validated by row count. Ledger reads use that copy while Spark overwrites the open
tiers from it, so all rows stay readable if the job is interrupted. The next load or compaction completes it.
"""

import logging
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.measures import exact_amount
from lotledger.ingest.ledger import (
    CONTRACT_YEAR,
    LEDGER_TABLE,
    OPEN,
    PARTITIONS,
    SEALED,
    STANDBY_TABLE,
    STORED_LEDGER_SCHEMA,
    TIER,
    Ledger,
)
from lotledger.operators.joins import join_null_safe
from lotledger.sources import storage
from lotledger.sources.warehouse import (
    Warehouse,
    clustered,
    null_safe_isin,
    partition_value,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact_ledger(ledger: Ledger, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the ledger so each contract year has at most one file smaller than half of `target_bytes`.

    Only small files are rewritten, and only in years with more than one. Returns per-year control
    totals read back from storage, with `files_before` and `files_after` counts.
    """
    ledger.restore_standby()
    warehouse = ledger.warehouse
    files_before = _count_files_by_year(warehouse)
    years_to_compact = {
        year
        for year, num_small in _seal_large_files(warehouse, target_bytes).items()
        if num_small > 1
    }
    if years_to_compact:
        _rewrite_small_files(ledger, years_to_compact, target_bytes)
        _seal_large_files(warehouse, target_bytes)
    log.info(
        "Compacted %d of %d contract years", len(years_to_compact), len(files_before)
    )
    grouped_by_year = ledger.stored().groupBy(CONTRACT_YEAR)
    totals_df = grouped_by_year.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("unique_row_id").alias("distinct_keys"),
        F.sum(exact_amount("sale_price")).alias("total_price"),
    )
    return _with_year_lookups(
        totals_df,
        files_before=files_before,
        files_after=_count_files_by_year(warehouse),
    )


def _seal_large_files(warehouse: Warehouse, target_bytes: int) -> dict[int | None, int]:
    """Move large files to the sealed tier and return the number of small files left in each year's open tier."""
    small_file_counts = {}
    for year_dir in warehouse.children(LEDGER_TABLE):
        open_path, sealed_path = (
            warehouse.path(f"{LEDGER_TABLE}/{year_dir}/{TIER}={tier}")
            for tier in (OPEN, SEALED)
        )
        file_sizes = storage.get_file_sizes(warehouse.spark, open_path)
        large_files = [
            name for name, size in file_sizes.items() if 2 * size >= target_bytes
        ]
        for name in large_files:
            storage.move(
                warehouse.spark, f"{open_path}/{name}", f"{sealed_path}/{name}"
            )
        small_file_counts[partition_value(year_dir)] = len(file_sizes) - len(
            large_files
        )
    warehouse.create(LEDGER_TABLE, STORED_LEDGER_SCHEMA, *PARTITIONS)
    return small_file_counts


def _rewrite_small_files(
    ledger: Ledger, years: set[int | None], target_bytes: int
) -> None:
    warehouse = ledger.warehouse
    spark = ledger.warehouse.spark
    open_df = (
        ledger.stored()
        .filter(null_safe_isin(CONTRACT_YEAR, years) & (F.col(TIER) == OPEN))
        .drop(TIER)
    )
    with storage.scratch_folder(spark, warehouse.path("_incoming")) as scratch_dir:
        staging_path = f"{scratch_dir}/rows"
        clustered(open_df, CONTRACT_YEAR).write.parquet(
            staging_path, partitionBy=CONTRACT_YEAR
        )
        if _count_rows_by_year(
            spark.read.schema(open_df.schema).parquet(staging_path)
        ) != _count_rows_by_year(open_df):
            raise RuntimeError(
                "The compacted files do not hold the ledger's rows; nothing was replaced."
            )
        sizes = {
            year_dir: storage.size(spark, f"{staging_path}/{year_dir}")
            for year_dir in storage.list_dir(spark, staging_path)
        }
        file_counts = {
            partition_value(year_dir): max(1, size // target_bytes)
            for year_dir, size in sizes.items()
        }
        storage.move(spark, staging_path, warehouse.path(STANDBY_TABLE))
        warehouse.replace_partitions(
            LEDGER_TABLE,
            _repartition_for_output_files(warehouse, file_counts),
            *PARTITIONS,
        )
        storage.move(spark, warehouse.path(STANDBY_TABLE), staging_path)


def _repartition_for_output_files(
    warehouse: Warehouse, files: Mapping[int | None, int]
) -> DataFrame:
    """Distribute each year's standby rows evenly by source file row index, with one partition per output file."""
    salt = F.abs(F.hash("_metadata.file_name").cast("long")) + F.col(
        "_metadata.row_index"
    )
    standby_df = warehouse.read(STANDBY_TABLE, STORED_LEDGER_SCHEMA).withColumns(
        {TIER: F.lit(OPEN), "place": salt}
    )
    joined_df = _with_year_lookups(
        standby_df,
        files=files,
        first_file=dict(zip(files, accumulate(files.values(), initial=0))),
    )
    partition_id = (F.col("first_file") + F.col("place") % F.col("files")).cast("int")
    return joined_df.repartitionById(sum(files.values()), partition_id).select(
        *STORED_LEDGER_SCHEMA.names
    )


def _with_year_lookups(
    rows: DataFrame, **columns: Mapping[int | None, int]
) -> DataFrame:
    """Add a column for each keyword argument, looking up its value by contract year."""
    lookup_rows = [
        (year, *(values[year] for values in columns.values()))
        for year in next(iter(columns.values()))
    ]
    lookup_df = rows.sparkSession.createDataFrame(
        lookup_rows,
        f"{CONTRACT_YEAR} int, " + ", ".join(f"{name} long" for name in columns),
    )
    return join_null_safe(rows, F.broadcast(lookup_df), [CONTRACT_YEAR])


def _count_files_by_year(warehouse: Warehouse) -> dict[int | None, int]:
    def count_files(year_dir: str) -> int:
        return sum(
            len(warehouse.children(f"{LEDGER_TABLE}/{year_dir}/{TIER}={tier}"))
            for tier in (OPEN, SEALED)
        )

    return {
        partition_value(year_dir): count_files(year_dir)
        for year_dir in warehouse.children(LEDGER_TABLE)
    }


def _count_rows_by_year(rows: DataFrame) -> dict[int | None, int]:
    return dict(rows.groupBy(CONTRACT_YEAR).count().collect())
