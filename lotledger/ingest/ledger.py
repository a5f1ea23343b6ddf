"""The insert-only ledger of every sale record loaded so far."""

import logging
import uuid
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.keys import row_key
from lotledger.ingest.parse import LANDED_SALES_SCHEMA, YEARLY_TABLE
from lotledger.operators.joins import (
    can_broadcast_hashes,
    join_skewed,
    prefilter_by_key_hash,
)
from lotledger.operators.screens import BloomFilter
from lotledger.schemas import INT, KEYED_SALES, SALE_LEDGER, SALE_TYPES, STRING, schema
from lotledger.sources.storage import move, scratch_folder
from lotledger.sources.warehouse import (
    Warehouse,
    clustered,
    null_safe_isin,
    partition_value,
)

log = logging.getLogger(__name__)

LEDGER_TABLE = "sale_ledger"
KEYED_TABLE = "keyed_sales"
# One directory per load, with a subdirectory for each contract year that received rows.
LOAD_JOURNAL = "_ledger_loads"
# Serves reads of the open-tier partitions that a compaction is overwriting.
STANDBY_TABLE = "_ledger_standby"

# Loads append files to a year's open tier. Files that are large enough are moved to the sealed tier.
CONTRACT_YEAR, TIER = PARTITIONS = ("contract_year", "tier")
OPEN, SEALED = "open", "sealed"
MAX_CONCURRENT_RENAMES = 8

# In addition to the 18 ledger columns, each stored row records its lineage: source batch, file and load.
LINEAGE_TYPES = {"archive_year": INT, "file_id": STRING}
STORED_LEDGER_SCHEMA = schema(
    unique_row_id=STRING,
    **SALE_TYPES,
    **LINEAGE_TYPES,
    load_id=INT,
    contract_year=INT,
    tier=STRING,
)

# An inclusive range of archive years, or None for all years.
YearRange = tuple[int, int] | None


def list_archive_years(delivery_df: DataFrame) -> list[int]:
    """Return a delivery's archive years in ascending order.

    Raises ValueError if any year is null, since those rows cannot be assigned to a batch.
    """
    years = [
        row.archive_year
        for row in delivery_df.select("archive_year").distinct().collect()
    ]
    if None in years:
        raise ValueError("The delivery has rows without an archive_year.")
    return sorted(years)


def filter_by_year_range(delivery_df: DataFrame, year_range: YearRange) -> DataFrame:
    """Filter a delivery to the archive years in `year_range`, if given."""
    return (
        delivery_df.filter(F.col("archive_year").between(*year_range))
        if year_range
        else delivery_df
    )


def with_row_keys(sales_df: DataFrame) -> DataFrame:
    """Add `unique_row_id` to yearly sales, preserving `file_id` if present."""
    lineage_cols = ["file_id"] if "file_id" in sales_df.columns else []
    return sales_df.withColumn("unique_row_id", row_key()).select(
        *KEYED_SALES.names, *lineage_cols
    )


def find_key_origins(
    keyed_df: DataFrame, ledger_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return each key in the stored batches with its earliest `archive_year` and whether it is in the ledger (`known`).

    Map-side aggregation reduces both sides to one row per key and task. Ledger keys are prefiltered
    on read by key hash, or with a Bloom filter for large batches, so few of them are shuffled.
    """
    existing_keys_df = ledger_df.select("unique_row_id", F.lit(True).alias("known"))
    if can_broadcast_hashes(keyed_df):
        existing_keys_df = prefilter_by_key_hash(
            existing_keys_df, keyed_df.select("unique_row_id"), short=True
        )
    else:
        key_hash = F.xxhash64("unique_row_id")
        existing_keys_df, _ = BloomFilter.of(
            keyed_df.select(key_hash.alias("_hash")), keyed_df.count(), scratch_dir
        ).split(existing_keys_df, key_hash)
    return (
        keyed_df.select("unique_row_id", "archive_year", F.lit(False).alias("known"))
        .unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy("unique_row_id")
        .agg(
            F.min("archive_year").alias("archive_year"),
            F.bool_or("known").alias("known"),
        )
        .dropna(subset="archive_year")
    )


def find_rows_to_insert(
    keyed_df: DataFrame, ledger_df: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Return the rows that would be inserted by merging the batches sequentially in ascending year order.

    For each new key, all rows from its earliest archive year are selected, so a single pass handles
    any number of years.
    """
    new_keys_df = find_key_origins(keyed_df, ledger_df, scratch_dir).filter("NOT known")
    return join_skewed(
        keyed_df,
        new_keys_df,
        ["unique_row_id", "archive_year"],
        "left_semi",
        scratch_dir,
    )


class Ledger:
    """A warehouse's ledger table, partitioned by contract year and created if it does not exist.

    Each load is staged and committed to the journal with a single rename, then its files are moved into
    their year partitions. A load interrupted before the commit has no effect; one interrupted after it
    is completed when the ledger is next opened. Downstream steps use the journal to find which years to read.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._complete_last_load()

    def stored(self) -> DataFrame:
        """Return the current rows with all columns of `STORED_LEDGER_SCHEMA`."""
        df = self.warehouse.read(LEDGER_TABLE, STORED_LEDGER_SCHEMA)
        if standby_years := self._standby_years():
            return df.filter(
                ~null_safe_isin(CONTRACT_YEAR, standby_years) | (F.col(TIER) != OPEN)
            ).unionByName(self._standby())
        return df

    def rows(self, contract_years: Collection[int | None] | None = None) -> DataFrame:
        """Return the current rows with the 18 ledger columns, reading only the `contract_years` partitions if given."""
        df = (
            self.stored()
            if contract_years is None
            else self.stored().filter(null_safe_isin(CONTRACT_YEAR, contract_years))
        )
        return df.select(*SALE_LEDGER.names)

    def years_since(self, load_id: int) -> set[int | None]:
        """Return the contract years with rows inserted after `load_id`. None represents a null contract date."""
        later_ids = [
            later_id
            for later_id in self.warehouse.numbers(LOAD_JOURNAL, "load_id")
            if later_id > load_id
        ]
        return {
            partition_value(year_dir)
            for later_id in later_ids
            for year_dir in self.warehouse.children(_journal_path(later_id))
        }

    def inserted_since(self, load_id: int) -> DataFrame:
        """Return the stored rows inserted after `load_id`."""
        return self.stored().filter(
            null_safe_isin(CONTRACT_YEAR, self.years_since(load_id))
            & (F.col("load_id") > load_id)
        )

    def last_load(self) -> int:
        """Return the ID of the latest load that inserted rows, or 0 if the ledger is empty."""
        return self.warehouse.last_number(LOAD_JOURNAL, "load_id")

    def start_from(self, seed_df: DataFrame) -> None:
        """Seed this ledger from an existing one, preserving its keys. No-op if this ledger already has rows."""
        if not self.last_load():
            self.insert(seed_df.select(*SALE_LEDGER.names))

    def merge(self, sales_df: DataFrame) -> None:
        """Add row keys to yearly sales, overwrite those years' keyed batches, and insert the unmatched rows.

        The merge is idempotent and never updates or deletes ledger rows.
        """
        self._merge(clustered(sales_df, "archive_year"), list_archive_years(sales_df))

    def merge_landed(self, years: Sequence[int]) -> None:
        """Merge the warehouse's landed yearly datasets as in `merge`, adding row keys without a shuffle."""
        self._merge(self.warehouse.read(YEARLY_TABLE, LANDED_SALES_SCHEMA), years)

    def insert(self, df: DataFrame) -> None:
        """Append rows as the next load without deduplicating. Partitions that receive no rows are untouched."""
        self.restore_standby()
        load_id = self.last_load() + 1
        missing_lineage = {
            name: F.lit(None).cast(dtype)
            for name, dtype in LINEAGE_TYPES.items()
            if name not in df.columns
        }
        load_df = df.withColumns(missing_lineage).select(
            *SALE_LEDGER.names,
            *LINEAGE_TYPES,
            F.lit(load_id).alias("load_id"),
            contract_year(CONTRACT_YEAR),
        )
        if self.warehouse.add_folder(
            _journal_path(load_id), clustered(load_df, CONTRACT_YEAR), CONTRACT_YEAR
        ):
            self._complete_last_load()

    def restore_standby(self) -> None:
        """Recover from any interrupted compaction by restoring the standby rows and archiving their directory."""
        if self._standby_years():
            self.warehouse.replace_partitions(
                LEDGER_TABLE, self._standby(), *PARTITIONS
            )
            retired_path = self.warehouse.path(f"_retired/{uuid.uuid4().hex}")
            move(self.warehouse.spark, self.warehouse.path(STANDBY_TABLE), retired_path)
            log.warning(
                "Finished a compaction that had stopped; %s is no longer needed",
                retired_path,
            )

    def _merge(self, sales_df: DataFrame, years: Sequence[int]) -> None:
        self.restore_standby()
        year_filter = F.col("archive_year").isin(list(years))
        keyed_df = self.warehouse.replace_partitions(
            KEYED_TABLE, with_row_keys(sales_df.filter(year_filter)), "archive_year"
        )
        with scratch_folder(self.warehouse.spark) as scratch_dir:
            self.insert(
                find_rows_to_insert(
                    keyed_df.filter(year_filter), self.stored(), scratch_dir
                )
            )
        log.info(
            "Merged %d yearly batches; the ledger is at load %d",
            len(years),
            self.last_load(),
        )

    def _complete_last_load(self) -> None:
        warehouse = self.warehouse
        journal_dir = _journal_path(self.last_load())

        def move_files(year_dir: str) -> None:
            for name in warehouse.children(f"{journal_dir}/{year_dir}"):
                target_path = warehouse.path(
                    f"{LEDGER_TABLE}/{year_dir}/{TIER}={OPEN}/{name}"
                )
                move(
                    warehouse.spark,
                    warehouse.path(f"{journal_dir}/{year_dir}/{name}"),
                    target_path,
                )

        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(move_files, warehouse.children(journal_dir)))
        warehouse.create(LEDGER_TABLE, STORED_LEDGER_SCHEMA, *PARTITIONS)

    def _standby_years(self) -> set[int | None]:
        return set(map(partition_value, self.warehouse.children(STANDBY_TABLE)))

    def _standby(self) -> DataFrame:
        return self.warehouse.read(STANDBY_TABLE, STORED_LEDGER_SCHEMA).withColumn(
            TIER, F.lit(OPEN)
        )


def _journal_path(load_id: int) -> str:
    return f"{LOAD_JOURNAL}/load_id={load_id}"
