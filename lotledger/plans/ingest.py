"""Incremental ingestion of yearly source data into the ledger."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.audit import get_next_run_id
from lotledger.ingest.ledger import (
    Ledger,
    YearRange,
    list_archive_years,
    filter_by_year_range,
)
from lotledger.ingest.parse import land_files, land_sales
from lotledger.ingest.run_log import log_run
from lotledger.ingest.unpacking import land_archives
from lotledger.schemas import LONG, schema
from lotledger.sources.archives import read_archive_folder
from lotledger.sources.tables import literal_table
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Checkpoint table with one row per completed load of an archive year.
FINISHED_YEARS = "finished_years"
FINISHED_YEAR_SCHEMA = schema(archive_year=LONG, fingerprint=LONG, run_id=LONG)

# Years are batched up to this total archive size to limit reprocessing after a failure.
BYTES_PER_COMMIT = 64 * 2**30


def ingest_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    years: YearRange = None,
    redo: bool = False,
    quarantine: bool = False,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> Ledger:
    """Extract, combine, audit and parse archives, land each year, merge into the ledger, and log each file.

    `years` is the inclusive range of archive years to load (default: all). Corrupt archives and
    invalid files are recorded and skipped; with `quarantine`, only a file's invalid lines are excluded.
    Years are committed in batches, in ascending order. Every step overwrites its own output or inserts
    only missing rows, so rerunning the same call resumes an interrupted load. Years already loaded
    from identical archives are skipped unless `redo` is set.
    """
    ledger = Ledger(warehouse)
    fingerprints, sizes = _get_year_fingerprints_and_sizes(
        filter_by_year_range(archives, years), quarantine
    )
    loaded = {} if redo else _get_loaded_fingerprints(warehouse)
    pending_years = sorted(
        year
        for year, fingerprint in fingerprints.items()
        if loaded.get(year) != fingerprint
    )
    log.info(
        "%d archive years delivered, %d of them to load",
        len(fingerprints),
        len(pending_years),
    )
    for batch in _batch_years_by_size(pending_years, sizes, bytes_per_commit):
        _run_load(
            ledger,
            land_archives,
            archives.filter(F.col("archive_year").isin(batch)),
            quarantine,
        )
        checkpoints = [
            {"archive_year": year, "fingerprint": fingerprints[year]} for year in batch
        ]
        warehouse.append(
            FINISHED_YEARS,
            literal_table(warehouse.spark, checkpoints).coalesce(1),
            "run_id",
        )
    return ledger


def ingest_archive_folder(warehouse: Warehouse, folder: str, **options) -> Ledger:
    """Run `ingest_archives` on the zip files under a folder. Archives and their members may be any size."""
    return ingest_archives(
        warehouse, read_archive_folder(warehouse.spark, folder), **options
    )


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    years: YearRange = None,
    quarantine: bool = False,
) -> Ledger:
    """Land, merge and log already extracted record files. The merge is idempotent."""
    ledger = Ledger(warehouse)
    _run_load(ledger, land_files, filter_by_year_range(files, years), quarantine)
    return ledger


def ingest_sales(
    warehouse: Warehouse, sales: DataFrame, years: YearRange = None
) -> Ledger:
    """Land and merge already parsed yearly sales. The merge is idempotent."""
    ledger = Ledger(warehouse)
    sales = filter_by_year_range(sales, years)
    archive_years = list_archive_years(sales)
    land_sales(warehouse, sales)
    ledger.merge_landed(archive_years)
    return ledger


def _run_load(
    ledger: Ledger,
    land_fn: Callable[..., list[int]],
    source: DataFrame,
    quarantine: bool,
) -> None:
    run_id = get_next_run_id(ledger.warehouse)
    previous_load_id = ledger.last_load()
    years = land_fn(ledger.warehouse, source, quarantine)
    ledger.merge_landed(years)
    log_run(ledger, run_id, years, previous_load_id)


def _get_year_fingerprints_and_sizes(
    archives: DataFrame, quarantine: bool
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each year's fingerprint and total archive size in bytes.

    The fingerprint changes when an archive is added, removed or modified, or when `quarantine` changes.
    Archives listed from a folder are hashed by size and modification time to avoid rereading loaded years.
    """
    has_file_metadata = "modified" in archives.columns
    size = F.col("size_bytes") if has_file_metadata else F.length("content")
    archive_hash = F.xxhash64(
        "archive_id",
        size,
        "modified" if has_file_metadata else "content",
        F.lit(quarantine),
    )
    stats = (
        archives.groupBy("archive_year")
        .agg(F.bit_xor(archive_hash), F.sum(size))
        .collect()
    )
    return {year: fingerprint for year, fingerprint, _ in stats}, {
        year: total or 0 for year, _, total in stats
    }


def _batch_years_by_size(
    years: Sequence[int], sizes: Mapping[int, int], max_bytes: int
) -> Iterator[list[int]]:
    batch = []
    for year in years:
        if (
            batch
            and sum(sizes[batch_year] for batch_year in [*batch, year]) > max_bytes
        ):
            yield batch
            batch = []
        batch.append(year)
    if batch:
        yield batch


def _get_loaded_fingerprints(warehouse: Warehouse) -> dict[int, int]:
    """Return the fingerprint from each year's latest completed load."""
    if not warehouse.has(FINISHED_YEARS):
        return {}
    checkpoints = warehouse.read(FINISHED_YEARS, FINISHED_YEAR_SCHEMA)
    return dict(
        checkpoints.groupBy("archive_year")
        .agg(F.max_by("fingerprint", "run_id"))
        .collect()
    )
