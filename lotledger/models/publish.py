"""Publish the models as warehouse tables. Each write overwrites the existing table and reads it back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.ledger import LOAD_JOURNAL
from lotledger.models.facts import fact_sales
from lotledger.models.staging import stage_sales
from lotledger.schemas import POSTCODE_REGIONS
from lotledger.sources.csv_files import read_lookup_csv
from lotledger.sources.storage import make_dirs
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REGION_LOOKUP = "postcode_regions"
STAGE_SALES = "stage_sales"
DIM_DATES = "dim_dates"
DIM_LOCATION = "dim_location"
DIM_LGA = "dim_lga"
DIM_PROPERTY = "dim_property"
DIM_PROPERTY_HISTORY = "dim_property_history"
FACT_SALES = "fact_sales"
# Holds a marker directory for each ledger load at which the staging table was built.
STAGING_BUILDS = "_staging_builds"


def load_region_lookup(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Load the postcode-to-region lookup from CSV. Rows without a postcode are kept and logged."""
    regions = warehouse.replace(
        REGION_LOOKUP, read_lookup_csv(warehouse.spark, csv_path, POSTCODE_REGIONS)
    )
    if null_postcode_count := regions.filter(F.col("postcode").isNull()).count():
        log.warning("%d rows of %s have no postcode", null_postcode_count, csv_path)
    return regions


def publish_staging(warehouse: Warehouse, ledger_df: DataFrame) -> DataFrame:
    """Write the staging table so that downstream models and reports do not need to deduplicate."""
    return warehouse.replace(STAGE_SALES, stage_sales(ledger_df))


def record_staging_build(warehouse: Warehouse, load_id: int) -> None:
    """Record that the staging table reflects the warehouse's ledger up to `load_id`."""
    make_dirs(warehouse.spark, warehouse.path(f"{STAGING_BUILDS}/load_id={load_id}"))


def read_staging(warehouse: Warehouse) -> DataFrame:
    """Read the staging table, logging a warning if the ledger has had new loads since it was built."""
    staged_load, latest_load = (
        warehouse.last_number(folder, "load_id")
        for folder in (STAGING_BUILDS, LOAD_JOURNAL)
    )
    if latest_load > staged_load:
        log.warning(
            "%s is behind the ledger: it reflects load %d of %d; build it again",
            STAGE_SALES,
            staged_load,
            latest_load,
        )
    return warehouse.read(STAGE_SALES)


def publish_facts(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write the fact table and log how many sales have no date key or no location key."""
    facts = warehouse.replace(FACT_SALES, fact_sales(sales))
    row_count, date_key_count, location_key_count = facts.agg(
        F.count("*"), F.count("date_id"), F.count("location_id")
    ).first()
    log.info(
        "%d sales: %d without a date key, %d without a location key",
        row_count,
        row_count - date_key_count,
        row_count - location_key_count,
    )
    return facts
