"""Queries that build the models from a data folder's tables and store them in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.data_folder import open_temp_ledger, read_staged_sales
from lotledger.functions.calendar import contract_year
from lotledger.functions.measures import exact_amount
from lotledger.models import geography, incremental, properties, publish, staging
from lotledger.models.live_view import publish_staging_view
from lotledger.sources.storage import materialize
from lotledger.sources.tables import read_table
from lotledger.sources.warehouse import Warehouse


def collapse_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger to one row per sale version, with its number of copies."""
    return staging.deduplicate_versions(read_table(spark, data_dir, "sale_ledger"))


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging table: one cleaned, classified row per sale."""
    return publish.publish_staging(
        Warehouse.temporary(spark), read_table(spark, data_dir, "sale_ledger")
    )


def dominant_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region, metropolitan or regional, to which each postcode's sales are attributed."""
    return geography.dominant_regions(read_table(spark, data_dir, "postcode_regions"))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: each postcode, suburb and council that has sales, with its key and region."""
    locations = geography.dim_location(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )
    return Warehouse.temporary(spark).replace(publish.DIM_LOCATION, locations)


def dim_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the council dimension: each LGA code that has sales, with its name if known."""
    councils = geography.dim_lga(
        read_staged_sales(spark, data_dir), read_table(spark, data_dir, "lga_names")
    )
    return Warehouse.temporary(spark).replace(publish.DIM_LGA, councils)


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension from each property's most recent sale."""
    return Warehouse.temporary(spark).replace(
        publish.DIM_PROPERTY,
        properties.dim_property(read_staged_sales(spark, data_dir)),
    )


def dim_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each property's zoning, category and council."""
    history = properties.dim_property_history(read_staged_sales(spark, data_dir))
    return Warehouse.temporary(spark).replace(publish.DIM_PROPERTY_HISTORY, history)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, with foreign keys to the date, location, property and council dimensions."""
    return publish.publish_facts(
        Warehouse.temporary(spark), read_staged_sales(spark, data_dir)
    )


def staging_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly batches into the ledger and return the incrementally refreshed staged sales."""
    ledger = open_temp_ledger(spark, data_dir)
    incremental.refresh_staging(ledger)
    ledger.merge(read_table(spark, data_dir, "yearly_sales"))
    return incremental.refresh_staging(ledger)


def dim_property_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a load into the property dimension and return each row with its change type."""
    ledger = open_temp_ledger(spark, data_dir)
    incremental.refresh_properties(ledger)
    previous_load = ledger.last_load()
    ledger.merge(read_table(spark, data_dir, "yearly_sales"))
    return incremental.property_changes(
        incremental.refresh_properties(ledger), previous_load
    )


def partitioned_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger and staging totals by contract year after each of two loads: earlier archive years, then the latest."""
    ledger = open_temp_ledger(spark, data_dir)
    sales = read_table(spark, data_dir, "yearly_sales")
    incremental.refresh_staging(ledger)
    is_latest_year = (
        F.col("archive_year") == sales.agg(F.max("archive_year")).first()[0]
    )
    snapshots = []
    for load_no, batches in enumerate(
        (sales.filter(~is_latest_year), sales.filter(is_latest_year)), 1
    ):
        previous_load = ledger.last_load()
        ledger.merge(batches)
        incremental.refresh_staging(ledger)
        yearly_counts = incremental.row_counts_by_year(ledger, previous_load)
        snapshots.append(
            materialize(yearly_counts.select(F.lit(load_no).alias("load_no"), "*"))
        )
    return snapshots[0].unionByName(snapshots[1])


def staging_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and value by year and property type from the same SQL view before and after a load."""
    ledger = open_temp_ledger(spark, data_dir)
    view = publish_staging_view(ledger)

    def snapshot_totals(suffix: str) -> DataFrame:
        grouped = spark.sql(f"SELECT * FROM {view}").groupBy(
            contract_year(), "property_type"
        )
        total_value = F.sum(exact_amount("sale_price"))
        return materialize(
            grouped.agg(
                F.count("*").alias(f"sales_{suffix}"),
                total_value.alias(f"value_{suffix}"),
            )
        )

    totals_before = snapshot_totals("before")
    ledger.merge(read_table(spark, data_dir, "yearly_sales"))
    grouped_snapshots = totals_before.unionByName(
        snapshot_totals("after"), allowMissingColumns=True
    ).groupBy("year", "property_type")
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("sales_before", "sales_after", "value_before", "value_after")
    ]
    return grouped_snapshots.agg(*agg_exprs).fillna(0, ["sales_before", "sales_after"])
