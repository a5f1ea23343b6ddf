"""The property dimension: current state and SCD Type 2 history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.picks import first_per_group

ATTRIBUTE_COLUMNS = (
    "building_name",
    "unit_number",
    "street_number",
    "street_name",
    "suburb",
    "postcode",
    "zoning",
    "property_category",
    "property_description",
    "area_type",
)
TRACKED_COLUMNS = ("zoning", "property_category", "lga_code")


def has_property_id() -> Column:
    """Return whether a sale has a non-blank property ID. Unrelated properties share the blank ID."""
    return F.col("property_id") != ""


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the most recent staged sale for each property."""
    order_by = [
        F.desc_nulls_last("contract_date"),
        F.desc_nulls_last("processed_datetime"),
    ]
    order_by += map(F.asc_nulls_last, ATTRIBUTE_COLUMNS)
    return first_per_group(sales.filter(has_property_id()), ["property_id"], order_by)


def dim_property(sales: DataFrame) -> DataFrame:
    """Return one row per property, with all attributes taken from its most recent sale."""
    return get_latest_sales(sales).select("property_id", *ATTRIBUTE_COLUMNS)


def dim_property_history(sales: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each property's zoning, category and council.

    `valid_to` is exclusive, and null for the current version. Sales are first deduplicated to one
    observation per property and day, so even for a very large estate the window partition is
    bounded by the number of calendar days.
    """
    dated_sales = sales.filter(has_property_id()).dropna(subset="contract_date")
    order_by = [
        F.desc_nulls_last("processed_datetime"),
        *map(F.asc_nulls_last, TRACKED_COLUMNS),
    ]
    observations = first_per_group(
        dated_sales, ["property_id", "contract_date"], order_by
    )
    property_window = Window.partitionBy("property_id").orderBy("contract_date")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    changes = observations.withColumn(
        "same", tracked_values.eqNullSafe(F.lag(tracked_values).over(property_window))
    ).filter("NOT same")
    versions = changes.select(
        "property_id",
        F.row_number().over(property_window).alias("version"),
        *TRACKED_COLUMNS,
        F.col("contract_date").alias("valid_from"),
        F.lead("contract_date").over(property_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())
