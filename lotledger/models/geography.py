"""Geography models: the dominant region and area per postcode, and the location and council dimensions.

A postcode can overlap several regions or areas. The lookups are deduplicated to one row per
postcode before any join, so sales are never double-counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.keys import LOCATION_KEY_INPUTS, location_key
from lotledger.operators.joins import join_lookup, join_null_safe
from lotledger.operators.picks import first_per_group

# Names and codes of the two regions used by the models.
METRO = "Greater Sydney"
REGIONAL = "Rest of NSW"
REGION_NAMES = (METRO, REGIONAL)
REGION_CODES = ("1GSYD", "1RNSW")

AREA_COLUMNS = ("sa2_code", "sa2_name", "sa3_code", "sa3_name", "sa4_code", "sa4_name")

# Composite key: the same suburb name can occur in several postcodes.
SUBURB = ("suburb", "postcode")


def _overlap_ratio() -> Column:
    return F.nanvl("ratio_from_to", F.lit(None))


def dominant_regions(regions: DataFrame) -> DataFrame:
    """Return each postcode's region (metro or regional) with the largest overlap, and its region count."""
    candidates = regions.filter(
        F.col("postcode").isNotNull() & F.col("gccsa_name_2021").isin(*REGION_NAMES)
    ).select(
        "postcode",
        F.col("gccsa_code_2021").alias("gccsa_code"),
        F.col("gccsa_name_2021").alias("gccsa_name"),
        _overlap_ratio().alias("ratio_from_to"),
        F.size(
            F.collect_set("gccsa_name_2021").over(Window.partitionBy("postcode"))
        ).alias("regions"),
    )
    order_by = [
        F.desc_nulls_last("ratio_from_to"),
        F.asc_nulls_last("gccsa_code"),
        "gccsa_name",
    ]
    return first_per_group(candidates, ["postcode"], order_by)


def dominant_areas(areas: DataFrame) -> DataFrame:
    """Return each postcode's statistical area (SA2) with the largest overlap, and its parent SA3 and SA4."""
    order_by = [
        _overlap_ratio().desc_nulls_last(),
        *map(F.asc_nulls_last, AREA_COLUMNS),
    ]
    return first_per_group(
        areas.dropna(subset="postcode"), ["postcode"], order_by
    ).select("postcode", *AREA_COLUMNS)


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region`, the name of the postcode's dominant region; null if it has none."""
    region_names = dominant_regions(regions).select(
        "postcode", F.col("gccsa_name").alias("region")
    )
    return join_lookup(df, region_names, ["postcode"])


def dim_location(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each distinct postcode, suburb and council combination in `sales`, with its key and region."""
    locations = sales.dropna(subset=SUBURB).select(*LOCATION_KEY_INPUTS).distinct()
    return join_null_safe(locations, dominant_regions(regions), ["postcode"]).select(
        location_key().alias("location_id"),
        *LOCATION_KEY_INPUTS,
        "gccsa_code",
        "gccsa_name"
    )


def dim_lga(sales: DataFrame, lga_names: DataFrame) -> DataFrame:
    """Return each council in `sales`, with its name and a flag for whether its code is in the lookup."""
    councils = sales.select("lga_code").dropna().distinct()
    return councils.join(
        lga_names.withColumn("listed", F.lit(True)), "lga_code", "left"
    ).fillna({"listed": False})
