"""Referential integrity reports for staged sales against the lookup tables.

Sales are aggregated by key before joining any lookup, so hot keys cannot skew the join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.models.geography import REGION_NAMES, dominant_regions
from lotledger.sources.tables import literal_table


def star_integrity(
    sales: DataFrame,
    calendar: DataFrame,
    councils: DataFrame,
    regions: DataFrame,
    areas: DataFrame,
) -> DataFrame:
    """Count sales with null or orphaned foreign keys for each lookup relationship."""
    dates = calendar.select("full_date")
    foreign_keys = {
        "contract_date": ("contract_date", dates),
        "settlement_date": ("settlement_date", dates),
        "lga": ("lga_code", councils.select("lga_code")),
        "region": ("postcode", dominant_regions(regions).select("postcode")),
        "area": ("postcode", areas.select("postcode")),
    }
    fk_values = sales.select(
        *[
            F.col(column).cast("string").alias(fk)
            for fk, (column, _) in foreign_keys.items()
        ]
    )
    lookup_keys = reduce(
        DataFrame.unionByName,
        [
            keys.select(F.lit(fk), keys[0].cast("string")).toDF("link", "key")
            for fk, (_, keys) in foreign_keys.items()
        ],
    )
    is_orphan = F.expr("key IS NOT NULL AND known IS NULL")
    counts = (
        fk_values.unpivot([], list(foreign_keys), "link", "key")
        .groupBy("link", "key")
        .count()
        .join(
            lookup_keys.distinct().withColumn("known", F.lit(True)),
            ["link", "key"],
            "left",
        )
        .groupBy("link")
        .agg(
            F.sum("count").alias("sales"),
            F.sum(F.when(F.isnull("key"), F.col("count"))).alias("null_keys"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    return (
        literal_table(sales.sparkSession, [{"link": fk} for fk in foreign_keys])
        .join(counts, "link", "left")
        .fillna(0)
    )


def unmapped_postcodes(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return sale postcodes that map to no region, with the `reason` and their most frequent suburb."""
    coverage = regions.groupBy("postcode").agg(
        F.count_if(F.col("gccsa_name_2021").isin(*REGION_NAMES)).alias("usable")
    )
    reason = F.when(F.isnull("usable"), "not_listed").when(
        F.col("usable") == 0, "other_region"
    )
    suburb_sort_key = F.struct(F.isnull("suburb"), -F.col("count"), "suburb")
    return (
        sales.filter("postcode IS NOT NULL")
        .groupBy("postcode", "suburb")
        .count()
        .groupBy("postcode")
        .agg(
            F.sum("count").alias("sales"),
            F.min(suburb_sort_key)["suburb"].alias("top_suburb"),
        )
        .join(coverage, "postcode", "left")
        .select("postcode", reason.alias("reason"), "sales", "top_suburb")
        .filter("reason IS NOT NULL")
    )
