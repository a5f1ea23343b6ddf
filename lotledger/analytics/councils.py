"""Council comparison reports built from the star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.classify import UNIT
from lotledger.functions.measures import exact_amount
from lotledger.models.properties import has_property_id
from lotledger.operators.joins import join_lookup
from lotledger.operators.medians import median, summarize


def build_yearly_scorecard(
    facts: DataFrame, calendar: DataFrame, councils: DataFrame
) -> DataFrame:
    """Return sale and property counts, total value, median price, unit share and value rank per year and council.

    `councils` must have one `lga_name` per `lga_code`. `facts` is read twice, so pass a materialized DataFrame.
    """
    keys = ["year", "lga_code"]
    facts_with_year = join_lookup(
        facts.filter("lga_code IS NOT NULL"),
        calendar.select("date_id", "year"),
        ["date_id"],
        "inner",
    )
    totals = facts_with_year.groupBy(*keys).agg(
        F.count("*").alias("sales"),
        F.count_distinct(F.when(has_property_id(), F.col("property_id"))).alias(
            "properties"
        ),
        F.sum(exact_amount("sale_price")).alias("total_value"),
        F.count_if(F.col("property_type") == UNIT).alias("units"),
    )
    rank_window = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_value"))
    return (
        totals.join(
            summarize(facts_with_year, keys, median_price=median("sale_price")), keys
        )
        .join(councils, "lga_code", "left")
        .select(
            *keys,
            "lga_name",
            "sales",
            "properties",
            "total_value",
            "median_price",
            (F.col("units") / F.col("sales")).alias("unit_share"),
            F.rank().over(rank_window).alias("value_rank"),
        )
    )
