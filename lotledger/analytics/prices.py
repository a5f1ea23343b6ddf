"""Price level reports. Medians are exact, and zero and negative prices are included unless stated otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.classify import HOUSE, TOWNHOUSE, UNIT, VACANT_LAND
from lotledger.functions.measures import previous_year_value
from lotledger.models.geography import with_region
from lotledger.operators.medians import FINE, median, summarize, total, trailing_medians

ALL_TYPES = "ALL"
SQUARE_METRES = "M"
TYPE_COLUMNS = {
    HOUSE: "house",
    UNIT: "unit",
    TOWNHOUSE: "townhouse",
    VACANT_LAND: "vacant_land",
}


def filter_priced_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null contract date and price, and add a `year` column."""
    return sales.filter("contract_date IS NOT NULL AND sale_price IS NOT NULL").select(
        "*", contract_year()
    )


def median_prices(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the `priced_sales` count and `median_price` per group."""
    return summarize(
        sales, keys, count="priced_sales", median_price=median("sale_price")
    )


def median_prices_by_year_and_type(sales: DataFrame) -> DataFrame:
    """Return the total sale count, priced sale count and median price per year and property type."""
    dated_sales = sales.filter("contract_date IS NOT NULL").select("*", contract_year())
    keys = ["year", "property_type"]
    summary = summarize(
        dated_sales,
        keys,
        count="priced_sales",
        median_price=median("sale_price"),
        sales=total(F.lit(1)),
    )
    return summary.select(*keys, "sales", "priced_sales", "median_price")


def median_prices_by_quarter_and_type(sales: DataFrame) -> DataFrame:
    """Return the median price per quarter and property type, with the median for the same quarter a year earlier."""
    sales_with_quarter = filter_priced_sales(sales).withColumn(
        "quarter", F.quarter("contract_date")
    )
    medians = median_prices(sales_with_quarter, "year", "quarter", "property_type")
    return medians.withColumn(
        "year_ago_median",
        previous_year_value("median_price", "quarter", "property_type"),
    )


def pivot_median_prices_by_type(sales: DataFrame) -> DataFrame:
    """Pivot median prices to one row per year and one column per property type."""
    pivot_columns = [
        F.max(
            F.when(F.col("property_type") == property_type, F.col("median_price"))
        ).alias(f"{prefix}_median")
        for property_type, prefix in TYPE_COLUMNS.items()
    ]
    return (
        median_prices(filter_priced_sales(sales), "year", "property_type")
        .groupBy("year")
        .agg(*pivot_columns)
    )


def median_prices_by_region_and_type(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the median price per year, region and property type, plus an 'ALL' rollup of the four types."""
    sales_with_region = with_region(filter_priced_sales(sales), regions)
    exploded = sales_with_region.withColumn(
        "property_type", F.explode(F.array("property_type", F.lit(ALL_TYPES)))
    )
    return median_prices(exploded, "year", "region", "property_type")


def market_overview(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the sale count (including unpriced sales) and median price per year, region and property type."""
    dated_sales = with_region(
        sales.filter("contract_date IS NOT NULL").select("*", contract_year()), regions
    )
    keys = ["year", "region", "property_type"]
    return summarize(
        dated_sales, keys, sales=total(F.lit(1)), median_price=median("sale_price")
    )


def rolling_median_prices_by_month(
    sales: DataFrame, regions: DataFrame, window_months: int = 12
) -> DataFrame:
    """Return the rolling median price per region and property type over the `window_months` ending in each month."""
    month_no = F.year("contract_date") * 12 + F.month("contract_date") - 1
    sales_with_region = with_region(filter_priced_sales(sales), regions).withColumn(
        "month_no", month_no
    )
    return trailing_medians(
        sales_with_region,
        ["region", "property_type"],
        "month_no",
        "sale_price",
        window_months,
    ).select(
        "region",
        "property_type",
        F.expr("make_date(month_no DIV 12, month_no % 12 + 1, 1)").alias("month"),
        F.col("count").alias("window_sales"),
        F.col("median").alias("median_price"),
    )


def land_prices_per_square_metre(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the median area and median price per square metre of vacant land by region, zoning and year.

    Only positive prices and areas are included. Areas in hectares are excluded because they lose
    too much precision when stored as integers.
    """
    land_sales = filter_priced_sales(sales).filter(
        (F.col("property_type") == VACANT_LAND)
        & (F.col("area_type") == SQUARE_METRES)
        & F.expr("land_area_sqm > 0 AND sale_price > 0")
    )
    return summarize(
        with_region(land_sales, regions),
        ["region", "zoning", "year"],
        count="sales",
        median_area_sqm=median("land_area_sqm"),
        median_price_per_sqm=median(F.col("sale_price") / F.col("land_area_sqm"), FINE),
    )


def estimate_price_quantiles(
    sales: DataFrame, regions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per year, region and property type.

    Each task emits one small sketch per group, so only one shuffle is needed.
    """
    quantiles = F.percentile_approx(
        F.col("sale_price").cast("double"), [0.1, 0.5, 0.9], int(1 / rank_error)
    )
    return (
        with_region(filter_priced_sales(sales), regions)
        .groupBy("year", "region", "property_type")
        .agg(
            F.count("*").alias("priced_sales"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )
