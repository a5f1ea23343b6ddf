"""Price growth by suburb, statistical area, region and zoning code.

Growth is the percentage change in median price and requires a positive baseline median.
Year-over-year growth is null when the previous year has no sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.prices import median_prices, filter_priced_sales
from lotledger.functions.classify import UNIT
from lotledger.functions.measures import percent_change, share, previous_year_value
from lotledger.models.calendar import FIRST_YEAR, LAST_YEAR
from lotledger.models.geography import (
    METRO,
    REGIONAL,
    SUBURB,
    dominant_areas,
    with_region,
)
from lotledger.operators.joins import join_lookup


def compute_yearly_growth(sales: DataFrame, *keys: str) -> DataFrame:
    """Return the priced sale count, median price and year-over-year growth per group and year."""
    growth = percent_change(
        F.col("median_price"), previous_year_value("median_price", *keys)
    )
    return median_prices(filter_priced_sales(sales), *keys, "year").withColumn(
        "growth_pct", growth
    )


def suburb_yearly_growth(sales: DataFrame) -> DataFrame:
    """Return the median price and year-over-year growth per suburb and year."""
    return compute_yearly_growth(sales.dropna(subset=SUBURB), *SUBURB)


def suburb_median_growth(sales: DataFrame) -> DataFrame:
    """Return each suburb's median year-over-year growth, weighting all years equally."""
    # Each suburb has only one value per year, so groups are small enough for the built-in median.
    return (
        suburb_yearly_growth(sales)
        .dropna(subset="growth_pct")
        .groupBy(*SUBURB)
        .agg(
            F.count("*").alias("growth_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.median("growth_pct").alias("median_growth_pct"),
        )
    )


def area_growth_ranking(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """Rank large (SA4) and small (SA2) statistical areas separately by median year-over-year growth."""
    codes_by_level = F.create_map(F.lit("sa4"), "sa4_code", F.lit("sa2"), "sa2_code")
    sales_with_area = join_lookup(
        sales, dominant_areas(areas), ["postcode"], "inner"
    ).select(
        "contract_date",
        "sale_price",
        F.explode(codes_by_level).alias("area_level", "area_code"),
    )
    # Round to six decimals so floating-point noise does not break ties.
    rank_window = Window.partitionBy("area_level").orderBy(
        F.round("median_growth_pct", 6).desc()
    )
    return (
        compute_yearly_growth(
            sales_with_area.dropna(subset="area_code"), "area_level", "area_code"
        )
        .dropna(subset="growth_pct")
        .groupBy("area_level", "area_code")
        .agg(
            F.count("*").alias("growth_years"),
            F.median("growth_pct").alias("median_growth_pct"),
            F.avg("growth_pct").alias("mean_growth_pct"),
        )
        .withColumn("growth_rank", F.rank().over(rank_window))
    )


def compare_metro_and_regional(
    sales: DataFrame, regions: DataFrame, base_year: int = FIRST_YEAR
) -> DataFrame:
    """Return the yearly metro and regional median price, growth and price index (`base_year` = 100)."""
    region_names = {"metro": METRO, "regional": REGIONAL}
    medians = median_prices(
        with_region(filter_priced_sales(sales), regions).dropna(subset="region"),
        "year",
        "region",
    )
    pivoted = medians.groupBy("year").agg(
        *[
            _single_value_where("median_price", F.col("region") == name).alias(
                f"{prefix}_median"
            )
            for prefix, name in region_names.items()
        ]
    )

    def compute_growth(column: str) -> Column:
        return percent_change(F.col(column), previous_year_value(column))

    def compute_index(column: str) -> Column:
        base_price = _single_value_where(column, F.col("year") == base_year).over(
            Window.partitionBy()
        )
        return F.when(base_price > 0, 100.0 * F.col(column) / base_price)

    return pivoted.select(
        "*",
        *[
            compute_growth(f"{prefix}_median").alias(f"{prefix}_growth_pct")
            for prefix in region_names
        ],
        *[
            compute_index(f"{prefix}_median").alias(f"{prefix}_index")
            for prefix in region_names
        ],
    )


def unit_growth(
    sales: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each suburb's median unit price growth between two years, dropping suburbs where it is undefined."""
    unit_sales = filter_priced_sales(sales).filter(
        F.col("year").isin(first_year, last_year) & (F.col("property_type") == UNIT)
    )
    pivot_columns = [
        _single_value_where(column, F.col("year") == year).alias(f"{prefix}_{year}")
        for prefix, column in (("sales", "priced_sales"), ("median", "median_price"))
        for year in (first_year, last_year)
    ]
    return (
        median_prices(unit_sales.dropna(subset=SUBURB), *SUBURB, "year")
        .groupBy(*SUBURB)
        .agg(*pivot_columns)
        .withColumn(
            "growth_pct",
            percent_change(F.col(f"median_{last_year}"), F.col(f"median_{first_year}")),
        )
        .dropna(subset="growth_pct")
    )


def rank_suburbs_by_growth(growth: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` suburbs by `growth_pct`, with their `growth_rank`."""
    order = [F.desc("growth_pct"), *SUBURB]
    top_suburbs = growth.orderBy(*order).limit(top_n)
    return top_suburbs.select(
        F.row_number().over(Window.orderBy(*order)).alias("growth_rank"), "*"
    )


def summarise_top_suburbs_by_region(
    growth: DataFrame, regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each region's share of the fastest-growing suburbs and of all eligible suburbs.

    `growth` is read twice, so pass a materialized DataFrame.
    """
    suburbs = growth.select(*SUBURB, "growth_pct")
    top_suburbs = rank_suburbs_by_growth(suburbs, top_n)
    return (
        with_region(suburbs.unionByName(top_suburbs, allowMissingColumns=True), regions)
        .groupBy("region")
        .agg(
            F.count_if(F.isnull("growth_rank")).alias("eligible_suburbs"),
            F.count("growth_rank").alias("top_suburbs"),
        )
        .withColumns(
            {
                "eligible_share": share("eligible_suburbs"),
                "top_share": share("top_suburbs"),
            }
        )
    )


def _single_value_where(column: str, condition: Column) -> Column:
    """Return an aggregate expression that selects `column` from the single row matching `condition`."""
    return F.max(F.when(condition, F.col(column)))
