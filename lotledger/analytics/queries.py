"""Market report queries over the tables in a data directory. Each runs only the ledger staging it needs."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.analytics import (
    comparables,
    councils,
    growth,
    indexes,
    mix,
    prices,
    resales,
    volume,
)
from lotledger.data_folder import (
    read_staged_sales,
    read_wide_staged_sales,
    read_staged_sale_terms,
)
from lotledger.models.calendar import dim_dates
from lotledger.models.facts import fact_sales
from lotledger.sources.storage import materialize
from lotledger.sources.tables import read_table


def median_price_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per year and property type."""
    return prices.median_prices_by_year_and_type(read_staged_sales(spark, data_dir))


def median_price_by_quarter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median price per quarter and property type with the same quarter a year earlier."""
    return prices.median_prices_by_quarter_and_type(read_staged_sales(spark, data_dir))


def type_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly median prices with one column for each of the four property types."""
    return prices.pivot_median_prices_by_type(read_staged_sales(spark, data_dir))


def median_price_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metro and regional median prices, per property type and overall."""
    return prices.median_prices_by_region_and_type(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 12-month median price, which smooths seasonality and low-volume months."""
    return prices.rolling_median_prices_by_month(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def land_price_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per square metre of vacant land by region, zoning and year."""
    return prices.land_prices_per_square_metre(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per year, region and property type."""
    return prices.estimate_price_quantiles(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def suburb_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price and year-over-year growth per suburb and year."""
    return growth.suburb_yearly_growth(read_staged_sales(spark, data_dir))


def suburb_median_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suburb's median year-over-year growth across all years."""
    return growth.suburb_median_growth(read_staged_sales(spark, data_dir))


def top_unit_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suburbs by median unit price growth from 2001 to 2024."""
    return growth.rank_suburbs_by_growth(
        growth.unit_growth(read_staged_sales(spark, data_dir))
    )


def top_suburbs_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metro and regional breakdown of the top ten suburbs by unit price growth."""
    suburb_growth = materialize(growth.unit_growth(read_staged_sales(spark, data_dir)))
    return growth.summarise_top_suburbs_by_region(
        suburb_growth, read_table(spark, data_dir, "postcode_regions")
    )


def area_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank statistical areas by median year-over-year price growth."""
    return growth.area_growth_ranking(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_areas"),
    )


def metro_regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metro and regional price growth, year over year and since 2001."""
    return growth.compare_metro_and_regional(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def zoning_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly median price and growth per zoning code, including unknown zoning."""
    return growth.compute_yearly_growth(read_staged_sales(spark, data_dir), "zoning")


def sales_volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per year and per quarter."""
    return volume.by_period(read_staged_sale_terms(spark, data_dir))


def sales_volume_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly sales by region and by large (SA4) and small (SA2) statistical area."""
    regions = read_table(spark, data_dir, "postcode_regions")
    areas = read_table(spark, data_dir, "postcode_areas")
    return volume.by_area(read_staged_sales(spark, data_dir), regions, areas)


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales seasonality by month and quarter."""
    return volume.compute_seasonality(read_staged_sale_terms(spark, data_dir))


def weekly_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts, settlements and pending sales per week, including weeks with no activity."""
    return volume.sales_volume_by_week(read_staged_sale_terms(spark, data_dir))


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily contract and settlement counts."""
    return volume.sales_volume_by_day(
        read_staged_sale_terms(spark, data_dir), dim_dates(spark)
    )


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties sold per council and year, and in total."""
    return volume.estimate_distinct_properties(read_staged_sales(spark, data_dir))


def sales_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and total value of sales per property type."""
    return mix.sales_mix_by_type(read_staged_sales(spark, data_dir))


def type_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property type's share of sales per year."""
    return mix.sales_mix_by_year(read_staged_sales(spark, data_dir))


def type_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type mix of metro and regional sales."""
    return mix.sales_mix_by_region(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )


def flag_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly count and share of sales per property type quality flag."""
    return mix.count_flags_by_year(read_staged_sales(spark, data_dir))


def lga_yearly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly council scorecard, ranked by total sale value."""
    facts = fact_sales(read_staged_sales(spark, data_dir))
    materialized_facts = materialize(
        facts.select(
            "date_id", "lga_code", "property_id", "property_type", "sale_price"
        )
    )
    return councils.build_yearly_scorecard(
        materialized_facts, dim_dates(spark), read_table(spark, data_dir, "lga_names")
    )


def repeat_sale_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dwelling's price appreciation between consecutive sales."""
    return resales.resales(read_staged_sale_terms(spark, data_dir))


def resale_returns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median holding period, median gain and share of loss-making resales per year."""
    return resales.returns_by_year(repeat_sale_appreciation(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index from repeat sales of the same dwellings."""
    return indexes.repeat_sales_index(repeat_sale_appreciation(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly price index from all sales, controlling for suburb and property type mix."""
    return indexes.compute_mix_adjusted_index(read_staged_sales(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's top five comparables from the prior 365 days: same suburb and type, nearest in land area."""
    return comparables.comparable_sales(read_wide_staged_sales(spark, data_dir))
