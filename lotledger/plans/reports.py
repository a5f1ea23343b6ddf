"""Publish the market reports as warehouse tables from a single persisted copy of the staged sales."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
from lotledger.models.calendar import FIRST_YEAR, PUBLISHED_YEARS, dim_dates
from lotledger.models.facts import fact_sales
from lotledger.quality.staged import quality_report
from lotledger.sources.storage import materialize
from lotledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class ReportContext:
    """Report inputs: persisted staged sales, lookup tables and shared intermediate results.

    `years` is the inclusive year range for the price indexes and growth comparisons.
    """

    sales: DataFrame
    regions: DataFrame
    areas: DataFrame
    council_names: DataFrame
    years: tuple[int, int] = PUBLISHED_YEARS

    @cached_property
    def calendar(self) -> DataFrame:
        return dim_dates(self.sales.sparkSession)

    @cached_property
    def resales(self) -> DataFrame:
        return materialize(resales.resales(self.sales))

    @cached_property
    def unit_growth(self) -> DataFrame:
        return materialize(growth.unit_growth(self.sales, *self.years))


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "median_price_by_year_type": lambda ctx: prices.median_prices_by_year_and_type(
        ctx.sales
    ),
    "median_price_by_quarter_type": lambda ctx: prices.median_prices_by_quarter_and_type(
        ctx.sales
    ),
    "type_price_comparison": lambda ctx: prices.pivot_median_prices_by_type(ctx.sales),
    "median_price_by_region": lambda ctx: prices.median_prices_by_region_and_type(
        ctx.sales, ctx.regions
    ),
    "rolling_median_price": lambda ctx: prices.rolling_median_prices_by_month(
        ctx.sales, ctx.regions
    ),
    "land_price_per_sqm": lambda ctx: prices.land_prices_per_square_metre(
        ctx.sales, ctx.regions
    ),
    "suburb_yearly_growth": lambda ctx: growth.suburb_yearly_growth(ctx.sales),
    "suburb_median_growth": lambda ctx: growth.suburb_median_growth(ctx.sales),
    "top_unit_suburbs": lambda ctx: growth.rank_suburbs_by_growth(ctx.unit_growth),
    "top_suburbs_by_region": lambda ctx: growth.summarise_top_suburbs_by_region(
        ctx.unit_growth, ctx.regions
    ),
    "area_growth_ranking": lambda ctx: growth.area_growth_ranking(ctx.sales, ctx.areas),
    "metro_regional_growth": lambda ctx: growth.compare_metro_and_regional(
        ctx.sales, ctx.regions, ctx.years[0]
    ),
    "zoning_price_trend": lambda ctx: growth.compute_yearly_growth(ctx.sales, "zoning"),
    "sales_volume_by_period": lambda ctx: volume.by_period(ctx.sales),
    "sales_volume_by_area": lambda ctx: volume.by_area(
        ctx.sales, ctx.regions, ctx.areas
    ),
    "sales_seasonality": lambda ctx: volume.compute_seasonality(ctx.sales),
    "weekly_sales_calendar": lambda ctx: volume.sales_volume_by_week(ctx.sales),
    "daily_sales_calendar": lambda ctx: volume.sales_volume_by_day(
        ctx.sales, ctx.calendar
    ),
    "sales_volume_by_type": lambda ctx: mix.sales_mix_by_type(ctx.sales),
    "type_share_by_year": lambda ctx: mix.sales_mix_by_year(ctx.sales),
    "type_mix_by_region": lambda ctx: mix.sales_mix_by_region(ctx.sales, ctx.regions),
    "flag_prevalence": lambda ctx: mix.count_flags_by_year(ctx.sales),
    "lga_yearly_scorecard": lambda ctx: councils.build_yearly_scorecard(
        fact_sales(ctx.sales), ctx.calendar, ctx.council_names
    ),
    "repeat_sale_appreciation": lambda ctx: ctx.resales,
    "resale_returns_by_year": lambda ctx: resales.returns_by_year(ctx.resales),
    "repeat_sales_index": lambda ctx: indexes.repeat_sales_index(
        ctx.resales, *ctx.years
    ),
    "mix_adjusted_price_index": lambda ctx: indexes.compute_mix_adjusted_index(
        ctx.sales, *ctx.years
    ),
    "comparable_sales": lambda ctx: comparables.comparable_sales(ctx.sales),
    "qa_report": lambda ctx: quality_report(ctx.sales),
}


def get_report_year_range(sales: DataFrame) -> tuple[int, int]:
    """Return the range from the first fully published year to the latest contract year.

    Contracts dated after their publication are treated as data entry errors and do not extend the range.
    """
    valid_sales = sales.filter(
        "contract_date <= processed_datetime AND processed_datetime <= current_timestamp()"
    )
    return FIRST_YEAR, max(
        FIRST_YEAR,
        valid_sales.agg(F.max(F.year("contract_date"))).first()[0] or FIRST_YEAR,
    )


def publish_reports(
    warehouse: Warehouse, ctx: ReportContext, names: Sequence[str] = ()
) -> None:
    """Overwrite the table of each named report, or of every report if `names` is empty."""
    for name in names or REPORTS:
        warehouse.replace(name, REPORTS[name](ctx))
        log.info("Published %s", warehouse.sql_name(name))
