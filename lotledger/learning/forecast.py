"""Forecast each council's monthly sales volume one year ahead.

The annual total is the council's recent level plus a damped trend. It is distributed over the months
by the council's seasonality, which is shrunk towards the pooled seasonality of all councils when sales
are sparse. Both are weighted sums of monthly counts, so fitting reduces to an aggregation.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.models.calendar import FIRST_YEAR

YEARLY_DECAY = 0.6
TREND_DAMPING = 0.3
# Weight of the pooled seasonality prior, as an equivalent number of the council's own sales.
PRIOR_SALES = 2_000


def year_weights(n_years: int) -> list[float]:
    """Return the weight of each past year's total in the next year's forecast, oldest first."""
    offset = np.arange(-n_years, 0)
    level = YEARLY_DECAY**-offset / np.sum(YEARLY_DECAY**-offset)
    if n_years == 1:
        return level.tolist()
    centre = level @ offset
    slope = level * (offset - centre) / (level @ (offset - centre) ** 2)
    return (level - TREND_DAMPING * centre * slope).tolist()


def forecast_volume(
    sales: DataFrame, year: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Compute `forecast_sales` for each month of `year` from the preceding years.

    Returns twelve rows for every council that had a sale in the previous year. Each row also
    includes `actual_sales` to date and `year_ago_sales`.
    """
    if year <= first_year:
        raise ValueError(f"Nothing to learn from between {first_year} and {year}.")
    counts = (
        sales.filter(
            F.isnotnull("lga_code") & F.year("contract_date").between(first_year, year)
        )
        .groupBy("lga_code", contract_year(), F.month("contract_date").alias("month"))
        .count()
    )

    def aggregate_month(month: int) -> Column:
        periods = {
            "history": f"< {year}",
            "year_ago_sales": f"= {year - 1}",
            "actual_sales": f"= {year}",
        }
        sums = [
            f"sum(if(month = {month} AND year {period}, count, 0)) AS {name}"
            for name, period in periods.items()
        ]
        return F.expr(
            f"struct(make_date({year}, {month}, 1) AS month, {', '.join(sums)})"
        )

    weight = F.get(F.lit(year_weights(year - first_year)), F.col("year") - first_year)
    monthly_df = (
        counts.groupBy("lga_code")
        .agg(
            F.greatest(F.sum(F.col("count") * weight), F.lit(0.0)).alias(
                "year_forecast"
            ),
            F.sum(F.when(F.col("year") < year, F.col("count"))).alias("all_history"),
            F.bool_or(F.col("year") == year - 1).alias("active"),
            F.array(*map(aggregate_month, range(1, 13))).alias("months"),
        )
        .filter("active")
        .select("lga_code", "year_forecast", "all_history", F.inline("months"))
    )
    month_window = Window.partitionBy("month")
    pooled_seasonality = F.sum("history").over(month_window) / F.sum(
        "all_history"
    ).over(month_window)
    seasonality = (F.col("history") + PRIOR_SALES * pooled_seasonality) / (
        F.col("all_history") + PRIOR_SALES
    )
    forecast = F.round(F.col("year_forecast") * seasonality, 4).alias("forecast_sales")
    return monthly_df.select(
        "lga_code", "month", "actual_sales", "year_ago_sales", forecast
    )


def compute_holdout_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with total actual sales and the total absolute errors of the forecast and year-ago baseline."""
    return forecast.selectExpr(
        "sum(actual_sales) AS sales",
        "sum(abs(forecast_sales - actual_sales)) AS forecast_error",
        "sum(abs(year_ago_sales - actual_sales)) AS year_ago_error",
    )
