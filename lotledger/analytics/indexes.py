"""Yearly price indexes that control for changes in the mix of properties sold.

Both are least-squares fits with one coefficient per year. Spark aggregates the sales into the normal
equations, whose size depends only on the number of years; only those are collected and solved on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.models.calendar import FIRST_YEAR, LAST_YEAR
from lotledger.models.geography import SUBURB

STRATUM_KEYS = (*SUBURB, "property_type")


def repeat_sales_index(
    resales: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Fit a repeat-sales index to the price ratios of resold dwellings, with year `first` = 100.

    Uses the method of Bailey, Muth and Nourse (1963). `pairs` counts the resale pairs that start
    or end in each year.
    """
    year_pair_totals = (
        resales.select(
            F.year("previous_date").alias("bought"),
            contract_year("sold"),
            "sale_price",
            "previous_price",
        )
        .filter(f"{first} <= bought AND bought < sold AND sold <= {last}")
        .groupBy("bought", "sold")
        .agg(F.count("*"), F.sum(F.log(F.col("sale_price") / F.col("previous_price"))))
    )
    num_years = last - first + 1
    normal_matrix = np.zeros((num_years, num_years))
    rhs = np.zeros(num_years)
    for purchase_year, sale_year, count, log_ratio_sum in year_pair_totals.collect():
        design_row = np.zeros(num_years)
        design_row[[purchase_year - first, sale_year - first]] = -1, 1
        normal_matrix += count * np.outer(design_row, design_row)
        rhs += log_ratio_sum * design_row
    return _solve_index(
        resales.sparkSession, first, normal_matrix, rhs, pairs=normal_matrix.diagonal()
    )


def compute_mix_adjusted_index(
    sales: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Fit an index to log prices with one fixed effect per (suburb, property type), with year `first` = 100.

    Fixed effects are removed by demeaning each stratum (the within transformation), so the
    number of strata does not affect the size of the normal equations.
    """
    years = range(first, last + 1)
    stratum_year_totals = (
        sales.dropna(subset=SUBURB)
        .filter(
            (F.col("sale_price") > 0) & F.year("contract_date").between(first, last)
        )
        .groupBy(*STRATUM_KEYS, contract_year())
        .agg(
            F.count("*").alias("sales"), F.sum(F.log("sale_price")).alias("log_prices")
        )
    )
    # Each stratum has at most one row per year, so the window partition and the map stay small.
    stratum_window = Window.partitionBy(*STRATUM_KEYS)
    weight = F.col("sales") / F.sum("sales").over(stratum_window)
    demeaned = stratum_year_totals.select(
        "year",
        "sales",
        weight.alias("weight"),
        (F.col("log_prices") - weight * F.sum("log_prices").over(stratum_window)).alias(
            "excess"
        ),
        F.map_from_entries(
            F.collect_list(F.struct("year", "sales")).over(stratum_window)
        ).alias("sales_in"),
    )
    cross_product_sums = F.array(
        *[F.expr(f"sum(weight * coalesce(sales_in[{year}], 0))") for year in years]
    )
    equations = demeaned.groupBy("year").agg(
        F.sum("sales"), F.sum("excess"), cross_product_sums
    )
    counts = np.zeros(len(years))
    rhs = np.zeros(len(years))
    cross_products = np.zeros((len(years), len(years)))
    for year, *sums in equations.collect():
        counts[year - first], rhs[year - first], cross_products[year - first] = sums
    return _solve_index(
        sales.sparkSession, first, np.diag(counts) - cross_products, rhs, sales=counts
    )


def _solve_index(
    spark: SparkSession,
    base_year: int,
    normal_matrix: np.ndarray,
    rhs: np.ndarray,
    **counts: np.ndarray,
) -> DataFrame:
    """Solve for yearly log price levels with the base year fixed at 0. Years not connected to it get a null index."""
    num_years = len(rhs)
    is_connected = np.arange(num_years) == 0
    for _ in range(num_years):
        is_connected |= (normal_matrix[is_connected] != 0).any(axis=0)
    free_indices = np.flatnonzero(is_connected)[1:]
    log_levels = np.zeros(num_years)
    log_levels[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    columns = {
        "year": np.arange(base_year, base_year + num_years, dtype=np.int32),
        **{name: count.astype(np.int64) for name, count in counts.items()},
        "price_index": pa.array(100 * np.exp(log_levels), mask=~is_connected),
    }
    return spark.createDataFrame(pa.table(columns))
