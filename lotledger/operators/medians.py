"""Exact medians for groups of any size.

Spark's built-in `median` collects all of a group's values in one task's memory. This module
locates the median with a histogram instead:

1. Count the occurrences of each value per group, aggregating before the shuffle.
2. Sum the counts into narrow log-scale bands (histogram buckets). The number of bands is fixed,
   so a cumulative count per group is cheap; it identifies the band containing the median rank.
3. Sort only the distinct values in that band.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.joins import join_null_safe

# Bands per log unit. A coarse band is 0.4% wide, covering under 4,000 whole-dollar prices around
# one million. Ratios rarely repeat, so they use fine bands, which are 256 times narrower.
COARSE, FINE = 2**8, 2**16


class Statistic(NamedTuple):
    """An aggregation for `summarize`: a per-row value and weight, and a quantile (None to sum the weights)."""

    value: Column
    weight: Column
    quantile: float | None = None
    bands: int = COARSE


def quantile(value: Column | str, fraction: float, bands: int = COARSE) -> Statistic:
    """Define the exact quantile at `fraction`, averaging the two values if it falls between them.

    Nulls are ignored, and a group with no values yields null. `bands` affects only performance.
    """
    numeric_value = (F.col(value) if isinstance(value, str) else value).cast("double")
    return Statistic(
        numeric_value, numeric_value.isNotNull().cast("long"), fraction, bands
    )


def median(value: Column | str, bands: int = COARSE) -> Statistic:
    """Define the exact median, averaging the two middle values if the count is even."""
    return quantile(value, 0.5, bands)


def total(amount: Column) -> Statistic:
    """Define the sum of an integer column, or the count of rows matching a condition. Nulls count as zero."""
    return Statistic(
        F.lit(None).cast("double"), F.coalesce(amount.cast("long"), F.lit(0))
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    count: str | None = None,
    **statistics: Statistic
) -> DataFrame:
    """Group by `keys` and compute the named statistics in a single pass over `df`.

    Null keys form their own groups. `count` names an optional output column for the number of
    values in the first statistic, computed at no extra cost.
    """
    series_keys = [*keys, "_statistic", "_quantile"]
    sample_structs = [
        F.struct(
            F.lit(index).alias("_statistic"),
            F.lit(statistic.quantile).cast("double").alias("_quantile"),
            statistic.value.alias("_value"),
            statistic.weight.alias("_count"),
        )
        for index, statistic in enumerate(statistics.values())
    ]
    bands = F.get(
        F.lit([statistic.bands for statistic in statistics.values()]), "_statistic"
    )
    value_counts = _count_values(
        df.select(*keys, F.inline(F.array(*sample_structs))), series_keys, bands
    )
    quantile_bands = _select_quantile_bands(
        _count_bands(value_counts, series_keys), series_keys
    )
    candidates = join_null_safe(
        value_counts, quantile_bands, [*series_keys, "_band"], "inner"
    ).repartition(*keys)

    def build_agg_expr(index: int, use_total_weight: bool) -> Column:
        matches_statistic = F.col("_statistic") == index
        return (
            F.max(F.when(matches_statistic, F.col("_size")))
            if use_total_weight
            else F.avg(F.when(matches_statistic, _value_at_quantile()))
        )

    agg_exprs = [build_agg_expr(0, True).alias(count)] if count else []
    agg_exprs += [
        build_agg_expr(index, statistics[name].quantile is None).alias(name)
        for index, name in enumerate(statistics)
    ]
    return (
        _add_cumulative_counts(candidates, series_keys).groupBy(*keys).agg(*agg_exprs)
    )


def trailing_medians(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Compute each group's exact `median` and value `count` over trailing windows of `window_size` periods.

    `period_col` is an integer column, and each window is labelled by its last period. Every non-empty
    window produces a row. Only band counts are replicated to all their windows; individual values
    are replicated only to windows whose median falls in their band.
    """
    series_keys = [*keys, period_col]
    samples = df.dropna(subset=[period_col, value_col]).select(
        *series_keys,
        F.col(value_col).cast("double").alias("_value"),
        F.lit(1).alias("_count")
    )
    value_counts = _count_values(samples, series_keys, F.lit(COARSE))
    period = F.col(period_col)
    windowed_bands = _count_bands(value_counts, series_keys).withColumn(
        period_col, F.explode(F.sequence(period, period + (window_size - 1)))
    )
    median_bands = (
        _select_quantile_bands(
            _count_bands(windowed_bands, series_keys).withColumn(
                "_quantile", F.lit(0.5)
            ),
            series_keys,
        )
        .withColumn("_window", period)
        .withColumn(
            period_col, F.explode(F.sequence(period - (window_size - 1), period))
        )
    )
    candidates = join_null_safe(
        value_counts, median_bands, [*series_keys, "_band"], "inner"
    ).withColumn(period_col, F.col("_window"))
    return (
        _add_cumulative_counts(candidates.repartition(*series_keys), series_keys)
        .groupBy(*series_keys)
        .agg(F.max("_size").alias("count"), F.avg(_value_at_quantile()).alias("median"))
    )


def _count_values(
    samples: DataFrame, series_keys: Sequence[str], bands: Column
) -> DataFrame:
    band = F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * bands)
    return (
        samples.groupBy(*series_keys, "_value")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_band", band)
    )


def _count_bands(counts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*series_keys, "_band").agg(F.sum("_count").alias("_count"))


def _select_quantile_bands(
    band_counts: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Select the one or two bands containing each series' quantile, plus the null band, which holds its total.

    Adds `_size`, the number of values in the series, and `_below`, the number in lower bands.
    """
    series_window = Window.partitionBy(*series_keys).orderBy("_band")
    full_window, running_window = (
        series_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.unboundedFollowing, 0)
    )
    count_sum = F.sum("_count")
    cumulative_counts = band_counts.withColumns(
        {
            "_size": count_sum.over(full_window),
            "_below": count_sum.over(running_window) - F.col("_count"),
        }
    )
    return cumulative_counts.filter(
        "_band IS NULL OR _quantile * _size BETWEEN _below AND _below + _count"
    ).drop("_count")


def _add_cumulative_counts(
    candidates: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Add `_through`, the cumulative count of values in the series up to and including this row."""
    band_window = (
        Window.partitionBy(*series_keys, "_band")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return candidates.withColumn(
        "_through", F.col("_below") + F.sum("_count").over(band_window)
    )


def _value_at_quantile() -> Column:
    return F.expr(
        "CASE WHEN _quantile * _size BETWEEN _through - _count AND _through THEN _value END"
    )
