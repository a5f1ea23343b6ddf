"""Arithmetic helpers shared by the reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def exact_amount(col_name: str) -> Column:
    """Cast a whole-dollar column to decimal(38,0) so that sums do not overflow."""
    return F.col(col_name).cast("decimal(38,0)")


def percent_change(new: Column, old: Column) -> Column:
    """Return the percentage change from `old` to `new`, or null unless `old` is positive."""
    return F.when(old > 0, 100.0 * (new - old) / old)


def share(count_col: str, *partition_cols: str) -> Column:
    """Return a count as a fraction of its window total. Intended for aggregates with few rows per window partition."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def previous_year_value(value_col: str, *partition_cols: str) -> Column:
    """Return the previous calendar year's value, assuming one row per `partition_cols` group and year.

    If that year is missing, the result is null; earlier values are not carried forward.
    """
    return F.max(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
    )
