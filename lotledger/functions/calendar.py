"""Keys and labels for calendar dates and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(date_col: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def iso_week(date_col: Column | str) -> Column:
    """Return the ISO 8601 week, e.g. 2025-W01. The ISO year can differ from the calendar year around New Year."""
    return F.format_string(
        "%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), date_col), F.weekofyear(date_col)
    )


def year_week_id(date_col: Column | str) -> Column:
    """Return the calendar year and week as yyyyWW. Weeks start on Sunday; week 0 precedes the first Sunday."""
    week_number = F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7)
    return (F.year(date_col) * 100 + week_number).cast("int")


def contract_year(alias: str = "year") -> Column:
    """Return the calendar year of `contract_date`, which all reports use as the year of sale."""
    return F.year("contract_date").alias(alias)
