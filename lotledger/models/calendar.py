"""The calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.calendar import date_id, iso_week, year_week_id

# Inclusive date range of the calendar dimension.
FIRST_DAY = date(1990, 1, 1)
LAST_DAY = date(2030, 12, 30)

# The years for which sales have been published in full.
FIRST_YEAR = 2001
LAST_YEAR = 2024
PUBLISHED_YEARS = (FIRST_YEAR, LAST_YEAR)


def in_calendar(day: Column) -> Column:
    """Check whether `day` falls within the calendar dimension's date range."""
    return day.between(FIRST_DAY, LAST_DAY)


def dim_dates(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day with its date key, date parts and week attributes. Sunday is day 1 of the week."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = F.col("full_date")
    return day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_id(day).alias("date_id"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("day_of_week_num"),
        F.date_format(day, "EEEE").alias("day_of_week_name"),
        iso_week(day).alias("iso_week"),
        year_week_id(day).alias("year_week_id"),
    )
