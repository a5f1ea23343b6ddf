"""Sales volume aggregations by time period and geographic area."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year, year_week_id
from lotledger.functions.measures import indicator, share
from lotledger.models.calendar import FIRST_DAY, LAST_DAY, dim_dates
from lotledger.models.geography import dominant_areas, dominant_regions
from lotledger.models.properties import has_property_id
from lotledger.operators.joins import join_null_safe
from lotledger.operators.medians import median, summarize, total

# 2**14 HyperLogLog registers give a 0.8% standard error with a sketch of at most 16 KB.
SKETCH_PRECISION = 14


def count_sales(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the row count of each group as `sales`."""
    return sales.groupBy(*group_cols).agg(F.count("*").alias("sales"))


def by_period(sales: DataFrame) -> DataFrame:
    """Return yearly and quarterly sales counts in one table. Undated sales are grouped under a null year."""
    quarterly_counts = count_sales(
        sales, contract_year(), F.quarter("contract_date").alias("quarter")
    )
    period = F.when(F.grouping("quarter") == 1, "year").otherwise("quarter")
    return (
        quarterly_counts.groupingSets(
            [["year", "quarter"], ["year"]], "year", "quarter"
        )
        .agg(period.alias("period"), F.sum("sales").alias("sales"))
        .filter("period = 'year' OR year IS NOT NULL")
        .select("period", "year", "quarter", "sales")
    )


def by_area(sales: DataFrame, regions: DataFrame, areas: DataFrame) -> DataFrame:
    """Count yearly sales by region and by large (SA4) and small (SA2) statistical area.

    Sales are pre-aggregated by postcode to reduce the input to the lookup joins.
    """
    postcode_counts = count_sales(
        sales.filter("contract_date IS NOT NULL"), "postcode", contract_year()
    )
    enriched = join_null_safe(
        join_null_safe(postcode_counts, dominant_regions(regions), ["postcode"]),
        dominant_areas(areas),
        ["postcode"],
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("area_level"),
            F.col(f"{prefix}_code").alias("area_code"),
            F.col(f"{prefix}_name").alias("area_name"),
        )
        for level, prefix in (("region", "gccsa"), ("sa4", "sa4"), ("sa2", "sa2"))
    ]
    return (
        enriched.select(F.inline(F.array(*level_structs)), "year", "sales")
        .groupBy("area_level", "area_code", "area_name", "year")
        .agg(F.sum("sales").alias("sales"))
    )


def compute_seasonality(sales: DataFrame) -> DataFrame:
    """Return all twelve months with their monthly and quarterly sales shares and the number of years each was the peak."""
    dated_sales = sales.filter("contract_date IS NOT NULL")
    monthly_counts = count_sales(
        dated_sales, contract_year(), F.month("contract_date").alias("month")
    )
    with_peak_flag = monthly_counts.withColumn(
        "peak", F.col("sales") == F.max("sales").over(Window.partitionBy("year"))
    )
    month_spine = sales.sparkSession.range(1, 13, numPartitions=1).selectExpr(
        "int(id) AS month", "0L AS sales"
    )
    month_totals = (
        with_peak_flag.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month", F.ceil(F.col("month") / 3).cast("int").alias("quarter"))
        .agg(F.sum("sales").alias("sales"), F.count_if("peak").alias("peak_years"))
    )
    quarter_total, grand_total = (
        F.sum("sales").over(Window.partitionBy(*keys)) for keys in (["quarter"], [])
    )
    return month_totals.select(
        "month",
        "quarter",
        "sales",
        share("sales").alias("month_share"),
        F.try_divide(quarter_total, grand_total).alias("quarter_share"),
        "peak_years",
    )


def sales_volume_by_week(sales: DataFrame) -> DataFrame:
    """Return contracts, median contract price, settlements and pending sales for every calendar week.

    A sale is pending from contract to settlement. The pending count is a running total of +1 and -1
    deltas over the calendar's 2,200 weeks, which avoids a range join between sales and weeks.
    """
    events = _to_sale_events(sales).filter(F.col("day") <= LAST_DAY)
    is_contract = F.col("signing")
    in_range = F.col("day") >= FIRST_DAY
    pending_delta = indicator(
        F.col("contract_date") < F.col("settlement_date")
    ) * F.when(is_contract, 1).otherwise(-1)
    # Events before the calendar starts are clamped to its first week and affect only the pending count.
    weekly_metrics = summarize(
        events.withColumn(
            "year_week_id", year_week_id(F.greatest("day", F.lit(FIRST_DAY)))
        ),
        ["year_week_id"],
        contracts=total(in_range & is_contract),
        settlements=total(in_range & ~is_contract),
        median_price=median(F.when(in_range & is_contract, F.col("sale_price"))),
        pending=total(pending_delta),
    )
    days_by_week = dim_dates(sales.sparkSession).groupBy("year_week_id")
    weeks = days_by_week.agg(
        F.min("full_date").alias("first_day"), F.max("full_date").alias("last_day")
    )
    return (
        join_null_safe(weeks, weekly_metrics, ["year_week_id"])
        .fillna(0, ["contracts", "settlements", "pending"])
        .withColumn("pending", F.sum("pending").over(Window.orderBy("year_week_id")))
    )


def sales_volume_by_day(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add daily `contracts` and `settlements` counts to every row of a date dimension."""
    daily_counts = (
        _to_sale_events(sales)
        .groupBy(F.col("day").alias("full_date"))
        .agg(
            F.count_if("signing").alias("contracts"),
            F.count_if(~F.col("signing")).alias("settlements"),
        )
    )
    count_cols = ["contracts", "settlements"]
    return (
        calendar.join(daily_counts, "full_date", "left")
        .fillna(0, count_cols)
        .select(*calendar.columns, *count_cols)
    )


def estimate_distinct_properties(sales: DataFrame) -> DataFrame:
    """Count sales and approximate distinct properties by council and year, with subtotals and a grand total.

    HyperLogLog sketches are built once per council and year, then merged to compute the totals.
    """
    sketches = (
        sales.filter(
            has_property_id()
            & F.expr("contract_date IS NOT NULL AND lga_code IS NOT NULL")
        )
        .groupBy("lga_code", contract_year())
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("property_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    grain = F.lit(["lga_year", "lga", "year", "all"])[F.grouping_id().cast("int")]
    return (
        sketches.cube("lga_code", "year")
        .agg(
            grain.alias("grain"),
            F.sum("sales").alias("sales"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("properties"),
        )
        .select("grain", "lga_code", "year", "sales", "properties")
    )


def _to_sale_events(sales: DataFrame) -> DataFrame:
    """Explode each sale into one event per non-null date (`day`); `signing` is true for contracts, false for settlements."""
    event_dates = F.create_map(
        F.lit(True), "contract_date", F.lit(False), "settlement_date"
    )
    return sales.select("*", F.explode(event_dates).alias("signing", "day")).filter(
        "day IS NOT NULL"
    )
