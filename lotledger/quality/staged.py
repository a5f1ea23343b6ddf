"""Data quality reports on staged sales: type mismatches, remaining duplicates, price outliers and reporting lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.classify import (
    LETTERED_NUMBER_PATTERN,
    TOWNHOUSE,
    UNIT,
    VACANT_CATEGORY,
    VACANT_LAND,
)
from lotledger.functions.measures import exact_amount
from lotledger.functions.times import to_utc_date
from lotledger.models.properties import has_property_id
from lotledger.operators.joins import join_skewed
from lotledger.operators.medians import median, quantile, summarize, total
from lotledger.operators.picks import first_per_group

NULL_CHECKS = "NULL_CHECKS"
TYPE_DISTRIBUTION = "PROPERTY_TYPE_DISTRIBUTION"
DUPLICATES = "DUPLICATES"

OUTLIER_COLUMNS = (
    "unique_row_id",
    "property_id",
    "postcode",
    "contract_date",
    "property_type",
    "sale_price",
)


def _mismatch_conditions() -> dict[str, Column]:
    """Return the property type mismatch conditions by name. A lettered number matches anywhere, e.g. in 2/14A."""
    property_type = F.col("property_type")
    return {
        "section_mismatch": F.col("unit_number").isNotNull() & (property_type != UNIT),
        "townhouse_mismatch": F.col("street_number").rlike(LETTERED_NUMBER_PATTERN)
        & (property_type != TOWNHOUSE),
        "vacantland_mismatch": (F.col("property_category") == VACANT_CATEGORY)
        & (property_type != VACANT_LAND),
    }


def quality_report(sales_df: DataFrame, max_duplicate_groups: int = 20) -> DataFrame:
    """Return null and mismatch counts, sales per property type and the largest duplicate groups in one table.

    A duplicate group is a property and contract date with multiple sales; its row stores the
    property id in `property_type`. All three sections are computed in one pass using grouping sets.
    """
    conditions = {
        f"null_{name}": F.isnull(name)
        for name in ("property_id", "sale_price", "property_type")
    }
    conditions |= _mismatch_conditions()
    flagged_df = sales_df.select(
        "property_type",
        "property_id",
        "contract_date",
        F.lit(True).alias("is_sale"),
        *[condition.alias(name) for name, condition in conditions.items()],
    )
    # Add an uncounted placeholder row so the counts are reported even for empty input.
    padded_df = flagged_df.unionByName(
        sales_df.sparkSession.sql("SELECT false AS is_sale"), allowMissingColumns=True
    )
    section = (
        F.when(F.grouping("property_type") == 0, TYPE_DISTRIBUTION)
        .when(F.grouping("property_id") == 0, DUPLICATES)
        .otherwise(NULL_CHECKS)
    )
    grouping_sets = [[], ["property_type"], ["property_id", "contract_date"]]
    counts_df = padded_df.groupingSets(
        grouping_sets, "property_type", "property_id", "contract_date"
    ).agg(
        section.alias("check_type"),
        F.count_if("is_sale").alias("total_rows"),
        *[F.count_if(name).alias(name) for name in conditions],
    )
    check_type = F.col("check_type")
    min_rows = (
        F.when(check_type == DUPLICATES, 2)
        .when(check_type == TYPE_DISTRIBUTION, 1)
        .otherwise(0)
    )
    report_df = first_per_group(
        counts_df.filter(F.col("total_rows") >= min_rows),
        ["check_type", "property_type"],
        [F.desc("total_rows"), "property_id"],
        max_duplicate_groups,
    )
    return report_df.select(
        check_type,
        F.coalesce("property_type", "property_id").alias("property_type"),
        "total_rows",
        *[
            F.when(check_type == NULL_CHECKS, F.col(name)).alias(name)
            for name in conditions
        ],
    )


def classification_mismatches(sales_df: DataFrame) -> DataFrame:
    """Return the sales that `quality_report` counts as mismatches, one row per sale and failed check."""
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in _mismatch_conditions().items()]
    )
    return sales_df.select(
        F.explode(failed_checks).alias("check_name"),
        "unique_row_id",
        "property_id",
        "contract_date",
        "unit_number",
        "street_number",
        "property_category",
        "property_type",
        "property_type_flag",
    ).filter("check_name IS NOT NULL")


def duplicate_groups(sales_df: DataFrame) -> DataFrame:
    """Return each property and contract date with multiple sales. Many `units` suggest a multi-unit contract."""
    return (
        sales_df.groupBy("property_id", "contract_date")
        .agg(
            F.count("*").alias("sales"),
            F.count_distinct("unit_number").alias("units"),
            F.count_distinct("sale_price").alias("prices"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
        .filter("sales > 1")
    )


def multi_unit_contracts(sales_df: DataFrame) -> DataFrame:
    """Count multi-unit contracts per year and measure how much they inflate the recorded value.

    Units of one property with the same dates and the same positive price are treated as one contract,
    where each sale records the full contract price.
    """
    unit = F.when(has_property_id(), F.col("unit_number"))
    contracts_df = (
        sales_df.filter("contract_date IS NOT NULL AND sale_price > 0")
        .groupBy("property_id", "contract_date", "settlement_date", "sale_price")
        .agg(
            F.count("*").alias("sales"),
            F.when(F.min(unit) != F.max(unit), F.count(unit)).alias("shared_by"),
        )
    )
    price = exact_amount("sale_price")
    repeat_count = F.coalesce(F.col("shared_by") - 1, F.lit(0))
    yearly_df = contracts_df.groupBy(contract_year()).agg(
        F.sum("sales").alias("priced_sales"),
        F.count("shared_by").alias("contracts"),
        F.coalesce(F.sum("shared_by"), F.lit(0)).alias("contract_sales"),
        F.sum(price * F.col("sales")).alias("recorded_value"),
        F.sum(price * repeat_count).alias("repeated_value"),
    )
    return yearly_df.withColumn(
        "repeated_share", F.expr("double(repeated_value) / double(recorded_value)")
    )


def price_outliers(
    sales_df: DataFrame, factor: float = 5.0, min_peers: int = 3
) -> DataFrame:
    """Return sales priced more than `factor` times above or below the median for their postcode, year and type.

    `sales_df` is scanned several times, so it should be materialized. It must contain `OUTLIER_COLUMNS`.
    """
    keys = ["postcode", "year", "property_type"]
    priced_df = sales_df.dropna(
        subset=["postcode", "contract_date", "sale_price"]
    ).select(
        "unique_row_id",
        "property_id",
        "postcode",
        contract_year(),
        "property_type",
        "sale_price",
    )
    stats_df = summarize(
        priced_df, keys, count="peer_sales", peer_median=median("sale_price")
    )
    price = F.col("sale_price").cast("double")
    peer_median = F.col("peer_median")
    joined_df = join_skewed(
        priced_df,
        stats_df.filter((F.col("peer_sales") >= min_peers) & (peer_median > 0)),
        keys,
        "inner",
    )
    direction = F.when(price * factor < peer_median, "low").when(
        price > peer_median * factor, "high"
    )
    return joined_df.withColumn("direction", direction).filter("direction IS NOT NULL")


def reporting_lag(sales_df: DataFrame) -> DataFrame:
    """Summarize days from contract to settlement and from settlement to publication, by year and property type."""
    published_date = to_utc_date("processed_datetime")
    lags_df = sales_df.dropna(
        subset=["contract_date", "settlement_date", "processed_datetime"]
    ).select(
        contract_year(),
        "property_type",
        F.datediff("settlement_date", "contract_date").alias("gap"),
        F.datediff(published_date, "settlement_date").alias("lag"),
        F.year(published_date).alias("published_in"),
    )
    return summarize(
        lags_df,
        ["year", "property_type"],
        count="sales",
        median_settlement_days=median("gap"),
        median_reporting_days=median("lag"),
        max_reporting_days=quantile("lag", 1.0),
        settled_before_contract=total(F.col("gap") < 0),
        published_in_later_year=total(F.col("published_in") > F.col("year")),
    ).withColumn("max_reporting_days", F.col("max_reporting_days").cast("int"))
