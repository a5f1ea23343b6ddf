"""Price appreciation between consecutive sales of the same dwelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.measures import percent_change
from lotledger.models.properties import has_property_id
from lotledger.operators.medians import FINE, median, summarize, total
from lotledger.operators.picks import first_per_group

# Units share their building's property id, so the key includes the unit number.
DWELLING_KEYS = ("property_id", "unit_number")
DAYS_PER_YEAR = 365.25
MIN_ANNUALISED_HOLDING_DAYS = 365


def resales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the dwelling's previous sale and compute the total and annualised gain.

    Sales are first deduplicated to the latest published record per dwelling and contract date,
    which limits each window partition to one row per calendar day.
    """
    valid_sales = sales.filter(
        has_property_id() & F.expr("contract_date IS NOT NULL AND sale_price > 0")
    )
    dedup_order = [F.desc_nulls_last("processed_datetime"), F.desc("sale_price")]
    dwelling_window = Window.partitionBy(*DWELLING_KEYS).orderBy("contract_date")
    resale_pairs = first_per_group(
        valid_sales, [*DWELLING_KEYS, "contract_date"], dedup_order
    ).select(
        *DWELLING_KEYS,
        "contract_date",
        "sale_price",
        F.lag("contract_date").over(dwelling_window).alias("previous_date"),
        F.lag("sale_price").over(dwelling_window).alias("previous_price"),
    )
    price = F.col("sale_price")
    previous_price = F.col("previous_price")
    days_held = F.datediff("contract_date", "previous_date")
    annual_growth_pct = 100.0 * (
        F.pow(price / previous_price, DAYS_PER_YEAR / days_held) - 1
    )
    return resale_pairs.filter("previous_date IS NOT NULL").withColumns(
        {
            "days_held": days_held,
            "gain_pct": percent_change(price, previous_price),
            "annual_growth_pct": F.when(
                days_held >= MIN_ANNUALISED_HOLDING_DAYS, annual_growth_pct
            ),
        }
    )


def returns_by_year(resale_pairs: DataFrame) -> DataFrame:
    """Return the resale count, share sold at a loss, median holding period and median gain per resale year."""
    yearly_summary = summarize(
        resale_pairs.select("*", contract_year()),
        ["year"],
        count="resales",
        median_days_held=median("days_held"),
        median_gain_pct=median("gain_pct", FINE),
        median_annual_growth_pct=median("annual_growth_pct", FINE),
        losses=total(F.col("sale_price") < F.col("previous_price")),
    )
    return yearly_summary.select(
        "year",
        "resales",
        (F.col("losses") / F.col("resales")).alias("loss_share"),
        "median_days_held",
        "median_gain_pct",
        "median_annual_growth_pct",
    )
