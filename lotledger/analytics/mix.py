"""Sales mix by property type. Shares are computed over pre-aggregated counts, with only a few rows per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics.volume import count_sales
from lotledger.functions.calendar import contract_year
from lotledger.functions.measures import exact_amount, share
from lotledger.models.geography import with_region


def sales_mix_by_type(sales: DataFrame) -> DataFrame:
    """Return the sale count, share of all sales and total value per property type."""
    type_totals = sales.groupBy("property_type").agg(
        F.count("*").alias("sales"),
        F.sum(exact_amount("sale_price")).alias("total_value"),
    )
    return type_totals.select(
        "property_type", "sales", share("sales").alias("share"), "total_value"
    )


def sales_mix_by_year(sales: DataFrame) -> DataFrame:
    """Return each property type's sale count and share of sales per year."""
    counts = count_sales(
        sales.filter("contract_date IS NOT NULL"), contract_year(), "property_type"
    )
    year_sales = F.sum("sales").over(Window.partitionBy("year"))
    return counts.withColumns(
        {"year_sales": year_sales, "share": share("sales", "year")}
    )


def sales_mix_by_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Return sale counts per region and property type, with their shares of the region and type totals."""
    counts = count_sales(with_region(sales, regions), "region", "property_type")
    return counts.withColumns(
        {
            "share": share("sales", "region"),
            "share_of_type": share("sales", "property_type"),
        }
    )


def count_flags_by_year(sales: DataFrame) -> DataFrame:
    """Count sales per year and property type quality flag. Unflagged sales are grouped under null."""
    return count_sales(sales, contract_year(), "property_type_flag").withColumn(
        "share", share("sales", "year")
    )
