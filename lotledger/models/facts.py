"""The sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import date_id
from lotledger.functions.keys import location_key
from lotledger.models.calendar import in_calendar


def fact_sales(sales: DataFrame) -> DataFrame:
    """Build one row per staged sale with its foreign keys, which are null where a dimension has no matching row.

    The keys are derived with the same expressions as in the dimensions, so no joins are needed.
    """
    contract_date = F.col("contract_date")
    has_location = F.col("postcode").isNotNull() & F.col("suburb").isNotNull()
    return sales.select(
        "unique_row_id",
        "property_id",
        "lga_code",
        F.when(in_calendar(contract_date), date_id(contract_date)).alias("date_id"),
        F.when(has_location, location_key()).alias("location_id"),
        "processed_datetime",
        "contract_date",
        "settlement_date",
        "sale_price",
        "land_area_sqm",
        "property_type",
    )
