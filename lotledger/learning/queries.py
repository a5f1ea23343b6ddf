"""Queries that run the models on the tables in a data folder. Models are saved to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.data_folder import read_staged_sales, materialize_staged_sales
from lotledger.learning import backtests, segments, vacant_land, valuation
from lotledger.models.calendar import PUBLISHED_YEARS
from lotledger.sources.warehouse import Warehouse


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for 2023 and 2024 sales with a model trained on earlier years."""
    sales = materialize_staged_sales(
        spark, data_dir, "unique_row_id", *valuation.SALE_COLUMNS
    )
    return backtests.value_recent_sales(
        Warehouse.temporary(spark), sales, years=PUBLISHED_YEARS
    )


def vacant_land_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sales from 2020 onwards by their likelihood of being vacant land."""
    sales = materialize_staged_sales(
        spark,
        data_dir,
        "unique_row_id",
        *vacant_land.SALE_COLUMNS,
        "property_type_flag"
    )
    return backtests.score_recent_sales(
        Warehouse.temporary(spark), sales, years=PUBLISHED_YEARS
    )


def suburb_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suburbs into four market segments."""
    return segments.segment(
        segments.build_suburb_profiles(read_staged_sales(spark, data_dir))
    )


def sales_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each council's forecast and actual monthly sales for 2023."""
    return backtests.forecast_past_year(
        Warehouse.temporary(spark), read_staged_sales(spark, data_dir)
    )
