"""Queries that stream an input table through a monitor into a temporary warehouse and return the result."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.tables import stream_table
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming import monitors


def stream_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price and street name of every sale."""
    warehouse = Warehouse.temporary(spark)
    monitors.track_current_sales(
        warehouse, stream_table(spark, data_dir, "sale_ledger")
    ).awaitTermination()
    return monitors.current_sales(warehouse).rows()


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sales per month."""
    warehouse = Warehouse.temporary(spark)
    monitors.track_monthly_volume(
        warehouse, stream_table(spark, data_dir, "sale_ledger")
    ).awaitTermination()
    return monitors.monthly_volume(warehouse)


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and inconsistent values in incoming sales per publication week."""
    warehouse = Warehouse.temporary(spark)
    monitors.track_quality(
        warehouse, stream_table(spark, data_dir, "yearly_sales")
    ).awaitTermination()
    return monitors.read_quality_counters(warehouse)
