"""Shared readers for queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.ingest.ledger import Ledger
from lotledger.models.staging import (
    build_republished_filter,
    stage_sales,
    stage_sale_terms,
)
from lotledger.sources.storage import materialize
from lotledger.sources.tables import read_table
from lotledger.sources.warehouse import Warehouse


def open_temp_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Create a ledger in a temporary warehouse, seeded from `sale_ledger`."""
    ledger = Ledger(Warehouse.temporary(spark))
    ledger.start_from(read_table(spark, data_dir, "sale_ledger"))
    return ledger


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales lazily, so single-pass jobs benefit from column pruning."""
    return stage_sales(read_table(spark, data_dir, "sale_ledger"))


def read_wide_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales for jobs that need many columns. An initial pass lets most rows skip the shuffles."""
    ledger = read_table(spark, data_dir, "sale_ledger")
    return stage_sales(ledger, build_republished_filter(ledger))


def read_staged_sale_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales for jobs that need only the property, date and price columns."""
    return stage_sale_terms(read_table(spark, data_dir, "sale_ledger"))


def materialize_staged_sales(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Eagerly materialize the selected staged sales columns for jobs that read them multiple times."""
    return materialize(read_staged_sales(spark, data_dir).select(*columns))
