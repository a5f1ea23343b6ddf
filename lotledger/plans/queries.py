"""End-to-end jobs over the tables in a data folder. Each runs in a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.data_folder import open_temp_ledger
from lotledger.ingest.ledger import LEDGER_TABLE
from lotledger.plans.build import (
    run_price_report_pipeline,
    build_models,
    publish_models,
)
from lotledger.plans.ingest import ingest_archives
from lotledger.quality.dictionary import data_dictionary
from lotledger.quality.suite import model_checks
from lotledger.sources.tables import read_table
from lotledger.sources.warehouse import Warehouse


def annual_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all yearly archives into an empty ledger and return its rows."""
    return ingest_archives(
        Warehouse.temporary(spark), read_table(spark, data_dir, "sale_archives")
    ).rows()


def archives_to_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sale counts and median prices by year, region and type from the raw archives."""
    archives = read_table(spark, data_dir, "sale_archives")
    regions = read_table(spark, data_dir, "postcode_regions")
    return run_price_report_pipeline(Warehouse.temporary(spark), archives, regions)


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return each model's row count and check results."""
    ledger = read_table(spark, data_dir, "sale_ledger")
    regions = read_table(spark, data_dir, "postcode_regions")
    return build_models(Warehouse.temporary(spark), ledger, regions).summary()


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data dictionary for the ledger, region lookup and models from catalog metadata."""
    ledger = open_temp_ledger(spark, data_dir)
    models = publish_models(
        ledger.warehouse, ledger.rows(), read_table(spark, data_dir, "postcode_regions")
    )
    return data_dictionary(ledger.warehouse, [LEDGER_TABLE, *models], model_checks())
