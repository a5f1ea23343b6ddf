"""Data quality reports over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.data_folder import (
    open_temp_ledger,
    read_staged_sales,
    materialize_staged_sales,
    read_staged_sale_terms,
)
from lotledger.models import publish
from lotledger.models.calendar import dim_dates
from lotledger.models.geography import dim_location
from lotledger.quality import checks, ledger, lookups, suite
from lotledger.quality import staged as staged_reports
from lotledger.sources.tables import read_table
from lotledger.sources.warehouse import Warehouse

FREQUENT_SHARE = 0.002


def _build_models_to_check(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    columns = (
        "unique_row_id",
        "property_id",
        "sale_price",
        "property_type",
        "postcode",
        "suburb",
        "lga_code",
    )
    sales = materialize_staged_sales(spark, data_dir, *columns)
    regions = read_table(spark, data_dir, "postcode_regions")
    return {
        publish.REGION_LOOKUP: regions,
        publish.STAGE_SALES: sales,
        publish.DIM_LOCATION: dim_location(sales, regions),
        publish.DIM_DATES: dim_dates(spark),
    }


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every declared check. Failures with severity 'error' have status 'fail'."""
    report = suite.run_checks(
        Warehouse.temporary(spark),
        _build_models_to_check(spark, data_dir),
        suite.model_checks(),
    )
    checks.log_outcomes(report)
    return report


def schema_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the declared checks, with their row counts."""
    return suite.store_failures(
        Warehouse.temporary(spark),
        _build_models_to_check(spark, data_dir),
        suite.model_checks(),
    )


def qa_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and mismatch counts, sales per type and the twenty largest duplicate groups."""
    return staged_reports.quality_report(read_staged_sales(spark, data_dir))


def classification_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose address or category is inconsistent with their property type."""
    return staged_reports.classification_mismatches(read_staged_sales(spark, data_dir))


def duplicate_sale_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property and contract date that still has multiple sales after staging."""
    return staged_reports.duplicate_groups(read_staged_sale_terms(spark, data_dir))


def multi_unit_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much multi-unit contracts inflate each year's total sales value."""
    return staged_reports.multi_unit_contracts(read_staged_sale_terms(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced far from their peer group median, such as nominal transfers and mistyped prices."""
    return staged_reports.price_outliers(
        materialize_staged_sales(spark, data_dir, *staged_reports.OUTLIER_COLUMNS)
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the settlement and publication lag of sales."""
    return staged_reports.reporting_lag(read_staged_sales(spark, data_dir))


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality, skew and length of every ledger column."""
    return ledger.profile_columns(read_table(spark, data_dir, "sale_ledger"))


def approx_frequent_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return property IDs found in at least 0.2% of ledger rows, such as large estates and the blank ID."""
    return ledger.frequent_values(
        read_table(spark, data_dir, "sale_ledger"), "property_id", FREQUENT_SHARE
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row keys shared by different sales."""
    return ledger.key_collisions(read_table(spark, data_dir, "sale_ledger"))


def dedup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger rows remaining after each deduplication step, per contract year."""
    return ledger.dedup_funnel(read_table(spark, data_dir, "sale_ledger"))


def superseded_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices and street names superseded by later corrections."""
    return ledger.superseded_versions(read_table(spark, data_dir, "sale_ledger"))


def merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales, corrections and republications that the merge skips because their key already exists."""
    temp_ledger = open_temp_ledger(spark, data_dir)
    sales = read_table(spark, data_dir, "yearly_sales")
    temp_ledger.merge(sales)
    return ledger.merge_losses(temp_ledger.rows(), sales)


def year_end_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each year's sales at year end and the change in median price since then."""
    return ledger.year_end_revisions(read_table(spark, data_dir, "sale_ledger"))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales with no match in each of the calendar, council, region and area lookups."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("lga_names", "postcode_regions", "postcode_areas")
    ]
    return lookups.star_integrity(
        read_staged_sales(spark, data_dir), dim_dates(spark), *tables
    )


def unmapped_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale postcodes that map to no region, with the reason."""
    return lookups.unmapped_postcodes(
        read_staged_sales(spark, data_dir),
        read_table(spark, data_dir, "postcode_regions"),
    )
