"""Matching jobs that run on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.data_folder import read_staged_sales, materialize_staged_sales
from lotledger.matching import identities, spellings
from lotledger.sources.storage import materialize


def _load_normalised_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = materialize_staged_sales(spark, data_dir, *spellings.SALE_COLUMNS)
    return spellings.with_canonical_street(
        sales, materialize(spellings.match_street_spellings(sales))
    )


def blank_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with no property id, along with any id recovered from their address."""
    return identities.recover_blank_ids(read_staged_sales(spark, data_dir))


def property_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same property, across id and address changes."""
    return identities.identity_groups(read_staged_sales(spark, data_dir))


def address_variant_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report street name variants with their canonical spelling and counts of duplicate sales and split properties."""
    return spellings.variant_report(
        materialize_staged_sales(spark, data_dir, *spellings.SALE_COLUMNS)
    )


def respelt_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dwellings with multiple sales on the same day under different street spellings."""
    return spellings.find_spelling_duplicates(_load_normalised_sales(spark, data_dir))


def respelt_split_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose property ids are split across multiple street spellings."""
    return spellings.split_properties(_load_normalised_sales(spark, data_dir))
