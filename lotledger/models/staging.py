"""Staged sales: the ledger deduplicated to one cleaned, classified row per sale.

A sale can be republished, either unchanged or with a corrected price or street name. Each version
is deduplicated first, then the latest version is selected. Both steps reduce rows before the
shuffle, so a sale with many duplicates or versions does not overload a single task.
Most sales are published only once; `build_republished_filter` lets those skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import classify
from lotledger.functions.text import strip_to_null, strip_upper
from lotledger.functions.times import timestamp_ntz_literal, utc_instant
from lotledger.operators.picks import first_per_group
from lotledger.operators.screens import BloomFilter
from lotledger.schemas import SALE_LEDGER
from lotledger.sources.storage import materialize, scratch_folder

# A sale's natural key, and the columns a correction may change. Values are compared as stored, before cleaning.
SALE_KEY = (
    "property_id",
    "section_no",
    "street_no",
    "locality",
    "contract_date",
    "settlement_date",
)
CORRECTABLE_COLUMNS = ("sale_price", "street_name")
VERSION_KEY = (*SALE_KEY, *CORRECTABLE_COLUMNS)
DESCRIPTIVE_COLUMNS = tuple(
    name
    for name in SALE_LEDGER.names
    if name not in (*VERSION_KEY, "processed_datetime")
)

# Staged columns that do not depend on any of the `DESCRIPTIVE_COLUMNS`.
SALE_TERM_COLUMNS = (
    "property_id",
    "processed_datetime",
    "contract_date",
    "settlement_date",
    "unit_number",
    "street_number",
    "street_name",
    "suburb",
    "sale_price",
)


def version_rank() -> Column:
    """Return a sort key struct whose minimum within a sale identifies the current version.

    The current version is the most recently published, with null timestamps treated as oldest. Ties
    are broken by price, then street name, ascending with nulls first. The struct includes all three values.
    """
    published_at = F.col("processed_datetime")
    age = timestamp_ntz_literal("1970-01-01") - published_at
    return F.struct(
        published_at.isNull().alias("undated"),
        age.alias("age"),
        *CORRECTABLE_COLUMNS,
        published_at,
    )


def _hashed(ledger_df: DataFrame) -> DataFrame:
    """Add `_sale_hash`. Sorting by it first keeps comparisons cheap when many sales share a property ID."""
    return ledger_df.withColumn("_sale_hash", sale_hash())


def _get_latest_records(hashed_df: DataFrame) -> DataFrame:
    order_by = [F.desc_nulls_last("processed_datetime"), *CORRECTABLE_COLUMNS]
    return first_per_group(hashed_df, ["_sale_hash", *SALE_KEY], order_by).select(
        *SALE_LEDGER.names
    )


def _aggregate_versions(ledger_df: DataFrame) -> DataFrame:
    grouped = _hashed(ledger_df).groupBy("_sale_hash", *VERSION_KEY)
    return grouped.agg(
        F.max("processed_datetime").alias("processed_datetime"),
        *[F.min(name).alias(name) for name in DESCRIPTIVE_COLUMNS],
        F.count("*").alias("copies"),
    )


def deduplicate_versions(ledger_df: DataFrame) -> DataFrame:
    """Deduplicate the ledger to one row per sale version, with the original row count in `copies`.

    Each row takes the latest publication time among its duplicates and, to keep reruns
    deterministic, the minimum non-null value of each descriptive column.
    """
    return _aggregate_versions(ledger_df).select(*SALE_LEDGER.names, "copies")


def get_current_versions(ledger_df: DataFrame) -> DataFrame:
    """Return one ledger row per sale: its current version, as defined by `version_rank`."""
    return _get_latest_records(_aggregate_versions(ledger_df))


def sale_hash() -> Column:
    """Return a 64-bit hash of the sale key."""
    return F.xxhash64(*SALE_KEY)


def build_republished_filter(
    ledger_df: DataFrame, scratch_dir: str | None = None
) -> BloomFilter:
    """Build a Bloom filter on the `sale_hash` of every sale with multiple rows. Only hashes are shuffled."""
    duplicate_hashes = (
        ledger_df.groupBy(sale_hash().alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )
    with scratch_folder(ledger_df.sparkSession) as temp_dir:
        materialized_hashes = materialize(duplicate_hashes, temp_dir)
        return BloomFilter.of(
            materialized_hashes, materialized_hashes.count(), scratch_dir
        )


def staged_columns() -> list[Column]:
    """Return the twenty staged columns as expressions over a ledger row."""
    classifier_inputs = (
        F.col("section_no"),
        F.col("street_no"),
        F.col("property_category"),
    )
    return [
        F.col("unique_row_id"),
        F.col("lga_code"),
        F.col("property_id"),
        utc_instant(F.col("processed_datetime")).alias("processed_datetime"),
        F.to_date("contract_date").alias("contract_date"),
        F.to_date("settlement_date").alias("settlement_date"),
        strip_to_null("building_name").alias("building_name"),
        strip_to_null("section_no").alias("unit_number"),
        strip_to_null("street_no").alias("street_number"),
        strip_upper("street_name").alias("street_name"),
        strip_upper("locality").alias("suburb"),
        F.col("postcode"),
        F.col("land_area_sqm"),
        strip_upper("area_type").alias("area_type"),
        strip_upper("zoning").alias("zoning"),
        F.col("sale_price"),
        strip_upper("property_category").alias("property_category"),
        strip_upper("property_description").alias("property_description"),
        classify.property_type(*classifier_inputs).alias("property_type"),
        classify.property_type_flag(*classifier_inputs).alias("property_type_flag"),
    ]


def stage_sales(
    ledger_df: DataFrame, republished_filter: BloomFilter | None = None
) -> DataFrame:
    """Return one cleaned, classified row per sale in the ledger.

    Given the `build_republished_filter` result for a materialized ledger, non-matching sales skip the shuffle.
    """
    if republished_filter is None:
        return get_current_versions(ledger_df).select(*staged_columns())
    possible_duplicates, unique_sales = republished_filter.split(
        ledger_df.select(*SALE_LEDGER.names), sale_hash()
    )
    return (
        get_current_versions(possible_duplicates)
        .unionByName(unique_sales)
        .select(*staged_columns())
    )


def stage_sale_terms(ledger_df: DataFrame) -> DataFrame:
    """Return the `SALE_TERM_COLUMNS` of `stage_sales`. All come from a sale's latest row, so one shuffle is enough."""
    return (
        _get_latest_records(_hashed(ledger_df))
        .select(*staged_columns())
        .select(*SALE_TERM_COLUMNS)
    )
