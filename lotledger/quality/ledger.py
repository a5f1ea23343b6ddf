"""Data quality reports on the stored ledger: column profiles, key collisions and rows dropped by staging."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotledger.analytics.prices import median_prices, filter_priced_sales
from lotledger.functions.calendar import contract_year
from lotledger.functions.keys import ROW_KEY_INPUTS
from lotledger.functions.measures import percent_change
from lotledger.functions.text import strip
from lotledger.models.staging import (
    CORRECTABLE_COLUMNS,
    SALE_KEY,
    VERSION_KEY,
    stage_sale_terms,
    version_rank,
)
from lotledger.operators.joins import (
    can_broadcast_hashes,
    join_null_safe,
    prefilter_by_key_hash,
)
from lotledger.sources.storage import materialize
from lotledger.sources.tables import literal_table

ADDRESS = ("section_no", "street_no", "street_name", "locality")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, distinct count, mode frequency and, for strings, blanks and max length.

    All statistics are exact. They are derived from a single scan that counts rows per column and value.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    fields = df.schema.fields
    string_values = F.array(*[F.col(field.name).cast("string") for field in fields])
    unpivoted = df.select(F.posexplode(string_values).alias("position", "value"))
    value = F.col("value")
    stats = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("nulls"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), F.col("count"))).alias("top_count"),
            count_rows_where(strip(value) == "").alias("blanks"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_metadata = literal_table(
        df.sparkSession,
        [
            {
                "position": position,
                "column_name": field.name,
                "is_text": isinstance(field.dataType, StringType),
            }
            for position, field in enumerate(fields)
        ],
    )
    count_columns = ["row_count", "nulls", "distinct_values", "top_count"]
    string_stats = [
        F.when(F.col("is_text"), F.col(name)).alias(name)
        for name in ("blanks", "max_length")
    ]
    profile = column_metadata.join(stats, "position", "left").fillna(
        0, [*count_columns, "blanks"]
    )
    return profile.select("column_name", *count_columns, *string_stats)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values of a column that occur in at least `min_share` of the rows.

    A fixed-size sketch (Karp, Shenker and Papadimitriou, 2003) yields at most 2 / `min_share`
    candidates, including every frequent value; a second scan counts only those. The other values
    are never shuffled.
    """
    sketch = df.select(column).freqItems([column], min_share / 2)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("proposed"))
    return (
        df.join(F.broadcast(candidates), F.col(column) == F.col("proposed"), "left")
        .groupBy(F.col("proposed").alias(column))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            F.col(column).isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )


def key_collisions(ledger: DataFrame) -> DataFrame:
    """Return row keys that map to multiple `addresses` or multiple combinations of `key_inputs`."""
    return (
        ledger.groupBy("unique_row_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*ADDRESS)).alias("addresses"),
            F.count_distinct(F.struct(*ROW_KEY_INPUTS)).alias("key_inputs"),
        )
        .filter("addresses > 1 OR key_inputs > 1")
    )


def dedup_funnel(ledger: DataFrame) -> DataFrame:
    """Count rows per contract year before staging, after exact deduplication and after keeping latest versions."""
    sale_counts = (
        ledger.groupBy(*VERSION_KEY)
        .count()
        .groupBy(*SALE_KEY)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
    )
    yearly_counts = sale_counts.groupBy(contract_year()).agg(
        F.sum("copies").alias("ledger_rows"),
        F.sum("versions").alias("after_exact"),
        F.count("*").alias("after_latest"),
    )
    return yearly_counts.withColumn(
        "removed_share", F.expr("(ledger_rows - after_latest) / ledger_rows")
    )


def superseded_versions(ledger: DataFrame) -> DataFrame:
    """Return each sale version that staging discards, alongside the current version's values."""
    output_columns = ("street_name", "sale_price", "processed_datetime")
    versions = ledger.groupBy(*VERSION_KEY).agg(
        F.max("processed_datetime").alias("processed_datetime")
    )
    corrected_sales = (
        versions.groupBy(*SALE_KEY)
        .agg(F.min(version_rank()).alias("current"), F.count("*").alias("versions"))
        .filter("versions > 1")
    )
    current = F.col("current")
    return (
        join_null_safe(versions, corrected_sales, SALE_KEY, "inner")
        .filter(
            F.struct(*CORRECTABLE_COLUMNS)
            != F.struct(*[current[name].alias(name) for name in CORRECTABLE_COLUMNS])
        )
        .select(
            *SALE_KEY,
            *output_columns,
            *[current[name].alias(f"current_{name}") for name in output_columns],
        )
    )


def merge_losses(ledger: DataFrame, yearly_sales: DataFrame) -> DataFrame:
    """Return sale versions from `yearly_sales` that are missing or stale in the ledger after the merge.

    The row key excludes the address and publication timestamp, so the merge can skip new records
    as duplicates. `lost` is 'sale' if the ledger has no version of the sale, 'correction' if it
    lacks this version, and 'republication' if it has this version only with an earlier timestamp,
    in which case staging may select a different version.
    """
    is_loaded = F.col("loaded")
    published_at = F.col("processed_datetime")
    versions = (
        ledger.withColumn("loaded", F.lit(True))
        .unionByName(
            yearly_sales.withColumn("loaded", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*VERSION_KEY)
        .agg(
            F.bool_or(is_loaded).alias("loaded"),
            F.max(F.when(~is_loaded, published_at)).alias("delivered_datetime"),
            F.max(F.when(is_loaded, published_at)).alias("loaded_datetime"),
        )
    )
    is_up_to_date = is_loaded & F.expr(
        "greatest(delivered_datetime, loaded_datetime) <=> loaded_datetime"
    )
    skipped = materialize(versions.filter(~is_up_to_date))
    ledger_keys = prefilter_by_key_hash(
        ledger.select(*SALE_KEY),
        skipped.select(*SALE_KEY),
        can_broadcast_hashes(skipped),
    ).distinct()
    loss_type = (
        F.when(is_loaded, "republication")
        .when(F.col("held"), "correction")
        .otherwise("sale")
    )
    return join_null_safe(
        skipped, ledger_keys.withColumn("held", F.lit(True)), SALE_KEY
    ).select(
        *VERSION_KEY, loss_type.alias("lost"), "delivered_datetime", "loaded_datetime"
    )


def year_end_revisions(ledger: DataFrame) -> DataFrame:
    """Compare each contract year's priced sale count and median price as of year end with current values."""

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        return median_prices(filter_priced_sales(stage_sale_terms(df)), "year").toDF(
            "year", f"{prefix}_sales", f"{prefix}_median"
        )

    as_of_year_end = ledger.filter(
        F.year("processed_datetime") <= F.year("contract_date")
    )
    yearly_stats = compute_stats(as_of_year_end, "year_end").join(
        compute_stats(ledger, "final"), "year", "right"
    )
    return yearly_stats.fillna({"year_end_sales": 0}).withColumns(
        {
            "known_share": F.col("year_end_sales") / F.col("final_sales"),
            "revision_pct": percent_change(
                F.col("final_median"), F.col("year_end_median")
            ),
        }
    )
