"""Reconcile a load's row counts from the yearly datasets through to the ledger."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.measures import indicator
from lotledger.ingest.ledger import (
    KEYED_TABLE,
    Ledger,
    YearRange,
    find_key_origins,
    filter_by_year_range,
)
from lotledger.ingest.parse import read_landed_sales
from lotledger.schemas import KEYED_SALES

log = logging.getLogger(__name__)

RECONCILIATION_TABLE = "load_reconciliation"
COUNT_COLUMNS = (
    "source_rows",
    "keyed_rows",
    "distinct_keys",
    "already_loaded",
    "from_earlier_year",
    "inserted_rows",
)


def reconcile(
    source_df: DataFrame,
    keyed_df: DataFrame,
    existing_df: DataFrame,
    inserted_df: DataFrame,
) -> DataFrame:
    """Count the rows in each layer per archive year and check that the counts reconcile.

    `existing_df` holds the ledger's rows before the load, and `inserted_df` the rows the load added.
    A year is `balanced` if its source and keyed counts match and every row was either inserted,
    already in the ledger or a duplicate of a key from an earlier year.
    """
    key_origins_df = find_key_origins(keyed_df, existing_df).withColumnRenamed(
        "archive_year", "first_year"
    )
    row_count = F.col("count")
    key_exists = F.col("known")
    batch_counts_df = (
        keyed_df.groupBy("unique_row_id", "archive_year")
        .count()
        .join(key_origins_df, "unique_row_id")
        .select(
            "archive_year",
            row_count.alias("keyed_rows"),
            F.lit(1).alias("distinct_keys"),
            (row_count * indicator(key_exists)).alias("already_loaded"),
            (
                row_count
                * indicator(~key_exists & (F.col("first_year") < F.col("archive_year")))
            ).alias("from_earlier_year"),
        )
    )
    layer_counts_df = (
        batch_counts_df.unionByName(
            source_df.select("archive_year", F.lit(1).alias("source_rows")), True
        )
        .unionByName(
            inserted_df.select("archive_year", F.lit(1).alias("inserted_rows")), True
        )
        .unionByName(existing_df.select(F.lit(1).alias("inserted_rows")), True)
    )
    # Existing rows are grouped under a null year, which sorts first and seeds the running total.
    return (
        layer_counts_df.groupBy("archive_year")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS])
        .withColumn(
            "ledger_rows_after",
            F.sum("inserted_rows").over(Window.orderBy("archive_year")),
        )
        .dropna(subset="archive_year")
        .withColumn(
            "balanced",
            F.expr(
                "source_rows = keyed_rows AND source_rows = already_loaded + from_earlier_year + inserted_rows"
            ),
        )
    )


def reconcile_load(
    ledger: Ledger, baseline_load_id: int, year_range: YearRange = None
) -> DataFrame:
    """Reconcile the stored layers for `year_range` against the loads after `baseline_load_id` that merged them.

    Writes and returns the report, and logs an error for each year that does not balance.
    """
    warehouse = ledger.warehouse
    stored_df = ledger.stored()
    is_new = F.col("load_id") > baseline_load_id
    source_df = filter_by_year_range(read_landed_sales(warehouse), year_range)
    keyed_df = filter_by_year_range(
        warehouse.read(KEYED_TABLE, KEYED_SALES), year_range
    )
    counts_df = reconcile(
        source_df, keyed_df, stored_df.filter(~is_new), stored_df.filter(is_new)
    )
    report_df = warehouse.replace(RECONCILIATION_TABLE, counts_df)
    for row in report_df.filter("NOT balanced").collect():
        log.error(
            "Archive year %d does not balance: %s", row.archive_year, row.asDict()
        )
    return report_df


def count_rows_per_key(ledger: Ledger, baseline_load_id: int) -> DataFrame:
    """Count each key's rows as of `baseline_load_id` (`rows_before`) and in the current ledger (`rows_after`).

    The count for an existing key must not change, no matter how many times a load was retried.
    """
    grouped_by_key = ledger.stored().groupBy("unique_row_id")
    return grouped_by_key.agg(
        F.count_if(F.col("load_id") <= baseline_load_id).alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
