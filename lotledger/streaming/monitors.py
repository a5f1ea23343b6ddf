"""Tables maintained incrementally from a stream of sale records.

Corrections can arrive years late, so there is no watermark and no late data is dropped. State is kept
in aggregations, which combine duplicates of a sale before the shuffle; `dropDuplicates` would not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.measures import indicator
from lotledger.models.staging import CORRECTABLE_COLUMNS, SALE_KEY, version_rank
from lotledger.operators.upsert import KeyedTable
from lotledger.schemas import DATE, LONG, SALE_TYPES, schema
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming.runner import start

CURRENT_SALES_TABLE = "current_sales"
MONTHLY_VOLUME_TABLE = "monthly_volume"
MONTHLY_HISTORY_TABLE = "monthly_volume_history"
QUALITY_COUNTERS_TABLE = "weekly_quality_counters"

MONTHLY_VOLUME_SCHEMA = schema(month=DATE, sales=LONG, sales_with_unit=LONG)
CURRENT_VALUE_COLUMNS = ("processed_datetime", *CORRECTABLE_COLUMNS)
COUNTER_PREDICATES = {
    "row_count": "true",
    "blank_property_ids": "property_id = ''",
    "null_prices": "sale_price IS NULL",
    "null_contract_dates": "contract_date IS NULL",
    "null_postcodes": "postcode IS NULL",
    "settled_before_contract": "settlement_date < contract_date",
}


def current_sales(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `track_current_sales`."""
    columns = {name: SALE_TYPES[name] for name in (*SALE_KEY, *CURRENT_VALUE_COLUMNS)}
    return KeyedTable(
        warehouse, CURRENT_SALES_TABLE, schema(**columns, ledger_rows=LONG), SALE_KEY
    )


def monthly_volume(warehouse: Warehouse) -> DataFrame:
    """Read the counts maintained by `track_monthly_volume`."""
    return warehouse.read(MONTHLY_VOLUME_TABLE, MONTHLY_VOLUME_SCHEMA)


def read_quality_counters(warehouse: Warehouse) -> DataFrame:
    """Read the counters maintained by `track_quality`."""
    return warehouse.read(
        QUALITY_COUNTERS_TABLE,
        schema(week_start=DATE, **dict.fromkeys(COUNTER_PREDICATES, LONG)),
    )


def track_current_sales(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per sale with its current price and street name, even if versions arrive out of order.

    The state holds each sale's top-ranked version so far. Sales updated by a micro-batch are upserted
    with absolute values rather than deltas, so replays are idempotent.
    """
    sales = (
        records.groupBy(*SALE_KEY)
        .agg(F.min(version_rank()).alias("current"), F.count("*").alias("ledger_rows"))
        .select(
            *SALE_KEY,
            *[f"current.{name}" for name in CURRENT_VALUE_COLUMNS],
            "ledger_rows",
        )
    )
    return start(
        sales,
        warehouse,
        CURRENT_SALES_TABLE,
        current_sales(warehouse).upsert,
        "update",
        every,
    )


def track_monthly_volume(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the count of distinct sales per contract month.

    The state holds each sale's first-seen and last-seen timestamps. `current_timestamp` is fixed for a
    micro-batch and its replays, so the two are equal only in the batch where the sale first appears.
    Each batch adds these new sales to the previous batch's snapshot of the counts, so a replay does
    not double-count them.
    """
    sales = (
        records.withColumn("seen", F.current_timestamp())
        .groupBy(*SALE_KEY)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_ids = [
            stored_id
            for stored_id in warehouse.numbers(MONTHLY_HISTORY_TABLE, "batch_id")
            if stored_id < batch_id
        ][-1:]
        new_sales = batch_df.filter("is_new").select(
            F.trunc(F.to_date("contract_date"), "month").alias("month"),
            F.lit(1).alias("sales"),
            indicator(F.isnotnull("section_no")).alias("sales_with_unit"),
        )
        counts = (
            warehouse.read_numbered(
                MONTHLY_HISTORY_TABLE,
                MONTHLY_VOLUME_SCHEMA,
                "batch_id",
                previous_batch_ids,
            )
            .unionByName(new_sales)
            .groupBy("month")
            .agg(
                F.sum("sales").alias("sales"),
                F.sum("sales_with_unit").alias("sales_with_unit"),
            )
        )
        warehouse.replace(
            MONTHLY_VOLUME_TABLE,
            warehouse.append(MONTHLY_HISTORY_TABLE, counts, "batch_id", batch_id),
        )

    return start(sales, warehouse, MONTHLY_VOLUME_TABLE, write_batch, "update", every)


def track_quality(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of missing and inconsistent values per publication week. Weeks start on Monday."""
    weekly_counts = records.groupBy(
        F.trunc(F.to_date("processed_datetime"), "week").alias("week_start")
    ).agg(
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in COUNTER_PREDICATES.items()
        ]
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(QUALITY_COUNTERS_TABLE, batch_df)

    return start(
        weekly_counts, warehouse, QUALITY_COUNTERS_TABLE, write_batch, "complete", every
    )
