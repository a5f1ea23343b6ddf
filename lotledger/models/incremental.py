"""Incremental refresh of stored models, processing only the data affected by new ledger loads.

A model's revision number is the ledger load it reflects, so data and progress are committed
together and an interrupted refresh can simply be rerun. The first refresh is a full build. The
contract date is part of the sale key, so later refreshes read only the ledger's year partitions
that have new rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.calendar import contract_year
from lotledger.functions.measures import exact_amount
from lotledger.ingest.ledger import CONTRACT_YEAR, Ledger
from lotledger.models.properties import (
    ATTRIBUTE_COLUMNS,
    has_property_id,
    get_latest_sales,
)
from lotledger.models.staging import (
    SALE_KEY,
    get_current_versions,
    build_republished_filter,
    sale_hash,
    stage_sales,
    staged_columns,
)
from lotledger.operators.joins import join_null_safe, make_key_prefilter
from lotledger.operators.upsert import KeyedTable
from lotledger.schemas import (
    DATE,
    INT,
    SALE_TYPES,
    STAGED_COLUMNS,
    STAGED_TYPES,
    STRING,
    schema,
)
from lotledger.session import configured
from lotledger.sources.storage import materialize, scratch_folder
from lotledger.sources.warehouse import Warehouse, clustered

# Cleaning normalizes case and whitespace, which distinguish sales, so the raw published key is stored too.
PUBLISHED_KEY = {f"published_{name}": name for name in SALE_KEY}
STORED_SALE_SCHEMA = schema(
    **STAGED_TYPES,
    **{alias: SALE_TYPES[name] for alias, name in PUBLISHED_KEY.items()},
    contract_year=INT,
)
STORED_PROPERTY_SCHEMA = schema(
    property_id=STRING,
    **dict.fromkeys(ATTRIBUTE_COLUMNS, STRING),
    last_sold=DATE,
    inserted_in=INT,
    updated_in=INT,
)
# Concurrent writers let a task write a few year partitions at once without sorting its rows by year.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def get_staging_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `refresh_staging`."""
    return KeyedTable(
        warehouse,
        "live_stage_sales",
        STORED_SALE_SCHEMA,
        list(PUBLISHED_KEY),
        CONTRACT_YEAR,
    )


def get_property_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `refresh_properties`."""
    return KeyedTable(
        warehouse, "live_dim_property", STORED_PROPERTY_SCHEMA, ["property_id"]
    )


def refresh_staging(ledger: Ledger) -> DataFrame:
    """Incrementally refresh and return the staged sales. The result matches a full rebuild.

    Only sales with new rows are restaged, from all their ledger rows, and upserted. A sale with a
    single row goes from its ledger year partition to its staging partition without a shuffle.
    """
    table = get_staging_table(ledger.warehouse)
    applied_load = table.last_revision()
    latest_load = ledger.last_load()
    if latest_load > applied_load:
        published_key_cols = [
            F.col(name).alias(alias) for alias, name in PUBLISHED_KEY.items()
        ]
        with scratch_folder(ledger.warehouse.spark) as scratch_dir, configured(
            ledger.warehouse.spark, UNSORTED_WRITE_SETTINGS
        ):
            changed_sales = _get_changed_sales(ledger, applied_load, scratch_dir)
            table.upsert(
                changed_sales.select(
                    *staged_columns(), *published_key_cols, CONTRACT_YEAR
                ),
                latest_load,
                arranged=True,
            )
    return table.rows().select(*STAGED_COLUMNS)


def _get_changed_sales(ledger: Ledger, after_load: int, scratch_dir: str) -> DataFrame:
    """Return the current version of each sale with rows inserted after `after_load`, clustered by contract year."""
    if after_load:
        ledger_df = ledger.rows(ledger.years_since(after_load))
        new_rows = ledger.inserted_since(after_load).select(*ledger_df.columns)
        prefilter_changed = make_key_prefilter(
            new_rows.select(*SALE_KEY), new_rows.count(), scratch_dir
        )
        republished_filter = build_republished_filter(
            prefilter_changed(ledger_df), scratch_dir
        )
        possible_duplicates = prefilter_changed(
            republished_filter.split(ledger_df, sale_hash())[0]
        )
        unique_sales = republished_filter.split(new_rows, sale_hash())[1]
    else:
        ledger_df = ledger.rows()
        possible_duplicates, unique_sales = build_republished_filter(
            ledger_df, scratch_dir
        ).split(ledger_df, sale_hash())
    year = contract_year(CONTRACT_YEAR)
    return clustered(
        get_current_versions(possible_duplicates).select("*", year), CONTRACT_YEAR
    ).unionByName(unique_sales.select("*", year))


def row_counts_by_year(ledger: Ledger, after_load: int) -> DataFrame:
    """Return rows inserted after `after_load`, total ledger rows, and staged count and value per contract year."""
    inserted_count = F.count_if(F.col("load_id") > after_load).alias("inserted_rows")
    ledger_counts = (
        ledger.stored()
        .groupBy(CONTRACT_YEAR)
        .agg(inserted_count, F.count("*").alias("ledger_rows"))
    )
    staged_value = F.sum(exact_amount("sale_price")).alias("staged_value")
    staged_totals = (
        get_staging_table(ledger.warehouse)
        .rows()
        .groupBy(CONTRACT_YEAR)
        .agg(F.count("*").alias("staged_sales"), staged_value)
    )
    return join_null_safe(ledger_counts, staged_totals, [CONTRACT_YEAR])


def refresh_properties(ledger: Ledger) -> DataFrame:
    """Incrementally refresh and return the property dimension. The result matches a full rebuild.

    `inserted_in` is the load that inserted a row, and `updated_in` the load that last changed its
    attributes. Only a property's latest contract date among the new rows can affect the result, so
    only that date is restaged, which avoids reprocessing the full history of a very large estate.
    """
    table = get_property_table(ledger.warehouse)
    applied_load = table.last_revision()
    latest_load = ledger.last_load()
    with scratch_folder(ledger.warehouse.spark) as scratch_dir:
        if latest_load > applied_load > 0:
            contract_date = F.to_date("contract_date")
            new_rows = ledger.inserted_since(applied_load)
            changed_partitions = ledger.rows(ledger.years_since(applied_load))
            latest_dates = (
                new_rows.filter(has_property_id())
                .groupBy("property_id")
                .agg(F.max(contract_date).alias("day"))
            )
            latest_dates = materialize(latest_dates, scratch_dir)
            key_count = latest_dates.count()
            rows_to_restage = make_key_prefilter(latest_dates, key_count, scratch_dir)(
                changed_partitions.withColumn("day", contract_date)
            )
            existing = make_key_prefilter(
                latest_dates.select("property_id"), key_count, scratch_dir
            )(table.rows())
            table.upsert(
                _filter_changed_properties(
                    _build_property_rows(rows_to_restage, latest_load, scratch_dir),
                    existing,
                ),
                latest_load,
            )
        elif latest_load > applied_load:
            table.upsert(
                _build_property_rows(ledger.rows(), latest_load, scratch_dir),
                latest_load,
            )
    return table.rows()


def property_changes(properties: DataFrame, after_load: int) -> DataFrame:
    """Return the stored property dimension with each row's `change_type` since `after_load`."""
    change_type = (
        F.when(F.col("inserted_in") > after_load, "inserted")
        .when(F.col("updated_in") > after_load, "updated")
        .otherwise("unchanged")
    )
    return properties.select(
        "property_id", *ATTRIBUTE_COLUMNS, change_type.alias("change_type")
    )


def _build_property_rows(
    ledger_df: DataFrame, load_id: int, scratch_dir: str
) -> DataFrame:
    """Build property dimension rows from ledger rows, treating them all as inserted in `load_id`."""
    return get_latest_sales(
        stage_sales(ledger_df, build_republished_filter(ledger_df, scratch_dir))
    ).select(
        "property_id",
        *ATTRIBUTE_COLUMNS,
        F.col("contract_date").alias("last_sold"),
        F.lit(load_id).alias("inserted_in"),
        F.lit(load_id).alias("updated_in"),
    )


def _filter_changed_properties(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming property rows that are new, or that differ from the existing row and are no older."""
    old_values = existing.select(
        "property_id",
        F.struct(*ATTRIBUTE_COLUMNS).alias("old_description"),
        F.struct("last_sold", "inserted_in", "updated_in").alias("old"),
    )
    attributes_unchanged = F.struct(*ATTRIBUTE_COLUMNS).eqNullSafe(
        F.col("old_description")
    )
    return (
        incoming.join(old_values, "property_id", "left")
        .filter("old.last_sold IS NULL OR last_sold >= old.last_sold")
        .filter(~(attributes_unchanged & F.expr("last_sold <=> old.last_sold")))
        .withColumn("inserted_in", F.coalesce("old.inserted_in", "inserted_in"))
        .withColumn(
            "updated_in",
            F.when(attributes_unchanged, F.col("old.updated_in")).otherwise(
                F.col("updated_in")
            ),
        )
        .select(*STORED_PROPERTY_SCHEMA.names)
    )
