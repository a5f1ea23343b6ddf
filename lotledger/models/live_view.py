"""Staged sales as a view over the ledger table, for SQL users who need to see each load immediately."""

from pyspark.sql import SparkSession

from lotledger.ingest.ledger import LEDGER_TABLE, Ledger
from lotledger.models.staging import (
    CORRECTABLE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    SALE_KEY,
    VERSION_KEY,
    staged_columns,
)
from lotledger.schemas import SALE_LEDGER, STAGED_COLUMNS

STAGING_VIEW = "current_stage_sales"


def publish_staging_view(ledger: Ledger) -> str:
    """Register the view in the ledger's database and return its SQL name.

    The view has the same rows and query plan as `stage_sales` and is recomputed on every read.
    """
    warehouse = ledger.warehouse
    query = f"""
        WITH versions AS (
            SELECT {", ".join(VERSION_KEY)}, max(processed_datetime) AS processed_datetime,
                   {", ".join(f"min({name}) AS {name}" for name in DESCRIPTIVE_COLUMNS)}
            FROM {warehouse.sql_name(LEDGER_TABLE)}
            GROUP BY xxhash64({", ".join(SALE_KEY)}), {", ".join(VERSION_KEY)}
        ), ranked AS (
            SELECT *, row_number() OVER (
                PARTITION BY xxhash64({", ".join(SALE_KEY)}), {", ".join(SALE_KEY)}
                ORDER BY processed_datetime DESC NULLS LAST, {", ".join(CORRECTABLE_COLUMNS)}
            ) AS place
            FROM versions
        )
        SELECT {", ".join(_staged_columns_as_sql(warehouse.spark))} FROM ranked WHERE place = 1
    """
    warehouse.create_view(STAGING_VIEW, STAGED_COLUMNS, query)
    return warehouse.sql_name(STAGING_VIEW)


def _staged_columns_as_sql(spark: SparkSession) -> list[str]:
    """Render `staged_columns` as the SQL text a persistent view needs, so the logic is defined only once."""
    projection = (
        spark.createDataFrame([], SALE_LEDGER)
        .select(*staged_columns())
        ._jdf.queryExecution()
        .analyzed()
    )
    return [
        projection.projectList().apply(index).sql()
        for index in range(len(STAGED_COLUMNS))
    ]
