"""Data dictionary of the published tables, built from the catalog metadata visible to SQL users."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.ledger import LEDGER_TABLE, STORED_LEDGER_SCHEMA
from lotledger.quality.checks import Check
from lotledger.schemas import SALE_LEDGER
from lotledger.sources.tables import literal_table
from lotledger.sources.warehouse import Warehouse

STORAGE_COLUMNS = {
    (LEDGER_TABLE, name)
    for name in STORED_LEDGER_SCHEMA.names
    if name not in SALE_LEDGER.names
}


def data_dictionary(
    warehouse: Warehouse, tables: Collection[str], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per column with its type, checks, table row count, and table and column descriptions.

    Internal storage columns are excluded.
    """
    catalog, rows = warehouse.spark.catalog, []
    for table in tables:
        name = warehouse.sql_name(table)
        row_count = warehouse.spark.table(name).count()
        description = catalog.getTable(name).description
        columns = [
            column
            for column in catalog.listColumns(name)
            if (table, column.name) not in STORAGE_COLUMNS
        ]
        for position, column in enumerate(columns, 1):
            tests = sorted(
                check.test
                for check in checks
                if (check.model, check.column_name) == (table, column.name)
            )
            rows.append(
                {
                    "table_name": table,
                    "column_name": column.name,
                    "position": position,
                    "data_type": column.dataType,
                    "tests": ",".join(tests),
                    "row_count": row_count,
                    "table_description": description,
                    "column_description": column.description,
                }
            )
    return literal_table(warehouse.spark, rows).withColumn(
        "position", F.col("position").cast("int")
    )
