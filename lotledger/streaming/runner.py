"""Runner for streaming queries that maintain a warehouse table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotledger.session import ROCKSDB_STATE_SETTINGS, configured
from lotledger.sources.warehouse import Warehouse


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its 1-based ID to `write_batch`, which must be idempotent.

    The checkpoint is stored in the warehouse under the table's name, so a restarted query resumes
    where it stopped. `every` sets the trigger interval, such as '1 minute'; without it, the query processes
    the available data and terminates. The state store is RocksDB unless the session configures another.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with configured(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", warehouse.path(f"_streams/{table}"))
            .trigger(**trigger)
            .start()
        )
