"""SparkSession setup and tuning for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column operation takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts, and disabling per-session class loaders lets sessions share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Streaming queries keep one state row per sale, which is too much state for the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales data compresses so well that the default 1 MB minimum leaves cores idle in small stages.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Size estimates from compressed files are too low, so broadcast only tiny lookups at planning time
    # and let AQE decide the rest from runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Tables have a few dozen year partitions, and listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.hive.gatherFastStats": "false",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    `settings` take precedence over the spark-submit configuration, which takes precedence over `DEFAULTS`.
    """
    builder = SparkSession.builder.appName("lotledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_defaults = (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for key, value in (DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
