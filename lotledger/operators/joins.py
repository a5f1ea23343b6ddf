"""Skew-tolerant joins that never broadcast a DataFrame of unknown size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.screens import BloomFilter
from lotledger.sources.storage import materialize

# Maximum broadcast size, and the estimated overhead per field on top of its string length.
BROADCAST_BYTES = 32 * 2**20
FIELD_BYTES = 16

# Approximate row count at which a key is considered hot, and the sample fraction used to estimate it.
HOT_ROWS = 20_000
PROBED_SHARE = 0.001
# Number of hottest keys to join separately, per shuffle partition. Any remaining key then holds
# less than a quarter of the rows of an evenly sized partition.
ROUTED_KEYS_PER_PARTITION = 4


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with matching names and types.

    The join condition starts with a hash of the keys. The hash is cheap to sort by and prevents
    the join from sharing its partitioning with an adjacent aggregation, which would stop adaptive
    query execution (AQE) from splitting a hot key across tasks. Spark broadcasts `lookup` only if
    it is below the session's broadcast threshold.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"Keys of different types hash differently: {mismatched_keys}")
    right_aliases = {key: f"_their_{key}" for key in ("_key_hash", *keys)}
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    join_conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop("_key_hash", *right_aliases.values())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `join_null_safe`, broadcasting `lookup` if it fits to avoid shuffling `rows` and any hot keys.

    `lookup` is evaluated first to estimate its size, so it should be materialized or cheap to compute.
    """
    return join_null_safe(
        rows, F.broadcast(lookup) if _fits_broadcast(lookup) else lookup, keys, how
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    row_bytes = F.octet_length(
        F.struct(*lookup.columns).cast("string")
    ) + FIELD_BYTES * len(lookup.columns)
    (total_bytes,) = lookup.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scratch_dir: str | None = None,
) -> DataFrame:
    """Join like `join_null_safe`, for a large `lookup` and materialized `rows` that may be heavily duplicated.

    AQE detects skew by compressed size, so it misses duplicates, which compress well. Rows with hot
    keys are therefore broadcast-joined to their subset of `lookup`, and only the rest are shuffled.
    Hot key detection affects only the join strategy, never the result. If there are hot keys,
    `lookup` is materialized in `scratch_dir` or, by default, until the application ends.
    """
    key_hash = F.xxhash64(*keys)
    sampled_counts = (
        rows.select(key_hash.alias("hash"))
        .sample(PROBED_SHARE, seed=0)
        .groupBy("hash")
        .count()
    )
    max_hot_keys = ROUTED_KEYS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        sampled_counts.filter(F.col("count") >= HOT_ROWS * PROBED_SHARE)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    if not hot_keys:
        return join_null_safe(rows, lookup, keys, how)
    is_hot = key_hash.isin([key.hash for key in hot_keys])
    materialized_lookup = materialize(lookup, scratch_dir)
    joined_hot_rows = join_lookup(
        rows.filter(is_hot), materialized_lookup.filter(is_hot), keys, how
    )
    return joined_hot_rows.unionByName(
        join_null_safe(rows.filter(~is_hot), materialized_lookup, keys, how)
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`, which should be materialized."""
    return join_lookup(rows, keys, keys.columns, "left_anti")


def anti_join_stored(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join materialized `rows` like `anti_join_keys`. If `keys` is large, only Bloom filter matches are shuffled."""
    if _fits_broadcast(keys):
        return join_null_safe(rows, F.broadcast(keys), keys.columns, "left_anti")
    key_hash = F.xxhash64(*keys.columns)
    possible_matches, unmatched = BloomFilter.of(
        keys.select(key_hash.alias("_hash")), keys.count()
    ).split(rows, key_hash)
    return join_null_safe(
        possible_matches, keys, keys.columns, "left_anti"
    ).unionByName(unmatched)


def can_broadcast_hashes(keys: DataFrame) -> bool:
    """Return whether one hash per row fits the broadcast limit. Runs a count, so `keys` should be materialized."""
    return keys.count() * FIELD_BYTES <= BROADCAST_BYTES


def prefilter_by_key_hash(rows: DataFrame, keys: DataFrame, short: bool) -> DataFrame:
    """Semi-join materialized `rows` to `keys` on a 64-bit key hash. Rare collisions yield false positives.

    Only hashes of `keys` are transferred. If `short` (see `can_broadcast_hashes`), they are broadcast to avoid a shuffle.
    """
    key_hash = F.xxhash64(*keys.columns).alias("_hash")
    hashed_rows = rows.select("*", key_hash)
    hashes = keys.select(key_hash)
    if short:
        return hashed_rows.join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")
    return join_skewed(hashed_rows, hashes.distinct(), ["_hash"], "left_semi").drop(
        "_hash"
    )


def make_key_prefilter(
    keys: DataFrame, count: int, scratch_dir: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Bind `prefilter_by_key_hash` to at most `count` keys. For large key sets, only Bloom filter matches are shuffled."""
    if count * FIELD_BYTES <= BROADCAST_BYTES:
        return lambda rows: prefilter_by_key_hash(rows, keys, short=True)
    key_hash = F.xxhash64(*keys.columns)
    bloom_filter = BloomFilter.of(
        keys.select(key_hash.alias("_hash")), count, scratch_dir
    )
    return lambda rows: prefilter_by_key_hash(
        bloom_filter.split(rows, key_hash)[0], keys, short=False
    )
