"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Output blocks are
allocated to sources by highest quotient, one shard at a time, so each shard has integer quotas and
every prefix of the shards follows the target weights. A seeded permutation then selects the blocks
that fill the quotas; no block is repeated until its source is exhausted.

A token is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from lotledger.llm.arrays import random_uint64
from lotledger.llm.frames import map_texts, deduplicate_by_id, with_text
from lotledger.llm.words import concat_text_bytes
from lotledger.operators.joins import join_null_safe
from lotledger.sources.storage import materialize

# Sources are planned on the driver and broadcast to every task, so their number is limited.
MAX_SOURCES = 100_000
# Zero-width match between whitespace and the next token.
TOKEN_BOUNDARY_PATTERN = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
LEADING_SPACE_PATTERN = r"^[\x20\x09-\x0D]"

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    documents: doc_id, source, size, source_size and target (the source's target token count).
    quotas: the number of `blocks` allocated to each `source` in each `shard`.
    pieces: the document spans in each block: doc_id, shard, block, epoch, first_token and tokens.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of tokens sampled from each document, including repeats."""
        sampled_tokens_df = self.pieces.groupBy("doc_id").agg(
            F.sum("tokens").alias("taken")
        )
        usage_df = self.documents.join(sampled_tokens_df, "doc_id", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus: one row of `docs` per piece, with its text sliced to the piece's token range.

        The columns of `pieces` are added, replacing any existing columns with the same names.
        """
        piece_columns = [name for name in self.pieces.columns if name != "doc_id"]
        pieces_by_doc_df = self.pieces.groupBy("doc_id").agg(
            F.collect_list(F.struct(*piece_columns)).alias("pieces")
        )
        pieces_with_size_df = pieces_by_doc_df.join(
            self.documents.select("doc_id", "size"), "doc_id"
        )
        deduplicated_df = (
            deduplicate_by_id(docs, "doc_id", "text")
            .drop(*piece_columns)
            .select("doc_id", F.struct("*").alias("row"))
        )
        needs_split = F.exists("pieces", lambda piece: piece.tokens < F.col("size"))
        tokenised_df = deduplicated_df.join(pieces_with_size_df, "doc_id").withColumn(
            "parts", F.when(needs_split, F.split("row.text", TOKEN_BOUNDARY_PATTERN))
        )
        slice_start = F.col("piece.first_token") + F.when(
            F.col("row.text").rlike(LEADING_SPACE_PATTERN), 2
        ).otherwise(1)
        sliced_text = F.array_join(
            F.slice(
                "parts", slice_start.cast("int"), F.col("piece.tokens").cast("int")
            ),
            "",
        )
        text = F.when(F.col("piece.tokens") < F.col("size"), sliced_text).otherwise(
            F.col("row.text")
        )
        exploded_df = tokenised_df.withColumn("piece", F.explode("pieces")).withColumn(
            "row", F.col("row").withField("text", text)
        )
        return with_text(exploded_df.select("row.*", "piece.*"), F.col("text"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    min_blocks: int = 256,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of documents (`doc_id`, `source`, `text`) with a budget of `share` times their total token count.

    `weights` is either a mapping from source to weight (missing sources get zero) or a function of the
    source list, sorted by code point with null last. Each source's target is capped at `max_epochs` times
    its size, and the excess is redistributed to the others. If the corpus is too small for `min_blocks`
    blocks per source, the block size is reduced so that the quotas still follow the weights.

    Null text has no tokens and is never sampled; a null source is treated as a regular source. Long
    texts span several blocks. Quotient ties go to the earlier source. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the minimum text. Other columns are ignored; empty
    input gives an empty mix. The plan does not depend on row order or partitioning.
    """
    spark = docs.sparkSession
    deduplicated_df = deduplicate_by_id(
        docs.select("doc_id", "source", "text"), "doc_id", "text"
    )
    token_count = map_texts("text", _count_tokens, "long")
    sizes_df = materialize(
        deduplicated_df.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            token_count.alias("size"),
        )
    )
    totals = _get_source_totals(sizes_df)
    source_names = totals["source"].to_pylist()
    source_sizes = totals["source_size"].to_numpy()
    source_weights = np.array(
        (
            weights(source_names)
            if callable(weights)
            else [weights.get(name, 0) for name in source_names]
        ),
        float,
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    target_tokens = allocate_capped_shares(
        share * source_sizes.sum(), source_weights, max_epochs * source_sizes
    )
    block_size = int(
        np.clip(
            target_tokens.sum() // (min_blocks * max(1, len(source_names))),
            1,
            block_tokens,
        )
    )
    block_counts = -(-source_sizes // block_size)
    steps, shifts = _get_permutation_params(block_counts, seed)
    plan_columns = {
        "number": np.arange(len(source_names)),
        "target": target_tokens,
        "source_blocks": block_counts,
        "step": steps,
        "shift": shifts,
    }
    sources_df = F.broadcast(
        spark.createDataFrame(
            pa.table(dict(zip(totals.column_names, totals.columns)) | plan_columns)
        )
    )

    # A source's last block may be partial, so convert its target to blocks using its mean block size.
    target_blocks = target_tokens * block_counts / np.maximum(source_sizes, 1)
    quotas_df = _compute_shard_quotas(
        spark, target_blocks, max_epochs * block_counts, shard_blocks
    ).join(sources_df, "number")
    documents_df = join_null_safe(sizes_df, sources_df, ["source"], "inner")
    spans_df = _split_into_blocks(_add_document_offsets(documents_df, seed), block_size)
    pieces_df = spans_df.join(_select_blocks(quotas_df), ["number", "block"])
    return MixPlan(
        documents_df.select("doc_id", "source", "size", "source_size", "target"),
        quotas_df.select("shard", "source", "blocks"),
        pieces_df.select("doc_id", "shard", "block", "epoch", "first_token", "tokens"),
    )


def _count_tokens(texts: pa.Array) -> pa.Array:
    data, offsets = concat_text_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(is_space[1:] > is_space[:-1]), offsets))
    )


def _get_source_totals(sizes_df: DataFrame) -> pa.Table:
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
    )
    totals = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES:,} sources; group them first."
        )
    return totals


def _get_permutation_params(
    blocks: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a step and shift per source such that `(step * i + shift) % blocks` is a permutation of its blocks."""
    steps, shifts = (
        (random_uint64(seed, 2 * len(blocks)) >> np.uint64(42))
        .astype(np.int64)
        .reshape(2, -1)
    )
    while (has_common_factor := np.gcd(steps, np.maximum(blocks, 1)) > 1).any():
        steps += has_common_factor
    return steps, shifts


def _compute_shard_quotas(
    spark: SparkSession, votes: np.ndarray, most: np.ndarray, shard_blocks: int
) -> DataFrame:
    """Compute the quota (`blocks`) and the total over earlier shards (`before`) per shard and source `number`."""
    total_blocks = round(votes.sum())

    def allocate_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                already_allocated = allocate_sainte_lague(
                    votes, shard * shard_blocks, most
                )
                quota = (
                    allocate_sainte_lague(
                        votes, min(total_blocks, (shard + 1) * shard_blocks), most
                    )
                    - already_allocated
                )
                key_columns = {
                    "shard": np.full(len(votes), shard),
                    "number": np.arange(len(votes)),
                }
                yield pa.record_batch(
                    key_columns | {"before": already_allocated, "blocks": quota}
                ).filter(quota > 0)

    shards_df = spark.range(math.ceil(total_blocks / shard_blocks))
    return shards_df.mapInArrow(
        allocate_quotas, "shard long, number long, before long, blocks long"
    )


def _select_blocks(quotas_df: DataFrame) -> DataFrame:
    """Assign a source block and an epoch to each quota slot."""
    slots_df = quotas_df.withColumn(
        "slot", F.explode(F.sequence("before", F.col("before") + F.col("blocks") - 1))
    )
    block = (
        F.col("step") * (F.col("slot") % F.col("source_blocks")) + F.col("shift")
    ) % F.col("source_blocks")
    return slots_df.select(
        "number",
        "shard",
        block.alias("block"),
        F.expr("slot div source_blocks").alias("epoch"),
    )


def _add_document_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's token `offset` within its source.

    For a source of n documents, the prefix sum is computed within √n buckets and then across them,
    so no single task has to hold an entire source.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucket = F.pmod(doc_hash, F.ceil(F.sqrt("source_docs")))
    bucketed_df = documents.filter("size > 0").select(
        "doc_id", "number", "size", bucket.alias("bucket")
    )
    source_window = Window.partitionBy("number").orderBy("bucket")
    bucket_sizes_df = bucketed_df.groupBy("number", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets_df = bucket_sizes_df.select(
        "number",
        "bucket",
        (F.sum("size").over(source_window) - F.col("size")).alias("start"),
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("number", "bucket").orderBy(doc_hash, "doc_id")
    ) - F.col("size")
    return bucketed_df.join(bucket_offsets_df, ["number", "bucket"]).withColumn(
        "offset", F.col("start") + offset_in_bucket
    )


def _split_into_blocks(doc_offsets_df: DataFrame, block_tokens: int) -> DataFrame:
    block_ids = F.expr(
        f"sequence(offset div {block_tokens}, (offset + size - 1) div {block_tokens})"
    )
    block_start = F.col("block") * block_tokens - F.col("offset")
    start = F.greatest(block_start, F.lit(0))
    end = F.least(block_start + block_tokens, "size")
    exploded_df = doc_offsets_df.withColumn("block", F.explode(block_ids))
    return exploded_df.select(
        "doc_id",
        "number",
        "block",
        start.alias("first_token"),
        (end - start).alias("tokens"),
    )
