"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Exact duplicates are collapsed into one node with a MinHash signature.
2. Nodes that match on a signature band share an LSH bucket. Each pair is assigned to its first
   matching band, so it is evaluated and counted only once.
3. Within each tile of a bucket, signatures are compared a few values at a time. A pair is pruned
   once the posterior probability that it reaches the threshold falls below the tolerance.
4. Text is fetched only for nodes in a remaining candidate pair, and those pairs are verified on their shingles.

Dense clusters of near-duplicates are linked through a pivot instead of pairwise; see `tiles`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_weighted_slices,
    find_run_offsets,
    struct_array,
)
from lotledger.llm.frames import map_texts, deduplicate_by_id, sanitise_text
from lotledger.llm.minhash import HASHES_PER_BAND, Pruning, shingles, compute_signatures
from lotledger.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_TOLERANCE,
    Pairs,
    assign_tiles,
    assign_components,
    map_tiles,
    summarise_links,
    tile_bounds,
    tile_pairs,
)
from lotledger.llm.words import text_chunks
from lotledger.operators.joins import (
    can_broadcast_hashes,
    join_lookup,
    join_null_safe,
    prefilter_by_key_hash,
    anti_join_keys,
)
from lotledger.sources.storage import materialize, scratch_folder

# Approximate node and shingle limits per block of a bucket; whichever is reached first applies.
BLOCK_NODES = 256
SHINGLES_PER_BLOCK = 2**19
# Comparison batch sizes within a task: signature pairs, and bytes of shingle bitmaps.
PAIRS_PER_BATCH = 2**16
BITMAP_BYTES_PER_BATCH = 2**20


def cluster_by_jaccard_similarity(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    seed: int = 0
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`), linking pairs whose shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per document with `doc_id`, `class_id` (the minimum ID in its connected component),
    `n_links` (the number of directly linked documents, including exact duplicates) and `kept` (whether
    it has that minimum ID). There are no false positives. A pair at the threshold is missed with
    probability below ten times `tolerance`, and more similar pairs are missed far less often.

    Null text is treated as empty. A text shorter than `shingle_words` words forms one shingle, and texts
    with no words link only to exact duplicates. Rows with a null ID are dropped, and duplicate IDs keep
    only their minimum text in sort order. Other columns are ignored; empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return _build_clusters(docs, shingle_words, threshold, tolerance, seed)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    seed: int = 0
) -> DataFrame:
    """Keep one document per cluster, as chosen by `cluster_by_jaccard_similarity`, preserving all columns.

    Rows with a null ID are not clustered and are always kept.
    """
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    clusters = _build_clusters(unique_docs, shingle_words, threshold, tolerance, seed)
    duplicate_ids = materialize(clusters.filter(~F.col("kept")).select("doc_id"))
    wrapped = unique_docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    return (
        anti_join_keys(wrapped, duplicate_ids)
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _build_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, tolerance: float, seed: int
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words > 0):
        raise ValueError(
            "The threshold must lie in (0, 1], the tolerance in (0, 1), and a shingle must hold a word."
        )
    pruning = Pruning.plan(threshold, tolerance)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitise_text("text").alias("text")
    )
    sketch = map_texts(
        "text",
        partial(_compute_sketches, shingle_words, pruning.length, seed),
        "shingles long, signature binary",
    )
    docs_with_sketches = texts.select(
        "node", F.unhex(F.md5("text")).alias("digest"), sketch.alias("sketch")
    )
    with scratch_folder(docs.sparkSession) as scratch:
        sketches = materialize(
            docs_with_sketches.select("node", "digest", "sketch.*"), scratch
        )
        nodes = materialize(_collapse_exact_duplicates(sketches), scratch)
        pivot_filter = partial(
            _filter_near_pivot, nodes, texts, shingle_words, threshold, scratch
        )
        tiling = assign_tiles(
            _assign_lsh_buckets(nodes, pruning),
            SHINGLES_PER_BLOCK,
            F.count("*") > 1,
            pivot_filter,
            scratch,
        )
        tile_signatures = tiling.described(nodes.select("node", "copies", "signature"))
        pruned = map_tiles(
            tile_signatures,
            partial(_prune_candidates, pruning),
            tile_signatures.schema.toNullable().toDDL(),
        )
        candidates = materialize(pruned, scratch)
        members = candidates.join(
            _lookup_texts(candidates.select("node"), texts), "node"
        )
        verified = map_tiles(
            members,
            partial(_verify_candidates, pruning, shingle_words, threshold),
            LINK_SUMMARY_SCHEMA,
        )
        summaries = materialize(verified, scratch).unionByName(tiling.cliques)
        clusters = assign_components(
            nodes.select("digest", "node", "copies"), summaries
        )
        assignments = join_null_safe(
            sketches.select(F.col("node").alias("doc_id"), "digest"),
            clusters,
            ["digest"],
            "inner",
        )
        is_representative = F.col("doc_id") == F.col("root")
        return materialize(
            assignments.select(
                "doc_id",
                F.col("root").alias("class_id"),
                "n_links",
                is_representative.alias("kept"),
            )
        )


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    sketch_aggs = [
        F.any_value(column).alias(column) for column in ("shingles", "signature")
    ]
    return sketches.groupBy("digest").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), *sketch_aggs
    )


def _assign_lsh_buckets(nodes: DataFrame, pruning: Pruning) -> DataFrame:
    """Assign each node to one LSH bucket per band, skipping nodes with no shingles."""
    band = F.explode(F.sequence(F.lit(0), F.lit(pruning.bands - 1))).alias("band")
    band_values = F.substring(
        "signature", F.col("band") * HASHES_PER_BAND + 1, F.lit(HASHES_PER_BAND)
    )
    weight = F.greatest("shingles", F.lit(SHINGLES_PER_BLOCK // BLOCK_NODES))
    node_bands = nodes.filter("shingles > 0").select("*", band)
    return node_bands.select(
        F.xxhash64("band", band_values).alias("bucket"),
        "band",
        "node",
        weight.alias("weight"),
    )


def _lookup_texts(node_ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the texts for materialized `node_ids`. If the IDs can be broadcast, no other text is shuffled."""
    return prefilter_by_key_hash(
        texts, node_ids.distinct(), can_broadcast_hashes(node_ids)
    )


def _filter_near_pivot(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    scratch: str,
    pivots: DataFrame,
) -> DataFrame:
    """Keep the nodes within half the threshold distance of their pivot (Jaccard distance is a metric)."""

    def jaccard_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(
            _iter_shingle_sets(left_texts, shingle_words),
            _iter_shingle_sets(right_texts, shingle_words),
        )
        sizes = (
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in pairs
        )
        return pa.array(
            [overlap / (total_size - overlap) for overlap, total_size in sizes],
            pa.float64(),
        )

    node_texts = materialize(_lookup_texts(pivots.select("node"), texts), scratch)
    pivot_texts = node_texts.toDF("pivot", "pivot_text").join(
        pivots.select("pivot").distinct(), "pivot"
    )
    paired = join_lookup(
        pivots.join(node_texts, "node"),
        materialize(pivot_texts, scratch),
        ["pivot"],
        "inner",
    )
    is_near = (
        F.arrow_udf(jaccard_similarity, "double")("text", "pivot_text")
        > (1 + threshold) / 2 + ROUNDING_TOLERANCE
    )
    return (
        paired.filter(is_near)
        .select("node", "pivot")
        .join(nodes.select("node", "copies"), "node")
    )


def _compute_sketches(
    shingle_words: int, length: int, seed: int, texts: pa.Array
) -> pa.Array:
    hashes, offsets = shingles(texts, shingle_words)
    signatures = binary_array(
        compute_signatures(hashes, offsets, length, seed), np.arange(len(texts) + 1)
    )
    return struct_array(shingles=np.diff(offsets), signature=signatures)


def _candidates(members: pa.RecordBatch, pruning: Pruning) -> Iterator[Pairs]:
    """Yield the row pairs that pass pruning and whose first matching band is their tile's band."""
    signatures = unpack_binary_array(members["signature"], np.uint8)[0].reshape(
        -1, pruning.length
    )
    bands = members["band"].to_numpy()
    band_values = pruning.band_values(signatures)
    for left, right in tile_pairs(members, PAIRS_PER_BATCH):
        for earlier_band, values in enumerate(
            band_values[: bands[left].max(initial=0)]
        ):
            no_earlier_match = (values[left] != values[right]) | (
                bands[left] <= earlier_band
            )
            left = left[no_earlier_match]
            right = right[no_earlier_match]
        yield pruning.survivors(signatures, left, right)


def _prune_candidates(pruning: Pruning, members: pa.RecordBatch) -> pa.RecordBatch:
    is_candidate = np.zeros(len(members), bool)
    for left, right in _candidates(members, pruning):
        is_candidate[left] = is_candidate[right] = True
    return members.filter(is_candidate)


def _verify_candidates(
    pruning: Pruning, shingle_words: int, threshold: float, members: pa.RecordBatch
) -> pa.RecordBatch:
    return summarise_links(
        members, _iter_verified_pairs(members, pruning, shingle_words, threshold)
    )


def _iter_verified_pairs(
    members: pa.RecordBatch, pruning: Pruning, shingle_words: int, threshold: float
) -> Iterator[Pairs]:
    """Yield pairs that reach the threshold. Recomputing candidates from signatures is cheaper than shuffling them."""
    tile_offsets = tile_bounds(members)
    shingle_sets = list(_iter_shingle_sets(members["text"], shingle_words))
    tile_ids = offsets_to_segment_ids(tile_offsets)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    cached_tile_id, bitmaps = None, None
    for left, right in _candidates(members, pruning):
        overlap = np.zeros(len(left), np.int64)
        run_offsets = find_run_offsets(tile_ids[left])
        for start, stop, tile_id in zip(
            run_offsets, run_offsets[1:], tile_ids[left[run_offsets[:-1]]]
        ):
            tile_start = tile_offsets[tile_id]
            if tile_id != cached_tile_id:
                cached_tile_id = tile_id
                bitmaps = _build_shared_shingle_bitmaps(
                    shingle_sets[tile_start : tile_offsets[tile_id + 1]]
                )
            overlap[start:stop] = _count_common_bits(
                bitmaps, left[start:stop] - tile_start, right[start:stop] - tile_start
            )
        is_similar = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
        yield left[is_similar], right[is_similar]


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for chunk in text_chunks(texts):
        hashes, offsets = shingles(texts[chunk], shingle_words)
        for sorted_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
            yield sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]


def _build_shared_shingle_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that appears in at least two sets."""
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    row_idx = offsets_to_segment_ids(
        lengths_to_offsets([len(hashes) for hashes in shingle_sets])
    )[is_shared[shingle_ids]]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitmaps = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        row_idx * bitmaps.shape[1] + bit_idx // 64,
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitmaps


def _count_common_bits(
    bitmaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    chunks = iter_weighted_slices(
        np.full(len(left), bitmaps[0].nbytes), BITMAP_BYTES_PER_BATCH
    )
    return np.concatenate(
        [
            np.bitwise_count(bitmaps[left[chunk]] & bitmaps[right[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
