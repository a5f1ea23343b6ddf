"""Detect benchmark contamination using greedy string tiling, which is robust to reordered passages.

Seeds are n-grams of `min_match` words. Document seeds are joined map-side against an index of
benchmark seeds. Each (document, item) pair that shares enough seeds is tiled (see `string_tiling`),
and the item counts as leaked if the tiles cover enough of its words.

The benchmark size is computed first. If it exceeds `INDEX_BYTES`, the benchmark is hash-partitioned
into shards of about that size, and the documents are scanned once per shard.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    HashIndex,
    list_array,
    iter_weighted_slices,
    expand_ranges,
    find_run_offsets,
    struct_array,
)
from lotledger.llm.frames import broadcast_with_code, map_texts, sanitise_text
from lotledger.llm.string_tiling import Tile, greedy_tiles
from lotledger.llm.words import Words, ngram_hashes, word_positions, split_words
from lotledger.operators.joins import join_lookup
from lotledger.sources.storage import materialize

# Bytes of benchmark text per broadcast index, and seed postings that a task holds in memory at once.
INDEX_BYTES = 2**23
POSTINGS_PER_BATCH = 2**20

LEAKS_SCHEMA = "array<struct<item_id: long, coverage: double, tiles: array<struct<item_word: long, word: long, words: long>>>>"
_TILES_ARROW_TYPE = pa.list_(
    pa.struct([("item_word", pa.int64()), ("word", pa.int64()), ("words", pa.int64())])
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Find benchmark items (`item_id`, `text`) that appear in documents (`doc_id`, `text`).

    An item has leaked if tiles of at least `min_match` words cover `threshold` of its words, ignoring case
    and punctuation. Returns one row per input row with `doc_id`, `contaminated`, `n_items`, the maximum
    `coverage` of any leaked item (0 if none), and `leaks` (each item's ID, coverage and tiles).

    Null text is treated as empty, and items shorter than `min_match` words never match. IDs are only
    passed through, so they may be null or non-unique; duplicate items count once. Other columns are ignored.
    Empty `docs` gives an empty result, and an empty benchmark leaves every document uncontaminated.
    """
    docs_with_leaks = _with_leaks(
        docs.select("doc_id", "text"), benchmark, min_match, threshold
    )
    return docs_with_leaks.select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_sort("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, min_match: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, min_match, threshold)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return each document as a `row` struct, along with its `leaks` array."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A match must hold a word, and the threshold must lie in (0, 1]."
        )
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        sanitise_text("text").alias("text"),
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1) / INDEX_BYTES
    )

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return broadcast_with_code(
            docs.sparkSession, _SeedIndex(shard_items.toArrow(), min_match)
        )

    def detect_leaks(index: Broadcast) -> Column:
        return map_texts(
            "text", partial(_detect_batch_leaks, index, threshold), LEAKS_SCHEMA
        )

    if num_shards == 1:
        return docs.select(
            F.struct("*").alias("row"), detect_leaks(broadcast_index(0)).alias("leaks")
        )
    digest = F.unhex(F.md5(sanitise_text("text"))).alias("digest")
    shard_leaks = []
    for index in map(broadcast_index, range(num_shards)):
        shard_leaks.append(
            materialize(
                docs.select(digest, F.explode(detect_leaks(index)).alias("leak"))
            )
        )
        index.destroy()
    leaks_by_digest = (
        reduce(DataFrame.unionByName, shard_leaks)
        .groupBy("digest")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    joined = join_lookup(
        docs.select(F.struct("*").alias("row"), digest),
        materialize(leaks_by_digest),
        ["digest"],
    )
    return joined.select(
        "row", F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA)).alias("leaks")
    )


def _hash_seed_ngrams(words: Words, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-word index and hash of every n-gram of `min_match` words within a text."""
    positions = word_positions(words.bounds)
    ends = np.flatnonzero(positions >= min_match - 1)
    return ends, ngram_hashes(words.hashes, positions, min_match)[ends]


class _SeedIndex:
    """Inverted index from seeds to the benchmark items containing them, plus each item's word hashes."""

    def __init__(self, items: pa.Table, min_match: int):
        words = split_words(items["text"].combine_chunks())
        ends, hashes = _hash_seed_ngrams(words, min_match)
        order = np.argsort(hashes)
        self.min_match = min_match
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes
        self.bounds = words.bounds
        self.postings = words.text_numbers()[ends[order]]
        self.posting_bounds = find_run_offsets(hashes[order])
        self.seeds = HashIndex(hashes[order][self.posting_bounds[:-1]])

    def candidates(
        self, text: np.ndarray, seed: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the (text, item) index pairs whose shared seeds could reach the coverage threshold."""
        text, seed = np.divmod(
            np.unique(text * len(self.postings) + seed), len(self.postings)
        )
        posting_counts = self.posting_bounds[seed + 1] - self.posting_bounds[seed]
        text_offsets = find_run_offsets(text)
        for text_slice in iter_weighted_slices(
            np.add.reduceat(posting_counts, text_offsets[:-1]), POSTINGS_PER_BATCH
        ):
            chunk = slice(text_offsets[text_slice.start], text_offsets[text_slice.stop])
            entry_idx, posting_idx = expand_ranges(
                self.posting_bounds[seed[chunk]], posting_counts[chunk]
            )
            pair_keys, shared_counts = np.unique(
                text[chunk][entry_idx] * len(self.bounds) + self.postings[posting_idx],
                return_counts=True,
            )
            text_idx, item_idx = np.divmod(pair_keys, len(self.bounds))
            is_candidate = (
                shared_counts
                * self.min_match
                / (self.bounds[item_idx + 1] - self.bounds[item_idx])
                >= threshold
            )
            yield from zip(
                text_idx[is_candidate].tolist(), item_idx[is_candidate].tolist()
            )


def _detect_batch_leaks(
    broadcast: Broadcast, threshold: float, texts: pa.Array
) -> pa.Array:
    index, words = broadcast.value, split_words(texts)
    ends, hashes = _hash_seed_ngrams(words, index.min_match)
    hits, seed_ids = index.seeds.find(hashes)
    # Tiles only cover words in matched seeds. Keep one extra position after each run of seeds as a separator.
    positions = np.unique(ends[hits][:, None] + np.arange(1 - index.min_match, 2))
    in_seed = np.isin(
        positions, ends[hits][:, None] + np.arange(1 - index.min_match, 1)
    )
    tokens = np.zeros(len(positions), np.uint64)
    tokens[in_seed] = words.hashes[positions[in_seed]]
    offsets = np.searchsorted(positions, words.bounds)

    row_indices = []
    item_indices = []
    coverages = []
    tilings = []
    for text_idx, item_idx in index.candidates(
        np.searchsorted(words.bounds, ends[hits], "right") - 1, seed_ids, threshold
    ):
        token_slice = slice(offsets[text_idx], offsets[text_idx + 1])
        pattern = index.words[index.bounds[item_idx] : index.bounds[item_idx + 1]]
        tiles = greedy_tiles(pattern, tokens[token_slice], index.min_match)
        coverage = sum(tile.length for tile in tiles) / len(pattern)
        if coverage >= threshold:
            word_indices = positions[token_slice] - words.bounds[text_idx]
            row_indices.append(text_idx)
            item_indices.append(item_idx)
            coverages.append(coverage)
            tilings.append(
                [
                    Tile(item_start, int(word_indices[token_start]), length)
                    for item_start, token_start, length in tiles
                ]
            )
    leaks = struct_array(
        item_id=index.item_ids.take(pa.array(item_indices, pa.int64())),
        coverage=np.array(coverages, float),
        tiles=pa.array(tilings, _TILES_ARROW_TYPE),
    )
    return list_array(np.array(row_indices, np.int64), len(texts), leaks)
