import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    HashIndex,
    binary_array,
    unpack_binary_array,
    iter_weighted_slices,
    random_uint64,
)
from lotledger.llm.frames import map_texts, deduplicate_by_id
from lotledger.llm.tiles import assign_tiles, summarise_links, tile_pairs
from tests.compare import assert_rows_equal
from lotledger.llm.words import ngram_hashes, word_positions, split_words
from tests.llm.corpus import find_connected_components, documents, tokenize_words

TEXTS = st.lists(st.text("aaabbAZ09 ,.\n\x00éÉß«\xa0—’。漢😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["before", *texts], pa.string())[1:])
    expected = [tokenize_words(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_words_are_hashed_without_truncation():
    prefix = "x" * 100_003
    assert (
        len(
            set(
                split_words(
                    pa.array([f"{prefix}a {prefix}b {prefix} {prefix}a"])
                ).hashes
            )
        )
        == 3
    )


def test_ngrams_do_not_cross_text_boundaries():
    words = split_words(pa.array(["a b c", "b c", "x a b c"]))
    ngrams = ngram_hashes(words.hashes, word_positions(words.bounds), 3).tolist()
    assert ngrams[2] == ngrams[8]
    assert len(set(ngrams)) == 8


def test_hash_index_finds_only_indexed_hashes():
    hashes = random_uint64(1, 5000)
    query_positions, index_positions = HashIndex(hashes[::7]).find(hashes)
    assert (
        query_positions.tolist()
        == list(range(0, 5000, 7))
        == (index_positions * 7).tolist()
    )
    assert HashIndex(hashes[:0]).find(hashes)[0].size == 0


def test_unpacks_sliced_binary_array():
    packed = binary_array(np.arange(10, dtype=np.uint32), [0, 3, 3, 7, 10])
    values, offsets = unpack_binary_array(packed[1:3], np.uint32)
    assert (values.tolist(), offsets.tolist()) == ([3, 4, 5, 6], [0, 0, 4])


def test_weighted_slices_respect_limit_and_keep_oversized_elements():
    assert list(iter_weighted_slices(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_tile_pairs_within_and_across_blocks_exclude_same_clique():
    tiles = {
        "bucket": [1] * 7 + [2],
        "tile": [0] * 3 + [1] * 5,
        "side": [0, 0, 0, 1, 1, 2, 2, 1],
    }
    members = pa.record_batch(tiles | {"clique": [0, 1, 2, 3, 4, 5, 4, 7]})
    pairs = [
        pair for left, right in tile_pairs(members, 2) for pair in zip(left, right)
    ]
    assert pairs == [(0, 1), (0, 2), (1, 2), (3, 5), (3, 6), (4, 5)]


def test_tile_row_count_is_linear_in_clique_size(spark, tmp_path):
    def select_clique_members(pivots_df):
        return pivots_df.filter("node >= 5").selectExpr("node", "pivot", "2L AS copies")

    members_df = spark.range(10_000).selectExpr(
        "0L AS bucket", "id AS node", "1 AS weight"
    )
    tiling = assign_tiles(
        members_df, 100, F.lit(True), select_clique_members, str(tmp_path)
    )
    tile_sizes = [size for _, size in tiling.members.groupBy("tile").count().collect()]
    assert sum(tile_sizes) < 11_000 and max(tile_sizes) < 200
    assert_rows_equal(
        tiling.cliques, [(node, 2 * 9994, 5) for node in range(5, 10_000)]
    )


def test_link_summaries_preserve_degrees_and_connected_components():
    edges = random.Random(0).sample(list(combinations(range(200), 2)), 150)
    members = pa.record_batch({"node": range(200), "copies": [1] * 200})
    summary = summarise_links(
        members, [np.array(edges[:70]).T, np.array(edges[70:]).T]
    ).to_pylist()
    expected = {
        node: stats
        for node, stats in find_connected_components(range(200), edges).items()
        if stats[1]
    }
    assert {row["node"]: (row["root"], row["links"]) for row in summary} == expected


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = documents(spark, [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)])
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [(1, "a"), (2, None)]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The bytes are corrupted on purpose for this test.
    invalid_df = spark.sql("SELECT CAST(X'6120FF20E2' AS STRING) AS text")
    word_counts = map_texts(
        "text", lambda texts: pa.array(split_words(texts).counts()), "long"
    )
    assert invalid_df.select(word_counts).first()[0] == 3
