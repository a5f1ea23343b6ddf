import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm import decontamination
from lotledger.llm.arrays import random_uint64
from lotledger.llm.decontamination import drop_contaminated, find_leaks
from lotledger.llm.queries import benchmark_leaks
from lotledger.llm.string_tiling import greedy_tiles
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_input_rows,
    generate_text,
    has_shuffle,
    with_conflicting_columns,
    tokenize_words,
)

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=30)


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []
    while True:
        longest_match = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in (
                text_start
                for text_start, token in enumerate(text)
                if token == pattern[pattern_start]
            ):
                length = next(
                    offset
                    for offset in range(len(pattern))
                    if pattern[pattern_start + offset] != text[text_start + offset]
                )
                longest_match = max(
                    longest_match,
                    (pattern_start, text_start, length),
                    key=lambda tile: tile[2],
                )
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = ["marked here"] * length, [None] * length


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
@settings(deadline=None, database=None, max_examples=300)
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    hashes = random_uint64(0, 3)
    assert greedy_tiles(hashes[pattern], hashes[text], min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_sample_documents_match_brute_force(spark, given_dir):
    def extract_ngrams(words):
        return set(zip(words, words[1:], words[2:], words[3:]))

    items = [
        tokenize_words(text)
        for (text,) in read_input_rows(given_dir, "benchmark", "text")
    ]
    expected = []
    for doc_id, text in read_input_rows(given_dir, "documents", "doc_id", "text"):
        words, doc_ngrams = tokenize_words(text), extract_ngrams(tokenize_words(text))
        coverages = [
            sum(n for *_, n in brute_force_tiles(item, words, 4)) / len(item)
            for item in items
            if extract_ngrams(item) & doc_ngrams
        ]
        leak_coverages = [coverage for coverage in coverages if coverage >= 0.5]
        expected.append(
            (
                doc_id,
                bool(leak_coverages),
                len(leak_coverages),
                max(leak_coverages, default=0.0),
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(benchmark_leaks(spark, given_dir), expected)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 400])
def test_detects_reordered_and_edge_case_leaks_with_single_or_sharded_index(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(14)
    item = generate_text(rng, 40)
    other_item = generate_text(rng, 20)
    passages = [" ".join(item.split()[start : start + 5]) for start in range(0, 40, 5)]
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (2, None),
            (3, "too short"),
            (4, "la " * 30),
        ],
    )
    cases = [
        (1, " ; filler ".join(reversed(passages)).upper(), 1, 1.0),
        (2, " filler ".join(passages[:4]), 1, 0.5),
        (3, " filler ".join(passages[:3] * 5), 0, 0.0),
        (4, replace_random_words(rng, item, 25), 0, 0.0),
        (5, f"{generate_text(rng, 200_000)} {other_item} {item}", 2, 1.0),
        (6, "la " * 100_000, 1, 1.0),
        (7, "la la la", 0, 0.0),
        (7, "too short", 0, 0.0),
        (None, item, 1, 1.0),
        (None, item, 1, 1.0),
        (8, None, 0, 0.0),
        (9, "", 0, 0.0),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    leaks = find_leaks(docs, items)
    assert_rows_equal(
        leaks.drop("leaks"),
        [(doc_id, n > 0, n, coverage) for doc_id, _, n, coverage in cases],
    )
    tiles = leaks.filter("doc_id = 1").first().leaks[0].tiles
    assert list(map(tuple, tiles)) == [(5 * n, 6 * (7 - n), 5) for n in range(8)]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "text"), [case[:2] for case in cases if not case[2]]
    )


def test_empty_inputs_have_no_leaks_and_documents_are_not_shuffled(spark):
    clean_docs = drop_contaminated(
        documents(spark, [(1, "a b c d")]), benchmark(spark, [])
    )
    assert clean_docs.count() == 1 and not has_shuffle(clean_docs)
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b c d")])).collect()
        == []
    )


def test_drop_contaminated_evaluates_tiling_udf_once(spark):
    clean_docs = drop_contaminated(
        documents(spark, [(1, "a b c d")]), benchmark(spark, [(1, "a b c d")])
    )
    assert (
        clean_docs._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
