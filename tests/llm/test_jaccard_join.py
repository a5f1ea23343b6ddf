import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm import jaccard_join
from lotledger.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard_similarity,
)
from lotledger.llm.minhash import (
    Pruning,
    match_probability,
    posterior_above_threshold,
    shingles,
    compute_signatures,
)
from lotledger.llm.queries import near_duplicate_classes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    find_connected_components,
    documents,
    replace_random_words,
    read_input_rows,
    generate_text,
    tokenize_words,
)


def brute_force_dedup(rows, shingle_words=5, threshold=0.8):
    shingle_sets = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        doc_shingles = {
            tuple(words[start : start + shingle_words])
            for start in range(max(1, len(words) - shingle_words + 1))
        }
        shingle_sets[doc_id] = doc_shingles if words else {text or ""}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if _jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
    ]
    return [
        (doc_id, root, degree, doc_id == root)
        for doc_id, (root, degree) in find_connected_components(
            shingle_sets, edges
        ).items()
    ]


def _jaccard(a, b):
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_sample_documents_match_brute_force(spark, given_dir):
    rows = read_input_rows(given_dir, "documents", "doc_id", "text")
    expected = brute_force_dedup(rows)
    assert (
        sum(is_canonical for *_, is_canonical in expected)
        < len({text for _, text in rows})
        < len(rows)
    )
    assert_rows_equal(near_duplicate_classes(spark, given_dir), expected)


def test_edge_cases_and_multi_tile_group_match_brute_force(
    spark, monkeypatch, configure, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 60_000)
    texts = (
        [replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(120)]
        + [base_text] * 60
        + [base_text.upper()]
    )
    texts += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:100_000],
        None,
        "",
        "?!",
        "?!",
        "...",
        "a b",
        "A, b!",
        "a c",
    ]
    # A chain in which each text has a Jaccard similarity of exactly 0.8 with the next, and less with non-adjacent texts.
    texts += [make_numbered_words(10 * step, 10 * step + 94) for step in range(6)] + [
        make_numbered_words(61, 155)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = documents(spark, [*rows, rows[0], (rows[1][0], "zzz"), (None, base_text)])
    assert_rows_equal(cluster_by_jaccard_similarity(docs_df), brute_force_dedup(rows))


def test_respects_custom_shingle_size_and_threshold(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 40)
    rows = [
        (doc_id, replace_random_words(rng, base_text, rng.randint(0, 9)))
        for doc_id in range(40)
    ]
    actual_df = cluster_by_jaccard_similarity(
        documents(spark, rows), shingle_words=2, threshold=0.6
    )
    assert_rows_equal(actual_df, brute_force_dedup(rows, 2, 0.6))


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, make_numbered_words(0, 99)),
            (2, make_numbered_words(1, 99)),
            (2, make_numbered_words(1, 99)),
            (1, "other"),
            (4, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 4]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard_similarity(documents(spark, [])).collect() == []


def test_signature_match_rate_agrees_with_predicted_probability():
    signatures = compute_signatures(
        *shingles(
            pa.array([make_numbered_words(0, 904), make_numbered_words(100, 1004)]), 5
        ),
        20_000,
        0,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        match_probability(0.8), abs=0.01
    )


def test_posterior_increases_with_match_count():
    posteriors = posterior_above_threshold(0.8, 64)
    assert (
        (np.diff(posteriors) >= 0).all()
        and posteriors[32] < 1e-6
        and posteriors[64] > 0.999
    )
    assert posteriors[52] == pytest.approx(0.55, abs=0.05)


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 0.999, 1), (0.55, 0, 0.002)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, least, most
):
    pruning = Pruning.plan(0.8, 1e-4)
    num_pairs = 20_000
    signatures = (
        np.random.default_rng(0).random((num_pairs + 1, pruning.length))
        > match_probability(similarity)
    ).astype(np.uint8)
    signatures[0] = 0
    left, _ = pruning.survivors(
        signatures, np.zeros(num_pairs, int), np.arange(1, num_pairs + 1)
    )
    assert least <= len(left) / num_pairs <= most
