import math
import random
from collections import Counter

import pytest

from lotledger.llm import backoff, packets
from lotledger.llm.backoff import compute_backoff_scores
from lotledger.llm.queries import language_model_scores
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, read_input_rows, generate_text, tokenize_words


def count_ngrams(words, order):
    counts = Counter(
        tuple(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force_scores(rows, corpus=None, order=3, discount=0.4):
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(count_ngrams(tokenize_words(text), order))

    def score_ngram(ngram, held_out_counts):
        if not ngram:
            return 1 / (corpus_counts[()] - held_out_counts[()] + 1), 0
        if count := corpus_counts[ngram] - held_out_counts[ngram]:
            return count / (
                corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            ), len(ngram)
        backoff_score, matched_order = score_ngram(ngram[1:], held_out_counts)
        return discount * backoff_score, matched_order

    for doc_id, text in rows:
        words = tokenize_words(text)
        held_out_counts = count_ngrams(words if corpus is None else [], order)
        scores = [
            score_ngram(tuple(words[max(0, end - order) : end]), held_out_counts)
            for end in range(1, len(words) + 1)
        ]
        log_score, order_counts = sum(
            (math.log(value) for value, _ in scores), 0.0
        ), Counter(n for _, n in scores)
        perplexity = math.exp(-log_score / len(words)) if words else None
        yield doc_id, len(words), log_score, perplexity, [
            order_counts[n] for n in range(order + 1)
        ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(15)
    rows = [
        (
            doc_id,
            " ".join(rng.choices("a a a b b c d É é".split(), k=rng.randint(1, 60))),
        )
        for doc_id in range(80)
    ]
    return rows + [
        (90, None),
        (91, ""),
        (92, "?"),
        (None, "a b"),
        rows[0],
        (93, generate_text(rng, 50_000) + " a" * 70_000),
    ]


def test_sample_documents_match_brute_force(spark, given_dir):
    expected = [
        (*row[:4], *row[4])
        for row in brute_force_scores(
            read_input_rows(given_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(language_model_scores(spark, given_dir), expected)


@pytest.mark.parametrize("order", [1, 4])
def test_edge_cases_match_brute_force_across_blocks_and_shards(
    spark, monkeypatch, odd_rows, order
):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 200)
    monkeypatch.setattr(backoff, "SHARD_NGRAMS", 5000)
    assert_rows_equal(
        compute_backoff_scores(documents(spark, odd_rows), order=order),
        brute_force_scores(odd_rows, order=order),
    )


@pytest.mark.parametrize("corpus_rows", [None, 40])
def test_scores_match_brute_force_with_multi_stage_shuffle(
    spark, monkeypatch, odd_rows, corpus_rows
):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 200)
    monkeypatch.setattr(backoff, "SHARD_NGRAMS", 5000)
    monkeypatch.setattr(packets, "FAN_IN", 4)
    corpus = corpus_rows and odd_rows[:corpus_rows]
    scores = compute_backoff_scores(
        documents(spark, odd_rows), corpus and documents(spark, corpus), order=2
    )
    assert_rows_equal(scores, brute_force_scores(odd_rows, corpus, order=2))


@pytest.mark.parametrize("corpus_rows", [40, 0])
def test_scores_documents_against_separate_corpus(spark, odd_rows, corpus_rows):
    rows = odd_rows[30:-1]
    corpus = odd_rows[:corpus_rows]
    scores = compute_backoff_scores(
        documents(spark, rows), documents(spark, corpus), discount=0.5
    )
    assert_rows_equal(scores, brute_force_scores(rows, corpus, discount=0.5))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_scores_empty_and_single_row_inputs(spark, rows):
    assert_rows_equal(
        compute_backoff_scores(documents(spark, rows)), brute_force_scores(rows)
    )
