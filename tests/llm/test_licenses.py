import random
import re
import textwrap

import pytest

from lotledger.llm.license_notices import PHRASES, TEMPLATES
from lotledger.llm.licenses import scan_licenses
from lotledger.llm.queries import license_labels
from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_input_rows,
    generate_text,
    has_shuffle,
)


def tokenize_ascii(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_phrase_positions(words):
    return sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    )


def brute_force_template_matches(words, templates, threshold):
    for template_id, (_, text) in enumerate(templates):
        template_words = set(tokenize_ascii(text))
        stride = 1
        while stride < len(tokenize_ascii(text)):
            stride *= 2
        for start in range(0, len(words), stride):
            if (
                containment := len(
                    template_words & set(words[start : start + 2 * stride])
                )
                / len(template_words)
            ) >= threshold:
                yield template_id, start, containment


def test_detects_phrases_and_notices_in_sample_documents(spark, given_dir):
    rows_by_id = {row.doc_id: row for row in license_labels(spark, given_dir).collect()}
    for doc_id, text in read_input_rows(given_dir, "documents", "doc_id", "text"):
        words = tokenize_ascii(text)
        starts = [start for start, _ in brute_force_phrase_positions(words)]
        labels = {label for _, label in brute_force_phrase_positions(words)}
        expected = (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(labels)),
        )
        assert rows_by_id[doc_id][1:6] == expected
        assert labels <= set(rows_by_id[doc_id].labels.split(",")) and bool(
            rows_by_id[doc_id].labels
        ) == bool(labels)
        assert ("cc-by-nc" in rows_by_id[doc_id].labels) == (
            "licensed under cc by nc" in " ".join(words)
        )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_retain_every_block_that_meets_threshold(spark, threshold):
    rng = random.Random(8)
    vocabulary = [f"w{number}" for number in range(40)]

    def generate_zipf_text(num_words):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 41)], k=num_words)
        )

    templates = [
        (f"t{number}", generate_zipf_text(rng.randint(1, 25))) for number in range(15)
    ]
    rows = [(doc_id, generate_zipf_text(rng.randint(0, 120))) for doc_id in range(60)]
    actual = scan_licenses(
        documents(spark, rows), templates, threshold=threshold
    ).collect()
    actual = [
        (row.doc_id, match.template, match.first_word, match.containment)
        for row in actual
        for match in row.matches
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_template_matches(
            tokenize_ascii(text), templates, threshold
        )
    ]
    assert sorted(actual) == sorted(expected) != []


def test_distinguishes_similar_notices_despite_line_wrapping(spark):
    rng = random.Random(9)
    wrapped_notices = [textwrap.fill(text, 30) for _, text in TEMPLATES]
    texts = [
        f"{generate_text(rng, rng.randint(0, 99))}\n# {notice}\n{generate_text(rng, 70)}"
        for notice in wrapped_notices
    ]
    rows = sorted(
        scan_licenses(documents(spark, enumerate(texts)), phrases={}).collect()
    )
    assert [(row.labels, row.score) for row in rows] == [
        ([label], 1.0) for label, _ in TEMPLATES
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(10)
    mit_notice = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    long_text = f"{generate_text(rng, 200_000)} {replace_random_words(rng, mit_notice, 2)} CC-BY"
    rows = [
        (1, None),
        (2, ""),
        (3, "the MIT"),
        (4, "License"),
        (None, "MIT\nlicense"),
        (5, "mit—license"),
        (6, long_text),
    ]
    result_df = scan_licenses(
        documents(spark, [*rows, (7, "cc by cc by"), (7, "cc by cc by")])
    )
    assert not has_shuffle(result_df)
    actual = [
        (row.doc_id, row.n_words, [match.word for match in row.places], row.labels)
        for row in result_df.collect()
    ]
    expected_unlabelled = [
        (1, 0, [], []),
        (2, 0, [], []),
        (3, 2, [], []),
        (4, 1, [], []),
    ]
    num_words = len(tokenize_ascii(long_text))
    expected_mit_cases = [
        (None, 2, [0], ["mit"]),
        (5, 1, [], []),
        (6, num_words, [num_words - 2], ["cc-by", "mit"]),
    ]
    assert (
        actual
        == expected_unlabelled + expected_mit_cases + [(7, 4, [0, 2], ["cc-by"])] * 2
    )


def test_empty_input_returns_no_rows_and_phrases_match_without_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [(1, "MIT license")]), []).first()[-2:] == (
        ["mit"],
        0.0,
    )
