"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm.personal_data import (
    KINDS,
    find_personal_data,
    mask_personal_data,
    starter_tagger,
)
from lotledger.llm.pii_examples import generate_training_examples
from lotledger.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from lotledger.llm.pii_tokens import build_token_graph
from lotledger.llm.queries import personal_data_spans
from lotledger.llm.skip_chain import propagate_beliefs
from tests.llm.corpus import documents, read_input_rows, generate_text, has_shuffle


def passes_luhn(number):
    digits = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(re.findall("[0-9]", number)))
    ]
    return (
        12 <= len(digits) <= 19
        and sum(digit // 10 + digit % 10 for digit in digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(re.findall("[0-9]", candidate)) <= 15,
    ),
}


def brute_force_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_tagged_spans(spark, texts, tagger=None):
    rows = sorted(
        find_personal_data(documents(spark, enumerate(texts)), tagger).collect()
    )
    return [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_patterns_match_reference_regexes_on_random_text():
    rng, seen_kinds = random.Random(5), set()
    fragments = [
        *"0123456789..--  @@+()a_é",
        "4111",
        "255",
        "256",
        "007",
        "a.b",
        "@c.d",
        "1.2",
        ".3.4",
        "+1 555",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=25))
        assert find_pattern_spans(text) == brute_force_spans(text), text
        seen_kinds.update(kind for kind, *_ in brute_force_spans(text))
    assert seen_kinds == set(PATTERN_KINDS)


def test_sample_documents_match_reference_spans_with_few_person_tags(spark, given_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, given_dir).collect()
    }
    for doc_id, text in read_input_rows(given_dir, "documents", "doc_id", "text"):
        spans = sorted(
            brute_force_spans(text), key=lambda span: (span[1], KINDS.index(span[0]))
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(rows_by_id[doc_id][1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert [
            span
            for span in rows_by_id[doc_id].spans.split(",")
            if span.startswith(PATTERN_KINDS)
        ] == formatted_spans
        assert ("secret" in rows_by_id[doc_id].spans) == bool(
            re.search('"[0-9a-f]{40}"', text, re.IGNORECASE)
        )
    assert sum("person" in row.spans for row in rows_by_id.values()) <= 3


def test_tagger_precision_and_recall_on_held_out_examples(spark):
    examples = generate_training_examples(400, seed=99)
    rows = sorted(
        find_personal_data(
            documents(spark, enumerate(text for text, _ in examples))
        ).collect()
    )
    predicted = {(row.doc_id, *span) for row in rows for span in row.spans}
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) / len(predicted) > 0.93
    assert len(predicted & expected) / len(expected) > 0.75


def test_skip_edges_propagate_label_to_distant_and_similar_mentions(spark):
    filler = generate_text(random.Random(6), 5000)
    with_cue = (
        f"we met Dr. Okafor today {filler} and Okafor left with the Okafors at noon"
    )
    without_cue = (
        f"we met nobody today {filler} and Okafor left with the Okafors at noon"
    )
    assert extract_tagged_spans(spark, [with_cue, without_cue]) == [
        [("person", "Okafor"), ("person", "Okafor"), ("person", "Okafors")],
        [],
    ]
    linear_chain = replace(
        starter_tagger(), potentials=starter_tagger().potentials * [1, 0, 0]
    )
    assert extract_tagged_spans(spark, [with_cue], linear_chain) == [
        [("person", "Okafor")]
    ]


@pytest.mark.parametrize(
    "introduction", ["Dr. Okafor", "Dr. Ada Okafor", "signed by Ada Okafor"]
)
@pytest.mark.parametrize("mention", ["Okafor", "Ada Okafor"])
def test_single_context_cue_tags_all_mentions_regardless_of_count_or_position(
    spark, introduction, mention
):
    without_cue = f"and then {mention} left the room "
    with_cue = f"we saw it {introduction} today "
    texts = [
        without_cue * num_before + with_cue + without_cue * num_after
        for num_before, num_after in product((0, 1, 21, 2500), repeat=2)
    ]
    *spans_by_text, spans_without_cue = extract_tagged_spans(
        spark, [*texts, without_cue * 5000]
    )
    assert spans_without_cue == []
    for text, spans in zip(texts, spans_by_text):
        assert sum(
            kind == "person" and name.endswith("Okafor") for kind, name in spans
        ) == text.count("Okafor")


def test_token_graph_avoids_all_pairs_edges_between_mentions():
    adjacent_edges, repeat_edges, similarity_edges = build_token_graph(
        pa.array(["Ana Berg and " * 1000, "Ana"])
    ).graph.edges
    assert (
        adjacent_edges.shape[1],
        repeat_edges.shape[1],
        similarity_edges.shape[1],
    ) == (1000, 1998, 0)


@pytest.mark.parametrize(
    ("skips", "error"), [([[1], [4]], 1e-9), ([[1, 0], [4, 3]], 0.02)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(skips, error):
    scores = np.random.default_rng(0).normal(size=(3, 5))
    potentials = np.array([0.7, 1.1])
    edges = (np.array([[0, 1, 2], [1, 2, 3]]), np.array(skips))
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        agreement_counts = [
            (labels[left] == labels[right]).sum() for left, right in edges
        ]
        exact[labels, range(5)] += np.exp(
            scores[labels, range(5)].sum() + potentials @ agreement_counts
        )
    assert (
        np.abs(
            propagate_beliefs(scores, edges, potentials).tokens
            - exact / exact.sum(axis=0)
        ).max()
        < error
    )


def test_handles_edge_case_texts(spark):
    long_text = (
        "😀"
        + "a" * 1_000_000
        + " "
        + "7" * 20_000
        + ".x "
        + generate_text(random.Random(7), 50_000)
        + " at jo@example.org"
    )
    actual = extract_tagged_spans(spark, [None, "", "+3782 822463 10005", long_text])
    assert actual[:3] == [
        [],
        [],
        [("phone", "+3782 822463 10005"), ("card", "3782 822463 10005")],
    ]
    assert actual[3][-1] == ("email", "jo@example.org")


def test_masking_replaces_only_pii_spans_and_preserves_rows(spark):
    text = "é Mrs. Lindqvist: jo@10.0.0.1, card 4111-1111-1111-1111."
    docs_df = documents(
        spark, [(1, text), (1, text), (None, "nothing here"), (2, None), (3, "")]
    )
    masked_df = mask_personal_data(docs_df)
    expected = "é Mrs. [PERSON]: [EMAIL], card [CARD]."
    assert masked_df.columns == docs_df.columns and not has_shuffle(masked_df)
    rows = [(row.doc_id, row.text, row.n_chars) for row in masked_df.collect()]
    assert rows == [(1, expected, len(expected))] * 2 + [
        (None, "nothing here", 12),
        (2, None, None),
        (3, "", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
