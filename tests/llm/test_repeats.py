import hashlib
import random
import re

import numpy as np
import pytest

from lotledger.llm import packets, repeats
from lotledger.llm.prefix_free import ParseParams
from lotledger.llm.queries import repeated_passages
from lotledger.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    replace_random_words,
    read_input_rows,
    generate_text,
)


def brute_force_repeats(rows, min_bytes=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (text[start : start + min_bytes], doc_id)
            for start in range(len(text) - min_bytes + 1)
        )
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), deduped_text, [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ]


def assert_matches_brute_force(spark, rows, min_bytes=50):
    actual = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=min_bytes
    ).collect()
    actual = [
        (doc_id, size, bytes(deduped_text), list(map(tuple, removed_spans)))
        for doc_id, size, deduped_text, removed_spans in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, min_bytes), key=repr
    )


def test_sample_documents_match_brute_force(spark, given_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(removed_spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, deduped_text, removed_spans in brute_force_repeats(
            read_input_rows(given_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(repeated_passages(spark, given_dir), expected)


@pytest.mark.parametrize("fan_in", [3, packets.FAN_IN])
@pytest.mark.parametrize("hot_trigger", [3, 10**9])
def test_edge_cases_match_brute_force_with_or_without_hot_trigger_splitting_and_relays(
    spark, monkeypatch, hot_trigger, fan_in
):
    monkeypatch.setattr(packets, "FAN_IN", fan_in)
    for name, value in {
        "HOT_TRIGGER": hot_trigger,
        "BLOCK_BYTES": 50_000,
        "SHARD_SUFFIXES": 20_000,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(4)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000)
    digits = "".join(rng.choices("0123456789", k=60))
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))}{passage}{generate_text(rng, rng.randint(0, 9))}"
        for _ in range(60)
    ]
    texts += [
        "".join(rng.choices(["a" * 17, "ab", "\0" * 9, "\n", "é😀"], k=40))
        for _ in range(30)
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 3000),
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 30_000,
        passage,
        passage,
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    rows += [
        (1, digits[:30]),
        (2, digits[30:]),
        (3, digits),
        (3, digits),
        (4, digits[:49]),
        (5, digits[5:55]),
    ]
    assert_matches_brute_force(
        spark, [*rows, (None, passage), (None, digits[::-1]), (6, digits[::-1])]
    )


@pytest.mark.parametrize("length", [9, 200])
def test_custom_min_bytes_matches_brute_force(spark, length):
    rng = random.Random(length)
    base_text = generate_text(rng, 200)
    assert_matches_brute_force(
        spark,
        [(doc_id, replace_random_words(rng, base_text, 4)) for doc_id in range(20)],
        length,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_empty_input_and_short_texts_are_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("depth", [9, 12, 50, 51, 120])
def test_prefix_free_parse_reproduces_corpus_suffix_order(depth):
    rng = random.Random(depth)
    params = ParseParams(depth)
    text = b"".join(
        rng.choices([b"abracadabra", b"\0\0\0", b"abra", b"x" * 40, b"\xff"], k=400)
    )
    data = np.frombuffer(text, np.uint8)
    triggers = params.triggers(data)
    assert np.diff(triggers, prepend=-1).max() <= params.gap
    min_offsets = np.maximum(triggers + depth - len(text), 0)
    max_offsets = np.diff(triggers, prepend=-1) - 1
    is_valid = min_offsets <= max_offsets
    context_ids, offsets, run_bounds = params.suffix_array(
        params.contexts(
            data, triggers[is_valid], min_offsets[is_valid], max_offsets[is_valid]
        )
    )
    sorted_suffixes = [
        text[start : start + depth]
        for start in triggers[is_valid][context_ids] - offsets
    ]
    assert sorted_suffixes == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )
    assert [sorted_suffixes[start] for start in run_bounds[:-1]] == sorted(
        set(sorted_suffixes)
    )


def test_rejects_min_bytes_below_lower_bound(spark):
    with pytest.raises(ValueError, match="at least 9"):
        remove_duplicate_substrings(documents(spark, []), min_bytes=8)
