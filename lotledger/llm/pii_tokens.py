"""Candidate token selection, feature extraction and graph construction for the PII tagger.

A word is a candidate (a CRF variable) if it contains a capital letter or a digit, or follows ":" or
"=". All other words are treated as non-PII and only provide context for their neighbours.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import (
    HASH_BASE,
    HashIndex,
    offsets_to_segment_ids,
    find_run_offsets,
    splitmix64,
    random_uint64,
)
from lotledger.llm.skip_chain import TokenGraph
from lotledger.llm.words import (
    Words,
    uint64_windows,
    concat_text_bytes,
    split_words_from_bytes,
)

LOWER, CAPITALISED, UPPER, MIXED_CASE, DIGITS, LETTERS_AND_DIGITS = range(6)
# Word lengths, in bytes, at which a new length bin starts.
LENGTH_BINS = (2, 3, 5, 8, 12, 20)
# Two words are similar if their first five bytes match, ignoring case.
STEM_BYTES = 5
# Feature selection thresholds: the minimum training count and, for context features, the minimum PII fraction.
MIN_OCCURRENCES = 5
MIN_PRECISION = 0.8

# Uppercase lookup table for two-byte UTF-8 characters, such as É or Ж.
_IS_CAPITAL = np.array([chr(code_point).isupper() for code_point in range(0x800)])
_CASELESS_STEM = np.uint64(int.from_bytes(b"\xdf" * STEM_BYTES, "little"))


class Tokens(NamedTuple):
    """Candidate tokens and their CRF graph.

    The first `look_templates` feature rows are shape features, and the rest are context features.
    The arrays hold each token's text index, its start and end in code points, and whether it is
    adjacent to the previous token.
    """

    graph: TokenGraph
    look_templates: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    adjoins: np.ndarray


def build_token_graph(texts: pa.Array) -> Tokens:
    """Build the graph of candidate tokens, with edges between adjacent, repeated and similar words."""
    data, offsets = concat_text_bytes(texts)
    words = split_words_from_bytes(data, offsets)
    shapes = _word_shapes(data, words)
    text_ids = words.text_numbers()
    gap_lengths = words.starts - np.concatenate([[0], words.ends[:-1]])[: len(text_ids)]
    prev_bytes = data[words.starts - 1]
    delimiters = np.where(
        (prev_bytes == ord(" ")) & (gap_lengths > 1), data[words.starts - 2], prev_bytes
    )
    delimiters[words.bounds[:-1][words.counts() > 0]] = ord("\n")
    candidates = np.flatnonzero(
        (shapes != LOWER) | (delimiters == ord(":")) | (delimiters == ord("="))
    )

    is_joined = (gap_lengths[candidates] == 1) & np.isin(
        delimiters[candidates], list(b" -_'")
    )
    is_adjacent = (
        is_joined
        & (np.diff(candidates, prepend=-2) == 1)
        & (words.hashes[candidates] != words.hashes[candidates - 1])
    )
    word_keys = splitmix64(words.hashes + text_ids.view(np.uint64))
    repeat_edges, first_mentions = _link_tokens_by_key(
        word_keys[candidates], np.arange(len(candidates))
    )
    mention_idx = candidates[first_mentions]
    has_stem = (words.ends[mention_idx] - words.starts[mention_idx] >= STEM_BYTES) & (
        shapes[mention_idx] < DIGITS
    )
    stem_keys = splitmix64(
        uint64_windows(data)[words.starts[mention_idx]] & _CASELESS_STEM
    ) + text_ids[mention_idx].view(np.uint64)
    stem_edges, _ = _link_tokens_by_key(stem_keys[has_stem], first_mentions[has_stem])
    chain_edges = np.flatnonzero(is_adjacent) - np.array([[1], [0]])

    unique_keys, inverse = np.unique(word_keys[candidates], return_inverse=True)
    occurs_lowercase = (
        np.bincount(
            HashIndex(unique_keys).find(word_keys[shapes == LOWER])[1],
            minlength=len(unique_keys),
        )[inverse]
        > 0
    )
    shape_features, context_features = _extract_features(
        words, text_ids, shapes, delimiters, candidates, occurs_lowercase
    )
    # Avoid overcounting repeated evidence: average shape features across linked mentions, and
    # count each of their distinct context features and neighbours once.
    roots = _skip_edge_roots(len(candidates), repeat_edges, stem_edges)
    values = np.vstack(
        [
            np.broadcast_to(_inverse_frequencies(roots), shape_features.shape),
            _inverse_frequencies(context_features + roots.view(np.uint64)),
        ]
    )
    chain_weights = _inverse_frequencies(
        roots[chain_edges[0]] * len(candidates) + roots[chain_edges[1]]
    )
    edge_weights = (
        chain_weights,
        np.ones(repeat_edges.shape[1]),
        np.ones(stem_edges.shape[1]),
    )
    graph = TokenGraph(
        np.vstack([shape_features, context_features]),
        values,
        (chain_edges, repeat_edges, stem_edges),
        edge_weights,
    )
    continuations = np.flatnonzero(data >> 6 == 2)
    text_start, start, end = (
        pos - np.searchsorted(continuations, pos)
        for pos in (
            offsets[text_ids[candidates]],
            words.starts[candidates],
            words.ends[candidates],
        )
    )
    return Tokens(
        graph,
        len(shape_features),
        text_ids[candidates],
        start - text_start,
        end - text_start,
        is_adjacent,
    )


def select_features(tokens: Tokens, is_pii: np.ndarray) -> np.ndarray:
    """Select frequent shape features, and frequent context features that predict PII with high precision.

    Weak context features are dropped because, summed over many mentions, they would outweigh a strong one.
    """
    shape_features, context_features = np.split(
        tokens.graph.features, [tokens.look_templates]
    )
    shape_features, shape_counts = np.unique(shape_features, return_counts=True)
    context_features, inverse, context_counts = np.unique(
        context_features, return_inverse=True, return_counts=True
    )
    pii_counts = np.bincount(
        inverse[:, is_pii].reshape(-1), minlength=len(context_features)
    )
    is_predictive = (pii_counts >= MIN_OCCURRENCES) & (
        pii_counts >= MIN_PRECISION * context_counts
    )
    return np.concatenate(
        [
            shape_features[shape_counts >= MIN_OCCURRENCES],
            context_features[is_predictive],
        ]
    )


def _word_shapes(data: np.ndarray, words: Words) -> np.ndarray:
    def count_chars_in_range(low: str, high: str) -> np.ndarray:
        positions = np.flatnonzero((data >= ord(low)) & (data <= ord(high)))
        return np.bincount(
            np.searchsorted(words.starts, positions, "right") - 1,
            minlength=len(words.starts),
        )

    n_upper = count_chars_in_range("A", "Z")
    n_digits = count_chars_in_range("0", "9")
    lengths = words.ends - words.starts
    first_bytes = data[words.starts]
    starts_upper = (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    two_byte_idx = np.flatnonzero(first_bytes >> 5 == 0b110)
    two_byte_idx = two_byte_idx[
        _IS_CAPITAL[
            (first_bytes[two_byte_idx].astype(np.int64) & 0x1F) << 6
            | data[words.starts[two_byte_idx] + 1] & 0x3F
        ]
    ]
    starts_upper[two_byte_idx] = True
    n_upper[two_byte_idx] += 1

    shapes = np.full(len(first_bytes), LOWER, np.uint8)
    non_lower_idx = np.flatnonzero(n_upper + n_digits)
    n_upper = n_upper[non_lower_idx]
    n_digits = n_digits[non_lower_idx]
    lengths = lengths[non_lower_idx]
    shapes[non_lower_idx] = np.select(
        [
            n_digits == lengths,
            n_digits > 0,
            (n_upper > 1) & (2 * n_upper > lengths),
            starts_upper[non_lower_idx],
        ],
        [DIGITS, LETTERS_AND_DIGITS, UPPER, CAPITALISED],
        MIXED_CASE,
    )
    return shapes


def _link_tokens_by_key(
    keys: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between tokens that share a key, and each key's first token in ascending order.

    Each later mention links to the first, forming a star. This needs one edge per mention and keeps
    all mentions within two hops, so evidence decays no more across thousands than across three.
    """
    order = np.argsort(keys, kind="stable")
    offsets = find_run_offsets(keys[order])
    tokens = tokens[order]
    first_tokens = tokens[offsets[offsets_to_segment_ids(offsets)]]
    return np.array([first_tokens, tokens])[:, first_tokens != tokens], np.sort(
        tokens[offsets[:-1]]
    )


def _inverse_frequencies(keys: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each key's occurrence count."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / counts[inverse]


def _skip_edge_roots(n_tokens: int, *skip_edges: np.ndarray) -> np.ndarray:
    """Map each token to the first token in its connected component of skip edges."""
    roots, (parents, children) = np.arange(n_tokens), np.hstack(skip_edges)
    roots[children] = parents
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    return roots


def _extract_features(
    words: Words,
    text_ids: np.ndarray,
    shapes: np.ndarray,
    delimiters: np.ndarray,
    candidates: np.ndarray,
    occurs_lowercase: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed shape features and context (surrounding word) features for each candidate token.

    `delimiters` holds the last character before each word, skipping one space in longer separators.
    """
    text_start = words.bounds[text_ids[candidates]]
    text_end = words.bounds[text_ids[candidates] + 1]

    def take_at_offset(values: np.ndarray, offset: int) -> np.ndarray:
        return values.take(candidates + offset, mode="clip") * (
            (candidates + offset >= text_start) & (candidates + offset < text_end)
        )

    token_shape = shapes[candidates]
    left_delimiter = delimiters[candidates]
    right_delimiter = take_at_offset(delimiters, 1)
    length_bin = np.searchsorted(
        LENGTH_BINS, words.ends[candidates] - words.starts[candidates], "right"
    )
    prev_word, prev2_word, prev3_word = (
        take_at_offset(words.hashes, -lag) for lag in (1, 2, 3)
    )
    is_word = token_shape < DIGITS
    shape_templates = [
        (token_shape, length_bin),
        (token_shape, left_delimiter),
        (token_shape, right_delimiter),
        (token_shape, occurs_lowercase),
        (token_shape, take_at_offset(shapes, -1), left_delimiter == ord(" ")),
        (token_shape, take_at_offset(shapes, 1), right_delimiter == ord(" ")),
        (words.hashes[candidates],),
    ]
    context_templates = [
        (is_word, prev_word),
        (token_shape, prev_word, left_delimiter),
        (is_word, prev2_word, take_at_offset(shapes, -1), left_delimiter),
        (is_word, prev2_word, prev_word),
        (is_word, prev3_word),
        (is_word, take_at_offset(words.hashes, 1)),
    ]
    return _hashed(shape_templates, seed=0), _hashed(context_templates, seed=1)


def _hashed(templates: list[tuple[np.ndarray, ...]], seed: int) -> np.ndarray:
    features = np.repeat(
        random_uint64(seed, len(templates))[:, None], len(templates[0][0]), axis=1
    )
    for row, parts in zip(features, templates):
        for part in parts:
            row *= HASH_BASE
            row += part.astype(np.uint64)
    return splitmix64(features)
