"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over sequences of word hashes."""

from typing import NamedTuple

import numpy as np

from lotledger.llm.arrays import HASH_BASE, lengths_to_offsets

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous token span shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _MarkableSequence:
    """A token sequence that uses prefix sums to hash unmarked windows of any length without rescanning tokens."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), HASH_BASE)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(tokens), _INVERSE_BASE))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of windows with no marked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least `min_match` tokens.

    Tiles never overlap in either sequence, and matches may occur in any order. Ties in length are
    broken by the earliest position in the pattern, then by the earliest position in the text.
    """
    pattern = _MarkableSequence(pattern)
    text = _MarkableSequence(text)
    tiles = []
    max_length = min(len(pattern.tokens), len(text.tokens))
    while (length := _longest_match(pattern, text, min_match, max_length)) is not None:
        tiles += _mark_matches(pattern, text, length)
        max_length = length - 1
    return tiles


def _longest_match(
    pattern: _MarkableSequence,
    text: _MarkableSequence,
    min_length: int,
    max_length: int,
) -> int | None:
    """Binary search for the greatest length at which unmarked windows share a hash, trying `max_length` first."""
    best_length, length = None, max_length
    while min_length <= max_length:
        if set(pattern.windows(length)[1].tolist()).isdisjoint(
            text.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_matches(
    pattern: _MarkableSequence, text: _MarkableSequence, length: int
) -> list[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    has_match = np.isin(pattern_hashes, text_hashes)
    tiles = []
    for pattern_start, window_hash in zip(
        pattern_starts[has_match].tolist(), pattern_hashes[has_match]
    ):
        if not pattern.is_free(pattern_start, length):
            continue
        window = pattern.tokens[pattern_start : pattern_start + length]
        for text_start in text_starts[text_hashes == window_hash]:
            if text.is_free(text_start, length) and np.array_equal(
                window, text.tokens[text_start : text_start + length]
            ):
                pattern.marked[pattern_start : pattern_start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(pattern_start, int(text_start), length))
                break
    return tiles
