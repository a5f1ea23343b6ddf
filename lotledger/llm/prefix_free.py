"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), limited to the minimum duplicate length.

A *trigger* is a text window whose minimum 8-byte rolling hash is at either end (a closed syncmer;
Edgar, 2021). This depends only on the window's contents, yet the gap between triggers is bounded.
A *phrase* runs from one trigger to the end of the next, and the *parse* is the sequence of phrases.

Every corpus suffix is a phrase suffix followed by a parse suffix. No phrase suffix is a prefix of
another, so corpus suffixes are ordered by the dictionary's suffix array, with ties broken by the
parse's suffix array. Duplicate text adds entries to the parse but not to the dictionary.

A *lead* is the distance from the start of a suffix to its trigger. A *context* encodes one parse
entry as a row of bytes: the end of its phrase including the trigger, enough of the following phrases
to reach the sort depth, and the minimum and maximum lead of the suffixes it represents. Bytes not
covered by any of those suffixes are zeroed.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotledger.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    splitmix64,
)
from lotledger.llm.words import uint64_windows

SEED_BYTES = 8
# Leads must fit in a 32-bit mask, with one bit per lead.
MAX_TRIGGER_GAP = 31
SCAN_BYTES = 2**17


@dataclass(frozen=True)
class ParseParams:
    """Parsing parameters that guarantee every substring of `depth` bytes contains a complete trigger."""

    depth: int

    def __post_init__(self) -> None:
        if self.gap < 1:
            raise ValueError(f"Repeats must be at least {SEED_BYTES + 1} bytes long.")

    @property
    def gap(self) -> int:
        """Maximum distance between consecutive triggers."""
        return min(MAX_TRIGGER_GAP, (self.depth - SEED_BYTES + 1) // 2)

    @property
    def window(self) -> int:
        """Trigger length in bytes."""
        return self.gap + SEED_BYTES

    @property
    def span(self) -> int:
        """Number of text bytes in a context. The trigger starts at offset `gap - 1`."""
        return self.gap - 1 + self.depth

    @property
    def width(self) -> int:
        """Context size in bytes, including its two leads, rounded up to a multiple of 8."""
        return -(-(self.span + 2) // 8) * 8

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of every trigger."""
        byte_windows = uint64_windows(data)
        batches = [np.zeros(0, np.int64)]
        n_windows = len(data) - self.window + 1
        for start in range(0, n_windows, SCAN_BYTES):
            count = min(SCAN_BYTES, n_windows - start)
            hashes = (
                byte_windows[start : start + count + self.gap] * HASH_BASE
                >> np.uint64(32)
            ).astype(np.uint32)
            min_hashes = sliding_reduce(np.minimum, hashes, self.gap + 1)
            batches.append(
                start
                + np.flatnonzero(
                    (hashes[:count] == min_hashes) | (hashes[self.gap :] == min_hashes)
                )
            )
        return np.concatenate(batches)

    def trigger_hashes(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each trigger's bytes."""
        byte_windows = uint64_windows(data)
        hashes = np.zeros(len(triggers), np.uint64)
        for offset in [*range(0, self.gap, 8), self.gap]:
            hashes = splitmix64(hashes + byte_windows[triggers + offset])
        return hashes

    def contexts(
        self,
        data: np.ndarray,
        triggers: np.ndarray,
        min_lead: np.ndarray,
        max_lead: np.ndarray,
    ) -> np.ndarray:
        """Build contexts for the suffixes that start `min_lead` to `max_lead` bytes before each trigger."""
        padded = np.concatenate(
            [np.zeros(self.gap - 1, np.uint8), data, np.zeros(self.width, np.uint8)]
        )
        rows = sliding_window_view(padded, self.width)[triggers]
        rows &= (
            _byte_masks(self.width)[self.span - min_lead]
            & ~_byte_masks(self.width)[self.gap - 1 - max_lead]
        )
        rows[:, -2], rows[:, -1] = min_lead, max_lead
        return rows

    def suffix_array(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes represented by `contexts` by their first `depth` bytes.

        Returns each suffix's context index and lead, and the offsets of the runs in which those bytes are equal.
        """
        min_lead = contexts[:, -2].astype(np.int64)
        max_lead = contexts[:, -1].astype(np.int64)
        phrase_ids, phrase_offsets, dictionary_rank = self._dictionary(contexts)
        # Parse suffixes sort in the same order as the text they encode.
        parse_bytes = contexts[:, self.gap - 1 : self.span]
        parse_rank = distinct_rows(parse_bytes)[1]

        context_idx, lead = expand_ranges(min_lead, max_lead - min_lead + 1)
        rank = dictionary_rank[phrase_offsets[phrase_ids][context_idx] + lead]
        order = np.argsort(rank * len(contexts) + parse_rank[context_idx])
        context_idx = context_idx[order]
        lead = lead[order]
        rank = rank[order]

        is_run_start = np.ones(len(order) + 1, bool)
        is_run_start[1:-1] = rank[1:] != rank[:-1]
        # Equal phrase suffixes followed by different parse suffixes may still match in their first `depth` bytes.
        mismatch_idx = 1 + np.flatnonzero(
            ~is_run_start[1:-1] & (np.diff(parse_rank[context_idx]) != 0)
        )
        lcp_lengths = np.argmax(
            parse_bytes[context_idx[mismatch_idx]]
            != parse_bytes[context_idx[mismatch_idx - 1]],
            axis=1,
        )
        is_run_start[mismatch_idx] = lead[mismatch_idx] + lcp_lengths < self.depth
        return context_idx, lead, np.flatnonzero(is_run_start)

    def repeated_leads(self, contexts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per context of the leads whose `depth` bytes also occur in a document with a lower ID."""
        context_idx, lead, run_offsets = self.suffix_array(contexts)
        suffix_doc_ids = doc_ids[context_idx]
        is_duplicate = (
            suffix_doc_ids
            > np.minimum.reduceat(suffix_doc_ids, run_offsets[:-1])[
                offsets_to_segment_ids(run_offsets)
            ]
        )
        return np.bincount(
            context_idx[is_duplicate], 1 << lead[is_duplicate], len(contexts)
        ).astype(np.uint32)

    def _dictionary(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each context's phrase ID, the offsets of each phrase's suffixes (in lead order), and their ranks."""
        max_length = self.gap - 1 + self.window
        phrases, phrase_ids = distinct_rows(
            np.hstack([contexts[:, :max_length], contexts[:, -1:]])
        )
        suffix_counts = phrases[:, -1].astype(np.int64) + 1
        padded = np.hstack(
            [phrases[:, :max_length], np.zeros((len(phrases), self.gap - 1), np.uint8)]
        )
        suffix_phrase_ids, lead = expand_ranges(0, suffix_counts)
        suffix_bytes = sliding_window_view(padded, max_length, axis=1)[
            suffix_phrase_ids, self.gap - 1 - lead
        ]
        return (
            phrase_ids,
            lengths_to_offsets(suffix_counts),
            distinct_rows(suffix_bytes)[1],
        )


def sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and each input row's index into them."""
    width = rows.shape[1]
    unique_rows, inverse = np.unique(
        np.ascontiguousarray(rows).view(f"S{width}")[:, 0], return_inverse=True
    )
    return unique_rows.view(np.uint8).reshape(-1, width), inverse


def _byte_masks(width: int) -> np.ndarray:
    """Return a mask table in which row `n` selects the first `n` bytes."""
    return np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)
