"""Vectorised tokenisation and hashing of text columns, without creating a Python object per word.

A word is a run of letters and digits, compared in lower case and represented by a 64-bit hash.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.llm.arrays import (
    HASH_BASE,
    unpack_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_weighted_slices,
    expand_ranges,
    splitmix64,
)

# Texts are processed in chunks of about this size, so that a task's arrays stay small and fit in cache.
CHUNK_BYTES = 2**19

# Maps A-Z to a-z and every non-alphanumeric ASCII byte to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenised batch of texts. The words of text `i` are the slice `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `chunk_bytes` bytes, without splitting any text."""
    return iter_weighted_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts, each terminated by a newline, and their offsets."""
    return unpack_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n"), np.uint8
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts in any script. Latin-1, general and CJK punctuation also act as delimiters."""
    return split_words_from_bytes(*concat_text_bytes(pc.utf8_lower(texts)))


def split_ascii_words(texts: pa.Array) -> Words:
    """Tokenise texts, lower-casing only A-Z and treating every non-ASCII character as a letter."""
    return split_words_from_bytes(*concat_text_bytes(texts), wide_punctuation=False)


def split_words_from_bytes(
    data: np.ndarray, offsets: np.ndarray, wide_punctuation: bool = True
) -> Words:
    """Tokenise the output of `concat_text_bytes`, recording each word's byte offsets. Only A-Z are lower-cased."""
    case_folded = np.frombuffer(bytearray(data).translate(_CASE_FOLD_TABLE), np.uint8)
    if wide_punctuation:
        _blank_wide_punctuation(case_folded)
    word_boundaries = np.flatnonzero(np.diff(case_folded != 0, prepend=False))
    starts, ends = np.ascontiguousarray(word_boundaries.reshape(-1, 2).T)
    return Words(
        _hash_ranges(case_folded, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def word_hashes(words: Sequence[str]) -> np.ndarray:
    """Hash a sequence of individual words."""
    return split_words(pa.array(words, pa.string())).hashes


def word_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each word within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ngram_hashes(hashes: np.ndarray, positions: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. N-grams are truncated at the start of each text."""
    ngrams = hashes.copy()
    for lag in range(1, n):
        ngrams *= HASH_BASE
        ngrams[lag:] += hashes[:-lag] * (positions[lag:] >= lag)
    return splitmix64(ngrams)


def _blank_wide_punctuation(data: np.ndarray) -> None:
    """Overwrite U+0080-00BF, U+2000-207F and U+3000-303F with zeros."""
    lead_idx = np.flatnonzero((data == 0xC2) | (data >> 1 == 0xE2 >> 1))
    first, second = data[lead_idx], data[lead_idx + 1]
    two_byte_idx = lead_idx[first == 0xC2]
    three_byte_idx = lead_idx[
        ((first == 0xE2) & (second <= 0x81)) | ((first == 0xE3) & (second == 0x80))
    ]
    data[
        np.concatenate(
            [
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = 0


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)
    hashes = splitmix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_idx] - 1) // 8
    range_idx, block_idx = expand_ranges(1, n_extra_blocks)
    word_idx = long_idx[range_idx]
    blocks = (
        windows[starts[word_idx] + 8 * block_idx]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        splitmix64(splitmix64(blocks) + block_idx.view(np.uint64)),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return hashes
