"""Word shingling, one-byte MinHash signatures, and Bayesian pruning of candidate pairs.

The pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012), with the collision rate of
b-bit MinHash (Li and König, 2010).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotledger.llm.arrays import lengths_to_offsets, random_uint64
from lotledger.llm.words import ngram_hashes, word_positions, split_words

# Probability that two unrelated MinHash values collide, since each is truncated to one byte.
RANDOM_COLLISION_PROBABILITY = 1 / 256
# Six bytes per band make accidental LSH bucket collisions negligible at any practical corpus size.
HASHES_PER_BAND = 6
# Number of signature values compared between checks of the posterior.
HASHES_PER_STEP = 32


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and their per-text offsets. A shorter text is one shingle."""
    words = split_words(texts)
    positions = word_positions(words.bounds)
    counts = words.counts()
    first_shingle_end = np.minimum(counts, width) - 1
    hashes = ngram_hashes(words.hashes, positions, width)[
        positions >= np.repeat(first_shingle_end, counts)
    ]
    return hashes, lengths_to_offsets(counts - np.maximum(first_shingle_end, 0))


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Compute each text's MinHash signature, one byte per permutation. Texts with no shingles get all zeros."""
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_indices]
    # Multiplying by an odd number permutes the odd numbers modulo 2**32.
    odd_hashes = hashes.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(odd_hashes)
    min_hashes = np.zeros((n_permutations, len(offsets) - 1), np.uint32)
    for row, multiplier in zip(
        min_hashes, random_uint64(seed, n_permutations).astype(np.uint32) | np.uint32(1)
    ):
        row[non_empty_indices] = np.minimum.reduceat(
            np.multiply(odd_hashes, multiplier, out=permuted), starts
        )
    return (min_hashes.T >> 1).astype(np.uint8, order="C")


def match_probability(similarity: np.ndarray | float) -> np.ndarray | float:
    """Return the probability that a signature value matches for two sets with the given Jaccard similarity."""
    return similarity + (1 - similarity) * RANDOM_COLLISION_PROBABILITY


def posterior_above_threshold(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior P(similarity >= threshold) for each match count from 0 to `n_compared`.

    Uses a uniform prior and integrates numerically over a grid.
    """
    similarity = np.linspace(0, 1, 2001)
    match_probs = np.minimum(match_probability(similarity), 1 - 1e-12)
    match_counts = np.arange(n_compared + 1)[:, None]
    log_likelihood = match_counts * np.log(match_probs) + (
        n_compared - match_counts
    ) * np.log1p(-match_probs)
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return likelihood[:, similarity >= threshold].sum(axis=1) / likelihood.sum(axis=1)


@dataclass(frozen=True)
class Pruning:
    """The number of LSH bands, and the minimum match count a candidate pair needs after each pruning step."""

    bands: int
    needed: tuple[int, ...]

    @classmethod
    def plan(cls, threshold: float, tolerance: float) -> "Pruning":
        """Choose the band count for a false negative rate of `tolerance` at the threshold, and matching pruning cutoffs."""
        band_miss_prob = 1 - match_probability(threshold) ** HASHES_PER_BAND
        n_bands = (
            math.ceil(math.log(tolerance) / math.log(band_miss_prob))
            if band_miss_prob > 0
            else 1
        )
        signature_length = n_bands * HASHES_PER_BAND
        step_ends = [
            min(signature_length, start + HASHES_PER_STEP)
            for start in range(0, signature_length, HASHES_PER_STEP)
        ]
        return cls(
            n_bands,
            tuple(
                int(np.argmax(posterior_above_threshold(threshold, end) >= tolerance))
                for end in step_ends
            ),
        )

    @property
    def length(self) -> int:
        """The number of values in a signature."""
        return self.bands * HASHES_PER_BAND

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs' signatures incrementally, pruning each pair as soon as it falls below a cutoff."""
        match_counts = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.needed):
            values = signatures[
                :, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP
            ]
            match_counts += (values[left] == values[right]).sum(axis=1, dtype=np.uint8)
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
        return left, right

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a uint64. The result has shape (bands, signatures)."""
        padded = np.zeros((self.bands, len(signatures), 8), np.uint8)
        padded[:, :, :HASHES_PER_BAND] = signatures.reshape(
            -1, self.bands, HASHES_PER_BAND
        ).swapaxes(0, 1)
        return padded.view(np.uint64)[:, :, 0]
