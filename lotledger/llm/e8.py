"""Locality-sensitive hashing on the E8 lattice (Jégou et al., 2008; decoding from Conway and Sloane, 1982).

Each hash table randomly projects a unit vector onto a few blocks of eight coordinates and quantises
each block to its nearest lattice point. Those points identify the vector's *home* cell. The vector
also *probes* the neighbouring cells with the closest boundaries (multi-probe LSH). Two vectors
*collide* in a table if the home cell of one is among the home or probed cells of the other.
"""

import math
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from lotledger.llm.arrays import splitmix64, random_uint64

# Projections are scaled so that per-coordinate differences have this standard deviation at the threshold.
THRESHOLD_NOISE_STD = 0.2
# Blocks are added until a vector is expected to share its cell with at most this many unrelated vectors.
FALSE_CANDIDATES_PER_CELL = 32
MIN_BLOCKS = 2
# Operands are rounded to multiples of this step so that dot products are exact and reproducible across machines.
GRID_STEP = 2.0**-16
NUM_TRIALS = 20_000


def _build_roots() -> np.ndarray:
    """Return the 240 shortest lattice vectors, which are the offsets from a cell to its neighbours."""
    axes = np.eye(8)
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        np.array(signs) / 2
        for signs in product((1, -1), repeat=8)
        if math.prod(signs) > 0
    ]
    return np.array(integer_roots + half_integer_roots)


ROOTS = _build_roots()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-dimensional vector along the last axis."""
    integer_points = _nearest_d8_point(points)
    half_integer_points = _nearest_d8_point(points - 0.5) + 0.5
    integer_is_closer = ((points - integer_points) ** 2).sum(axis=-1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=-1)
    return np.where(integer_is_closer[..., None], integer_points, half_integer_points)


def cell_keys(points: np.ndarray, probes: int) -> np.ndarray:
    """Return the home cell key, then the closest neighbours' keys, for points of shape (rows, blocks, 8)."""
    num_rows, num_blocks, _ = points.shape
    hash_coefficients = (
        random_uint64(0, 8 * num_blocks).view(np.int64).reshape(num_blocks, 8)
    )
    nearest = nearest_points(points)
    keys = np.repeat(
        ((2 * nearest).astype(np.int64) * hash_coefficients).sum(axis=(1, 2))[:, None],
        1 + probes,
        axis=1,
    )
    key_deltas = (hash_coefficients @ (2 * ROOTS.T).astype(np.int64)).reshape(-1)
    probe_scores = ((points - nearest).reshape(-1, 8) @ ROOTS.T).reshape(
        num_rows, len(key_deltas)
    )
    for probe in range(1, 1 + probes):
        closest = probe_scores.argmax(axis=1)
        keys[:, probe] += key_deltas[closest]
        probe_scores[np.arange(num_rows), closest] = -np.inf
    return keys


@dataclass(frozen=True)
class LatticeHash:
    """A family of E8 lattice hash tables."""

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def plan(
        cls, num_vectors: int, threshold: float, recall: float, probes: int, seed: int
    ) -> "LatticeHash":
        """Choose the cell granularity for `num_vectors`, and enough tables to reach `recall` at the threshold."""
        scale = THRESHOLD_NOISE_STD / math.sqrt(2 - 2 * min(threshold, 0.9999))
        false_positive_rate = max(
            _estimate_collision_rate(scale * math.sqrt(2), 1, 0), 1 / NUM_TRIALS
        )
        num_blocks = max(
            MIN_BLOCKS,
            math.ceil(
                math.log(FALSE_CANDIDATES_PER_CELL / max(num_vectors, 1))
                / math.log(false_positive_rate)
            ),
        )
        num_tables = math.log(1 - recall) / math.log(
            1 - _estimate_collision_rate(THRESHOLD_NOISE_STD, num_blocks, probes)
        )
        return cls(scale, num_blocks, math.ceil(num_tables), probes, seed)

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's home and probed cell keys in one table. Vectors must be non-zero."""
        dimensions = vectors.shape[1]
        rng = np.random.default_rng([self.seed, table, dimensions])
        projection = _snap_to_grid(
            rng.normal(0, self.scale, (dimensions, 8 * self.blocks))
        )
        shift = _snap_to_grid(rng.uniform(0, 2, 8 * self.blocks))
        unit_vectors = _snap_to_grid(
            vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        )
        keys = cell_keys(
            (unit_vectors @ projection + shift).reshape(-1, self.blocks, 8), self.probes
        )
        return splitmix64(
            keys.view(np.uint64) + rng.integers(2**64, dtype=np.uint64)
        ).view(np.int64)


def _nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer point with an even sum, fixing odd sums at the coordinate with the largest error."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1)[..., None] == np.arange(8)
    return rounded + is_max_error * np.copysign(
        rounded.sum(axis=-1, keepdims=True) % 2, error
    )


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / GRID_STEP) * GRID_STEP


def _estimate_collision_rate(noise_std: float, num_blocks: int, probes: int) -> float:
    """Estimate the per-table collision probability of two points that differ by Gaussian noise of `noise_std`."""
    rng = np.random.default_rng(0)
    points = rng.uniform(0, 2, (NUM_TRIALS, num_blocks, 8))
    collisions = 0
    for chunk in np.array_split(points, 20):
        keys = cell_keys(chunk, probes)
        noisy_keys = cell_keys(chunk + rng.normal(0, noise_std, chunk.shape), probes)
        collisions += (
            ((keys == noisy_keys[:, :1]) | (noisy_keys == keys[:, :1]))
            .any(axis=1)
            .sum()
        )
    return collisions / NUM_TRIALS
