"""Detect near-duplicate embeddings with E8 lattice LSH, verifying every link by cosine similarity.

Identical vectors are collapsed into one node. Each node is assigned to cells in several hash tables
(see `e8`), and the nodes in a cell are compared in tiles of bounded size. A pair may collide in many
cells but is only counted in the first, which any task can derive from the two vectors, so pairs are
never shuffled. Dense clusters of vectors are linked through a pivot instead of pairwise; see `tiles`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import iter_weighted_slices
from lotledger.llm.e8 import LatticeHash
from lotledger.llm.frames import deduplicate_by_id
from lotledger.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_TOLERANCE,
    Pairs,
    assign_tiles,
    assign_components,
    map_tiles,
    summarise_links,
    tile_pairs,
)
from lotledger.operators.joins import join_null_safe
from lotledger.sources.storage import materialize, scratch_folder

# Nodes per block of a cell, and vector elements that a task processes per batch.
BLOCK_NODES = 256
VECTOR_ELEMENTS_PER_BATCH = 2**18


def cluster_by_cosine_similarity(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.98,
    probes: int = 3,
    seed: int = 0
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`), linking pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (the number of directly linked vectors),
    `component_id` (the minimum ID in its connected component) and `kept` (whether that ID is its own).
    There are no false positives. A pair at the threshold is found with probability `recall`, and closer
    pairs with higher probability, at any dataset size; the hash tables are sized for this without training.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with a null ID are dropped, and duplicate IDs keep
    only their minimum vector in sort order. Other columns are ignored; empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    input_vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    vectors = deduplicate_by_id(input_vectors, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda value: value != 0), F.lit(False)
    )
    by_embedding = vectors.filter(is_valid).groupBy("embedding")
    with scratch_folder(embeddings.sparkSession) as scratch:
        nodes = materialize(
            by_embedding.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            ),
            scratch,
        )
        lattice = LatticeHash.plan(nodes.count(), threshold, recall, probes, seed)
        cells = nodes.mapInArrow(
            partial(_assign_cells, lattice), "bucket long, node long, home boolean"
        )
        bucket_members = materialize(cells, scratch).withColumn("weight", F.lit(1))
        has_candidates = (F.count("*") > 1) & F.max("home")
        pivot_filter = partial(_filter_near_pivot, nodes, threshold)
        tiling = assign_tiles(
            bucket_members, BLOCK_NODES, has_candidates, pivot_filter, scratch
        )
        verified = map_tiles(
            tiling.described(nodes),
            partial(_verify_candidates, lattice, threshold),
            LINK_SUMMARY_SCHEMA,
        )
        summaries = materialize(verified, scratch).unionByName(tiling.cliques)
        clustered = join_null_safe(
            vectors.filter(is_valid),
            assign_components(nodes, summaries),
            ["embedding"],
            "inner",
        )
        invalid_singletons = vectors.filter(~is_valid).select(
            "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("root")
        )
        assignments = (
            clustered.select("vec_id", "n_links", "root")
            .unionByName(invalid_singletons)
            .withColumnRenamed("root", "component_id")
        )
        return materialize(
            assignments.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _filter_near_pivot(
    nodes: DataFrame, threshold: float, pivots: DataFrame
) -> DataFrame:
    """Keep the nodes whose angle to their pivot is less than half the threshold angle."""

    def cosine_similarity(embeddings: pa.Array, pivot_embeddings: pa.Array) -> pa.Array:
        similarities = np.zeros(len(embeddings))
        for (row_indices, a), (_, b) in zip(
            _group_by_dimension(embeddings), _group_by_dimension(pivot_embeddings)
        ):
            similarities[row_indices] = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            )
        return pa.array(similarities)

    pivot_vectors = nodes.selectExpr("node AS pivot", "embedding AS centre")
    paired = join_null_safe(
        pivots.join(nodes, "node"), pivot_vectors, ["pivot"], "inner"
    ).filter("size(embedding) = size(centre)")
    is_near = (
        F.arrow_udf(cosine_similarity, "double")("embedding", "centre")
        > math.cos(math.acos(threshold) / 2) + ROUNDING_TOLERANCE
    )
    return paired.filter(is_near).select("node", "pivot", "copies")


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of vectors for each distinct embedding dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps its squared norm in range.
    """
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        vectors = (
            embeddings.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, dimension)
        )
        yield row_indices, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def _assign_cells(
    lattice: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_weighted_slices(
            pc.list_value_length(batch["embedding"]).to_numpy(),
            VECTOR_ELEMENTS_PER_BATCH,
        ):
            for row_indices, vectors in _group_by_dimension(batch["embedding"][chunk]):
                node_ids = np.repeat(
                    batch["node"][chunk].to_numpy()[row_indices], 1 + lattice.probes
                )
                is_home = np.arange(len(node_ids)) % (1 + lattice.probes) == 0
                for table in range(lattice.tables):
                    yield pa.record_batch(
                        {
                            "bucket": lattice.cells(vectors, table).ravel(),
                            "node": node_ids,
                            "home": is_home,
                        }
                    )


def _verify_candidates(
    lattice: LatticeHash, threshold: float, members: pa.RecordBatch
) -> pa.RecordBatch:
    links = (
        (row_indices[left], row_indices[right])
        for row_indices, vectors in _group_by_dimension(members["embedding"])
        for left, right in _find_unique_similar_pairs(
            members.drop_columns("embedding").take(row_indices),
            vectors,
            lattice,
            threshold,
        )
    )
    return summarise_links(members, links)


def _find_unique_similar_pairs(
    members: pa.RecordBatch, vectors: np.ndarray, lattice: LatticeHash, threshold: float
) -> Iterator[Pairs]:
    """Yield the row pairs that reach the threshold and whose first collision is in their tile's cell."""
    buckets, node_ids, is_home = (
        members[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "node", "home")
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cells = np.zeros((lattice.tables, len(node_ids), 1 + lattice.probes), np.int64)
    is_cached = np.zeros(len(node_ids), bool)
    for left, right in tile_pairs(
        members, VECTOR_ELEMENTS_PER_BATCH // vectors.shape[1]
    ):
        is_collision = is_home[left] | is_home[right]
        left = left[is_collision]
        right = right[is_collision]
        similarities = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
            squared_norms[left] * squared_norms[right]
        )
        left = left[similarities >= threshold]
        right = right[similarities >= threshold]
        uncached_rows = np.union1d(left[~is_cached[left]], right[~is_cached[right]])
        if len(uncached_rows):
            cells[:, uncached_rows] = [
                lattice.cells(vectors[uncached_rows], table)
                for table in range(lattice.tables)
            ]
            is_cached[uncached_rows] = True
        low_id_rows, high_id_rows = np.where(
            node_ids[left] < node_ids[right], [left, right], [right, left]
        )
        is_first_collision = (
            _first_collision_cell(cells, low_id_rows, high_id_rows) == buckets[left]
        )
        yield left[is_first_collision], right[is_first_collision]


def _first_collision_cell(
    cells: np.ndarray, low_id_rows: np.ndarray, high_id_rows: np.ndarray
) -> np.ndarray:
    """Return each pair's first collision cell, checking tables in order and the lower-ID node's home cell first."""
    collision_cells = np.zeros(len(low_id_rows), np.int64)
    pending = np.arange(len(low_id_rows))
    for table_cells in cells:
        for home_rows, probe_rows in (
            (low_id_rows, high_id_rows),
            (high_id_rows, low_id_rows),
        ):
            collision_cells[pending] = table_cells[home_rows[pending], 0]
            pending = pending[
                (
                    table_cells[probe_rows[pending]] != collision_cells[pending, None]
                ).all(axis=1)
            ]
    return collision_cells
