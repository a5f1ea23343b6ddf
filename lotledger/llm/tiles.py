"""Pairwise comparison within hash buckets, without emitting the pairs as rows.

Each bucket is split into blocks of bounded weight. Each pair of blocks is a *tile*, which one task
compares in memory, so a bucket of any size is distributed across the cluster. A tile outputs only one
row per member: its link count in the tile, and the minimum node of its connected component there.

A large group of near-duplicates would still need a quadratic number of tiles. To avoid this, each member
of an oversized bucket is first compared with one central *pivot*. Members within half the distance
threshold of the same pivot form a *clique*: by the triangle inequality they are all linked to each other,
so their links are counted without pairwise comparison, and they need no tiles among themselves.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.arrays import (
    offsets_to_segment_ids,
    iter_weighted_slices,
    expand_ranges,
    find_run_offsets,
)
from lotledger.operators.components import component_roots
from lotledger.operators.joins import join_null_safe
from lotledger.sources.storage import materialize

LINK_SUMMARY_SCHEMA = "node long, links long, root long"
# Safety margin for the pivot distance check, so rounding errors cannot create false links in a clique.
ROUNDING_TOLERANCE = 1e-9

Pairs = tuple[np.ndarray, np.ndarray]


class Tiling(NamedTuple):
    """Tile assignments for the remaining comparisons, and the clique links that need no comparison.

    members: one row per member and tile, with the `tile` id within its bucket and the member's `side`,
        which is 1 or 2 in a tile of two blocks and 0 when a block is compared with itself.
    cliques: one `LINK_SUMMARY_SCHEMA` row per node in a clique.
    """

    members: DataFrame
    cliques: DataFrame

    def described(self, nodes: DataFrame) -> DataFrame:
        """Join the members to their node's columns and `clique` id, which defaults to the node itself."""
        nodes_with_root = nodes.join(
            self.cliques.select("node", "root"), "node", "left"
        )
        return self.members.join(
            nodes_with_root.select(
                *nodes.columns, F.coalesce("root", "node").alias("clique")
            ),
            "node",
        )


def assign_tiles(
    members: DataFrame,
    block_weight: int,
    bucket_filter: Column,
    filter_near_pivot: Callable[[DataFrame], DataFrame],
    scratch_dir: str,
) -> Tiling:
    """Assign members (`bucket`, `node`, `weight`, ...) to tiles, dropping buckets that fail the aggregate `bucket_filter`.

    `filter_near_pivot` takes materialized (`node`, `pivot`) rows and returns those within half the
    distance threshold, along with the node's `copies`.
    """
    is_oversized = (F.sum("weight") > block_weight).alias("is_crowded")
    buckets = (
        members.groupBy("bucket")
        .agg(is_oversized, bucket_filter.alias("worth"))
        .filter("worth")
        .drop("worth")
    )
    candidates = materialize(
        join_null_safe(members, buckets, ["bucket"], "inner"), scratch_dir
    )
    oversized = candidates.filter("is_crowded")
    columns = [name for name in members.columns if name != "weight"]
    single_tile = candidates.filter("NOT is_crowded").selectExpr(
        *columns, "0L AS tile", "0 AS side"
    )
    if not oversized.count():
        return Tiling(
            single_tile,
            candidates.selectExpr("node", "0L AS links", "node AS root").limit(0),
        )
    near_pivot = materialize(
        filter_near_pivot(materialize(_select_pivots(oversized), scratch_dir)),
        scratch_dir,
    )
    clique_sizes = near_pivot.groupBy("pivot").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    cliques = join_null_safe(near_pivot, clique_sizes, ["pivot"], "inner").selectExpr(
        "node", "size - copies AS links", "root"
    )
    cliques = materialize(cliques, scratch_dir)
    tiled = _tile_oversized_buckets(
        oversized.join(cliques.select("node", "root"), "node", "left"), block_weight
    )
    return Tiling(single_tile.unionByName(tiled.select(*single_tile.columns)), cliques)


def map_tiles(
    members: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, sorted by tile, side and node."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _rebatch_by_tile(batches))

    sorted_members = members.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side", "node"
    )
    return sorted_members.mapInArrow(compare_partition, schema)


def tile_bounds(members: pa.RecordBatch) -> np.ndarray:
    """Return the row offsets of the tile boundaries in a batch."""
    return find_run_offsets(members["bucket"].to_numpy(), members["tile"].to_numpy())


def tile_pairs(members: pa.RecordBatch, chunk_size: int) -> Iterator[Pairs]:
    """Yield the row indices of each tile's candidate pairs, about `chunk_size` at a time, skipping same-clique pairs."""
    offsets = tile_bounds(members)
    side = members["side"].to_numpy()
    clique = members["clique"].to_numpy()
    tile_idx = offsets_to_segment_ids(offsets)
    second_side_start = offsets[:-1] + np.bincount(
        tile_idx[side == 1], minlength=len(offsets) - 1
    )
    tile_end = offsets[1:][tile_idx]
    candidate_start = np.choose(
        side, [np.arange(len(side)) + 1, second_side_start[tile_idx], tile_end]
    )
    for rows in iter_weighted_slices(tile_end - candidate_start, chunk_size):
        left, right = expand_ranges(
            candidate_start[rows], tile_end[rows] - candidate_start[rows]
        )
        is_cross_clique = clique[rows][left] != clique[right]
        yield left[is_cross_clique] + rows.start, right[is_cross_clique]


def summarise_links(members: pa.RecordBatch, links: Iterable[Pairs]) -> pa.RecordBatch:
    """Aggregate links between rows into `LINK_SUMMARY_SCHEMA` rows, weighting each by the other node's `copies`."""
    nodes, row_to_node = np.unique(members["node"].to_numpy(), return_inverse=True)
    copies = members["copies"].to_numpy()
    counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in links:
        np.add.at(counts, row_to_node[left], copies[right])
        np.add.at(counts, row_to_node[right], copies[left])
        roots = _union_sets(roots, row_to_node[left], row_to_node[right])
    has_links = counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def assign_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links` and `root` to `nodes` (`node`, `copies`, ...) from materialized link summaries.

    A node's own duplicates count as links. The root is the minimum node in its connected component.
    """
    roots = component_roots(summaries.select("node", "root"))
    links_and_roots = summaries.drop("root").unionByName(
        roots, allowMissingColumns=True
    )
    node_stats = links_and_roots.groupBy("node").agg(
        F.sum("links").alias("n_links"), F.min("root").alias("root")
    )
    return nodes.join(node_stats, "node", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "root": F.coalesce("root", "node"),
        }
    )


def _select_pivots(oversized: DataFrame) -> DataFrame:
    """Select each node's pivot: of the nodes in its oversized buckets, the one that appears in the most such buckets."""
    ranks = oversized.groupBy("node").agg(
        F.struct(F.count("*"), F.xxhash64("node"), "node").alias("rank")
    )
    top_ranks = (
        oversized.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("rank"))
    )
    candidates = join_null_safe(
        oversized.select("bucket", "node"), top_ranks, ["bucket"], "inner"
    )
    return candidates.groupBy("node").agg(F.max("rank")["node"].alias("pivot"))


def _tile_oversized_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Tile each bucket. Its heaviest clique fills the last blocks, which are paired only with blocks outside it."""
    group_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    clique_weight = F.when(F.isnotnull("root"), F.col("weight")).otherwise(0)
    buckets = group_weights.groupBy("bucket").agg(
        F.max(F.struct(clique_weight, "root"))["root"].alias("heaviest"),
        F.ceil(F.max(clique_weight) / block_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max(clique_weight)) / block_weight).alias("outer"),
    )
    in_heaviest_clique = F.col("root") == F.col("heaviest")
    node_hash = F.xxhash64("node")
    n_outer_blocks = F.col("outer")
    block_id = F.when(
        in_heaviest_clique, n_outer_blocks + F.pmod(node_hash, "inner")
    ).otherwise(F.pmod(node_hash, n_outer_blocks))
    n_paired_blocks = F.when(in_heaviest_clique, n_outer_blocks).otherwise(
        n_outer_blocks + F.col("inner")
    )
    assignments = join_null_safe(
        members, buckets.filter(n_outer_blocks > 0), ["bucket"], "inner"
    )
    assignments = assignments.withColumns(
        {"own": block_id, "other": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))}
    )
    tile = F.greatest("own", "other") * n_outer_blocks + F.least("own", "other")
    side = (
        F.when(F.col("own") < F.col("other"), 1)
        .when(F.col("own") > F.col("other"), 2)
        .otherwise(0)
    )
    return assignments.withColumns({"tile": tile, "side": side})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = tile_bounds(combined)[-2]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked sets in a union-find forest where every element points directly to the minimum of its set."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
