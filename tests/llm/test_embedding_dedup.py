import numpy as np
import pyarrow as pa

from lotledger.llm import embedding_dedup
from lotledger.llm.e8 import ROOTS, LatticeHash, cell_keys, nearest_points
from lotledger.llm.embedding_dedup import cluster_by_cosine_similarity
from lotledger.llm.queries import embedding_components
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    find_connected_components,
    read_input_rows,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = unit(np.array([vector for _, vector in rows], float))
    edges = [
        (ids[a], ids[b]) for a, b in np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1))
    ]
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, (root, degree) in find_connected_components(ids, edges).items()
    ]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest = nearest_points(points)
    assert len(np.unique(ROOTS, axis=0)) == 240 and ((ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    # The roots define the facets of a Voronoi cell, so a point inside all of them has no nearer lattice point.
    assert ((points - nearest) @ ROOTS.T <= 1).all()


def test_first_probe_is_the_cell_across_the_nearest_facet():
    inside_keys, outside_keys = (
        cell_keys(np.stack([ROOTS * 0, ROOTS * scale], axis=1), 2)
        for scale in (0.49, 0.51)
    )
    assert (inside_keys[:, 1] == outside_keys[:, 0]).all() and (
        inside_keys[:, 0] == outside_keys[:, 1]
    ).all()


def test_plan_uses_more_blocks_and_tables_for_larger_inputs():
    small, large = (
        LatticeHash.plan(num_vectors, 0.9, 0.98, 3, 0) for num_vectors in (1000, 10**9)
    )
    assert small.blocks < large.blocks and small.tables < large.tables


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    bases = unit(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(rng, bases[:1000], 0.9001),
            make_vectors_at_cosine(rng, bases[1000:], 0.8999),
        ]
    )
    rows = list(enumerate(vectors.tolist()))
    actual = sorted(
        map(tuple, cluster_by_cosine_similarity(embeddings(spark, rows)).collect())
    )
    expected = brute_force_dedup(rows)
    assert all(
        row == expected_row or row == (expected_row[0], 0, expected_row[0], True)
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) / sum(row[1] for row in expected) > 0.96


def test_skewed_cell_is_tiled_without_double_counting_edges(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_NODES", 20)
    rng = np.random.default_rng(2)
    centres = unit(rng.normal(size=(3, 32)))
    tight = make_vectors_at_cosine(rng, centres[[0] * 150 + [1] * 9], 0.995)
    loose = make_vectors_at_cosine(rng, centres[[0] * 60], 0.945)
    vectors = np.vstack([tight, loose, centres[[0] * 80 + [2] * 2]])
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    assert_rows_equal(
        cluster_by_cosine_similarity(embeddings(spark, rows), recall=1 - 1e-7),
        brute_force_dedup(rows),
    )


def test_sample_vectors_match_brute_force(spark, given_dir):
    expected = brute_force_dedup(
        read_input_rows(given_dir, "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(embedding_components(spark, given_dir), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1e300, 2e300]),
        (3, [1e-310, 2e-310]),
        (None, [1.0, 2.0]),
    ]
    # The last two vectors have a cosine similarity of exactly 0.9.
    rows += [
        (4, [-1.0, -2.0]),
        (5, [1.0, 2.0] + [0.0] * 5000),
        (6, [3.0, 1.0, 0.0]),
        (7, [3.0, 0.0, 1.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(100, 112))]
    clustered = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (6, 1, 6, True),
        (7, 1, 6, False),
    ]
    assert_rows_equal(
        cluster_by_cosine_similarity(embeddings(spark, rows), recall=0.9999),
        singletons + clustered,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_cosine_similarity(embeddings(spark, [])).collect() == []
