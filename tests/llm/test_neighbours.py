"""Tests for multi-probe LSH and nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from clickrank.llm.neighbours import NeighbourSearchConfig, VectorIndex
from clickrank.llm.stable_hashing import HashTables, perturbation_sets
from tests.llm.support import with_conflicting_columns
from tests.support import table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=5):
    """Return ``{(query_id, vec_id): (rank, cosine)}`` for the exact top-k, given vectors keyed by ID."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * np.linalg.norm(vectors[query_id])
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours |= {
            (query_id, ids[i]): (rank, scores[i])
            for rank, i in enumerate(top_k, start=1)
        }
    return neighbours


def collect_neighbours(neighbours):
    return {
        (row.query_id, row.vec_id): (row.rank, row.score)
        for row in neighbours.collect()
    }


def assert_same_neighbours(actual, expected):
    assert actual.keys() == expected.keys()
    for pair, (rank, score) in expected.items():
        assert actual[pair] == (rank, pytest.approx(score, abs=1e-14))


def test_perturbations_are_distinct_and_shift_each_hash_at_most_once():
    sets = perturbation_sets(hashes=3, count=100)
    assert len({tuple(row) for row in sets}) == len(sets) == 3**3
    assert not (sets & sets[:, ::-1]).any() and not sets[0].any()


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20_000, 16))
    neighbours = queries + rng.normal(scale=0.08, size=queries.shape)
    lsh = HashTables(16, hashes=6, probes=32)
    hits = (lsh.probed_buckets(queries, 0) == lsh.buckets(neighbours, 0)[:, None]).mean(
        axis=0
    )
    assert (
        hits[0]
        > hits[1]
        > hits[2]
        > hits[3:8].mean()
        > hits[8:16].mean()
        > hits[16:].mean()
    )


def test_recall_and_exact_scores_on_skewed_data(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix[2000:] = matrix[0] + 0.01 * matrix[2000:]
    matrix[2900:] = matrix[50]
    vectors = dict(enumerate(matrix.tolist()))
    df = with_conflicting_columns(
        table(spark, vectors.items(), EMBEDDING_SCHEMA), "rank", "cell", "score"
    )
    queries = df.filter("vec_id % 50 = 0")
    expected = brute_force_knn(vectors, range(0, 3000, 50))

    index = VectorIndex.build(df, NeighbourSearchConfig(tile_rows=400))
    assert_same_neighbours(
        collect_neighbours(index.exact_neighbours(queries)), expected
    )
    lsh = index.tune()
    actual = collect_neighbours(index.neighbours(queries, lsh))
    matched = actual.keys() & expected.keys()
    assert (
        lsh.hashes > 4
        and len(actual) == len(expected)
        and len(matched) >= 0.9 * len(expected)
    )
    assert all(
        math.isclose(actual[pair][1], expected[pair][1], abs_tol=1e-14)
        for pair in matched
    )


def test_block_and_bucket_search_return_top_k_of_probed_candidates(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 8))
    matrix[400:] = matrix[0] * 2.0 ** np.arange(200)[:, None]
    vectors = dict(enumerate(matrix.tolist()))
    unit_vectors = matrix / np.hypot.reduce(matrix, 1)[:, None]
    lsh = HashTables(8, tables=3, hashes=4, width=1.5, probes=4)
    probe_hits = sum(
        (
            lsh.probed_buckets(unit_vectors, i)[..., None]
            == lsh.buckets(unit_vectors, i)
        ).any(axis=1)
        for i in range(lsh.tables)
    )
    expected = {}
    for query_id, probed_ids in enumerate(map(np.flatnonzero, probe_hits)):
        candidates = (
            {vec_id: vectors[vec_id] for vec_id in probed_ids}
            if len(probed_ids) > 5
            else vectors
        )
        expected |= brute_force_knn(candidates, [query_id])
    assert expected.keys() != brute_force_knn(vectors, vectors).keys()

    df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    large_tile_rows, small_tile_rows = 300, 50
    for tile_rows in (large_tile_rows, small_tile_rows):
        index = VectorIndex.build(df, NeighbourSearchConfig(tile_rows=tile_rows))
        assert_same_neighbours(collect_neighbours(index.neighbours(df, lsh)), expected)


def test_exact_search_handles_tiles_with_no_queries_or_no_candidates(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(7, 3)).tolist()))
    df = table(spark, vectors.items(), EMBEDDING_SCHEMA)
    actual = VectorIndex.build(df, NeighbourSearchConfig(tile_rows=1)).exact_neighbours(
        df
    )
    assert_same_neighbours(
        collect_neighbours(actual), brute_force_knn(vectors, vectors)
    )


def test_skips_invalid_vectors_and_falls_back_to_exact_search(spark):
    valid = {0: [1.0, 0.0], 1: [2.0, 0.0], 2: [1.0, 0.0], 3: [-1.0, 0.5], 4: [0.0, 3.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    bad_id_rows = [(4, valid[4]), (None, [1.0, 1.0])]
    df = table(
        spark,
        [*valid.items(), *enumerate(invalid, start=5), *bad_id_rows],
        EMBEDDING_SCHEMA,
    )
    narrow_lsh = HashTables(2, hashes=8, width=0.001)
    actual = collect_neighbours(VectorIndex.build(df).neighbours(df, narrow_lsh))
    assert_same_neighbours(actual, brute_force_knn(valid, valid))


def test_empty_table(spark):
    df = table(spark, [], EMBEDDING_SCHEMA)
    assert VectorIndex.build(df).neighbours(df).collect() == []
