"""Cosine nearest-neighbour search using multi-probe p-stable LSH and exact reranking.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, which
the hashes preserve. Queries and vectors are grouped into tiles of bounded size. Each tile merges
the candidates from its hash tables, scores them exactly and emits only the top k per query. The two
tiling strategies give the same result, so the one that shuffles fewer vectors is used:

- By block: every query block is paired with every vector block, which is hashed into all tables
  after the shuffle. A vector is shuffled once per query block, regardless of the number of tables.
- By bucket, for large query sets: each table's buckets are partitioned into cells. A vector goes to
  one cell per table, a query to every cell it probes, and oversized cells are split into tiles.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from clickrank.llm.arrays import (
    from_lists,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    to_lists,
    to_matrix,
)
from clickrank.llm.stable_hashing import HashTables
from clickrank.llm.workers import map_partitions, prepare_workers
from clickrank.operators.lookup import look_up
from clickrank.operators.ordering import top_k
from clickrank.runtime.scratch import store

QUERY_ID = "query_id"
VEC_ID = "vec_id"
VECTOR = "embedding"

# Batch sizes within a tile: queries per reranking batch, and pairs per exact scoring batch.
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 64, 8192

# Shortlist candidates within this margin of the k-th best score. It exceeds matmul rounding error.
_MARGIN = 1e-9
_NO_SCORE = -2.0


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Accuracy and cost settings for nearest-neighbour search.

    Attributes:
        k: Number of neighbours per query.
        recall: Target recall when tuning the hash tables.
        tuning_queries: Number of sampled vectors whose exact neighbours are computed for tuning.
        max_tables: Maximum number of hash tables. Bucket tiling shuffles a vector once per table.
        probes: Number of buckets a query probes per table.
        tile_rows: Vectors, and queries, per task. Bounds memory without affecting results.
        seed: Random seed for the projections.
    """

    k: int = 5
    recall: float = 0.98
    tuning_queries: int = 256
    max_tables: int = 12
    probes: int = 128
    tile_rows: int = 20_000
    seed: int = 0


class _ScaledVectors:
    """Double-precision vectors, scaled by powers of two to avoid overflow when squared."""

    def __init__(self, column: pa.Array, dimensions: int) -> None:
        matrix = to_matrix(column, dimensions)
        self.values = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.units = self.values / self.norms[:, None]


class _Buckets:
    """Index of a tile's rows by bucket key for one hash table."""

    def __init__(self, keys: np.ndarray) -> None:
        self._rows = np.argsort(keys)
        self._keys = keys[self._rows]

    def mark(
        self, is_candidate: np.ndarray, query_idx: np.ndarray, probe_keys: np.ndarray
    ) -> None:
        """Flag the rows in each query's probed bucket in the query-by-row candidate mask."""
        starts = np.searchsorted(self._keys, probe_keys)
        sizes = np.searchsorted(self._keys, probe_keys, side="right") - starts
        is_candidate[np.repeat(query_idx, sizes), self._rows[ranges(starts, sizes)]] = (
            True
        )


class _Tile:
    """A subset of the queries paired with a subset of the indexed rows to search."""

    def __init__(self, tile: pa.Table, dimensions: int) -> None:
        is_query = tile["is_query"].to_numpy()
        self.queries, self.rows = sides = tile.filter(is_query), tile.filter(~is_query)
        self.asking, self.held = (
            _ScaledVectors(side[VECTOR], dimensions) for side in sides
        )
        self._query_ids, self._row_ids = (side[VEC_ID].to_numpy() for side in sides)

    def _cosines(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Compute cosine similarity pair by pair, so equal vectors tie exactly across tiles."""
        dots = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            dots[batch] = (
                self.asking.values[query_idx[batch]] * self.held.values[row_idx[batch]]
            ).sum(axis=1)
        return dots / (self.asking.norms[query_idx] * self.held.norms[row_idx])

    def _best(self, batch: slice, is_candidate: np.ndarray, k: int) -> pa.Table:
        candidates = np.flatnonzero(is_candidate.any(axis=0))
        is_not_self = self._query_ids[batch, None] != self._row_ids[candidates]
        is_candidate = is_candidate.take(candidates, axis=1) & is_not_self
        if len(candidates) > k:
            approx_scores = self.asking.units[batch] @ self.held.units[candidates].T
            kth_best = np.partition(
                np.where(is_candidate, approx_scores, _NO_SCORE), -k
            )[:, [-k]]
            is_candidate &= approx_scores >= kth_best - _MARGIN
        query_idx, candidate_idx = np.nonzero(is_candidate)
        query_idx = batch.start + query_idx
        row_idx = candidates[candidate_idx]
        ids = self._row_ids[row_idx]
        scores = self._cosines(query_idx, row_idx)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return pa.table(
            {QUERY_ID: self._query_ids[query_idx], VEC_ID: ids, "score": scores}
        ).take(top_idx)

    def rerank(
        self, mark_candidates: Callable[[slice, np.ndarray], None], k: int
    ) -> pa.Table:
        """Return each query's top ``k`` among the rows ``mark_candidates`` flags for its batch."""
        results = []
        for start in range(0, max(1, len(self.queries)), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            is_candidate = np.zeros((len(self._query_ids[batch]), len(self.rows)), bool)
            mark_candidates(batch, is_candidate)
            results.append(self._best(batch, is_candidate, k))
        return pa.concat_tables(results).combine_chunks()


def _search_block(members: pa.Table, hashing: HashTables, k: int) -> pa.Table:
    """Hash a tile's rows into every table and return each query's top ``k`` across all tables."""
    tile = _Tile(members, hashing.dimensions)
    tables = [
        _Buckets(hashing.buckets(tile.held.units, table))
        for table in range(hashing.tables)
    ]

    def mark_candidates(batch: slice, is_candidate: np.ndarray) -> None:
        for table, buckets in enumerate(tables):
            probe_keys = hashing.probed_buckets(tile.asking.units[batch], table)
            buckets.mark(
                is_candidate,
                np.indices(probe_keys.shape)[0].ravel(),
                probe_keys.ravel(),
            )

    return tile.rerank(mark_candidates, k)


def _search_cell(members: pa.Table, hashing: HashTables, k: int) -> pa.Table:
    """Return each query's top ``k`` in a tile with precomputed ``buckets`` for one hash table."""
    keys, offsets = from_lists(members["buckets"])
    # Sort by first bucket key so that queries in the same batch tend to share candidates.
    tile = _Tile(members.take(np.argsort(keys[offsets[:-1]])), hashing.dimensions)
    buckets = _Buckets(from_lists(tile.rows["buckets"])[0])

    def mark_candidates(batch: slice, is_candidate: np.ndarray) -> None:
        probe_keys, query_offsets = from_lists(tile.queries["buckets"][batch])
        buckets.mark(is_candidate, offsets_to_parent_indices(query_offsets), probe_keys)

    return tile.rerank(mark_candidates, k)


def _assign_tile_ids(height: Column, width: Column) -> Column:
    """Explode to the tile ids in a query's grid row, or in a vector's grid column."""
    row, column = (F.pmod(F.xxhash64(VEC_ID), size) for size in (height, width))
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    return F.explode(F.when(F.col("is_query"), row_tiles).otherwise(column_tiles))


def _replicate_to_cells(
    vectors: DataFrame, hashing: HashTables, n_cells: int, is_query: bool
) -> DataFrame:
    """Replicate each vector to every ``cell`` it hashes to or probes, with its ``buckets`` there."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_buckets = hashing.probed_buckets if is_query else hashing.buckets
        for batch in batches:
            unit_vectors = _ScaledVectors(batch[VECTOR], hashing.dimensions).units
            for table in range(hashing.tables):
                keys = get_buckets(unit_vectors, table).reshape(len(unit_vectors), -1)
                row_cell_keys = (
                    np.arange(len(unit_vectors))[:, None] * n_cells + keys % n_cells
                ).ravel()
                order = np.argsort(row_cell_keys)
                offsets = run_offsets(row_cell_keys[order])
                row_idx, cell_idx = np.divmod(
                    row_cell_keys[order][offsets[:-1]], n_cells
                )
                cell_ids = pa.array(table * n_cells + cell_idx)
                replicas = batch.take(row_idx).append_column("cell", cell_ids)
                yield replicas.append_column(
                    "buckets", to_lists(keys.ravel()[order], offsets)
                )

    schema = f"{vectors.schema.toDDL()}, cell long, buckets array<long>"
    return map_partitions(vectors, replicate, schema).withColumn(
        "is_query", F.lit(is_query)
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the finite, non-zero vectors with a non-null id, deduplicated by id."""
    is_finite = F.forall(VECTOR, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull(VEC_ID) & is_finite & F.exists(VECTOR, lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(F.col(VEC_ID).cast("long").alias(VEC_ID))
    return by_id.agg(F.min(VECTOR).alias(VECTOR))


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table of ``size`` vectors and its search configuration.

    Indexed rows and queries are dropped if the id is null or the vector is null, is zero, contains
    a null or non-finite value, or differs from the table's most common length. Duplicate ids keep
    the smallest vector. Extra columns are ignored, and an empty table yields no neighbours.
    """

    vectors: DataFrame
    size: int
    dimensions: int
    search: NeighbourSearchConfig

    @classmethod
    def build(
        cls, df: DataFrame, config: NeighbourSearchConfig = NeighbourSearchConfig()
    ) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        Only the ``k + 1`` smallest ids of identical vectors are kept. Ties are broken by ascending
        id, so the other duplicates can never be among a query's ``k`` nearest neighbours.
        """
        pruned = top_k(_get_valid_vectors(df), [VECTOR], [VEC_ID], config.k + 1)
        stored = store(pruned.select(VEC_ID, VECTOR), "vectors")
        length_counts = stored.groupBy(F.size(VECTOR).alias("length")).count()
        dimensions, size = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        return cls(
            stored.filter(F.size(VECTOR) == dimensions), size, dimensions, config
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return store(
            _get_valid_vectors(queries).filter(F.size(VECTOR) == self.dimensions),
            "queries",
        )

    def _by_bucket(self, queries: DataFrame, hashing: HashTables) -> GroupedData:
        tile_rows = self.search.tile_rows
        is_query = F.col("is_query")
        n_cells = 1 + 2 * self.size // tile_rows
        replicas = _replicate_to_cells(self.vectors, hashing, n_cells, is_query=False)
        replicas = replicas.union(
            _replicate_to_cells(queries, hashing, n_cells, is_query=True)
        )
        grids = replicas.groupBy("cell").agg(
            F.ceil(F.count_if(is_query) / tile_rows).alias("height"),
            F.ceil(F.count_if(~is_query) / tile_rows).alias("width"),
        )
        height, width = F.col("height"), F.col("width")
        with_grid = look_up(
            replicas,
            store(grids.filter(height * width > 0), "cells"),
            ["cell"],
            "inner",
        )
        tiled = with_grid.withColumn("tile", _assign_tile_ids(height, width))
        return tiled.drop("height", "width").groupBy("cell", "tile")

    def _in_blocks(self, queries: DataFrame, height: int, width: int) -> GroupedData:
        # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
        shuffle_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(height * width, shuffle_partitions)
        # Repartition first so that a single task does not write all replicas of a small query set.
        repartitioned = queries.repartition(n_partitions).withColumn(
            "is_query", F.lit(True)
        )
        members = self.vectors.withColumn("is_query", F.lit(False)).union(repartitioned)
        tile_id = _assign_tile_ids(
            *(F.lit(size).cast("long") for size in (height, width))
        )
        return (
            members.withColumn("tile", tile_id)
            .repartition(n_partitions, "tile")
            .groupBy("tile")
        )

    def _search(self, queries: DataFrame, hashing: HashTables) -> DataFrame:
        k, n_queries = self.search.k, queries.count()
        height, width = (
            max(1, -(-size // self.search.tile_rows)) for size in (n_queries, self.size)
        )
        block_shuffle_rows = height * self.size + width * n_queries
        if not hashing.hashes or block_shuffle_rows <= hashing.tables * (
            self.size + n_queries
        ):
            tiles, search_tile = self._in_blocks(queries, height, width), _search_block
        else:
            tiles, search_tile = self._by_bucket(queries, hashing), _search_cell

        def rerank(tile: pa.Table) -> pa.Table:
            return search_tile(tile, hashing, k)

        prepare_workers(queries.sparkSession)
        candidates = tiles.applyInArrow(
            rerank, f"{QUERY_ID} long, {VEC_ID} long, score double"
        )

        # Duplicates across tables share a dense rank. Spark applies the limit before the shuffle.
        rank = F.dense_rank().over(
            Window.partitionBy(QUERY_ID).orderBy(F.desc("score"), VEC_ID)
        )
        ranked = candidates.select(QUERY_ID, rank.alias("rank"), VEC_ID, "score")
        return ranked.filter(F.col("rank") <= k).distinct()

    def tune(self) -> HashTables:
        """Tune hash tables to the target recall on a bounded sample of the indexed vectors."""
        config = self.search
        sampled_vectors = self.vectors.orderBy(F.xxhash64(VEC_ID), VEC_ID).limit(
            config.tuning_queries
        )
        sample = store(sampled_vectors, "tuning-queries")
        ground_truth = self._search(sample, HashTables(self.dimensions))
        with_queries = ground_truth.join(
            F.broadcast(sample.toDF(QUERY_ID, "query")), QUERY_ID
        )
        pairs = (
            self.vectors.join(F.broadcast(with_queries), VEC_ID)
            .select("query", VECTOR)
            .toArrow()
        )
        if not len(pairs):
            return HashTables(self.dimensions)
        untuned = HashTables(
            self.dimensions, config.max_tables, probes=config.probes, seed=config.seed
        )
        queries, neighbours = (
            _ScaledVectors(column, self.dimensions).units for column in pairs.columns
        )
        return untuned.tuned(queries, neighbours, config.recall)

    def exact_neighbours(self, queries: DataFrame) -> DataFrame:
        """Return the exact result that ``neighbours`` approximates, by tiled brute-force search."""
        return self._search(self._fitting(queries), HashTables(self.dimensions))

    def neighbours(
        self, queries: DataFrame, hashing: HashTables | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact cosine similarity. Rows with the query's own id are excluded, and
        ties are broken by ascending id. Queries with fewer than ``k`` candidates fall back to
        brute-force search.
        """
        queries = self._fitting(queries)
        results = store(self._search(queries, hashing or self.tune()), "neighbours")
        complete_ids = results.filter(F.col("rank") == self.search.k).select(QUERY_ID)
        incomplete = store(
            queries.join(complete_ids.toDF(VEC_ID), VEC_ID, "left_anti"),
            "short-queries",
        )
        if incomplete.isEmpty():
            return results
        fallback_results = self._search(incomplete, HashTables(self.dimensions))
        return results.join(complete_ids, QUERY_ID, "left_semi").union(fallback_results)
