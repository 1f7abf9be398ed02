"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections.

Each bucket key combines several hashes ``floor((a . v + b) / width)`` (Datar et al., 2004). A query
also probes buckets in which some hashes differ by one. Neighbours are most likely to lie across the
boundaries closest to the query, so perturbations are tried in ascending order of summed squared
boundary distances (Lv et al., 2007).
"""

import heapq
from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np

MAX_HASHES = 32

# Bucket width as a multiple of the typical distance between neighbours.
BUCKET_WIDTH_FACTOR = 3.0
MIN_BUCKET_WIDTH = 0.01


@cache
def perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` boundary sets with the lowest expected score, as 0/1 indicator rows.

    Boundaries are indexed by ascending distance from the query, so the i-th and the i-th from last
    belong to the same hash. No set contains both boundaries of a hash.
    """
    ranks = np.arange(1, hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_scores = [*near_scores, *(1 - ranks / (hashes + 1) + near_scores)[::-1]]
    selected = [()]
    heap = [(expected_scores[0], (0,))] if hashes else []
    while heap and len(selected) < count:
        _, members = heapq.heappop(heap)
        is_valid = 2 * hashes - 1 - members[-1] not in members
        if is_valid:
            selected.append(members)
        if (next_boundary := members[-1] + 1) < 2 * hashes:
            for prefix in (members[:-1], members) if is_valid else (members[:-1],):
                score = sum(
                    expected_scores[member] for member in (*prefix, next_boundary)
                )
                heapq.heappush(heap, (score, (*prefix, next_boundary)))
    return np.array(
        [[i in members for i in range(2 * hashes)] for members in selected], np.int64
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables with ``hashes`` hash functions each. With none, all vectors share one bucket."""

    dimensions: int
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    @cached_property
    def _draws(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return [
            (
                rng.normal(size=(self.dimensions, self.hashes)) / self.width,
                rng.random(self.hashes),
                rng.integers(1 << 62, size=self.hashes),
            )
            for rng in np.random.default_rng(self.seed).spawn(self.tables)
        ]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's 64-bit bucket key, a random linear combination of its hashes."""
        projections, offsets, multipliers = self._draws[table]
        return np.floor(vectors @ projections + offsets).astype(np.int64) @ multipliers

    def probed_buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket keys to probe for each vector, most promising first."""
        projections, offsets, multipliers = self._draws[table]
        fractional_parts = (vectors @ projections + offsets) % 1
        distances = np.hstack([fractional_parts, 1 - fractional_parts])
        order = np.argsort(distances, axis=1)
        # Take twice as many sets as needed by expected score, then rerank by actual score.
        sets = perturbation_sets(self.hashes, 2 * self.probes)
        scores = np.take_along_axis(distances, order, axis=1) ** 2 @ sets.T
        key_deltas = np.concatenate([-multipliers, multipliers])[order] @ sets.T
        best = np.argsort(scores, axis=1, kind="stable")[:, : self.probes]
        return self.buckets(vectors, table)[:, None] + np.take_along_axis(
            key_deltas, best, axis=1
        )

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> "HashTables":
        """Return a copy tuned to reach ``recall`` on the given query-neighbour pairs.

        Use the most hashes that ``self.tables`` tables allow, then the fewest tables needed.
        """
        distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9)
        resized = replace(
            self, width=max(MIN_BUCKET_WIDTH, BUCKET_WIDTH_FACTOR * float(distance))
        )
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)

        def count_required_tables(hashes: int) -> int:
            candidate = replace(resized, hashes=hashes)
            found = np.zeros(len(queries), bool)
            for table in range(self.tables):
                probe_keys = candidate.probed_buckets(unique_queries, table)[inverse]
                found |= (
                    probe_keys == candidate.buckets(neighbours, table)[:, None]
                ).any(axis=1)
                if found.mean() >= recall:
                    return table + 1
            return self.tables + 1

        hashes = bisect_left(
            range(1, MAX_HASHES + 1), self.tables + 1, key=count_required_tables
        )
        return replace(resized, hashes=hashes, tables=count_required_tables(hashes))
