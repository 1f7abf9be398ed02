"""Tests for weighted MinHash clustering against pure-Python all-pairs reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import shingles
from clickrank.llm.components import connected_components
from clickrank.llm.shingles import ShingleWeights, WeightedSet
from clickrank.llm.weighted_sampling import WeightedSampler
from tests.llm.support import collect_by_id, documents, make_text
from tests.support import table


def reference_weights(texts, min_weight_ratio=0):
    tokenized = [
        [word.decode().lower() for word in (text or "").encode().split()]
        for text in texts
    ]
    doc_shingles = (
        [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        for words in tokenized
    )
    shingle_counts = list(map(Counter, doc_shingles))
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )

    def idf(shingle):
        smoothed_idf = 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[shingle]))
        return max(
            smoothed_idf, min_weight_ratio * (1 + math.log((1 + len(texts)) / 2))
        )

    return [
        Counter({key: count * idf(key) for key, count in counts.items()})
        for counts in shingle_counts
    ]


def reference_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.mark.parametrize("size", [40, 30_000])
def test_sketch_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(1000)
    hashes = np.sort(rng.integers(1 << 48, size=size, dtype=np.uint64))
    left = WeightedSet(hashes[5:], rng.uniform(0.5, 9, size)[5:])
    right = WeightedSet(hashes[:-5], rng.uniform(0.5, 9, size)[:-5])
    match_rate = np.mean(sampler.sketch(left) == sampler.sketch(right))
    assert match_rate == pytest.approx(left.jaccard(right), abs=0.05)


@pytest.mark.parametrize("max_common", [10**6, 4000])
def test_weights_use_exact_document_frequencies(spark, monkeypatch, max_common):
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_RANGE", 9000)
    texts = [
        " ".join(make_text(20, seed % variants) for variants in (2, 20, 60))
        for seed in range(60)
    ]
    docs = documents(spark, texts)
    weights = ShingleWeights.fit(docs, 5, max_common)
    assert weights.is_small == (max_common != 4000)
    rows = collect_by_id(
        weights.sketch(docs, lambda weighted_set: weighted_set.weights)
    )
    for doc_id, expected in enumerate(reference_weights(texts)):
        (actual,) = weights.weigh(
            pa.array([texts[doc_id]]), pa.array([rows[doc_id].frequencies])
        )
        assert sorted(actual.weights) == pytest.approx(sorted(expected.values()))
        assert np.frombuffer(rows[doc_id].sketch) == pytest.approx(actual.weights)


def test_connected_components_of_long_paths_stars_and_cycles(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(100, 200)),
        (7, 7),
        (400, 400),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(80)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(table(spark, edges, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
