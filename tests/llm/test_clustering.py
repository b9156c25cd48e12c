"""Clustering against plain loops over all vectors and centroids."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from pinglake.llm.clustering import BLOCK, candidates, clustering_report, curve_places, hilbert_keys

SCHEMA = "vec_id long, embedding array<double>, label int, cluster int, place string"


def plain_clusters(rows, k, rounds, dimensions, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    def start(row):
        return row[0] is None, hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]
    centroids = [v for _, v in sorted(kept, key=start)[:k]]
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == j) for j in range(len(centroids))]
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, c, d, inertia[c], sum(inertia), sums[c]) for i, c, d in found]


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_clusters_equal_plain_loops(spark, spread):
    draw = random.Random(4)
    centres = [[draw.uniform(-1, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [draw.gauss(x, spread) for x in centres[i % 4]]) for i in range(700)]
    rows += [(1000 + i, [0.25] * 5) for i in range(300)] + [(7, rows[3][1]), (None, [0.5] * 5)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [1.0, None, 1.0, 1.0, 1.0]), (2004, [math.nan] * 5), (2005, [math.inf] * 5)]
    vectors = spark.createDataFrame([(*row, 1, 1, "x") for row in rows], SCHEMA)
    found = clustering_report(vectors, k=4, rounds=4, dimensions=5).collect()
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))
    assert order(found) == order(plain_clusters(rows, 4, 4, 5, 3))


def test_few_large_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0])], "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.distance) for r in clustering_report(few, dimensions=2).collect()) == [(1, 0), (2, 0)]
    assert clustering_report(few.where("false"), dimensions=2).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_far_centroids_and_never_the_nearest():
    draw = np.random.default_rng(1)
    centroids = draw.integers(-1000, 1000, (8, 16))
    vectors = centroids[draw.integers(8, size=8192)] + draw.integers(-100, 100, (8192, 16))
    vectors = vectors[np.argsort(curve_places(vectors, centroids))]
    counts = []
    for block in np.split(vectors, len(vectors) // BLOCK):
        among = candidates(block.min(axis=0), block.max(axis=0), centroids)
        nearest = ((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest) <= set(among)
        counts.append(len(among))
    assert np.mean(counts) < 3
