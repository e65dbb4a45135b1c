"""Clustering around centres, against a plain version, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tally.llm import clusters


def plain_clusters(rows, k, rounds, width, scale):
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centres = [kept[i] for i in first]

    def assign():
        far = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for i, v in kept.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in far.items()}

    for _ in range(rounds):
        own = assign()
        for c in range(len(centres)):
            mine = [kept[i] for i, (o, _) in own.items() if o == c]
            if mine:
                centres[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return assign(), centres


@pytest.mark.parametrize("width, count", [(64, 300), (5, 200), (64, 7)])
def test_clusters_equal_a_plain_version(spark, width, count):
    rng = np.random.default_rng(width + count)
    middle = rng.normal(size=(12, width))
    x = middle[rng.integers(0, 12, count)] + rng.normal(scale=0.3, size=(count, width))
    # Repeated vectors and one far away from all others.
    x[1:4], x[4] = x[0], 5000.0
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [1.0] * (width + 1)), (902, [float("nan")] * width), (903, [None] + [1.0] * (width - 1)), (904, []), (905, [float("-inf")] * width)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got = {r.vec_id: r for r in clusters.cluster_vectors(table, clusters=20, rounds=3, width=width).collect()}
    want, centres = plain_clusters(rows + odd, 20, 3, width, 256)
    assert {i: (r.cluster, r.distance) for i, r in got.items()} == want
    for r in got.values():
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) and r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
    assert clusters.cluster_vectors(table.where("vec_id >= 900"), width=width).count() == 0


def test_full_vectors_are_fetched_only_in_doubt():
    rng = np.random.default_rng(5)
    centres = rng.integers(-2000, 2000, (10, 8))
    x = centres[rng.integers(0, 10, 500)] + rng.integers(-60, 60, (500, 8))
    edges = clusters.cell_edges(x, x.min(axis=0), x.max(axis=0))
    fetched = []

    def fetch(at):
        fetched.extend(at)
        return x[at]

    own = clusters.nearest(clusters.approximate(x, edges), fetch, centres, clusters.distance_tables(centres, edges))
    assert (own == ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert len(fetched) < 250
