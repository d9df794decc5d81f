"""Clusters against the same rounds with whole vectors in NumPy."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylvan.llm.clustering import cluster_vectors, describe_clusters

ODD = [None, [], [1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [None] * 6, [1e30] * 6]


def by_hand(rows, k, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    kept.sort(key=lambda r: (-r[0], r[1]))
    cells, centroids = np.array([v for _, v in kept]), np.array([v for _, v in kept[:k]])
    distances = lambda: np.stack([((cells - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for j in set(nearest.tolist()):
            centroids[j] = cells[nearest == j].sum(axis=0) // (nearest == j).sum()
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return [(i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), names[c]) for (i, _), c, d in zip(kept, nearest, least)]


@pytest.mark.parametrize("scale", [1.0, 3000.0])  # small distances are measured in doubles, large ones in integers
def test_equals_whole_vectors(spark, scale):
    random = np.random.default_rng(3)
    rows = [(i // 2, (random.normal(i % 4, 0.3, 6) * scale).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(5)]  # equal vectors: centroids that stay empty
    table = spark.createDataFrame([*((i, v, 1) for i, v in rows), *((i, v, 1) for i, v in enumerate(ODD))],
                                  "vec_id long, embedding array<float>, cluster int").repartition(5)
    found = describe_clusters(*cluster_vectors(spark, table, -F.col("vec_id"), k=9, rounds=3, dimensions=6, width=4, pack=50))
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows, 9, 3))


def test_without_usable_vectors(spark):
    table = spark.createDataFrame(list(enumerate(ODD)), "vec_id long, embedding array<float>")
    assert describe_clusters(*cluster_vectors(spark, table, F.col("vec_id"), dimensions=6)).count() == 0
