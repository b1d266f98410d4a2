"""Clustering against plain rounds that measure every distance."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from podium.llm import clustering, queries


def expected(points, first, rounds):
    """Clusters, squared distances and final centroids, all distances measured with Python's whole numbers."""
    centroids = [list(points[i]) for i in first]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for p in points]
        return [(min(range(len(d)), key=lambda j: (d[j], j)), min(d)) for d in distances]

    for _ in range(rounds):
        of = assign()
        for j in range(len(centroids)):
            mine = [p for p, (c, _) in zip(points, of, strict=True) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("rounds", [0, 1, 4, 30])
def test_clusters(spark, rounds):
    rng = np.random.default_rng(7)
    centres = rng.integers(-900, 900, (5, 3))
    points = (centres[rng.integers(0, 5, 120)] + rng.integers(-60, 60, (120, 3))).tolist()
    points += points[:5] + [[0, 0, 0], [0, 0, 2], [2**26, -(2**26), 1]]  # repeated, tied and far vectors
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "vec_id bigint, point array<bigint>").repartition(3)
    found, centroids = clustering.cluster(table, F.col("vec_id"), 6, rounds)
    rows, final = expected(points, range(6), rounds)
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(rows)]
    assert centroids.tolist() == final


def test_bounds_spare_distances():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(0, 50, (500, 4)) + 2000 * i for i in range(4)])
    history = np.stack([points[[0, 500, 1000, 1500]], points[[1, 501, 1001, 1501]]])
    seen, measured, cluster = np.zeros((2000, 4), np.float32), np.zeros((2000, 4), np.int32), np.zeros(2000, np.int32)
    cluster, first = clustering.nearest(points, history[:1], cluster, seen, measured)
    again, second = clustering.nearest(points, history, cluster, seen, measured)
    assert first == 4 * 2000 and second == 0
    assert (again == np.arange(2000) // 500).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (None, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [1.0, float("-inf")]), (1, [0.5, -0.0001])]
    table = spark.createDataFrame(rows, "id bigint, v array<float>")
    points = clustering.whole_vectors(table, "id", "v", 2, 1024)
    assert sorted(map(tuple, points.collect()), key=str) == [(1, [512, -1]), (1, [512, -1]), (None, [1024, 2048])]
    found, centroids = clustering.cluster(points, F.col("vec_id"), 8, 3)
    assert len(centroids) == 3 and {r.distance for r in found.collect()} == {0}
    none, centroids = clustering.cluster(points.where("false"), F.col("vec_id"), 8, 3)
    assert none.collect() == [] and len(centroids) == 0
    with pytest.raises(PySparkException, match="too large"):
        clustering.cluster(points.select("vec_id", F.array(F.lit(2**40)).alias("point")), F.col("vec_id"), 2, 1)


def test_stored_vectors(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).select("vec_id", "embedding").collect()
    kept = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024) for r in rows if r.embedding and len(r.embedding) == 64 and None not in r.embedding}
    kept = {i: v.astype(int).tolist() for i, v in kept.items() if np.isfinite(v).all()}
    ids = sorted(kept)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:8]
    of, centroids = expected([kept[i] for i in ids], first, 10)
    inertia = [sum(d for c, d in of if c == j) for j in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    wanted = [(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (c, d) in zip(ids, of, strict=True)]
    assert sorted(map(tuple, queries.vector_clusters(spark, odd_dir).collect())) == wanted
