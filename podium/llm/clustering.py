"""Centroid clustering in whole numbers, with bounds that spare most distances.

Every vector remembers how far it was from each centroid and in which round that
was measured.  All earlier centroids are kept, so a remembered distance can be off
by no more than the way from where the centroid was then to where it is now; this
is never longer than the sum of its steps.  Only centroids that may be nearest by
these bounds are measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import stored

SLACK = 1e-6
"""Share by which remembered distances, 32-bit floats, are widened or narrowed before they decide anything."""
STATE = ["vec_id", "point", "cluster", "seen", "measured", "distance"]
LARGEST = 2**27
"""Component from which a squared distance might not fit in 64 bits."""


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point): ``floor(scale * x)`` of the vectors with all ``dimensions`` components, none null or non-finite."""
    infinite = [F.lit(float(x)) for x in ("nan", "inf", "-inf")]
    sound = F.forall(vector, lambda x: F.coalesce(~x.cast("double").isin(*infinite), F.lit(False)))
    kept = rows.where((F.size(vector) == dimensions) & sound)
    return kept.select(F.col(vec_id).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances."""
    apart = points - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, history: np.ndarray, cluster: np.ndarray, distance: np.ndarray, measured: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest of the newest centroids, with ``distance`` and ``measured`` brought up to date.

    ``history`` holds the centroids of every round.  Also returns how many distances were measured.
    """
    now, k = len(history) - 1, history.shape[1]
    moved = np.sqrt(((history - history[now]).astype(float) ** 2).sum(axis=2)) * (1 + SLACK)
    rows = np.arange(len(points))
    low = distance * (1 - SLACK) - moved[measured, np.arange(k)]
    high = distance[rows, cluster] * (1 + SLACK) + moved[measured[rows, cluster], cluster]
    own = np.arange(k) == cluster[:, None]
    unsure = ((low <= high[:, None]) & ~own).any(axis=1)
    exact = np.full(distance.shape, np.iinfo(np.int64).max)

    def measure(wanted: np.ndarray) -> int:
        for j in range(k):
            at = np.flatnonzero(wanted[:, j])
            exact[at, j] = _squares(points[at], history[now, j])
            distance[at, j] = np.sqrt(exact[at, j])
            measured[at, j] = now
        return int(wanted.sum())

    n = measure(own & unsure[:, None])
    high = np.where(unsure, distance[rows, cluster] * (1 + SLACK), high)
    n += measure((low <= high[:, None]) & ~own & unsure[:, None])
    return np.where(unsure, exact.argmin(axis=1), cluster), n


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with every vector in the cluster of its nearest centroid of the last round, and the exact ``distance``."""
    k = history.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            points = batch.column(1).flatten().to_numpy().reshape(n, -1)
            seen, measured = (batch.column(i).flatten().to_numpy().reshape(n, k).copy() for i in (3, 4))
            cluster, _ = nearest(points, history, batch.column(2).to_numpy(), seen, measured)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * k, pa.int32()), pa.array(x.ravel())) for x in (seen, measured)]
            columns = [*batch.columns[:2], pa.array(cluster.astype(np.int32)), *lists, pa.array(_squares(points, history[-1][cluster]))]
            yield pa.RecordBatch.from_arrays(columns, names=STATE)

    return state.select(STATE[:5]).mapInArrow(run, "vec_id {}, point array<bigint>, cluster int, seen array<float>, measured array<int>, distance bigint".format(state.schema[0].dataType.simpleString()))


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The components' floored means in every cluster; an empty one keeps its centroid."""
    sums = [F.sum(F.get("point", i)) for i in range(centroids.shape[1])]
    means = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        means[row[0]] = [total // row[1] for total in row[2:]]
    return means


def cluster(points: DataFrame, order: Column, clusters: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``points``, as :func:`whole_vectors` gives them, and the final centroids.

    The first centroids are the vectors that come first by ``order``.  Each round
    assigns every vector to the nearest one, the first of equally near ones, and
    moves each to the floored mean of its vectors; then vectors are assigned once
    more.  The rows are (vec_id, cluster, distance), the distance squared.

    Ids may be null or repeat.  With fewer vectors than ``clusters`` each one
    starts a cluster.  A component of ``LARGEST`` or more is an error, as squared
    distances would not fit in 64 bits.  Only centroids reach the driver.
    """
    fits = F.forall("point", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("point")).otherwise(F.raise_error(F.lit("a vector's component is too large to be clustered exactly")))
    points = stored(points.select("vec_id", checked.cast("array<bigint>").alias("point")), "whole-vectors")
    first = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    history = np.array([[r.point for r in first]], np.int64)
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, 0), np.int64)
    # A distance of 0 seen in the first round makes every bound fail there, so all distances are measured.
    unseen = (F.array_repeat(F.lit(0).cast(kind), len(first)) for kind in ("float", "int"))
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), *(column.alias(name) for column, name in zip(unseen, STATE[3:5], strict=True)))
    for _ in range(rounds):
        state = stored(_assign(state, history), "clustered-vectors")
        means = _means(state, history[-1])
        if (means == history[-1]).all():
            break  # nothing would move any more
        history = np.concatenate([history, means[None]])
    return _assign(state, history).select("vec_id", "cluster", "distance"), history[-1]
