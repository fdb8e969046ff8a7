"""K-means on whole-number vectors, with bounds that spare most vectors another comparison.

A vector keeps the distances it had to all centroids when it was last compared
with them, and the round of that comparison. The history of all centroids is
kept too. A centroid that has moved from there to here by some length can be
nearer or farther by that length at most. The length is that of the whole way in
one straight line, which is never more than the sum of the steps of every round.
If the nearest centroid then can't have been overtaken, the vector stays where it
is; any other vector is compared with all centroids again.

Sums and distances are exact: components are whole numbers, and the bounds only
decide which comparisons to leave out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.scratch import saved

#: Components beyond this have squared distances that a 64-bit number can't hold for certain.
LARGEST = 1 << 27
#: Distances are saved anew when more than this share of the vectors had to be compared again,
#: if centroids now move less than this share of their way since the last time.
STALE = 0.5
_SLICE = 1 << 14
_SAVED = "vec_id long, point array<long>, compared int, distances array<float>"


def whole_components(batch_vectors: pa.ListArray, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and those as rows of ``floor(scale * x)``."""
    sizes = np.asarray(batch_vectors.value_lengths().fill_null(-1))
    right = np.flatnonzero(sizes == dimensions)
    flat = batch_vectors.take(pa.array(right)).flatten()
    values = np.asarray(flat.cast(pa.float64()).fill_null(np.nan), np.float64).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
    usable = (np.abs(values) <= LARGEST).all(axis=1)
    return right[usable], values[usable].astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    out = np.empty((len(points), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        apart = points - centroid
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def unsure(compared: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Whether another centroid may have overtaken a vector's nearest one since the round it was compared in."""
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))[compared]
    nearest = distances.argmin(axis=1)
    rows = np.arange(len(distances))
    farthest = distances[rows, nearest] + moved[rows, nearest]
    closest = distances - moved
    closest[rows, nearest] = np.inf
    # The slack covers the rounding of saved distances; ties are settled by comparing.
    return farthest + 1e-6 * distances.max(axis=1) + 1e-6 >= closest.min(axis=1, initial=np.inf)


def longest_way(start: np.ndarray, end: np.ndarray) -> float:
    """How far the centroid that moved most has come between two rounds."""
    return float(np.sqrt(((end - start).astype(np.float64) ** 2).sum(axis=1)).max())


def _points(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _rescanned(batch: pa.RecordBatch, history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Points of a batch, their clusters now, the rows compared again, and the squared distances of those."""
    points = _points(batch.column("point"), history.shape[2])
    compared = np.asarray(batch.column("compared"))
    clusters = np.zeros(len(points), np.int64)
    again = np.ones(len(points), bool)
    known = compared >= 0
    if known.any():
        distances = _points(batch.column("distances").filter(pa.array(known)), history.shape[1])
        again[known] = unsure(compared[known], distances, history)
        clusters[known] = distances.argmin(axis=1)
    rows = np.flatnonzero(again)
    exact = squared_distances(points[rows], history[-1])
    clusters[rows] = exact.argmin(axis=1)
    return points, clusters, rows, exact


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            yield batch.slice(at, _SLICE)


def _reader(dimensions: int, scale: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, points = whole_components(batch.column(1), dimensions, scale)
            offsets = pa.array(np.arange(len(rows) + 1) * dimensions, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.ListArray.from_arrays(offsets, pa.array(points.ravel())),
                    pa.array(np.full(len(rows), -1, np.int32)),
                    pa.nulls(len(rows), pa.list_(pa.float32())),
                ],
                ["vec_id", "point", "compared", "distances"],
            )

    return read


def _summer(history: np.ndarray) -> Callable:
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = history.shape[1:]
        # Per cluster: sums of all components, vectors, and vectors compared again.
        sums = np.zeros((k, width + 2), np.int64)
        for batch in _slices(batches):
            points, clusters, rows, _ = _rescanned(batch, history)
            for j in range(k):
                mine = points[clusters == j]
                sums[j, :width] += mine.sum(axis=0)
                sums[j, width] += len(mine)
            sums[:, width + 1] += np.bincount(clusters[rows], minlength=k)
        places = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places[0]), pa.array(places[1]), pa.array(sums.ravel())], ["cluster", "place", "amount"]
        )

    return total


def _comparer(history: np.ndarray) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, now = history.shape[1], len(history) - 1
        for batch in _slices(batches):
            _, _, rows, exact = _rescanned(batch, history)
            compared = np.asarray(batch.column("compared")).copy()
            distances = np.zeros((len(compared), k), np.float32)
            known = compared >= 0
            if known.any():
                distances[known] = _points(batch.column("distances").filter(pa.array(known)), k)
            compared[rows], distances[rows] = now, np.sqrt(exact)
            offsets = pa.array(np.arange(len(compared) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("point"),
                    pa.array(compared),
                    pa.ListArray.from_arrays(offsets, pa.array(distances.ravel())),
                ],
                ["vec_id", "point", "compared", "distances"],
            )

    return compare


def _assigner(history: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            points, clusters, _, _ = _rescanned(batch, history)
            apart = points - history[-1][clusters]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(clusters.astype(np.int32)),
                    pa.array(np.einsum("ij,ij->i", apart, apart)),
                ],
                ["vec_id", "cluster", "distance"],
            )

    return assign


def clustered_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster vectors by k-means over their components as ``floor(scale * x)``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are NULL, have another length than ``dimensions``, or hold a NULL
    or non-finite component take no part, nor do those with a component beyond
    ``LARGEST``, whose distances don't fit a 64-bit number. The first centroids
    are the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``; NULL ids
    come last, and repeated ids are settled by their components. With fewer
    vectors there are fewer clusters. Each round moves every centroid to the
    floored mean of its vectors; an empty cluster keeps its centroid. Equal
    distances go to the smaller cluster number.

    Returns a row per vector: ``vec_id``, ``cluster``, ``distance`` (squared), its
    sum over the cluster as ``cluster_inertia`` and over all vectors as
    ``inertia``, and ``centroid``, the final components.
    """
    source = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    state = saved(source.mapInArrow(_reader(dimensions, scale), _SAVED), "vector-points")
    order = [F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)), F.asc("point")]
    first = [row.point for row in state.select("vec_id", "point").orderBy(*order).limit(k).collect()]
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)

    history = np.array([first], np.int64)
    saved_in = None
    for now in range(rounds):
        # One number per cluster and component reaches the driver, however many vectors there are.
        amounts = state.mapInArrow(_summer(history), "cluster long, place long, amount long")
        sums = amounts.groupBy("cluster", "place").agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount")).collect()
        totals = {(row.cluster, row.place): int(row.amount) for row in sums}
        members, again = (sum(totals[j, dimensions + i] for j in range(len(first))) for i in (0, 1))
        if now and again > STALE * members:
            way = np.inf if saved_in is None else longest_way(history[saved_in], history[now])
            if longest_way(history[now - 1], history[now]) < STALE * way:
                state, saved_in = saved(state.mapInArrow(_comparer(history), _SAVED), "vector-points"), now
        moved = [
            [totals[j, i] // totals[j, dimensions] for i in range(dimensions)] if totals[j, dimensions] else centroid
            for j, centroid in enumerate(history[-1].tolist())
        ]
        history = np.concatenate([history, np.array([moved], np.int64)])

    found = saved(state.mapInArrow(_assigner(history), "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(row.cluster_inertia for row in inertia)
    per_cluster = vectors.sparkSession.createDataFrame(
        [(row.cluster, row.cluster_inertia, whole, history[-1][row.cluster].tolist()) for row in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
