"""Nearest vectors along space-filling curves, completed to the exact answer.

Vectors are projected to a few dimensions and ordered along Hilbert curves, each
with another projection and shift. What is near on a curve is near in space, so
a query meets its window and the neighbouring ones, and the best of all curves
together give a first list of neighbours.

The windows of the first curve are also blocks of similar vectors, with a centre
and a radius. A block is compared with a query block only if, by these, it can
hold something nearer than what the queries have. Clustered vectors leave few
such blocks. Vectors without structure leave most, and the search then costs what
comparing all costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.scratch import saved

#: Curves, dimensions that they run through, and bits per dimension.
CURVES, DIMENSIONS, BITS = 3, 6, 9
#: Vectors in a window of a curve, and queries in a query block.
WINDOW, QUERIES = 2048, 1024
#: Slack for rounding where scores are compared with bounds.
SLACK = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers on the Hilbert curve; cells have ``bits`` bits per dimension."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def curve_keys(rows: np.ndarray) -> np.ndarray:
    """Keys of unit-length rows on every curve, one column each."""
    size = rows.shape[1]
    used = min(DIMENSIONS, size)
    keys = []
    for curve in range(CURVES):
        random = np.random.default_rng(curve)
        axes = np.linalg.qr(random.normal(size=(size, used)))[0]
        # Projections of unit vectors spread by about one over the root of the dimensions.
        spread = rows @ axes * np.sqrt(size) / 8 + random.uniform(0.4, 0.6, used)
        keys.append(hilbert_keys((spread.clip(0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.array(batch.column("vector").to_pylist(), np.float64)
            keys = curve_keys(rows / np.linalg.norm(rows, axis=1, keepdims=True))
            arrays = [batch.column("vec_id"), batch.column("is_query"), pa.array([r.tobytes() for r in rows], pa.binary())]
            arrays += [pa.array(np.ascontiguousarray(keys[:, c])) for c in range(CURVES)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "is_query", "row", *(f"key{c}" for c in range(CURVES))])


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
    """Up to ``k`` nearest rows of each query that reach its ``least`` score: query ids, row ids, scores.

    Equal scores go to the smaller id. A row is no neighbour of the query with
    its own id.
    """
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        least = np.maximum(least, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    q, r = np.nonzero((rough >= least[:, None] - SLACK) & (rough > -np.inf))
    # Matrix products may differ in the last bit for equal rows; these sums don't.
    scores = np.empty(len(q))
    for at in range(0, len(q), 1 << 16):
        part = slice(at, at + (1 << 16))
        scores[part] = (queries[q[part]] * rows[r[part]]).sum(axis=1)
    order = np.lexsort((ids[r], -scores, q))
    place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
    best = order[place < k]
    return query_ids[q[best]], ids[r[best]], scores[best]


def _found(queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(rows), pa.array(scores)], ["query_id", "vec_id", "score"])


def _along_curve(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each window's queries with the window and its two neighbours."""
        windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def compare(at: int) -> pa.RecordBatch:
            near = windows[max(0, at - 1) : at + 2]
            ids, is_query, rows = windows[at]
            everything = np.concatenate([w[2] for w in near]), np.concatenate([w[0] for w in near])
            return _found(*nearest_rows(rows[is_query], ids[is_query], *everything, k, np.full(is_query.sum(), -np.inf)))

        for batch in batches:
            for part in (batch.slice(i, WINDOW) for i in range(0, batch.num_rows, WINDOW)):
                rows = np.frombuffer(b"".join(part.column("row").to_pylist())).reshape(part.num_rows, -1)
                windows.append((part.column("vec_id").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False), rows))
                if len(windows) > 1:
                    yield compare(len(windows) - 2)
                    windows = windows[-2:]
        if windows:
            yield compare(len(windows) - 1)

    return search


def _blocks(size: int, with_least: bool):
    """Gather ordered rows into blocks, each with its centre and radius."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                raw = b"".join(part.column("row").to_pylist())
                rows = np.frombuffer(raw).reshape(part.num_rows, -1)
                centre = rows.mean(axis=0)
                least = part.column("least").to_numpy() if with_least else np.zeros(0)
                values = [part.column("vec_id").to_numpy().tobytes(), raw, least.tobytes(), centre.tobytes()]
                arrays = [pa.array([v], pa.binary()) for v in values]
                arrays.append(pa.array([float(np.linalg.norm(rows - centre, axis=1).max())]))
                arrays.append(pa.array([float(least.min()) if with_least else 0.0]))
                yield pa.RecordBatch.from_arrays(arrays, ["ids", "rows", "leasts", "centre", "radius", "least"])

    return gather


_BLOCK = "ids binary, rows binary, leasts binary, centre binary, radius double, least double"


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of blocks whose centres and radii allow a score that some query still lacks."""
    for batch in batches:
        if batch.num_rows:
            ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist())).reshape(batch.num_rows, -1) for c in ("q_centre", "centre"))
            our_radius, radius = (batch.column(c).to_numpy() for c in ("q_radius", "radius"))
            reach = (ours * theirs).sum(axis=1) + our_radius * np.linalg.norm(theirs, axis=1)
            reach += radius * np.linalg.norm(ours, axis=1) + our_radius * radius
            keep = pa.array(reach >= batch.column("least").to_numpy() - SLACK)
            yield batch.select(["q_block", "block"]).filter(keep)


def _between_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, leasts, ids, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                queries, rows = np.frombuffer(q_rows).reshape(len(q_ids), -1), np.frombuffer(rows).reshape(len(ids), -1)
                yield _found(*nearest_rows(queries, q_ids, rows, ids, k, np.frombuffer(leasts)))

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recall(found: DataFrame, true: DataFrame) -> float:
    """Share of the true neighbours that were found; both are results of :func:`nearest_vectors`."""
    pair = ["query_id", "vec_id"]
    hits = true.join(found.select(*pair, F.lit(1).alias("hit")), pair, "left")
    return hits.agg(F.count("hit") / F.count("*")).first()[0] or 0.0


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, exact: bool = True) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` says which rows
    are queries. Other columns are ignored. Candidates are all rows with another
    ``vec_id``; equal scores go to the smaller one. Vectors that are NULL or
    zero, hold a NULL or non-finite component, or differ in length from most
    take no part, and neither do rows with a NULL ``vec_id``. Of rows with the
    same ``vec_id``, the one with the greatest embedding counts.

    Without ``exact`` the neighbours along the curves are the answer. That takes
    time in proportion to the table. How many of the true neighbours it finds depends
    on how clustered the vectors are; measure it with :func:`recall` before relying on it.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed on
    the original vectors in double precision.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), vector.alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .where(finite & F.exists("vector", lambda x: x != 0))
    )
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (size.n if size else 0))
    usable = usable.groupBy("vec_id").agg(F.max("is_query").alias("is_query"), F.max("vector").alias("vector"))
    keys = "".join(f", key{c} long" for c in range(CURVES))
    points = saved(usable.mapInArrow(_keyed, "vec_id long, is_query boolean, row binary" + keys), "curve-keys")

    near = points.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for c in range(CURVES):
        ordered = points.repartitionByRange(f"key{c}", "vec_id").sortWithinPartitions(f"key{c}", "vec_id")
        near = near.union(ordered.select("vec_id", "is_query", "row").mapInArrow(_along_curve(k), near.schema))
    near = saved(_best(near, k), "curve-neighbours")
    if not exact:
        return near.select("query_id", "rank", "vec_id", "score")

    # A query with fewer than k neighbours so far has no least score.
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    queries = points.where("is_query").join(least, "vec_id", "left").fillna(float("-inf"), ["least"])

    def blocks(rows: DataFrame, size: int, with_least: bool) -> DataFrame:
        ordered = rows.repartitionByRange("key0", "vec_id").sortWithinPartitions("key0", "vec_id")
        gathered = ordered.mapInArrow(_blocks(size, with_least), _BLOCK)
        return saved(gathered.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    ours = blocks(queries, QUERIES, True)
    theirs = blocks(points, WINDOW, False)
    groups = ours.select(F.array_sort(F.collect_set("block")).alias("blocks")).first().blocks
    pairs = (
        theirs.select("block", "centre", "radius", F.explode(F.array(*map(F.lit, groups)).cast("array<long>")).alias("q_block"))
        .join(ours.select(F.col("block").alias("q_block"), F.col("centre").alias("q_centre"), F.col("radius").alias("q_radius"), "least"), "q_block")
        .mapInArrow(_possible, "q_block long, block long")
    )
    rest = (
        saved(pairs, "block-pairs").join(ours.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), "leasts"), "q_block")
        .join(theirs.select("block", "ids", "rows"), "block")
        .repartition("block", "q_block")
        .select("q_ids", "q_rows", "leasts", "ids", "rows")
        .mapInArrow(_between_blocks(k), "query_id long, vec_id long, score double")
    )
    return _best(near.drop("rank").union(rest), k).select("query_id", "rank", "vec_id", "score")
