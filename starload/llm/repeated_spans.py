"""Removing long passages that occur more than once, to the byte.

Every string of the asked length is a *window*. A window's anchor is the start
of its smallest-hashed piece of fixed size, so equal windows have their anchors
at the same place. Neighbouring windows mostly share an anchor and form a *cell*.

A cell is settled by two hashes. If the piece that all its windows share occurs
nowhere else, no window of it does. If the whole stretch that they cover occurs
again, all of them do. Cells that neither settles, at the edges of repeated
passages, are split into parts of 16 windows and those into single windows, by
the same two questions.

All counting is done by Spark on hashes, so no task has to hold the occurrences
of a passage. A bitmap of fixed size keeps what occurs once in its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.hashing import BASE, RangeHash, chunks, mix
from starload.llm.scratch import saved

#: Windows that may share an anchor, and windows in a part of a cell.
SPREAD, PART = 256, 16
#: Bits of the map of repeated pieces: 16 MB. More pieces than that only let more cells through.
BITMAP_BITS = 1 << 27


def text_cells(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The cells of all texts, as columns.

    ``text`` is the row, ``at`` the anchor's place, ``low`` and ``high`` the
    least and greatest distance from a window's start to the anchor. ``core``
    names the piece at the anchor, which all windows share, ``hull`` the stretch
    that they cover.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    long = np.flatnonzero(ends - begins >= length)
    if not len(long):
        return {c: np.zeros(0, np.int64) for c in ("text", "at", "low", "high", "core", "hull")}
    piece = length - SPREAD + 1
    hashes = RangeHash(data)

    # Smallest piece of every window, from minima towards both ends of fixed blocks.
    place = np.uint64((1 << len(data).bit_length()) - 1)
    keys = hashes.rolling(piece) & ~place | np.arange(len(data) - piece + 1, dtype=np.uint64)
    blocks = np.full(-(-len(keys) // SPREAD) * SPREAD, np.uint64(2**64 - 1))
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, SPREAD)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    anchors = (np.minimum(backward[:windows], forward[SPREAD - 1 : SPREAD - 1 + windows]) & place).astype(np.int64)

    # A cell begins where the anchor changes and where a text does; windows don't reach into the next text.
    first, stop = begins[long], ends[long] - length + 1
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    owner = np.searchsorted(first, changes, "right") - 1
    start = np.union1d(changes[(owner >= 0) & (changes < stop[owner])], first)
    owner = np.searchsorted(first, start, "right") - 1
    last = np.minimum(np.append(start[1:], len(data)), stop[owner]) - 1
    at = anchors[start]
    low, high = at - last, at - start
    shape = ((low * SPREAD + high).astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)
    return {
        "text": long[owner], "at": at - first[owner], "low": low, "high": high,
        "core": hashes.of(at, at + piece).view(np.int64),
        "hull": mix(hashes.of(start, last + length) + shape).view(np.int64),
    }


def _bitmap(cores: DataFrame) -> np.ndarray:
    """A bit for every value that a repeated piece's name has in its lowest bits; its size is fixed."""
    place = F.pmod("core", F.lit(BITMAP_BITS)) + 1
    rows = cores.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        out[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def _listed(bitmap: np.ndarray, core: np.ndarray) -> np.ndarray:
    place = core & (BITMAP_BITS - 1)
    return bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0


def _cell_rows(length: int, bitmap=None, with_bytes: bool = False):
    """Task function: the texts' cells, all or those that the bitmap lists, with their bytes if asked."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in chunks(texts):
                cells = text_cells(texts[lo:hi], length)
                if bitmap is None:
                    yield pa.RecordBatch.from_arrays([pa.array(cells["core"])], ["core"])
                    continue
                keep = _listed(bitmap.value, cells["core"])
                cells = {k: v[keep] for k, v in cells.items()}
                source = pa.array(cells.pop("text") + lo)
                arrays = {k: pa.array(np.ascontiguousarray(v)) for k, v in cells.items()}
                if with_bytes:
                    at, low, high = (cells[k].tolist() for k in ("at", "low", "high"))
                    parts = [texts[t][a - h : a - w + length] for t, a, w, h in zip(source.to_pylist(), at, low, high, strict=True)]
                    del arrays["at"]
                    arrays["bytes"] = pa.array(parts, pa.binary())
                else:
                    arrays = {"doc_id": batch.column("doc_id").take(source), "body": batch.column("body").take(source)} | arrays
                yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))

    return rows


def _fragments(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, RangeHash, np.ndarray]]:
    """The batch's cell stretches in chunks: row numbers, hashes and each anchor's place among them."""
    parts = batch.column("bytes").to_pylist()
    high = batch.column("high").to_numpy()
    for lo, hi in chunks(parts):
        begins = np.concatenate([[0], np.cumsum([len(p) for p in parts[lo:hi]])[:-1]])
        yield np.arange(lo, hi), RangeHash(np.frombuffer(b"".join(parts[lo:hi]), np.uint8)), begins + high[lo:hi]


def _part_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, at in _fragments(batch):
                low, high, cell = (batch.column(c).to_numpy()[row] for c in ("low", "high", "cell"))
                for part in range(SPREAD // PART):
                    first, last = part * PART, part * PART + PART - 1
                    on = (low <= last) & (high >= first)
                    a, w, h = at[on], np.maximum(low[on], first), np.minimum(high[on], last)
                    core = mix(hashes.of(a - first, a - last + length) + np.uint64(part))
                    hull = mix(hashes.of(a - h, a - w + length) + (w * SPREAD + h).astype(np.uint64) * np.uint64(BASE))
                    columns = [cell[on], np.full(on.sum(), part), core.view(np.int64), hull.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "part", "core", "hull"])

    return rows


def _window_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, at in _fragments(batch):
                low, high, cell, open_ = (batch.column(c).to_numpy()[row] for c in ("low", "high", "cell", "open"))
                for offset in range(SPREAD):
                    on = (low <= offset) & (high >= offset) & (open_ >> (offset // PART) & 1 > 0)
                    if on.any():
                        window = hashes.of(at[on] - offset, at[on] - offset + length).view(np.int64)
                        columns = [cell[on], np.full(on.sum(), offset), window]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "offset", "window"])

    return rows


def _classes(rows: DataFrame) -> DataFrame:
    """Stretches whose shared piece occurs again: ``core``, ``hull``, whether all of it is ``repeated``, and ``open``.

    A piece is open if some stretch around it is still to be settled.
    """
    hulls = saved(rows.groupBy("core", "hull").agg(F.count("*").alias("n")), "stretch-counts")
    cores = hulls.groupBy("core").agg(F.sum("n").alias("total"), (F.min("n") == 1).alias("open")).where("total > 1")
    return saved(hulls.join(cores, "core").select("core", "hull", (F.col("n") > 1).alias("repeated"), "open"), "stretch-classes")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Ranges of ``length`` windows or more that occur elsewhere: ``doc_id``, ``body``, ``start``, ``end``.

    ``docs`` has ``doc_id``, ``body`` (a hash of the text) and ``text`` as bytes.
    Ranges may overlap.
    """
    spark = docs.sparkSession
    if length < SPREAD + PART:
        raise ValueError(f"length must be at least {SPREAD + PART}")

    def broadcast_bitmap(cores: DataFrame):
        return spark.sparkContext.broadcast(_bitmap(cores))

    every = docs.select("text").mapInArrow(_cell_rows(length), "core long")
    repeated = broadcast_bitmap(every.groupBy("core").count().where("count > 1"))
    fields = "low long, high long, core long, hull long"
    cells = saved(docs.mapInArrow(_cell_rows(length, repeated), f"doc_id long, body long, at long, {fields}"), "cells")
    classes = _classes(cells)

    # One stretch of each class around open pieces, to be compared in parts.
    unsettled = broadcast_bitmap(classes.where("open").select("core"))
    stretches = docs.select("text").mapInArrow(_cell_rows(length, unsettled, True), f"{fields}, bytes binary")
    stretches = stretches.groupBy("core", "hull").agg(*[F.first(c).alias(c) for c in ("low", "high", "bytes")])
    stretches = stretches.join(classes.where("open").select("core", "hull"), ["core", "hull"], "left_semi")
    stretches = saved(stretches.withColumn("cell", F.monotonically_increasing_id()), "stretches")

    parts = saved(stretches.select("cell", "low", "high", "bytes").mapInArrow(_part_rows(length), "cell long, part long, core long, hull long"), "parts")
    settled = saved(parts.join(_classes(parts), ["core", "hull"]).select("cell", "part", "repeated", "open"), "settled-parts")
    masks = settled.where("open").groupBy("cell").agg(F.sum(F.expr("shiftleft(1L, cast(part AS int))")).alias("open"))
    windows = saved(
        stretches.select("cell", "low", "high", "bytes").join(masks, "cell").mapInArrow(_window_rows(length), "cell long, offset long, window long"),
        "windows",
    )
    again = saved(windows.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")

    # Windows of a cell start less than a window apart, so the first and the last cover all that any of them does.
    found = settled.where("repeated").select("cell", (F.col("part") * PART).alias("first"), (F.col("part") * PART + PART - 1).alias("last"))
    found = found.union(windows.join(again, "window").select("cell", F.col("offset").alias("first"), F.col("offset").alias("last")))
    found = found.groupBy("cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    found = saved(found.join(stretches.select("cell", "core", "hull"), "cell").drop("cell"), "repeated-stretches")
    whole = cells.join(classes.where("repeated"), ["core", "hull"]).select("doc_id", "body", "at", "low", "high")
    edges = (
        cells.join(found, ["core", "hull"])
        .select("doc_id", "body", "at", F.greatest("low", "first").alias("low"), F.least("high", "last").alias("high"))
    )
    return whole.union(edges).select(
        "doc_id", "body", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends")), strict=True):
            kept, at, removed, spans = [], 0, 0, 0
            for start, end in sorted(zip(starts or (), ends or (), strict=True)):
                if start > at or not spans:
                    kept.append(text[at:start])
                    spans += 1
                    removed += end - start
                    at = end
                elif end > at:
                    removed += end - at
                    at = end
            kept.append(text[at:])
            rows.append((len(text), removed, spans, b"".join(kept)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        arrays = [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    count as UTF-8 bytes, a NULL text as an empty one. The other place may lie in
    the same text, and may overlap. No string crosses texts. Repeated rows are
    copies of each other and lose what they share.

    Returns a row per document row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept`` (the remaining bytes, which may begin
    or end within a character).
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("body"), text.alias("text"))
    spans = repeated_spans(rows, length).distinct().groupBy("doc_id", "body")
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("body").alias("_body"), "spans.start", "spans.end")
    same = rows["doc_id"].eqNullSafe(spans["_doc"]) & (rows["body"] == spans["_body"])
    return (
        rows.join(spans, same, "left")
        .select("doc_id", "text", F.col("start").alias("starts"), F.col("end").alias("ends"))
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
