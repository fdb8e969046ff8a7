"""Pairs in a crowd of near copies that can be similar enough, found by what sets the copies apart.

Thousands of edited copies of one page share most of their shingles, so whatever
they have in common makes all of them candidates for each other. What each copy
has beyond a common *centre*, its additions, tells them apart. If two copies are
similar enough, the sizes of their additions and omissions say how many additions
they must share at least. If that is one or more, a join on the rarest additions
finds the pair. Only pairs for which it may be none are listed by their sizes alone.

The centre may be any set, so a sample of the crowd is enough to choose it: the
choice changes how many pairs are compared, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.hashing import chunks, shingle_sets
from starload.llm.scratch import saved

#: Members whose majority makes a crowd's centre.
CENTRE_SAMPLE = 33
_HASHES = pa.list_(pa.int64())


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64)))


def _shingler(words: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in batch.column(1).to_pylist()]
            for lo, hi in chunks(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), _lists(shingle_sets(texts[lo:hi], words))], ["crowd", "shingles"]
                )

    return shingle


def _comparer(words: int):
    names = ["crowd", "rep", "component", "size", "added", "omitted", "additions"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in batch.column(3).to_pylist()]
            for lo, hi in chunks(texts):
                sets = shingle_sets(texts[lo:hi], words)
                centres = [np.asarray(c.values).view(np.uint64) for c in batch.column(4).slice(lo, hi - lo)]
                additions = [np.setdiff1d(s, c, assume_unique=True) for s, c in zip(sets, centres, strict=True)]
                sizes = np.array([[len(s), len(a), len(c)] for s, a, c in zip(sets, additions, centres, strict=True)], np.int64)
                omitted = sizes[:, 2] - (sizes[:, 0] - sizes[:, 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(lo, hi - lo) for i in range(3)]
                    + [pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(omitted), _lists(additions)],
                    names,
                )

    return compare


def centres(members: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The shingles that more than half of a sample of each crowd has: ``crowd`` and ``centre``."""
    order = Window.partitionBy("crowd").orderBy(F.xxhash64("rep"), "rep")
    sample = members.select("crowd", "rep", F.row_number().over(order).alias("n")).where(F.col("n") <= CENTRE_SAMPLE)
    shingles = sample.join(texts, "rep").select("crowd", "body").mapInArrow(_shingler(words), "crowd long, shingles array<long>")
    sizes = sample.groupBy("crowd").agg(F.max("n").alias("sampled"))
    return (
        shingles.select("crowd", F.explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .agg(F.count("*").alias("n"))
        .join(sizes, "crowd")
        .groupBy("crowd")
        .agg(F.collect_list(F.when(2 * F.col("n") > F.col("sampled"), F.col("shingle"))).alias("centre"))
    )


def _can_match(percent: int, additions: Column) -> Column:
    """Whether ``a`` and ``b`` can be similar enough if this many ``additions`` are in one of them only."""
    apart = additions + F.abs(F.col("a.omitted") - F.col("b.omitted"))
    return (100 + percent) * apart <= (100 - percent) * (F.col("a.size") + F.col("b.size"))


def _rarest_additions(apart: DataFrame, percent: int) -> DataFrame:
    """The additions by which a member meets all others that can match it: one row each.

    A match lacks at most ``100 - percent`` per cent of a member's shingles. So one
    more than that, taken from its rarest additions, always hold a common one.
    Additions that no other member has take up places but need no comparison.
    """
    listed = apart.select("crowd", "rep", F.explode("additions").alias("addition"))
    common = listed.groupBy("crowd", "addition").agg(F.count("*").alias("holders")).where("holders > 1")
    member = Window.partitionBy("crowd", "rep")
    ranked = listed.join(common, ["crowd", "addition"]).select(
        "*",
        F.row_number().over(member.orderBy("holders", "addition")).alias("place"),
        F.count("*").over(member).alias("in_common"),
    )
    places = F.floor((100 - percent) * F.col("size") / 100) + 1
    return (
        ranked.join(apart.drop("additions"), ["crowd", "rep"])
        .where(F.col("added") - F.col("in_common") + F.col("place") <= places)
        .select("crowd", "rep", "component", "size", "added", "omitted", "addition")
    )


def crowded_pairs(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs ``(a_id, b_id)`` of a crowd that can have a similarity of ``percent`` per cent.

    ``members`` holds ``crowd``, ``rep`` and ``component``, once each, and ``texts``
    the ``body`` of every ``rep``. Pairs of one component are left out.
    """
    placed = members.join(texts, "rep").join(centres(members, texts, words), "crowd")
    apart = saved(
        placed.select("crowd", "rep", "component", "body", "centre").mapInArrow(
            _comparer(words),
            "crowd long, rep long, component long, size long, added long, omitted long, additions array<long>",
        ),
        "crowd-members",
    )
    others = (F.col("a.component") != F.col("b.component")) & (F.col("a.rep") < F.col("b.rep"))
    pair = [F.col("a.rep").alias("a_id"), F.col("b.rep").alias("b_id")]

    by_addition = _rarest_additions(apart, percent)
    same = (F.col("a.crowd") == F.col("b.crowd")) & (F.col("a.addition") == F.col("b.addition"))
    all_shared = _can_match(percent, F.abs(F.col("a.added") - F.col("b.added")))
    sharing = by_addition.alias("a").join(by_addition.alias("b"), same & others & all_shared).select(*pair)

    # Few different sizes stand for many members, so sizes are compared first and members listed after.
    shape = ["crowd", "size", "added", "omitted"]
    none_shared = _can_match(percent, F.col("a.added") + F.col("b.added"))
    shapes = apart.groupBy(*shape).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    fitting = (
        shapes.alias("a")
        .join(shapes.alias("b"), (F.col("a.crowd") == F.col("b.crowd")) & none_shared)
        .where((F.col("a.low") != F.col("b.high")) | (F.col("a.high") != F.col("b.low")))
        .select(*[F.col(f"a.{c}").alias(c) for c in shape], *[F.col(f"b.{c}").alias(f"b_{c}") for c in shape[1:]])
    )
    first = apart.drop("additions").join(fitting, shape).alias("a")
    match = (F.col("a.crowd") == F.col("b.crowd")) & others
    for c in shape[1:]:
        match &= F.col(f"a.b_{c}") == F.col(f"b.{c}")
    return sharing.union(first.join(apart.drop("additions").alias("b"), match).select(*pair)).distinct()
