"""Near-duplicate documents by b-bit MinHash.

Every text is reduced to the minima of many hash functions over its word
shingles. Runs of minima (*bands*) that two texts share make them candidates.
Only the lowest two bits of each minimum are kept for the comparison: the share
of equal bit pairs, counted on packed 64-bit words and corrected for the pairs
that agree by chance, estimates the similarity and rejects clear misses. What
remains is confirmed on the full shingle sets.

Texts with the same shingle set are one class from the start, so a page copied
a million times is compared once. Within a band, members are first compared
with two of them only: the one that shares most bands with others, and one more.
What this links needs no further comparison. Members still apart are then compared
where the differences between them allow it; see :mod:`starload.llm.crowds`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.components import components
from starload.llm.crowds import crowded_pairs
from starload.llm.hashing import BASE, chunks, mix, shingle_sets
from starload.llm.scratch import saved

#: Bands and minima per band. Texts with a similarity of 0.8 share no band once in 300,000 pairs.
BANDS, ROWS = 32, 5
#: How far below the asked similarity the estimate may lie: four and a half standard deviations.
MARGIN = 0.17
_WORDS = BANDS * ROWS * 2 // 64
_SIG = [f"sig{i}" for i in range(_WORDS)]
_rng = np.random.default_rng(7)
_FLIP = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTOR = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set, one column per hash function: the smallest 32-bit hash."""
    joined = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    halves = [(joined >> np.uint64(32)).astype(np.uint32), joined.astype(np.uint32)]
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat((halves[k % 2] ^ _FLIP[k]) * _FACTOR[k], starts)
    return out


def signatures(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed two-bit signatures, both as rows of signed 64-bit numbers."""
    mixed = mix(low.astype(np.uint64) + np.uint64(BASE))
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(low), BANDS))
    for j in range(ROWS):
        keys = mix(keys * np.uint64(BASE) + mixed[:, j::ROWS])
    pairs = (mixed & np.uint64(3)).reshape(len(low), _WORDS, 32)
    packed = np.bitwise_or.reduce(pairs << (2 * np.arange(32, dtype=np.uint64)), axis=2)
    return keys.view(np.int64), packed.view(np.int64)


def _profiler(words: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hi", pa.int64()), ("set_lo", pa.int64())]
        + [(c, pa.int64()) for c in _SIG]
        + [("bands", pa.list_(pa.int64()))]
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            texts = [(t or b"") for t in batch.column(1).to_pylist()]
            for lo, hi in chunks(texts):
                sets = shingle_sets([t.lower() for t in texts[lo:hi]], words)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                names = np.zeros((len(sets), 2), np.int64)
                sig = np.zeros((len(sets), _WORDS), np.int64)
                keys = np.zeros((0, BANDS), np.int64)
                if len(full):
                    keys, sig[full] = signatures(minima([sets[i] for i in full]))
                    names[full] = [np.frombuffer(hashlib.blake2b(sets[i], digest_size=16).digest(), np.int64) for i in full]
                offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(lo, hi - lo), pa.array(sizes), pa.array(names[:, 0]), pa.array(names[:, 1])]
                    + [pa.array(np.ascontiguousarray(sig[:, i])) for i in range(_WORDS)]
                    + [pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    schema=schema,
                )

    return profile


def _estimate() -> F.Column:
    """Similarity of two packed signatures ``a.sig*`` and ``b.sig*``, corrected for chance agreement."""
    differing = F.lit(0)
    for c in _SIG:
        bits = F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    equal = 1 - differing / (BANDS * ROWS)
    return (equal - 0.25) / 0.75


def _may_match(percent: int) -> F.Column:
    """Whether the set sizes and signatures of ``a`` and ``b`` allow the asked similarity."""
    sizes = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return (100 * sizes[0] >= percent * sizes[1]) & (_estimate() >= percent / 100 - MARGIN)


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose set sizes and signatures allow the asked similarity."""
    narrow = classes.select("rep", "n_shingles", *_SIG)
    return (
        pairs.join(narrow.alias("a"), F.col("a.rep") == F.col("a_id"))
        .join(narrow.alias("b"), F.col("b.rep") == F.col("b_id"))
        .where(_may_match(percent))
        .select("a_id", "b_id", _estimate().alias("estimate"))
    )


def _confirmer(words: int, percent: int):
    schema = pa.schema([("a_id", pa.int64()), ("b_id", pa.int64())])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            keep = np.zeros(batch.num_rows, bool)
            for lo, hi in chunks([a + b for a, b in zip(left, right, strict=True)]):
                ours = shingle_sets([t.lower() for t in left[lo:hi]], words)
                theirs = shingle_sets([t.lower() for t in right[lo:hi]], words)
                for i, (a, b) in enumerate(zip(ours, theirs, strict=True), lo):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep[i] = 100 * both >= percent * (len(a) + len(b) - both)
            yield batch.select([0, 1]).filter(pa.array(keep)).cast(schema)

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the asked similarity."""
    both = pairs.join(texts.select(F.col("rep").alias("a_id"), F.col("body").alias("a_body")), "a_id").join(
        texts.select(F.col("rep").alias("b_id"), F.col("body").alias("b_body")), "b_id"
    )
    return both.select("a_id", "b_id", "a_body", "b_body").mapInArrow(_confirmer(words, percent), "a_id long, b_id long")


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with each ``rep``'s component; itself where it has no link."""
    named = groups.select(F.col("node").alias("rep"), "component")
    return members.join(named, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a similarity of at least ``percent`` per cent.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    similarity of two documents is the Jaccard similarity of their sets of
    distinct runs of ``words`` words, A-Z lower-cased; a shorter text has its
    whole word sequence as its only run. NULL, empty and blank texts have an
    empty set and are linked with nothing. Rows with a NULL ``doc_id`` are left
    out. Repeated rows count as copies and each get a row.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` that can be reached over links) and ``kept`` (whether
    the document is that one).
    """
    source = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("body"))
    fields = ", ".join(f"{c} long" for c in ["doc_id", "n_shingles", "set_hi", "set_lo", *_SIG])
    profile = saved(source.mapInArrow(_profiler(words), f"{fields}, bands array<long>"), "shingle-profiles")

    # The signature is a function of the set, so any row of a class has it.
    classes = saved(
        profile.where("n_shingles > 0")
        .groupBy("set_hi", "set_lo")
        .agg(F.min("doc_id").alias("rep"), *[F.first(c).alias(c) for c in ["n_shingles", *_SIG, "bands"]]),
        "shingle-classes",
    )
    bands = classes.select("rep", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(bands.join(sizes, "band"), "shared-bands")
    # The original of many edited copies shares more bands than any copy does, which makes it the best centre.
    reach = shared.groupBy("rep").agg(F.sum("size").alias("reach"))
    hubs = (
        shared.join(reach, "rep")
        .groupBy("band")
        .agg(F.max_by("rep", F.struct("reach", -F.col("rep"))).alias("centre"), F.min("rep").alias("low"), F.max("rep").alias("high"))
        .select("band", F.array("centre", F.when(F.col("centre") == F.col("low"), F.col("high")).otherwise(F.col("low"))).alias("hubs"))
    )
    centred = saved(hubs, "band-centres")
    stars = (
        shared.join(centred, "band")
        .select("rep", F.explode("hubs").alias("hub"))
        .where("hub <> rep")
        .select(F.least("hub", "rep").alias("a_id"), F.greatest("hub", "rep").alias("b_id"))
        .distinct()
    )
    candidates = saved(_likely(stars, classes, percent), "likely-pairs")

    # Texts of documents that occur in a band with others: the only ones a comparison can need.
    wanted = shared.select("rep").distinct()
    texts = saved(
        source.join(wanted, F.col("doc_id") == F.col("rep")).select("rep", "body").dropDuplicates(["rep"]), "shared-texts"
    )
    best = candidates.groupBy("b_id").agg(F.max_by("a_id", F.struct("estimate", -F.col("a_id"))).alias("a_id"))
    links = saved(_confirmed(best.select("a_id", "b_id"), texts, words, percent), "confirmed-links")
    groups = saved(components(links, "a_id", "b_id"), "groups")

    def apart(pairs: DataFrame) -> DataFrame:
        named = groups.select("node", "component")
        a = named.select(F.col("node").alias("a_id"), F.col("component").alias("a_group"))
        b = named.select(F.col("node").alias("b_id"), F.col("component").alias("b_group"))
        return (
            pairs.join(a, "a_id", "left")
            .join(b, "b_id", "left")
            .where(F.coalesce("a_group", "a_id") != F.coalesce("b_group", "b_id"))
            .select("a_id", "b_id")
        )

    tried = best.select("a_id", "b_id")
    more = _confirmed(apart(candidates).join(tried, ["a_id", "b_id"], "left_anti"), texts, words, percent)
    links = saved(links.union(more), "confirmed-links")
    groups = saved(components(links, "a_id", "b_id"), "groups")

    # Bands of up to three members are done. Larger ones that still have several components make up crowds, by centre.
    crowded = _grouped(shared.where("size > 3").select("band", "rep"), groups)
    split = crowded.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    centre = centred.select("band", F.get("hubs", F.lit(0)).alias("crowd"))
    members = saved(crowded.join(split, "band").join(centre, "band").select("crowd", "rep", "component").distinct(), "crowds")
    pairs = crowded_pairs(members, texts, words, percent).join(candidates.select("a_id", "b_id"), ["a_id", "b_id"], "left_anti")
    rest = _likely(pairs, classes, percent).select("a_id", "b_id")
    last = saved(_confirmed(rest, texts, words, percent), "confirmed-links")
    if not last.isEmpty():
        groups = saved(components(links.union(last), "a_id", "b_id"), "groups")

    named = saved(_grouped(classes.select("set_hi", "set_lo", "rep"), groups).drop("rep"), "class-groups")
    return (
        profile.select("doc_id", "n_shingles", "set_hi", "set_lo")
        .join(named, ["set_hi", "set_lo"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
