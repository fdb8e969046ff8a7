"""How the tokens of two tokenizers overlap, text by text and over the whole corpus.

Both tokenizers cut the same bytes, so the union of their cuts gives pieces that
each lie in one token of either side: these are the links. Where both cut, a
group of tokens ends. A table of links says which tokens of one vocabulary can
start from which of another, for example when a model gets a new tokenizer.

Inside a task all work is on Arrow columns. A block of documents is one pair of
list columns. Their flattened values, the parent of each value and sums that
restart with each document give the document and end of every token, and a hash
join on these places gives the links. Each block counts its own id pairs, Spark
adds up the counts, and every block gets back those of its own pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.hashing import chunks
from starload.llm.packing import LONG_RUN, byte_encoding, read_vocabulary
from starload.llm.prefix_tokens import has_unassigned
from starload.llm.scratch import saved

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text bytes that are aligned at once, unless a single text is longer.
BLOCK_BYTES = 1 << 21
_IDS = pa.list_(pa.int32())
#: Both vocabularies have fewer than 65,536 ids, so tables keep them in 16 bits.
_ZSTD = pa.Codec("zstd", compression_level=1)
_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
_BLOCK_SCHEMA = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("ids", pa.binary()), ("pairs", _PAIRS)]
)
_TOTALS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class ByteTokens:
    """A byte-level vocabulary; the texts of its special tokens are ordinary text."""

    def __init__(self, ranks: bytes, description: str):
        self._fast = byte_encoding(ranks)
        self._description = description
        self._exact = None
        self.tokens = pa.array([self._fast.decode_single_token_bytes(i) for i in range(self._fast.n_vocab)], pa.large_binary())

    def _ids(self, text: str) -> np.ndarray:
        if len(text) < LONG_RUN and not has_unassigned(text):
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        # The fast library fails on very long white space, and may know other characters.
        if self._exact is None:
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_str(self._description)
            self._exact.encode_special_tokens = True
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.int32)

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._ids(" " + t) for t in texts], _IDS)


class PieceTokens:
    """A vocabulary of pieces with byte fallback, which puts a blank before each text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        pieces = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, self._model.id_to_piece(list(ids)), strict=True)
        ]
        self.tokens = pa.array(pieces, pa.large_binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._model.encode(texts, num_threads=1), _IDS)


def _packed(a: pa.ListArray, b: pa.ListArray) -> pa.Array:
    """Each document's ids of both sides as compressed 16-bit numbers, which saves disk and network."""
    sides = [(ids.offsets.to_pylist(), ids.flatten().to_numpy().astype("<u2")) for ids in (a, b)]
    rows = range(len(a))
    return pa.array(
        [_ZSTD.compress(b"".join(flat[at[i] : at[i + 1]].tobytes() for at, flat in sides), asbytes=True) for i in rows], pa.binary()
    )


def _unpacked(docs: pa.Table) -> tuple[pa.ListArray, pa.ListArray]:
    """The ids of both sides as read from a table."""
    n_a, n_b = docs["n_a"].to_numpy(), docs["n_b"].to_numpy()
    data = [
        np.frombuffer(_ZSTD.decompress(packed, int(size) * 2, asbytes=True), "<u2").astype(np.int32)
        for packed, size in zip(docs["ids"].to_pylist(), n_a + n_b, strict=True)
    ]
    sides = [d[:n] for d, n in zip(data, n_a, strict=True)], [d[n:] for d, n in zip(data, n_a, strict=True)]
    return pa.array(sides[0], _IDS), pa.array(sides[1], _IDS)


def _ends(ids: pa.ListArray, sizes: pa.Array, side: str) -> pa.Table:
    """The tokens of a list column: where each ends, as document and byte in one number, and its id."""
    flat, parents = ids.flatten(), pc.list_parent_indices(ids)
    upto = pc.cumulative_sum(sizes.take(flat))
    # What the documents before this one add up to is taken off again, so that sums restart.
    before = pa.concat_arrays([pa.array([0], pa.int64()), upto]).take(ids.offsets.slice(0, len(ids)))
    ends = pc.subtract(upto, before.take(parents))
    return pa.table({"place": pc.bit_wise_or(pc.shift_left(parents.cast(pa.int64()), 32), ends), side: flat})


def links(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Table:
    """One row per pair of overlapping tokens, in text order: ``doc``, ``a``, ``b``, ``a_ends`` and ``b_ends``.

    Both sides must cover the same bytes in every document. The last two columns
    tell whether this link is the last one of its token.
    """
    both = _ends(a, a_sizes, "a").join(_ends(b, b_sizes, "b"), "place", join_type="full outer", use_threads=False)
    both = both.sort_by("place")
    return pa.table(
        {
            "doc": pc.shift_right(both["place"], 32),
            "a": pc.fill_null_backward(both["a"]),
            "b": pc.fill_null_backward(both["b"]),
            "a_ends": pc.is_valid(both["a"]),
            "b_ends": pc.is_valid(both["b"]),
        }
    )


def _covers(ids: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether each document's tokens, put together, are a blank and its text."""
    joined = tokens.take(ids.flatten())
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    bounds = ends[ids.offsets.to_numpy()].tolist()
    return np.array([data[lo:hi] == b" " + t for lo, hi, t in zip(bounds, bounds[1:], texts, strict=False)], bool)


def _sizes(tokens: pa.Array) -> pa.Array:
    return pc.binary_length(tokens).cast(pa.int64())


def _encoder(ranks, description, model):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ours, theirs = ByteTokens(ranks.value, description.value), PieceTokens(model.value)
        a_sizes, b_sizes = _sizes(ours.tokens), _sizes(theirs.tokens)
        # Attempts of one task number their blocks alike, and tasks never share a number.
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data = [t or b"" for t in batch.column(1).to_pylist()]
            for lo, hi in chunks(data, BLOCK_BYTES):
                texts = [t.decode() for t in data[lo:hi]]
                a, b = ours.encode(texts), theirs.encode(texts)
                usable = _covers(a, ours.tokens, data[lo:hi]) & _covers(b, theirs.tokens, data[lo:hi])
                usable = pa.array(usable & np.array([len(t) > 0 for t in texts], bool))
                nothing = pa.scalar([], _IDS)
                a, b = pc.if_else(usable, a, nothing), pc.if_else(usable, b, nothing)
                counted = links(a, b, a_sizes, b_sizes).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
                pairs = pa.StructArray.from_arrays(
                    [counted[c].combine_chunks() for c in ("a", "b", "count_all")], fields=list(_PAIRS.value_type)
                )
                # The block's first document carries its pairs.
                offsets = pa.array([0] + [len(pairs)] * (hi - lo), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(hi - lo, block)),
                        batch.column(0).slice(lo, hi - lo),
                        pc.list_value_length(a).cast(pa.int64()),
                        pc.list_value_length(b).cast(pa.int64()),
                        _packed(a, b),
                        pa.ListArray.from_arrays(offsets, pairs).cast(_PAIRS),
                    ],
                    schema=_BLOCK_SCHEMA,
                )
                block += 1

    return encode


def _joined(ids: pa.Array, ends: pa.Array, group_ends: pa.Array) -> pa.Array:
    """The ids of each group's tokens as text, joined by commas."""
    upto = pc.cumulative_sum(ends.cast(pa.int32())).filter(group_ends)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), upto])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids.filter(ends).cast(pa.string())), ",")


def _describer(a_sizes: pa.Array, b_sizes: pa.Array, schema: pa.Schema):
    def describe(docs: pa.Table, counts: pa.Table) -> pa.Table:
        a, b = _unpacked(docs)
        found = links(a, b, a_sizes, b_sizes)
        doc, ours, theirs, a_ends, b_ends = (found[c].combine_chunks() for c in ("doc", "a", "b", "a_ends", "b_ends"))
        cuts = pc.and_(a_ends, b_ends)
        groups = pc.binary_join_element_wise(_joined(ours, a_ends, cuts), _joined(theirs, b_ends, cuts), "|")
        n_groups = np.bincount(doc.filter(cuts).to_numpy(), minlength=len(docs))
        per_doc = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32()), groups)

        known = pa.table({"doc": doc, "a": ours, "b": theirs}).join(
            counts.select(["a", "b", "n", "best"]), ["a", "b"], join_type="inner", use_threads=False
        )
        sums = known.group_by("doc", use_threads=False).aggregate([("n", "sum"), ("best", "sum")])
        count_sum, n_best = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
        count_sum[sums["doc"].to_numpy()] = sums["n_sum"].to_numpy()
        n_best[sums["doc"].to_numpy()] = sums["best_sum"].to_numpy()
        return pa.Table.from_arrays(
            [
                docs["doc_id"],
                docs["n_a"],
                docs["n_b"],
                pa.array(n_groups, pa.int64()),
                pa.array(np.bincount(doc.to_numpy(), minlength=len(docs)), pa.int64()),
                pa.array(n_best),
                pa.array(count_sum),
                pc.binary_join(per_doc, ";"),
            ],
            schema=schema,
        )

    return describe


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and one of pieces (B) in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A encodes
    a blank and the text, B puts the blank there itself. The vocabularies are
    read from ``tokenizer_dir``, by default the environment's ``TOKENIZER_DIR``.
    Texts that are NULL or empty, or that a side's tokens don't reproduce byte
    by byte, have no tokens and only zeros.

    Returns a row per row of ``docs``: ``doc_id``; the numbers of tokens ``n_a``
    and ``n_b``, of groups and of links; ``count_sum``, over its links, of how many
    links of all texts join the same two ids; ``n_best``, its links that no other
    id of A surpasses for their id of B; and ``groups``, the ids of each group as
    ``a1,a2|b1`` joined by semicolons. Repeated rows count each.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
        description = file.read()
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
        model = file.read()
    ranks = read_vocabulary(folder)
    send = spark.sparkContext.broadcast
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    encoded = saved(
        source.mapInArrow(
            _encoder(send(ranks), send(description), send(model)),
            "block long, doc_id long, n_a long, n_b long, ids binary, pairs array<struct<a: int, b: int, n: long>>",
        ),
        "token-blocks",
    )

    listed = encoded.select(F.col("block").alias("in_block"), F.inline("pairs"))
    counts = saved(listed.groupBy("a", "b").agg(F.sum("n").alias("n")), "token-links")
    highest = counts.groupBy("b").agg(F.max("n").alias("top"))
    ranked = counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("top")).cast("long").alias("best"))
    known = listed.drop("n").join(ranked, ["a", "b"]).select("in_block", "a", "b", "n", "best")

    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in _TOTALS], ("groups", pa.string())])
    describe = _describer(_sizes(ByteTokens(ranks, description).tokens), _sizes(PieceTokens(model).tokens), schema)
    return (
        encoded.select("block", "doc_id", "n_a", "n_b", "ids")
        .groupBy("block")
        .cogroup(known.groupBy("in_block"))
        .applyInArrow(describe, ", ".join(["doc_id long", *[f"{c} long" for c in _TOTALS], "groups string"]))
    )
