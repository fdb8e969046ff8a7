"""Formatting conversations for training, with shared beginnings stored once.

Conversations that begin with the same turns form a tree. Its tokens are written
depth-first as one stream, each turn once. A branch says where its own tokens
lie and which earlier ranges they attend to, so every conversation can be
trained on, and read back, as if it stood alone.

The order comes from sorting conversations by their turns: each one then follows
the one that it shares most with, and owns the turns that no earlier one has.
Sorting, joins and sums are spread over the cluster, also for a single tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.packing import byte_encoding, read_vocabulary, token_ids
from starload.llm.scratch import saved

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What a text could use to fake a turn, here or in another common template.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>)")


def escape(text: str) -> str:
    """Put a backslash into every control string, and one more where some stand already."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every turn after all turns up to it; ``path`` lists a conversation's names at its last turn."""
    conversation, name, path, depth = object(), b"", [], 0
    held: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.string(), pa.string(), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        names = ["conv_id", "depth", "node", "role", "text", "path"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if conv_id != conversation:
                if held:
                    held[-1] = (*held[-1][:5], b"".join(path))
                conversation, name, path, depth = conv_id, b"", [], 0
            own = f"{len(role)} {role}{text}".encode()
            name = hashlib.blake2b(name + own, digest_size=16).digest()
            path.append(name[:8])
            held.append((conv_id, depth, name, role, text, None))
            depth += 1
        yield batch_of(held[:-1])
        held = held[-1:]
    if held:
        held[-1] = (*held[-1][:5], b"".join(path))
        yield batch_of(held)


def _encoder(vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, at = byte_encoding(vocabulary.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            columns: dict[str, list] = {k: [] for k in ("ids", "loss_start", "loss_end", "at", "length")}
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                pieces = [TURN + escape(role) + TEXT, escape(text), END]
                ids = [token_ids(encoding, p) for p in pieces]
                head, size = len(ids[0]), sum(map(len, ids))
                trained = (head, head + len(ids[1])) if role == "assistant" else (0, 0)
                row = np.concatenate(ids).tobytes(), *trained, at, size
                for column, value in zip(columns.values(), row, strict=True):
                    column.append(value)
                at += size
            arrays = [batch.column("node"), batch.column("depth"), pa.array(columns.pop("ids"), pa.binary())]
            arrays += [pa.array(c, pa.int64()) for c in columns.values()]
            arrays.append(pa.array([part] * batch.num_rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(arrays, ["node", "depth", "ids", *columns, "part"])

    return encode


class ChatTree:
    """The formatted conversations.

    ``stream`` has a row per distinct turn in its place: ``node``, ``start`` and
    ``length`` in the token stream, ``ids`` (unsigned 32-bit little-endian) and
    the range ``loss_start`` to ``loss_end`` of its tokens to train on.
    ``paths`` has a row per conversation and turn: ``conv_id``, ``depth``,
    ``node``, ``start``, ``length`` and ``position``, the position id of the
    turn's first token.
    """

    def __init__(self, stream: DataFrame, paths: DataFrame, vocabulary):
        self.stream, self.paths, self._vocabulary = stream, paths, vocabulary

    def branches(self) -> DataFrame:
        """Per conversation, the stream ranges that make it up, as ``attends``: merged, in order of position.

        A token attends to all that comes before it in these ranges.
        """
        turns = Window.partitionBy("conv_id").orderBy("depth")
        gap = F.col("start") != F.coalesce(F.lag(F.col("start") + F.col("length")).over(turns), F.lit(-1))
        ranges = (
            self.paths.withColumn("run", F.sum(gap.cast("int")).over(turns))
            .groupBy("conv_id", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
        )
        attends = F.transform(F.array_sort(F.collect_list(F.struct("run", "start", "end"))), lambda r: F.struct(r["start"], r["end"]))
        return ranges.groupBy("conv_id").agg(attends.alias("attends"))

    def read_back(self) -> DataFrame:
        """Every conversation's turns, decoded from the stream.

        Returns ``conv_id``, ``depth``, ``role``, ``text``, ``trained`` (the text
        under the loss mask) and ``formatted_chars`` of each turn.
        """
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoding = byte_encoding(vocabulary.value)
            for batch in batches:
                rows = []
                for _, raw, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    ids = np.frombuffer(raw, "<u4").tolist()
                    turn = encoding.decode(ids)
                    role, _, text = turn[len(TURN) : -len(END)].partition(TEXT)
                    rows.append((unescape(role), unescape(text), unescape(encoding.decode(ids[start:end])), len(turn)))
                columns = list(zip(*rows, strict=True)) or [()] * 4
                arrays = [pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int64()], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["node", "role", "text", "trained", "formatted_chars"])

        turns = saved(
            self.stream.select("node", "ids", "loss_start", "loss_end").mapInArrow(
                decode, "node binary, role string, text string, trained string, formatted_chars long"
            ),
            "decoded-turns",
        )
        return self.paths.select("conv_id", "depth", "node").join(turns, "node").drop("node")


def _running(column: str, *order: str) -> Column:
    return F.sum(column).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))


def chat_tree(turns: DataFrame, tokenizer_dir: str | None = None) -> ChatTree:
    """Format all conversations of ``turns`` as one token stream with shared beginnings.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, then role and text, and repeated
    rows stay. A NULL text or role is an empty one. Rows with a NULL ``conv_id``
    belong to no conversation and are left out. Only the role ``assistant`` is
    trained on.
    """
    vocabulary = turns.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    named = saved(
        ordered.select("conv_id", "role", "text").mapInArrow(
            _chained, "conv_id long, depth int, node binary, role string, text string, path binary"
        ),
        "named-turns",
    )
    ends = named.where("path IS NOT NULL").select("conv_id", "path")
    ranks = saved(
        ends.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", F.monotonically_increasing_id().alias("rank")),
        "ranked-conversations",
    )
    nodes = named.join(ranks, "conv_id").groupBy("node").agg(
        F.min("rank").alias("rank"), *[F.first(c).alias(c) for c in ("depth", "role", "text")]
    )
    encoded = saved(
        nodes.repartitionByRange("rank", "depth")
        .sortWithinPartitions("rank", "depth")
        .mapInArrow(
            _encoder(vocabulary),
            "node binary, depth int, ids binary, loss_start long, loss_end long, at long, length long, part int",
        ),
        "encoded-turns",
    )
    # One row per partition: where it begins in the stream.
    sums = encoded.groupBy("part").agg(F.sum("length").alias("size"))
    begins = sums.select("part", F.coalesce(_running("size", "part"), F.lit(0)).alias("begin"))
    stream = encoded.join(F.broadcast(begins), "part").select(
        "node", (F.col("begin") + F.col("at")).alias("start"), "length", "ids", "loss_start", "loss_end"
    )
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    paths = (
        named.select("conv_id", "depth", "node")
        .join(stream.select("node", "start", "length"), "node")
        .withColumn("position", F.coalesce(F.sum("length").over(before), F.lit(0)))
    )
    return ChatTree(stream, paths, vocabulary)
