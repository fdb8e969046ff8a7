"""Packing tokenised documents into fixed-length training sequences by best fit decreasing.

Documents longer than a sequence are first cut into full sequences. The rests
and the shorter documents are then placed longest first, each into the open
sequence that it fills best. A segment tree over remaining capacities finds
that sequence in a few steps.

Every task packs its own rows, a bounded buffer at a time, so no document
crosses the network and memory doesn't grow with the input.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The text of the vocabulary's only special token. Its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space too long for the split's backtracking, which fails at a million characters.
LONG_RUN = 100_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{LONG_RUN},}}+")
#: Tokens that a task gathers before it packs them: 32 MB.
BUFFER_TOKENS = 1 << 23
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def byte_encoding(vocabulary: bytes):
    """The tokenizer of a rank file's contents."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding, text: str) -> np.ndarray:
    """A text's tokens as unsigned 32-bit little-endian numbers; ``END_OF_TEXT`` in it is one token."""
    ids = array("I")
    for n, part in enumerate(text.split(END_OF_TEXT)):
        if n:
            ids.append(encoding.eot_token)
        at = 0
        for run in _LONG_SPACE.finditer(part) if len(part) >= LONG_RUN else ():
            # The split leaves a run's last character to the word after it, and takes the rest whole.
            end = run.end() - (run.end() < len(part))
            ids.extend(encoding.encode_ordinary(part[at : run.start()]))
            ids.extend(encoding.encode_ordinary(part[run.start() : end]))
            at = end
        ids.extend(encoding.encode_ordinary(part[at:]))
    return np.frombuffer(ids, np.uint32).astype("<u4", copy=False)


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class OpenSequences:
    """Sequences with room left, found by remaining capacity through a segment tree."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._filled = bytearray(2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, sequence: int, room: int) -> None:
        """Offer a sequence with ``room`` tokens left; a full one is not kept."""
        if room:
            self._open[room].append(sequence)
            node = room + self._leaves
            while node and not self._filled[node]:
                self._filled[node] = 1
                node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with at least ``need`` tokens left, and its room."""
        node = need + self._leaves
        if not self._filled[node]:
            while node > 1 and (node & 1 or not self._filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._filled[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._open[room].pop()
        if not self._open[room]:
            self._filled[node] = 0
            while node > 1 and not (self._filled[node] or self._filled[node ^ 1]):
                node >>= 1
                self._filled[node] = 0
        return sequence, room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences; no piece is longer than ``size``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    spare, used = OpenSequences(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = spare.take(need)
        if found is None:
            found, used = (used, size), used + 1
        sequence[i], offset[i] = found[0], size - found[1]
        spare.put(found[0], found[1] - need)
    return sequence, offset, used


def _packer(vocabulary, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(vocabulary.value)
        # Task attempts of a partition number their sequences alike, and partitions never share a number.
        next_id = TaskContext.get().partitionId() << 32
        pieces: list[tuple[int, int, np.ndarray, int]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            lengths = np.array([len(p[2]) for p in pieces], np.int64)
            sequence, offset, used = best_fit(lengths, size)
            order = np.lexsort((offset, sequence))
            for part in np.array_split(order, max(1, int(lengths.sum()) >> 20)):
                rows = [pieces[i] for i in part.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int64()),
                        pa.array([r[1] for r in rows], pa.int64()),
                        pa.array(lengths[part]),
                        pa.array([r[2].tobytes() for r in rows], pa.binary()),
                        pa.array([r[3] for r in rows], pa.int64()),
                        pa.array(sequence[part] + next_id),
                        pa.array(offset[part]),
                    ],
                    schema=_SCHEMA,
                )
            next_id += used
            pieces.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(encoding, text.as_py() or ""), np.uint32(end_id))
                pieces += [(doc_id, at, ids[at : at + size], len(ids)) for at in range(0, len(ids), size)]
                held += len(ids)
                if held >= BUFFER_TOKENS:
                    yield from packed()
                    held = 0
        if pieces:
            yield from packed()

    return pack


def packed_sequences(docs: DataFrame, size: int = 2048, end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its tokens and ``end_id``; a NULL or empty text is ``end_id``
    alone. Rows are packed as they come: a repeated row is packed again, a NULL
    ``doc_id`` stays NULL.

    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence. Pieces of a sequence
    follow each other without gaps, and each token lies in exactly one piece.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    return docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)").mapInArrow(
        _packer(vocabulary, size, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
