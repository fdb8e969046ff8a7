"""Exact token counts of every prefix of a text, stored once and looked up from then on.

Byte-pair encoding has a property that makes this cheap: take the last token
off a word's encoding, and what remains is the encoding of the shorter prefix.
So a word's prefixes are solved from left to right. The last token of a prefix
is the only vocabulary entry that ends there and may follow the last token of
the prefix before it, and the count is one more than that prefix's count.

Truncating a text, or finding how much of it fits a budget, is then a lookup
in the stored counts instead of another encoding; see :func:`tokens_before` and
:func:`longest_within`.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.hashing import chunks
from starload.llm.packing import END_OF_TEXT, SPLIT, read_vocabulary

_WORDS = regex.compile(SPLIT)
#: All characters below these are assigned.
_HIGH = re.compile("[\u0378-\U0010ffff]")
_SPACES = regex.compile(r"\s{2,}+")
#: Contractions are words of their own only when complete: two characters of them are two words.
_CONTRACTIONS = ("'re", "'ve", "'ll")
#: Words and token pairs that a task remembers. Beyond these numbers it forgets the oldest, with the same results.
KNOWN_WORDS, KNOWN_PAIRS, KNOWN_LENGTH = 1 << 17, 1 << 18, 40
#: Stands for the token before a word's first one.
_START = (1 << 16) - 1


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters without a class in Python's tables, which libraries may class differently."""
    free = [c for c in range(0x80, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    starts = [c for c, before in zip(free, [-1, *free], strict=False) if c != before + 1]
    ends = [c for c, after in zip(free, [*free[1:], -1], strict=True) if c != after - 1]
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True)) + "]")


def has_unassigned(text: str) -> bool:
    """Whether a text holds characters that libraries may split differently."""
    return not text.isascii() and _HIGH.search(text) is not None and _unassigned().search(text) is not None


def split_words(text: str) -> list[str]:
    """The words that the vocabulary encodes one by one."""
    if has_unassigned(text):
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return _WORDS.findall(text)


class PrefixCounter:
    """Token counts of all prefixes under one byte-pair vocabulary, given as a rank file's contents."""

    def __init__(self, vocabulary: bytes):
        import ahocorasick

        lines = map(bytes.split, vocabulary.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {_START: b""}
        self._endings = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._endings.add_word(token.decode("latin-1"), (len(token), rank))
        self._endings.make_automaton()
        self._follows: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short word, by merging the lowest-ranked pair until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self._ranks.get(a + b, sys.maxsize) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == sys.maxsize:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stays_apart(self, before: int, token: int) -> bool:
        """Whether the two tokens are still two when encoded together."""
        first, second = self._tokens[before], self._tokens[token]
        return self.merged(first + second) == ([first, second] if first else [second])

    def _solve(self, word: str) -> bytes:
        data = word.encode()
        counts, last, follows, done = [0], [_START], self._follows, -1
        for end, (size, token) in self._endings.iter(data.decode("latin-1")):
            if end == done:
                continue
            start = end + 1 - size
            pair = last[start] << 16 | token
            fits = follows.get(pair)
            if fits is None:
                if len(follows) >= KNOWN_PAIRS:
                    follows.clear()
                fits = follows[pair] = self._stays_apart(last[start], token)
            if fits:
                counts.append(counts[start] + 1)
                last.append(token)
                done = end
        if word in _CONTRACTIONS:
            counts[2] = 2
        if len(data) > len(word):
            ends = accumulate(len(c.encode()) for c in word)
            return array("i", [counts[end] for end in ends]).tobytes()
        return array("i", counts[1:]).tobytes()

    def _word(self, word: str) -> bytes:
        """A word's counts as 32-bit numbers, which join faster and take less room than arrays."""
        known = self._known.get(word)
        if known is None:
            known = self._older.get(word) or self._solve(word)
            if len(word) <= KNOWN_LENGTH:
                if len(self._known) >= KNOWN_WORDS:
                    self._older, self._known = self._known, {}
                self._known[word] = known
        return known

    def _ordinary(self, text: str) -> np.ndarray:
        """Counts of a text without special tokens."""
        if not text:
            return np.zeros(0, np.int32)
        words = [self._word(w) for w in split_words(text)]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) // 4
        counts = np.frombuffer(bytearray().join(words), np.int32)
        totals = counts[np.cumsum(sizes) - 1]
        counts += np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes)
        # White space before a word gives its last character to that word, but a prefix that ends there keeps it.
        for run in _SPACES.finditer(text):
            if run.end() < len(text):
                before = counts[run.start() - 1] if run.start() else 0
                counts[run.end() - 1] = before + np.frombuffer(self._word(run.group()), np.int32)[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:1]``, ``text[:2]`` and so on up to the whole text."""
        parts = text.split(END_OF_TEXT)
        if len(parts) == 1:
            return self._ordinary(text)
        out, total = [], 0
        for n, part in enumerate(parts, 1):
            # A special token counts as ordinary text until its last character completes it.
            counts = self._ordinary(part + END_OF_TEXT[:-1] if n < len(parts) else part) + np.int32(total)
            out.append(counts)
            if n < len(parts):
                own = self._ordinary(part)
                total += int(own[-1]) + 1 if len(own) else 1
                out.append(np.array([total], np.int32))
        return np.concatenate(out)


@lru_cache(maxsize=1)
def _shared_counter(vocabulary: bytes) -> PrefixCounter:
    """A worker process keeps what it knows from one task to the next."""
    return PrefixCounter(vocabulary)


def _counter(vocabulary):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("counts", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _shared_counter(vocabulary.value)
        for batch in batches:
            data = [t or b"" for t in batch.column(1).to_pylist()]
            for lo, hi in chunks(data):
                found = [counter.counts(t.decode()) for t in data[lo:hi]]
                offsets = np.concatenate([[0], np.cumsum([len(c) for c in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(lo, hi - lo),
                        pa.array([len(t) for t in data[lo:hi]], pa.int64()),
                        pa.array([int(c[-1]) if len(c) else 0 for c in found], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                    ],
                    schema=schema,
                )

    return count


def prefix_token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every prefix of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Tokens
    are those of the byte-level vocabulary in ``tokenizer_dir``, which defaults
    to the environment's ``TOKENIZER_DIR``; the text of its special token is one
    token. Nothing is added at the beginning or end.

    Returns a row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens`` of the whole text, and ``counts``, whose element ``i`` (from 1)
    is the number of tokens of the text's first ``i`` characters. NULL and empty
    texts have no prefixes and no tokens. Repeated rows are counted each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return source.mapInArrow(_counter(vocabulary), "doc_id long, n_bytes long, n_tokens long, counts array<int>")


def tokens_before(counts: Column | str, n_chars: Column | int) -> Column:
    """Tokens of a text cut to its first ``n_chars`` characters; a shorter text is taken whole."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    at = F.least(F.size(counts), F.lit(n_chars) if isinstance(n_chars, int) else n_chars)
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0)


def longest_within(counts: Column | str, budget: Column | int) -> Column:
    """Characters of a text's longest prefix that has at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, when its last
    characters complete a longer token. So the last count within the budget decides.
    """
    counts = F.col(counts) if isinstance(counts, str) else counts
    fits = F.transform(counts, lambda n: n <= budget)
    return (F.size(fits) + 1 - F.array_position(F.reverse(fits), True)) * F.array_contains(fits, True).cast("int")
