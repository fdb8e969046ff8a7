"""Finding benchmark passages in documents, small edits included.

A passage with at most ``k`` edits that is cut into ``k + 1`` pieces keeps at
least one piece unchanged. So one automaton looks for the pieces of all items
at once, and only around a hit the edit distance of the whole item is computed,
bit-parallel: one machine word step per character covers the whole item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of items that one scan of the documents looks for; more items take more scans.
BLOCK_CHARS = 1 << 22
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
)


def lowered(text: str) -> str:
    """Lower case, character by character, so that positions stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length that cover the text, each with its start."""
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where the first such part ends.

    Myers' algorithm: bit ``i`` of ``up`` and ``down`` says whether the distance
    rises or falls from row ``i`` to the next in the current column.
    """
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if score < best[0]:
            best = score, end
    return best


def searcher(items: list[tuple[int, str]], error_rate: float) -> Callable[[str], Iterator[tuple[int, int, int, int]]]:
    """A function that yields item, distance, start and end of every item found in a lower-cased text."""
    import ahocorasick

    tree = ahocorasick.Automaton()
    wanted: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for n, (_, text) in enumerate(items):
        for start, piece in pieces(text, int(len(text) * error_rate)):
            wanted[piece].append((n, start))
    for piece, places in wanted.items():
        tree.add_word(piece, (len(piece), places))
    tree.make_automaton()

    def matches(text: str) -> Iterator[tuple[int, int, int, int]]:
        around: dict[int, set[int]] = defaultdict(set)
        for last, (size, places) in tree.iter(text):
            for n, start in places:
                around[n].add(last + 1 - size - start)
        for n, begins in around.items():
            item_id, item = items[n]
            errors = int(len(item) * error_rate)
            done, found = -1, None
            for begin in sorted(begins):
                if begin <= done:
                    continue
                # Hits of the same passage begin at most ``errors`` apart; one window covers them.
                done = begin + errors
                low = max(0, begin - errors)
                window = text[low : done + len(item) + errors]
                distance, end = closest(item, window)
                if distance <= errors and (found is None or distance < found[0]):
                    back = closest(item[::-1], window[:end][::-1])[1]
                    found = distance, low + end - back, low + end
            if found:
                yield item_id, *found

    return matches


def _finder(items, error_rate: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = searcher(items.value, error_rate)
        for batch in batches:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                if text.is_valid
                for match in matches(lowered(text.as_py()))
            ]
            columns = list(zip(*rows, strict=True)) or [()] * len(_SCHEMA)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)

    return find


def _dropper(items, error_rate: float, text_column: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = searcher(items.value, error_rate)
        for batch in batches:
            texts = batch.column(text_column)
            clean = [not t.is_valid or next(matches(lowered(t.as_py())), None) is None for t in texts]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return drop


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, lower-cased; empty ones are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text <> ''").distinct().toLocalIterator():
        block.append((row.item_id, lowered(row.text)))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """Where documents hold a benchmark item with at most ``error_rate`` edits per character.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Upper and lower case count as equal.
    Returns a row per document row and item found: ``doc_id``, ``item_id``,
    ``distance`` of the closest place, and that place as ``start`` and ``end`` in
    characters. NULL texts hold nothing; NULL or empty items are never found.
    """
    spark = docs.sparkSession
    source = docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    found = spark.createDataFrame([], "doc_id long, item_id long, distance int, start long, end long")
    for block in _blocks(benchmark):
        scan = source.mapInArrow(_finder(spark.sparkContext.broadcast(block), error_rate), found.schema)
        found = found.union(scan)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns.

    Each row is decided by its own text, so neither a missing ``doc_id`` nor one
    that other rows share matters. NULL and empty texts are kept.
    """
    send, text_column = docs.sparkSession.sparkContext.broadcast, docs.columns.index("text")
    for block in _blocks(benchmark):
        docs = docs.mapInArrow(_dropper(send(block), error_rate, text_column), docs.schema)
    return docs
