"""Find passages of benchmark items in documents.

An item stands for its windows of ten consecutive words; a shorter item is one
window. The search is Wu and Manber's for many patterns, with words in place of
letters: a table over hashed pairs of words tells how far the search may jump,
a zero jump leads to the windows that end in the pair, and their words are then
compared with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices, text_bytes
from fleetlake.llm.words import LOWER, Words, find_words, mix

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents; a larger benchmark takes more passes.
BLOCK_CHARS = 4_000_000
#: Words that one search position covers; many positions advance together.
STRIDE = 256


@dataclass
class Patterns:
    """Windows of equal length: their words, items and texts, ordered by the hash of their last pair."""

    length: int
    words: np.ndarray
    items: list[str | None]
    texts: list[bytes]
    jumps: np.ndarray
    buckets: np.ndarray


def _spelled(data: np.ndarray, words: Words, start: int, stop: int) -> bytes:
    """Lower-case words of a text with one blank between them."""
    low = LOWER[data[words.starts[start] : words.ends[stop - 1]]]
    base = words.starts[start]
    return b" ".join(low[a - base : b - base].tobytes() for a, b in zip(words.starts[start:stop], words.ends[start:stop]))


def _pair(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    return (mix(left * np.uint64(3) + right) & np.uint64(size - 1)).astype(np.int64)


def _ending(words: np.ndarray, at: np.ndarray, length: int, size: int) -> np.ndarray:
    """Table slot of the pair of words that ends at ``at`` (of the single word, for windows of one)."""
    return _pair(words[at - 1] if length > 1 else words[at], words[at], size)


def build_patterns(items: pa.Table, window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables of the windows of (item id, text) rows, one for each window length."""
    found: dict[int, list[tuple[np.ndarray, str | None, bytes]]] = {}
    for name, text in zip(items.column(0).to_pylist(), items.column(1).to_pylist()):
        data, offsets = text_bytes(pa.array([text], pa.string()))
        words = find_words(data, offsets)
        n = len(words.hashes)
        length = min(n, window)
        for i in range(n - length + 1 if n else 0):
            found.setdefault(length, []).append((words.hashes[i : i + length], name, _spelled(data, words, i, i + length)))
    out = []
    for length, rows in sorted(found.items()):
        hashes = np.stack([r[0] for r in rows])
        size = 1 << max(12, (64 * len(rows)).bit_length())
        jumps = np.full(size, max(1, length - 1), np.uint8)
        for end in range(min(1, length - 1), length):
            np.minimum.at(jumps, _pair(hashes[:, max(end - 1, 0)], hashes[:, end], size), length - 1 - end)
        last = _pair(hashes[:, max(length - 2, 0)], hashes[:, -1], size)
        order = np.argsort(last, kind="stable")
        out.append(Patterns(length, hashes[order], [rows[i][1] for i in order], [rows[i][2] for i in order], jumps, last[order]))
    return out


def _occurrences(words: Words, p: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and pattern numbers whose hashed words agree, over all texts of a slice."""
    usable = np.maximum(np.diff(words.offsets) - p.length + 1, 0)
    pieces = -(-usable // STRIDE)
    rank = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(words.offsets[:-1], pieces) + rank * STRIDE
    stop = np.minimum(at + STRIDE, np.repeat(words.offsets[:-1] + usable, pieces))
    places, numbers = [], []
    while len(at):
        slot = _ending(words.hashes, at + p.length - 1, p.length, len(p.jumps))
        jump = p.jumps[slot].astype(np.int64)
        halt = jump == 0
        if halt.any():
            here, slot = at[halt], slot[halt]
            low = np.searchsorted(p.buckets, slot)
            many = np.searchsorted(p.buckets, slot, side="right") - low
            here = np.repeat(here, many)
            number = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            for k in range(p.length):
                same = words.hashes[here + k] == p.words[number, k]
                here, number = here[same], number[same]
            places.append(here)
            numbers.append(number)
        at = at + np.maximum(jump, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *numbers])


def _search(patterns: list[Patterns], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass: adds the hit word ranges and item ids found by ``patterns`` to those of earlier passes.

    The ``last`` pass returns the number of hit words in place of texts and ranges.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            data, offsets = text_bytes(batch.column(1))
            words = find_words(data, offsets)
            spans, items = batch.column(3).to_pylist(), [set(x) for x in batch.column(4).to_pylist()]
            for p in patterns:
                for at, number in zip(*(x.tolist() for x in _occurrences(words, p))):
                    if _spelled(data, words, at, at + p.length) != p.texts[number]:
                        continue
                    row = int(np.searchsorted(words.offsets, at, side="right")) - 1
                    first = at - int(words.offsets[row])
                    if spans[row] and spans[row][-2] <= first <= spans[row][-1]:
                        spans[row][-1] = max(spans[row][-1], first + p.length)
                    else:
                        spans[row] += [first, first + p.length]
                    if p.items[number] is not None:
                        items[row].add(p.items[number])
            counts = pa.array(np.diff(words.offsets), pa.int64())
            named = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            if last:
                hits = pa.array([_covered(x) for x in spans], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), counts, hits, named], ["id", "n_words", "n_hit", "items"])
            else:
                columns = [batch.column(0), batch.column(1), counts, pa.array(spans, pa.list_(pa.int64())), named]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "spans", "items"])

    return run


def _covered(spans: list[int]) -> int:
    """Words in ranges given as first and past-the-last word in turn; overlaps count once."""
    count = reached = 0
    for first, last in sorted(zip(spans[::2], spans[1::2])):
        count += max(0, last - max(first, reached))
        reached = max(reached, last)
    return count


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_hit`` and ``items``, the sorted ids of items found.

    Words are runs of ASCII letters and digits and of all characters outside
    ASCII, with A to Z in lower case. A word is hit if it lies in an occurrence
    of a window. NULL and empty texts have no words; NULL and empty items find
    nothing; an item without an id marks words but is not listed. Repeated rows
    each give a row, in either table. Other columns are ignored.

    The benchmark is read in blocks of about ``block_chars`` characters, each
    searched for in one narrow pass over the documents, so neither table is
    shuffled and no task holds more than one block.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    empty = "cast(0 as bigint) as n_words", "cast(array() as array<bigint>) as spans", "cast(array() as array<string>) as items"
    identity = T.StructField("id", docs.select(id_column).schema[0].dataType)
    number, ranges = T.LongType(), T.ArrayType(T.LongType())
    names = T.StructField("items", T.ArrayType(T.StringType()))
    carried = T.StructType([identity]).add("text", T.StringType()).add("n_words", number).add("spans", ranges).add(names)
    counted = T.StructType([identity]).add("n_words", number).add("n_hit", number).add(names)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).selectExpr("id", "text", *empty)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(build_patterns(part.toArrow(), window))
        last = block == blocks - 1
        search = lambda batches, shared=shared, last=last: _search(shared.value, last)(batches)
        found = in_batches(found).mapInArrow(search, counted if last else carried)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Rows of ``docs``, all columns, whose text holds no window of any benchmark item."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    found = benchmark_overlap(packed, benchmark, "row", "text", window=window, block_chars=block_chars)
    return found.where("n_hit = 0").select("id.*")
