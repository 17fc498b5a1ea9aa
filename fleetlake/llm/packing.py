"""Pack tokenized texts into training sequences of a fixed length.

Texts become pieces of at most one sequence. Pieces are packed online by best
fit into a fixed number of open sequences: a bitset keyed by free space finds
the fullest one that a piece fits. Where none does, a new one opens, and beyond
the fixed number the fullest closes. Spark hands each task its longest pieces
first, so the short ones fill what those leave.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T
from tokenizers import Tokenizer

from fleetlake.llm.batches import in_batches, slices

LENGTH = 2048
#: Sequences that take pieces at the same time, and pieces that one task packs. The last sequences of a task stay partly empty.
OPEN, TASK_PIECES = 1 << 17, 1 << 18
#: Characters that are tokenized at once; longer texts are cut at blanks.
PART_CHARS = 1 << 19
#: Words whose ids a Python process remembers from task to task; the memory is emptied when full.
REMEMBERED_WORDS = 1_500_000


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """The text in parts of about ``size`` characters, each later one starting with a blank."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + 1, start + size)
        if cut < 0:
            cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit numbers, each distinct word tokenized once.

    Works with tokenizers that find words by a pattern, drop what lies between
    them and mark the last token of each, which shows where its ids end.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special = [x["content"] for x in rules["added_tokens"]]
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words = regex.compile("|".join([*map(regex.escape, special), pattern]), regex.IGNORECASE)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for x, i in self.tokenizer.get_vocab().items() if x in special or x.endswith(rules["model"]["end_of_word_suffix"])]] = True
        #: Ids of words and of what else stood between two blanks: words with commas, quotes and the like.
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        split = [x.replace("\n", " ").split(" ") for x in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        mixed = {x: self.words.findall(normalize("NFC", x)) for x in new if not x.isalpha()}
        new.difference_update(mixed)
        self._learn(list(new.union(*mixed.values()).difference(self.known)))
        self.known.update((x, b"".join(map(self.known.__getitem__, words))) for x, words in mixed.items())
        return [b"".join(map(self.known.__getitem__, x)) for x in split]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(" ".join(words))
        bounds = [0, *(np.flatnonzero(self.last[ids]) + 1).tolist()]
        if len(bounds) == len(words) + 1:
            self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(words, bounds, bounds[1:]))
        else:  # a word that the tokenizer changes into none or several
            self.known.update((word, self._ids(word).tobytes()) for word in words)


@lru_cache(1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def _pieces(tokenizer_file: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, end = _word_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, 1):
            texts = [list(parts(x or "")) for x in batch.column(1).to_pylist()]
            encoded = iter(word_ids(list(chain.from_iterable(texts))))
            whole = [b"".join([*(next(encoded) for _ in x), end]) for x in texts]
            cut = [(row, piece, x[at : at + 4 * length]) for row, x in enumerate(whole) for piece, at in enumerate(range(0, len(x), 4 * length))]
            owner, piece, ids = zip(*cut)
            sizes, piece = np.array([len(x) // 4 for x in ids]), np.array(piece, np.int32)
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece), pa.array(piece * np.int64(length)), pa.array(sizes), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    return run


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = LENGTH, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of the token ids of each document: ``id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document's ids end with ``end_id``. Only those of more than ``length`` ids
    are cut; ``piece`` counts from 0 and ``start`` is the number of ids before
    it. ``ids`` holds little-endian unsigned 32-bit numbers. NULL and empty
    texts have the end alone. Repeated rows each give their pieces; other columns
    are ignored. The tokenizer must be of the kind that ``WordIds`` reads, and its
    file must be readable where tasks run.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("piece", T.IntegerType()).add("start", T.LongType())
    return in_batches(rows).mapInArrow(_pieces(tokenizer_file, length, end_id), schema.add("length", T.LongType()).add("ids", T.BinaryType()))


class Packer:
    """Best fit with a fixed number of open sequences."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.open = self.started = 0
        #: Bit ``f`` is set while an open sequence has ``f`` places left; ``found[f]`` lists such sequences.
        self.spaces = 0
        self.found: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        number = self.found[space].pop()
        if not self.found[space]:
            self.spaces ^= 1 << space
        return number

    def __call__(self, size: int) -> tuple[int, int]:
        """Number of the sequence that a piece of ``size`` ids goes to, and its place there."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
                self.open -= 1
            number, space = self.started, self.length
            self.started += 1
            self.open += 1
        left = space - size
        if left:
            self.found[left].append(number)
            self.spaces |= 1 << left
        else:
            self.open -= 1
        return number, self.length - space


def packed(sizes: Iterable[int], length: int = LENGTH, most_open: int = OPEN) -> list[tuple[int, int]]:
    """Sequence number and place of each piece, in the order given."""
    return list(map(Packer(length, most_open), sizes))


def pack(pieces: DataFrame, length: int = LENGTH, most_open: int = OPEN, task_pieces: int = TASK_PIECES) -> DataFrame:
    """``pieces``, all columns, with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is a stored table with columns ``id``, ``piece`` and ``length``, none
    longer than ``length``. Each sequence is filled from offset 0 without gaps.
    Equal tables are packed alike, and an empty table stays empty.
    """
    tasks = max(1, -(-pieces.count() // task_pieces))
    row, size = F.struct("*").alias("row"), F.col("length").alias("size")
    dealt = pieces.select(size, row).repartition(tasks)
    dealt = dealt.sortWithinPartitions(F.desc("size"), "row.id", "row.piece").select("row", "size", F.spark_partition_id().alias("task"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, most_open)
        for batch in batches:
            numbers, places = np.array([packer(x) for x in batch.column(1).to_pylist()], np.int64).reshape(-1, 2).T
            numbers = numbers + (batch.column(2).to_numpy().astype(np.int64) << 40)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers), pa.array(places)], ["row", "sequence_id", "offset"])

    schema = T.StructType([dealt.schema["row"]]).add("sequence_id", T.LongType()).add("offset", T.LongType())
    return in_batches(dealt).mapInArrow(run, schema).select("row.*", "sequence_id", "offset")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """The training sequences of packed pieces: ``sequence_id``, ``ids`` and ``starts``, the places where pieces start."""
    row = F.struct("offset", "ids")
    whole = packed_pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    joined = F.aggregate("rows", F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return whole.select("sequence_id", joined.alias("ids"), F.col("rows.offset").alias("starts"))
