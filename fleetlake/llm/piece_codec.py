"""Turn texts into token ids of a unigram vocabulary, and ids back into texts.

The distinct new words of a slice are sorted, which lines them up as a
depth-first walk through their trie: scores of places inside the prefix that a
word shares with the one before stay as they are, and only the rest is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices
from fleetlake.llm.unigram import MARK, Vocabulary, load_vocabulary, marked_words

#: Words whose ids a task remembers; when there are more, only those of the latest slice stay.
REMEMBERED_WORDS = 150_000


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, tuple[int, ...]]:
    """Ids of each distinct marked word.

    Each place keeps its score and the last piece of its best path, so memory
    grows with the length of a word.
    """
    endings = vocabulary.endings
    out: dict[str, tuple[int, ...]] = {}
    best: list[float] = [0.0]
    last: list[tuple[int, int | None]] = [(0, None)]
    before = ""
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], last[shared + 1 :]
        for end in range(shared, len(word)):
            top, start, piece = -math.inf, 0, None
            if word[end] not in vocabulary.pieces:
                top, start = best[end] + vocabulary.unknown_score, end
            node = endings
            for begin in range(end, -1, -1):
                node = node.get(word[begin])
                if node is None:
                    break
                found = node.get("")
                if found and best[begin] + found[1] >= top:  # of equal paths, the longer last piece
                    top, start, piece = best[begin] + found[1], begin, found[0]
            best.append(top)
            last.append((start, piece))
        ids: list[int] = []
        end = len(word)
        while end:
            start, piece = last[end]
            ids += reversed(vocabulary.spelled(word[start])) if piece is None else (piece,)
            end = start
        out[word] = tuple(reversed(ids))
        before = word
    return out


def decode_ids(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
    data = b"".join(map(vocabulary.spellings.__getitem__, ids))
    return data.decode(errors="replace").replace(MARK, " ")[1:]


def encode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", ranked: bool = True, decoded: bool = False) -> DataFrame:
    """One row per document: ``id`` and ``tokens``, an array of ids; with ``decoded`` also the ``text`` they decode to.

    NULL and empty texts have no tokens. Repeated rows each give a row; other
    columns are ignored. ``model_file`` must be readable where tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_file, ranked)
        known: dict[str, tuple[int, ...]] = {}
        used: set[str] = set()
        for batch in slices(batches, 1):
            texts = [marked_words(x or "") for x in batch.column(1).to_pylist()]
            if len(known) > REMEMBERED_WORDS:
                known = {x: known[x] for x in used}
            used = set(chain.from_iterable(texts))
            known |= encode_words(used - known.keys(), vocabulary)
            rows = [list(chain.from_iterable(map(known.__getitem__, words))) for words in texts]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int32)
            ids = np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])
            columns = [batch.column(0), pa.ListArray.from_arrays(offsets, ids)]
            if decoded:
                columns.append(pa.array([decode_ids(x, vocabulary) for x in rows], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "tokens", "text"][: len(columns)])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("tokens", T.ArrayType(T.IntegerType()))
    return in_batches(rows).mapInArrow(run, schema.add("text", T.StringType()) if decoded else schema)


def decode(encoded: DataFrame, model_file: str, id_column: str = "id", tokens_column: str = "tokens", ranked: bool = True) -> DataFrame:
    """One row per row of ids: ``id`` and ``text``. NULL and empty arrays give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_file, ranked)
        for batch in batches:
            texts = [decode_ids(x or (), vocabulary) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(tokens_column).alias("tokens"))
    return in_batches(rows).mapInArrow(run, T.StructType([rows.schema["id"]]).add("text", T.StringType()))
