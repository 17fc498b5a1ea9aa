"""Count the tokens of texts under a unigram vocabulary without building them.

An Aho-Corasick automaton lists the pieces that end at each character. For each
place the best score so far and the number of pieces on that path are carried
on. As in SentencePiece, of equal paths the one whose last piece starts first
wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices
from fleetlake.llm.unigram import Vocabulary, load_vocabulary, marked_words

#: Words whose counts a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 500_000


def count_pieces(word: str, vocabulary: Vocabulary) -> int:
    """Number of tokens of one marked word."""
    best, count = [0.0, *[-math.inf] * len(word)], [0] * (len(word) + 1)
    done = 0
    for last, (before, score) in vocabulary.automaton.iter(word):
        while done < last:  # the characters up to here have all their matches
            _spell_unknown(word, done, best, count, vocabulary)
            done += 1
        score += best[last - before]
        if score > best[last + 1]:
            best[last + 1] = score
            count[last + 1] = count[last - before] + 1
    for place in range(done, len(word)):
        _spell_unknown(word, place, best, count, vocabulary)
    return count[-1]


def _spell_unknown(word: str, place: int, best: list[float], count: list[int], vocabulary: Vocabulary) -> None:
    """Let a character that is no piece itself stand alone, at the price of an unknown one."""
    if word[place] not in vocabulary.pieces:
        score = best[place] + vocabulary.unknown_score
        if score > best[place + 1]:
            best[place + 1], count[place + 1] = score, count[place] + len(vocabulary.spelled(word[place]))


class _Counts(dict):
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self[word] = count_pieces(word, self.vocabulary)
        return count


def token_counts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", ranked: bool = True) -> DataFrame:
    """One row per document: ``id``, ``n_chars`` and ``n_tokens``.

    NULL and empty texts have no tokens. Repeated rows each give a row; other
    columns are ignored. ``model_file`` must be readable where tasks run.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(load_vocabulary(model_file, ranked))
        for batch in slices(batches, 1):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            tokens = [sum(map(counts.__getitem__, marked_words(x))) for x in texts]
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_chars", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return in_batches(rows).mapInArrow(run, T.StructType([rows.schema["id"]]).add("n_chars", T.LongType()).add("n_tokens", T.LongType()))
