"""Tell the language of texts with Bloom filters of character n-grams.

The filters of all languages are stored bit-sliced: each slot holds a bit mask
with one bit for each language, so that one look-up answers for all of them. A
text goes to the language that knows the largest share of its n-grams, after
the share that its filter claims by mistake has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices
from fleetlake.llm.grams import gram_hashes, gram_ranges, spaced_letters
from fleetlake.llm.samples import drawn_by_label

SIZES = (3, 4)
SLOT_BITS = 20
#: Texts with a known language to learn from, about; of more, a part is drawn from the common languages.
TRAINING_TEXTS = 12_000
#: An n-gram belongs to a language if it makes up this share of its n-grams, so none has more than 1 / share.
LEAST_SHARE = 2e-5
UNDETERMINED = "und"
_WIDTH = 64


@dataclass
class Filters:
    """``masks`` has a row for every 64 languages; ``mistaken`` is each filter's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    mistaken: np.ndarray


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of an n-gram."""
    other = hashes * np.uint32(0x85EBCA6B)
    return hashes >> np.uint32(32 - SLOT_BITS), (other ^ (other >> np.uint32(13))) & np.uint32((1 << SLOT_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in texts of each language, by slice."""
    for batch in slices(batches, 0):
        for lang, texts in pd.Series(batch.column(0).to_pylist()).groupby(np.array(batch.column(1).to_pylist(), object)):
            codes, offsets = spaced_letters(texts.tolist())
            for size, hashes in gram_hashes(codes, SIZES):
                inside = np.zeros(len(hashes) + 1, np.int64)
                first, last = gram_ranges(offsets, size)
                np.add.at(inside, first[first < last], 1)
                np.add.at(inside, last[first < last], -1)
                grams, counts = np.unique(hashes[np.cumsum(inside)[:-1] > 0], return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def build_filters(grams: pd.DataFrame) -> Filters:
    """Filters of (lang, gram) rows."""
    languages = sorted(grams["lang"].unique())
    masks = np.zeros((max(1, -(-len(languages) // _WIDTH)), 1 << SLOT_BITS), np.uint64)
    mistaken = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bit = np.uint64(1 << i % _WIDTH)
        for slot in _slots(grams["gram"][grams["lang"] == lang].to_numpy().astype(np.uint32)):
            masks[i // _WIDTH][slot] |= bit
        mistaken[i] = np.mean(masks[i // _WIDTH] & bit > 0) ** 2
    return Filters(languages, masks, mistaken)


def train(texts: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> Filters:
    """Learn from rows with a language; rows without one are ignored.

    Of more than ``training_texts`` such rows about that many are drawn: all of
    rare languages, and equally many of each other one.
    """
    rows = texts.where(F.col(lang_column).isNotNull())
    rows = rows.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"), F.col(id_column).alias("id"))
    rows = drawn_by_label(rows, "lang", training_texts, "id", "text").select("text", "lang")
    counts = in_batches(rows).mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    grams = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * LEAST_SHARE)
    found = build_filters(grams.select("lang", "gram").toPandas())
    counts.unpersist()
    return found


def identify(texts: list[str | None], filters: Filters) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is the language's part of all corrected shares."""
    codes, offsets = spaced_letters(texts)
    known = np.zeros((len(filters.languages), len(texts)))
    seen = np.zeros(len(texts))
    for size, hashes in gram_hashes(codes, SIZES):
        first, last = gram_ranges(offsets, size)
        seen += last - first
        one, two = _slots(hashes)
        for block, masks in enumerate(filters.masks):
            both = masks[one] & masks[two]
            for i in range(block * _WIDTH, min(len(known), (block + 1) * _WIDTH)):
                total = np.concatenate(([0], np.cumsum(both >> np.uint64(i % _WIDTH) & np.uint64(1), dtype=np.int64)))
                known[i] += total[np.minimum(last, len(hashes))] - total[np.minimum(first, len(hashes))]
    lettered = np.diff(offsets) > 2
    if not len(known):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    wrong = filters.mistaken[:, None]
    shares = np.maximum((known / np.maximum(seen, 1) - wrong) / np.maximum(1 - wrong, 1e-9), 0)
    best = shares.argmax(axis=0)
    score = shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-9)
    languages = [filters.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return languages, np.where(lettered, score, 0.0)


def languages(docs: DataFrame, filters: Filters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``lang`` and ``score`` from 0 to 1.

    NULL texts and texts without a letter are ``und`` and score 0; of equally
    likely languages the first by name wins. Repeated rows each give a row;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found, scores = identify(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores)], ["id", "lang", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return in_batches(rows).mapInArrow(run, T.StructType([rows.schema["id"]]).add("lang", T.StringType()).add("score", T.DoubleType()))
