"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram is a feature worth 1 when present, scaled by its naive Bayes
log-count ratio: how much likelier it is in toxic texts than in others. A
logistic regression on the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices
from fleetlake.llm.grams import distinct, gram_hashes, gram_ranges, spaced_letters
from fleetlake.llm.samples import drawn_by_label

SIZES = (3, 4, 5, 6)
#: n-grams are told apart by hashes of this many bits.
HASH_BITS = 20
#: Rows the hash range is cut into when counts of tasks are added up.
PARTS = 64
#: Labelled texts to learn from, about; of more, a part is drawn from the common label.
TRAINING_TEXTS = 12_000
#: n-grams with the largest evidence that become features.
FEATURES = 16_384
#: n-grams with a smaller log-count ratio say too little about a text.
LEAST_RATIO = 1.0
#: Added to both counts of an n-gram, so that rare ones have moderate ratios.
SMOOTHING = 1.0
PENALTY = 1e-6
REJECT_FROM = 0.7


@dataclass
class Classifier:
    """``slots`` gives each hash its feature number (0: none), ``weights`` each feature's part of the score."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _present(texts: list[str | None], slots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, hash) pairs; with ``slots``, (text number, feature) pairs of features only."""
    codes, offsets = spaced_letters(texts)
    pairs = [np.zeros(0, np.int64)]
    for size, hashes in gram_hashes(codes, SIZES):
        feature = (hashes >> np.uint32(32 - HASH_BITS)).astype(np.int64)
        first, last = gram_ranges(offsets, size)
        if slots is None:
            text = np.repeat(np.arange(len(texts)), last - first)
            at = np.arange(len(text)) + np.repeat(first - np.cumsum(last - first) + (last - first), last - first)
            feature = feature[at]
        else:
            feature = slots[feature]
            at = np.flatnonzero(feature)
            text = np.searchsorted(offsets, at, side="right") - 1
            inside = at < last[text]
            text, feature = text[inside], feature[at[inside]]
        pairs.append(text << HASH_BITS | feature)
    found = distinct(np.concatenate(pairs))
    return found >> HASH_BITS, found & ((1 << HASH_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each hash, added up over a task and cut into parts."""
    counts, texts = np.zeros((2, 1 << HASH_BITS), np.int32), np.zeros(2, np.int64)
    for batch in slices(batches, 0):
        labels = np.array(batch.column(1).to_pylist(), np.int64)
        text, hashes = _present(batch.column(0).to_pylist())
        counts += np.bincount(labels[text] << HASH_BITS | hashes, minlength=2 << HASH_BITS).astype(np.int32).reshape(2, -1)
        texts += np.bincount(labels, minlength=2)
    if texts.any():
        parts = counts.reshape(2, PARTS, -1).transpose(1, 0, 2)
        columns = [pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())]
        columns += [pa.array([int(n)] * PARTS, pa.int64()) for n in texts]
        yield pa.RecordBatch.from_arrays(columns, ["part", "counts", "clean", "toxic"])


def _ratios(part: int, counts: np.ndarray, clean: int, toxic: int) -> pd.DataFrame:
    rates = (counts + SMOOTHING) / (np.array([[clean], [toxic]]) + 2 * SMOOTHING)
    ratio = np.log(rates[1] / rates[0])
    evidence = np.abs(ratio) * counts.sum(axis=0) ** 0.5 * (np.abs(ratio) >= LEAST_RATIO)
    best = np.argsort(-evidence, kind="stable")[: FEATURES // PARTS]
    best = best[evidence[best] > 0]
    return pd.DataFrame({"hash": best + part * counts.shape[1], "ratio": ratio[best]})


def _add_parts(key: tuple, groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum a part's counts over all tasks, one row at a time."""
    counts, clean, toxic = None, 0, 0
    for rows in groups:
        for row in rows.itertuples():
            more = np.frombuffer(row.counts, np.int32).reshape(2, -1).astype(np.int64)
            counts = more if counts is None else counts + more
            clean, toxic = clean + row.clean, toxic + row.toxic
    yield _ratios(int(key[0]), counts, clean, toxic)


def _fit(examples: pa.Table, ratios: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on scaled features by accelerated gradient descent; both labels weigh the same."""
    lengths = np.array([len(x) for x in examples.column(1).to_pylist()], np.int64)
    feature = examples.column(1).combine_chunks().flatten().to_numpy().astype(np.int64)
    labels = np.array(examples.column(0).to_pylist(), float)
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    text = np.repeat(np.arange(len(labels)), lengths)
    value = ratios[feature] / np.sqrt(np.maximum(lengths, 1))[text]
    norm = np.bincount(text, value**2, len(labels)).max(initial=0) + 1
    rate = 4.0 / norm
    weights, bias = np.zeros(len(ratios)), 0.0
    last, last_bias = weights, bias
    for step in range(steps):
        pull = step / (step + 3)
        ahead, ahead_bias = weights + pull * (weights - last), bias + pull * (bias - last_bias)
        total = np.bincount(text, value * ahead[feature], len(labels)) + ahead_bias
        error = share * (1 / (1 + np.exp(-total)) - labels)
        last, last_bias = weights, bias
        weights = ahead - rate * (np.bincount(feature, value * error[text], len(ratios)) + PENALTY * ahead)
        bias = ahead_bias - rate * error.sum()
    return weights * ratios, bias


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> Classifier:
    """Learn from the texts whose id has the label 0 or 1 in ``labels``; an id with both counts as 1.

    Of more than ``training_texts`` labelled ids about that many are drawn, so
    what is sent to every task stays small: all of a rare label, or equally many
    of both. Without
    texts of both labels every text scores 0.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label"))
    marked = marked.where("labelled is not null").groupBy("labelled").agg(F.max("label").alias("label"))
    drawn = drawn_by_label(marked, "label", training_texts, "labelled")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = rows.join(F.broadcast(drawn), F.col("id") == F.col("labelled")).select("text", "label")
    counts = in_batches(rows).mapInArrow(_count, "part int, counts binary, clean bigint, toxic bigint")
    features = counts.groupBy("part").applyInPandas(_add_parts, "hash bigint, ratio double").toPandas()
    slots = np.zeros(1 << HASH_BITS, np.int32)
    slots[features["hash"]] = np.arange(1, len(features) + 1)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            text, feature = _present(batch.column(0).to_pylist(), slots)
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(offsets, feature.astype(np.int32) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(1), found], ["label", "features"])

    examples = in_batches(rows).mapInArrow(featured, "label int, features array<int>").toArrow()
    if len(set(examples.column(0).to_pylist())) < 2:
        return Classifier(slots, np.zeros(len(features)), -np.inf)
    return Classifier(slots, *_fit(examples, features["ratio"].to_numpy()))


def score_texts(texts: list[str | None], model: Classifier) -> np.ndarray:
    """Probability that each text is toxic, as the classifier sees it."""
    text, feature = _present(texts, model.slots)
    many = np.maximum(np.bincount(text, minlength=len(texts)), 1)
    total = np.bincount(text, model.weights[feature - 1], len(texts)) / np.sqrt(many) + model.bias
    return 1 / (1 + np.exp(-np.clip(total, -700, 700)))


def toxicity(docs: DataFrame, model: Classifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``score`` from 0 to 1, higher for toxic texts.

    NULL and empty texts score as a text without any feature. Repeated rows
    each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            scores = score_texts(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return in_batches(rows).mapInArrow(run, T.StructType([rows.schema["id"]]).add("score", T.DoubleType()))


def without_toxic(docs: DataFrame, model: Classifier, text_column: str = "text", reject_from: float = REJECT_FROM) -> DataFrame:
    """Rows of ``docs``, all columns, whose text scores below ``reject_from``."""
    packed = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"))
    return toxicity(packed, model, "doc", "text").where(F.col("score") < reject_from).select("id.*")
