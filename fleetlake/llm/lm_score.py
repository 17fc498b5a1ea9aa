"""Score texts with a language model trained on the same corpus.

The first pass counts words and subword ids over all training texts. Then a causal
self-attention model over subword ids learns from all of them in rounds: each task
improves the weights on its own texts, and the next round starts from their mean.
The last pass scores every text with this model and, for comparison, with smoothed
word counts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F, types as T

from fleetlake.llm.attention import Attention, Learner, Scorer, new_model
from fleetlake.llm.batches import in_batches, slices, sums, text_bytes
from fleetlake.llm.stored import stored
from fleetlake.llm.words import LOWER, NOT_BLANK, Words, find_words

#: A word is one piece to the tokenizer: blanks were the only place to split.
_WHOLE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rounds of learning. Each takes its own part of the texts, or all of them if the corpus is small.
ROUNDS = 12
#: Ids to learn from in all rounds; the texts of a smaller corpus are used repeatedly, up to so many times.
LEAST_IDS, MOST_REPEATS = 6_000_000, 2 * ROUNDS
RATE = 0.025
#: Rows that the weights are cut into when those of all tasks are added up.
PARTS = 32
#: Share of all ids in the corpus whose subwords have entries of their own in the model; rarer ones share one and are told apart by their counts.
MODEL_SHARE = 0.9999
#: Words that make up at least this share of the corpus, 250,000 at most, are sent to every task.
FREQUENT_SHARE = 4e-6
SMOOTHING = 0.1
COUNT_BYTES = 8 << 20
REMEMBERED_WORDS = 500_000


class Subwords:
    """Subword ids of hashed words, each word split once."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=_WHOLE, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        self.known: dict[int, list[int]] = {}

    def split(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and where each word's ids start."""
        distinct, first, places = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        pieces = []
        for word, start, end in zip(distinct.tolist(), words.starts[first].tolist(), words.ends[first].tolist()):
            found = self.known.get(word)
            if found is None:
                found = self.encoding.encode_ordinary(" " + LOWER[data[start:end]].tobytes().decode(errors="replace"))
                self.known[word] = found
            pieces.append(found)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter((x for p in pieces for x in p), np.int64, lengths.sum())
        begins = np.cumsum(lengths) - lengths
        many = lengths[places]
        offsets = np.concatenate(([0], np.cumsum(many)))
        return flat[np.arange(offsets[-1]) + np.repeat(begins[places] - offsets[:-1], many)], offsets


def _count(subwords_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of words (by hash) and of subword ids."""
        subwords = Subwords(subwords_file)
        for batch in slices(batches, 0, COUNT_BYTES):
            data, offsets = text_bytes(batch.column(0))
            words = find_words(data, offsets, NOT_BLANK)
            ids = np.bincount(subwords.split(data, words)[0], minlength=subwords.end + 1)
            ids[subwords.end] += batch.num_rows
            hashes, counts = np.unique(words.hashes, return_counts=True)
            seen = np.flatnonzero(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([True, False], [len(hashes), len(seen)])),
                    pa.array(np.concatenate((hashes.view(np.int64), seen))),
                    pa.array(np.concatenate((counts, ids[seen])).astype(np.int64)),
                ],
                ["word", "key", "n"],
            )

    return run


class Model:
    """The attention model with the counts it needs to score any id."""

    def __init__(self, ids: np.ndarray):
        """``ids``: how often each subword id, and last the end of a text, occurs in the corpus."""
        order = np.argsort(-ids, kind="stable")
        own = min(int(np.searchsorted(np.cumsum(ids[order]), MODEL_SHARE * ids.sum())) + 1, len(ids) - 1)
        self.place = np.full(len(ids), own)
        self.place[order[:own]] = np.arange(own)
        rare = np.where(self.place == own, ids + SMOOTHING, 1)
        self.rare = np.where(self.place == own, np.log(rare / rare[self.place == own].sum()), 0)
        self.attention: Attention = new_model(np.bincount(self.place, ids, own + 1))


def _ended(subwords: Subwords, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """Subword ids of texts, each with the end, where each text's ids start, and the words."""
    words = find_words(data, offsets, NOT_BLANK)
    ids, starts = subwords.split(data, words)
    ids = np.insert(ids, starts[words.offsets[1:]], subwords.end)
    return ids, starts[words.offsets] + np.arange(len(offsets)), words


def _encode(subwords_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Subword ids of each text, with the end, and the round that learns from it."""
        subwords, rng = Subwords(subwords_file), np.random.default_rng(0)
        for batch in slices(batches, 0):
            ids, bounds = _ended(subwords, *text_bytes(batch.column(0)))[:2]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype(np.int32))])
            yield pa.RecordBatch.from_arrays([pa.array(rng.integers(0, ROUNDS, batch.num_rows), pa.int32()), data.cast(pa.binary())], ["round", "ids"])

    return run


def _learn(shared, rate: float, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weights after learning from a task's texts, times the number of ids, in parts."""
        model, learner, seen = shared.value, None, 0
        for batch in batches:
            texts = [np.frombuffer(x, np.int32) for x in batch.column(0).to_pylist()]
            learner = learner or Learner(model.attention, rate)
            ids, sizes = model.place[np.concatenate(texts)], np.array([len(x) for x in texts])
            for _ in range(repeats):
                learner(ids, np.cumsum(sizes) - sizes)
            seen += len(ids)
        if learner:
            flat = np.concatenate([x.ravel() for x in learner.model.weights.values()]).astype(float) * seen
            parts = [x.tobytes() for x in np.array_split(flat, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary()), pa.array([seen] * PARTS, pa.int64())], ["part", "weights", "n"])

    return run


def _mean_part(key: tuple, groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean of a part's weights over all tasks, one row at a time."""
    total, n = 0.0, 0
    for rows in groups:
        for row in rows.itertuples():
            total, n = total + np.frombuffer(row.weights), n + row.n
    yield pd.DataFrame({"part": [key[0]], "weights": [(total / n).astype(np.float32).tobytes()]})


def train(model: Model, texts: DataFrame, total: int, ranks_file: str) -> None:
    """Let the attention model learn from all ``texts``, which hold ``total`` ids."""
    encoded = stored(in_batches(texts).mapInArrow(_encode(ranks_file), "round int, ids binary"), "lm-ids")
    repeats = min(MOST_REPEATS, -(-LEAST_IDS // max(1, total)))
    small = repeats >= ROUNDS
    for k in range(ROUNDS):
        rows = encoded if small else encoded.where(F.col("round") == k)
        shared = texts.sparkSession.sparkContext.broadcast(model)
        learn = _learn(shared, RATE * (1 - k / ROUNDS), -(-repeats // ROUNDS) if small else repeats)
        learned = in_batches(rows.select("ids")).mapInArrow(learn, "part int, weights binary, n bigint")
        parts = learned.groupBy("part").applyInPandas(_mean_part, "part int, weights binary").collect()
        shared.unpersist()
        if parts:
            flat, at = np.frombuffer(b"".join(bytes(x["weights"]) for x in sorted(parts)), np.float32), 0
            for name, old in model.attention.weights.items():
                model.attention.weights[name] = flat[at : at + old.size].reshape(old.shape)
                at += old.size


def _score(subwords_file: str, shared, denominator: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Attention score, the base score of frequent words, and the hashes of all other words."""
        model, frequent, counts = shared.value
        subwords, scorer = Subwords(subwords_file), Scorer(model.attention)
        logs = np.log10((counts + SMOOTHING) / denominator)
        for batch in slices(batches, 1):
            ids, bounds, words = _ended(subwords, *text_bytes(batch.column(1)))
            score = scorer(model.place[ids], bounds) + sums(model.rare[ids], bounds)
            at = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
            known = frequent[at] == words.hashes
            other = np.concatenate(([0], np.cumsum(~known)))[words.offsets].astype(np.int32)
            columns = [batch.column(0), pa.array(np.diff(words.offsets) + 1), pa.array(score / np.log(10))]
            columns += [pa.array(sums(np.where(known, logs[at], 0), words.offsets)), pa.array(sums(known, words.offsets))]
            columns += [pa.ListArray.from_arrays(other, words.hashes[~known].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "score", "base", "known", "others"])

    return run


def lm_scores(docs: DataFrame, training: Column, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Texts are lower-cased (A to Z) and split at ASCII white space; each ends with
    one more token. ``score`` is the attention model's log10 probability of the
    text, ``base_score`` that of independent words with smoothed counts, and
    ``n_known`` the tokens that occur in texts for which ``training`` holds.
    NULL texts count as empty. Repeated rows each count and give a row; other
    columns are ignored. ``ranks_file`` must be readable where tasks run.
    """
    spark = docs.sparkSession
    learned = docs.where(training).select(F.col(text_column).alias("text"))
    counts = in_batches(learned, 2500).mapInArrow(_count(ranks_file), "word boolean, key bigint, n bigint")
    counts = stored(counts.groupBy("word", "key").agg(F.sum("n").alias("n")), "lm-counts")
    words = counts.where("word").select("key", "n")
    ids = np.zeros(Subwords(ranks_file).end + 1, np.int64)
    for row in counts.where("not word").collect():  # one row per id of the tokenizer at most
        ids[row["key"]] = row["n"]
    texts = int(ids[-1])
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, kinds = total + texts, distinct + (texts > 0)
    denominator = tokens + SMOOTHING * (kinds + 1)

    model = Model(ids)
    train(model, learned, int(ids.sum()), ranks_file)

    least = max(1.0, total * FREQUENT_SHARE)
    top = words.where(F.col("n") >= least).toArrow()
    frequent, often = top.column(0).to_numpy().view(np.uint64), top.column(1).to_numpy()
    order = np.argsort(frequent)
    frequent, often = (frequent[order], often[order]) if len(order) else (np.zeros(1, np.uint64), np.zeros(1))
    shared = spark.sparkContext.broadcast((model, frequent, often))

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("n_tokens", T.LongType()).add("score", T.DoubleType())
    schema = schema.add("base", T.DoubleType()).add("known", T.LongType()).add("others", T.ArrayType(T.LongType()))
    scored = in_batches(rows, 2500).mapInArrow(_score(ranks_file, shared, denominator), schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores")

    rest = scored.select("row", F.explode("others").alias("key")).join(words.where(F.col("n") < least), "key", "left")
    seen = F.coalesce("n", F.lit(0))
    rest = rest.groupBy(F.col("row").alias("at")).agg(
        F.sum(F.log10((seen + SMOOTHING) / denominator)).alias("more"), F.count("n").alias("found")
    )
    end = float(np.log10((texts + SMOOTHING) / denominator))
    return scored.join(rest, F.col("row") == F.col("at"), "left").select(
        "id",
        "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + end).alias("base_score"),
        "score",
    )
