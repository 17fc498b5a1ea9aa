"""Draw the documents of a corpus that resemble a target corpus, by importance resampling.

Words and word pairs fall into hash buckets. A bucket's gain is the log-ratio of
its share in the target to that in the corpus, and a document weighs the mean gain
of its features. Random noise added to the weights turns the highest scores into
a draw without replacement, with chances in proportion to the exponentials of the
weights.

Features are found for many texts at once: they are joined with a separator, one
regex pass finds all words, and pairs of words from different texts are masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices
from fleetlake.llm.stored import stored

BUCKETS = 10_000
#: Gains, weights and scores are whole numbers of thousandths.
UNIT = 1000
#: Runs of ASCII letters and digits and of all bytes outside ASCII, in lower-cased text.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"
#: Words that are handled together, so that a very long text doesn't become millions of objects.
_BLOCK = 1 << 18


def features(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every word and every pair of consecutive words, in blocks."""
    starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
    found = _WORD.finditer(_SEPARATOR.join(texts).lower())
    last: list[re.Match] = []
    while block := list(islice(found, _BLOCK)):
        block = last + block
        words = list(map(re.Match.group, block))
        owner = np.searchsorted(starts, np.fromiter(map(re.Match.start, block), np.int64, len(block)), side="right") - 1
        single = list(map(crc32, words))
        pair = np.fromiter(map(crc32, words[1:], map(crc32, repeat(b" "), single)), np.int64, len(words) - 1)
        within = owner[1:] == owner[:-1]
        new = slice(len(last), None)  # the first word was counted with the block before
        yield np.concatenate((owner[new], owner[1:][within])), np.concatenate((np.array(single, np.int64)[new], pair[within])) % buckets
        last = block[-1:]


def _texts(column: pa.Array) -> list[bytes]:
    return column.fill_null("").cast(pa.binary()).to_pylist()


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, 0):
            for _, bucket in features(_texts(batch.column(0)), buckets):
                total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = in_batches(docs.select(text_column)).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed shares in the target and in the corpus."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(UNIT * np.log(ratio)).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_features`` and ``weight``.

    ``target`` has a column of the same name with the texts to resemble. A to Z
    count as lower case. NULL texts and those without words weigh 0. Repeated
    rows each count and give a row; other columns are ignored. With an empty
    target all gains come from smoothing alone.
    """
    gain = gains(bucket_counts(docs, buckets, text_column), bucket_counts(target, buckets, text_column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            size = batch.num_rows
            n, total = np.zeros(size, np.int64), np.zeros(size)
            for owner, bucket in features(_texts(batch.column(1)), buckets):
                n += np.bincount(owner, minlength=size)
                total += np.bincount(owner, gain[bucket], size)
            weight = total.astype(np.int64) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((n + 1) // 2), pa.array(n), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("n_words", T.LongType()).add("n_features", T.LongType()).add("weight", T.LongType())
    return in_batches(rows).mapInArrow(run, schema)


def resample(weighted: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The rows of ``importance_weights`` with a ``score`` and, for those drawn, their ``rank`` from 1.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, those with the highest scores; of equal scores the smaller id comes
    first. The noise depends only on ``seed`` and the id.

    Scores are whole numbers of a narrow range, so a count per score, which is
    small however large the corpus, says where each score's ranks begin.
    """
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-UNIT * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0**32)))
    scored = stored(weighted.withColumn("score", F.col("weight") + noise.cast("long")), "resampling-scores")

    large = F.col("n_words") >= least_words
    counts = scored.where(large).groupBy("score").agg(F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    most, before, begins = percent * sum(x.n for x in counts) // 100, 0, []
    for row in counts:
        if before < most:
            begins.append((row.score, before))
        before += row.n
    high = large & (F.col("score") >= begins[-1][0]) if begins else F.lit(False)
    begins = scored.sparkSession.createDataFrame(begins, "reached long, before long")

    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    ranked = scored.where(high).join(begins, F.col("score") == F.col("reached")).withColumn("rank", place.cast("long")).drop("reached", "before")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))
