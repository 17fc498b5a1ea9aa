"""Named jobs of ``(spark, folder)`` over the text tables of a folder.

``folder`` holds ``documents.parquet`` and, where a job needs them,
``labels.parquet`` and ``benchmark.parquet``. Tokenizer files come from the
folder ``tokenizers``, by default that of the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlake.llm import decontaminate, exact_dedup, language_id, lm_score, near_dedup, packing, piece_codec, pseudonyms, resampling, toxicity
from fleetlake.llm import token_counts as counts
from fleetlake.llm.stored import stored

PIECES, RANKS, WORDS = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _pieces(tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES)


def _fold(parts: int, column: str = "doc_id") -> Column:
    """Part of the documents that a row belongs to, from 0; the same for every table and run."""
    return F.crc32(F.col(column).cast("string")) % parts


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Characters and tokens of each document."""
    found = counts.token_counts(_table(spark, folder, "documents"), _pieces(tokenizers))
    return found.withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold(3) != 1))
    predicted = (F.col("score") >= toxicity.REJECT_FROM).cast("int")
    found = toxicity.toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", predicted.alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    filters = language_id.train(docs.where(_fold(4) != 2))
    found = language_id.languages(docs, filters).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts, with the hash of every text."""
    found = exact_dedup.exact_copies(_table(spark, folder, "documents"), digests=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: The result of ``exact_copies`` where no document occurs twice.
EXACT_COPIES_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return encoded(_table(spark, folder, "documents"), tokenizers)


def encoded(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and the decoded ``text`` of each row of ``docs``."""
    found = piece_codec.encode(docs, _pieces(tokenizers), decoded=True)
    return found.select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").cast("long").alias("n_tokens"), "text")


def lm_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Log-probability of each document under models trained on nine tenths of them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    found = lm_score.lm_scores(_table(spark, folder, "documents"), F.coalesce(_fold(10) != 0, F.lit(True)), ranks)
    held_out = F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out")
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies that each document belongs to, named after the document that stands for it."""
    found = near_dedup.near_copies(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def pseudonymised_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Documents with pseudonyms in place of personal data.

    Without a secret ``key`` one is drawn and forgotten: equal values are then
    linked within this result only, and nobody can turn them back.
    """
    found = pseudonyms.pseudonymise(_table(spark, folder, "documents"), key or secrets.token_bytes(32))
    return found.select(F.col("id").alias("doc_id"), "text", F.size("found").cast("long").alias("n_found"), "found")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2,048."""
    words = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORDS)
    pieces = packing.token_pieces(_table(spark, folder, "documents"), words)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark items, and the rank of those drawn for it."""
    weighted = resampling.importance_weights(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return resampling.resample(weighted).withColumnRenamed("id", "doc_id").select("doc_id", "n_features", "weight", "score", "rank", "n_words")
