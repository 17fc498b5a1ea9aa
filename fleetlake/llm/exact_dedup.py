"""Find equal texts by progressive refinement.

Texts of a length that no other text has are unique. Of the others, those whose
first characters are theirs alone are unique. Only texts that share both are
hashed in full and grouped. Each step tells the next which texts are left with
a bit map of fixed size: a bit that two keys share costs a hash, never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.bitmaps import among, bit_map
from fleetlake.llm.groups import with_group
from fleetlake.llm.stored import stamp, stored, without_dropped

PREFIX_CHARS = 64
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """The text with A to Z in lower case and all else as it is; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _SMALL))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``stamp``.

    Texts are equal if they are identical after lower-casing A to Z. Of each
    group the row with the largest id is kept; of repeated rows with that id,
    one. NULL texts count as empty, a NULL id as the smallest. ``digest`` is the
    SHA-256 of the lower-cased text in hex; unless ``digests`` is set it is NULL
    for texts found to be unique without it. ``stamp`` hashes the text as it is.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    length = F.octet_length(text)
    prefix = F.struct(length, F.lower(F.substring(text, 1, PREFIX_CHARS)))
    lengths = bit_map(docs.select(length.alias("key")), 2)
    left = among(docs.select(length.alias("key"), prefix.alias("prefix")), lengths)
    prefixes = bit_map(left.where("shared").select(F.col("prefix").alias("key")), 2)
    rows = among(docs.select(F.col(id_column).alias("id"), prefix.alias("key"), text.alias("text")), prefixes)
    digest = F.sha2(folded(F.col("text")), 256)
    rows = rows.select("id", stamp(F.col("text")).alias("stamp"), "shared", (digest if digests else F.when(F.col("shared"), digest)).alias("digest"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "exact-copies")

    group = rows.where("shared").groupBy(F.col("digest").alias("group")).agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("size")
    )
    grouped = with_group(rows.where("shared"), group, "digest", "row").select(
        "id", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("row") == F.col("keep.row")).alias("kept"), "digest", "stamp"
    )
    alone = rows.where("not shared").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest", "stamp")
    return grouped.unionByName(alone)


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns, without those that ``exact_copies`` does not keep."""
    decided = stored(exact_copies(docs, id_column, text_column).where("group_size > 1"), "exact-groups")
    return without_dropped(docs, decided, id_column, text_column)
