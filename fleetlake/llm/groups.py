"""Join rows with what is known of their group, where one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.bitmaps import among, bit_map

#: The rows of a group of at least so many are dealt over several tasks, each with a copy of the group's row.
LARGE_GROUP, COPIES = 1000, 256


def with_group(rows: DataFrame, groups: DataFrame, key: str, number: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each ``group`` and its ``size``.

    Rows whose ``key`` is no group are left out. ``number`` is a column of whole
    numbers that differ within a group. A small group that shares its place in
    the bit map with a large one is dealt out as well, at no harm.
    """
    large = bit_map(groups.where(F.col("size") >= LARGE_GROUP).select(F.col("group").alias("key")))
    marked = among(rows.select(F.struct("*").alias("whole"), F.col(key).alias("key"), F.col(number).alias("number")), large)
    dealt = marked.withColumn("part", F.when(F.col("shared"), F.pmod(F.xxhash64("number"), F.lit(COPIES))).otherwise(0).cast("int"))
    copied = among(groups.select(F.struct("*").alias("found"), F.col("group").alias("key")), large)
    parts = F.when(F.col("shared"), F.sequence(F.lit(0), F.lit(COPIES - 1))).otherwise(F.array(F.lit(0)))
    copied = copied.select("found", "key", F.explode(parts).alias("part"))
    return dealt.join(copied, ["key", "part"]).select("whole.*", "found.*")
