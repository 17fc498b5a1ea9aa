"""Bit maps of fixed size that say which keys may be in a set.

A bit that two keys share lets a row through that need not be there. So a map
saves work and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of a map: 1 MB, whatever the number of keys.
MAP_BITS = 1 << 23


def bit_map(keys: DataFrame, least: int = 1) -> DataFrame:
    """A map of the hashed ``key`` values that occur ``least`` times or more, in rows of 4 KB."""
    bit = F.pmod(F.xxhash64("key"), F.lit(MAP_BITS))
    often = keys.groupBy(bit.alias("bit")).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return often.groupBy(F.bitmap_bucket_number(F.col("bit")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit"))).alias("bits")
    )


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the flag ``shared``: whether their ``key`` may be in the map ``keys``."""
    bit = F.pmod(F.xxhash64("key"), F.lit(MAP_BITS))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(keys), F.bitmap_bucket_number(bit) == F.col("bucket"), "left")
    shared = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return found.withColumn("shared", shared).drop("bucket", "bits")
