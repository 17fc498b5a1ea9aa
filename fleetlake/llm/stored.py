"""Intermediate tables in the shared folder of a session, and filters by decisions in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.bitmaps import among, bit_map
from fleetlake.session import job_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read them back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    spark = rows.sparkSession
    folder = job_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stamp(text: Column) -> Column:
    """A hash that tells texts of one id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without_dropped(docs: DataFrame, decided: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows of ``docs``, all columns, but for those that ``decided`` (id, stamp, kept) drops.

    Rows that are not in ``decided`` stay. Where it keeps one of several rows
    with the same id and text, any one of them stays. A bit map lets most other
    rows pass in place, so few texts are moved between tasks.
    """
    rows = decided.groupBy(F.col("id").alias("other"), F.col("stamp").alias("same")).agg(
        F.max("kept").alias("keep"), F.count("*").alias("n")
    )
    name = F.struct("other", "same").alias("key")
    concerned = bit_map(rows.where("not keep or n > 1").select(name))
    packed = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), stamp(F.col(text_column)).alias("stamp"))
    packed = among(packed.withColumn("key", F.struct(F.col("id").alias("other"), F.col("stamp").alias("same"))), concerned)
    match = (F.col("stamp") == F.col("same")) & F.col("id").eqNullSafe(F.col("other"))
    left = packed.where("shared").select("doc", "id", "stamp").join(rows.where("not keep"), match, "left_anti")
    twins = rows.where("keep and n > 1")
    if not twins.isEmpty():
        one = left.join(twins, match, "left_semi").groupBy("id", "stamp").agg(F.first("doc").alias("doc"))
        left = left.join(twins, match, "left_anti").unionByName(one)
    return packed.where("not shared").select("doc.*").unionByName(left.select("doc.*"))
