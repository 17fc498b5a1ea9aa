"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node it is connected to.

    ``links`` has columns ``a`` and ``b``. Each round hangs larger neighbours,
    then smaller ones, on the smallest node in sight, until nothing changes;
    the number of rounds grows with the logarithm of the longest chain.
    """
    def ordered(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links, before = stored(ordered(links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("at")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.join(lowest, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        rest = hung.join(lowest, F.col("a") == F.col("at")).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = stored(ordered(rest.select("link.*")), "links")
