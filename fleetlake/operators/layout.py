"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one partition per core.

    A large log arrives in many file splits or topic partitions and is left
    as it is.  A small one can sit in a single Parquet row group, which Spark
    reads in one task; only then is it spread round-robin over the default
    parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
