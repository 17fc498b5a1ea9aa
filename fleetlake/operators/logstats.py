"""Log and layer checks: what reached the topic, and whether the telemetry layers agree.

A log has few partitions and one of them can hold a third of all records, so
nothing here gathers a whole partition into one task: counts are two-level
aggregations, top-n uses a window group limit, and gap detection orders
offsets within fixed-size offset blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import seconds_between_floor
from fleetlake.operators.telemetry import MESSAGE_KEY, TYPED_COLUMNS, distinct_messages

# Offsets per block when looking for gaps; a block is ordered within one task.
OFFSET_BLOCK = 1 << 20


def topic_tail(records: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` highest-offset messages of every topic partition, each message once.

    Repeats are removed after ranking, so each task sends on only its own
    highest offsets.
    """
    w = Window.partitionBy("topic", "partition").orderBy(F.desc("offset"))
    top = records.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n)
    return distinct_messages(top.drop("_r")).select("topic", "partition", "offset", "timestamp", "key", "value")


def topic_search(records: DataFrame, pattern: str = "2026-09-15T18:0",
                 limit: int | None = None) -> DataFrame:
    """Messages whose text matches a regular expression, ordered by topic, partition, offset.

    The pattern filter runs before deduplication, so only matching records
    are shuffled.
    """
    hits = records.where(F.col("value").rlike(pattern))
    out = distinct_messages(hits).select("topic", "partition", "offset", "timestamp", "value") \
        .orderBy(*MESSAGE_KEY)
    return out.limit(limit) if limit is not None else out


def _per_message(records: DataFrame) -> DataFrame:
    return records.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_reads"),
        F.min("timestamp").alias("_tmin"), F.max("timestamp").alias("_tmax"),
        F.max(F.col("key").isNull()).alias("_keyless"),
        F.first("value").alias("value"))


def topic_partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, distinct messages, offset and log time ranges, keyless messages."""
    m = _per_message(records)
    return m.groupBy("topic", "partition").agg(
        F.sum("_reads").alias("records"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_tmin").alias("min_timestamp"), F.max("_tmax").alias("max_timestamp"),
        F.count_if("_keyless").alias("keyless_messages"))


def topic_redelivery_report(records: DataFrame) -> DataFrame:
    """Per topic partition: reads beyond a message's first, and payloads produced again.

    Values compare by their SHA-256, which keeps the text itself out of the
    shuffles; a NULL value counts as one distinct value.
    """
    m = _per_message(records.withColumn("value", F.unhex(F.sha2("value", 256))))
    by_value = m.groupBy("topic", "partition", "value").agg(
        F.sum("_reads").alias("_reads"), F.count(F.lit(1)).alias("_msgs"))
    out = by_value.groupBy("topic", "partition").agg(
        F.sum("_reads").alias("records"), F.sum("_msgs").alias("messages"),
        F.count(F.lit(1)).alias("_values"))
    return out.select("topic", "partition", "records", "messages",
                      (F.col("records") - F.col("messages")).alias("redelivered"),
                      (F.col("messages") - F.col("_values")).alias("repeated_payloads"))


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's smallest and largest offset.

    Offsets are ordered only within blocks of ``block`` offsets, in parallel;
    a gap across a block edge is found by ordering the per-block bounds, a
    table of one row per block.
    """
    d = records.select("topic", "partition", "offset").distinct() \
        .withColumn("_b", F.floor(F.col("offset") / F.lit(block)))
    inner_w = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    inner = d.withColumn("_prev", F.lag("offset").over(inner_w)) \
        .where(F.col("offset") - F.col("_prev") > 1) \
        .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"),
                (F.col("offset") - 1).alias("gap_end"))
    bounds = d.groupBy("topic", "partition", "_b").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    edge_w = Window.partitionBy("topic", "partition").orderBy("_b")
    edges = bounds.withColumn("_prev_hi", F.lag("_hi").over(edge_w)) \
        .where(F.col("_lo") - F.col("_prev_hi") > 1) \
        .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"),
                (F.col("_lo") - 1).alias("gap_end"))
    gaps = inner.unionByName(edges)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def late_events_daily(silver: DataFrame) -> DataFrame:
    """Per event day: events, those logged on a later UTC date, and the largest delay in seconds.

    ``event_ts`` is read as UTC wall time; the log time is ``create_time``.
    """
    rows = silver.where(F.col("event_ts").isNotNull())
    event_us = F.unix_micros(F.col("event_ts").cast("timestamp"))
    log_us = F.col("create_time") * F.lit(1000)
    day = F.to_date("event_ts")
    log_day = F.to_date(F.timestamp_millis("create_time"))
    return rows.groupBy(day.alias("ops_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(log_day > day).alias("late_events"),
        F.max(seconds_between_floor(log_us, event_us)).alias("max_delay_seconds"))


def _busiest_truck(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("truck_id").isNotNull()).groupBy("truck_id").count()
            .orderBy(F.desc("count"), "truck_id").limit(1).select("truck_id"))


def _of_truck(df: DataFrame, truck: str | None, busiest_from: DataFrame) -> DataFrame:
    if truck is not None:
        return df.where(F.col("truck_id") == truck)
    return df.join(F.broadcast(_busiest_truck(busiest_from)), "truck_id").select(*df.columns)


def first_events(silver: DataFrame, truck: str | None = None,
                 since: str | dt.datetime = "2026-09-15 18:00:00", n: int = 10) -> DataFrame:
    """The ``n`` earliest events of one truck from ``since``, ties by topic, partition, offset.

    The default truck is the one with the most distinct messages.
    """
    rows = _of_truck(silver, truck, silver)
    rows = rows.where(F.col("event_ts") >= F.lit(since).cast("timestamp_ntz"))
    return rows.orderBy("event_ts", *MESSAGE_KEY).limit(n).select(*TYPED_COLUMNS)


def check_event_layers(silver: DataFrame, lake: DataFrame, truck: str | None = None,
                       lo: str = "2026-09-15 00:00:00", hi: str = "2026-09-16 00:00:00") -> DataFrame:
    """One truck's events in the typed (silver) and lake tables over [lo, hi): count, first, last."""
    lo_c, hi_c = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")

    def layer(name: str, df: DataFrame) -> DataFrame:
        rows = _of_truck(df.select(*TYPED_COLUMNS), truck, silver.select(*TYPED_COLUMNS))
        rows = rows.where((F.col("event_ts") >= lo_c) & (F.col("event_ts") < hi_c))
        return rows.agg(F.count(F.lit(1)).alias("rows"), F.min("event_ts").alias("min_ts"),
                        F.max("event_ts").alias("max_ts")).select(F.lit(name).alias("layer"), "*")

    return layer("typed", silver).unionByName(layer("lake", lake))
