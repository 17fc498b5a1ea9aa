"""Spells in which a truck's fridge stayed warm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.gold import join_truck_null_safe

WARM_ABOVE_C = 8


def fridge_warm_episodes(events: DataFrame, truck: DataFrame, limit: float = WARM_ABOVE_C) -> DataFrame:
    """Longest runs of warm moments of each truck, in time order.

    Readings of one truck at one time are a moment, warm if any is above
    ``limit``.  Runs are found within each day first.  Only a day's first and
    last run can go on in another day, so only these are then followed over the
    truck's days: a busy truck is never sorted in one task.
    """
    amount = F.when(F.col("event_type") == "FRIDGE_TEMP_C", F.col("amount"))
    warm = F.when(amount > limit, amount)
    # Tests on aggregates stay out of the JSON parse of typed telemetry.
    moments = (events.groupBy("truck_id", "event_ts")
               .agg(F.count(amount).alias("_read"), F.count("event_ts").alias("_timed"), F.count(warm).alias("readings"), F.max(warm).alias("peak"))
               .where("_read > 0 and _timed > 0"))
    known = join_truck_null_safe(moments, truck).select(
        "truck_id", "truck_name", F.col("event_ts").alias("at"), F.to_date("event_ts").alias("day"), (F.col("readings") > 0).alias("warm"), "readings", "peak")

    in_day = Window.partitionBy("truck_id", "day").orderBy("at")
    turned = F.coalesce((F.lag("warm").over(in_day) != F.col("warm")).cast("int"), F.lit(0))
    numbered = known.withColumn("next", F.lead("at").over(in_day)).withColumn("turned", turned).withColumn("run", F.sum("turned").over(in_day))
    runs = numbered.groupBy("truck_id", "truck_name", "day", "run", "warm").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("readings").alias("readings"), F.max("peak").alias("peak_temp_c"),
        F.max_by("next", "at").alias("next"))
    at_edge = (F.col("run") == 0) | F.col("next").isNull()

    by_time = Window.partitionBy("truck_id").orderBy("started_at")
    goes_on = F.lag(F.col("warm") & F.col("next").isNull()).over(by_time)  # warm until its day's last moment
    edges = runs.where(at_edge).withColumns({
        "next": F.coalesce("next", F.lead("started_at").over(by_time)),
        "new": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
    }).withColumn("episode", F.sum("new").over(by_time)).where("warm")
    joined = edges.groupBy("truck_id", "truck_name", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"),
        F.max("peak_temp_c").alias("peak_temp_c"), F.max_by("next", "started_at").alias("recovered_at"))
    columns = ("truck_id", "truck_name", "started_at", "ended_at", "readings", "peak_temp_c")
    inner = runs.where(~at_edge & F.col("warm")).select(*columns, F.col("next").alias("recovered_at"))
    return inner.unionByName(joined.select(*columns, "recovered_at"))
