"""KPI views over the executive scorecard, and reports built on them.

The views read the stored scorecard; they never go back to the facts, so the
fleet net promoter score weights already rounded truck scores, as published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import exact_ratio, round_half_up
from fleetlake.operators.gold import OPS_MEASURES, nps_counts, nps_score
from fleetlake.operators.dims import truck_names

# Limits of the operations exception flags: fridge degrees C, idle minutes,
# maintenance cost.  A measure must exceed its limit.
EXCEPTION_LIMITS = {"fridge": 8, "idle": 240, "maint": 500}

# Trailing windows of the top-trucks ranking, in days, with their labels.
TOP_TRUCK_WINDOWS = (7, 30, 90)


def _date(as_of: str | dt.date) -> Column:
    return F.lit(as_of).cast("date")


def kpi_revenue_daily(scorecard: DataFrame) -> DataFrame:
    """Fleet orders, revenue and average order value per scorecard day, newest first.

    A day with only telemetry or reviews has 0 orders and an aov of 0.
    """
    daily = scorecard.groupBy("day").agg(
        F.sum("orders_cnt").alias("orders_cnt"),
        F.sum("revenue").cast(DecimalType(38, 2)).alias("revenue"))
    aov = F.when(F.col("orders_cnt") == 0, F.lit(0).cast(DecimalType(38, 8))) \
        .otherwise(exact_ratio(F.col("revenue"), F.col("orders_cnt"), 8))
    return daily.select("day", "orders_cnt", "revenue", aov.alias("aov")).orderBy(F.desc("day"))


def kpi_nps_daily(scorecard: DataFrame) -> DataFrame:
    """Fleet reviews, review-weighted NPS and the unweighted mean truck rating per day."""
    cnt = F.col("reviews_cnt")
    weighted = F.sum(F.when(F.col("nps_score").isNotNull(), F.col("nps_score") * cnt))
    counted = F.sum(F.when(F.col("nps_score").isNotNull(), cnt))
    daily = scorecard.groupBy("day").agg(
        F.sum(cnt).alias("reviews_cnt"),
        weighted.alias("_w"), counted.alias("_n"),
        F.sum("avg_rating_1_10").alias("_r"), F.count("avg_rating_1_10").alias("_rn"))
    return daily.select(
        "day", "reviews_cnt",
        exact_ratio(F.col("_w"), F.col("_n"), 2, precision=5).alias("nps_score_weighted"),
        exact_ratio(F.col("_r"), F.col("_rn"), 2, precision=4).alias("avg_rating_1_10"),
    ).orderBy("day")


def exception_flags(limits: dict[str, float] | None = None) -> list[Column]:
    """The three strict flags; a NULL measure gives FALSE."""
    lim = {**EXCEPTION_LIMITS, **(limits or {})}
    return [
        F.coalesce(F.col("avg_fridge_temp_c") > lim["fridge"], F.lit(False)).alias("flag_fridge_warm"),
        F.coalesce(F.col("idle_minutes") > lim["idle"], F.lit(False)).alias("flag_excess_idle"),
        F.coalesce(F.col("maint_cost") > lim["maint"], F.lit(False)).alias("flag_high_maint_cost"),
    ]


def kpi_ops_exceptions(scorecard: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Truck-days with a warm fridge, excess idling or high maintenance cost."""
    flagged = scorecard.select("day", "truck_id", "truck_name", *OPS_MEASURES,
                               *exception_flags(limits))
    return flagged.where(F.col("flag_fridge_warm") | F.col("flag_excess_idle")
                         | F.col("flag_high_maint_cost"))


def trailing_totals(scorecard: DataFrame, as_of: str | dt.date,
                    windows: Sequence[int] = TOP_TRUCK_WINDOWS) -> DataFrame:
    """Orders and revenue per (window, truck) over trailing windows, in one scan.

    Each scorecard row is repeated once per window it falls in, so the three
    window totals come from a single grouping instead of three scans.
    """
    w = F.explode(F.array(*[F.lit(n) for n in windows])).alias("window_days")
    rows = scorecard.select("day", "truck_id", "truck_name", "orders_cnt", "revenue", w)
    rows = rows.where(F.col("day") >= F.date_sub(_date(as_of), F.col("window_days")))
    return rows.groupBy("window_days", "truck_id").agg(
        F.max("truck_name").alias("truck_name"),
        F.sum("orders_cnt").alias("orders_cnt"),
        F.sum("revenue").alias("_rev"))


def kpi_top_trucks(scorecard: DataFrame, as_of: str | dt.date,
                   windows: Sequence[int] = TOP_TRUCK_WINDOWS, lookback_days: int = 90) -> DataFrame:
    """Dense revenue rank of every truck within each trailing window.

    The scorecard holds ``lookback_days`` of history, so a longer window is
    rejected.  A window's rows are at most the number of trucks, a fixed
    dimension, so ranking them in one task per window is bounded.
    """
    too_long = [n for n in windows if n > lookback_days]
    if too_long:
        raise ValueError(f"windows {too_long} exceed the scorecard lookback of {lookback_days} days")
    totals = trailing_totals(scorecard, as_of, windows)
    rank_w = Window.partitionBy("window_days").orderBy(F.desc("revenue"))
    return totals.select(
        F.col("window_days").cast("int").alias("window_days"),
        F.concat(F.col("window_days").cast("string"), F.lit("D")).alias("window"),
        "truck_id", "truck_name", "orders_cnt",
        round_half_up(F.col("_rev"), 2).alias("revenue"),
        exact_ratio(F.col("_rev"), F.col("orders_cnt"), 8).alias("aov"),
    ).withColumn("revenue_rank", F.dense_rank().over(rank_w).cast("int"))


def top_trucks_top_n(ranked: DataFrame, n: int = 10,
                     windows: Sequence[str] = ("7D", "30D", "90D")) -> DataFrame:
    """Ranks up to ``n`` in the chosen windows; ties can give more than ``n`` rows."""
    return (ranked.where(F.col("window").isin(*windows) & (F.col("revenue_rank") <= n))
            .orderBy("window_days", "revenue_rank", "truck_id"))


def _pick_truck(df: DataFrame, truck: str | None) -> DataFrame:
    """Rows of one truck; by default the truck with the most rows, ties to the smallest id.

    The default is found by a grouped count and a one-row join, so no rows go
    through the driver.
    """
    if truck is not None:
        return df.where(F.col("truck_id") == truck)
    top = (df.where(F.col("truck_id").isNotNull()).groupBy("truck_id").count()
           .orderBy(F.desc("count"), "truck_id").limit(1).select("truck_id"))
    return df.join(F.broadcast(top), "truck_id").select(*df.columns)


def latest_ops_days(ops: DataFrame, truck: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` latest daily operations rows of one truck."""
    rows = _pick_truck(ops, truck)
    return rows.select("ops_date", "truck_id", *OPS_MEASURES).orderBy(F.desc("ops_date")).limit(n)


def latest_exceptions(exceptions: DataFrame, truck: str | None = None, n: int = 20) -> DataFrame:
    """The ``n`` latest exception days of one truck."""
    return _pick_truck(exceptions, truck).orderBy(F.desc("day")).limit(n)


def latest_revenue_days(kpi: DataFrame, since: str | dt.date = "2026-12-01", n: int = 10) -> DataFrame:
    """The ``n`` latest fleet revenue days on or after ``since``."""
    return kpi.where(F.col("day") >= _date(since)).orderBy(F.desc("day")).limit(n)


def exception_counts(exceptions: DataFrame) -> DataFrame:
    """Per truck: exception days of each kind, all exception days and the latest one."""
    return exceptions.groupBy("truck_id").agg(
        F.max("truck_name").alias("truck_name"),
        F.count_if("flag_fridge_warm").alias("fridge_warm_days"),
        F.count_if("flag_excess_idle").alias("excess_idle_days"),
        F.count_if("flag_high_maint_cost").alias("high_maint_days"),
        F.count(F.lit(1)).alias("exception_days"),
        F.max("day").alias("last_exception_day"))


def scorecard_coverage(scorecard_presence: DataFrame) -> DataFrame:
    """Scorecard truck-days per combination of orders, telemetry and reviews present."""
    return (scorecard_presence.groupBy("has_orders", "has_ops", "has_reviews")
            .agg(F.count(F.lit(1)).alias("truck_days")))


def truck_nps_windows(reviews: DataFrame, truck: DataFrame, as_of: str | dt.date,
                      windows: Sequence[int] = TOP_TRUCK_WINDOWS) -> DataFrame:
    """Net promoter score per truck over trailing windows, counted from reviews.

    Reviews are first reduced to daily band counts per truck, then each day is
    repeated per window it falls in; counts add exactly, unlike rounded scores.
    """
    r = F.col("rating")
    daily = reviews.groupBy(F.to_date("review_ts").alias("d"), "truck_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(r >= 9).alias("p"), F.count_if(r <= 6).alias("x"))
    w = F.explode(F.array(*[F.lit(n) for n in windows])).alias("window_days")
    rows = daily.select("*", w).where(F.col("d") >= F.date_sub(_date(as_of), F.col("window_days")))
    sums = rows.groupBy("window_days", "truck_id").agg(
        F.sum("c").alias("reviews_cnt"), F.sum("p").alias("promoters_cnt"),
        F.sum("x").alias("detractors_cnt"))
    return sums.join(truck_names(truck), "truck_id").select(
        F.col("window_days").cast("int").alias("window_days"), "truck_id", "truck_name",
        "reviews_cnt", "promoters_cnt", "detractors_cnt",
        nps_score(F.col("promoters_cnt"), F.col("detractors_cnt"), F.col("reviews_cnt"))
        .alias("nps_score"))


def nps_by_source_daily(reviews: DataFrame, truck: DataFrame) -> DataFrame:
    """Fleet net promoter score per day and normalized review source (trimmed, lower-case)."""
    known = truck_names(truck).select("truck_id")
    src = F.lower(F.regexp_replace("source", r"^\s+|\s+\z", ""))
    daily = (reviews.join(known, "truck_id")
             .groupBy(F.to_date("review_ts").alias("review_date"), src.alias("source"))
             .agg(*nps_counts()))
    return daily.select(
        "review_date", "source", "reviews_cnt", "promoters_cnt", "detractors_cnt",
        nps_score(F.col("promoters_cnt"), F.col("detractors_cnt"), F.col("reviews_cnt"))
        .alias("nps_score"))


# Spark SQL bodies of the published KPI views over a stored scorecard table
# ``{source}``; they compute what the DataFrame functions above compute.
KPI_REVENUE_DAILY_VIEW = """
SELECT day, orders_cnt, revenue,
       CASE WHEN orders_cnt = 0 THEN CAST(0 AS DECIMAL(38,8))
            ELSE CAST(ROUND(try_divide(CAST(revenue AS DECIMAL(25,2)),
                                       CAST(orders_cnt AS DECIMAL(12,0))), 8) AS DECIMAL(38,8))
       END AS aov
FROM (SELECT day, SUM(orders_cnt) AS orders_cnt, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
      FROM {source} GROUP BY day)
"""

KPI_NPS_DAILY_VIEW = """
SELECT day, SUM(reviews_cnt) AS reviews_cnt,
       CAST(ROUND(try_divide(
           CAST(SUM(CASE WHEN nps_score IS NOT NULL THEN nps_score * reviews_cnt END) AS DECIMAL(25,2)),
           CAST(SUM(CASE WHEN nps_score IS NOT NULL THEN reviews_cnt END) AS DECIMAL(12,0))), 2)
            AS DECIMAL(5,2)) AS nps_score_weighted,
       CAST(ROUND(try_divide(CAST(SUM(avg_rating_1_10) AS DECIMAL(25,2)),
                             CAST(COUNT(avg_rating_1_10) AS DECIMAL(12,0))), 2)
            AS DECIMAL(4,2)) AS avg_rating_1_10
FROM {source} GROUP BY day
"""

KPI_OPS_EXCEPTIONS_VIEW = """
SELECT * FROM (
  SELECT day, truck_id, truck_name, avg_speed_kmh, idle_minutes, fuel_gallons,
         avg_fridge_temp_c, maint_cost,
         coalesce(avg_fridge_temp_c > {fridge}, false) AS flag_fridge_warm,
         coalesce(idle_minutes > {idle}, false) AS flag_excess_idle,
         coalesce(maint_cost > {maint}, false) AS flag_high_maint_cost
  FROM {source})
WHERE flag_fridge_warm OR flag_excess_idle OR flag_high_maint_cost
"""
