"""Reconciliation checks: did the data arrive, and do the layers agree?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import money_sum, utc_date


def _ts(value: str | dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


def time_range(df: DataFrame, col: str, lo, hi=None) -> DataFrame:
    """Rows with ``lo <= col < hi``, or ``col >= lo`` without an upper bound."""
    cond = F.col(col) >= _ts(lo)
    if hi is not None:
        cond = cond & (F.col(col) < _ts(hi))
    return df.where(cond)


def check_orders_daily(orders: DataFrame, lo="2026-12-01 00:00:00", hi=None) -> DataFrame:
    """Daily order count and revenue in a time range, every row counted."""
    rows = time_range(orders, "order_ts", lo, hi)
    return rows.groupBy(utc_date(F.col("order_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum(F.col("total")).alias("revenue")).orderBy("day")


def check_reviews_daily(reviews: DataFrame, lo="2026-12-01 00:00:00",
                        hi="2027-01-01 00:00:00") -> DataFrame:
    """Daily review count (NULL ratings included) and mean rating in a half-open range."""
    rows = time_range(reviews, "review_ts", lo, hi)
    return rows.groupBy(utc_date(F.col("review_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    ).orderBy("day")


def check_revenue_layers(orders: DataFrame, revenue: DataFrame, scorecard: DataFrame,
                         since: str | dt.date = "2026-12-01") -> DataFrame:
    """Daily orders and revenue at replica, gold and scorecard level, with the gaps.

    ``gold_gap`` is the revenue of orders with a NULL or unknown truck;
    ``scorecard_gap`` is 0 inside the scorecard lookback.
    """
    since_c = F.lit(since).cast("date")
    dec = DecimalType(38, 2)
    rep = (orders.where(utc_date(F.col("order_ts")) >= since_c)
           .groupBy(utc_date(F.col("order_ts")).alias("day"))
           .agg(F.count(F.lit(1)).alias("replica_orders"),
                F.sum("total").cast(dec).alias("replica_revenue")))
    gold = (revenue.where(F.col("sales_date") >= since_c)
            .groupBy(F.col("sales_date").alias("day"))
            .agg(F.sum("orders_cnt").alias("gold_orders"),
                 F.sum("revenue").cast(dec).alias("gold_revenue")))
    card = (scorecard.where(F.col("day") >= since_c).groupBy("day")
            .agg(F.sum("orders_cnt").alias("scorecard_orders"),
                 F.sum("revenue").cast(dec).alias("scorecard_revenue")))
    j = rep.join(gold, "day", "full_outer").join(card, "day", "full_outer")
    return j.select(
        "day", "replica_orders", "replica_revenue", "gold_orders", "gold_revenue",
        "scorecard_orders", "scorecard_revenue",
        (F.col("replica_revenue") - F.col("gold_revenue")).cast(dec).alias("gold_gap"),
        (F.col("gold_revenue") - F.col("scorecard_revenue")).cast(dec).alias("scorecard_gap"),
    ).orderBy("day")
