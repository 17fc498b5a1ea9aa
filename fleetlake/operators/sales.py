"""Sales and service reports over the replica tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import exact_ratio, is_live, money_sum, utc_date
from fleetlake.operators.dims import truck_names
from fleetlake.operators.gold import revenue_daily
from fleetlake.operators.pricing import line_amount


def revenue_daily_live(orders: DataFrame, truck: DataFrame) -> DataFrame:
    """``revenue_daily`` over live orders only: soft-deleted rows are left out first."""
    return revenue_daily(orders.where(is_live(F.col("_deleted"))), truck)


def _deliveries_by_truck(deliveries: DataFrame, orders: DataFrame, truck: DataFrame) -> DataFrame:
    """Deliveries with their order's day and truck; unknown orders and trucks drop."""
    o = orders.select("order_id", "truck_id", utc_date(F.col("order_ts")).alias("day"))
    return deliveries.join(o, "order_id").join(truck_names(truck), "truck_id")


def delivery_daily(deliveries: DataFrame, orders: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (day, truck): deliveries, mean preparation and travel minutes, distance total and mean."""
    d = _deliveries_by_truck(deliveries, orders, truck)
    km = F.col("distance_km")
    daily = d.groupBy("day", "truck_id").agg(
        F.max("truck_name").alias("truck_name"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("prep_time_min").alias("_p"), F.count("prep_time_min").alias("_pn"),
        F.sum("delivery_time_min").alias("_d"), F.count("delivery_time_min").alias("_dn"),
        F.sum(km).alias("_k"), F.count(km).alias("_kn"))
    return daily.select(
        "day", "truck_id", "truck_name", "deliveries",
        exact_ratio(F.col("_p"), F.col("_pn"), 2, precision=10, num_scale=0).alias("avg_prep_min"),
        exact_ratio(F.col("_d"), F.col("_dn"), 2, precision=10, num_scale=0).alias("avg_delivery_min"),
        F.col("_k").cast(DecimalType(38, 3)).alias("total_km"),
        exact_ratio(F.col("_k"), F.col("_kn"), 3, precision=10, num_scale=3).alias("avg_km"))


def delivery_time_quantiles(deliveries: DataFrame, orders: DataFrame, truck: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile delivery minutes per truck.

    ``percentile_approx`` keeps a bounded sketch per truck and merges sketches
    map-side, so the busiest truck never gathers its values in one task.  With
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the count.
    """
    d = _deliveries_by_truck(deliveries, orders, truck).where(F.col("delivery_time_min").isNotNull())
    q = F.percentile_approx("delivery_time_min", [0.5, 0.9], accuracy)
    return d.groupBy("truck_id").agg(
        F.max("truck_name").alias("truck_name"),
        F.count(F.lit(1)).alias("deliveries"), q.alias("_q")).select(
        "truck_id", "truck_name", "deliveries",
        F.col("_q")[0].cast("int").alias("p50_delivery_min"),
        F.col("_q")[1].cast("int").alias("p90_delivery_min"))


def menu_item_sales_daily(items: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Per (day, menu item): lines, units and revenue from order lines (price x qty, rounded)."""
    o = orders.select("order_id", utc_date(F.col("order_ts")).alias("day"))
    daily = items.join(o, "order_id").groupBy("day", "menu_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("bigint").alias("units"),
        money_sum(line_amount(F.col("unit_price"), F.col("qty"))).alias("revenue"))
    names = menu.select("menu_item_id", "item_name")
    return daily.join(names, "menu_item_id", "left").select(
        "day", "menu_item_id", "item_name", "lines", "units", "revenue")


def order_mix_daily(orders: DataFrame) -> DataFrame:
    """Orders and revenue per (day, channel, payment method) with the share of the day's orders.

    The day total is a window over the small grouped result, not over orders.
    """
    g = orders.groupBy(utc_date(F.col("order_ts")).alias("day"), "order_channel",
                       "payment_method").agg(F.count(F.lit(1)).alias("orders"),
                                             money_sum(F.col("total")).alias("revenue"))
    day_total = F.sum("orders").over(Window.partitionBy("day"))
    return g.select("day", "order_channel", "payment_method", "orders", "revenue",
                    exact_ratio(F.col("orders"), day_total, 4, precision=5, num_scale=0)
                    .alias("share"))


def approx_distinct_customers_daily(orders: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (day, truck): the order count and the number of distinct customers.

    A truck has few orders a day, so grouping by customer first takes less
    memory than a sketch for each truck and day, and the count is exact.
    """
    by_customer = orders.groupBy(utc_date(F.col("order_ts")).alias("day"), "truck_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"))
    daily = by_customer.groupBy("day", "truck_id").agg(
        F.sum("_n").alias("orders"), F.count("customer_id").alias("customers"))
    return daily.join(truck_names(truck).select("truck_id"), "truck_id").select(
        "day", "truck_id", "orders", "customers")


def orphan_counts(source: str, facts: DataFrame, truck: DataFrame) -> DataFrame:
    """Facts with a NULL truck, with a truck id the truck table lacks, and those ids."""
    known = truck.select("truck_id").distinct() \
        .withColumn("_k", F.lit(True))
    j = facts.select("truck_id").join(known, "truck_id", "left")
    unknown = F.col("truck_id").isNotNull() & F.col("_k").isNull()
    return j.agg(
        F.count_if(F.col("truck_id").isNull()).alias("null_truck_rows"),
        F.count_if(unknown).alias("unknown_truck_rows"),
        F.count_distinct(F.when(unknown, F.col("truck_id"))).alias("unknown_trucks"),
    ).select(F.lit(source).alias("source"), "*")


def orphan_facts_report(orders: DataFrame, reviews: DataFrame, telemetry: DataFrame,
                        truck: DataFrame) -> DataFrame:
    """Orphan counts for orders, reviews and telemetry (one typed row per distinct message)."""
    return (orphan_counts("orders", orders, truck)
            .unionByName(orphan_counts("reviews", reviews, truck))
            .unionByName(orphan_counts("telemetry", telemetry, truck)))


def top_useful_reviews(safe_reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per truck, the ``k`` live reviews ranked most useful.

    Ranked by useful_count (NULL last), then newest, then review id.  A
    ``row_number() <= k`` filter is planned as a window group limit, which
    trims each truck to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy("truck_id").orderBy(
        F.desc_nulls_last("useful_count"), F.desc_nulls_last("review_ts"), F.asc("review_id"))
    ranked = safe_reviews.where(F.col("truck_id").isNotNull()) \
        .withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "truck_id", F.col("rank").cast("int").alias("rank"), "review_id", "review_ts", "rating",
        "source", "useful_count")

