"""Synthetic orders, order lines, deliveries and reviews, generated at any scale.

Every value is a hash draw of (seed, field, row id) - see
``fleetlake.functions.draws`` - so the same parameters give the same rows
whatever the partitioning, and a retried task reproduces its rows exactly.
A uniform pick from a dimension (trucks, customers, menu items) numbers the
dimension 0..N-1 in key order and equi-joins each drawn number to it; the
numbering is computed in parallel, range partition by range partition, so a
large customer table is never numbered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions.draws import seeded_int, seeded_uniform, seeded_uuid
from fleetlake.operators.dims import is_small
from fleetlake.operators.pricing import line_amount, order_pricing

# Categorical values drawn uniformly by the generators.
ORDER_CHANNELS = ("walkup", "app", "delivery")
ORDER_STATUSES = ("placed", "paid", "fulfilled")
PAYMENT_METHODS = ("card", "cash", "mobile", "gift")
REVIEW_SOURCES = ("yelp", "app", "google")

# Fixed review texts by rating band: 9 or more, 7-8, 5-6, below 5.
REVIEW_TEXTS = (
    "Great food and quick service!",
    "Good overall, would come again.",
    "Average experience.",
    "Not satisfied, needs improvement.",
)


def dense_index(df: DataFrame, key: str, index: str = "_idx") -> DataFrame:
    """Number the rows 0..N-1 in ``key`` order (keys unique), without a single-task window.

    Rows are range-partitioned by key and checkpointed, so every later use
    sees the same partitions; each partition numbers its rows locally, and a
    running total over the per-partition counts (one row per partition)
    gives each partition its offset.
    """
    ranged = df.repartitionByRange(key).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(key)) - 1)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(index, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def pick(rows: DataFrame, dim: DataFrame, key: str, seed: int, stream: str, row_id: Column,
         columns: Sequence[str]) -> DataFrame:
    """Attach to each row a uniformly drawn ``dim`` row (with replacement).

    The drawn number is ``floor(u * N)``; the numbered dimension is broadcast
    when small and shuffle-joined otherwise.
    """
    n = dim.count()
    if n == 0:
        raise ValueError(f"cannot draw {key} from an empty table")
    indexed = dense_index(dim.select(key, *[c for c in columns if c != key]), key, f"_i_{stream}")
    if is_small(dim):
        indexed = F.broadcast(indexed)
    drawn = rows.withColumn(
        f"_i_{stream}", F.floor(seeded_uniform(seed, stream, row_id) * F.lit(n)).cast("bigint"))
    return drawn.join(indexed, f"_i_{stream}").drop(f"_i_{stream}")


def _choice(values: Sequence[str], seed: int, stream: str, row_id: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, seeded_int(seed, stream, 1, len(values), row_id))


def _uniform_ts(start: str, end: str, seed: int, stream: str, row_id: Column) -> Column:
    lo = F.unix_micros(F.lit(start).cast("timestamp"))
    hi = F.unix_micros(F.lit(end).cast("timestamp"))
    span = hi - lo + F.lit(1)
    return F.timestamp_micros(lo + F.floor(seeded_uniform(seed, stream, row_id) * span).cast("bigint"))


def generate_order_items(orders: DataFrame, menu: DataFrame, seed: int = 7) -> DataFrame:
    """One to four lines per order, each a uniformly drawn menu item with quantity 1-3."""
    oid = F.col("order_id")
    lines = orders.select("order_id").withColumn(
        "line_no", F.explode(F.sequence(F.lit(1), seeded_int(seed, "lines", 1, 4, oid))))
    line_id = F.concat_ws("#", oid, F.col("line_no").cast("string"))
    lines = lines.withColumn("_line", line_id)
    picked = pick(lines, menu, "menu_item_id", seed, "menu", F.col("_line"),
                  ["menu_item_id", "item_name", "base_price"])
    qty = seeded_int(seed, "qty", 1, 3, F.col("_line"))
    return picked.select(
        seeded_uuid(seed, "order_item", F.col("_line")).alias("order_item_id"),
        "order_id", "menu_item_id", F.col("item_name").alias("item_name_raw"),
        qty.alias("qty"), F.col("base_price").cast(DecimalType(10, 2)).alias("unit_price"),
    ).withColumn("line_total",
                 line_amount(F.col("unit_price"), F.col("qty")).cast(DecimalType(10, 2)))


def generate_orders(spark: SparkSession, truck: DataFrame, customers: DataFrame,
                    menu: DataFrame, n: int = 1500, start: str = "2026-01-04 00:00:00",
                    end: str = "2026-01-05 23:59:59", seed: int = 7
                    ) -> tuple[DataFrame, DataFrame]:
    """``n`` synthetic orders and their lines, priced from the lines.

    Returns (orders, items).  Truck and customer are drawn uniformly with
    replacement, the time uniformly in [start, end], and channel, status and
    payment method uniformly from their value lists.
    """
    rid = F.col("id")
    base = spark.range(n).select("id", seeded_uuid(seed, "order", rid).alias("order_id"))
    with_truck = pick(base, truck, "truck_id", seed, "truck", rid, ["truck_id"])
    with_cust = pick(with_truck, customers, "customer_id", seed, "customer", rid, ["customer_id"])
    headers = with_cust.select(
        "order_id", "truck_id", "customer_id",
        _uniform_ts(start, end, seed, "order_ts", rid).alias("order_ts"),
        _choice(ORDER_CHANNELS, seed, "channel", rid).alias("order_channel"),
        _choice(ORDER_STATUSES, seed, "status", rid).alias("order_status"),
        _choice(PAYMENT_METHODS, seed, "payment", rid).alias("payment_method"))
    items = generate_order_items(headers, menu, seed)
    priced = order_pricing(headers, items).drop("order_channel")
    money = DecimalType(10, 2)
    orders = headers.join(priced, "order_id").select(
        "order_id", "truck_id", "customer_id", "order_ts", "order_channel", "order_status",
        *[F.col(c).cast(money).alias(c) for c in ("subtotal", "tax", "tip", "total")],
        "payment_method")
    return orders, items


def generate_deliveries(orders: DataFrame, deliveries: DataFrame, seed: int = 7) -> DataFrame:
    """One delivery for every delivery-channel order without one.

    Preparation 5-24 minutes, travel 10-59 minutes, distance uniform in
    [0.5, 8.5] km rounded half up to 3 places.  Draws are keyed by order id.
    """
    wanted = orders.where(F.col("order_channel") == "delivery").select("order_id").distinct()
    todo = wanted.join(deliveries.select("order_id"), "order_id", "left_anti")
    oid = F.col("order_id")
    km = F.round(F.lit(0.5) + seeded_uniform(seed, "distance", oid) * F.lit(8.0), 3)
    return todo.select(
        seeded_uuid(seed, "delivery", oid).alias("delivery_id"), "order_id",
        seeded_int(seed, "prep", 5, 24, oid).alias("prep_time_min"),
        seeded_int(seed, "travel", 10, 59, oid).alias("delivery_time_min"),
        km.cast(DecimalType(6, 3)).alias("distance_km"))


def generate_reviews(spark: SparkSession, truck: DataFrame, customers: DataFrame, n: int = 200,
                     start: str = "2026-01-04 00:00:00", end: str = "2026-01-05 23:59:59",
                     seed: int = 7) -> DataFrame:
    """``n`` synthetic reviews: rating 1-10, source, useful count 0-4 and a text by rating band."""
    rid = F.col("id")
    base = spark.range(n).select("id", seeded_uuid(seed, "review", rid).alias("review_id"))
    with_truck = pick(base, truck, "truck_id", seed, "review_truck", rid, ["truck_id"])
    with_cust = pick(with_truck, customers, "customer_id", seed, "review_customer", rid,
                     ["customer_id"])
    rating = seeded_int(seed, "rating", 1, 10, rid)
    text = (F.when(rating >= 9, F.lit(REVIEW_TEXTS[0])).when(rating >= 7, F.lit(REVIEW_TEXTS[1]))
            .when(rating >= 5, F.lit(REVIEW_TEXTS[2])).otherwise(F.lit(REVIEW_TEXTS[3])))
    return with_cust.select(
        "review_id", "truck_id", "customer_id",
        _uniform_ts(start, end, seed, "review_ts", rid).alias("review_ts"),
        rating.alias("rating"), text.alias("review_text"),
        _choice(REVIEW_SOURCES, seed, "source", rid).alias("source"),
        seeded_int(seed, "useful", 0, 4, rid).alias("useful_count"))
