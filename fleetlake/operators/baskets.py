"""Menu items that are sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one order that are paired in one place; a larger order is split.
SPLIT_ITEMS = 64


def menu_item_pairs(lines: DataFrame, menu: DataFrame, split: int = SPLIT_ITEMS) -> DataFrame:
    """Per pair of items found in one order: orders with both, with each, and the lift over chance.

    Quantities and repeated lines don't matter, nor do lines without order or
    item.  An order of more than ``split`` items is dealt out: each item goes to
    one of several parts, and every part meets all items, so no task pairs all
    items of a large order.
    """
    sold = lines.select("order_id", F.col("menu_item_id").alias("item")).where("order_id is not null and item is not null").distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / split).cast("int")
    dealt = sold.withColumn("parts", parts)
    left = dealt.select("order_id", F.col("item").alias("item_a"), F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"))
    right = dealt.select(F.col("order_id").alias("other"), F.col("item").alias("item_b"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("across"))
    met = left.join(right, (F.col("order_id") == F.col("other")) & (F.col("part") == F.col("across")) & (F.col("item_a") < F.col("item_b")))
    pairs = met.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))

    counts = sold.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    orders = sold.select(F.count_distinct("order_id").alias("orders"))
    names = menu.select(F.col("menu_item_id").alias("item"), "item_name")
    items = counts.join(names, "item", "left")

    def side(x: str) -> DataFrame:
        return items.select(F.col("item").alias(f"item_{x}"), F.col("item_name").alias(f"name_{x}"), F.col("n").alias(f"orders_{x}"))

    together, a, b = (F.col(x).cast("double") for x in ("orders_together", "orders_a", "orders_b"))
    return (pairs.join(side("a"), "item_a").join(side("b"), "item_b").crossJoin(F.broadcast(orders))  # one row
            .select("item_a", "item_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b",
                    (together * F.col("orders") / (a * b)).alias("lift")))
