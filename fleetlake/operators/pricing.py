"""Order pricing from items, stored-amount checks, and delivery inserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import round_half_up

# Pricing rule: 8.5 % tax; tip 5 % for walk-up orders, else 10 %.
TAX_RATE = "0.085"
TIP_RATE_WALKUP = "0.05"
TIP_RATE_OTHER = "0.10"

AMOUNTS = ("subtotal", "tax", "tip", "total")


def line_amount(unit_price: Column, qty: Column) -> Column:
    """Price times quantity, rounded half up to cents."""
    return F.round(unit_price * qty, 2)


def _dec(text: str) -> Column:
    return F.lit(text).cast(DecimalType(4, 3))


def order_pricing(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Subtotal, tax, tip and total of each order, priced from its items.

    Lines are aggregated per order before the join, so the join sees one row
    per order.  An order without lines has a 0.00 subtotal; a line with a NULL
    quantity or price makes the order's amounts NULL.
    """
    line = line_amount(F.col("unit_price"), F.col("qty"))
    per_order = items.groupBy("order_id").agg(
        F.sum(line).alias("_sum"), F.count(F.lit(1)).alias("_n"), F.count(line).alias("_priced"))
    j = orders.select("order_id", "order_channel").join(per_order, "order_id", "left")
    subtotal = (F.when(F.col("_n").isNull(), F.lit(0))
                .when(F.col("_n") == F.col("_priced"), F.col("_sum"))
                .cast(DecimalType(38, 2)))
    tip_rate = F.when(F.col("order_channel") == "walkup", _dec(TIP_RATE_WALKUP)) \
        .otherwise(_dec(TIP_RATE_OTHER))
    priced = j.select("order_id", "order_channel", subtotal.alias("subtotal"))
    priced = priced.select(
        "order_id", "order_channel", "subtotal",
        round_half_up(F.col("subtotal") * _dec(TAX_RATE), 2).alias("tax"),
        round_half_up(F.col("subtotal") * tip_rate, 2).alias("tip"))
    return priced.withColumn(
        "total", (F.col("subtotal") + F.col("tax") + F.col("tip")).cast(DecimalType(38, 2)))


def order_pricing_mismatches(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """Orders whose stored amounts differ from their priced amounts.

    A NULL on either side counts as a difference; ``mismatch`` names the
    differing fields in the order subtotal, tax, tip, total.
    """
    s = orders.select("order_id", *[F.col(a).cast(DecimalType(38, 2)).alias(f"stored_{a}")
                                    for a in AMOUNTS])
    p = priced.select("order_id", *[F.col(a).alias(f"priced_{a}") for a in AMOUNTS])
    j = s.join(p, "order_id")

    def differs(a: str) -> Column:
        x, y = F.col(f"stored_{a}"), F.col(f"priced_{a}")
        return ~F.coalesce(x == y, F.lit(False))

    mismatch = F.concat_ws(",", *[F.when(differs(a), F.lit(a)) for a in AMOUNTS])
    return (j.withColumn("mismatch", mismatch).where(F.col("mismatch") != "")
            .select("order_id", *[f"stored_{a}" for a in AMOUNTS],
                    *[f"priced_{a}" for a in AMOUNTS], "mismatch"))


DELIVERY_COLUMNS = ("delivery_id", "order_id", "prep_time_min", "delivery_time_min", "distance_km")


def first_new_deliveries(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch rows that would be inserted one at a time, keeping one delivery per order.

    Rows are taken in order of ``attempted_at``, ties by ``delivery_id``; the
    first row of each order wins unless the order already has a delivery.  The
    first row is a ``min`` over a struct led by the ordering fields, which
    combines map-side, so an order repeated many times in a batch never lands
    in one task whole.
    """
    order = F.struct(F.col("attempted_at"), *[F.col(c) for c in DELIVERY_COLUMNS])
    firsts = batch.groupBy("order_id").agg(F.min(order).alias("r"))
    new = firsts.join(existing.select("order_id").where(F.col("order_id").isNotNull()),
                      "order_id", "left_anti")
    return new.select(*[F.col("r")[c].alias(c) for c in DELIVERY_COLUMNS])


def delivery_insert_new(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The delivery table after inserting a batch: existing rows plus the first new row per order."""
    return existing.select(*DELIVERY_COLUMNS).unionByName(first_new_deliveries(existing, batch))
