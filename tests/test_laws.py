"""Laws that tie the streaming, incremental and generating jobs to their batch definitions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from fleetlake.operators import generate as gen
from fleetlake.sources.tables import read_table
from tests.compare import spark_rows

NOW = {"availableNow": True}


def split_log(spark, folder, parts=4):
    """Copy the log into ``parts`` files so a stream reads it in several micro-batches."""
    out = tempfile.mkdtemp(prefix="log-")
    recs = read_table(spark, folder, "telemetry_records")
    recs.repartition(parts).write.mode("overwrite").parquet(f"{out}/records")
    return f"{out}/records", out


def test_generators_are_repeatable_and_priced(spark, sf001):
    truck = read_table(spark, sf001, "truck", "truck_id")
    cust = read_table(spark, sf001, "customer_profile", "customer_id")
    menu = read_table(spark, sf001, "menu_item")
    o1, i1 = gen.generate_orders(spark, truck, cust, menu, n=300, seed=3)
    o2, i2 = gen.generate_orders(spark, truck.repartition(5), cust.repartition(3), menu, n=300, seed=3)
    assert spark_rows(o1) == spark_rows(o2) and spark_rows(i1) == spark_rows(i2)
    rows = o1.collect()
    assert len(rows) == 300 and len({r.order_id for r in rows}) == 300
    trucks = {r.truck_id for r in truck.collect()}
    assert all(r.truck_id in trucks for r in rows)
    assert all(r.total == r.subtotal + r.tax + r.tip for r in rows)
    counts = i1.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert 1 <= counts[0] and counts[1] <= 4
    reviews = gen.generate_reviews(spark, truck, cust, n=200, seed=3).collect()
    assert len(reviews) == 200 and all(1 <= r.rating <= 10 for r in reviews)
    assert all((r.rating >= 9) == (r.review_text == gen.REVIEW_TEXTS[0]) for r in reviews)


def test_generated_shares_are_uniform(spark, sf001):
    truck = read_table(spark, sf001, "truck", "truck_id")
    cust = read_table(spark, sf001, "customer_profile", "customer_id")
    menu = read_table(spark, sf001, "menu_item")
    orders, items = gen.generate_orders(spark, truck, cust, menu, n=100_000, seed=11)
    n = orders.count()
    for col, values in (("order_channel", gen.ORDER_CHANNELS), ("payment_method", gen.PAYMENT_METHODS)):
        shares = {r[0]: r[1] / n for r in orders.groupBy(col).count().collect()}
        assert all(abs(shares[v] - 1 / len(values)) < 0.01 for v in values)
    lines = items.count() / n
    assert abs(lines - 2.5) / 2.5 < 0.01
