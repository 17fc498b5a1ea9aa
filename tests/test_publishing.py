"""Jobs that leave tables, views and messages behind: what is stored equals what they return."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import baskets, customers, episodes, governance
from fleetlake.plans import publish_jobs, report_jobs
from fleetlake.plans.common import Inputs
from fleetlake.sources.catalog import DATABASE, read_tags, register_table
from fleetlake.sources.tables import read_table
from tests.compare import spark_rows


def test_demo_adds_the_same_rows_to_every_layer(spark, sf001):
    rows = publish_jobs.demo_generate_validate(spark, sf001).collect()
    added = {(r.flow, r.layer, r.day.day): r.rows_after - r.rows_before for r in rows}
    assert len(rows) == 12
    for flow, total in (("orders", 1500), ("reviews", 200)):
        by_layer = [[added[flow, layer, day] for day in (4, 5)] for layer in ("replica", "gold", "scorecard")]
        assert by_layer[0] == by_layer[1] == by_layer[2] and sum(by_layer[0]) == total


def test_erasing_twice_changes_nothing(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in customers.CUSTOMER_TABLES}
    log = publish_jobs.customer_erase(spark, sf001)
    assert log.count() == log.distinct().count() > 0
    erased = {r.erased for r in customers.erased_ids(tables["customer_profile"]).collect()}
    for name, before in tables.items():
        after = spark.table(f"{DATABASE}.{name}")
        assert after.count() == before.count() and after.columns == before.columns
        assert customers.erasure_log(name, after, customers.erased_ids(after if name == "customer_profile" else tables["customer_profile"])).count() == 0
        if name != "customer_profile":
            assert after.where(F.col("customer_id").isin(*erased)).count() == 0
    changed = log.where("table_name = 'order_header'").count()
    assert changed == tables["order_header"].where(F.col("customer_id").isin(*erased)).count()


def test_split_orders_give_every_pair_once(spark):
    orders = {"big": "abcdefghij", "two": "ab", "one": "a", "rest": "cad"}
    lines = spark.createDataFrame([(o, x) for o, items in orders.items() for x in items * 2] + [(None, "a"), ("one", None)], "order_id string, menu_item_id string")
    menu = spark.createDataFrame([("a", "Taco")], "menu_item_id string, item_name string")
    want = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    for split in (1, 3, 64):
        found = baskets.menu_item_pairs(lines, menu, split).collect()
        assert {(r.item_a, r.item_b): r.orders_together for r in found} == want
        pair = next(r for r in found if (r.item_a, r.item_b) == ("a", "b"))
        assert (pair.name_a, pair.name_b, pair.orders_a, pair.orders_b, pair.lift) == ("Taco", None, 4, 2, 1.0)


def test_warm_episodes_over_midnight(spark):
    at = lambda day, hour: dt.datetime(2026, 9, day, hour)
    said = [(at(1, 20), 9), (at(1, 22), 10), (at(2, 1), 12), (at(2, 1), 3), (at(3, 1), 8.5), (at(3, 2), 8), (at(3, 3), 9), (at(3, 4), 1), (at(5, 1), 11), (None, 50)]
    rows = [(t, "t", "FRIDGE_TEMP_C", str(x), "log", 0, i, i) for i, (t, x) in enumerate(said)] + [(at(2, 5), "t", "SPEED_KMH", "3", "log", 0, 99, 99)]
    events = spark.createDataFrame(rows, "event_ts timestamp_ntz, truck_id string, event_type string, a string, topic string, partition int, offset long, create_time long")
    truck = spark.createDataFrame([("t", "One")], "truck_id string, truck_name string")
    found = episodes.fridge_warm_episodes(events.withColumn("amount", F.col("a").cast("decimal(10,2)")), truck).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.readings, float(r.peak_temp_c), r.recovered_at) for r in found] == [
        (at(1, 20), at(3, 1), 4, 12, at(3, 2)), (at(3, 3), at(3, 3), 1, 9, at(3, 4)), (at(5, 1), at(5, 1), 1, 11, None)]


def test_governed_views_hide_private_columns(spark, sf001):
    for name, source, frame in (("customer_safe", "customer_profile", governance.customer_safe), ("review_safe", "review", governance.review_safe)):
        getattr(report_jobs, name)(spark, sf001)
        want = frame(read_table(spark, sf001, source))
        view = spark.table(f"{DATABASE}.{name}")
        assert view.columns == want.columns and spark_rows(view) == spark_rows(want)
        assert {(r.tag, r.value) for r in read_tags(spark, [f"{DATABASE}.{name}"]).collect()} >= {("LAYER", "GOVERNED"), ("SENSITIVITY", "FREE_TEXT")}


def test_generated_rows_are_appended(spark, sf001):
    for job, name, count in ((publish_jobs.generate_orders, "order_header", 1500), (publish_jobs.generate_reviews, "review", 200)):
        inp = Inputs(spark, sf001)
        tables = publish_jobs._Tables(inp, "append", *(["order_header", "order_item", "delivery"] if count == 1500 else ["review"]))
        append = publish_jobs._append_orders if count == 1500 else publish_jobs._append_reviews
        new = append(tables, count, publish_jobs.SEED)
        assert spark_rows(new) == spark_rows(job(spark, sf001))
        assert tables.read(name).count() == read_table(spark, sf001, name).count() + count
    orders = publish_jobs.generate_orders(spark, sf001, 50)
    assert orders.count() == 50


def test_table_moves_from_plain_to_partitioned_files(spark, tmp_path):
    rows = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("day"))
    plain, by_day = str(tmp_path / "plain"), str(tmp_path / "by_day")
    rows.write.parquet(plain)
    rows.where("id < 4").write.partitionBy("day").parquet(by_day)
    register_table(spark, "moved_to_days", plain)
    register_table(spark, "moved_to_days", by_day, partitioned=True)
    assert sorted(map(tuple, spark.table("moved_to_days").select("id", "day").collect())) == [(0, 0), (1, 1), (2, 2), (3, 0)]
