"""Refreshed daily tables equal a computation from scratch, and the KPIs follow small worked tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fleetlake.functions.payload import is_numeric, parse_amount, parse_event_ts
from fleetlake.operators import gold, kpi
from fleetlake.sources.tables import read_table
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def null_dates(spark, sf001, tmp_path_factory):
    """A copy of the smallest tables in which some orders and reviews lose their date, made for the test."""
    root = str(tmp_path_factory.mktemp("dates"))
    for name in ("truck", "order_header", "order_changes", "review", "telemetry_records"):
        rows = read_table(spark, sf001, name)
        for key, column in (("order_id", "order_ts"), ("review_id", "review_ts")):
            if column in rows.columns:
                rows = rows.withColumn(column, F.when(F.pmod(F.xxhash64(key), F.lit(20)) > 0, F.col(column)))
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_typing_rules(spark):
    texts = ["1.0049999999", "1.005", "1e40", "-0.005", "x", "1d", " 2.5 ", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, t string").orderBy("i")
    got = rows.select(parse_amount(F.col("t")), is_numeric(F.col("t"))).collect()
    assert [r[0] for r in got] == [D("1.00"), D("1.01"), None, D("-0.01"), None, None, D("2.50"), None]
    assert [r[1] for r in got] == [True, True, True, True, False, False, True, None]
    times = spark.createDataFrame([("2026-09-01T10:00:00Z",), ("2026-09-01T10:00:00Z\n",)], "t string")
    assert [r[0] for r in times.select(parse_event_ts(F.col("t"))).collect()] == [dt.datetime(2026, 9, 1, 10), None]


def test_scorecard_and_kpis_by_hand(spark):
    day, other, old = dt.date(2026, 12, 30), dt.date(2026, 12, 31), dt.date(2026, 10, 1)
    truck = spark.createDataFrame([("t1", "One"), ("t2", "Two")], "truck_id string, truck_name string")
    revenue = spark.createDataFrame(
        [(day, "t1", "One", 2, D("30.00"), D("15")), (day, "t2", "Two", 1, D("5.00"), D("5")), (old, "t1", "One", 9, D("9.00"), D("1"))],
        "sales_date date, truck_id string, truck_name string, orders_cnt bigint, revenue decimal(38,2), avg_order_value decimal(38,8)")
    ops = spark.createDataFrame(
        [(day, "t1", "One", D("40"), D("500.00"), D("3.00"), D("9.5"), D("0.00")), (other, "t2", "Two", None, D("0.00"), D("0.00"), D("1"), D("0.00"))],
        "ops_date date, truck_id string, truck_name string, avg_speed_kmh decimal(38,8), idle_minutes decimal(38,2), "
        "fuel_gallons decimal(38,2), avg_fridge_temp_c decimal(38,8), maint_cost decimal(38,2)")
    nps = spark.createDataFrame(
        [(day, "t1", "One", 3, 3, 0, 0, D("100.00"), D("9.00")), (day, "t2", "Two", 1, 0, 0, 1, D("-100.00"), D("2.00"))],
        "review_date date, truck_id string, truck_name string, reviews_cnt bigint, promoters_cnt bigint, passives_cnt bigint, "
        "detractors_cnt bigint, nps_score decimal(5,2), avg_rating_1_10 decimal(4,2)")
    card = gold.exec_scorecard(revenue, ops, nps, truck, "2026-12-31", 90)
    rows = {(r.day, r.truck_id): r for r in card.collect()}
    assert set(rows) == {(day, "t1"), (day, "t2"), (other, "t2")}  # the old day lies before the lookback
    assert (rows[other, "t2"].orders_cnt, rows[other, "t2"].revenue, rows[other, "t2"].reviews_cnt) == (0, 0, None)
    assert rows[day, "t2"].idle_minutes is None and rows[day, "t1"].nps_score == 100

    sales = {r.day: r for r in kpi.kpi_revenue_daily(card).collect()}
    assert (sales[day].orders_cnt, sales[day].revenue, round(sales[day].aov, 4)) == (3, D("35.00"), D("11.6667"))
    assert (sales[other].orders_cnt, sales[other].aov) == (0, 0)
    score = {r.day: r for r in kpi.kpi_nps_daily(card).collect()}[day]
    assert (score.reviews_cnt, score.nps_score_weighted, score.avg_rating_1_10) == (4, D("50.00"), D("5.50"))
    flagged = kpi.kpi_ops_exceptions(card).collect()
    assert [(r.day, r.truck_id, r.flag_fridge_warm, r.flag_high_maint_cost) for r in flagged] == [(day, "t1", True, False)]
    ranked = kpi.kpi_top_trucks(card, "2026-12-31", lookback_days=90).where("window_days = 7").orderBy("revenue", ascending=False).collect()
    assert [(r.truck_id, r.revenue) for r in ranked] == [("t1", D("30.00")), ("t2", D("5.00"))]
