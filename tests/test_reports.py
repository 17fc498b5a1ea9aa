"""Rankings and "latest rows" reports on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fleetlake.operators import kpi

day = lambda n: dt.date(2026, 12, n)


@pytest.fixture(scope="module")
def flagged(spark):
    """Exception days made up for the tests: three of truck a, one of truck b."""
    rows = [(day(1), "a", "A", True, False, False), (day(3), "a", "A", True, True, False), (day(2), "a", "A", False, False, True), (day(9), "b", "B", False, True, False)]
    return spark.createDataFrame(rows, "day date, truck_id string, truck_name string, flag_fridge_warm boolean, flag_excess_idle boolean, flag_high_maint_cost boolean")


def test_exceptions_per_truck(flagged):
    counts = {r.truck_id: tuple(r)[2:] for r in kpi.exception_counts(flagged).collect()}
    assert counts == {"a": (2, 1, 1, 3, day(3)), "b": (0, 1, 0, 1, day(9))}
    assert [r.day for r in kpi.latest_exceptions(flagged, n=2).collect()] == [day(3), day(2)]  # truck a has most days
    assert [r.day for r in kpi.latest_exceptions(flagged, "b").collect()] == [day(9)]


def test_ties_can_exceed_the_top_n(spark):
    rows = [(7, "7D", "c", 2), (7, "7D", "b", 1), (7, "7D", "a", 1), (7, "7D", "d", 3), (30, "30D", "a", 1), (90, "90D", "a", 5)]
    ranked = spark.createDataFrame(rows, "window_days int, window string, truck_id string, revenue_rank int")
    top = lambda *x: [(r.window, r.truck_id) for r in kpi.top_trucks_top_n(ranked, *x).collect()]
    assert top(1) == [("7D", "a"), ("7D", "b"), ("30D", "a")]
    assert top(2, ["7D"]) == [("7D", "a"), ("7D", "b"), ("7D", "c")]


def test_latest_days(spark):
    sales = spark.createDataFrame([(day(n), n) for n in (1, 4, 2, 3)], "day date, orders_cnt int")
    assert [r.day for r in kpi.latest_revenue_days(sales, "2026-12-02", 2).collect()] == [day(4), day(3)]
    assert [r.day for r in kpi.latest_revenue_days(sales, "2026-12-04").collect()] == [day(4)]
    ops = spark.createDataFrame([(day(n), t, *[D(n)] * 5) for t, n in (("a", 1), ("a", 5), ("b", 9), (None, 7), (None, 8), (None, 9))],
                                "ops_date date, truck_id string, " + ", ".join(f"{x} decimal(38,8)" for x in kpi.OPS_MEASURES))
    assert [(r.truck_id, r.ops_date, r.fuel_gallons) for r in kpi.latest_ops_days(ops, n=1).collect()] == [("a", day(5), 5)]


def test_coverage_counts_truck_days(spark):
    rows = [(True, True, False)] * 2 + [(True, False, False)]
    found = kpi.scorecard_coverage(spark.createDataFrame(rows, "has_orders boolean, has_ops boolean, has_reviews boolean")).collect()
    assert {tuple(r) for r in found} == {(True, True, False, 2), (True, False, False, 1)}
