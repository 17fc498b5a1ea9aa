"""Hand-computed cases for the rules that are easy to get wrong.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import gold, kpi, logstats, pricing, sales, telemetry
from fleetlake.operators.logstats import offset_gaps
from fleetlake.sources.tables import RECORD_SCHEMA, TABLE_SCHEMAS

TS = dt.datetime(2026, 9, 15, 18, 0, tzinfo=dt.timezone.utc)


def records(spark, values):
    rows = [("t", 0, i, TS, 0, "k", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def typed(spark, values, strict=False):
    return telemetry.silver_typed(records(spark, values), strict).orderBy("offset").collect()


def test_key_spelling_and_fallback(spark):
    rows = typed(spark, [
        '{"truck_id":"a"}', '{"Truck_Id":"b"}', '{"TRUCK_ID":"up","truck_id":"low"}',
        '{"TRUCK_ID":null,"truck_id":"low"}',
    ])
    assert [r.truck_id for r in rows] == ["a", None, "up", "low"]


@pytest.mark.parametrize("text,expected", [
    ("2026-09-15T18:00:00Z", dt.datetime(2026, 9, 15, 18)),
    ("2026-09-15T18:00:00.123456Z", dt.datetime(2026, 9, 15, 18, 0, 0, 123456)),
    ("2026-09-15 18:00:00", dt.datetime(2026, 9, 15, 18)),
    ("2026-09-15T18:00:00+02:00", dt.datetime(2026, 9, 15, 18)),
    ("2026-09-15T18:00:00-05:30", dt.datetime(2026, 9, 15, 18)),
    ("2026-09-15T18:00", None),
    ("1789000000", None),
    ("15/09/2026 18:00", None),
    ("2026-13-45T99:00:00Z", None),
    ("", None),
    ("junk", None),
])
def test_event_ts_parsing(spark, text, expected):
    assert typed(spark, ['{"EVENT_TS":"%s"}' % text])[0].event_ts == expected


def test_bad_upper_timestamp_hides_good_lower(spark):
    row = typed(spark, ['{"EVENT_TS":"junk","event_ts":"2026-09-15T18:00:00Z"}'])[0]
    assert row.event_ts is None


def test_amounts(spark):
    rows = typed(spark, ['{"AMOUNT":1.005}', '{"AMOUNT":"33.51"}', '{"AMOUNT":"n/a"}',
                         '{"AMOUNT":null}', '{"AMOUNT":-2.345}', '{"amount":7}'])
    assert [r.amount for r in rows] == [D("1.01"), D("33.51"), None, None, D("-2.35"), D("7.00")]


def test_strict_amount_fails(spark):
    with pytest.raises(Exception):
        typed(spark, ['{"AMOUNT":"zz"}'], strict=True)


def test_invalid_json_duplicate_keys_and_non_objects(spark):
    rows = typed(spark, ['{"TRUCK_ID":"a"', '{"TRUCK_ID":"a","TRUCK_ID":"b"}', '["a"]', None])
    assert all(r.truck_id is None and r.event_ts is None for r in rows)
    assert [r.offset for r in rows] == [0, 1, 2, 3]


def test_create_time_is_log_millis(spark):
    row = typed(spark, ['{}'])[0]
    assert row.create_time == int(TS.timestamp() * 1000)


def test_events_encode_round_trip(spark):
    src = typed(spark, ['{"EVENT_TS":"2026-09-15T18:00:00.5Z","TRUCK_ID":"tr\\u00e9 \\"x\\"",'
                        '"EVENT_TYPE":"SPEED_KMH","AMOUNT":62.5}',
                        '{"EVENT_TS":"2026-09-15T18:00:00Z","TRUCK_ID":null,"EVENT_TYPE":null,"AMOUNT":null}'])
    df = spark.createDataFrame(src, telemetry.silver_typed(records(spark, ["{}"])).schema)
    enc = telemetry.events_encode(df).orderBy("source_offset").collect()
    assert enc[0].value == ('{"EVENT_TS":"2026-09-15T18:00:00.500000Z","TRUCK_ID":"tré \\"x\\"",'
                            '"EVENT_TYPE":"SPEED_KMH","AMOUNT":62.50}')
    assert enc[1].value == '{"EVENT_TS":"2026-09-15T18:00:00.000000Z","TRUCK_ID":null,"EVENT_TYPE":null,"AMOUNT":null}'
    back = typed(spark, [r.value for r in enc])
    assert [(r.event_ts, r.truck_id, r.event_type, r.amount) for r in back] == \
        [(r.event_ts, r.truck_id, r.event_type, r.amount) for r in src]


def test_silver_merge_insert_only(spark):
    rec = records(spark, ['{"TRUCK_ID":"a"}', '{"TRUCK_ID":"b"}'])
    target = telemetry.silver_typed(rec.where("offset = 0"))
    replay = telemetry.silver_typed(rec.unionByName(rec).withColumn(
        "value", F.lit('{"TRUCK_ID":"changed"}')))
    merged = telemetry.silver_merge(target, replay).orderBy("offset").collect()
    assert [(r.offset, r.truck_id) for r in merged] == [(0, "a"), (1, "changed"), (1, "changed")]
    deduped = telemetry.silver_merge(target, replay, dedupe_source=True).collect()
    assert sorted(r.offset for r in deduped) == [0, 1]


def truck(spark, *ids):
    return spark.createDataFrame([(i, f"name {i}") for i in ids], "truck_id string, truck_name string")


def test_truck_nps_example(spark):
    reviews = spark.createDataFrame(
        [("a", TS, r) for r in (10, 9, 8, 6, None)] + [("b", TS, 1)],
        "truck_id string, review_ts timestamp, rating int")
    nps = gold.nps_daily(reviews, truck(spark, "a", "b"))
    a = nps.where("truck_id = 'a'").first()
    assert (a.reviews_cnt, a.promoters_cnt, a.passives_cnt, a.detractors_cnt) == (5, 2, 1, 1)
    assert (a.nps_score, a.avg_rating_1_10) == (D("20.00"), D("8.25"))
    empty = spark.createDataFrame([], gold.revenue_daily(
        spark.createDataFrame([], "truck_id string, order_ts timestamp, total decimal(10,2)"),
        truck(spark, "a")).schema)
    ops = spark.createDataFrame([], "ops_date date, truck_id string, truck_name string, "
                                    "avg_speed_kmh decimal(38,8), idle_minutes decimal(38,2), "
                                    "fuel_gallons decimal(38,2), avg_fridge_temp_c decimal(38,8), "
                                    "maint_cost decimal(38,2)")
    card = gold.exec_scorecard(empty, ops, nps, truck(spark, "a", "b"), "2026-09-16")
    fleet = kpi.kpi_nps_daily(card).first()
    assert (fleet.reviews_cnt, fleet.nps_score_weighted, fleet.avg_rating_1_10) == (6, D("0.00"), D("4.63"))


def test_missing_types_and_unknown_trucks(spark):
    ev = spark.createDataFrame(
        [(dt.datetime(2026, 1, 6, 18), "a", "SPEED_KMH", D("62.50")),
         (dt.datetime(2026, 1, 6, 18), "zz", "SPEED_KMH", D("10.00")),
         (None, "a", "IDLE_MIN", D("3.00")),
         (dt.datetime(2026, 1, 6, 19), "b", "IDLE_MIN", None)],
        "event_ts timestamp_ntz, truck_id string, event_type string, amount decimal(10,2)")
    rows = {r.truck_id: r for r in gold.ops_daily(ev, truck(spark, "a", "b")).collect()}
    assert set(rows) == {"a", "b"}
    a = rows["a"]
    assert (a.avg_speed_kmh, a.idle_minutes, a.fuel_gallons, a.avg_fridge_temp_c, a.maint_cost) == \
        (D("62.50000000"), D("0.00"), D("0.00"), None, D("0.00"))
    assert rows["b"].idle_minutes is None and rows["b"].fuel_gallons == D("0.00")


def scorecard_rows(spark, values):
    return spark.createDataFrame(
        [(dt.date(2026, 1, 6), f"t{i}", f"n{i}", 0, D("0"), None, None, D(idle), D("0"), D(fridge),
          D(maint), None, None, None) for i, (fridge, idle, maint) in enumerate(values)],
        "day date, truck_id string, truck_name string, orders_cnt bigint, revenue decimal(38,2), "
        "avg_order_value decimal(38,8), avg_speed_kmh decimal(38,8), idle_minutes decimal(38,2), "
        "fuel_gallons decimal(38,2), avg_fridge_temp_c decimal(38,8), maint_cost decimal(38,2), "
        "reviews_cnt bigint, nps_score decimal(5,2), avg_rating_1_10 decimal(4,2)")


def test_exception_thresholds_are_strict(spark):
    card = scorecard_rows(spark, [("8.00", "240.00", "500.00"), ("8.01", "240.01", "500.01")])
    rows = kpi.kpi_ops_exceptions(card).collect()
    assert [(r.truck_id, r.flag_fridge_warm, r.flag_excess_idle, r.flag_high_maint_cost)
            for r in rows] == [("t1", True, True, True)]


def test_rank_ties_and_window_edges(spark):
    rows = [(dt.date(2026, 1, 6), "a", 1, D("100")), (dt.date(2026, 1, 6), "b", 1, D("100")),
            (dt.date(2026, 1, 6), "c", 1, D("50")), (dt.date(2025, 12, 30), "d", 1, D("1")),
            (dt.date(2025, 12, 29), "e", 1, D("1")), (dt.date(2025, 12, 7), "f", 1, D("1")),
            (dt.date(2025, 10, 8), "g", 1, D("1")), (dt.date(2025, 10, 7), "h", 1, D("1"))]
    card = spark.createDataFrame(rows, "day date, truck_id string, orders_cnt bigint, revenue decimal(38,2)") \
        .withColumn("truck_name", F.col("truck_id"))
    ranked = kpi.kpi_top_trucks(card, "2026-01-06")
    got = {(r.window_days, r.truck_id): r.revenue_rank for r in ranked.collect()}
    assert [got[(7, t)] for t in "abc"] == [1, 1, 2]
    assert (7, "d") in got and (7, "e") not in got
    assert (30, "f") in got and (90, "g") in got and (90, "h") not in got
    with pytest.raises(ValueError):
        kpi.kpi_top_trucks(card, "2026-01-06", windows=(120,))


def test_pricing_example(spark):
    orders = spark.createDataFrame([("o1", "walkup"), ("o2", "app"), ("o3", "app"), ("o4", "app")],
                                   "order_id string, order_channel string")
    items = spark.createDataFrame(
        [("o1", 2, D("8.50")), ("o1", 1, D("4.00")), ("o2", 2, D("8.50")), ("o2", 1, D("4.00")),
         ("o4", None, D("1.00")), ("o4", 1, D("1.00")), ("zz", 1, D("1.00"))],
        "order_id string, qty int, unit_price decimal(10,2)")
    got = {r.order_id: (r.subtotal, r.tax, r.tip, r.total)
           for r in pricing.order_pricing(orders, items).collect()}
    assert got["o1"] == (D("21.00"), D("1.79"), D("1.05"), D("23.84"))
    assert got["o2"][3] == D("24.89")
    assert got["o3"] == (D("0.00"), D("0.00"), D("0.00"), D("0.00"))
    assert got["o4"] == (None, None, None, None)


def test_delivery_insert_keeps_one_per_order(spark):
    t = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    existing = spark.createDataFrame([("d1", "o1", 5, 10, D("1.000"))], TABLE_SCHEMAS["delivery"])
    batch = spark.createDataFrame([
        ("d2", "o1", 6, 11, D("2.000"), t),                          # conflicts with existing
        ("d4", "o2", 6, 11, D("2.000"), t + dt.timedelta(minutes=1)),
        ("d3", "o2", 7, 12, D("3.000"), t),                          # earliest for o2
        ("d3", "o2", 7, 12, D("3.000"), t),                          # retried copy
    ], TABLE_SCHEMAS["delivery_batch"])
    out = {r.order_id: r.delivery_id for r in pricing.delivery_insert_new(existing, batch).collect()}
    assert out == {"o1": "d1", "o2": "d3"}


def test_offset_gaps_across_blocks(spark):
    offsets = [0, 1, 2, 5, 6, 9, 10, 11, 20, 21, 22, 23]
    rec = spark.createDataFrame([("t", 0, o, TS, 0, None, "{}") for o in offsets + [5, 6]], RECORD_SCHEMA)
    want = []
    for a, b in zip(offsets, offsets[1:]):
        if b - a > 1:
            want.append((a + 1, b - 1, b - a - 1))
    for block in (2, 4, 1 << 20):
        got = sorted((r.gap_start, r.gap_end, r.missing) for r in offset_gaps(rec, block).collect())
        assert got == want


def test_validation_names_every_broken_rule_once_per_message(spark):
    rows = records(spark, [
        '{"EVENT_TS":"2026-09-15T18:00:00Z","TRUCK_ID":"a","EVENT_TYPE":"SPEED_KMH","AMOUNT":1e40}',
        '{"EVENT_TS":"soon","TRUCK_ID":"b","EVENT_TYPE":"speed_kmh","AMOUNT":"x"}',
        '{"EVENT_TS":"2026-09-15T18:00:00Z","EVENT_TYPE":"IDLE_MIN","AMOUNT":null}',
        '{"cut', "[]", None,
    ])
    truck = spark.createDataFrame([("a",)], "truck_id string")
    found = telemetry.telemetry_validate(rows.unionByName(rows), truck).collect()
    assert sorted((r.offset, r.reason) for r in found) == [
        (1, "bad_amount"), (1, "bad_event_ts"), (1, "unknown_event_type"), (1, "unknown_truck"),
        (2, "no_amount"), (2, "no_truck"), (3, "bad_json"), (4, "bad_json"), (5, "bad_json"),
    ]


def test_key_profile_counts_messages_and_nulls(spark):
    rows = records(spark, ['{"AMOUNT":null,"GPS":{"lat":1}}', '{"AMOUNT":2}', '["AMOUNT"]', "{}", None])
    found = telemetry.payload_key_profile(rows.unionByName(rows)).collect()
    assert {(r.key_name, r.messages, r.null_values, r.accepted) for r in found} == {
        ("AMOUNT", 2, 1, True), ("GPS", 1, 0, False),
    }


def test_topic_tail_and_redeliveries(spark):
    rows = records(spark, ["a", "b", "b", None, None])
    both = rows.unionByName(rows.where("offset >= 3"))
    assert sorted(r.offset for r in logstats.topic_tail(both, 2).collect()) == [3, 4]
    r = logstats.topic_redelivery_report(both).first()
    assert (r.records, r.messages, r.redelivered, r.repeated_payloads) == (7, 5, 2, 2)


def test_customers_are_counted_once_a_day_and_guests_never(spark):
    orders = spark.createDataFrame(
        [("t", c, TS) for c in ("x", "x", "y", None)] + [("t", None, TS + dt.timedelta(days=1)), ("gone", "x", TS)],
        "truck_id string, customer_id string, order_ts timestamp")
    truck = spark.createDataFrame([("t", "Truck")], "truck_id string, truck_name string")
    found = sales.approx_distinct_customers_daily(orders, truck).orderBy("day").collect()
    assert [(r.truck_id, r.orders, r.customers) for r in found] == [("t", 4, 2), ("t", 1, 0)]
