"""Gold tables: daily revenue, operations and net promoter score per truck, and
the executive scorecard that puts them side by side.

Facts are aggregated per (day, truck_id) first and joined to the truck
dimension afterwards: the join then sees one row per truck-day instead of one
per fact, and it drops NULL and unknown trucks exactly as an inner join before
grouping would, because ``truck_id`` is unique in the truck table.  Map-side
partial aggregation keeps the busiest truck from skewing the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import exact_ratio, money_sum, round_half_up, utc_date
from fleetlake.operators.dims import truck_names

SCORECARD_COLUMNS = (
    "day", "truck_id", "truck_name", "orders_cnt", "revenue", "avg_order_value",
    "avg_speed_kmh", "idle_minutes", "fuel_gallons", "avg_fridge_temp_c", "maint_cost",
    "reviews_cnt", "nps_score", "avg_rating_1_10",
)
OPS_MEASURES = ("avg_speed_kmh", "idle_minutes", "fuel_gallons", "avg_fridge_temp_c", "maint_cost")

# Types of the scorecard measures; each daily table supplies some of them.
MEASURE_TYPES = {
    "orders_cnt": "bigint", "revenue": DecimalType(38, 2), "avg_order_value": DecimalType(38, 8),
    "avg_speed_kmh": DecimalType(38, 8), "idle_minutes": DecimalType(38, 2),
    "fuel_gallons": DecimalType(38, 2), "avg_fridge_temp_c": DecimalType(38, 8),
    "maint_cost": DecimalType(38, 2), "reviews_cnt": "bigint", "nps_score": DecimalType(5, 2),
    "avg_rating_1_10": DecimalType(4, 2),
}


def _date(as_of: str | dt.date) -> Column:
    return F.lit(as_of).cast("date")


def revenue_daily(orders: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (sales_date, truck): order count, revenue (sum of total) and average order value.

    Every order of a known truck counts, deleted and merely placed ones too.
    """
    daily = (orders.groupBy(utc_date(F.col("order_ts")).alias("sales_date"), "truck_id")
             .agg(F.count(F.lit(1)).alias("orders_cnt"), F.sum("total").alias("_rev")))
    return (daily.join(truck_names(truck), "truck_id")
            .select("sales_date", "truck_id", "truck_name", "orders_cnt",
                    F.col("_rev").cast(DecimalType(38, 2)).alias("revenue"),
                    exact_ratio(F.col("_rev"), F.col("orders_cnt"), 8).alias("avg_order_value")))


def _typed_sum(event_type: str) -> Column:
    # Rows of other types add 0, so a group with no such event sums to 0;
    # a group whose rows are all of this type with NULL amounts sums to NULL.
    return F.sum(F.when(F.col("event_type") == event_type, F.col("amount")).otherwise(F.lit(0)))


def _typed_mean(event_type: str) -> Column:
    amount = F.when(F.col("event_type") == event_type, F.col("amount"))
    return exact_ratio(F.sum(amount), F.count(amount), 8)


_OPS_PART_NAMES = ("_speed_sum", "_speed_n", "idle_minutes", "fuel_gallons",
                   "_fridge_sum", "_fridge_n", "maint_cost")


def _ops_parts() -> list[Column]:
    """Additive parts of the operations measures: sums and counts that combine exactly."""
    speed = F.when(F.col("event_type") == "SPEED_KMH", F.col("amount"))
    fridge = F.when(F.col("event_type") == "FRIDGE_TEMP_C", F.col("amount"))
    return [F.sum(speed).alias("_speed_sum"), F.count(speed).alias("_speed_n"),
            _typed_sum("IDLE_MIN").alias("idle_minutes"),
            _typed_sum("FUEL_GALLONS").alias("fuel_gallons"),
            F.sum(fridge).alias("_fridge_sum"), F.count(fridge).alias("_fridge_n"),
            _typed_sum("MAINT_COST").alias("maint_cost")]


def _ops_from_parts() -> list[Column]:
    """The five measures from their additive parts."""
    return [exact_ratio(F.col("_speed_sum"), F.col("_speed_n"), 8).alias("avg_speed_kmh"),
            F.col("idle_minutes").cast(DecimalType(38, 2)).alias("idle_minutes"),
            F.col("fuel_gallons").cast(DecimalType(38, 2)).alias("fuel_gallons"),
            exact_ratio(F.col("_fridge_sum"), F.col("_fridge_n"), 8).alias("avg_fridge_temp_c"),
            F.col("maint_cost").cast(DecimalType(38, 2)).alias("maint_cost")]


def ops_measures() -> list[Column]:
    """The five daily operations measures as aggregate expressions over typed events."""
    return [
        _typed_mean("SPEED_KMH").alias("avg_speed_kmh"),
        _typed_sum("IDLE_MIN").cast(DecimalType(38, 2)).alias("idle_minutes"),
        _typed_sum("FUEL_GALLONS").cast(DecimalType(38, 2)).alias("fuel_gallons"),
        _typed_mean("FRIDGE_TEMP_C").alias("avg_fridge_temp_c"),
        _typed_sum("MAINT_COST").cast(DecimalType(38, 2)).alias("maint_cost"),
    ]


def ops_daily(events: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (ops_date, truck): mean speed and fridge temperature, idle, fuel and maintenance totals.

    ``events`` holds one typed row per distinct message.  Rows with a NULL
    event time are left out; event types match exactly, and rows of other
    types still create their group.
    """
    daily = (events.groupBy(F.to_date("event_ts").alias("ops_date"), "truck_id")
             .agg(F.count("event_ts").alias("_timed"), *ops_measures())
             .where(F.col("_timed") > 0))
    return join_truck_null_safe(daily, truck).select(
        "ops_date", "truck_id", "truck_name", *OPS_MEASURES)


def join_truck_null_safe(daily: DataFrame, truck: DataFrame) -> DataFrame:
    """Inner join to the truck dimension on ``truck_id <=> truck_id``.

    Truck ids are never NULL in the truck table, so this equals the plain
    equi-join.  It keeps Catalyst from inferring ``truck_id IS NOT NULL`` and
    pushing it below the grouping into the JSON parse of typed telemetry,
    which would parse every payload a second time.  For the same reason the
    NULL-day group is dropped by a test on an aggregate (its count of event
    times is 0), which Catalyst cannot push below the grouping.
    """
    names = truck_names(truck).withColumnRenamed("truck_id", "_tid")
    return daily.join(names, daily["truck_id"].eqNullSafe(names["_tid"])).drop("_tid")


def nps_counts() -> list[Column]:
    """Review count, the three rating bands, and the parts of the mean rating."""
    r = F.col("rating")
    return [
        F.count(F.lit(1)).alias("reviews_cnt"),
        F.count_if(r >= 9).alias("promoters_cnt"),
        F.count_if(r.between(7, 8)).alias("passives_cnt"),
        F.count_if(r <= 6).alias("detractors_cnt"),
        F.sum(r).alias("_rating_sum"),
        F.count(r).alias("_rating_n"),
    ]


def nps_score(promoters: Column, detractors: Column, reviews: Column) -> Column:
    """100 x (promoters - detractors) / reviews, exact, rounded half up to 2 places."""
    return exact_ratio((promoters - detractors) * F.lit(100), reviews, 2, precision=5, num_scale=0)


def nps_daily(reviews: DataFrame, truck: DataFrame) -> DataFrame:
    """Per (review_date, truck): reviews, promoters (>= 9), passives (7-8), detractors (<= 6),
    net promoter score and mean rating.  A NULL rating counts as a review in no band.
    """
    daily = (reviews.groupBy(utc_date(F.col("review_ts")).alias("review_date"), "truck_id")
             .agg(*nps_counts()))
    return daily.join(truck_names(truck), "truck_id").select(
        "review_date", "truck_id", "truck_name", "reviews_cnt", "promoters_cnt",
        "passives_cnt", "detractors_cnt",
        nps_score(F.col("promoters_cnt"), F.col("detractors_cnt"), F.col("reviews_cnt"))
        .alias("nps_score"),
        exact_ratio(F.col("_rating_sum"), F.col("_rating_n"), 2, precision=4, num_scale=0)
        .alias("avg_rating_1_10"),
    )


def scorecard_with_presence(revenue: DataFrame, ops: DataFrame, nps: DataFrame,
                            truck: DataFrame, as_of: str | dt.date, days: int = 90) -> DataFrame:
    """The scorecard plus ``has_orders``, ``has_ops`` and ``has_reviews``.

    Keys are the (day, truck_id) of the three daily tables from ``as_of - days``
    on, with no upper bound.  Each daily table has at most one row per key, so
    stacking them and grouping by key attaches every measure in one shuffle,
    where a distinct key union followed by three outer joins would take four.
    """
    lo = F.date_sub(_date(as_of), days)

    def part(df: DataFrame, day: str, bit: int, own: tuple[str, ...]) -> DataFrame:
        cols = [F.col(c).cast(t).alias(c) if c in own else F.lit(None).cast(t).alias(c)
                for c, t in MEASURE_TYPES.items()]
        return df.where(F.col(day) >= lo).select(
            F.col(day).alias("day"), "truck_id", F.lit(bit).alias("_o"), *cols)

    stacked = (part(revenue, "sales_date", 1, ("orders_cnt", "revenue", "avg_order_value"))
               .unionByName(part(ops, "ops_date", 2, OPS_MEASURES))
               .unionByName(part(nps, "review_date", 4,
                                 ("reviews_cnt", "nps_score", "avg_rating_1_10"))))
    keyed = stacked.groupBy("day", "truck_id").agg(
        F.bit_or("_o").alias("_present"), *[F.max(c).alias(c) for c in MEASURE_TYPES])
    present = F.col("_present")
    return keyed.join(truck_names(truck), "truck_id").select(
        "day", "truck_id", "truck_name",
        F.coalesce("orders_cnt", F.lit(0).cast("bigint")).alias("orders_cnt"),
        F.coalesce("revenue", F.lit(0).cast(DecimalType(38, 2))).alias("revenue"),
        "avg_order_value",
        *OPS_MEASURES,
        "reviews_cnt", "nps_score", "avg_rating_1_10",
        (present.bitwiseAND(1) > 0).alias("has_orders"),
        (present.bitwiseAND(2) > 0).alias("has_ops"),
        (present.bitwiseAND(4) > 0).alias("has_reviews"),
    )


def exec_scorecard(revenue: DataFrame, ops: DataFrame, nps: DataFrame, truck: DataFrame,
                   as_of: str | dt.date, days: int = 90) -> DataFrame:
    """Wide daily scorecard per truck over a ``days`` lookback from ``as_of``.

    Orders and revenue default to 0 for a truck-day without orders; every other
    measure is copied from its daily table and stays NULL when that table has
    no row.  An n-day lookback covers n + 1 dates and any later ones.
    """
    return scorecard_with_presence(revenue, ops, nps, truck, as_of, days).select(*SCORECARD_COLUMNS)



def fleet_ops_daily(events: DataFrame, truck: DataFrame) -> DataFrame:
    """Fleet-wide daily operations: the rows of ``ops_daily`` grouped by day only.

    Means weight events, not trucks.  Unknown trucks are dropped with a
    semi-join against the broadcast truck list before grouping.
    """
    per_truck = (events.groupBy(F.to_date("event_ts").alias("ops_date"), "truck_id")
                 .agg(F.count("event_ts").alias("events"), *_ops_parts())
                 .where(F.col("events") > 0))
    known = join_truck_null_safe(per_truck, truck)
    daily = known.groupBy("ops_date").agg(
        F.count(F.lit(1)).alias("trucks"), F.sum("events").alias("events"),
        *[F.sum(c).alias(c) for c in _OPS_PART_NAMES])
    return daily.select("ops_date", "trucks", "events", *_ops_from_parts())
