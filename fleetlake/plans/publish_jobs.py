"""Jobs that write tables: generators, inserts, refreshes and the governed catalog."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import utc_date
from fleetlake.operators import customers, gold, pricing, refresh
from fleetlake.operators import generate as gen
from fleetlake.operators.replica import latest_changes
from fleetlake.plans.common import AS_OF, LOOKBACK_DAYS, Inputs
from fleetlake.plans.stream_jobs import _publish_layers, run_telemetry_layers
from fleetlake.plans.views import VIEWS, published
from fleetlake.session import checkpoint_root
from fleetlake.sources import batches
from fleetlake.sources.catalog import (
    DATABASE,
    TAG_KEYS,
    append_rows,
    ensure_database,
    read_tags,
    register_table,
)
from fleetlake.sources.jdbc import copy_snapshot_files, snapshot_counts
from fleetlake.streaming import upserts
from fleetlake.streaming.telemetry import TYPED_SCHEMA, merge_events, merge_silver_batch, read_lake

SEED = 7


START, END = "2026-01-04 00:00:00", "2026-01-05 23:59:59"


class _Tables:
    """Working copies of source tables that a job appends to; the given files stay as they are."""

    def __init__(self, inp: Inputs, job: str, *names: str):
        self.inp, self.root = inp, inp.work(job)
        checkpoint_root(inp.spark)
        for name in names:
            inp.table(name).write.parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.inp.spark.read.parquet(f"{self.root}/{name}")

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append generated rows to a table; returns them as stored, so they are drawn once."""
        rows = self.inp.stored(rows, f"generated/{name}")
        append_rows(rows, f"{self.root}/{name}")
        return rows


def _append_orders(tables: _Tables, n: int, seed: int) -> DataFrame:
    """Append ``n`` generated orders with their lines and deliveries."""
    inp = tables.inp
    orders, items = gen.generate_orders(inp.spark, inp.table("truck", "truck_id"), inp.table("customer_profile", "customer_id"),
                                        inp.table("menu_item"), n, START, END, seed)
    orders = tables.append("order_header", orders)
    tables.append("order_item", items)
    tables.append("delivery", gen.generate_deliveries(orders, tables.read("delivery"), seed))
    return orders


def _append_reviews(tables: _Tables, n: int, seed: int) -> DataFrame:
    inp = tables.inp
    return tables.append("review", gen.generate_reviews(
        inp.spark, inp.table("truck", "truck_id"), inp.table("customer_profile", "customer_id"), n, START, END, seed))


def generate_orders(spark: SparkSession, folder: str, n: int = 1500, seed: int = SEED) -> DataFrame:
    """Generate orders and append them, their lines and deliveries to the order, item and delivery tables."""
    return _append_orders(_Tables(Inputs(spark, folder), "generate_orders", "order_header", "order_item", "delivery"), n, seed)


def generate_order_items(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Generate one to four priced lines for every order and append them to the item table."""
    inp = Inputs(spark, folder)
    tables = _Tables(inp, "generate_order_items", "order_item")
    return tables.append("order_item", gen.generate_order_items(inp.table("order_header", "order_id"), inp.table("menu_item"), seed))


def generate_deliveries(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Generate a delivery for every delivery order without one and append them to the delivery table."""
    inp = Inputs(spark, folder)
    tables = _Tables(inp, "generate_deliveries", "delivery")
    return tables.append("delivery", gen.generate_deliveries(
        inp.table("order_header", "order_id", "order_channel"), inp.table("delivery", "order_id"), seed))


def generate_reviews(spark: SparkSession, folder: str, n: int = 200, seed: int = SEED) -> DataFrame:
    """Generate reviews for drawn trucks and customers and append them to the review table."""
    return _append_reviews(_Tables(Inputs(spark, folder), "generate_reviews", "review"), n, seed)


def demo_generate_validate(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Count two days in each layer, generate orders and reviews for them, refresh gold and count again.

    Only the two days are computed again in the daily tables.
    """
    inp = Inputs(spark, folder)
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    tables = _Tables(inp, "demo", "order_header", "order_item", "delivery", "review")
    days = [dt.date.fromisoformat(x[:10]) for x in (START, END)]
    ops = inp.stored(inp.ops_daily(), "demo/ops_daily")
    flows = (("orders", "order_header", "order_ts", gold.revenue_daily, "revenue_daily_demo", "orders_cnt"),
             ("reviews", "review", "review_ts", gold.nps_daily, "nps_daily_demo", "reviews_cnt"))
    gold_tables = [_start_table(inp, tables.root, name, daily(tables.read(source), inp.truck())) for _, source, _, daily, name, _ in flows]

    def counted(step: str) -> DataFrame:
        """Orders and reviews of the two days in the source tables, the daily tables and the scorecard."""
        revenue, nps = map(spark.table, gold_tables)
        card = inp.as_table(gold.exec_scorecard(revenue, ops, nps, inp.truck(), days[-1]), "exec_scorecard_demo")
        found = []
        for (flow, source, time, _, _, count), table in zip(flows, (revenue, nps)):
            day = table.columns[-1]  # the partition column
            for layer, rows, on, n in (("replica", tables.read(source), utc_date(F.col(time)), F.lit(1)),
                                       ("gold", table, F.col(day), F.col(count)), ("scorecard", card, F.col("day"), F.col(count))):
                found.append(rows.where(on.isin(days)).groupBy(on.alias("day")).agg(F.sum(n).cast("bigint").alias(step))
                             .select(F.lit(flow).alias("flow"), F.lit(layer).alias("layer"), "day", step))
        return inp.stored(reduce(DataFrame.unionByName, found), f"demo/{step}")

    before = counted("rows_before")
    _append_orders(tables, 1500, seed)
    _append_reviews(tables, 200, seed)
    for (_, source, time, daily, _, _), name in zip(flows, gold_tables):
        facts = tables.read(source).where(F.col(time).between(F.lit(START).cast("timestamp"), F.lit(f"{days[-1]} 23:59:59.999999").cast("timestamp")))
        refresh.rewrite_days(spark, name, daily(facts, inp.truck()), days)
    after = counted("rows_after")

    keys = spark.createDataFrame([(f, x, d) for f in ("orders", "reviews") for x in ("replica", "gold", "scorecard") for d in days],
                                 "flow string, layer string, day date")
    joined = keys.join(before, ["flow", "layer", "day"], "left").join(after, ["flow", "layer", "day"], "left")
    return joined.fillna(0, ["rows_before", "rows_after"])


def customer_erase(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers deleted at the source from every replicated table; return the log of changed rows.

    All tables are written to new folders before any is switched over.
    """
    inp = Inputs(spark, folder)
    root = inp.work("customer_erase")
    erased = customers.erased_ids(inp.table("customer_profile"))
    for name in customers.CUSTOMER_TABLES:
        customers.erase_customers(name, inp.table(name), erased).write.parquet(f"{root}/{name}")
    log = reduce(DataFrame.unionByName, [customers.erasure_log(name, inp.table(name), erased) for name in customers.CUSTOMER_TABLES])
    ensure_database(spark, DATABASE)
    for name in customers.CUSTOMER_TABLES:
        register_table(spark, f"{DATABASE}.{name}", f"{root}/{name}")
    return inp.as_table(log, "erasure_log")


def delivery_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a batch into a copy of the delivery table, at most one delivery per order."""
    inp = Inputs(spark, folder)
    path = inp.work("delivery")
    existing = inp.table("delivery")
    existing.write.mode("overwrite").parquet(path)
    table = spark.read.parquet(path)
    new = pricing.first_new_deliveries(table, inp.table("delivery_batch")).checkpoint()
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*pricing.DELIVERY_COLUMNS)


def refresh_full(spark: SparkSession, folder: str, as_of: str = AS_OF,
                 days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rebuild the three daily tables and the scorecard; swap each table in whole.

    Each table is written to a new folder and the catalog table is repointed
    to it in one update, so readers see the old or the new version only.
    """
    inp = Inputs(spark, folder)
    root = inp.work("refresh_full")
    ensure_database(spark, DATABASE)
    stored = {}
    for name, df in (("revenue_daily", inp.revenue_daily()), ("ops_daily", inp.ops_daily()),
                     ("nps_daily", inp.nps_daily())):
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    card = gold.exec_scorecard(stored["revenue_daily"], stored["ops_daily"], stored["nps_daily"],
                               inp.truck(), as_of, days)
    card.write.mode("overwrite").parquet(f"{root}/exec_scorecard")
    for name in ("revenue_daily", "ops_daily", "nps_daily", "exec_scorecard"):
        register_table(spark, f"{DATABASE}.{name}", f"{root}/{name}")
    return spark.read.parquet(f"{root}/exec_scorecard").select(*gold.SCORECARD_COLUMNS)


def refresh_incremental(spark: SparkSession, folder: str, parts: int = 3) -> DataFrame:
    """Start from revenue_daily over the order snapshot, then apply the change feed in batches.

    Each batch rewrites only the days its orders touch; the result equals
    revenue_daily over the fully applied replica.
    """
    inp = Inputs(spark, folder)
    name = _revenue_refreshed(inp, inp.work("refresh_incremental"), "revenue_daily_incremental", parts)
    return spark.table(name).select("sales_date", "truck_id", "truck_name", "orders_cnt",
                                    "revenue", "avg_order_value")


def _start_table(inp: Inputs, root: str, table: str, rows: DataFrame) -> str:
    name = f"{DATABASE}.{table}"
    ensure_database(inp.spark, DATABASE)
    inp.spark.sql(f"DROP TABLE IF EXISTS {name}")
    refresh.create_daily_table(inp.spark, name, f"{root}/{table}", rows)
    return name


def _revenue_refreshed(inp: Inputs, root: str, table: str, parts: int) -> str:
    """Name of a revenue table that went through all order changes, batch by batch.

    Orders are stored by day.  After each batch, the days it touched are
    computed again from the orders of those days alone.
    """
    spark, replica = inp.spark, f"{root}/orders"
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    by_day = lambda: upserts.merge_current(spark, replica, upserts.ORDER_KEYS, F.expr(upserts.ORDER_DAY))
    upserts.publish_rows(inp.table("order_header"), replica, -1)
    by_day()
    orders = upserts.read_replica(spark, replica)
    name = _start_table(inp, root, table, gold.revenue_daily(orders, inp.truck()))
    changes, seq = inp.table("order_changes"), F.col("change_seq")
    lo, hi = changes.agg(F.min(seq), F.max(seq)).first()
    step = (hi - lo) // parts + 1 if lo is not None else 0
    for number, start in enumerate(range(lo, hi + 1, step) if step else ()):
        latest = latest_changes(changes.where(seq.between(start, start + step - 1)))
        upserts.upsert_changes(latest, upserts.read_replica(spark, replica), replica, number, f"{root}/work")
        days = by_day()
        refresh.rewrite_days(spark, name, gold.revenue_daily(batches.read_days(spark, replica, orders.schema, days), inp.truck()), days)
    return name


def gold_refresh_incremental(spark: SparkSession, folder: str, cut: str = "2026-12-01 00:00:00",
                             as_of: str = AS_OF, parts: int = 1) -> DataFrame:
    """Bring all three daily tables up to date after late facts, then rebuild the scorecard.

    The tables start from the order snapshot and from the reviews and messages
    before ``cut``.  Then come the order changes, in ``parts`` batches, and
    everything else.  Facts are stored by day, so a refresh opens only the files
    of days that got new facts.
    """
    inp = Inputs(spark, folder)
    root = inp.work("gold_refresh_incremental")
    revenue = _revenue_refreshed(inp, root, "revenue_daily_refreshed", parts)

    path, reviews = f"{root}/reviews", inp.table("review", "truck_id", "review_ts", "rating")
    early = F.coalesce(F.col("review_ts") < F.lit(cut).cast("timestamp"), F.lit(False))
    merge = lambda: batches.merge_added(spark, path, reviews.schema, utc_date(F.col("review_ts")))
    daily = lambda days: gold.nps_daily(batches.read_days(spark, path, reviews.schema, days), inp.truck())
    batches.add_batch(reviews.where(early), path, 0)
    nps = _start_table(inp, root, "nps_daily_refreshed", daily(merge()))
    batches.add_batch(reviews.where(~early), path, 1)
    days = merge()
    refresh.rewrite_days(spark, nps, daily(days), days)

    path, records = f"{root}/silver", inp.records()
    early = F.coalesce(F.col("timestamp") < F.lit(cut).cast("timestamp"), F.lit(False))
    daily = lambda days: gold.ops_daily(batches.read_days(spark, path, TYPED_SCHEMA, days), inp.truck())
    merge_silver_batch(records.where(early), 0, path)
    ops = _start_table(inp, root, "ops_daily_refreshed", daily(merge_events(spark, path)))
    merge_silver_batch(records.where(~early), 1, path)
    days = merge_events(spark, path)
    refresh.rewrite_days(spark, ops, daily(days), days)

    card = gold.exec_scorecard(spark.table(revenue), spark.table(ops), spark.table(nps), inp.truck(), as_of)
    card.write.mode("overwrite").parquet(f"{root}/exec_scorecard")
    register_table(spark, f"{DATABASE}.exec_scorecard_refreshed", f"{root}/exec_scorecard")
    return spark.read.parquet(f"{root}/exec_scorecard").select(*gold.SCORECARD_COLUMNS)


def governed_catalog(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Publish the telemetry tables, KPI views and governed views with tags; read the tags back."""
    inp = Inputs(spark, folder)
    ensure_database(spark, DATABASE)
    layers = run_telemetry_layers(inp)
    _publish_layers(spark, layers)
    root = layers.root
    card = gold.exec_scorecard(inp.revenue_daily(),
                               gold.ops_daily(read_lake(spark, layers.lake), inp.truck()),
                               inp.nps_daily(), inp.truck(), as_of)
    card.write.mode("overwrite").parquet(f"{root}/exec_scorecard")
    register_table(spark, f"{DATABASE}.exec_scorecard", f"{root}/exec_scorecard")
    for src in ("customer_profile", "review"):
        inp.table(src).write.mode("overwrite").parquet(f"{root}/{src}")
        register_table(spark, f"{DATABASE}.{src}", f"{root}/{src}")
    for view in VIEWS:
        published(inp, view)
    objects = ["telemetry_bronze", "telemetry_silver", "telemetry_lake", *VIEWS]
    tags = read_tags(spark, [f"{DATABASE}.{o}" for o in objects])
    order = F.array_position(F.array(*[F.lit(k) for k in TAG_KEYS]), F.col("tag"))
    return tags.orderBy(F.array_position(F.array(*[F.lit(o) for o in objects]), F.col("object")),
                        order)


def source_snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the order, review, customer and truck tables of a source; count what was written."""
    return snapshot_counts(copy_snapshot_files(spark, folder))
