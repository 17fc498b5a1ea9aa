"""Sales, service, replica and governance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import baskets, checks, customers, pricing, replica, sales
from fleetlake.operators.telemetry import silver_batch
from fleetlake.plans.common import AS_OF, Inputs
from fleetlake.plans.views import published_over_source


def revenue_daily_live(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per truck over live orders only."""
    inp = Inputs(spark, folder)
    return sales.revenue_daily_live(
        inp.table("order_header", "truck_id", "order_ts", "total", "_deleted"), inp.truck())


def delivery_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deliveries, preparation and travel times and distance per truck."""
    inp = Inputs(spark, folder)
    return sales.delivery_daily(inp.table("delivery"),
                                inp.table("order_header", "order_id", "truck_id", "order_ts"),
                                inp.truck())


def delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile delivery time per truck."""
    inp = Inputs(spark, folder)
    return sales.delivery_time_quantiles(
        inp.table("delivery"), inp.table("order_header", "order_id", "truck_id", "order_ts"),
        inp.truck())


def menu_item_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and revenue per menu item."""
    inp = Inputs(spark, folder)
    return sales.menu_item_sales_daily(
        inp.table("order_item", "order_id", "menu_item_id", "qty", "unit_price"),
        inp.table("order_header", "order_id", "order_ts"), inp.table("menu_item"))


def order_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mix of orders by channel and payment method."""
    inp = Inputs(spark, folder)
    return sales.order_mix_daily(
        inp.table("order_header", "order_ts", "order_channel", "payment_method", "total"))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per truck and day, with the exact order count."""
    inp = Inputs(spark, folder)
    return sales.approx_distinct_customers_daily(
        inp.table("order_header", "truck_id", "customer_id", "order_ts"), inp.truck())


def orphan_facts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose truck is NULL or unknown, per source."""
    inp = Inputs(spark, folder)
    return sales.orphan_facts_report(inp.table("order_header", "truck_id"),
                                     inp.table("review", "truck_id"),
                                     silver_batch(inp.records()), inp.truck())


def customer_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Live customers without private columns, published as a tagged view."""
    return published_over_source(Inputs(spark, folder), "customer_safe")


def review_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Live reviews without text or customer, published as a tagged view."""
    return published_over_source(Inputs(spark, folder), "review_safe")


def top_useful_reviews(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Per truck, the live reviews found most useful."""
    return sales.top_useful_reviews(review_safe(spark, folder), k)


def order_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Each order priced from its items."""
    inp = Inputs(spark, folder)
    return pricing.order_pricing(inp.table("order_header", "order_id", "order_channel"),
                                 inp.table("order_item", "order_id", "qty", "unit_price"))


def order_pricing_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored amounts disagree with pricing their items."""
    inp = Inputs(spark, folder)
    orders = inp.table("order_header", "order_id", "order_channel", *pricing.AMOUNTS)
    priced = pricing.order_pricing(orders, inp.table("order_item", "order_id", "qty", "unit_price"))
    return pricing.order_pricing_mismatches(orders, priced)


def replica_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the order change feed to the order replica: one current row per order, written as a table."""
    inp = Inputs(spark, folder)
    return inp.as_table(replica.replica_apply(inp.table("order_header"), inp.table("order_changes")), "order_replica")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order with its period of validity, written as a table."""
    inp = Inputs(spark, folder)
    return inp.as_table(replica.order_history(inp.table("order_header"), inp.table("order_changes")), "order_history")


def customer_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers order again in each month after their first, and what they spend."""
    return customers.customer_retention_monthly(Inputs(spark, folder).table("order_header", "customer_id", "order_ts", "total"))


def menu_item_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Menu items sold together, and how much more often than chance."""
    inp = Inputs(spark, folder)
    return baskets.menu_item_pairs(inp.table("order_item", "order_id", "menu_item_id"), inp.table("menu_item", "menu_item_id", "item_name"))


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Current live orders and revenue per day and status."""
    inp = Inputs(spark, folder)
    return replica.order_status_daily(replica.replica_apply(inp.table("order_header"), inp.table("order_changes")))


def replica_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How late orders reached the replica, per order day."""
    inp = Inputs(spark, folder)
    return replica.replica_lag_daily(inp.table("order_header", "order_ts", "_synced_at"))


def soft_delete_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted, live and unflagged rows per replicated table."""
    inp = Inputs(spark, folder)
    names = ("truck", "customer_profile", "order_header", "review")
    return replica.soft_delete_summary({n: inp.table(n, "_deleted") for n in names})


def check_orders_daily(spark: SparkSession, folder: str, lo: str = "2026-12-01 00:00:00",
                       hi: str | None = None) -> DataFrame:
    """Daily order count and revenue from the replica in a time range."""
    return checks.check_orders_daily(Inputs(spark, folder).table("order_header"), lo, hi)


def check_reviews_daily(spark: SparkSession, folder: str, lo: str = "2026-12-01 00:00:00",
                        hi: str = "2027-01-01 00:00:00") -> DataFrame:
    """Daily review count and mean rating from the replica in a time range."""
    return checks.check_reviews_daily(Inputs(spark, folder).table("review"), lo, hi)


def check_revenue_layers(spark: SparkSession, folder: str, since: str = "2026-12-01",
                         as_of: str = AS_OF) -> DataFrame:
    """Daily revenue at replica, gold and scorecard level, with the gaps between them."""
    inp = Inputs(spark, folder)
    return checks.check_revenue_layers(inp.table("order_header", "order_ts", "total"),
                                       inp.revenue_daily(), inp.scorecard(as_of), since)
