"""The published views: their SQL, their columns and the table that each one reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.operators import governance, gold, kpi
from fleetlake.plans.common import Inputs
from fleetlake.sources.catalog import DATABASE, ensure_database, publish_view, register_table, tag_map
from fleetlake.sources.tables import table_path

_FLAGS = ("flag_fridge_warm", "flag_excess_idle", "flag_high_maint_cost")
VIEWS = {
    "kpi_revenue_daily": (kpi.KPI_REVENUE_DAILY_VIEW, ("day", "orders_cnt", "revenue", "aov"), "exec_scorecard"),
    "kpi_nps_daily": (kpi.KPI_NPS_DAILY_VIEW, ("day", "reviews_cnt", "nps_score_weighted", "avg_rating_1_10"), "exec_scorecard"),
    "kpi_ops_exceptions": (kpi.KPI_OPS_EXCEPTIONS_VIEW, ("day", "truck_id", "truck_name", *gold.OPS_MEASURES, *_FLAGS), "exec_scorecard"),
    "customer_safe": (governance.CUSTOMER_SAFE_VIEW, governance.CUSTOMER_SAFE_COLUMNS, "customer_profile"),
    "review_safe": (governance.REVIEW_SAFE_VIEW, governance.REVIEW_SAFE_COLUMNS, "review"),
}


def published(inp: Inputs, name: str) -> DataFrame:
    """Publish a view with its tags over its table, which must exist, and read it."""
    query, columns, source = VIEWS[name]
    view = f"{DATABASE}.{name}"
    publish_view(inp.spark, view, query.format(source=f"{DATABASE}.{source}", **kpi.EXCEPTION_LIMITS), columns, tag_map(name))
    return inp.spark.table(view)


def published_over_source(inp: Inputs, name: str) -> DataFrame:
    """Publish a governed view over a replica table where it lies, without a copy."""
    source = VIEWS[name][2]
    ensure_database(inp.spark, DATABASE)
    register_table(inp.spark, f"{DATABASE}.{source}", table_path(inp.folder, source))
    return published(inp, name)
