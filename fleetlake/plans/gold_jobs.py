"""Gold jobs: the daily tables and the executive scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.common import AS_OF, LOOKBACK_DAYS, Inputs


def revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders, revenue and average order value per truck, written as a table."""
    inp = Inputs(spark, folder)
    return inp.stored(inp.revenue_daily(), "revenue_daily")


def ops_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily telemetry measures per truck, written as a table."""
    inp = Inputs(spark, folder)
    return inp.stored(inp.ops_daily(), "ops_daily")


def nps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net promoter score and mean rating per truck, written as a table."""
    inp = Inputs(spark, folder)
    return inp.stored(inp.nps_daily(), "nps_daily")


def exec_scorecard(spark: SparkSession, folder: str, as_of: str = AS_OF,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    """Wide daily scorecard per truck over the lookback."""
    return Inputs(spark, folder).scorecard(as_of, days)
