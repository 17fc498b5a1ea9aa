"""Shared parameters and inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import gold
from fleetlake.operators.layout import spread
from fleetlake.operators.telemetry import silver_batch
from fleetlake.session import job_folder, prepare_session
from fleetlake.sources.catalog import materialize
from fleetlake.sources.tables import read_table

# Scorecard anchor date and lookback used by the KPI jobs.
AS_OF = "2026-12-31"
LOOKBACK_DAYS = 90


class Inputs:
    """The tables of one folder, read lazily with the session prepared."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, *columns)

    def truck(self) -> DataFrame:
        if not hasattr(self, "_truck"):
            self._truck = self.table("truck", "truck_id", "truck_name")
        return self._truck

    def records(self) -> DataFrame:
        return spread(self.table("telemetry_records"))

    def silver(self) -> DataFrame:
        """One typed row per distinct message: what the silver stream holds once caught up."""
        return silver_batch(self.records())

    def revenue_daily(self) -> DataFrame:
        return gold.revenue_daily(
            self.table("order_header", "truck_id", "order_ts", "total"), self.truck())

    def ops_daily(self) -> DataFrame:
        return gold.ops_daily(self.silver(), self.truck())

    def nps_daily(self) -> DataFrame:
        return gold.nps_daily(self.table("review", "truck_id", "review_ts", "rating"), self.truck())

    def scorecard(self, as_of: str = AS_OF, days: int = LOOKBACK_DAYS,
                  presence: bool = False) -> DataFrame:
        """The scorecard over stored daily tables, so its date filter reads small Parquet tables."""
        build = gold.scorecard_with_presence if presence else gold.exec_scorecard
        daily = [self.stored(rows, f"scorecard/{name}") for name, rows in (
            ("revenue", self.revenue_daily()), ("ops", self.ops_daily()), ("nps", self.nps_daily()))]
        return build(*daily, self.truck(), as_of, days)

    def work(self, job: str) -> str:
        return job_folder(self.spark, job)

    def as_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder, make it the table ``name`` of the database and read it back."""
        return materialize(df, self.work(name), name)

    def stored(self, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` to a new folder for ``job`` and read it back."""
        path = self.work(job)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        back = self.spark.read.parquet(path)
        return back.select(*df.columns)
