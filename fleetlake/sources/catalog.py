"""Publishing tables and views in the Spark catalog, with their tags.

A tag is a key/value label stored as a table property named ``tag.<KEY>``.
Tags label objects for governance; they enforce nothing.  Protection comes
from the governed views leaving private columns out.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATABASE = "fleetlake"
TAG_PREFIX = "tag."
TAG_KEYS = ("DOMAIN", "LAYER", "OWNER_TEAM", "SENSITIVITY")

# Tags of each published object, as (DOMAIN, LAYER, OWNER_TEAM, SENSITIVITY).
# The gold tables and the top-trucks view carry none.
TAGS: dict[str, tuple[str, str, str, str]] = {
    "telemetry_bronze": ("OPS_TELEMETRY", "BRONZE", "DATA_PLATFORM", "INTERNAL"),
    "telemetry_silver": ("OPS_TELEMETRY", "SILVER", "DATA_PLATFORM", "INTERNAL"),
    "telemetry_lake": ("OPS_TELEMETRY", "SILVER", "DATA_PLATFORM", "INTERNAL"),
    "kpi_revenue_daily": ("SALES", "PRESENTATION", "MARKETING", "INTERNAL"),
    "kpi_nps_daily": ("NPS", "PRESENTATION", "MARKETING", "PII"),
    "kpi_ops_exceptions": ("OPS_TELEMETRY", "PRESENTATION", "OPS", "INTERNAL"),
    "customer_safe": ("PLATFORM", "GOVERNED", "DATA_PLATFORM", "FREE_TEXT"),
    "review_safe": ("PLATFORM", "GOVERNED", "DATA_PLATFORM", "FREE_TEXT"),
}


def tag_map(name: str) -> dict[str, str]:
    """The tags of a published object by key, empty for an untagged one."""
    values = TAGS.get(name.split(".")[-1])
    return dict(zip(TAG_KEYS, values)) if values else {}


def _props(tags: Mapping[str, str]) -> str:
    return ", ".join(f"'{TAG_PREFIX}{k}' = '{v}'" for k, v in tags.items())


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def set_tags(spark: SparkSession, name: str, tags: Mapping[str, str], view: bool = False) -> None:
    """Attach tags to a table or view."""
    if tags:
        kind = "VIEW" if view else "TABLE"
        spark.sql(f"ALTER {kind} {name} SET TBLPROPERTIES ({_props(tags)})")


def materialize(df: DataFrame, path: str, name: str, tags: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path``, point table ``name`` of the database at it and read it back."""
    spark = df.sparkSession
    df.write.parquet(path)
    ensure_database(spark, DATABASE)
    register_table(spark, f"{DATABASE}.{name}", path, tag_map(name) if tags is None else tags)
    return spark.read.schema(df.schema).parquet(path)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the stored table at ``path``; columns that they lack are NULL."""
    columns = rows.sparkSession.read.parquet(path).schema
    rows.select(*[(F.col(c.name) if c.name in rows.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in columns]) \
        .write.mode("append").parquet(path)


def register_table(spark: SparkSession, name: str, path: str,
                   tags: Mapping[str, str] | None = None, partitioned: bool = False) -> str:
    """Point the external table ``name`` at the Parquet files at ``path`` and tag it.

    The table is created or repointed with ``ALTER TABLE ... SET LOCATION``,
    a single catalog update, so readers see the old or the new files, never
    a mix.  Only catalog entries change; no data is removed.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    # A table first published without partitions keeps no list of them and finds their folders itself.
    if partitioned and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    set_tags(spark, name, tags or {})
    return name


def publish_view(spark: SparkSession, name: str, query: str, columns: Iterable[str],
                 tags: Mapping[str, str] | None = None) -> str:
    """Create or replace a view with a named column list and tags."""
    cols = ", ".join(columns)
    props = f" TBLPROPERTIES ({_props(tags)})" if tags else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name} ({cols}){props} AS {query}")
    return name


def read_tags(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Tags of the named objects as read back from the catalog: (object, tag, value).

    Only the table properties of a handful of objects pass through the
    driver here; no table data does.
    """
    rows = []
    for name in names:
        for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
            if r.key.startswith(TAG_PREFIX):
                rows.append((name.split(".")[-1], r.key[len(TAG_PREFIX):], r.value))
    return spark.createDataFrame(rows, "object string, tag string, value string")
