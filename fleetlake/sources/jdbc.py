"""Consistent, parallel snapshots of the transactional source database.

Each table is read by many JDBC connections at once, one per hash bucket of
its key.  To make all of them see one snapshot, the driver opens a
repeatable-read transaction, exports its snapshot id (PostgreSQL's
``pg_export_snapshot()``), and every partition's connection adopts that
snapshot through Spark's ``sessionInitStatement`` before it reads.  The
driver's transaction stays open until the copies are written, then closes.

This module needs the database's JDBC driver on the classpath and a
reachable server; it is not exercised by the tests.  The same tables stored
as Parquet folders are copied by ``copy_snapshot_files``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import job_folder
from fleetlake.sources.tables import table_path

# Key column of each source table; rows are split into buckets by its hash.
SOURCE_KEYS = {"order_header": "order_id", "review": "review_id",
               "customer_profile": "customer_id", "truck": "truck_id"}


def bucket_predicates(key: str, buckets: int) -> list[str]:
    """One WHERE clause per bucket of ``key``, evaluated by the database."""
    return [f"abs(hashtext({key})) % {buckets} = {b}" for b in range(buckets)]


def read_snapshot_jdbc(spark: SparkSession, url: str, properties: Mapping[str, str],
                       tables: Iterable[str] = tuple(SOURCE_KEYS), buckets: int = 64
                       ) -> dict[str, DataFrame]:
    """Read ``tables`` in parallel from one exported snapshot; returns lazy DataFrames.

    The caller writes them out before calling ``close()`` on the returned
    connection, found under the key ``"_connection"``.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    conn.setAutoCommit(False)
    stmt = conn.createStatement()
    stmt.execute("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ")
    rs = stmt.executeQuery("SELECT pg_export_snapshot()")
    rs.next()
    snapshot = rs.getString(1)
    init = (f"BEGIN ISOLATION LEVEL REPEATABLE READ; "
            f"SET TRANSACTION SNAPSHOT '{snapshot}'")
    out: dict = {}
    for name in tables:
        opts = {**properties, "sessionInitStatement": init}
        out[name] = spark.read.jdbc(url, name, predicates=bucket_predicates(SOURCE_KEYS[name], buckets),
                                    properties=opts)
    out["_connection"] = conn
    return out


def copy_snapshot_files(spark: SparkSession, folder: str,
                        tables: Iterable[str] = tuple(SOURCE_KEYS)) -> dict[str, DataFrame]:
    """Copy source tables stored as Parquet, all rows and columns, to a new job folder.

    Executors write the copies; the returned DataFrames read them.
    """
    root = job_folder(spark, "source_snapshot")
    out = {}
    for name in tables:
        rows = spark.read.parquet(table_path(folder, name))
        rows.write.parquet(f"{root}/{name}")
        out[name] = spark.read.schema(rows.schema).parquet(f"{root}/{name}")
    return out


def snapshot_counts(copies: Mapping[str, DataFrame]) -> DataFrame:
    """Row and key counts of each copied table.

    The scans are independent and Spark schedules their tasks together in one
    job through the union.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(SOURCE_KEYS[name]).alias("keys"))
             .select(F.lit(name).alias("table_name"), "rows", "keys")
             for name, df in copies.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
