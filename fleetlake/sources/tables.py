"""Table readers for the replica tables and the telemetry log.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``, a
file or a folder of files).  Reads name their columns so the scan prunes the
rest, and filters placed after a read reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_S, _T, _B, _I, _L = StringType(), TimestampType(), BooleanType(), IntegerType(), LongType()
_M = DecimalType(10, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# A message as read from the log: the seven columns of Spark's Kafka source,
# with the value already decoded as UTF-8 text.
RECORD_SCHEMA = _schema(
    ("topic", _S), ("partition", _I), ("offset", _L), ("timestamp", _T),
    ("timestamp_type", _I), ("key", _S), ("value", _S),
)

ORDER_COLUMNS = (
    ("order_id", _S), ("truck_id", _S), ("customer_id", _S), ("order_ts", _T),
    ("order_channel", _S), ("order_status", _S), ("subtotal", _M), ("tax", _M),
    ("tip", _M), ("total", _M), ("payment_method", _S),
)

DELIVERY_COLUMNS = (
    ("delivery_id", _S), ("order_id", _S), ("prep_time_min", _I),
    ("delivery_time_min", _I), ("distance_km", DecimalType(6, 3)),
)

# Replica tables carry a nullable soft-delete flag, ``_deleted``.
TABLE_SCHEMAS: dict[str, StructType] = {
    "truck": _schema(("truck_id", _S), ("truck_name", _S), ("city", _S),
                     ("commissioned_at", _T), ("_deleted", _B)),
    "menu_item": _schema(("menu_item_id", _S), ("truck_id", _S), ("item_name", _S),
                         ("item_category", _S), ("base_price", _M)),
    "customer_profile": _schema(("customer_id", _S), ("first_name", _S), ("last_name", _S),
                                ("email", _S), ("phone", _S), ("source_system", _S),
                                ("created_at", _T), ("_deleted", _B)),
    "order_header": _schema(*ORDER_COLUMNS, ("_deleted", _B), ("_synced_at", _T)),
    "order_item": _schema(("order_item_id", _S), ("order_id", _S), ("menu_item_id", _S),
                          ("item_name_raw", _S), ("qty", _I), ("unit_price", _M),
                          ("line_total", _M)),
    "delivery": _schema(*DELIVERY_COLUMNS),
    "delivery_batch": _schema(*DELIVERY_COLUMNS, ("attempted_at", _T)),
    "review": _schema(("review_id", _S), ("truck_id", _S), ("customer_id", _S),
                      ("review_ts", _T), ("rating", _I), ("review_text", _S),
                      ("source", _S), ("useful_count", _I), ("_deleted", _B)),
    "order_changes": _schema(("change_seq", _L), ("change_op", _S), ("changed_at", _T),
                             *ORDER_COLUMNS[:1], *ORDER_COLUMNS[1:]),
    "telemetry_records": RECORD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one table of a folder, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    if name in TABLE_SCHEMAS:
        df = df.select(*TABLE_SCHEMAS[name].fieldNames())
    return df.select(*columns) if columns else df


def stream_glob(folder: str, name: str) -> str:
    """A path pattern that a file stream can follow, whether the table is one file or a folder."""
    return table_path(folder, name) + "*"


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Telemetry messages as a stream, with the declared seven-column schema.

    ``fmt="kafka"`` reads a topic through Spark's Kafka source instead (its
    connector jar must be on the classpath; ``options`` carries
    ``kafka.bootstrap.servers`` and ``subscribe``), decoding key and value as
    UTF-8 so both sources give the same columns.
    """
    reader = spark.readStream
    if fmt == "kafka":
        raw = reader.format("kafka").options(**(options or {})).load()
        return raw.selectExpr(
            "topic", "partition", "offset", "timestamp", "timestampType AS timestamp_type",
            "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
        )
    reader = reader.schema(RECORD_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)
