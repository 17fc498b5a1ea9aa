"""Telemetry: raw log records to bronze, typed silver rows and the lake.

A record is one read of a log message, named by (topic, partition, offset).
The same message can be read more than once; a payload produced twice gets two
offsets and counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import (
    ACCEPTED_KEYS,
    EVENT_TYPES,
    choose_field,
    parse_amount,
    parse_event_ts,
    parse_payload,
)
from fleetlake.functions.payload import is_numeric

MESSAGE_KEY = ("topic", "partition", "offset")

# Columns of the typed (silver) and lake tables, in order.
TYPED_COLUMNS = ("event_ts", "truck_id", "event_type", "amount",
                 "topic", "partition", "offset", "create_time")


def bronze_land(records: DataFrame) -> DataFrame:
    """One bronze row per record: parsed content, log metadata and the original text.

    ``record_content`` is NULL for text that is not valid JSON or repeats a
    key; ``raw_value`` keeps the text so nothing is lost.  The metadata object
    omits ``key`` when it is NULL.
    """
    meta = F.to_json(F.struct(
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.unix_millis("timestamp").alias("CreateTime"), F.col("key"),
    ))
    return records.select(
        parse_payload(F.col("value")).alias("record_content"),
        F.parse_json(meta).alias("record_metadata"),
        F.col("value").alias("raw_value"),
    )


def _typed_from_payload(payload: Column, strict: bool) -> list[Column]:
    return [
        parse_event_ts(choose_field(payload, "EVENT_TS")).alias("event_ts"),
        choose_field(payload, "TRUCK_ID").alias("truck_id"),
        choose_field(payload, "EVENT_TYPE").alias("event_type"),
        parse_amount(choose_field(payload, "AMOUNT"), strict).alias("amount"),
    ]


def silver_typed(records: DataFrame, strict: bool = False) -> DataFrame:
    """One typed event row per record, repeats included.

    The four payload fields come from the JSON value (see
    ``fleetlake.functions.payload``); topic, partition and offset are copied
    and ``create_time`` is the log timestamp in epoch milliseconds.  With
    ``strict`` a non-numeric amount fails the job; otherwise it is NULL.
    """
    parsed = records.select(parse_payload(F.col("value")).alias("_p"), "topic", "partition",
                            "offset", F.unix_millis("timestamp").alias("create_time"))
    return parsed.select(*_typed_from_payload(F.col("_p"), strict),
                         "topic", "partition", "offset", "create_time")


def distinct_messages(df: DataFrame, keys: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """One row per message key.

    A repeated read of a message is an exact copy, so whole-row ``distinct``
    gives one row per key; it is planned as a hash aggregate on the columns
    present, where ``dropDuplicates`` on the key would need a sort-based
    ``first`` for every text column.  Rows with a NULL key part are never the
    same message as another row and are all kept.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return df.where(~has_null).distinct().unionByName(df.where(has_null))


def silver_batch(records: DataFrame) -> DataFrame:
    """The silver table as a batch: one typed row per distinct message (strict=False).

    Records are typed first and deduplicated after: the shuffle then carries
    eight small columns instead of the raw JSON (which can hold kilobytes of
    notes), and filters on typed fields stay above the deduplication instead
    of being pushed into the parse, where they would re-parse each payload.
    """
    return distinct_messages(silver_typed(records))


def silver_inserts(target: DataFrame, source: DataFrame,
                   keys: tuple[str, ...] = MESSAGE_KEY, dedupe_source: bool = False) -> DataFrame:
    """What an insert-only merge adds to ``target``: each source row whose key no target row has.

    A NULL key part never matches.  Without ``dedupe_source`` every source row of
    a new key is inserted; with it, one row per non-NULL key.
    """
    new = distinct_messages(source, keys) if dedupe_source else source
    return new.join(target.select(*keys), list(keys), "left_anti").select(*target.columns)


def silver_merge(target: DataFrame, source: DataFrame,
                 keys: tuple[str, ...] = MESSAGE_KEY, dedupe_source: bool = False) -> DataFrame:
    """The target after an insert-only merge; its rows are never updated."""
    return target.unionByName(silver_inserts(target, source, keys, dedupe_source))


def offset_range_filter(ranges: list[tuple[str, int, int, int]]) -> Column:
    """A predicate keeping rows whose (topic, partition) offset lies in a batch's range.

    Pushed down to Parquet row-group statistics, it lets a micro-batch merge
    read only the part of the target that could hold its keys instead of the
    whole history.
    """
    cond = F.lit(False)
    for topic, partition, lo, hi in ranges:
        cond = cond | ((F.col("topic") == topic) & (F.col("partition") == partition)
                       & F.col("offset").between(lo, hi))
    return cond


def with_event_date(typed: DataFrame) -> DataFrame:
    """Add the partition column of the lake table: the date of ``event_ts``."""
    return typed.withColumn("event_date", F.to_date("event_ts"))


def _json_text(col: Column) -> Column:
    """A JSON string literal for ``col`` (non-ASCII kept), or ``null``."""
    arr = F.to_json(F.array(col))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def events_encode(typed: DataFrame) -> DataFrame:
    """Typed events as four-key JSON log messages keyed by truck.

    The value is ``{"EVENT_TS":...,"TRUCK_ID":...,"EVENT_TYPE":...,"AMOUNT":...}``
    with no white space, the time as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``, the
    amount as a number with two decimals and NULL fields as JSON null.
    """
    ts = F.date_format(F.col("event_ts").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    value = F.concat(
        F.lit('{"EVENT_TS":'), F.coalesce(F.concat(F.lit('"'), ts, F.lit('"')), F.lit("null")),
        F.lit(',"TRUCK_ID":'), _json_text(F.col("truck_id")),
        F.lit(',"EVENT_TYPE":'), _json_text(F.col("event_type")),
        F.lit(',"AMOUNT":'), F.coalesce(F.col("amount").cast("string"), F.lit("null")),
        F.lit("}"),
    )
    return typed.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("truck_id").alias("key"),
        value.alias("value"),
    )


def _is_object(payload: Column) -> Column:
    return F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))


def telemetry_validate(records: DataFrame, truck: DataFrame) -> DataFrame:
    """Quarantine rows: one per distinct message and broken payload rule.

    Reasons: bad_json (not a JSON object; no other reason then), no_truck,
    unknown_truck, bad_event_ts, unknown_event_type, bad_amount (present but
    not numeric) and no_amount (missing or JSON null).  A clean message gives
    no row.  Repeated reads are removed last, so only broken messages are
    shuffled.
    """
    msgs = records.withColumn("_p", parse_payload(F.col("value")))
    payload = F.col("_p")
    known = truck.select("truck_id").distinct() \
        .withColumn("_known", F.lit(True))
    typed = msgs.select(
        "topic", "partition", "offset", "value",
        _is_object(payload).alias("_obj"),
        choose_field(payload, "TRUCK_ID").alias("truck_id"),
        parse_event_ts(choose_field(payload, "EVENT_TS")).alias("_ts"),
        choose_field(payload, "EVENT_TYPE").alias("_type"),
        choose_field(payload, "AMOUNT").alias("_amount_text"),
    ).join(known, "truck_id", "left")
    obj = F.col("_obj")
    reasons = F.array(
        F.when(~obj, F.lit("bad_json")),
        F.when(obj & F.col("truck_id").isNull(), F.lit("no_truck")),
        F.when(obj & F.col("truck_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_truck")),
        F.when(obj & F.col("_ts").isNull(), F.lit("bad_event_ts")),
        F.when(obj & ~F.coalesce(F.col("_type").isin(*EVENT_TYPES), F.lit(False)),
               F.lit("unknown_event_type")),
        F.when(obj & ~is_numeric(F.col("_amount_text")),
               F.lit("bad_amount")),
        F.when(obj & F.col("_amount_text").isNull(), F.lit("no_amount")),
    )
    broken = typed.select("topic", "partition", "offset", "value",
                          F.explode(F.array_compact(reasons)).alias("reason"))
    return distinct_messages(broken).select("topic", "partition", "offset", "reason", "value")


def payload_key_profile(records: DataFrame) -> DataFrame:
    """Top-level payload keys per topic: messages with the key, JSON nulls, and whether typing reads it.

    Only distinct messages whose value parses as a JSON object count; nested
    keys do not.  Messages shrink to their key names before repeated reads are
    removed, so no payload is shuffled.
    """
    objects = records.select(*MESSAGE_KEY, parse_payload(F.col("value")).alias("p")).where(_is_object(F.col("p")))
    fields = F.variant_get(F.col("p"), "$", "map<string,variant>")
    named = distinct_messages(objects.select(
        *MESSAGE_KEY, F.map_keys(fields).alias("key_name"),
        F.transform(F.map_values(fields), F.is_variant_null).alias("is_null")))
    return (named.select("topic", F.inline(F.arrays_zip("key_name", "is_null")))
            .groupBy("topic", "key_name")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_null").alias("null_values"))
            .withColumn("accepted", F.col("key_name").isin(*ACCEPTED_KEYS)))


def check_raw_events(bronze: DataFrame, prefix: str = "2026-09-15T18") -> DataFrame:
    """Bronze records whose upper-case ``EVENT_TS`` text starts with ``prefix``.

    Only a string value of the upper-case key counts.  Returns one row: the
    count and the largest such text in binary order (NULL when none).
    """
    v = F.variant_get(F.col("record_content"), "$.EVENT_TS", "variant")
    text = F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
    kept = bronze.select(text.alias("t")).where(F.col("t").startswith(prefix))
    return kept.agg(F.count(F.lit(1)).alias("raw_rows"), F.max("t").alias("max_event_ts"))

