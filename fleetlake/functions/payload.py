"""Telemetry payload fields: which key is read and how it is typed.

A payload is a JSON object.  Each of the four fields is read from its
upper-case key when that key is present and not JSON null, otherwise from its
lower-case key.  Keys are case-sensitive, so ``Truck_Id`` is never read.  The
key is chosen before parsing, so a malformed ``EVENT_TS`` hides a good
``event_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The four payload fields, in producer order, by their upper-case key.
PAYLOAD_FIELDS = ("EVENT_TS", "TRUCK_ID", "EVENT_TYPE", "AMOUNT")

# The eight key spellings that typing reads: upper-case first, then lower-case.
ACCEPTED_KEYS = PAYLOAD_FIELDS + tuple(k.lower() for k in PAYLOAD_FIELDS)

# Event types that the daily operations table measures; matching is exact.
EVENT_TYPES = ("SPEED_KMH", "FRIDGE_TEMP_C", "IDLE_MIN", "FUEL_GALLONS", "MAINT_COST")

# ISO 8601 date and time: 'T' or one space, seconds required, up to six
# fraction digits, an optional Z or +HH:MM / -HH:MM suffix.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_payload(value: Column) -> Column:
    """Parse message text into a variant; invalid JSON or a repeated key gives NULL."""
    return F.try_parse_json(value)


def choose_field(payload: Column, field: str) -> Column:
    """Text of one field: the upper-case key unless absent or JSON null, else lower-case.

    Numbers come back as their JSON text, objects as JSON, so every present
    non-null value is visible to the parsers below.
    """
    upper = F.try_variant_get(payload, f"$.{field.upper()}", "string")
    lower = F.try_variant_get(payload, f"$.{field.lower()}", "string")
    return F.coalesce(upper, lower)


def parse_event_ts(text: Column) -> Column:
    """ISO 8601 text to ``timestamp_ntz``; a zone suffix is dropped without shifting.

    Anything else (epoch digits, day-first dates, impossible dates, empty
    text) gives NULL.
    """
    wall = F.regexp_replace(F.regexp_replace(text, _ZONE_SUFFIX, ""), "T", " ")
    return F.when(text.rlike(_ISO_TS), wall.try_cast("timestamp_ntz"))


def is_numeric(text: Column) -> Column:
    """Whether the text is a number, however large or small."""
    return text.rlike(_NUMBER)


def parse_amount(text: Column, strict: bool = False) -> Column:
    """Amount rounded half up to cents.

    JSON null (or a missing key) gives NULL.  Other text that is not numeric
    gives NULL, or fails the job when ``strict``.  Numbers too large for the
    column give NULL.
    """
    amount = F.round(text.try_cast(DecimalType(38, 18)), 2).try_cast(DecimalType(10, 2))
    if not strict:
        return amount
    return F.when(~is_numeric(text),
                  F.raise_error(F.concat(F.lit("amount is not numeric: "), text))
                  .cast(DecimalType(10, 2))).otherwise(amount)
