"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so the
expressions stay inside whole-stage code generation; none is a Python UDF.
"""

from fleetlake.functions.columns import (
    MONEY,
    exact_ratio,
    is_live,
    money_sum,
    round_half_up,
    seconds_between_floor,
    utc_date,
)
from fleetlake.functions.draws import seeded_int, seeded_uniform, seeded_uuid
from fleetlake.functions.payload import (
    ACCEPTED_KEYS,
    EVENT_TYPES,
    PAYLOAD_FIELDS,
    choose_field,
    parse_amount,
    parse_event_ts,
    parse_payload,
)

__all__ = [
    "ACCEPTED_KEYS",
    "EVENT_TYPES",
    "MONEY",
    "PAYLOAD_FIELDS",
    "choose_field",
    "exact_ratio",
    "is_live",
    "money_sum",
    "parse_amount",
    "parse_event_ts",
    "parse_payload",
    "round_half_up",
    "seconds_between_floor",
    "seeded_int",
    "seeded_uniform",
    "seeded_uuid",
    "utc_date",
]
