"""Numeric, date and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money as stored in every replica table.
MONEY = DecimalType(10, 2)


def round_half_up(col: Column, places: int, precision: int = 38) -> Column:
    """Round half away from zero to ``places`` decimals, typed as a decimal.

    Spark's ``round`` on a decimal rounds half up, unlike ``bround``.
    """
    return F.round(col, places).cast(DecimalType(precision, places))


def exact_ratio(num: Column, den: Column, places: int, precision: int = 38,
                num_scale: int = 2) -> Column:
    """``num / den`` computed exactly in decimals, then rounded half up.

    ``num`` is read as ``decimal(25, num_scale)`` and ``den`` as a whole number
    below 10**12 (a row count).  Spark then keeps at least 13 fraction digits
    before the final rounding, so rounding to 8 or fewer places is exact, where
    ``avg`` on a decimal would stop at 6 places.  A zero or NULL denominator
    gives NULL.
    """
    q = F.try_divide(num.cast(DecimalType(25, num_scale)), den.cast(DecimalType(12, 0)))
    return round_half_up(q, places, precision)


def money_sum(col: Column) -> Column:
    """Sum of a money column, widened to ``decimal(38,2)``."""
    return F.sum(col).cast(DecimalType(38, 2))


def utc_date(col: Column) -> Column:
    """Calendar date of a timestamp; the jobs run with the session in UTC."""
    return F.to_date(col)


def is_live(flag: Column) -> Column:
    """A replica row is live when its soft-delete flag is FALSE or NULL."""
    return ~F.coalesce(flag, F.lit(False))


def seconds_between_floor(later_micros: Column, earlier_micros: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward minus infinity."""
    return F.floor((later_micros - earlier_micros) / F.lit(1_000_000)).cast("bigint")
