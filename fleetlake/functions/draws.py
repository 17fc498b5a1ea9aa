"""Seeded draws and identifiers for the generators.

Every draw is a hash of (seed, stream name, row id), so a retried task or a
different partitioning gives the same value: nothing depends on task order or
on a random generator's state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def seeded_uniform(seed: int, stream: str, *ids: Column) -> Column:
    """A uniform double in [0, 1) for each distinct (seed, stream, ids)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *ids)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def seeded_int(seed: int, stream: str, lo: int, hi: int, *ids: Column) -> Column:
    """A uniform integer in [lo, hi] inclusive."""
    span = hi - lo + 1
    return (F.lit(lo) + F.floor(seeded_uniform(seed, stream, *ids) * F.lit(span))).cast("int")


def seeded_uuid(seed: int, stream: str, *ids: Column) -> Column:
    """A lower-case UUID text derived from the md5 of (seed, stream, ids)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stream), *[i.cast("string") for i in ids]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1),
                 F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
