"""Bounded samples of labelled rows that keep rare labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_STEPS = 10**15


def drawn_by_label(rows: DataFrame, label: str, total: int, *keys: str) -> DataFrame:
    """About ``total`` of the rows: all of rare labels, and equally many of each other one.

    Rows of a label are drawn by a hash of ``keys``.
    """
    counts = sorted(((r["count"], r[label]) for r in rows.groupBy(label).count().collect()), key=lambda x: x[0])
    left = total
    for i, (n, _) in enumerate(counts):
        most = max(1.0, left / (len(counts) - i))
        if n > most:
            limits = [F.lit(x) for n, name in counts for x in (name, int(min(1.0, most / n) * _STEPS))]
            return rows.where(F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) < F.create_map(*limits)[F.col(label)])
        left -= n
    return rows
