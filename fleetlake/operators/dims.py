"""Small dimension tables.

Joins carry no broadcast hint: Spark compares a table's bytes with its broadcast
threshold, and adaptive execution corrects the choice at run time, so a table
that grows is not sent to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest dimension whose keys are handled as one in-memory list, in rows.
SMALL_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = SMALL_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return dim.limit(max_rows + 1).count() <= max_rows


def truck_names(truck: DataFrame) -> DataFrame:
    """(truck_id, truck_name) of the truck table."""
    return truck.select("truck_id", "truck_name")
