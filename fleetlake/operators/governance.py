"""Governed views: live rows only, private columns left out.

Each view exists twice: as a DataFrame function for jobs, and as Spark SQL
text for publishing a catalog view over a stored table.  Tests check that the
two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import is_live

CUSTOMER_SAFE_COLUMNS = ("customer_id", "source_system", "created_at")
REVIEW_SAFE_COLUMNS = ("review_id", "truck_id", "review_ts", "rating", "source", "useful_count")

# Spark SQL bodies of the governed views; ``{source}`` names the replica table.
CUSTOMER_SAFE_VIEW = (
    "SELECT customer_id, source_system, created_at FROM {source} "
    "WHERE NOT coalesce(_deleted, false)"
)
REVIEW_SAFE_VIEW = (
    "SELECT review_id, truck_id, review_ts, rating, source, useful_count FROM {source} "
    "WHERE NOT coalesce(_deleted, false)"
)


def customer_safe(customers: DataFrame) -> DataFrame:
    """Live customers without names, email or phone; values unchanged."""
    return customers.where(is_live(F.col("_deleted"))).select(*CUSTOMER_SAFE_COLUMNS)


def review_safe(reviews: DataFrame) -> DataFrame:
    """Live reviews without text or customer; values unchanged."""
    return reviews.where(is_live(F.col("_deleted"))).select(*REVIEW_SAFE_COLUMNS)
