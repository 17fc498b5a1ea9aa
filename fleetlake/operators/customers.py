"""Customers over time, and erasing what identifies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fleetlake.functions import exact_ratio, utc_date

PRIVATE_COLUMNS = ("first_name", "last_name", "email", "phone")
# Key column of each table that names customers; the erasure log tells rows by it.
CUSTOMER_TABLES = {"customer_profile": "customer_id", "order_header": "order_id",
                   "order_changes": "change_seq", "review": "review_id"}


def customer_retention_monthly(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their orders and revenue.

    Orders shrink to one row per customer and month before customers are
    followed, so a customer's rows number at most one a month.  Orders without
    customer or time are left out.
    """
    month = F.trunc(utc_date(F.col("order_ts")), "month")
    monthly = (orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
               .groupBy("customer_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    grouped = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", since.alias("month_no"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return grouped.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "customers", "orders", F.col("revenue").cast(DecimalType(38, 2)).alias("revenue"),
        exact_ratio(F.col("customers"), F.col("cohort_size"), 4, precision=5, num_scale=0).alias("retention"))


def erased_ids(customers: DataFrame) -> DataFrame:
    """Ids of customers deleted at the source, in column ``erased``."""
    return customers.where(F.col("_deleted")).select(F.col("customer_id").alias("erased")).distinct()


def _marked(name: str, rows: DataFrame, erased: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with the flag ``_hit`` for those that erasing changes, and the columns that it empties."""
    found = rows.join(erased, F.col("customer_id") == F.col("erased"), "left")
    gone = F.col("erased").isNotNull()
    if name != "customer_profile":
        return found.withColumn("_hit", gone), ["customer_id", *(["review_text"] if name == "review" else [])]
    told = F.coalesce(*PRIVATE_COLUMNS).isNotNull()
    return found.withColumn("_hit", gone & told & F.coalesce("_deleted", F.lit(False))), list(PRIVATE_COLUMNS)


def erase_customers(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """One table without what identifies the ``erased`` customers; no row is removed.

    Profiles lose names, email and phone.  Other tables lose the customer's id,
    reviews their text as well.
    """
    found, columns = _marked(name, rows, erased)
    return found.select(*[F.when(~F.col("_hit"), F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns])


def erasure_log(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """(table_name, row_id) of each row that ``erase_customers`` changes; repeated rows count once."""
    found, _ = _marked(name, rows, erased)
    return found.where("_hit").select(F.lit(name).alias("table_name"), F.col(CUSTOMER_TABLES[name]).cast("string").alias("row_id")).distinct()
