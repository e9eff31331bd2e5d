"""A customer's first purchase ever.

"New" means the first purchase ever, so ranking always runs over every line of
the customer and date filters apply afterwards.  An undated line ranks first
(nulls first), which makes the customer's first purchase undated.

The top-1 per customer is a `row_number` window with a filter, which Spark
plans as a partial `WindowGroupLimit` before the shuffle and a final one after
it: a customer holding a large share of all lines (the till's house account)
sends at most one row per input partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.columns import month_label, trimmed

FIRST_PURCHASE_COLUMNS = ("customer_id", "closed_at", "store_id", "year_month")


def purchase_candidates(lines: DataFrame) -> DataFrame:
    """Lines of known customers reduced to (customer_id, closed_at, trimmed store_id)."""
    return (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", "closed_at", trimmed("store_id").alias("store_id")))


def earliest_per_customer(candidates: DataFrame) -> DataFrame:
    """Keep each customer's earliest (closed_at, store_id), nulls first in both."""
    w = Window.partitionBy("customer_id").orderBy(F.col("closed_at").asc_nulls_first(),
                                                  F.col("store_id").asc_nulls_first())
    return (candidates.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select("customer_id", "closed_at", "store_id", month_label("closed_at").alias("year_month")))


def first_purchase(lines: DataFrame) -> DataFrame:
    """One row per known customer: first closed_at (null when any line is undated), the store
    of a line at that time (smallest trimmed code, nulls first) and its 'yyyy-MM' month."""
    return earliest_per_customer(purchase_candidates(lines))


def first_purchase_times(lines: DataFrame) -> DataFrame:
    """Dated first purchases only: (customer_id, closed_at, year_month).

    A hash aggregation with map-side combine: a customer with any undated line
    is dropped, everyone else keeps their earliest close time.
    """
    agg = (lines.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max(F.col("closed_at").isNull().cast("int")).alias("_undated"),
                F.min("closed_at").alias("closed_at")))
    return (agg.where(F.col("_undated") == 0)
            .select("customer_id", "closed_at", month_label("closed_at").alias("year_month")))


def first_purchase_ties(lines: DataFrame) -> DataFrame:
    """Customers whose first dated instant has lines at two or more distinct trimmed stores.

    Columns: customer_id, closed_at, stores (distinct values, null counting as one),
    chosen_store (smallest as text, null first).  Lines are first reduced per
    (customer, instant), a key that spreads even the house account over many
    tasks, and only then ranked per customer.
    """
    per_instant = (purchase_candidates(lines)
                   .groupBy("customer_id", "closed_at")
                   .agg((F.count_distinct("store_id")
                         + F.max(F.col("store_id").isNull().cast("int"))).alias("stores"),
                        F.max(F.col("store_id").isNull()).alias("_has_null"),
                        F.min("store_id").alias("_min_store")))
    w = Window.partitionBy("customer_id").orderBy(F.col("closed_at").asc_nulls_first())
    return (per_instant.withColumn("_rank", F.row_number().over(w))
            .where((F.col("_rank") == 1) & F.col("closed_at").isNotNull() & (F.col("stores") >= 2))
            .select("customer_id", "closed_at", F.col("stores").cast("bigint"),
                    F.when(F.col("_has_null"), F.lit(None).cast("string"))
                    .otherwise(F.col("_min_store")).alias("chosen_store")))
