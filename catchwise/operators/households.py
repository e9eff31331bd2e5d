"""Households: customers linked by shared addresses, directly or through a chain.

Every customer of an address is linked to the least customer there, which combines map-side, so an
address shared by a large share of all customers is reduced before any shuffle.  The households are
the connected components of these links, found in a number of rounds that grows with the logarithm
of the longest chain of shared addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.operators.components import connected_components


def household_components(locations: DataFrame) -> DataFrame:
    """(customer_id, household_id = least customer id of the component, household_size)."""
    edges = locations.select("customer_id", "address_id").distinct()
    heads = edges.groupBy("address_id").agg(F.min("customer_id").alias("head"))
    labels = (connected_components(edges.join(heads, "address_id", "left").select("customer_id", F.coalesce("head", "customer_id").alias("head")),
                                   "customer_id", "head")
              .select(F.col("node").alias("customer_id"), F.col("component").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("household_id"), F.col("household_size").cast("bigint"))


def household_acquisitions(households: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """New households per month and how many of their members first bought in that same month.

    A household is acquired at the earliest dated first purchase of its members;
    members with an undated first purchase or none are skipped.
    """
    fp = (first_purchases.where(F.col("closed_at").isNotNull())
          .select("customer_id", "closed_at", "year_month"))
    members = households.select("customer_id", "household_id").join(fp, "customer_id")
    first = (members.groupBy("household_id").agg(F.min("closed_at").alias("_t"))
             .select("household_id", F.date_format("_t", "yyyy-MM").alias("_hm")))
    joined = members.join(first, "household_id")
    return (joined.groupBy(F.col("_hm").alias("year_month"))
            .agg(F.count_distinct("household_id").alias("new_households"),
                 F.count_if(F.col("year_month") == F.col("_hm")).alias("new_customers_in_them")))
