"""Acquisitions and the benchmark-market cohort.

* `acquisitions`: every dated first purchase joined to each of the customer's
  address rows and tenure rows, with the channel of the first recorded
  location.  Copied input rows repeat output rows on purpose: store-side counts
  are row counts.
* `market_cohort`: customers whose first purchase ever lies in a fixed window
  and whose first-purchase address is assigned a market.

All joins are equi-joins on `customer_id`.  The first-purchase side is already
hash-partitioned on that key by its own aggregation, so each input crosses the
network once and both joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.channels import first_location_channel, selling_channel
from catchwise.functions.columns import ts_literal
from catchwise.functions.markets import Market, stored_distance_assignment
from catchwise.operators.first_purchase import first_purchase, first_purchase_times

# Fixed window of the market cohort, both ends inclusive at midnight.
COHORT_START = "2018-11-01"
COHORT_END = "2021-12-31"

ACQUISITION_COLUMNS = ("customer_id", "closed_at", "address_id", "address1", "address2", "city", "state",
                       "zip", "latitude", "longitude", "placekey_dlu", "channel", "year_month")


def acquisitions(lines: DataFrame, locations: DataFrame, tenure: DataFrame) -> DataFrame:
    """One row per (dated first purchase, location row, tenure row or none) of each customer.

    `locations` must already carry NaN as null (see `sources.tables.read`).
    """
    return attach_addresses(first_purchase_times(lines), locations, tenure)


def attach_addresses(first: DataFrame, locations: DataFrame, tenure: DataFrame) -> DataFrame:
    """Acquisitions rows for given dated first purchases (customer_id, closed_at, year_month)."""
    loc = locations.select("customer_id", "address_id", "address1", "address2", "city",
                           F.coalesce(F.col("state"), F.lit("")).alias("state"), "zip",
                           "latitude", "longitude", "placekey_dlu")
    ten = tenure.select("customer_id", "first_location")
    return (first.join(loc, "customer_id", "inner")
            .join(ten, "customer_id", "left")
            .select("customer_id", "closed_at", "address_id", "address1", "address2", "city", "state",
                    "zip", "latitude", "longitude", "placekey_dlu",
                    first_location_channel("first_location").alias("channel"), "year_month"))


def market_assignment(locations: DataFrame, markets: list[Market]) -> DataFrame:
    """Every location row (copies kept) with its assigned market_id, market and distance_miles."""
    a = stored_distance_assignment(markets)
    return locations.select("customer_id", "address_id", a.alias("_m")).select(
        "customer_id", "address_id", "_m.market_id", "_m.market", "_m.distance_miles")


def first_address(locations: DataFrame) -> DataFrame:
    """Each customer's location row with the lowest address_id.

    Rows sharing that address_id are ordered by their remaining values so the
    choice is deterministic.
    """
    order = [F.col("address_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in locations.columns if c not in ("customer_id", "address_id")]
    w = Window.partitionBy("customer_id").orderBy(*order)
    return locations.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def market_cohort(lines: DataFrame, locations: DataFrame, markets: list[Market],
                  start=COHORT_START, end=COHORT_END) -> DataFrame:
    """Customers first seen in [start, end] whose first-purchase address gets a market.

    The window is applied after ranking over all lines, so a returning customer is never new.
    """
    return cohort_of(first_purchase(lines), locations, markets, start, end)


def cohort_of(first: DataFrame, locations: DataFrame, markets: list[Market],
              start=COHORT_START, end=COHORT_END) -> DataFrame:
    """The market cohort for given first purchases."""
    first = first.where(F.col("closed_at").between(ts_literal(start), ts_literal(end)))
    addr = first_address(locations.select("customer_id", "address_id", "latitude", "longitude",
                                          *[f"d{m.market_id}" for m in markets]))
    assigned = addr.select("customer_id", "address_id", "latitude", "longitude",
                           stored_distance_assignment(markets).alias("_m"))
    return (first.join(assigned, "customer_id", "inner")
            .where(F.col("_m.market_id").isNotNull())
            .select("customer_id", "closed_at", "store_id", selling_channel("store_id").alias("channel"),
                    "address_id", "latitude", "longitude", "_m.market_id", "_m.market",
                    "_m.distance_miles", "year_month"))


def unassigned_reasons(lines: DataFrame, locations: DataFrame, markets: list[Market],
                       start=COHORT_START, end=COHORT_END) -> DataFrame:
    """Why customers first seen in the window do or do not enter the cohort: one count per reason."""
    first = first_purchase(lines).where(F.col("closed_at").between(ts_literal(start), ts_literal(end)))
    addr = first_address(locations.select("customer_id", "address_id", "latitude", "longitude",
                                          *[f"d{m.market_id}" for m in markets]))
    assigned = addr.select("customer_id", F.lit(True).alias("_has_loc"),
                           (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_has_xy"),
                           stored_distance_assignment(markets)["market_id"].alias("_mid"))
    reason = (F.when(F.col("_has_loc").isNull(), "no_location")
              .when(~F.col("_has_xy"), "no_coordinates")
              .when(F.col("_mid").isNotNull(), "assigned")
              .otherwise("beyond_cutoff"))
    return (first.join(assigned, "customer_id", "left")
            .groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("customers")))
