"""Sites for new stores, chosen to reach the most customers that no store reaches yet.

Choosing the best set of sites at once is infeasible, and taking the best next site each time comes
within 1 - 1/e of it.  Customers who could be reached from exactly the same sites are alike for every
choice, so they are merged into one row with a weight first.  The number of such rows depends on the
map, not on the number of customers, and each choice is one short aggregation over them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchwise.functions.geo import box_bounds, in_box, lat_half_height_deg, lon_half_width
from catchwise.operators import catchment as C

GRID_DEGREES = 0.25


def unreached_addresses(acquired: DataFrame, active: DataFrame, radius: float) -> DataFrame:
    """Distinct located addresses (customer_id, latitude, longitude) of the customers with none in any store's box."""
    located = acquired.where("latitude is not null and longitude is not null").select("customer_id", "latitude", "longitude").distinct()
    boxes = C.store_boxes(active, radius).select("south", "north", "west", "east")
    reached = C.box_join(located, boxes, C.cell_size_for(radius)).select("customer_id").distinct()
    return located.join(reached, "customer_id", "left_anti")


def _sites_around(radius: float, grid: float) -> Column:
    """The grid points whose box holds the address, as an array of (latitude, longitude)."""
    reach = math.ceil(lat_half_height_deg(radius) / grid)
    row = F.floor(F.col("latitude") / grid)
    rows = F.sequence(row - reach, row + reach + 1)

    def in_row(i: Column) -> Column:
        width = F.ceil(F.least(lon_half_width(i * grid, radius), F.lit(180.0)) / grid)
        column = F.floor(F.col("longitude") / grid)
        return F.transform(F.sequence(column - width, column + width + 1), lambda j: F.struct((i * grid).alias("latitude"), (j * grid).alias("longitude")))

    def holds(site: Column) -> Column:
        box = box_bounds(site["latitude"], site["longitude"], radius)
        return in_box("latitude", "longitude", box["south"], box["north"], box["west"], box["east"])

    return F.filter(F.flatten(F.transform(rows, in_row)), holds)


def new_store_sites(acquired: DataFrame, active: DataFrame, radius: float, sites: int = 10, grid: float = GRID_DEGREES) -> DataFrame:
    """(site_no, latitude, longitude, customers) in order of choice; ties go south, then west.

    A site counts the customers with an address in its box whom neither a store nor an earlier site
    reaches.  There are fewer rows when nobody is left.
    """
    customers = (unreached_addresses(acquired, active, radius).select("customer_id", F.explode(_sites_around(radius, grid)).alias("site"))
                 .groupBy("customer_id").agg(F.array_sort(F.collect_set("site")).alias("sites")))
    alike = customers.groupBy("sites").agg(F.count("*").alias("customers")).checkpoint()
    chosen = []
    while len(chosen) < sites:
        gains = alike.select(F.explode("sites").alias("site"), "customers").groupBy("site").agg(F.sum("customers").alias("customers"))
        best = gains.orderBy(F.desc("customers"), "site").first()
        if best is None:
            break
        chosen.append((len(chosen) + 1, *best["site"], best["customers"]))
        alike = alike.where(~F.array_contains("sites", F.struct(*[F.lit(x).alias(n) for x, n in zip(best["site"], ("latitude", "longitude"))])))
    return acquired.sparkSession.createDataFrame(chosen, T.StructType.fromDDL("site_no int, latitude double, longitude double, customers bigint"))
