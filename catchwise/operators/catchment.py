"""Store catchments: active stores, catchment boxes and the grid range join.

A store's catchment is the latitude/longitude box reaching the radius due
north, south, east and west of it; a customer counts when their address lies
in the box, edges included.  Testing every customer against every store is a
range join, which Spark would plan as a nested-loop join.  Instead each box is
expanded to the grid cells it touches and each address gets its one cell, so
the test becomes an equi-join on the cell followed by the exact box condition.
Each (address, store) pair meets in exactly one cell, so nothing is counted twice.

Join strategy: the store side (cells of every box) is measured first.  Up to
`broadcast_max_bytes` it is broadcast and the address side is never
shuffled.  Above it, both sides are shuffled on (cell, salt): addresses get a
deterministic salt from a hash of their row, and store cells are replicated
once per salt value, so a dense cell holding a large share of all addresses
is split over `salt_buckets` tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.columns import is_present, trimmed, ts_literal
from catchwise.functions.geo import (EARTH_RADIUS_MILES, box_bounds, haversine_miles, in_box,
                                     lat_half_height_deg)

# Store codes that are not physical stores: web shop, a non-store location and a channel code.
EXCLUDED_STORE_IDS = ("99", "100", "2000")

# Largest size of all (store, cell) rows that is broadcast.
DEFAULT_BROADCAST_MAX_BYTES = 128 << 20
# Salt values per cell on the shuffle path.
DEFAULT_SALT_BUCKETS = 16

BOUNDS_COLUMNS = ("store_id", "radius_miles", "store_latitude", "store_longitude",
                  "south", "north", "west", "east")


def active_stores(stores_raw: DataFrame, excluded=EXCLUDED_STORE_IDS) -> DataFrame:
    """Open physical stores with a latitude; every column unchanged plus `coordinates`.

    Open means open_status is 'TRUE' in any letter case, ignoring surrounding
    white space.  A missing longitude does not exclude a store (it just never matches).
    """
    is_open = F.upper(trimmed("open_status")) == F.lit("TRUE")
    return (stores_raw
            .where(is_open & F.col("store_id").isNotNull() & ~F.col("store_id").isin(list(excluded))
                   & is_present("latitude"))
            .withColumn("coordinates", F.array("latitude", "longitude")))


def duplicate_active_ids(active: DataFrame) -> DataFrame:
    """Store ids found on more than one active row: (store_id, rows)."""
    return (active.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def eligible_stores(active: DataFrame) -> DataFrame:
    """Active rows whose store_id occurs exactly once and whose longitude is present."""
    w = Window.partitionBy("store_id")
    return (active.withColumn("_rows", F.count(F.lit(1)).over(w))
            .where((F.col("_rows") == 1) & is_present("longitude"))
            .drop("_rows"))


def catchment_bounds(stores: DataFrame, radius_miles: float) -> DataFrame:
    """Box of `radius_miles` around each store row that has a longitude."""
    b = box_bounds("latitude", "longitude", F.lit(float(radius_miles)))
    return (stores.where(is_present("longitude"))
            .select("store_id", F.lit(float(radius_miles)).alias("radius_miles"),
                    F.col("latitude").alias("store_latitude"), F.col("longitude").alias("store_longitude"),
                    b["south"].alias("south"), b["north"].alias("north"),
                    b["west"].alias("west"), b["east"].alias("east")))


def circle_bounds(stores: DataFrame, radius_miles: float) -> DataFrame:
    """Smallest box holding the circle of `radius_miles` around each store.

    East and west reach `asin(sin d / cos lat)`, slightly wider than the
    catchment box, so it can prefilter a true-distance test.
    """
    r = float(radius_miles)
    d = r / EARTH_RADIUS_MILES
    dlat = math.degrees(d)
    ratio = F.lit(math.sin(d)) / F.cos(F.radians("latitude"))
    dlon = F.when(ratio < 1, F.degrees(F.asin(ratio))).otherwise(F.lit(180.0))
    return (stores.where(is_present("longitude"))
            .select("store_id", F.lit(r).alias("radius_miles"),
                    F.col("latitude").alias("store_latitude"), F.col("longitude").alias("store_longitude"),
                    (F.col("latitude") - dlat).alias("south"), (F.col("latitude") + dlat).alias("north"),
                    (F.col("longitude") - dlon).alias("west"), (F.col("longitude") + dlon).alias("east")))


def cell_size_for(radius_miles: float) -> float:
    """Grid cell edge in degrees: half the box height, so a box touches about 3 x 4 cells."""
    return max(lat_half_height_deg(float(radius_miles)), 0.01)


def _cells(boxes: DataFrame, cell_deg: float) -> DataFrame:
    c = F.lit(float(cell_deg))
    return (boxes
            .withColumn("_bcy", F.explode(F.sequence(F.floor(F.col("south") / c), F.floor(F.col("north") / c))))
            .withColumn("_bcx", F.explode(F.sequence(F.floor(F.col("west") / c), F.floor(F.col("east") / c)))))


def _bytes_in_memory(df: DataFrame) -> int:
    """Size of the rows in a broadcast hash table: 8 bytes a column, the texts, and about 48 a row besides."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(48 + 8 * len(df.columns)))
    return df.agg(F.sum(row)).first()[0] or 0


def box_join(points: DataFrame, boxes: DataFrame, cell_deg: float, *,
             lat: str = "latitude", lon: str = "longitude",
             broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
             salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """All (point, box) pairs with the point inside the box, edges included.

    `boxes` needs south, north, west and east; all other columns of both sides
    are carried through and must not share names.  Points with a null
    coordinate never match.
    """
    clash = set(points.columns) & set(boxes.columns)
    if clash:
        raise ValueError(f"point and box columns overlap: {sorted(clash)}")
    c = F.lit(float(cell_deg))
    pts = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .withColumn("_pcy", F.floor(F.col(lat) / c))
           .withColumn("_pcx", F.floor(F.col(lon) / c)))
    cells = _cells(boxes, cell_deg)
    inside = in_box(lat, lon, "south", "north", "west", "east")
    same_cell = (F.col("_pcy") == F.col("_bcy")) & (F.col("_pcx") == F.col("_bcx"))
    if _bytes_in_memory(cells) <= broadcast_max_bytes:
        joined = pts.join(F.broadcast(cells), same_cell & inside, "inner")
    else:
        s = int(salt_buckets)
        pts = pts.withColumn("_psalt", F.pmod(F.xxhash64(*[F.col(x) for x in points.columns]), F.lit(s)))
        cells = cells.withColumn("_bsalt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                 F.lit(s - 1).cast("bigint"))))
        joined = pts.join(cells, same_cell & (F.col("_psalt") == F.col("_bsalt")) & inside, "inner")
    return joined.select(*[F.col(x) for x in points.columns + boxes.columns])


def in_date_range(start, end, col: str = "closed_at") -> Column:
    """Close time from start 00:00:00 to end 00:00:00 inclusive."""
    return F.col(col).between(ts_literal(start), ts_literal(end))


def store_boxes(active: DataFrame, radius_miles: float, store_id: str | None = None) -> DataFrame:
    """Boxes of the eligible stores (or of one of them)."""
    el = eligible_stores(active)
    if store_id is not None:
        el = el.where(F.col("store_id") == F.lit(str(store_id)))
    return catchment_bounds(el, radius_miles)


CATCHMENT_COLUMNS = ("customer_id", "latitude", "longitude", "channel", "closed_at", "year_month",
                     "store_latitude", "store_longitude")


def store_catchment(acquired: DataFrame, active: DataFrame, store_id: str, radius_miles: float,
                    start, end) -> DataFrame:
    """Acquisitions rows inside one store's box during [start, end]; unknown store gives no rows."""
    boxes = store_boxes(active, radius_miles, store_id).select(
        "store_latitude", "store_longitude", "south", "north", "west", "east")
    pts = acquired.where(in_date_range(start, end)).select(
        "customer_id", "latitude", "longitude", "channel", "closed_at", "year_month")
    return box_join(pts, boxes, cell_size_for(radius_miles)).select(*CATCHMENT_COLUMNS)


def circle_catchment(acquired: DataFrame, active: DataFrame, store_id: str, radius_miles: float,
                     start, end) -> DataFrame:
    """Like `store_catchment` but with a true great-circle radius instead of the box."""
    el = eligible_stores(active).where(F.col("store_id") == F.lit(str(store_id)))
    boxes = circle_bounds(el, radius_miles).select(
        "store_latitude", "store_longitude", "south", "north", "west", "east")
    pts = acquired.where(in_date_range(start, end)).select(
        "customer_id", "latitude", "longitude", "channel", "closed_at", "year_month")
    pairs = box_join(pts, boxes, cell_size_for(radius_miles))
    dist = haversine_miles("latitude", "longitude", "store_latitude", "store_longitude")
    return (pairs.withColumn("distance_miles", dist)
            .where(F.col("distance_miles") <= F.lit(float(radius_miles)))
            .select(*CATCHMENT_COLUMNS, "distance_miles"))


def weighted_points(acquired: DataFrame, start, end, keys=("year_month", "channel")) -> DataFrame:
    """Acquisitions in the date range collapsed to (latitude, longitude, *keys, _w = rows).

    Rows at the same spot with the same keys count identically in every box, so
    collapsing them first shrinks the join and any hot coordinate.
    """
    return (acquired.where(in_date_range(start, end) & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull())
            .groupBy("latitude", "longitude", *keys).agg(F.count(F.lit(1)).alias("_w")))


def all_store_series(acquired: DataFrame, active: DataFrame, radius_miles: float, start, end) -> DataFrame:
    """(store_id, year_month, channel, num_customers) for every eligible store at once."""
    boxes = store_boxes(active, radius_miles).select("store_id", "south", "north", "west", "east")
    pairs = box_join(weighted_points(acquired, start, end), boxes, cell_size_for(radius_miles))
    return (pairs.groupBy("store_id", "year_month", "channel")
            .agg(F.sum("_w").cast("bigint").alias("num_customers")))


def store_month_totals(acquired: DataFrame, active: DataFrame, radius_miles: float, start, end) -> DataFrame:
    """(store_id, year_month, num_customers) summed over channels, months with rows only."""
    boxes = store_boxes(active, radius_miles).select("store_id", "south", "north", "west", "east")
    pairs = box_join(weighted_points(acquired, start, end, keys=("year_month",)), boxes,
                     cell_size_for(radius_miles))
    return pairs.groupBy("store_id", "year_month").agg(F.sum("_w").cast("bigint").alias("num_customers"))


def _radius_hits(pairs: DataFrame, radii) -> list[Column]:
    out = []
    for r in radii:
        b = box_bounds("store_latitude", "store_longitude", F.lit(float(r)))
        hit = in_box("latitude", "longitude", b["south"], b["north"], b["west"], b["east"])
        out.append(F.sum(F.when(hit, F.col("_w")).otherwise(F.lit(0))).cast("bigint").alias(f"_r{len(out)}"))
    return out


def radius_counts(acquired: DataFrame, active: DataFrame, radii, start, end) -> DataFrame:
    """(store_id, radius_miles, num_customers) for every eligible store and radius, 0 included.

    One box join at the largest radius; each pair is then tested against every
    smaller box with the same bound formula, since boxes grow with the radius.
    """
    radii = [float(r) for r in radii]
    rmax = max(radii)
    el = eligible_stores(active)
    boxes = catchment_bounds(el, rmax).select("store_id", "store_latitude", "store_longitude",
                                              "south", "north", "west", "east")
    pts = weighted_points(acquired, start, end, keys=())
    pairs = box_join(pts, boxes, cell_size_for(rmax))
    counts = pairs.groupBy("store_id").agg(*_radius_hits(pairs, radii))
    per_radius = F.explode(F.array(*[
        F.struct(F.lit(int(r)).cast("bigint").alias("radius_miles"), F.col(f"_r{i}").alias("n"))
        for i, r in enumerate(radii)]))
    long = counts.select("store_id", per_radius.alias("_x")).select("store_id", "_x.radius_miles", "_x.n")
    grid = el.select("store_id", F.explode(F.array(*[F.lit(int(r)).cast("bigint") for r in radii]))
                     .alias("radius_miles"))
    return (grid.join(long, ["store_id", "radius_miles"], "left")
            .select("store_id", "radius_miles", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
                    .alias("num_customers")))


def smallest_radius(acquired: DataFrame, active: DataFrame, target: int, start, end,
                    max_radius: int = 100) -> DataFrame:
    """Smallest whole-mile radius 1..max_radius whose box holds `target` rows, per eligible store.

    Each pair gets the least whole radius whose box contains it, by solving the
    bound formulas for the radius.  Only where that lies within rounding of a whole
    mile does the exact box test decide.  A running sum over radii then finds the
    first radius that reaches the target.
    """
    el = eligible_stores(active)
    boxes = catchment_bounds(el, float(max_radius)).select("store_id", "store_latitude", "store_longitude",
                                                           "south", "north", "west", "east")
    pts = weighted_points(acquired, start, end, keys=())
    pairs = box_join(pts, boxes, cell_size_for(max_radius))
    dlat = F.radians(F.abs(F.col("latitude") - F.col("store_latitude")))
    dlon = F.radians(F.abs(F.col("longitude") - F.col("store_longitude")))
    r_lon = F.atan(F.tan(dlon) * F.cos(F.radians("store_latitude")))
    miles = F.lit(EARTH_RADIUS_MILES) * F.greatest(dlat, r_lon)

    def hit(k: Column) -> Column:
        b = box_bounds("store_latitude", "store_longitude", k.cast("double"))
        return in_box("latitude", "longitude", b["south"], b["north"], b["west"], b["east"])

    near = F.round("_miles")
    k = (F.when(F.abs(F.col("_miles") - near) > 1e-6, F.ceil("_miles"))
         .when((near > 0) & hit(near), near).otherwise(near + 1).cast("bigint"))
    per_k = (pairs.withColumn("_miles", miles).withColumn("_k", k)
             .where(F.col("_k").isNotNull() & (F.col("_k") <= max_radius))
             .groupBy("store_id", "_k").agg(F.sum("_w").alias("_n")))
    w = Window.partitionBy("store_id").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_k.withColumn("_cum", F.sum("_n").over(w))
    reached = (cum.groupBy("store_id")
               .agg(F.min(F.when(F.col("_cum") >= target, F.col("_k"))).alias("radius_miles"),
                    F.max("_cum").alias("_total")))
    at_k = cum.select("store_id", F.col("_k").alias("radius_miles"), F.col("_cum").alias("_at"))
    return (el.select("store_id").join(reached, "store_id", "left")
            .join(at_k, ["store_id", "radius_miles"], "left")
            .select("store_id", F.col("radius_miles").cast("bigint"),
                    F.coalesce(F.when(F.col("radius_miles").isNotNull(), F.col("_at")), F.col("_total"),
                               F.lit(0)).cast("bigint").alias("num_customers")))
