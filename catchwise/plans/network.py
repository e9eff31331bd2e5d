"""Store-network views: every eligible store's catchment at once, compared, ranked and mapped.

All catchment work goes through `operators.catchment.box_join`, so the address
side is never paired with stores outside the grid cells their boxes touch.
Ranks are computed over the distinct values of a group and joined back, so a
market or month holding a large share of all stores never lands in one window task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.channels import selling_channel
from catchwise.functions.columns import as_date, is_present, trimmed, ts_literal
from catchwise.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from catchwise.functions.markets import Market
from catchwise.operators import catchment as C
from catchwise.operators.first_purchase import first_purchase
from catchwise.operators.repeat_model import next_purchase
from catchwise.plans.audits import store_market_assignment


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank") -> DataFrame:
    """Add `rank` = 1 + rows of the same group with a larger value (ties share a rank)."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select(*group_cols, value_col,
                          (F.lit(1) + F.coalesce(F.sum("_c").over(w), F.lit(0))).cast("int").alias(rank_col))
    return df.join(ranks, [*group_cols, value_col])


def _store_markets(active: DataFrame, markets: list[Market]) -> DataFrame:
    el = C.eligible_stores(active)
    return store_market_assignment(el, markets).where(F.col("market_id").isNotNull()).select("store_id", "market")


def store_rank_in_market(acquired: DataFrame, active: DataFrame, markets: list[Market],
                         radius: float, start, end) -> DataFrame:
    """Eligible stores with a market, ranked within it by catchment rows over the range."""
    totals = C.radius_counts(acquired, active, [radius], start, end).select(
        "store_id", F.col("num_customers").alias("total_customers"))
    return rank_desc(_store_markets(active, markets).join(totals, "store_id"), ["market"],
                     "total_customers").select("store_id", "market", "total_customers", "rank")


def top_stores_per_month(acquired: DataFrame, active: DataFrame, radius: float, start, end,
                         top: int = 10) -> DataFrame:
    """The `top` stores by monthly catchment rows, ties at the boundary kept."""
    totals = C.store_month_totals(acquired, active, radius, start, end)
    return (rank_desc(totals, ["year_month"], "num_customers").where(F.col("rank") <= top)
            .select("year_month", "store_id", "num_customers", "rank"))


def _month(col: str) -> F.Column:
    return F.to_date(F.concat(F.col(col), F.lit("-01")))


def monthly_growth(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """Each store-month against the month before and the same month a year earlier."""
    t = C.store_month_totals(acquired, active, radius, start, end)

    def shifted(months: int, name: str) -> DataFrame:
        return t.select("store_id", F.date_format(F.add_months(_month("year_month"), months), "yyyy-MM")
                        .alias("year_month"), F.col("num_customers").alias(name))

    return (t.join(shifted(1, "prev_month_customers"), ["store_id", "year_month"], "left")
            .join(shifted(12, "prev_year_customers"), ["store_id", "year_month"], "left")
            .select("store_id", "year_month", "num_customers",
                    F.coalesce("prev_month_customers", F.lit(0)).cast("bigint").alias("prev_month_customers"),
                    F.coalesce("prev_year_customers", F.lit(0)).cast("bigint").alias("prev_year_customers")))


def cumulative_acquisitions(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """Running total of each store's monthly catchment rows."""
    t = C.store_month_totals(acquired, active, radius, start, end)
    w = Window.partitionBy("store_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return t.withColumn("cumulative_customers", F.sum("num_customers").over(w).cast("bigint"))


def all_store_vs_market(acquired: DataFrame, active: DataFrame, cohort: DataFrame, markets: list[Market],
                        radius: float, start, end) -> DataFrame:
    """Every eligible store's monthly rows next to those of the market its location falls in."""
    sm = _store_markets(active, markets)
    st = C.store_month_totals(acquired, active, radius, start, end).withColumnRenamed(
        "num_customers", "store_customers")
    # One row per (market, month): bounded by the market list and the calendar, so it is broadcast.
    mk = (cohort.where(F.col("distance_miles") <= F.lit(float(radius)))
          .groupBy("market", "year_month").agg(F.count(F.lit(1)).alias("market_customers")))
    left = st.join(sm, "store_id")
    right = sm.join(F.broadcast(mk), "market")
    both = left.join(right, ["store_id", "market", "year_month"], "full")
    s = F.coalesce("store_customers", F.lit(0)).cast("bigint")
    m = F.coalesce("market_customers", F.lit(0)).cast("bigint")
    return (both.select("store_id", "market", "year_month", s.alias("store_customers"),
                        m.alias("market_customers"))
            .where((F.col("store_customers") > 0) | (F.col("market_customers") > 0))
            .withColumn("share", F.when(F.col("market_customers") > 0,
                                        F.col("store_customers") / F.col("market_customers"))))


def parameter_grid(acquired: DataFrame, active: DataFrame, cohort: DataFrame, radii, start, end) -> DataFrame:
    """Store and market totals for every eligible store, cohort market and radius."""
    radii = [int(r) for r in radii]
    st = C.radius_counts(acquired, active, radii, start, end).withColumnRenamed("num_customers",
                                                                               "store_customers")
    # (market, radius) rows: bounded by the market list times the radii, so broadcast.
    mk = (cohort.groupBy("market").agg(*[F.count_if(F.col("distance_miles") <= F.lit(float(r))).alias(f"_{i}")
                                         for i, r in enumerate(radii)]))
    mk = mk.select("market", F.explode(F.array(*[
        F.struct(F.lit(r).cast("bigint").alias("radius_miles"), F.col(f"_{i}").alias("market_customers"))
        for i, r in enumerate(radii)])).alias("_x")).select("market", "_x.radius_miles", "_x.market_customers")
    return (st.join(F.broadcast(mk), "radius_miles")
            .select("store_id", "market", "radius_miles", "store_customers", "market_customers"))


def _boxes(active: DataFrame, radius: float) -> DataFrame:
    return C.store_boxes(active, radius).select("store_id", "store_latitude", "store_longitude",
                                                "south", "north", "west", "east")


def catchment_overlap_pairs(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """Store pairs whose boxes share acquisitions rows, with each store's own row count.

    Candidate pairs come from the boxes themselves (two boxes intersect when
    each centre lies within the other's reach), then each intersection box is
    joined to the addresses like any catchment.  No per-address pairing of stores happens.
    """
    boxes = _boxes(active, radius)
    reach = boxes.agg(F.max(F.col("east") - F.col("store_longitude")).alias("w"),
                      F.max(F.col("north") - F.col("store_latitude")).alias("h")).collect()[0]
    if reach["w"] is None:
        return acquired.sparkSession.createDataFrame(
            [], "store_a string, store_b string, shared_rows bigint, rows_a bigint, rows_b bigint")
    wmax, hmax = float(reach["w"]), float(reach["h"])
    centres = boxes.select(F.col("store_id").alias("store_a"), F.col("store_latitude").alias("lat_a"),
                           F.col("store_longitude").alias("lon_a"), F.col("south").alias("s_a"),
                           F.col("north").alias("n_a"), F.col("west").alias("w_a"), F.col("east").alias("e_a"))
    reach_boxes = boxes.select(
        F.col("store_id").alias("store_b"), F.col("south").alias("s_b"), F.col("north").alias("n_b"),
        F.col("west").alias("w_b"), F.col("east").alias("e_b"),
        (F.col("south") - hmax).alias("south"), (F.col("north") + hmax).alias("north"),
        (F.col("west") - wmax).alias("west"), (F.col("east") + wmax).alias("east"))
    cand = C.box_join(centres, reach_boxes, max(2 * hmax, 0.01), lat="lat_a", lon="lon_a")
    inter = (cand.where(F.col("store_a") < F.col("store_b"))
             .select("store_a", "store_b",
                     F.greatest("s_a", "s_b").alias("south"), F.least("n_a", "n_b").alias("north"),
                     F.greatest("w_a", "w_b").alias("west"), F.least("e_a", "e_b").alias("east"))
             .where((F.col("south") <= F.col("north")) & (F.col("west") <= F.col("east"))))
    pts = C.weighted_points(acquired, start, end, keys=())
    shared = (C.box_join(pts, inter, C.cell_size_for(radius))
              .groupBy("store_a", "store_b").agg(F.sum("_w").cast("bigint").alias("shared_rows")))
    own = (C.box_join(pts, boxes.select("store_id", "south", "north", "west", "east"), C.cell_size_for(radius))
           .groupBy("store_id").agg(F.sum("_w").cast("bigint").alias("_rows")))
    return (shared.join(own.select(F.col("store_id").alias("store_a"), F.col("_rows").alias("rows_a")), "store_a")
            .join(own.select(F.col("store_id").alias("store_b"), F.col("_rows").alias("rows_b")), "store_b")
            .select("store_a", "store_b", "shared_rows", "rows_a", "rows_b"))


def exclusive_catchment_customers(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """Per store: catchment rows, and those inside no other eligible store's box."""
    boxes = _boxes(active, radius).select("store_id", "south", "north", "west", "east")
    pairs = C.box_join(C.weighted_points(acquired, start, end, keys=()), boxes, C.cell_size_for(radius))
    per_point = Window.partitionBy("latitude", "longitude")
    return (pairs.withColumn("_boxes", F.count(F.lit(1)).over(per_point))
            .groupBy("store_id")
            .agg(F.sum("_w").cast("bigint").alias("total_rows"),
                 F.sum(F.when(F.col("_boxes") == 1, F.col("_w")).otherwise(F.lit(0))).cast("bigint")
                 .alias("exclusive_rows")))


def store_coverage_gaps(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """Per normalised state: dated, located acquisitions rows and those inside no store box."""
    pts = (C.weighted_points(acquired, start, end, keys=("state",))
           .withColumn("state_key", F.upper(trimmed("state"))).drop("state"))
    spots = pts.select("latitude", "longitude").distinct()
    boxes = _boxes(active, radius).select("south", "north", "west", "east")
    covered = (C.box_join(spots, boxes, C.cell_size_for(radius)).select("latitude", "longitude").distinct()
               .withColumn("_covered", F.lit(True)))
    return (pts.join(covered, ["latitude", "longitude"], "left")
            .groupBy("state_key")
            .agg(F.sum("_w").cast("bigint").alias("total_rows"),
                 F.sum(F.when(F.col("_covered").isNull(), F.col("_w")).otherwise(F.lit(0))).cast("bigint")
                 .alias("uncovered_rows")))


def _travel(cohort: DataFrame, active: DataFrame) -> DataFrame:
    el = C.eligible_stores(active).select("store_id", F.col("latitude").alias("_slat"),
                                          F.col("longitude").alias("_slon"))
    return (cohort.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .join(el, "store_id")
            .select("store_id", haversine_miles("latitude", "longitude", "_slat", "_slon").alias("travel")))


def first_purchase_travel(cohort: DataFrame, active: DataFrame) -> DataFrame:
    """Distance from cohort addresses to the physical store of the first purchase, per store."""
    return _travel(cohort, active).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("travel").alias("mean_miles"),
        F.max("travel").alias("max_miles"), F.count_if(F.col("travel") <= 20).alias("within_20"))


def approx_travel_quantiles(cohort: DataFrame, active: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile travel per store (rank error about 1/accuracy)."""
    return _travel(cohort, active).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("travel", [0.5, 0.9], accuracy).alias("_q")).select(
        "store_id", "customers", F.col("_q")[0].alias("p50_miles"), F.col("_q")[1].alias("p90_miles"))


def distinct_per_group(df: DataFrame, keys: list[str], item: str, out: str, method: str = "sketch") -> DataFrame:
    """Distinct `item` per group as a double.

    "sketch" merges one small HyperLogLog sketch per group and task, so no item is shuffled; groups
    of up to some thousand items come out exact, larger ones within about one percent.  "exact"
    deduplicates (group, item) with map-side combine and then counts.
    """
    if method == "sketch":
        return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(item, F.lit(14))).cast("double").alias(out))
    return (df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_r"))
            .groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(out)))


def approx_catchment_distinct_customers(acquired: DataFrame, active: DataFrame, radius: float, start, end,
                                        method: str = "sketch") -> DataFrame:
    """Distinct customers per store box and month (see `distinct_per_group` for the methods)."""
    boxes = _boxes(active, radius).select("store_id", "south", "north", "west", "east")
    pts = C.weighted_points(acquired, start, end, keys=("year_month", "customer_id"))
    pairs = C.box_join(pts, boxes, C.cell_size_for(radius))
    return distinct_per_group(pairs, ["store_id", "year_month"], "customer_id", "approx_customers", method)


def approx_store_shoppers(lines: DataFrame, method: str = "sketch") -> DataFrame:
    """Distinct known shoppers per trimmed store code and month (see `distinct_per_group`)."""
    known = (lines.where(F.col("customer_id").isNotNull() & F.col("closed_at").isNotNull())
             .select(trimmed("store_id").alias("store_key"),
                     F.date_format("closed_at", "yyyy-MM").alias("year_month"), "customer_id"))
    return distinct_per_group(known, ["store_key", "year_month"], "customer_id", "approx_shoppers", method)


def _round_the_globe(boxes: DataFrame) -> DataFrame:
    """The boxes, and a copy a full turn away of each that reaches over the 180th meridian."""
    turns = F.filter(F.array(F.lit(0.0), F.lit(360.0), F.lit(-360.0)),
                     lambda t: (t == 0) | (F.col("west") + t <= 180) & (F.col("east") + t >= -180))
    return (boxes.withColumn("_turn", F.explode(turns))
            .withColumns({"west": F.col("west") + F.col("_turn"), "east": F.col("east") + F.col("_turn")}).drop("_turn"))


def _far_candidates(places: DataFrame, stores: DataFrame) -> DataFrame:
    """(place, store) pairs among which each place's nearest store is sure to be, for places far from all stores.

    Places share the search of their cell of one degree.  A store can only be nearest to a place of the cell if
    it lies within twice the cell's reach of the distance from the cell's centre to its nearest store.  There are
    at most 64,800 cells, however many places.
    """
    middle = lambda c: F.floor(c) + 0.5
    cells = places.select(middle("latitude").alias("_y"), middle("longitude").alias("_x")).distinct()
    reach = 0.5 * math.sqrt(2) * math.radians(1) * EARTH_RADIUS_MILES
    miles = haversine_miles("_y", "_x", "store_latitude", "store_longitude")
    everywhere = stores.withColumns({"south": F.lit(-91.0), "north": F.lit(91.0), "west": F.lit(-181.0), "east": F.lit(181.0)})
    pairs = C.box_join(cells, everywhere, 360.0, lat="_y", lon="_x").withColumn("_miles", miles)
    least = pairs.groupBy("_y", "_x").agg(F.min("_miles").alias("_least"))
    near = pairs.join(least, ["_y", "_x"]).where(F.col("_miles") <= F.col("_least") + 2 * reach + 0.001)
    return (places.withColumns({"_y": middle("latitude"), "_x": middle("longitude")})
            .join(near.select("_y", "_x", "store_id", "store_latitude", "store_longitude"), ["_y", "_x"]))


def nearest_store(acquired: DataFrame, active: DataFrame, search_radii=(25.0, 100.0, 400.0)) -> DataFrame:
    """Each located acquired address's nearest eligible store by great-circle miles.

    The search runs over distinct places, not addresses, and widens ring by ring: candidates come
    from each circle's bounding box through the grid join, and a place is settled once any store
    lies within the radius (a nearer store would be inside it too).  Places without a store within
    the last radius are searched for together, by cells of the map.  Each ring's result is
    checkpointed, so the plan does not grow, and the search stops when no place is open.
    """
    el = C.eligible_stores(active)
    addresses = (acquired.where(is_present("latitude") & is_present("longitude"))
                 .select("customer_id", "address_id", "latitude", "longitude").distinct().checkpoint())
    place = ["latitude", "longitude"]
    remaining, settled = addresses.select(*place).distinct(), None
    for r in (*search_radii, None):
        if r is None:
            near = _far_candidates(remaining, el.select("store_id", F.col("latitude").alias("store_latitude"), F.col("longitude").alias("store_longitude")))
        else:
            near = C.box_join(remaining, _round_the_globe(C.circle_bounds(el, r).drop("radius_miles")), C.cell_size_for(r))
        near = near.select(*place, "store_id", haversine_miles(*place, "store_latitude", "store_longitude").alias("distance_miles"))
        if r is not None:
            near = near.where(F.col("distance_miles") <= r)
        best = near.groupBy(*place).agg(F.min(F.struct("distance_miles", "store_id")).alias("_best")).checkpoint()
        settled = best if settled is None else settled.unionByName(best)
        if r is not None:
            remaining = remaining.join(best, place, "left_anti").checkpoint()
            if remaining.isEmpty():
                break
    return addresses.join(settled, place).select("customer_id", "address_id", *place, "_best.store_id", "_best.distance_miles")


def new_customer_anomalies(acquired: DataFrame, active: DataFrame, radius: float, start, end,
                           min_history: int = 6, window_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Store-months far from the store's own recent months (|n - mean| > threshold * sd)."""
    t = C.store_month_totals(acquired, active, radius, start, end).withColumn("_m", _month("year_month"))
    span = t.groupBy("store_id").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    months = span.select("store_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    dense = (months.join(t.select("store_id", "_m", "num_customers"), ["store_id", "_m"], "left")
             .withColumn("num_customers", F.coalesce("num_customers", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("store_id").orderBy("_m").rowsBetween(-window_months, -1)
    return (dense.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("baseline_mean", F.avg("num_customers").over(w))
            .withColumn("baseline_sd", F.stddev_pop("num_customers").over(w))
            .where((F.col("_n") >= min_history) & (F.col("baseline_sd") > 0)
                   & (F.abs(F.col("num_customers") - F.col("baseline_mean")) > threshold * F.col("baseline_sd")))
            .select("store_id", F.date_format("_m", "yyyy-MM").alias("year_month"), "num_customers",
                    "baseline_mean", "baseline_sd"))


def acquisition_forecast(acquired: DataFrame, active: DataFrame, radius: float, start, end,
                         horizon: int = 6) -> DataFrame:
    """Linear-trend forecast of each store's monthly catchment rows for the `horizon` months after `end`.

    The history runs from a store's first month with customers to the month of `end`; months without
    any count 0, also at its end, so a store that stopped winning customers trends towards 0.  A
    least-squares line is fitted per store over its whole history by plain aggregation (sums of x, y,
    xy, x^2), then projected forward and floored at 0.
    Columns: store_id, year_month, forecast_customers, fitted_months.
    """
    t = C.store_month_totals(acquired, active, radius, start, end).withColumn("_m", _month("year_month"))
    span = t.groupBy("store_id").agg(F.min("_m").alias("_lo")).withColumn("_hi", F.trunc(F.lit(as_date(end)), "month"))
    months = span.select("store_id", "_hi", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                         .alias("_m"))
    dense = (months.join(t.select("store_id", "_m", "num_customers"), ["store_id", "_m"], "left")
             .withColumn("y", F.coalesce("num_customers", F.lit(0)).cast("double"))
             .withColumn("x", -F.months_between("_hi", "_m").cast("double")))
    fit = dense.groupBy("store_id", "_hi").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("icept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("store_id", "_hi", "slope", "icept", "n",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select("store_id", F.date_format(F.add_months("_hi", F.col("h")), "yyyy-MM").alias("year_month"),
                        F.greatest(F.lit(0.0), F.col("icept") + F.col("slope") * F.col("h")).alias("forecast_customers"),
                        F.col("n").cast("bigint").alias("fitted_months"))


def store_penetration(acquired: DataFrame, active: DataFrame, lines: DataFrame, radius: float, start, end) -> DataFrame:
    """Per eligible store and month: distinct new customers in its box, distinct shoppers, their ratio.

    The ratio can exceed 1, as customers won in the catchment may have bought elsewhere; it is null
    in a month without shoppers.  Both counts are exact.
    """
    won = (approx_catchment_distinct_customers(acquired, active, radius, start, end, "exact")
           .select("store_id", "year_month", F.col("approx_customers").cast("bigint").alias("new_customers")))
    bought = (approx_store_shoppers(lines.where(C.in_date_range(start, end)), "exact")
              .select(F.col("store_key").alias("store_id"), "year_month", F.col("approx_shoppers").cast("bigint").alias("shoppers"))
              .join(C.eligible_stores(active).select("store_id"), "store_id", "left_semi"))
    none = F.lit(0).cast("bigint")
    return (won.join(bought, ["store_id", "year_month"], "full")
            .select("store_id", "year_month", F.coalesce("new_customers", none).alias("new_customers"),
                    F.coalesce("shoppers", none).alias("shoppers"))
            .withColumn("penetration", F.when(F.col("shoppers") > 0, F.col("new_customers") / F.col("shoppers"))))


def cohort_retention(lines: DataFrame, observed_until, months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Share of each month's new customers who buy again within some months, per first channel.

    Only the next purchase decides, and it is one of the two earliest times at which a customer
    bought.  A share is null while its months are not over for the whole cohort.
    """
    new = (first_purchase(lines).where("closed_at is not null").join(next_purchase(lines), "customer_id", "left")
           .select("year_month", selling_channel("store_id").alias("channel"), "closed_at",
                   F.when(F.col("one") > F.col("closed_at"), F.col("one"))
                   .when(F.col("two") > F.col("closed_at"), F.col("two")).alias("_next")))
    within = lambda n: F.col("_next") <= F.col("closed_at") + F.make_ym_interval(F.lit(0), F.lit(n))
    known = lambda n: F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), n + 1) <= ts_literal(observed_until)
    return (new.groupBy("year_month", "channel")
            .agg(F.count("*").alias("new_customers"), *[F.count_if(within(n)).alias(f"_{n}") for n in months])
            .select("year_month", "channel", "new_customers",
                    *[F.when(known(n), F.col(f"_{n}") / F.col("new_customers")).alias(f"share_{n}") for n in months]))
