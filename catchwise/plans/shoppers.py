"""What shoppers do between stores: where they go, how far, what brings them in, and who shares an account."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.columns import as_date, is_present, trimmed, ts_literal
from catchwise.functions.geo import EARTH_RADIUS_MILES, haversine_miles, in_box
from catchwise.operators import catchment as C
from catchwise.operators.first_purchase import first_purchase, first_purchase_times
from catchwise.operators.lookup import lookup

#: Store codes that stand for a sales channel or another place without an address.
PLACELESS_STORE_IDS = ("99", "50", "200", "100", "2000")


def _unique_stores(stores: DataFrame) -> DataFrame:
    """Master rows whose store_id is on no other row."""
    once = stores.groupBy("store_id").agg(F.count("*").alias("_n")).where("_n = 1").select("store_id")
    return stores.join(once, "store_id")


def closed_store_shoppers(lines: DataFrame, stores: DataFrame, start, end) -> DataFrame:
    """(store_id, next_store, shoppers, share): where the shoppers of each closed store bought next within a year.

    Shoppers are the customers who bought there in the year before it closed; 'none' stands for those who bought
    nowhere else in the year after.  Returns are no purchases.  Only stores whose two years lie within
    [start, end) are returned.

    Stores close at midnight, so of each customer's day only the earliest purchases at two different stores can
    matter.  Keeping just those bounds what a customer with very many receipts brings to the join.
    """
    closed = (_unique_stores(stores).where(~F.col("store_id").isin(*C.EXCLUDED_STORE_IDS) & F.col("closing_date").isNotNull())
              .select("store_id", F.add_months("closing_date", -12).alias("_from"), "closing_date", F.add_months("closing_date", 12).alias("_to"))
              .where((F.col("_from") >= F.lit(as_date(start))) & (F.col("_to") <= F.lit(as_date(end)))))
    bought = (lines.where("customer_id is not null and closed_at is not null and coalesce(amount, 0) >= 0")
              .select("customer_id", trimmed("store_id").alias("store_id"), "closed_at", F.to_date("closed_at").alias("day"))
              .where("store_id <> ''").groupBy("customer_id", "day", "store_id").agg(F.min("closed_at").alias("closed_at")).checkpoint())
    shoppers = (bought.join(closed, "store_id").where("day >= _from and day < closing_date")
                .select("store_id", "customer_id", "closing_date", "_to").distinct())
    order = Window.partitionBy("customer_id", "day").orderBy("closed_at", "store_id")
    earliest = (bought.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")
                .select("customer_id", "day", "closed_at", F.col("store_id").alias("_store")))
    following = (shoppers.join(earliest, "customer_id").where("day >= closing_date and day < _to and _store <> store_id")
                 .groupBy("store_id", "customer_id").agg(F.min(F.struct("closed_at", "_store"))["_store"].alias("next_store")))
    counts = (shoppers.join(following, ["store_id", "customer_id"], "left")
              .groupBy("store_id", F.coalesce("next_store", F.lit("none")).alias("next_store")).agg(F.count("*").alias("shoppers")))
    return counts.withColumn("share", F.col("shoppers") / F.sum("shoppers").over(Window.partitionBy("store_id")))


def entry_products(lines: DataFrame, observed_until, months: int = 12) -> DataFrame:
    """(product, new_customers, repeat_share, spend_per_customer): what customers won by each product did next.

    A product is a sku without its size.  A customer counts fully under every product of the first purchase, if
    the months after it are over.  Spending deducts returns; lines that are equal in all columns count once.
    """
    later = F.make_ym_interval(F.lit(0), F.lit(months))
    new = (first_purchase_times(lines).where(F.col("closed_at") + later <= ts_literal(observed_until))
           .select("customer_id", F.col("closed_at").alias("t")).checkpoint())
    known = lines.where("customer_id is not null and closed_at is not null")
    seen = lookup(known.distinct(), new, "customer_id", keys_of=known).where((F.col("closed_at") >= F.col("t")) & (F.col("closed_at") <= F.col("t") + later))
    purchase, after = F.coalesce("amount", F.lit(0.0)) >= 0, F.col("closed_at") > F.col("t")
    product = F.when(~after & purchase, F.regexp_replace("sku", "-[^-]*$", ""))
    amount = F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0))
    per_product = (seen.groupBy("customer_id", product.alias("product"))
                   .agg(F.sum(F.when(after, amount).otherwise(0.0)).alias("spend"), F.max((after & purchase).cast("int")).alias("again")).checkpoint())
    customers = per_product.groupBy("customer_id").agg(F.sum("spend").alias("spend"), F.max("again").alias("again"))
    return (per_product.where("product is not null").select("customer_id", "product").join(customers, "customer_id")
            .groupBy("product").agg(F.count("*").alias("new_customers"), F.avg("again").alias("repeat_share"), F.round(F.sum("spend"), 2).alias("_spend"))
            .select("product", "new_customers", "repeat_share", (F.col("_spend") / F.col("new_customers")).alias("spend_per_customer")))


def _hours(time: str) -> Column:
    """Hours since 1970 of a time without zone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time) + F.minute(time) / 60 + F.date_part(F.lit("SECOND"), time).cast("double") / 3600


def shared_accounts(lines: DataFrame, stores: DataFrame, top_speed: float = 600.0) -> DataFrame:
    """(customer_id, visits, stores, first_clash): ids seen at stores too far apart for the time between.

    If two visits clash, so do two successive ones between them, as no detour is shorter than the direct way.
    So each visit is only compared with the one before: within a day first, then across each customer's days,
    which keeps an id with very many visits out of any single task.
    """
    located = (_unique_stores(stores).where(~F.col("store_id").isin(*PLACELESS_STORE_IDS) & is_present("latitude") & is_present("longitude"))
               .select("store_id", "latitude", "longitude"))
    visits = (lines.where((F.col("customer_id").isNotNull()) & (F.col("closed_at") >= ts_literal("2000-01-01")))
              .select("customer_id", "closed_at", trimmed("store_id").alias("store_id")).distinct().join(located, "store_id")
              .select("customer_id", F.to_date("closed_at").alias("day"),
                      F.struct("closed_at", "store_id", _hours("closed_at").alias("hours"), "latitude", "longitude").alias("v")).checkpoint())

    def clash(before: str, visit: str) -> Column:
        miles = haversine_miles(*[F.col(f"{v}.{c}") for v in (before, visit) for c in ("latitude", "longitude")])
        return F.when(miles > top_speed * (F.col(f"{visit}.hours") - F.col(f"{before}.hours")), F.col(f"{visit}.closed_at"))

    days = (visits.withColumn("_before", F.lag("v").over(Window.partitionBy("customer_id", "day").orderBy("v")))
            .groupBy("customer_id", "day").agg(F.count("*").alias("visits"), F.min(clash("_before", "v")).alias("_within"),
                                               F.min("v").alias("_first"), F.max("v").alias("_last")))
    found = (days.withColumn("_before", F.lag("_last").over(Window.partitionBy("customer_id").orderBy("day")))
             .groupBy("customer_id").agg(F.sum("visits").alias("visits"), F.min(F.least("_within", clash("_before", "_first"))).alias("first_clash"))
             .where("first_clash is not null"))
    seen = visits.groupBy("customer_id", "v.store_id").agg(F.lit(1).alias("_")).groupBy("customer_id").agg(F.count("*").alias("stores"))
    return found.join(seen, "customer_id").select("customer_id", "visits", "stores", "first_clash")


def _reach(batch: pa.RecordBatch, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]]:
    """Of some places at a time: their observations, log(1 + miles) to each store around, the floor space within reach, the stores."""
    def point(rows: pa.StructArray) -> np.ndarray:
        lat, lon = (np.radians(rows.field(c).to_numpy()) for c in ("latitude", "longitude"))
        return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    for places, stores in zip(batch["places"], batch["stores"]):
        at, there = point(places.values), point(stores.values)
        observed, size = places.values.field("observed").to_numpy(), stores.values.field("size").to_numpy()
        few = max(1, 100_000 // len(size))
        for i in range(0, len(observed), few):
            chord = np.sqrt(sum((x[i:i + few, None] - y) ** 2 for x, y in zip(at, there)))
            miles = 2 * EARTH_RADIUS_MILES * np.arcsin(np.minimum(chord / 2, 1))
            # Rounding must not lose a store at the very edge that somebody chose.
            yield observed[i:i + few], np.log1p(miles), np.where(miles <= radius + 1e-9, size, 0.0), stores.values


def _log_distances(batches: Iterable[pa.RecordBatch], powers: list[float], radius: float) -> Iterator[pa.RecordBatch]:
    """(power, mean, spread) for each power: expected log(1 + miles) of the stores chosen and its variance, summed over observations."""
    means, spreads = np.zeros(len(powers)), np.zeros(len(powers))
    for batch in batches:
        for observed, far, size, _ in _reach(batch, radius):
            for i, power in enumerate(powers):
                weight = size * np.exp(-power * far)
                total, once = weight.sum(axis=1), np.einsum("ij,ij->i", weight, far)
                mean = once / total
                means[i] += observed @ mean
                spreads[i] += observed @ (np.einsum("ij,ij,ij->i", weight, far, far) / total - mean ** 2)
    yield pa.RecordBatch.from_arrays([pa.array(powers), pa.array(means), pa.array(spreads)], ["power", "mean", "spread"])


def _expected(batches: Iterable[pa.RecordBatch], power: float, radius: float) -> Iterator[pa.RecordBatch]:
    """(store_id, expected) of the stores within reach of some places."""
    for batch in batches:
        for observed, far, size, stores in _reach(batch, radius):
            weight = size * np.exp(-power * far)
            reached = pa.array(size.any(axis=0))
            expected = pa.array((observed / weight.sum(axis=1)) @ weight)
            yield pa.RecordBatch.from_arrays([stores.field("store_id").filter(reached), expected.filter(reached)], ["store_id", "expected"])


def _with_stores_around(places: DataFrame, boxes: DataFrame, square: float = 0.25, most: int = 8192) -> DataFrame:
    """(places, stores): some thousand places of one map square at most, and all stores whose box any of them may be in."""
    key = ["_y", "_x"]
    places = places.select("*", F.floor(F.col("latitude") / square).alias("_y"), F.floor(F.col("longitude") / square).alias("_x"))
    squares = places.groupBy(key).agg(F.count("*").alias("_places"))
    centres = squares.select(*key, ((F.col("_y") + 0.5) * square).alias("latitude"), ((F.col("_x") + 0.5) * square).alias("longitude"))
    wider = boxes.withColumns({c: F.col(c) + sign * square / 2 for c, sign in (("south", -1), ("north", 1), ("west", -1), ("east", 1))})
    store = F.struct("store_id", "size", F.col("store_latitude").alias("latitude"), F.col("store_longitude").alias("longitude"))
    stores = C.box_join(centres, wider, 1.0).groupBy(key).agg(F.collect_list(store).alias("stores"))
    part = F.pmod(F.xxhash64("latitude", "longitude"), F.ceil(F.col("_places") / most))
    return (places.join(squares, key).groupBy(*key, part.alias("_part"))
            .agg(F.collect_list(F.struct("latitude", "longitude", "observed")).alias("places")).join(stores, key).select("places", "stores"))


def store_pull(lines: DataFrame, locations: DataFrame, active: DataFrame, radius: float = 100.0, highest_power: float = 10.0) -> DataFrame:
    """(store_id, customers, expected, pull, distance_power): stores that win more than size and distance explain.

    A new customer is taken to choose among the stores within `radius` miles with a probability proportional to
    floor space times (1 + miles)^-b.  The likelihood has a single peak in b, where its slope changes sign.  One
    pass over the data finds the slope at six values of b, and Newton's method goes on from there.  A store with
    no observation within reach gives no row.

    Places are kept in blocks beside the stores around them.  Every pass computes the distances anew, as the pairs
    of places and stores would take many times the room of the tables.
    """
    sized = C.eligible_stores(active).where("square_feet > 0")
    boxes = C.circle_bounds(sized, radius).drop("radius_miles").join(sized.select("store_id", F.col("square_feet").cast("double").alias("size")), "store_id")
    place = ["latitude", "longitude"]
    won = first_purchase(lines).where("closed_at is not null and store_id is not null").select("customer_id", "store_id")
    points = (locations.where(is_present("latitude") & is_present("longitude")).select("customer_id", *place).distinct()
              .join(won, "customer_id").groupBy(*place, "store_id").agg(F.count("*").alias("n")))
    miles = haversine_miles(*place, "store_latitude", "store_longitude")
    chosen = (points.join(boxes, "store_id").where(in_box(*place, "south", "north", "west", "east") & (miles <= radius))
              .select(*place, "store_id", "n", F.log1p(miles).alias("far")).checkpoint())
    went, observations = chosen.agg(F.sum(F.col("n") * F.col("far")), F.sum("n")).first()
    tasks = 4 * lines.sparkSession.sparkContext.defaultParallelism
    blocks = _with_stores_around(chosen.groupBy(*place).agg(F.sum("n").cast("double").alias("observed")), boxes).repartition(tasks).checkpoint()

    def slopes(powers: list[float]) -> list[tuple[float, float, float]]:
        """(b, slope of the log-likelihood, how fast the slope falls)."""
        sums = (blocks.mapInArrow(partial(_log_distances, powers=powers, radius=radius), "power double, mean double, spread double")
                .groupBy("power").agg(F.sum("mean").alias("mean"), F.sum("spread").alias("spread")))
        return sorted((r["power"], r["mean"] - (went or 0.0), r["spread"]) for r in sums.collect())

    known = slopes([highest_power * i / 5 for i in range(6)])
    if known[0][1] <= max(1e-9, 1e-14 * (observations or 0)):
        power = 0.0
    elif known[-1][1] > 0:
        power = highest_power
    else:
        i = next(i for i, (_, slope, _) in enumerate(known) if slope <= 0)
        low, high, (power, slope, spread) = known[i - 1][0], known[i][0], known[i - 1]
        step = 1.0
        while abs(step) > 1e-5:  # the error left is about the square of the last step
            following = power + slope / spread if spread > 0 else high
            if not low <= following <= high or following == power and slope:
                following = (low + high) / 2
            step = following - power
            [(power, slope, spread)] = slopes([following])
            low, high = (power, high) if slope > 0 else (low, power)
    expected = (blocks.mapInArrow(partial(_expected, power=power, radius=radius), "store_id string, expected double")
                .groupBy("store_id").agg(F.sum("expected").alias("expected")))
    customers = chosen.groupBy("store_id").agg(F.sum("n").alias("customers"))
    return (expected.join(customers, "store_id", "left").na.fill(0, ["customers"])
            .select("store_id", "customers", "expected", (F.col("customers") / F.col("expected")).alias("pull"), F.lit(power).alias("distance_power")))
