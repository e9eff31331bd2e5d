"""Benchmark-market assignment rule.

A customer address carries its distance to every benchmark market.  The rule
is an ordered first match, not the nearest market:

1. If every market of a rival group is within its cutoff and one of them is
   strictly nearest, that market wins.
2. Otherwise the lowest `market_id` within its cutoff wins, so priority beats
   distance.
3. No market within its cutoff gives null.

The rule is built once as a `when` chain over the distance columns, so it runs
inside whole-stage code generation with no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwise.functions.columns import nan_to_null
from catchwise.functions.geo import haversine_miles
from catchwise.sources.schemas import SCHEMAS

# Markets that customer addresses have a distance to; the rule can use no others.
MEASURED_MARKETS = {int(f.name[1:]) for f in SCHEMAS["customer_locations"].fields if f.name[0] == "d" and f.name[1:].isdigit()}


@dataclass(frozen=True)
class Market:
    market_id: int
    name: str
    latitude: float
    longitude: float
    cutoff_miles: float
    rival_group: int | None


def load_markets(markets: DataFrame) -> list[Market]:
    """Read the market list to the driver; each market needs a stored distance, which bounds the list."""
    rows = (
        markets.select("market_id", "market_name", "latitude", "longitude", "cutoff_miles", "rival_group")
        .orderBy("market_id")
        .limit(len(MEASURED_MARKETS) + 1)
        .collect()
    )
    unknown = [r.market_id for r in rows if r.market_id not in MEASURED_MARKETS]
    if unknown or len(rows) > len(MEASURED_MARKETS):
        raise ValueError(f"customer addresses have no distance to market {unknown or 'ids that repeat'}")
    return [
        Market(int(r.market_id), r.market_name, float(r.latitude), float(r.longitude),
               float(r.cutoff_miles), None if r.rival_group is None else int(r.rival_group))
        for r in rows
    ]


def distance_column(market_id: int) -> str:
    """Name of the stored column holding miles to market `market_id`."""
    return f"d{market_id}"


def assignment(markets: list[Market], distances: dict[int, Column]) -> Column:
    """Struct(market_id, market, distance_miles) chosen by the ordered rule.

    `distances` maps market_id to a distance column; NaN counts as missing.
    """
    dist = {m.market_id: nan_to_null(distances[m.market_id]) for m in markets}
    qual = {m.market_id: dist[m.market_id] <= F.lit(m.cutoff_miles) for m in markets}

    def pick(m: Market) -> Column:
        return F.struct(F.lit(m.market_id).cast("bigint").alias("market_id"),
                        F.lit(m.name).alias("market"),
                        dist[m.market_id].alias("distance_miles"))

    branches: list[tuple[Column, Column]] = []
    groups: dict[int, list[Market]] = {}
    for m in markets:
        if m.rival_group is not None:
            groups.setdefault(m.rival_group, []).append(m)
    for _, members in sorted(groups.items(), key=lambda kv: min(x.market_id for x in kv[1])):
        if len(members) < 2:
            continue
        all_in = None
        for m in members:
            all_in = qual[m.market_id] if all_in is None else all_in & qual[m.market_id]
        for m in members:
            strictly_nearest = None
            for o in members:
                if o is m:
                    continue
                c = dist[m.market_id] < dist[o.market_id]
                strictly_nearest = c if strictly_nearest is None else strictly_nearest & c
            branches.append((all_in & strictly_nearest, pick(m)))
    for m in sorted(markets, key=lambda x: x.market_id):
        branches.append((qual[m.market_id], pick(m)))

    none = F.struct(F.lit(None).cast("bigint").alias("market_id"),
                    F.lit(None).cast("string").alias("market"),
                    F.lit(None).cast("double").alias("distance_miles"))
    out = None
    for cond, val in branches:
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return none if out is None else out.otherwise(none)


def stored_distance_assignment(markets: list[Market]) -> Column:
    """Assignment over the stored per-market distance columns d<market_id>."""
    return assignment(markets, {m.market_id: F.col(distance_column(m.market_id)) for m in markets})


def point_assignment(markets: list[Market], lat: Column, lon: Column) -> Column:
    """Assignment from a point's own coordinates, by great-circle miles to each market."""
    return assignment(markets, {m.market_id: haversine_miles(lat, lon, m.latitude, m.longitude)
                                for m in markets})


def nearest_qualifying(markets: list[Market], distances: dict[int, Column] | None = None) -> Column:
    """Market id with the smallest distance within its cutoff; ties go to the lower id."""
    if distances is None:
        distances = {m.market_id: F.col(distance_column(m.market_id)) for m in markets}
    cands = []
    for m in markets:
        d = nan_to_null(distances[m.market_id])
        cands.append(F.when(d <= F.lit(m.cutoff_miles),
                            F.struct(d.alias("d"), F.lit(m.market_id).cast("bigint").alias("id"))))
    # least() skips nulls; struct order compares distance, then id.
    return F.least(*cands)["id"] if len(cands) > 1 else cands[0]["id"]
