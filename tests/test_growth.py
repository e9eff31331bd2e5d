"""New store sites against a plain greedy search, and repeat-purchase scores against what customers did."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchwise.operators import catchment as C
from catchwise.operators.repeat_model import next_purchase, repeat_purchase_scores
from catchwise.operators.sites import new_store_sites, unreached_addresses
from catchwise.plans import jobs as J
from catchwise.plans.growth import whole_months
from catchwise.sources.schemas import RECEIPT_LINES
from catchwise.sources.tables import Tables
from tests.helpers import data_dir


def _greedy(addresses, radius=20.0, sites=10, grid=0.25):
    d = radius / 3958.7613
    lat, lon = np.meshgrid(np.arange(-90 / grid, 90 / grid + 1) * grid, np.arange(-180 / grid, 180 / grid + 1) * grid, indexing="ij")
    reached = {}
    for customer, y, x in addresses:
        near = np.abs(lat[:, 0] - y) < 1
        width = np.degrees(np.arctan2(np.sin(d), np.cos(d) * np.cos(np.radians(lat[near]))))
        inside = (np.abs(lat[near] - y) <= np.degrees(d)) & (np.abs(lon[near] - x) <= width)
        for site in zip(lat[near][inside].tolist(), lon[near][inside].tolist()):
            reached.setdefault(site, set()).add(customer)
    chosen, gone = [], set()
    while len(chosen) < sites:
        best = min(reached.items(), key=lambda s: (-len(s[1] - gone), s[0]), default=None)
        if best is None or not best[1] - gone:
            break
        chosen.append((len(chosen) + 1, *best[0], len(best[1] - gone)))
        gone |= best[1]
    return chosen


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sites_equal_plain_greedy_search(spark, sf):
    t = Tables(spark, data_dir(sf))
    acquired, active = J._acquired(t), C.active_stores(t.raw("stores"))
    stores = C.catchment_bounds(C.eligible_stores(active), 20).collect()
    located = {tuple(r) for r in acquired.select("customer_id", "latitude", "longitude").dropna().collect()}
    served = {c for c, y, x in located if any(s.south <= y <= s.north and s.west <= x <= s.east for s in stores)}
    left = {a for a in located if a[0] not in served}
    assert {tuple(r) for r in unreached_addresses(acquired, active, 20).collect()} == left
    got = [tuple(r) for r in new_store_sites(acquired, active, 20).collect()]
    assert got == _greedy(left) and (len(got) == 10 or sf == "odd")


def test_sites_run_out(spark):
    # Made-up customers: one with two addresses, two at the same spot, far from the only store.
    acquired = spark.createDataFrame([(1, 30.0, -95.0), (1, 40.0, -80.0), (2, 40.01, -80.0), (3, 40.01, -80.0), (4, None, -80.0), (5, 10.0, 10.0)],
                                     "customer_id long, latitude double, longitude double")
    active = spark.createDataFrame([("1", 10.0, 10.0)], "store_id string, latitude double, longitude double")
    got = [tuple(r) for r in new_store_sites(acquired, active, 20).collect()]
    assert got == [(1, 39.75, -80.25, 3)]


def _outcomes(lines):
    first = lines.where("customer_id is not null").groupBy("customer_id").agg(F.min("closed_at").alias("t"), F.max(F.col("closed_at").isNull()).alias("undated"))
    later = F.when(F.col("one") > F.col("t"), F.col("one")).otherwise(F.when(F.col("two") > F.col("t"), F.col("two")))
    return (first.where("not undated").join(next_purchase(lines), "customer_id", "left")
            .select("customer_id", "t", F.coalesce(later <= F.add_months("t", 6), F.lit(False)).cast("int").alias("again")))


def test_scores_beat_the_earlier_share_and_ignore_later_lines(spark):
    lines = Tables(spark, data_dir("sf0.1")).receipt_lines
    known = _outcomes(lines).toPandas().set_index("customer_id")
    scores = repeat_purchase_scores(lines, "2021-07-01", "2022-01-01", "2022-07-01").toPandas().set_index("customer_id")["probability"]
    asked = known[(known.t >= "2022-01-01") & (known.t < "2022-07-01")]
    assert len(asked) >= 1000 and set(scores.index) == set(asked.index) and scores.between(0, 1).all()
    share = known[known.t < "2021-07-01"].again.mean()
    error = ((scores.reindex(asked.index) - asked.again)**2).mean()
    assert error <= 1.005 * ((share - asked.again)**2).mean()
    first = spark.createDataFrame([(int(c), t.to_pydatetime()) for c, t in asked.t.items()], "customer_id long, t timestamp_ntz")
    earlier = lines.join(F.broadcast(first), "customer_id", "left").where("t is null or closed_at <= t").drop("t").select(lines.columns)
    again = repeat_purchase_scores(earlier, "2021-07-01", "2022-01-01", "2022-07-01").toPandas().set_index("customer_id")["probability"]
    assert (again - scores).abs().max() < 1e-4


def test_scores_without_two_outcomes(spark):
    # Made-up receipts of one customer to score and, in the second table, one to learn from.
    line = lambda c, day: (c, 1, c, "4", dt.datetime.fromisoformat(day), 5.0, "A", 1, dt.datetime.fromisoformat(day))
    alone = spark.createDataFrame([line(1, "2022-03-01")], RECEIPT_LINES)
    both = spark.createDataFrame([line(1, "2022-03-01"), line(2, "2020-03-01")], RECEIPT_LINES)
    chance = lambda lines: [r.probability for r in repeat_purchase_scores(lines, "2021-07-01", "2022-01-01", "2022-07-01").collect()]
    assert (chance(alone), chance(both)) == ([0.5], [0.0])


def test_whole_months():
    assert whole_months("2019-01-15", "2019-03-31") == ["2019-02"]
    assert whole_months("2019-01-01", "2019-03-01") == ["2019-01", "2019-02"]
    assert whole_months("2019-12-02", "2020-02-01") == ["2020-01"]
