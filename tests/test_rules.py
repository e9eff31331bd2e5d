"""Hand-written edge cases of the market rule, channel rules, catchment boxes and plans."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchwise.functions.channels import first_location_channel, selling_channel
from catchwise.functions.markets import Market, stored_distance_assignment
from catchwise.operators import catchment as C
from catchwise.operators.first_purchase import first_purchase
from catchwise.sources.schemas import RECEIPT_LINES, STORES

# Stores, markets, receipts and addresses below are made up for these tests.
MARKETS = [Market(i, f"M{i}", 30.0, -95.0, 100.0, 1 if i in (3, 4) else None) for i in range(6)]


@pytest.mark.parametrize("dists,want", [
    ({3: 30, 4: 40}, (3, 30)),
    ({3: 40, 4: 30}, (4, 30)),
    ({3: 30, 4: 30}, (3, 30)),
    ({0: 50, 3: 30, 4: 30}, (0, 50)),
    ({0: 90, 1: 5}, (0, 90)),
    ({0: 5, 3: 90, 4: 80}, (4, 80)),
    ({3: 101, 4: 60}, (4, 60)),
    ({5: 100}, (5, 100)),
    ({5: 100.01}, (None, None)),
    ({}, (None, None)),
    ({0: float("nan"), 2: 10}, (2, 10)),
])
def test_market_rule(spark, dists, want):
    row = tuple(float(dists[k]) if k in dists else None for k in range(6))
    df = spark.createDataFrame([row], "d0 double, d1 double, d2 double, d3 double, d4 double, d5 double")
    got = df.select(stored_distance_assignment(MARKETS).alias("m")).first()["m"]
    assert (got["market_id"], got["distance_miles"]) == want


def test_channel_rules(spark):
    df = spark.createDataFrame([("50", 50), ("99", 99), ("100", 100), ("200", 200), (None, None)],
                               "s string, f long")
    rows = df.select(selling_channel("s").alias("a"), first_location_channel("f").alias("b")).collect()
    assert [r.a for r in rows] == ["TRENDSEND", "ECOMM", "STORES", "TRENDSEND", "STORES"]
    assert [r.b for r in rows] == ["STORES", "ECOMM", "TRENDSEND", "STORES", "STORES"]


def _stores(spark, rows):
    full = [(sid, "n", st, lat, lon, "c", "S", None, None, "STRIP", 1) for sid, st, lat, lon in rows]
    return spark.createDataFrame(full, STORES)


def test_bounds_example(spark):
    b = C.catchment_bounds(_stores(spark, [("9", "TRUE", 30.0, -95.0)]), 20).first()
    assert (round(b.south, 6), round(b.north, 6), round(b.west, 6), round(b.east, 6)) == (
        29.710537, 30.289463, -95.334242, -94.665758)


def test_active_stores_rules(spark):
    st = _stores(spark, [("50", "TRUE", 30.0, -95.0), ("99", "TRUE", 30.0, -95.0), ("200", " true ", 30.0, -95.0),
                         ("2000", "TRUE", 30.0, -95.0), ("7", "True ", 31.0, None), ("8", None, 30.0, -95.0),
                         ("9", "TRUE", float("nan"), -95.0), ("10", "TRUE", 30.0, -95.0),
                         ("10", "TRUE", 30.5, -95.0)])
    active = C.active_stores(st)
    assert sorted(r.store_id for r in active.collect()) == ["10", "10", "200", "50", "7"]
    assert sorted(r.store_id for r in C.eligible_stores(active).collect()) == ["200", "50"]
    assert [tuple(r) for r in C.duplicate_active_ids(active).collect()] == [("10", 2)]


def _acq(spark, points):
    rows = [(i, dt.datetime(2020, 1, 5), lat, lon, "STORES", "2020-01") for i, (lat, lon) in enumerate(points)]
    return spark.createDataFrame(rows, "customer_id long, closed_at timestamp_ntz, latitude double, "
                                       "longitude double, channel string, year_month string")


def test_box_and_circle_membership(spark):
    active = C.active_stores(_stores(spark, [("9", "TRUE", 30.0, -95.0)]))
    pts = [(30.0, -95.0), (30.28, -95.0), (30.28, -94.67), (30.30, -95.0), (30.0, -94.66), (None, -95.0)]
    acq = _acq(spark, pts)
    box = sorted(r.customer_id for r in C.store_catchment(acq, active, "9", 20, "2020-01-01", "2020-02-01").collect())
    circle = sorted(r.customer_id for r in
                    C.circle_catchment(acq, active, "9", 20, "2020-01-01", "2020-02-01").collect())
    assert box == [0, 1, 2]
    assert circle == [0, 1]


def test_end_date_is_midnight(spark):
    active = C.active_stores(_stores(spark, [("9", "TRUE", 30.0, -95.0)]))
    rows = [(1, dt.datetime(2020, 1, 31, 0, 0), 30.0, -95.0, "STORES", "2020-01"),
            (2, dt.datetime(2020, 1, 31, 6, 0), 30.0, -95.0, "STORES", "2020-01")]
    acq = spark.createDataFrame(rows, "customer_id long, closed_at timestamp_ntz, latitude double, "
                                      "longitude double, channel string, year_month string")
    got = [r.customer_id for r in C.store_catchment(acq, active, "9", 20, "2020-01-01", "2020-01-31").collect()]
    assert got == [1]


def test_shuffle_path_equals_broadcast_path(spark):
    active = C.active_stores(_stores(spark, [(str(i), "TRUE", 30.0 + i * 0.1, -95.0 + i * 0.1)
                                             for i in range(1, 30)]))
    rng = np.random.default_rng(3)
    pts = [(float(30 + rng.random() * 3), float(-95 + rng.random() * 3)) for _ in range(400)]
    acq = _acq(spark, pts)
    boxes = C.store_boxes(active, 20).select("store_id", "south", "north", "west", "east")
    a = C.box_join(acq, boxes, C.cell_size_for(20))
    b = C.box_join(acq, boxes, C.cell_size_for(20), broadcast_max_bytes=0, salt_buckets=4)
    key = ["customer_id", "store_id"]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())
    brute = sum(1 for lat, lon in pts for r in boxes.collect()
                if r.south <= lat <= r.north and r.west <= lon <= r.east)
    assert a.count() == brute


def test_first_purchase_rules(spark):
    t = dt.datetime
    rows = [
        (1, 1, 5, "4", t(2020, 1, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
        (2, 1, 5, "99", t(2020, 1, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
        (3, 1, 6, "7", t(2020, 1, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
        (4, 1, 6, "8", None, 1.0, "A", 1, t(2020, 1, 2)),
        (5, 1, 7, None, t(2020, 2, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
        (6, 1, 7, "3 ", t(2020, 2, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
        (7, 1, None, "1", t(2019, 1, 1, 9), 1.0, "A", 1, t(2020, 1, 2)),
    ]
    lines = spark.createDataFrame(rows + rows[:2], RECEIPT_LINES)
    got = {r.customer_id: (r.closed_at, r.store_id, r.year_month) for r in first_purchase(lines).collect()}
    assert got == {5: (t(2020, 1, 1, 9), "4", "2020-01"), 6: (None, "8", None), 7: (t(2020, 2, 1, 9), None, "2020-02")}
    again = first_purchase(lines.repartition(5, "receipt_id"))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in first_purchase(lines).collect())


def test_plans_stay_in_the_jvm(spark, tmp_path):
    from catchwise.plans import jobs as J
    from tests.helpers import data_dir
    base = data_dir("sf0.001")
    fp = J.first_purchase(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in fp and "Python" not in fp
    series = J.radius_sweep(spark, base)
    series.collect()
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Python" not in plan
