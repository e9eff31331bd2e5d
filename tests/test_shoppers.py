"""Store pull against a plain fit, and shared accounts and closed stores on made-up receipts."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from catchwise.operators import catchment as C
from catchwise.plans import jobs as J
from catchwise.plans import shoppers as P
from catchwise.sources.schemas import RECEIPT_LINES
from catchwise.sources.tables import Tables
from tests.helpers import data_dir


def _lines(spark, rows):
    """Made-up receipts from (customer, store, time, amount)."""
    time = dt.datetime.fromisoformat
    return spark.createDataFrame([(i, 1, c, s, time(t), a, "A-1", 1, time(t)) for i, (c, s, t, a) in enumerate(rows)], RECEIPT_LINES)


def _miles(a, b):
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    return 2 * 3958.7613 * np.arcsin(np.sqrt(h))


def _plain_pull(first, places, stores):
    """{store: (customers, expected)} and the power, from a fine search of the likelihood itself."""
    ids = [s[0] for s in stores]
    seen = [(y, x, ids.index(first[c])) for c, y, x in sorted(places) if first.get(c) in ids]
    miles = _miles(np.array([s[:2] for s in seen]), np.array([s[1:3] for s in stores]))
    chosen = np.array([s[2] for s in seen])
    held = miles[np.arange(len(seen)), chosen] <= 100
    miles, chosen = miles[held], chosen[held]
    far, size = np.log1p(miles), np.where(miles <= 100, np.array([s[3] for s in stores], float), 0)

    def chances(b):
        weight = size * np.exp(-b * far)
        return weight / weight.sum(1, keepdims=True)

    low, high = 0.0, 10.0
    for _ in range(12):
        tried = np.linspace(low, high, 21)
        best = int(np.argmax([np.log(chances(b)[np.arange(len(chosen)), chosen]).sum() for b in tried]))
        low, high = tried[max(best - 1, 0)], tried[min(best + 1, 20)]
    b = (low + high) / 2
    reached = (miles <= 100).any(0)
    return {ids[i]: (int((chosen == i).sum()), chances(b)[:, i].sum()) for i in np.flatnonzero(reached)}, b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pull_equals_a_plain_fit(spark, sf):
    t = Tables(spark, data_dir(sf))
    first = {r.customer_id: r.store_id for r in J.first_purchase(spark, data_dir(sf)).where("closed_at is not null").collect()}
    places = {tuple(r) for r in t.customer_locations.select("customer_id", "latitude", "longitude").dropna().collect()}
    active = C.active_stores(t.raw("stores"))
    stores = [tuple(r) for r in C.eligible_stores(active).where("square_feet > 0").select("store_id", "latitude", "longitude", "square_feet").collect()]
    want, power = _plain_pull(first, places, stores)
    got = J.store_pull(spark, data_dir(sf)).collect()
    assert {r.store_id: r.customers for r in got} == {s: n for s, (n, _) in want.items()}
    assert all(abs(r.distance_power - power) < 1e-4 and r.expected == pytest.approx(want[r.store_id][1], rel=1e-3) for r in got)
    assert sum(r.customers for r in got) == pytest.approx(sum(r.expected for r in got))


def test_pull_stores_no_pairs_of_places_and_stores(spark):
    places, stores = 3000, 400
    active = spark.range(stores).selectExpr("cast(id as string) as store_id", "30 + id / 1000 as latitude", "-95 - id / 1000 as longitude", "1000.0 + id as square_feet")
    locations = spark.range(places).selectExpr("id as customer_id", "30 + id / 10000 as latitude", "-95.1D as longitude")
    lines = _lines(spark, [(i, str(i % stores), "2020-01-01 10:00:00", 1.0) for i in range(places)])
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = stored()
    got = P.store_pull(lines, locations, active.withColumn("latitude", active.latitude.cast("double")).withColumn("longitude", active.longitude.cast("double"))).collect()
    assert len(got) == stores and sum(r.expected for r in got) == pytest.approx(places)
    assert stored() - before < 3 * places * stores


def test_accounts_clash_at_once_over_midnight_and_between_neighbours(spark):
    stores = spark.createDataFrame([("1", 30.0, -95.0), ("2", 40.0, -80.0), ("3", 30.1, -95.0), ("4", None, -80.0), ("5", 1.0, 1.0), ("5", 2.0, 2.0)],
                                   "store_id string, latitude double, longitude double")
    lines = _lines(spark, [
        (1, "1", "2020-01-01 10:00:00", 1.0), (1, " 2", "2020-01-01 10:00:00", None), (1, "2", "2020-01-01 10:00:00", 1.0),
        (2, "1", "2020-01-01 23:30:00", 1.0), (2, "2", "2020-01-02 00:30:00", 1.0),
        (3, "1", "2020-01-01 10:00:00", 1.0), (3, "3", "2020-01-01 10:02:00", 1.0), (3, "2", "2020-01-01 18:00:00", 1.0),
        (4, "1", "2020-01-01 10:00:00", 1.0), (4, "4", "2020-01-01 10:00:00", 1.0), (4, "5", "2020-01-01 10:00:00", 1.0),
        (5, "1", "2020-01-01 10:00:00", 1.0), (5, "3", "2020-01-01 10:02:00", 1.0), (5, "2", "2020-01-01 11:00:00", 1.0)])
    got = sorted(tuple(r) for r in P.shared_accounts(lines, stores).collect())
    at = dt.datetime.fromisoformat
    assert got == [(1, 2, 2, at("2020-01-01 10:00:00")), (2, 2, 2, at("2020-01-02 00:30:00")), (5, 3, 3, at("2020-01-01 11:00:00"))]


def test_shoppers_of_a_closed_store(spark):
    stores = spark.createDataFrame([("7", dt.date(2020, 6, 1)), ("8", None), ("9", dt.date(2022, 6, 1))], "store_id string, closing_date date")
    lines = _lines(spark, [
        (1, "7", "2020-05-31 12:00:00", 1.0), (1, "7", "2020-06-01 09:00:00", 1.0), (1, "8", "2020-06-01 10:00:00", 1.0), (1, "6", "2020-06-01 10:00:00", 1.0),
        (2, "7", "2019-06-01 00:00:00", None), (2, "8", "2020-07-01 10:00:00", -1.0), (2, "8", "2021-06-01 00:00:00", 1.0),
        (3, "7", "2019-05-31 23:59:59", 1.0), (4, "7", "2020-02-01 10:00:00", -5.0)])
    got = sorted(tuple(r) for r in P.closed_store_shoppers(lines, stores, "2016-01-01", "2023-01-01").collect())
    assert got == [("7", "6", 1, 0.5), ("7", "none", 1, 0.5)]
    assert P.closed_store_shoppers(lines.limit(0), stores, "2016-01-01", "2023-01-01").count() == 0
