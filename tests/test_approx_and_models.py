"""Approximate counts against exact ones, the forecast against numpy, k-means on planted clusters."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from catchwise.operators import catchment as C
from catchwise.operators.clustering import market_centres
from catchwise.plans import jobs as J
from catchwise.plans import network as N
from tests.helpers import data_dir


def test_approx_store_shoppers_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {(r.store_key, r.year_month): r.approx_shoppers for r in J.approx_store_shoppers(spark, base).collect()}
    lines = spark.read.parquet(f"{base}/receipt_lines.parquet")
    exact = (lines.where(F.col("customer_id").isNotNull() & F.col("closed_at").isNotNull())
             .groupBy(F.trim("store_id").alias("k"), F.date_format("closed_at", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.k, r.m)] - r.n) <= 0.05 * r.n


def test_approx_catchment_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {(r.store_id, r.year_month): r.approx_customers
              for r in J.approx_catchment_distinct_customers(spark, base).collect()}
    from catchwise.sources.tables import Tables
    t = Tables(spark, base)
    acq = J._acquired(t)
    boxes = C.store_boxes(J._active(t), 20).select("store_id", "south", "north", "west", "east")
    pairs = C.box_join(acq.where(C.in_date_range(J.START, J.END)), boxes, C.cell_size_for(20))
    exact = pairs.groupBy("store_id", "year_month").agg(F.count_distinct("customer_id").alias("n")).collect()
    assert len(exact) == len(approx) > 0
    for r in exact:
        assert abs(approx[(r.store_id, r.year_month)] - r.n) <= 0.05 * r.n


def test_approx_travel_quantiles_rank(spark):
    base = data_dir("sf0.01")
    from catchwise.sources.tables import Tables
    t = Tables(spark, base)
    travel = N._travel(J._cohort(t), J._active(t)).collect()
    per = {}
    for r in travel:
        per.setdefault(r.store_id, []).append(r.travel)
    for r in J.approx_travel_quantiles(spark, base).collect():
        vals = sorted(per[r.store_id])
        n = len(vals)
        assert r.customers == n and r.p50_miles <= r.p90_miles
        for q, v in ((0.5, r.p50_miles), (0.9, r.p90_miles)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_forecast_covers_the_months_after_the_history(spark):
    # Made-up stores far apart: one grows by a customer a month, one stops after its first month.
    active = spark.createDataFrame([("1", 40.0, -100.0), ("2", 30.0, -90.0)], "store_id string, latitude double, longitude double")
    rows = [(40.0, -100.0, m) for m in range(1, 7) for _ in range(m)] + [(30.0, -90.0, 1)] * 7
    acquired = spark.createDataFrame(
        [(i, lat, lon, dt.datetime(2021, m, 5), f"2021-{m:02d}", "STORES") for i, (lat, lon, m) in enumerate(rows)],
        "customer_id long, latitude double, longitude double, closed_at timestamp_ntz, year_month string, channel string")
    got = {(r.store_id, r.year_month): r for r in N.acquisition_forecast(acquired, active, 20, "2021-01-01", "2021-06-30").collect()}
    months = [f"2021-{m:02d}" for m in range(7, 13)]
    assert sorted(got) == [(s, m) for s in ("1", "2") for m in months]
    slope, start = np.polyfit(range(6), [7, 0, 0, 0, 0, 0], 1)
    for h, month in enumerate(months):
        assert math.isclose(got["1", month].forecast_customers, 7 + h, rel_tol=1e-9)
        assert math.isclose(got["2", month].forecast_customers, max(0.0, start + slope * (6 + h)), abs_tol=1e-9)
        assert got["2", month].fitted_months == 6


def test_no_points_have_no_centres(spark):
    assert market_centres(spark.createDataFrame([], "customer_id long, latitude double, longitude double")).count() == 0


def test_kmeans_recovers_planted_centres(spark):
    # Made-up customer addresses around three planted centres.
    rng = np.random.default_rng(11)
    centres = [(40.0, -100.0), (45.0, -80.0), (35.0, -115.0)]
    rows = []
    for ci, (la, lo) in enumerate(centres):
        for i in range(200):
            rows.append((ci * 1000 + i, float(la + rng.normal(0, 0.3)), float(lo + rng.normal(0, 0.3))))
    pts = spark.createDataFrame(rows, "customer_id long, latitude double, longitude double")
    found = market_centres(pts, k=3, seed=1).collect()
    assert sorted(r.customers for r in found) == [200, 200, 200]
    for la, lo in centres:
        assert min(abs(r.latitude - la) + abs(r.longitude - lo) for r in found) < 0.2
