"""The nearest store equals a comparison with every store, all round the globe."""

import numpy as np

from catchwise.functions.geo import EARTH_RADIUS_MILES
from catchwise.plans.network import nearest_store


def _nearest(spark, places, stores):
    acquired = spark.createDataFrame([(i, i, *map(float, p)) for i, p in enumerate(places)],
                                     "customer_id long, address_id long, latitude double, longitude double")
    active = spark.createDataFrame([(str(i), *map(float, s)) for i, s in enumerate(stores)],
                                   "store_id string, latitude double, longitude double")
    return {r.customer_id: r for r in nearest_store(acquired, active).collect()}


def test_across_the_180th_meridian(spark):
    found = _nearest(spark, [(0.0, 179.95), (0.0, -179.95)], [(0.0, 179.7), (0.0, -179.97), (0.0, -179.6)])
    assert [found[i].store_id for i in range(2)] == ["1", "1"]


def test_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    places = np.column_stack([rng.uniform(-89, 89, 300), rng.uniform(-180, 180, 300)])
    stores = np.column_stack([rng.uniform(-80, 80, 25), rng.uniform(-180, 180, 25)])
    found = _nearest(spark, places, stores)
    a, b = np.radians(places)[:, None], np.radians(stores)[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    miles = 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(h))
    assert [found[i].store_id for i in range(300)] == [str(i) for i in miles.argmin(1)]
    assert np.allclose([found[i].distance_miles for i in range(300)], miles.min(1))


def test_without_stores_or_places(spark):
    assert _nearest(spark, [(1.0, 1.0)], []) == {}
    assert _nearest(spark, [], [(1.0, 1.0)]) == {}
