"""Mined hard negatives equal those of comparing every anchor with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchwise.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id long, anchor string, score double"


def _plain(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in rows)
    scaled = [np.floor(256 * np.pad(np.float32(r[1]).astype(float), (0, width - len(r[1])))).astype(int) for r in rows]
    out = []
    for i, anchor in enumerate(rows):
        if is_anchor(anchor[0]):
            ranked = sorted((-int(scaled[i] @ scaled[j]), rows[j][0], rows[j][2]) for j in range(len(rows)))
            for p, positive, _ in [r for r in ranked if r[2] == anchor[2] and r[1] != anchor[0]][:positives]:
                near = [r for r in ranked if r[2] != anchor[2] and -low * p <= -100 * r[0] <= -high * p][:negatives]
                out += [(anchor[0], positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(256, 8192), (3, 7)])
def test_equals_comparing_everything(spark, documents, monkeypatch, blocks):
    monkeypatch.setattr(H, "ANCHORS", blocks[0])
    monkeypatch.setattr(H, "ROWS", blocks[1])
    rng = np.random.Generator(np.random.PCG64(5))
    centres = rng.normal(size=(4, 10))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.7, 10)).round(1).tolist(), int(rng.integers(3))) for i in range(150)]
    # Made-up odd rows: missing parts, numbers that are none, a shorter vector, a zero vector and equal vectors.
    rows += [(150, None, 1), (155, [0.5] * 10, None), (160, [None] * 10, 1), (165, [float("nan")] * 10, 1), (170, [float("inf")] * 10, 2),
             (175, [1.0, 2.0], 1), (180, [0.0] * 10, 0), (None, [1.0] * 10, 1), (185, rows[0][1], 2), (186, rows[0][1], 2), (190, [], 1)]
    table = spark.createDataFrame([(*r, 1, "a", 0.5) for r in rows], SCHEMA)
    got = H.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, lambda i: i % 5 == 0)


def test_bounds_hold():
    rng = np.random.Generator(np.random.PCG64(6))
    x = [H.Vectors(np.arange(50), np.zeros(50), np.floor(rng.normal(size=(50, 30)) * 100)) for _ in range(2)]
    for (mean, spread), (means, spreads) in zip(x[0].levels, x[1].levels):
        exact, middle, reach = x[0].values @ x[1].values.T, mean @ means.T, spread @ spreads.T
        assert (exact <= middle + reach + 1e-6).all() and (exact >= middle - reach - 1e-6).all()


def test_empty_table_and_too_long_vectors(spark, documents):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
    huge = spark.createDataFrame([(i, [1e30, 1.0], i % 2, 1, "a", 0.5) for i in range(6)], SCHEMA)
    assert H.mine_hard_negatives(huge, F.lit(True)).count() == 0
