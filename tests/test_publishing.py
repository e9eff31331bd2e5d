"""Published tables: replacement without appending, exact read-back, idempotent upserts, validation."""

import os
import shutil
import tempfile

import pytest

from catchwise.operators.first_purchase import first_purchase
from catchwise.plans import ingest as I
from catchwise.plans import jobs as J
from catchwise.sources.first_purchases import reported, upsert_first_purchases
from catchwise.sources.tables import Tables
from tests.helpers import data_dir, normalise


def test_upsert_twice_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "first")
    lines = Tables(spark, data_dir("sf0.01")).receipt_lines
    early, late = (first_purchase(part) for part in I.split_by_load_time(lines, J.UPSERT_CUTOFF))
    upsert_first_purchases(early, folder)
    once = normalise(upsert_first_purchases(late, folder).collect())
    added = reported(spark, folder).count()
    twice = normalise(upsert_first_purchases(late, folder).collect())
    assert once == twice == normalise(first_purchase(lines).collect())
    assert reported(spark, folder).count() == added < early.count() + late.count()


def test_dashboard_series_reuse_stored_datasets(spark, tmp_path, monkeypatch):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    shutil.copytree(data_dir("sf0.001"), base, copy_function=shutil.copyfile)
    os.chmod(base, 0o755)
    J.dashboard_mart(spark, base, out_root=out)
    builders = J._dataset_builders

    def unread(t):
        return {name: (lambda: pytest.fail("a raw table was read"), by) for name, (_, by) in builders(t).items()}

    monkeypatch.setattr(J, "_dataset_builders", unread)
    mart = J.dashboard_mart(spark, base, radius=35, start="2019-01-15", end="2021-06-30", out_root=out)
    for store, market in (("4", "Cypress Landing"), ("7", "Cypress Landing")):
        view = mart.where(mart.series.isin(f"Store {store}", market)).select("year_month", "num_customers", "series")
        want = J.store_vs_market(spark, base, store_id=store, market=market, radius=35)
        assert normalise(view.collect()) == normalise(want.collect())

    changed = os.path.join(base, "receipt_lines.parquet")
    Tables(spark, base).raw("receipt_lines").limit(500).coalesce(1).write.parquet(str(tmp_path / "fewer"))
    os.chmod(changed, 0o644)
    shutil.copyfile(next((tmp_path / "fewer").glob("*.parquet")), changed)
    with pytest.raises(pytest.fail.Exception):
        J.dashboard_mart(spark, base, out_root=out)


@pytest.mark.parametrize("kwargs,word", [({"radius": 0}, "radius"), ({"radius": 101}, "radius"),
                                         ({"market": "Nowhere"}, "market"), ({"store_id": "99"}, "store_id")])
def test_dashboard_rejects_bad_parameters(spark, kwargs, word):
    with pytest.raises(ValueError, match=word):
        J.store_vs_market_dashboard(spark, data_dir("sf0.001"), **kwargs)
