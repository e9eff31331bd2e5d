"""The streaming first-purchase state equals the batch result, across restarts and replays."""

import datetime as dt

from catchwise.operators.first_purchase import first_purchase
from catchwise.sources.schemas import RECEIPT_LINES
from catchwise.streaming import acquisitions as S
from tests.helpers import normalise


def _t(s):
    return dt.datetime.fromisoformat(s)


# Made-up receipt lines: a late line that moves a first purchase earlier, an
# undated late line that removes a customer's date, a trailing-space store
# code, an anonymous line and a tie at the first instant.
EARLY = [
    (1, 1, 10, "4", _t("2020-03-01 10:00:00"), 5.0, "A", 1, _t("2020-03-01 12:00:00")),
    (2, 1, 11, "99", _t("2020-03-02 10:00:00"), 5.0, "A", 1, _t("2020-03-02 12:00:00")),
    (3, 1, 12, "7 ", _t("2020-04-02 10:00:00"), 5.0, "A", 1, _t("2020-04-02 12:00:00")),
    (4, 1, None, "4", _t("2020-04-03 10:00:00"), 5.0, "A", 1, _t("2020-04-03 12:00:00")),
    (5, 1, 13, "50", _t("2020-05-01 09:00:00"), 5.0, "A", 1, _t("2020-05-01 12:00:00")),
    (6, 1, 13, "200", _t("2020-05-01 09:00:00"), 5.0, "A", 1, _t("2020-05-01 12:00:00")),
]
LATE = [
    (7, 1, 10, "99", _t("2020-02-15 10:00:00"), 5.0, "A", 1, _t("2020-06-01 12:00:00")),
    (8, 1, 11, "4", None, 5.0, "A", 1, _t("2020-06-01 12:00:00")),
    (9, 1, 14, "4", _t("2020-06-01 10:00:00"), 5.0, "A", 1, _t("2020-06-02 12:00:00")),
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, RECEIPT_LINES).coalesce(1).write.mode("append").parquet(folder)


def _monthly(rows):
    return {(r.year_month, r.channel): r.num_customers for r in rows.collect()}


def test_stream_restart_equals_batch(spark, tmp_path):
    source, state, checkpoint = (str(tmp_path / n) for n in ("source", "state", "checkpoint"))
    _write(spark, EARLY, source)
    outputs = (S.FIRST, S.MONTHLY)
    S.run(spark, source, state, checkpoint, outputs=outputs)
    before = {p for p in (tmp_path / "state").rglob("*.parquet")}
    _write(spark, LATE, source)
    out = S.run(spark, source, state, checkpoint, outputs=outputs)
    want = first_purchase(spark.createDataFrame(EARLY + LATE, RECEIPT_LINES))
    assert normalise(out[S.FIRST].collect()) == normalise(want.collect())
    assert _monthly(out[S.MONTHLY]) == {("2020-02", "ECOMM"): 1, ("2020-04", "STORES"): 1, ("2020-05", "TRENDSEND"): 1, ("2020-06", "STORES"): 1}
    # Nothing stored before the second run was rewritten, and only the customers of the new lines were added.
    assert before <= {p for p in (tmp_path / "state").rglob("*.parquet")}
    late = spark.read.parquet(f"{state}/{S.FIRST}").where("batch > 0")
    assert {r.customer_id for r in late.collect()} == {10, 11, 14}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    root, outputs = str(tmp_path), (S.FIRST, S.MONTHLY)
    lines = [spark.createDataFrame(rows, RECEIPT_LINES) for rows in (EARLY, EARLY + LATE)]
    found = [S.first_purchases_so_far(x) for x in lines]
    S.apply_batch(found[0], 0, root, outputs)
    S.apply_batch(found[1].where("customer_id in (10, 11, 14)"), 1, root, outputs)
    once = _monthly(S.current(spark, root, S.MONTHLY))
    S.apply_batch(found[1].where("customer_id in (10, 11, 14)"), 1, root, outputs)
    assert _monthly(S.current(spark, root, S.MONTHLY)) == once
    assert normalise(S.current(spark, root, S.FIRST).collect()) == normalise(first_purchase(lines[1]).collect())


def test_kept_first_purchases_are_not_counted_again(spark, tmp_path, monkeypatch):
    root, counted, counts = str(tmp_path), [], S._counts
    monkeypatch.setattr(S, "_counts", lambda first, *rest: counted.extend(r.customer_id for r in first.collect()) or counts(first, *rest))
    found = S.first_purchases_so_far(spark.createDataFrame(EARLY, RECEIPT_LINES))
    S.apply_batch(found, 0, root, (S.FIRST, S.MONTHLY))
    assert sorted(counted) == [10, 11, 12, 13]
    counted.clear()
    later = S.first_purchases_so_far(spark.createDataFrame(EARLY + LATE, RECEIPT_LINES))
    S.apply_batch(later, 1, root, (S.FIRST, S.MONTHLY))
    assert sorted(counted) == [10, 10, 11, 11, 14]
