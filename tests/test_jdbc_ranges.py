"""Key ranges of the parallel JDBC extract cover every key exactly once."""

import re

import pytest

from catchwise.sources.jdbc import range_predicates


@pytest.mark.parametrize("lo,hi,parts", [(1, 1, 8), (1, 100, 7), (-5, 5, 3), (10, 20, 64), (0, 999, 10)])
def test_ranges_cover_each_key_once(lo, hi, parts):
    preds = range_predicates("receipt_id", lo, hi, parts)
    assert preds[-1] == "receipt_id IS NULL"
    spans = [tuple(map(int, re.findall(r"-?\d+", p))) for p in preds[:-1]]
    for k in range(lo - 2, hi + 3):
        hits = sum(1 for a, b in spans if a <= k < b)
        assert hits == (1 if lo <= k <= hi else 0)
