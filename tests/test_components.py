"""Connected components, households built on them, and reading published tables."""

import pytest

from catchwise.operators import components
from catchwise.operators.households import household_components


def test_components_of_stars_chains_and_loops(spark):
    links = [(1, 2), (2, 3), (3, 1), (9, 8), (7, 7), (None, 5), (20, 10), (20, 11), (30, 11), (30, 12)]
    got = components.connected_components(spark.createDataFrame(links, "left long, right long"))
    assert {r.node: r.component for r in got.collect()} == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8, 7: 7, **dict.fromkeys((10, 11, 12, 20, 30), 10)}


def test_a_chain_of_64_customers_takes_few_rounds(spark, monkeypatch):
    rounds = []
    stars_only = components._stars_only
    monkeypatch.setattr(components, "_stars_only", lambda edges: rounds.append(1) or stars_only(edges))
    rows = [(c, a) for c in range(64) for a in (c, c + 1)]
    got = household_components(spark.createDataFrame(rows, "customer_id long, address_id long")).collect()
    assert {(r.household_id, r.household_size) for r in got} == {(0, 64)} and len(got) == 64
    assert len(rounds) <= 10


def test_white_space_of_any_kind_is_trimmed(spark):
    from catchwise.functions.columns import trimmed
    assert spark.createDataFrame([("\t 4 \n",)], "s string").select(trimmed("s")).first()[0] == "4"
