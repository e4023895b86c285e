"""Queries whose rows come in a stated order."""

import pytest

from stationlens.plans import analytics as A

# Each column with 1 for ascending and -1 for descending order.
ORDERS = [
    (A.station_element_counts_2021, {"station": 1, "observation": 1}),
    (A.state_temperature_stats, {"observation": 1, "avg_c": -1}),
    (A.state_element_stats, {"observation": 1, "avg_value": -1}),
    (A.state_gust_stats_since_2000, {"avg_value": -1}),
    (A.monthly_snow_depth_climatology, {"avg_value": -1}),
]


def _follows(a, b, order):
    """Whether row ``b`` may come after ``a``; nulls are the least values."""
    for column, sign in order.items():
        x, y = a[column], b[column]
        if x != y:
            return (x is None or (y is not None and x < y)) == (sign > 0)
    return True


@pytest.mark.parametrize(("query", "order"), ORDERS, ids=[q.__name__ for q, _ in ORDERS])
def test_rows_come_in_order(spark, medium_root, query, order):
    rows = query(spark, medium_root).collect()
    assert len(rows) > 1
    assert all(_follows(a, b, order) for a, b in zip(rows, rows[1:], strict=False))


def test_state_year_counts_come_in_order(spark, medium_root):
    rows = A.state_year_counts(spark, medium_root).collect()
    thunder = [(r.year, r.state is not None, r.state, -r["count"]) for r in rows if r.observation == "WT03"]
    gusts = [(r.state is not None, r.state, -r["count"], r.year) for r in rows if r.observation == "WSFG"]
    assert [r.observation for r in rows] == ["WSFG"] * len(gusts) + ["WT03"] * len(thunder)
    assert thunder and thunder == sorted(thunder)
    assert gusts and gusts == sorted(gusts)
