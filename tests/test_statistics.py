"""Queries without an exact reference SQL, checked against brute force
computed in DuckDB and NumPy from the same tables."""

import math
from collections import defaultdict

import numpy as np

from stationlens.plans import analytics as A
from stationlens.plans import dashboards as D
from stationlens.plans import ingest as I
from stationlens.plans.archive import CURATED_SQL
from stationlens.elements import WIND_SCREEN
from tests.conftest import duck


def curated_rows(root, select):
    return duck(root).sql(CURATED_SQL + "\n" + select).fetchall()


def pearson(pairs):
    if len(pairs) < 2:
        return None
    x = np.array([p[0] for p in pairs], dtype=float)
    y = np.array([p[1] for p in pairs], dtype=float)
    if x.std() == 0 or y.std() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_wind_temperature_correlation(spark, medium_root):
    got = {r.state: r for r in D.wind_temperature_correlation(spark, medium_root).collect()}
    combos = duck(medium_root).sql(A.WIND_COMBOS_SQL + "\nSELECT state, wsfg, tmax, tmin, tavg FROM combos").fetchall()
    by_state = defaultdict(list)
    for row in combos:
        by_state[row[0]].append(row[1:])
    assert set(got) == set(by_state)
    for state, rows in by_state.items():
        assert got[state].n_days == len(rows)
        for i, name in enumerate(("tmax", "tmin", "tavg"), start=1):
            pairs = [(r[0], r[i]) for r in rows if r[0] is not None and r[i] is not None]
            assert close(got[state][f"corr_{name}"], pearson(pairs))


def test_thunder_wind_correlation(spark, medium_root):
    got = {r.state: r for r in D.thunder_wind_correlation(spark, medium_root).collect()}
    rows = curated_rows(medium_root, """
        SELECT station, date, state, observation, value FROM curated
        WHERE station IN (SELECT station FROM curated WHERE observation = 'WT03')
          AND observation IN ('WT03', 'WSFG', 'PRCP', 'TMAX')""")
    days = defaultdict(lambda: {"thunder": 0, "WSFG": [], "PRCP": [], "TMAX": [], "measured": 0})
    for station, date, state, obs, value in rows:
        d = days[(station, date, state)]
        if obs == "WT03":
            d["thunder"] = 1
        else:
            d["measured"] += 1
            if value is not None:
                d[obs].append(value)
    by_state = defaultdict(list)
    for (station, date, state), d in days.items():
        if d["measured"]:
            by_state[state].append(d)
    assert set(got) == set(by_state)
    for state, ds in by_state.items():
        for m in ("WSFG", "PRCP", "TMAX"):
            pairs = [(d["thunder"], sum(d[m]) / len(d[m])) for d in ds if d[m]]
            assert close(got[state][f"corr_{m.lower()}"], pearson(pairs), 1e-6)


def test_element_trend(spark, medium_root):
    got = {(r.state, r.observation): r for r in D.element_trend(spark, medium_root).collect()}
    rows = curated_rows(medium_root, """
        SELECT state, observation, date - DATE '1970-01-01' AS x, value FROM curated
        WHERE value IS NOT NULL AND observation IN ('TMAX','TMIN','TAVG','PRCP','SNWD','WSFG')""")
    groups = defaultdict(list)
    for state, obs, x, v in rows:
        groups[(state, obs)].append((x, v))
    assert set(got) == set(groups)
    for key, pts in groups.items():
        x = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        assert got[key].n == len(pts)
        if len(pts) < 2 or x.var() == 0:
            assert got[key].slope_per_decade is None
        else:
            slope = np.polyfit(x, y, 1)[0] * 3652.5
            assert math.isclose(got[key].slope_per_decade, slope, rel_tol=1e-6, abs_tol=1e-6)


def test_approximate_quantiles_within_rank_bound(spark, medium_root):
    got = {r.state: r for r in D.approx_state_gust_quantiles(spark, medium_root).collect()}
    rows = curated_rows(medium_root, "SELECT state, value FROM curated WHERE observation = 'WSFG' AND value IS NOT NULL")
    values = defaultdict(list)
    for state, v in rows:
        values[state].append(v)
    assert set(got) == set(values)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[state].n == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            p = got[state][name]
            lo = vs.index(p) + 1
            hi = n - vs[::-1].index(p)
            target = q * n
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_approximate_station_counts(spark, medium_root):
    got = {(r.observation, r.year): r.stations for r in D.approx_station_counts(spark, medium_root).collect()}
    exact = {(o, y): n for o, y, n in curated_rows(
        medium_root, "SELECT observation, strftime(date, '%Y'), count(DISTINCT station) FROM curated GROUP BY 1, 2")}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 10 else 0.1 * n)


def test_station_elements_and_coverage(spark, medium_root):
    inv = duck(medium_root).sql(I.PARSE_INVENTORY_SQL).fetchall()
    per = defaultdict(set)
    for station, _, _, element, _, _ in inv:
        per[station].add(element)
    got = {r.station: (r.elements, r.number_of_elements) for r in A.station_elements(spark, medium_root).collect()}
    assert got == {s: (sorted(e), len(e)) for s, e in per.items()}
    cov = A.element_coverage(spark, medium_root).collect()
    wanted = set(WIND_SCREEN)
    expected = {s: sorted(e & wanted) for s, e in per.items() if e & wanted}
    assert {r.station: r.matches for r in cov} == expected
    counts = [r.number_of_matches for r in cov]
    assert counts == sorted(counts, reverse=True)


def test_preview_rows_are_curated_tmax_or_prcp(spark, small_root):
    rows = A.preview_elements(spark, small_root).collect()
    curated = set(curated_rows(small_root, "SELECT * FROM curated WHERE observation IN ('TMAX', 'PRCP')"))
    assert len(rows) == min(100, len(curated))
    assert len(set(map(tuple, rows))) == len(rows)
    assert all(tuple(r) in curated for r in rows)


def test_keyed_export_one_row_per_key(spark, small_root):
    rows = I.export_keyed_by_element(spark, small_root).collect()
    keys = [(r.observation, r.station, r.date) for r in rows]
    assert len(keys) == len(set(keys))
    curated = curated_rows(small_root, "SELECT observation, station, date, value FROM curated WHERE observation IN ('WSFG', 'WT03', 'TAVG')")
    values = defaultdict(set)
    for o, s, d, v in curated:
        values[(o, s, d)].add(v)
    assert set(keys) == set(values)
    for r in rows:
        v = None if r.value is None else int(r.value)
        assert v in values[(r.observation, r.station, r.date)]
