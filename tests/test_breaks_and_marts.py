"""Breaks in series, estimates from neighbours and refreshed marts."""

import datetime as dt
import random
import statistics

import numpy as np
import pyarrow as pa

from stationlens.operators import breaks, climate, marts, neighbours
from stationlens.plans import deliveries
from stationlens.plans.archive import curated_observations
from stationlens.plans.ingest import accepted_fixes, apply_fixes
from stationlens.session import run_folder
from tests.conftest import as_bag

OBS = "station string, state string, latitude double, longitude double, date date, observation string, value int"


def _plain_breaks(values, first=0):
    """The same search from the definition of explained variance."""
    total = sum((v - statistics.fmean(values)) ** 2 for v in values)
    best, at = 0, None
    for k in range(5, len(values) - 4):
        rest = sum((v - statistics.fmean(part)) ** 2 for part in (values[:k], values[k:]) for v in part)
        share = 1 - rest / total if total > 1e-9 else 0
        if share > best + 1e-12:
            best, at = share, k
    if at is None or len(values) * best <= 12:
        return []
    return [*_plain_breaks(values[:at], first), first + at, *_plain_breaks(values[at:], first + at)]


def test_breaks_equal_a_search_by_definition():
    r = random.Random(3)
    found = 0
    for case in range(200):
        level, values = 0.0, []
        for _ in range(r.randrange(1, 60)):
            level += r.choice([0] * 12 + [4, -6])
            values.append(level + r.gauss(0, 1))
        expected = _plain_breaks(values)
        assert breaks.find_breaks(np.array(values)) == expected, case
        found += len(expected)
    assert found > 50
    assert breaks.find_breaks(np.full(40, 0.1)) == []


def _yearly(jump_from, constant=0):
    """Made-up readings of three stations over 40 years; A jumps by 50."""
    r = random.Random(5)
    rows = []
    for year in range(1960, 2000):
        weather = r.randrange(-30, 30)
        for station in "ABC":
            for month in (1, 7):
                value = weather + 10 * month + r.randrange(4) + (50 if station == "A" and year >= jump_from else 0)
                rows.append((station, "ON", 50.0, -80.0, dt.date(year, month, 1), "TAVG", value + (constant if station == "A" else 0)))
    return rows


def test_a_moved_station_is_found_at_its_year(spark):
    found = {c: breaks.series_breaks(spark.createDataFrame(_yearly(1980, c), OBS)).where("station = 'A'").orderBy("first_year").collect()
             for c in (0, 1000)}
    assert [(r.first_year, r.last_year, r.years) for r in found[0]] == [(1960, 1979, 20), (1980, 1999, 20)]
    assert found[0][0].jump is None and abs(found[0][1].jump - 50) < 2
    assert as_bag(found[0]) == as_bag(found[1000])
    steady = breaks.series_breaks(spark.createDataFrame(_yearly(2100), OBS)).collect()
    assert [(r.years, r.jump) for r in steady] == [(40, None)] * 3


def test_neighbours_across_the_pole_and_the_date_line(spark):
    places = [("here", 89.9, 10.0), ("over the pole", 89.9, -170.0), ("far", 60.0, 10.0), ("east", 0.0, 179.9), ("west", 0.0, -179.9)]
    day = dt.date(2020, 1, 1)
    rows = [(s, "X", la, lo, day, "TAVG", k) for k, (s, la, lo) in enumerate(places)]
    rows += [(s, "X", la, lo, day, "PRCP", k) for k, (s, la, lo) in enumerate(places) if s not in ("here", "east")]
    folder = run_folder(spark, "test-neighbours")
    written = iter(range(100))

    def store(table):
        path = f"{folder}/{next(written)}"
        table.write.parquet(path)
        return spark.read.parquet(path)

    found = {r.station: r for r in neighbours.neighbour_estimates(spark.createDataFrame(rows, OBS), store, n=1).collect()}
    assert {s: (r.observation, r.estimate, r.neighbours) for s, r in found.items()} == {"here": ("PRCP", 1.0, 1), "east": ("PRCP", 4.0, 1)}
    assert 22 < found["here"].nearest_km < 23 and 22 < found["east"].nearest_km < 23


def test_neighbours_in_a_dense_network_are_the_nearest_ones():
    rng = np.random.default_rng(5)
    # Most places lie close together, some share a point, and a few are far off.
    lat = np.concatenate([rng.uniform(45, 46, 1500), np.full(20, 45.5), rng.uniform(-80, 80, 80)])
    lon = np.concatenate([rng.uniform(-75, -74, 1500), np.full(20, -74.5), rng.uniform(-180, 180, 80)])
    values = [float(k) if k % 3 else None for k in range(len(lat))]
    month = pa.table({"station": [f"S{k:05d}" for k in range(len(lat))], "year_month": ["202001"] * len(lat),
                      "latitude": lat, "longitude": lon, "snwd": pa.array(values, pa.float64())})
    found = neighbours._month_estimates(["SNWD"], 3)(month).to_pylist()
    assert len(found) == len(lat)
    known = np.array([k for k, v in enumerate(values) if v is not None])
    a, b = np.radians(lat), np.radians(lon)
    for k, row in enumerate(found):
        half = np.sin((a[known] - a[k]) / 2) ** 2 + np.cos(a[k]) * np.cos(a[known]) * np.sin((b[known] - b[k]) / 2) ** 2
        km = np.where(known == k, np.inf, 2 * 6371 * np.arcsin(np.sqrt(half)))
        first = np.lexsort((known, km))[:3]
        assert (row["station"], row["neighbours"]) == (f"S{k:05d}", 3)
        assert abs(row["estimate"] - known[first].mean()) < 1e-9 and abs(row["nearest_km"] - km[first[0]]) < 1e-6


def test_equal_maxima_are_the_design_value(spark):
    rows = [("A", "n", "ON", 1.0, 2.0, dt.date(y, 1, 1), "WSFG", 300) for y in range(2000, 2010)]
    rows += [("B", "n", "ON", 1.0, 2.0, dt.date(y, 1, 1), "WSFG", 300) for y in range(2000, 2009)]
    obs = spark.createDataFrame(rows, OBS.replace("state", "station_name string, state", 1))
    assert [(r.station, r.years, r.highest, r.design_value) for r in climate.design_loads(obs).collect()] == [("A", 10, 300, 300.0)]


def test_refreshed_marts_equal_new_ones_also_after_the_same_delivery(spark, medium_root):
    obs, fixes = curated_observations(spark, medium_root), accepted_fixes(spark, medium_root)
    folder = run_folder(spark, "test-marts")
    marts.combined_marts(obs).write.parquet(f"{folder}/0")
    expected = as_bag(marts.combined_marts(apply_fixes(obs, fixes)).collect())
    for turn in (0, 1):
        path = deliveries.run_refresh(spark, f"{folder}/{turn}", obs, fixes, f"{folder}/{turn + 1}")
        found = spark.read.parquet(path)
        assert 0 < found.where("touched").count() < found.count()
        assert as_bag(found.drop("touched").collect()) == expected
