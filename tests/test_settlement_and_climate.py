"""Settlement, climate and merging operators on small made-up tables."""

import datetime as dt
import random

import numpy as np
import pytest

from stationlens.operators import climate, settlement
from stationlens.plans import climate as climate_plans
from stationlens.plans import deliveries, settlement as settlement_plans
from stationlens.plans.archive import curated_observations, load
from stationlens.session import run_folder


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_unbeaten_places_equal_a_comparison_of_all_pairs(spark, partitions):
    r = random.Random(1)
    rows = [(i, *(r.choice([None, *range(9)]) if i % 9 == 0 else r.randrange(9) for _ in range(3))) for i in range(600)]
    given = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = settlement.mark_unbeaten(spark.createDataFrame(rows, "id int, a int, b int, c int"), ["a"], ["b", "c"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", given)
    known = [(a, -b, -c) for _, a, b, c in rows if None not in (a, b, c)]

    def expected(a, b, c):
        if None in (a, b, c):
            return None
        own = (a, -b, -c)
        return not any(o != own and all(x >= y for x, y in zip(o, own, strict=True)) for o in known)

    assert {x.id: x.unbeaten for x in found} == {i: expected(a, b, c) for i, a, b, c in rows}


def test_provinces_are_ordered_by_rank(spark, medium_root):
    ranks = [r.settlement_rank for r in settlement_plans.settlement_ranking(spark, medium_root).collect()]
    assert ranks == sorted(ranks, key=lambda r: (r is None, r or 0)) and ranks[0] == 1


def test_gradients_equal_a_plain_least_squares_fit(spark, medium_root):
    sums = {}
    for r in curated_observations(spark, medium_root).where(
            "value is not null and elevation is not null and elevation != -999.9 and observation in ('TMAX', 'PRCP')").collect():
        key = (r.observation, r.date.month), (r.station, r.latitude, r.longitude, r.elevation)
        total, n = sums.get(key, (0, 0))
        sums[key] = total + r.value, n + 1
    groups = {}
    for (group, (_, *place)), (total, n) in sums.items():
        groups.setdefault(group, []).append((1, place[0], place[1], place[2] / 100, total / n))
    found = {(r.observation, r.month): r for r in climate_plans.terrain_gradients(spark, medium_root).collect()}
    assert len(groups) == 24
    for group, rows in groups.items():
        x, y = np.array(rows)[:, :4], np.array(rows)[:, 4]
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        r2 = 1 - ((y - x @ fit) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        r = found[group]
        assert r.stations == len(rows)
        np.testing.assert_allclose([r.intercept, r.per_degree_north, r.per_degree_east, r.per_100_m, r.r2], [*fit, r2], rtol=1e-6, atol=1e-6)


def test_fit_without_a_single_solution_and_without_variance(spark):
    rows = [("one elevation", float(i), float(i * i), 3.0, float(i)) for i in range(9)]
    rows += [("three rows", float(i), float(i * i), i ** 3.0, 1.0) for i in range(3)]
    rows += [("in line", float(i), 2.0 * i, float(i * i), float(i)) for i in range(9)]
    rows += [("constant", float(i), float(i * i), i ** 3.0, 7.0) for i in range(9)]
    fit = climate.fit_plane(spark.createDataFrame(rows, "g string, x double, y double, z double, t double"), ["g"], "t",
                            {"dx": "x", "dy": "y", "dz": "z"})
    found = {r.g: tuple(r)[1:] for r in fit.collect()}
    assert found == {"one elevation": (9, *(None,) * 5), "three rows": (3, *(None,) * 5), "in line": (9, *(None,) * 5),
                     "constant": (9, 7.0, 0.0, 0.0, 0.0, None)}


def test_storms_cross_years_and_stop_at_a_calm_day(spark):
    day = dt.date(2020, 12, 30)
    rows = [("A", "ON", day + dt.timedelta(days=k), "WSFG", 260 + k) for k in (0, 1, 2, 4)]
    rows += [("B", "ON", day + dt.timedelta(days=3), "WSFG", 249), ("B", "ON", day, "SNOW", 90), ("A", "ON", day, "SNOW", 5)]
    found = climate.storm_episodes(spark.createDataFrame(rows, "station string, state string, date date, observation string, value int"))
    assert sorted(map(tuple, found.collect())) == [
        ("ON", day, day + dt.timedelta(days=2), 3, 1, 262, 5, None, True),
        ("ON", day + dt.timedelta(days=4), day + dt.timedelta(days=4), 1, 1, 264, None, None, False)]


def test_storms_group_the_readings_once(spark):
    rows = [("A", "ON", dt.date(2020, 1, k), "WSFG", 260) for k in (1, 2, 4)]
    obs = spark.createDataFrame(rows, "station string, state string, date date, observation string, value int")
    folder = run_folder(spark, "test-storms")
    found = climate.storm_episodes(obs, folder=folder)
    assert found.inputFiles() and all(folder in f for f in found.inputFiles())
    assert sorted(r.days for r in found.collect()) == [1, 2]


def test_suspects_leave_only_the_copy(spark, medium_root):
    obs = curated_observations(spark, medium_root)
    suspects, trusted = climate_plans.set_suspects_apart(obs, run_folder(spark, "test-suspects"))
    gone = obs.join(suspects, ["station", "date", "observation", "value"], "left_semi").count()
    assert gone > 0
    assert spark.read.parquet(trusted).count() == obs.count() - gone


def test_merge_keeps_conflicts_and_unreadable_rows(spark, small_root):
    tables = [load(spark, small_root, t) for t in ("readings", "reading_fixes", "dly_lines", "daily_summaries")]
    merged = deliveries.run_merge(spark, *tables, run_folder(spark, "test-merge"))
    conflicts = spark.read.parquet(merged.conflicts_path)
    keys = conflicts.groupBy("station", "date", "observation", "source").count()
    assert keys.count() > 0 and keys.where("count < 2").count() == 0
    assert spark.read.parquet(merged.readings_path).join(keys, ["station", "date", "observation"], "left_semi").count() == 0
    apart = spark.read.parquet(merged.quarantine_path)
    good = "date rlike '^[0-9]{8}$' and try_to_date(date, 'yyyyMMdd') is not null"
    assert apart.count() == sum(t.where(f"not coalesce({good}, false)").count() for t in tables[:2])
