"""Climate twins, spread precipitation, versions of readings and storm warnings."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.operators import history, precipitation, storm_warning, twins
from stationlens.plans import forecasting
from stationlens.plans.archive import curated_observations
from stationlens.plans.ingest import accepted_fixes, apply_fixes
from stationlens.session import run_folder
from tests.conftest import as_bag


@pytest.mark.parametrize("block", [4096, 7])
def test_nearest_profiles_equal_a_plain_search(spark, block):
    r = np.random.default_rng(5)
    # Few different values, so that many stations are equally near.
    rows = [(f"{'CA' if i % 2 else 'US'}{i:03d}", [float(v) for v in [*r.integers(0, 2, 3), *([7] * 33)]]) for i in range(60)]
    profiles = spark.createDataFrame(rows, "station string, profile array<double>")
    spreads = twins.profile_spreads(profiles)
    values = np.array([p for _, p in rows])
    np.testing.assert_allclose(spreads, values.std(axis=0))
    here = F.col("station").startswith("CA")
    found = twins.nearest_profiles(profiles.where(~here), profiles.where(here), spreads, block=block).collect()
    scaled = values[:, :3] / values[:, :3].std(axis=0)
    expected = {}
    for i in range(0, 60, 2):
        near = sorted((round(float(np.sqrt(((scaled[i] - scaled[j]) ** 2).sum() / 36)), 9), rows[j][0]) for j in range(1, 60, 2))
        expected |= {(rows[i][0], k + 1): near[k] for k in range(3)}
    assert {(x.station, x.twin_rank): (round(x.distance, 9), x.twin_station) for x in found} == expected


def test_totals_spread_over_their_days(spark):
    day = dt.date(2020, 3, 10)
    rows = [("a", day, "MDPR", 40), ("a", day, "DAPR", 4), ("a", day - dt.timedelta(1), "PRCP", 3), ("a", day - dt.timedelta(1), "PRCP", 5),
            ("b", day, "MDPR", -40), ("b", day, "DAPR", 4), ("c", day, "MDPR", 40), ("c", day, "DAPR", 32),
            ("d", day, "MDPR", 9), ("d", day, "DAPR", 3), ("d", day - dt.timedelta(2), "MDPR", 5), ("d", day - dt.timedelta(2), "DAPR", 1)]
    obs = spark.createDataFrame(rows, "station string, date date, observation string, value int")
    found = {(r.station, (day - r.date).days): (r.precipitation, r.source) for r in precipitation.complete_daily_precipitation(obs).collect()}
    assert found == {("a", 0): (10, "spread"), ("a", 1): (4, "daily"), ("a", 2): (10, "spread"), ("a", 3): (10, "spread"),
                     ("d", 0): (3, "spread"), ("d", 1): (3, "spread"), ("d", 2): (4, "spread")}


def test_history_gives_what_was_known_at_any_time(spark, small_root):
    stored, fixes = curated_observations(spark, small_root), accepted_fixes(spark, small_root).persist()
    versions = history.reading_history(stored, fixes).persist()
    times = sorted(r[0] for r in fixes.select("delivered_at").distinct().collect())
    for moment in (times[0] - dt.timedelta(1), times[0], times[len(times) // 2], times[-1]):
        at = F.lit(moment).cast(fixes.schema["delivered_at"].dataType)
        expected = apply_fixes(stored, fixes.where(F.col("delivered_at") <= at)).select("station", "date", "observation", "value")
        assert as_bag(history.readings_at(versions, at).collect()) == as_bag(expected.collect())


def _weather(spark, decides: bool, days: int = 1300):
    """Made-up gusts, and precipitation that announces storms if ``decides``."""
    r, first, wet, rows = random.Random(8), dt.date(2016, 10, 1), False, []
    for i in range(days):
        storm = wet if decides else r.random() < 0.3
        wet = r.random() < 0.3
        rows += [("CA1", first + dt.timedelta(i), "WSFG", r.randrange(250, 400) if storm else r.randrange(50, 250)),
                 ("CA1", first + dt.timedelta(i), "PRCP", r.randrange(100, 200) if wet else r.randrange(100))]
    return spark.createDataFrame([(*row, 50.0, -100.0, 10.0) for row in rows],
                                 "station string, date date, observation string, value int, latitude double, longitude double, elevation double")


@pytest.mark.parametrize("decides,most", [(True, 0.5), (False, 1.1)])
def test_storm_chances_beat_the_usual_share(spark, decides, most):
    cases = storm_warning.storm_cases(_weather(spark, decides)).persist()
    found = forecasting.warn_of_storms(cases, "2019-10-01", run_folder(spark, "test-storms")).collect()
    share = cases.where("date < '2019-10-01'").agg(F.avg(F.col("storm").cast("int"))).first()[0]
    assert len(found) > 200 and all(0 <= r.probability <= 1 for r in found)
    error = sum((r.probability - r.storm) ** 2 for r in found)
    assert error <= most * sum((share - r.storm) ** 2 for r in found)


def test_storm_chances_without_anything_to_learn(spark):
    cases = storm_warning.storm_cases(_weather(spark, True, 40)).withColumn("storm", F.lit(False)).persist()
    known = forecasting.warn_of_storms(cases, "2016-10-20", run_folder(spark, "test-storms")).collect()
    assert known and {r.probability for r in known} == {0.0}
    assert {r.probability for r in forecasting.warn_of_storms(cases, "2016-10-01", run_folder(spark, "test-storms")).collect()} == {None}


def test_outlook_joins_latest_readings_and_forecasts(spark, small_root):
    forecasts = {(r.station, r.date): r.prediction for r in forecasting.forecast_next_day(spark, small_root).collect()}
    rows = forecasting.temperature_outlook(spark, small_root).collect()
    assert {(r.station, r.date): r.value for r in rows if r.forecast} == forecasts
    assert {(r.station, r.date + dt.timedelta(1)) for r in rows if not r.forecast} == set(forecasts)
    assert all(r.value is not None for r in rows) and len(rows) == 2 * len(forecasts)
