"""Physical plans have the shape the operators are designed for."""

from stationlens.operators import windows
from stationlens.operators.forecast import forecast_features
from stationlens.plans import analytics as A
from stationlens.plans.archive import curated_observations, derive_curated


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_pushes_filters_prunes_columns_and_broadcasts_stations(spark, small_root):
    text = plan(derive_curated(spark, small_root))
    scan = [line for line in text.splitlines() if "readings.parquet" in line][0]
    assert "StringStartsWith(station,CA)" in scan
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in scan
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_flagship_prunes_elements_and_shuffles_twice(spark, small_root):
    text = plan(A.state_monthly_wind_profile(spark, small_root))
    assert "PartitionFilters: [isnotnull(observation" in text or \
        "PartitionFilters: [observation" in text
    assert "IN (WSFG,TMAX,TMIN,TAVG)" in text
    assert "station_name" not in text.split("ReadSchema:")[1]
    assert text.count("Exchange hashpartitioning") == 2  # station-day, then state-month
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_no_python_evaluation_in_analytics(spark, small_root):
    for query in (A.state_monthly_wind_profile, A.daily_wind_temperature, A.snow_wind_rain,
                  A.state_temperature_stats, A.rain_station_monthly):
        text = plan(query(spark, small_root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_latest_and_pairs_use_no_per_station_window(spark, small_root):
    obs = curated_observations(spark, small_root)
    for df in (windows.latest_per_station(obs, "TMAX"), forecast_features(obs)):
        assert "Window" not in plan(df)
