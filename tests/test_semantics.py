"""Hand-made cases for the parsing, filtering and alignment rules.

All station ids, names and readings below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from stationlens.functions.columns import scale_tenths, truncate_tenths
from stationlens.functions.filters import (
    filter_after, filter_from_month, filter_quality_flagged, filter_quality_passed, filter_years,
)
from stationlens.operators import aggregates as agg
from stationlens.operators import align, coverage, dashboards, stats, windows
from stationlens.operators.curate import curate
from stationlens.operators.forecast import forecast_features, next_day_rows
from stationlens.schemas import CURATED, RAW_READINGS
from stationlens.sinks.writers import upsert_keyed
from stationlens.sources.dly import read_dly_long
from stationlens.sources.readings import read_observations, typed_readings
from stationlens.sources.stations import parse_stations_delimited, parse_stations_fixed

D = dt.date


def station_line(sid, lat, lon, elev, state, name):
    return f"{sid:<11} {lat:>8.4f} {lon:>9.4f} {elev:>6.1f} {state:<2} {name:<30}"


def obs_df(spark, rows):
    """Curated rows from (station, date, observation, value[, state])."""
    full = []
    for r in rows:
        station, date, element, value = r[:4]
        state = r[4] if len(r) > 4 else "BC"
        full.append((station, date, element, value, 50.0, -120.0, 100.0, state, "TEST"))
    return spark.createDataFrame(full, CURATED)


def test_reading_files_of_seven_and_eight_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CA000000001,20190101,TMAX,10,,,C,0700\n")
    (tmp_path / "b.csv").write_text("CA000000001,20190102,TMAX,12,,,C\n")
    rows = read_observations(spark, str(tmp_path)).collect()
    assert len(rows) == 2
    assert all(r.mflag is None and r.qflag is None for r in rows)
    assert sorted(r.obstime for r in rows if r.obstime) == ["0700"]


def test_fixed_station_cut_keeps_signs_trims_and_rejects(spark):
    lines = [station_line("CA000000001", 49.5, -123.25, -2.0, "BC", "PADDED NAME"),
             "not a station line", ""]
    stations, rejects = parse_stations_fixed(spark.createDataFrame([(x,) for x in lines], "line string"))
    (row,) = stations.collect()
    assert (row.latitude, row.longitude, row.elevation) == (49.5, -123.25, -2.0)
    assert row.station_name == "PADDED NAME" and row.state == "BC"
    assert rejects.count() == 2


def test_fixed_station_cut_blank_state_is_null(spark):
    line = station_line("MX000000001", 20.0, -100.0, 5.0, "", "NO STATE")
    (row,) = parse_stations_fixed(spark.createDataFrame([(line,)], "line string"))[0].collect()
    assert row.state is None


def test_delimited_station_reader_needs_a_state(spark):
    lines = ["CA000000001  49.5000 -123.2500   -2.0 BC TWO WORDS        GSN",
             "MX000000002  20.1000 -100.0000    5.0    NOSTATE NAME",
             "junk"]
    stations, rejects = parse_stations_delimited(spark.createDataFrame([(x,) for x in lines], "line string"))
    (row,) = stations.collect()
    assert (row.station, row.longitude, row.elevation, row.state, row.station_name) == \
        ("CA000000001", -123.25, -2.0, "BC", "TWO WORDS")
    assert rejects.count() == 2


def dly_line(station, year, month, element, values):
    slots = "".join(f"{v:>5}   " for v in values) + "".join(f"{-9999:>5}   " for _ in range(31 - len(values)))
    return f"{station}{year:04d}{month:02d}{element}{slots}"


def test_month_records_emit_every_recorded_day(spark):
    lines = [dly_line("CA000000001", 2019, 2, "TMAX", list(range(1, 30))),  # a value on 29 Feb 2019
             dly_line("CA000000001", 2020, 2, "TMAX", list(range(1, 30))),
             dly_line("CA000000001", 2020, 4, "TMAX", [])]
    assert all(len(x) == 269 for x in lines)
    days = read_dly_long(spark.createDataFrame([(x,) for x in lines], "line string"))
    counts = {(r.year, r.month): r["count"] for r in
              days.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).count().collect()}
    assert counts == {(2019, 2): 28, (2020, 2): 29}


def test_quality_sides_partition_the_input(spark):
    raw = spark.createDataFrame([("a", None), ("b", " "), ("c", "I")], "k string, qflag string")
    passed = {r.k for r in filter_quality_passed(raw).collect()}
    flagged = {r.k for r in filter_quality_flagged(raw).collect()}
    assert passed == {"a", "b"} and flagged == {"c"}


def test_year_range_and_strict_after(spark):
    df = spark.createDataFrame([(D(1899, 12, 31),), (D(1900, 1, 1),), (D(2099, 12, 31),),
                                (D(2100, 1, 1),)], "date date")
    assert [r.date for r in filter_years(df).orderBy("date").collect()] == [D(1900, 1, 1), D(2099, 12, 31)]
    days = spark.createDataFrame([(D(2015, 1, 1),), (D(2015, 1, 2),)], "date date")
    assert [r.date for r in filter_after(days, "2015-01-01").collect()] == [D(2015, 1, 2)]


def test_rain_months_start_in_february_2015(spark):
    df = spark.createDataFrame([(D(2015, 1, 31),), (D(2015, 2, 1),)], "date date")
    assert [r.date for r in filter_from_month(df, "201502").collect()] == [D(2015, 2, 1)]


def test_tenths_scaled_and_cut_toward_zero(spark):
    df = spark.createDataFrame([(-156,), (-9,), (19,)], "v int")
    rows = df.select(scale_tenths("v").alias("s"), truncate_tenths("v").alias("t")).collect()
    assert [r.s for r in rows] == [-15.6, -0.9, 1.9]
    assert [r.t for r in rows] == [-15, 0, 1]


def test_unknown_station_and_bad_dates_drop(spark):
    lines = spark.createDataFrame([(station_line("CA000000001", 49.0, -120.0, 1.0, "BC", "A"),)], "line string")
    stations = parse_stations_fixed(lines)[0]
    raw = spark.createDataFrame([
        ("CA000000001", "20190101", "TMAX", 1, None, None, "C", None),
        ("CA000000001", "20190101", "TMAX", 1, None, None, "C", None),  # exact repeat
        ("CA000000002", "20190101", "TMAX", 1, None, None, "C", None),  # unknown station
        ("CA000000001", "20190229", "TMAX", 1, None, None, "C", None),  # no such day
        ("ca000000001", "20190102", "TMAX", 1, None, None, "C", None),  # case matters
    ], RAW_READINGS)
    assert curate(raw, stations).count() == 1
    typed, quarantine = typed_readings(raw)
    assert typed.count() + quarantine.count() == raw.count()


def test_alignment_inner_and_left(spark):
    obs = obs_df(spark, [("S", D(2019, 1, 1), "WSFG", 100), ("S", D(2019, 1, 1), "TMAX", 10),
                         ("S", D(2019, 1, 1), "TMIN", 5)])
    inner = align.align_elements(obs, ["WSFG", "TMAX", "TMIN", "TAVG"])
    left = align.align_elements_left(obs, "WSFG", ["TMAX", "TMIN", "TAVG"], attributes=())
    assert inner.count() == 0
    (row,) = left.collect()
    assert (row.wsfg, row.tmax, row.tmin, row.tavg) == (100, 10, 5, None)


def test_repeated_keys_give_one_combination_per_choice(spark):
    rows = [("S", D(2019, 1, 1), "WSFG", 100), ("S", D(2019, 1, 1), "WSFG", 200),
            ("S", D(2019, 1, 1), "TMAX", 10), ("S", D(2019, 1, 1), "TMIN", 0),
            ("S", D(2019, 1, 1), "TAVG", 5)]
    obs = obs_df(spark, rows)
    assert align.align_elements(obs, ["WSFG", "TMAX", "TMIN", "TAVG"]).count() == 2
    (profile,) = align.monthly_profile(obs, "WSFG", ["state"]).collect()
    assert profile.wsfg == 150.0 and profile.tmax == 1.0


def test_flagship_means_over_complete_days(spark):
    rows = []
    for day, gust, tmax in ((1, 100, 10), (2, 200, 30)):
        d = D(2019, 3, day)
        rows += [("S", d, "WSFG", gust), ("S", d, "TMAX", tmax), ("S", d, "TMIN", 0),
                 ("S", d, "TAVG", 0)]
    rows.append(("S", D(2019, 3, 3), "WSFG", 900))  # incomplete day
    (row,) = align.monthly_profile(obs_df(spark, rows), "WSFG", ["state"]).collect()
    assert (row.year_month, row.wsfg, row.tmax) == ("201903", 150.0, 2.0)


def test_previous_day_pairs_skip_gaps(spark):
    obs = obs_df(spark, [("S", D(2019, 3, 1), "TMAX", 1), ("S", D(2019, 3, 2), "TMAX", 2),
                         ("S", D(2019, 3, 4), "TMAX", 4)])
    (row,) = forecast_features(obs).collect()
    assert (row.date, row.yesterdays_value, row.value, row.day_of_year) == (D(2019, 3, 2), 1, 2, 61)


def test_snow_wind_rain_dedupes_before_cutting(spark):
    rows = []
    for day, tavg in ((2, 11), (3, 11), (4, 19)):
        d = D(2016, 1, day)
        rows += [("S", d, "SNWD", 50), ("S", d, "PRCP", 3), ("S", d, "WSFG", 0), ("S", d, "TAVG", tavg)]
    aligned = align.align_elements(obs_df(spark, rows), ["SNWD", "WSFG", "PRCP", "TAVG"])
    out = agg.snow_wind_rain(aligned).collect()
    assert sorted(r.tavg for r in out) == [1, 1]


def test_element_coverage_drops_stations_without_matches(spark):
    inv = spark.createDataFrame([("A", "TMAX"), ("A", "WSFG"), ("A", "PRCP"), ("B", "PRCP")],
                                "station string, element string")
    out = agg.element_coverage(agg.station_elements(inv)).collect()
    assert [(r.station, r.matches, r.number_of_matches) for r in out] == [("A", ["TMAX", "WSFG"], 2)]


def test_upsert_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    once = upsert_keyed(stored, updates, ["k"])
    twice = upsert_keyed(once, updates, ["k"])
    expected = [("a", 1), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_latest_rows_and_next_day_per_station(spark):
    rows = [("S1", D(2019, 12, 30), "TMAX", 1), ("S1", D(2019, 12, 31), "TMAX", 2),
            ("S2", D(2020, 2, 27), "TMAX", 3), ("S2", D(2020, 2, 28), "TMAX", 4)]
    obs = obs_df(spark, rows).repartition(3)
    latest = {r.station: r.date for r in windows.latest_per_station(obs, "TMAX").collect()}
    assert latest == {"S1": D(2019, 12, 31), "S2": D(2020, 2, 28)}
    nxt = {r.station: (r.date, r.yesterdays_value) for r in next_day_rows(obs, "TMAX").collect()}
    assert nxt == {"S1": (D(2020, 1, 1), 2), "S2": (D(2020, 2, 29), 4)}


def test_dashboard_means_are_unweighted(spark):
    monthly = spark.createDataFrame(
        [("S1", "BC", "201901", "TMAX", 10.0), ("S2", "BC", "201901", "TMAX", 30.0)],
        "station string, state string, year_month string, observation string, avg_value double")
    (row,) = dashboards.state_time_series(monthly).collect()
    assert row.mean_value == 20.0 and row.median_value == 20.0


def test_duplicate_key_report(spark):
    obs = obs_df(spark, [("S", D(2019, 1, 1), "TMAX", 1), ("S", D(2019, 1, 1), "TMAX", 2)])
    (row,) = agg.duplicate_keys(obs).collect()
    assert (row.row_count, row.distinct_values) == (2, 2)


def test_constant_column_correlates_to_null(spark):
    df = spark.createDataFrame([("BC", 1, 1.0), ("BC", 2, 1.0), ("BC", 3, 1.0)],
                               "state string, a int, b double")
    (row,) = stats.element_correlation(df, "a", ["b"]).collect()
    assert row.corr_b is None


def test_trend_is_null_for_a_single_date(spark):
    obs = obs_df(spark, [("S", D(2019, 1, 1), "TMAX", 1), ("T", D(2019, 1, 1), "TMAX", 5)])
    (row,) = stats.element_trend(obs).collect()
    assert row.n == 2 and row.slope_per_decade is None


def test_monthly_totals_average_repeated_days_and_flag_complete_months(spark):
    rows = [("S", D(2019, 2, d), "PRCP", 10) for d in range(1, 29)]
    rows.append(("S", D(2019, 2, 1), "PRCP", 30))  # the same day delivered with another value
    rows.append(("S", D(2019, 3, 1), "PRCP", 5))
    out = {r.year_month: r for r in coverage.monthly_totals(obs_df(spark, rows)).collect()}
    assert out["201902"].total == 27 * 10 + 20 and out["201902"].reporting_days == 28
    assert out["201902"].complete and not out["201903"].complete


def test_source_agreement_statuses(spark):
    key = "station string, date date, observation string, value int"
    left = spark.createDataFrame([("S", D(2019, 1, 1), "PRCP", 1), ("S", D(2019, 1, 2), "PRCP", 2),
                                  ("S", D(2019, 1, 3), "PRCP", 3)], key)
    right = spark.createDataFrame([("S", D(2019, 1, 1), "PRCP", 1), ("S", D(2019, 1, 2), "PRCP", 9),
                                   ("S", D(2019, 1, 4), "PRCP", None)], key)
    (row,) = coverage.source_agreement(left, right).collect()
    assert (row.equal, row.different, row.left_only, row.right_only) == (1, 1, 1, 1)


def test_series_gaps_cross_year_boundaries(spark):
    rows = [("S", D(2018, 12, 30), "TMAX", 1), ("S", D(2018, 12, 31), "TMAX", 1),
            ("S", D(2019, 1, 3), "TMAX", 1), ("S", D(2021, 6, 1), "TMAX", 1),
            ("S", D(2021, 6, 2), "TMAX", 1)]
    gaps = sorted((r.gap_start, r.gap_end, r.gap_days)
                  for r in coverage.series_gaps(obs_df(spark, rows)).collect())
    assert gaps == [(D(2019, 1, 1), D(2019, 1, 2), 2),
                    (D(2019, 1, 4), D(2021, 5, 31), (D(2021, 5, 31) - D(2019, 1, 4)).days + 1)]


def test_extreme_days_count_each_day_once(spark):
    rows = [("S", D(2019, 1, 1), "TMIN", -5), ("S", D(2019, 1, 1), "TMIN", 3),
            ("S", D(2019, 1, 1), "TMAX", -1), ("S", D(2019, 7, 1), "TMAX", 251),
            ("S", D(2019, 7, 1), "PRCP", 200), ("S", D(2019, 7, 2), "PRCP", 100)]
    (row,) = coverage.extreme_day_counts(obs_df(spark, rows)).collect()
    assert (row.frost_days, row.ice_days, row.summer_days, row.rain_10mm_days,
            row.rain_20mm_days, row.tmin_days, row.prcp_days) == (1, 1, 1, 2, 1, 1, 2)


def test_snow_seasons_run_july_to_june(spark):
    rows = [("S", D(2018, 11, 20), "SNWD", 10), ("S", D(2019, 3, 5), "SNWD", 40),
            ("S", D(2019, 3, 5), "SNWD", 41), ("S", D(2019, 4, 1), "SNWD", 0)]
    (row,) = coverage.snow_seasons(obs_df(spark, rows)).collect()
    assert (row.season, row.first_snow, row.last_snow, row.snow_days) == \
        (2018, D(2018, 11, 20), D(2019, 3, 5), 2)
    assert row.season_days == (D(2019, 3, 5) - D(2018, 11, 20)).days + 1


def test_growing_season_spans(spark):
    warm = [("S", D(2019, 4, 1) + dt.timedelta(days=i), "TAVG", 80) for i in range(6)]
    cold = [("S", D(2019, 10, 10) + dt.timedelta(days=i), "TAVG", 10) for i in range(6)]
    short = [("S", D(2019, 3, 1) + dt.timedelta(days=i), "TAVG", 90) for i in range(5)]
    (row,) = coverage.growing_season(obs_df(spark, warm + cold + short)).collect()
    assert (row.warm_start, row.cold_start) == (D(2019, 4, 1), D(2019, 10, 10))
    assert row.growing_season_days == (D(2019, 10, 10) - D(2019, 4, 1)).days
    (none,) = coverage.growing_season(obs_df(spark, short)).collect()
    assert none.growing_season_days == 0 and none.warm_start is None


def test_frost_free_period(spark):
    rows = [("S", D(2019, 3, 1), "TMIN", -10), ("S", D(2019, 5, 20), "TMIN", -1),
            ("S", D(2019, 9, 15), "TMIN", -2), ("S", D(2019, 10, 1), "TMIN", -5),
            ("S", D(2019, 6, 1), "TMIN", 50)]
    (row,) = coverage.frost_free_period(obs_df(spark, rows)).collect()
    assert (row.last_spring_frost, row.first_autumn_frost) == (D(2019, 5, 20), D(2019, 9, 15))
    assert row.frost_free_days == (D(2019, 9, 15) - D(2019, 5, 20)).days - 1


def test_degree_days_and_wet_day_intensity(spark):
    rows = [("S", D(2019, 1, 1), "TAVG", 80), ("S", D(2019, 1, 2), "TAVG", 200),
            ("S", D(2019, 1, 2), "TAVG", 220),  # a repeated day averages to 21 C
            ("S", D(2019, 5, 1), "PRCP", 5), ("S", D(2019, 5, 2), "PRCP", 30),
            ("S", D(2019, 5, 3), "PRCP", 50)]
    obs = obs_df(spark, rows)
    (dd,) = coverage.degree_days(obs).collect()
    assert (dd.heating_degree_days, dd.cooling_degree_days, dd.tavg_days) == (10.0, 3.0, 2)
    (wet,) = coverage.wet_day_intensity(obs).collect()
    assert (wet.prcp_days, wet.wet_days, wet.wet_total_mm, wet.mm_per_wet_day) == (3, 2, 8.0, 4.0)


def test_wind_chill_days(spark):
    rows = [("S", D(2019, 1, 5), "TMIN", -200), ("S", D(2019, 1, 5), "WSFG", 83),   # about -32.6
            ("S", D(2019, 1, 6), "TMIN", -100), ("S", D(2019, 1, 6), "WSFG", 28),   # about -15.3
            ("S", D(2019, 1, 7), "TMIN", -300)]                                       # no gust
    (row,) = coverage.wind_chill_days(obs_df(spark, rows)).collect()
    assert (row.season, row.measured_days, row.chill_days) == (2018, 2, 1)


def test_top_rows_total_order_and_cut(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "k string, v int")
    rows = windows.top_rows(df, [F.desc("v")], k=3, tie_break=["k"]).collect()
    assert [r.k for r in rows] == ["c", "a", "b"]


def test_append_next_day_adds_an_empty_forecast_row(spark):
    obs = obs_df(spark, [("S", D(2020, 2, 28), "TMAX", 4)])
    rows = sorted(windows.append_next_day(obs).collect(), key=lambda r: r.date)
    assert [(r.date, r.value) for r in rows] == [(D(2020, 2, 28), 4), (D(2020, 2, 29), None)]


def test_require_element_keeps_reporting_stations(spark):
    from stationlens.operators.joins import require_element
    obs = obs_df(spark, [("A", D(2019, 1, 1), "SNWD", 0), ("A", D(2019, 1, 1), "TMAX", 1),
                         ("B", D(2019, 1, 1), "TMAX", 2)])
    kept = require_element(obs.where(F.col("observation") == "TMAX"), obs, "SNWD")
    assert [r.station for r in kept.collect()] == ["A"]
