"""Every query with a fixed result equals its reference SQL (DuckDB) on the
small and the odd archives, as a multiset of rows with the same columns."""

import pytest

from stationlens.plans import analytics as A
from stationlens.plans import climate as CL
from stationlens.plans import coverage as C
from stationlens.plans import dashboards as D
from stationlens.plans import deliveries as DL
from stationlens.plans import forecasting as FC
from stationlens.plans import ingest as I
from stationlens.plans import settlement as ST
from stationlens.plans import streams as S
from tests.conftest import as_bag, duck

CASES = [
    (A.count_by_element, A.COUNT_BY_ELEMENT_SQL),
    (A.station_element_counts_2021, A.STATION_ELEMENT_COUNTS_2021_SQL),
    (A.station_record_counts, A.STATION_RECORD_COUNTS_SQL),
    (A.daily_element_counts_2010, A.DAILY_ELEMENT_COUNTS_2010_SQL),
    (A.state_year_counts, A.STATE_YEAR_COUNTS_SQL),
    (A.state_element_counts, A.STATE_ELEMENT_COUNTS_SQL),
    (A.quality_split_counts, A.QUALITY_SPLIT_COUNTS_SQL),
    (A.duplicate_keys, A.DUPLICATE_KEYS_SQL),
    (A.distinct_states, A.DISTINCT_STATES_SQL),
    (A.state_temperature_stats, A.STATE_TEMPERATURE_STATS_SQL),
    (A.state_element_stats, A.STATE_ELEMENT_STATS_SQL),
    (A.state_gust_stats_since_2000, A.STATE_GUST_STATS_SINCE_2000_SQL),
    (A.monthly_snow_depth_climatology, A.MONTHLY_SNOW_DEPTH_CLIMATOLOGY_SQL),
    (A.reporting_stations, A.REPORTING_STATIONS_SQL),
    (A.state_gust_box_plot, A.STATE_GUST_BOX_PLOT_SQL),
    (A.snow_depth_ranking, A.SNOW_DEPTH_RANKING_SQL),
    (A.latest_tmax_per_station, A.LATEST_TMAX_PER_STATION_SQL),
    (A.station_elements, A.STATION_ELEMENTS_SQL),
    (A.element_coverage, A.ELEMENT_COVERAGE_SQL),
    (A.strongest_gusts, A.STRONGEST_GUSTS_SQL),
    (A.snow_days_per_year, A.SNOW_DAYS_PER_YEAR_SQL),
    (D.element_trend, D.ELEMENT_TREND_SQL),
    (A.state_monthly_wind_profile, A.STATE_MONTHLY_WIND_PROFILE_SQL),
    (A.state_monthly_rain_profile, A.STATE_MONTHLY_RAIN_PROFILE_SQL),
    (A.station_monthly_wind_profile, A.STATION_MONTHLY_WIND_PROFILE_SQL),
    (A.daily_wind_temperature, A.DAILY_WIND_TEMPERATURE_SQL),
    (A.daily_wind_temperature_since_2015, A.DAILY_WIND_TEMPERATURE_SINCE_2015_SQL),
    (A.snow_wind_rain, A.SNOW_WIND_RAIN_SQL),
    (A.wind_left_alignment, A.WIND_LEFT_ALIGNMENT_SQL),
    (A.rain_station_monthly, A.RAIN_STATION_MONTHLY_SQL),
    (A.snow_station_monthly, A.SNOW_STATION_MONTHLY_SQL),
    (A.wind_station_monthly, A.WIND_STATION_MONTHLY_SQL),
    (D.rain_state_time_series, D.RAIN_STATE_TIME_SERIES_SQL),
    (D.rain_location_stats, D.RAIN_LOCATION_STATS_SQL),
    (D.wind_state_ranking, D.WIND_STATE_RANKING_SQL),
    (D.snow_screen, D.SNOW_SCREEN_SQL),
    (D.snow_tradeoff, D.SNOW_TRADEOFF_SQL),
    (D.inventory_coverage_check, D.INVENTORY_COVERAGE_CHECK_SQL),
    (D.country_station_counts, D.COUNTRY_STATION_COUNTS_SQL),
    (D.station_month_mart, D.STATION_MONTH_MART_SQL),
    (D.state_month_mart, D.STATE_MONTH_MART_SQL),
    (D.latitude_band_mart, D.LATITUDE_BAND_MART_SQL),
    (D.longitude_band_mart, D.LONGITUDE_BAND_MART_SQL),
    (D.elevation_band_mart, D.ELEVATION_BAND_MART_SQL),
    (D.wind_location_stats, D.WIND_LOCATION_STATS_SQL),
    (ST.settlement_ranking, ST.SETTLEMENT_RANKING_SQL),
    (ST.settlement_sites, ST.SETTLEMENT_SITES_SQL),
    (CL.suspect_readings, CL.SUSPECT_READINGS_SQL),
    (CL.climate_departures, CL.CLIMATE_DEPARTURES_SQL),
    (CL.storm_episodes, CL.STORM_EPISODES_SQL),
    (CL.shelter_design_loads, CL.SHELTER_DESIGN_LOADS_SQL),
    (CL.neighbour_estimates, CL.NEIGHBOUR_ESTIMATES_SQL),
    (CL.climate_twins, CL.CLIMATE_TWINS_SQL),
    (DL.merge_deliveries, DL.MERGE_DELIVERIES_SQL),
    (DL.refresh_marts, DL.REFRESH_MARTS_SQL),
    (DL.reading_history, DL.READING_HISTORY_SQL),
    (I.typed_readings, I.TYPED_READINGS_SQL),
    (I.parse_stations_fixed, I.PARSE_STATIONS_FIXED_SQL),
    (I.parse_stations_delimited, I.PARSE_STATIONS_DELIMITED_SQL),
    (I.parse_countries, I.PARSE_COUNTRIES_SQL),
    (I.parse_states, I.PARSE_STATES_SQL),
    (I.parse_inventory, I.PARSE_INVENTORY_SQL),
    (I.dly_wide, I.DLY_WIDE_SQL),
    (I.dly_long, I.DLY_LONG_SQL),
    (I.daily_summaries_long, I.DAILY_SUMMARIES_LONG_SQL),
    (I.ingest_dly, I.INGEST_DLY_SQL),
    (I.build_curated, I.BUILD_CURATED_SQL),
    (I.archive_by_year, I.ARCHIVE_BY_YEAR_SQL),
    (I.build_regional_extract, I.BUILD_REGIONAL_EXTRACT_SQL),
    (I.flagged_readings_extract, I.FLAGGED_READINGS_EXTRACT_SQL),
    (I.csv_export_by_state, I.CSV_EXPORT_BY_STATE_SQL),
    (I.apply_reading_fixes, I.APPLY_READING_FIXES_SQL),
    (I.resplit_archive, I.RESPLIT_ARCHIVE_SQL),
    (I.register_tables, I.REGISTER_TABLES_SQL),
    (I.deduplicate_report, I.DEDUPLICATE_REPORT_SQL),
    (S.incremental_curation, S.INCREMENTAL_CURATION_SQL),
    (S.streaming_fix_upsert, S.STREAMING_FIX_UPSERT_SQL),
    (FC.forecast_features, FC.FORECAST_FEATURES_SQL),
    (C.monthly_precipitation_totals, C.MONTHLY_PRECIPITATION_TOTALS_SQL),
    (C.summaries_vs_readings, C.SUMMARIES_VS_READINGS_SQL),
    (C.station_series_gaps, C.STATION_SERIES_GAPS_SQL),
    (C.dly_vs_readings, C.DLY_VS_READINGS_SQL),
    (C.extreme_day_counts, C.EXTREME_DAY_COUNTS_SQL),
    (C.snow_season_bounds, C.SNOW_SEASON_BOUNDS_SQL),
    (C.growing_season_length, C.GROWING_SEASON_LENGTH_SQL),
    (C.frost_free_period, C.FROST_FREE_PERIOD_SQL),
    (C.heating_degree_days, C.HEATING_DEGREE_DAYS_SQL),
    (C.wet_day_intensity, C.WET_DAY_INTENSITY_SQL),
    (C.wind_chill_days, C.WIND_CHILL_DAYS_SQL),
    (C.complete_daily_precipitation, C.COMPLETE_DAILY_PRECIPITATION_SQL),
]


def _check(spark, root, query, sql):
    got = query(spark, root)
    con = duck(root)
    rel = con.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    assert as_bag(got.collect()) == as_bag(rel.fetchall())


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_archive(spark, small_root, query, sql):
    _check(spark, small_root, query, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_archive(spark, odd_root, query, sql):
    _check(spark, odd_root, query, sql)
