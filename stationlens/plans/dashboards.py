"""Dashboard tables, marts and statistics queries.

Each function takes ``(spark, root)``; ``*_SQL`` constants restate the
results that are fixed exactly, in DuckDB SQL, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlens import elements as E
from stationlens.functions.filters import filter_months
from stationlens.operators import aggregates as agg
from stationlens.operators import align, dashboards, marts, stats
from stationlens.plans import analytics
from stationlens.plans.ingest import PARSE_INVENTORY_SQL
from stationlens.plans.archive import STATIONS_SQL, curated_observations, curated_sql, load
from stationlens.sources.codes import read_countries
from stationlens.sources.inventory import read_inventory
from stationlens.sources.readings import typed_readings
from stationlens.sources.stations import parse_stations_fixed

TEMPS = ("TMAX", "TMIN", "TAVG")


# ------------------------------------------------------------ dashboards

def rain_state_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median per state, month and element of the stations' monthly
    rain and temperature means."""
    monthly = analytics.rain_station_monthly(spark, root)
    return dashboards.state_time_series(monthly)


_RAIN_MONTHLY_CTE = analytics.RAIN_STATION_MONTHLY_SQL.replace(
    "\nSELECT ", ",\nmonthly AS (SELECT ", 1) + ")"

RAIN_STATE_TIME_SERIES_SQL = _RAIN_MONTHLY_CTE + """
SELECT state, year_month, observation, avg(avg_value) AS mean_value,
       quantile_cont(avg_value, 0.5) AS median_value
FROM monthly WHERE avg_value IS NOT NULL GROUP BY state, year_month, observation"""


def rain_location_stats(spark: SparkSession, root: str, below: float = 400) -> DataFrame:
    """Mean, min, max and median of monthly rain and temperature means per
    station point, dropping months at or above ``below``."""
    return dashboards.location_stats(analytics.rain_station_monthly(spark, root), below)


RAIN_LOCATION_STATS_SQL = _RAIN_MONTHLY_CTE + """
SELECT station, latitude, longitude, state, observation, avg(avg_value) AS mean_value,
       min(avg_value) AS min_value, max(avg_value) AS max_value,
       quantile_cont(avg_value, 0.5) AS median_value
FROM monthly WHERE avg_value < 400
GROUP BY station, latitude, longitude, state, observation"""


def wind_state_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Provinces ranked by mean monthly peak gust, with mean, max and median
    of each measure of the wind profile."""
    return dashboards.state_ranking(analytics.state_monthly_wind_profile(spark, root))


_WIND_PROFILE_CTE = analytics.STATE_MONTHLY_WIND_PROFILE_SQL.replace(
    "\nSELECT state, strftime", ",\nprofile AS (SELECT state, strftime", 1) + ")"


def _ranking_select() -> str:
    cols = []
    for m in ("wsfg", "tmax", "tmin", "tavg"):
        cols += [f"avg({m}) AS {m}_mean", f"max({m}) AS {m}_max",
                 f"quantile_cont({m}, 0.5) AS {m}_median"]
    return ", ".join(cols)


WIND_STATE_RANKING_SQL = _WIND_PROFILE_CTE + f"""
SELECT state, CAST(rank() OVER (ORDER BY wsfg_mean DESC NULLS LAST) AS INTEGER) AS wind_rank,
       * EXCLUDE (state)
FROM (SELECT state, {_ranking_select()} FROM profile GROUP BY state)"""


def snow_screen(spark: SparkSession, root: str) -> DataFrame:
    """Snow depth beside temperature per location for January-February 2015
    in the ten provinces, ignoring places without snow data."""
    first, last = "201501", "201502"
    obs = filter_months(curated_observations(spark, root, stored_years=(2015, 2015)), first, last)
    return dashboards.snow_screen(agg.station_monthly_means(obs, E.SNOW_MONTHLY), (first, last),
                                  E.TEN_PROVINCES, 400)


_SNOW_MONTHLY_CTE = analytics.SNOW_STATION_MONTHLY_SQL.replace(
    "\nSELECT ", ",\nmonthly AS (SELECT ", 1) + ")"

SNOW_SCREEN_SQL = _SNOW_MONTHLY_CTE + f"""
SELECT station, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       any_value(state) AS state,
       avg(avg_value) FILTER (WHERE observation = 'SNWD' AND avg_value < 400) AS snwd_mean,
       min(avg_value) FILTER (WHERE observation = 'SNWD' AND avg_value < 400) AS snwd_min,
       max(avg_value) FILTER (WHERE observation = 'SNWD' AND avg_value < 400) AS snwd_max,
       avg(avg_value) FILTER (WHERE observation = 'TMAX') AS tmax_mean,
       avg(avg_value) FILTER (WHERE observation = 'TMIN') AS tmin_mean,
       avg(avg_value) FILTER (WHERE observation = 'TAVG') AS tavg_mean
FROM monthly
WHERE year_month IN ('201501', '201502') AND state IN {analytics._in(E.TEN_PROVINCES)}
GROUP BY station
HAVING count(*) FILTER (WHERE observation = 'SNWD' AND avg_value < 400) > 0"""


def snow_tradeoff(spark: SparkSession, root: str, states=E.TRADEOFF_PROVINCES) -> DataFrame:
    """Monthly mean snow depth, gust, precipitation and temperature per
    province, for six provinces or those given."""
    return dashboards.snow_tradeoff(analytics.snow_wind_rain(spark, root), states)


SNOW_TRADEOFF_SQL = f"""
SELECT state, year_month, avg(snow_depth) AS snow_depth, avg(wind_speed) AS wind_speed,
       avg(precipitation) AS precipitation, avg(tavg) AS tavg
FROM ({analytics.SNOW_WIND_RAIN_SQL})
WHERE state IN {analytics._in(E.TRADEOFF_PROVINCES)}
GROUP BY state, year_month"""


# ------------------------------------------------------------ statistics

def wind_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per province, the correlation of daily peak gust with each
    temperature over station-days that have all four elements."""
    aligned = align.align_elements(curated_observations(spark, root), ["WSFG", *TEMPS],
                                   attributes=("state",))
    return stats.element_correlation(aligned, "wsfg", ["tmax", "tmin", "tavg"])


def thunder_wind_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per province, the correlation of thunder (a missing marker counting 0 at
    stations that report thunder) with gust, precipitation and maximum
    temperature."""
    days = stats.thunder_days(curated_observations(spark, root), "WT03", ("WSFG", "PRCP", "TMAX"))
    return stats.element_correlation(days, "thunder", ["wsfg", "prcp", "tmax"], count_name=None)


def element_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares change per decade per province and element."""
    return stats.element_trend(curated_observations(spark, root), E.TREND_ELEMENTS)


ELEMENT_TREND_SQL = analytics.with_curated(f"""
SELECT state, observation, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(date - DATE '1970-01-01') > 0
            THEN regr_slope(value, date - DATE '1970-01-01') * 3652.5 END AS slope_per_decade
FROM curated WHERE value IS NOT NULL AND observation IN {analytics._in(E.TREND_ELEMENTS)}
GROUP BY state, observation""")


def approx_state_gust_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of peak gust per province,
    with the exact count."""
    return stats.approx_quantiles(curated_observations(spark, root), "WSFG")


def approx_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations per element and year."""
    return stats.approx_station_counts(curated_observations(spark, root))


def inventory_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Canadian inventory claims beside the years present in the curated
    readings."""
    inventory = read_inventory(load(spark, root, "inventory_lines"))
    return stats.inventory_coverage(inventory, curated_observations(spark, root), "CA")


INVENTORY_COVERAGE_CHECK_SQL = "WITH " + STATIONS_SQL + "," + curated_sql() + """,
inv AS (
  SELECT station, element, min(first_year) AS inv_first_year, max(last_year) AS inv_last_year
  FROM (""" + PARSE_INVENTORY_SQL + """)
  WHERE starts_with(station, 'CA') GROUP BY station, element
),
seen AS (
  SELECT station, observation AS element, CAST(year(min(date)) AS INTEGER) AS f,
         CAST(year(max(date)) AS INTEGER) AS l, count(*) AS n
  FROM curated GROUP BY station, observation
)
SELECT i.station, i.element, i.inv_first_year, i.inv_last_year, s.f AS obs_first_year,
       s.l AS obs_last_year, coalesce(s.n, 0) AS obs_rows,
       coalesce(s.f IS NOT NULL AND s.f >= i.inv_first_year AND s.l <= i.inv_last_year, false) AS agrees
FROM inv i LEFT JOIN seen s ON i.station = s.station AND i.element = s.element"""


def country_station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations and quality-passed readings per country."""
    station_table = parse_stations_fixed(load(spark, root, "station_lines"))[0]
    typed = typed_readings(load(spark, root, "readings"))[0]
    passed = typed.where(typed.qflag.isNull())
    countries = read_countries(load(spark, root, "country_lines"))
    return stats.country_station_counts(station_table, passed, countries)


COUNTRY_STATION_COUNTS_SQL = "WITH " + STATIONS_SQL + r""",
ids AS (SELECT DISTINCT station FROM stations),
passed AS (
  SELECT r.station, count(*) AS n FROM readings r
  WHERE regexp_full_match(r.date, '[0-9]{8}') AND try_strptime(r.date, '%Y%m%d') IS NOT NULL
    AND (r.qflag IS NULL OR regexp_full_match(r.qflag, '\s*'))
  GROUP BY r.station
),
names AS (
  SELECT substr(line, 1, 2) AS code, min(trim(substr(line, 4))) AS name
  FROM country_lines WHERE length(line) >= 4 AND trim(line) <> '' GROUP BY 1
)
SELECT substr(i.station, 1, 2) AS code, any_value(n.name) AS name, count(*) AS stations,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS readings
FROM ids i LEFT JOIN passed p ON i.station = p.station
LEFT JOIN names n ON n.code = substr(i.station, 1, 2)
GROUP BY substr(i.station, 1, 2)"""


# ------------------------------------------------------------------ marts

def station_month_mart(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and month, one mean column per main element."""
    return marts.station_month_mart(curated_observations(spark, root), E.MART_ELEMENTS)


def _mart_select() -> str:
    return ", ".join(f"avg(value) FILTER (WHERE observation = '{e}') AS {e.lower()}"
                     for e in E.MART_ELEMENTS)


STATION_MONTH_MART_SQL = analytics.with_curated(f"""
SELECT station, any_value(state) AS state, strftime(date, '%Y%m') AS year_month, {_mart_select()}
FROM curated WHERE observation IN {analytics._in(E.MART_ELEMENTS)}
GROUP BY station, strftime(date, '%Y%m')""")


def state_month_mart(spark: SparkSession, root: str) -> DataFrame:
    """One row per state and month, one mean column per main element."""
    return marts.state_month_mart(curated_observations(spark, root), E.MART_ELEMENTS)


STATE_MONTH_MART_SQL = analytics.with_curated(f"""
SELECT state, strftime(date, '%Y%m') AS year_month, {_mart_select()}
FROM curated WHERE observation IN {analytics._in(E.MART_ELEMENTS)}
GROUP BY state, strftime(date, '%Y%m')""")


def latitude_band_mart(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    """One row per one-degree latitude band and month."""
    return marts.band_mart(curated_observations(spark, root), "latitude", width,
                           E.MART_ELEMENTS, "lat_band")


LATITUDE_BAND_MART_SQL = analytics.with_curated(f"""
SELECT CAST(floor(latitude / 1.0) AS INTEGER) AS lat_band, strftime(date, '%Y%m') AS year_month,
       {_mart_select()}
FROM curated WHERE observation IN {analytics._in(E.MART_ELEMENTS)}
GROUP BY 1, 2""")


def longitude_band_mart(spark: SparkSession, root: str, width: float = 5.0) -> DataFrame:
    """One row per five-degree longitude band and month."""
    return marts.band_mart(curated_observations(spark, root), "longitude", width,
                           E.MART_ELEMENTS, "lon_band")


LONGITUDE_BAND_MART_SQL = analytics.with_curated(f"""
SELECT CAST(floor(longitude / 5.0) AS INTEGER) AS lon_band, strftime(date, '%Y%m') AS year_month,
       {_mart_select()}
FROM curated WHERE observation IN {analytics._in(E.MART_ELEMENTS)}
GROUP BY 1, 2""")


def elevation_band_mart(spark: SparkSession, root: str, width: float = 100.0) -> DataFrame:
    """One row per band of 100 metres of elevation and month.  Stations of
    unknown elevation (no value, or -999.9 in the station file) are left out."""
    known = curated_observations(spark, root).where("elevation > -999")
    return marts.band_mart(known, "elevation", width, E.MART_ELEMENTS, "elevation_band")


ELEVATION_BAND_MART_SQL = analytics.with_curated(f"""
SELECT CAST(floor(elevation / 100.0) AS INTEGER) AS elevation_band, strftime(date, '%Y%m') AS year_month,
       {_mart_select()}
FROM curated WHERE observation IN {analytics._in(E.MART_ELEMENTS)} AND elevation > -999
GROUP BY 1, 2""")


def wind_location_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum, maximum and median of the monthly peak gusts per
    station, with its place: the points of a wind map."""
    gusts = curated_observations(spark, root).where("observation = 'WSFG'")
    return dashboards.location_stats(agg.station_monthly_means(gusts, ("WSFG",)))


WIND_LOCATION_STATS_SQL = analytics.with_curated("""
SELECT station, latitude, longitude, state, observation, avg(avg_value) AS mean_value,
       min(avg_value) AS min_value, max(avg_value) AS max_value,
       quantile_cont(avg_value, 0.5) AS median_value
FROM (SELECT station, latitude, longitude, state, observation, avg(value) AS avg_value FROM curated
      WHERE observation = 'WSFG'
      GROUP BY station, latitude, longitude, elevation, station_name, state, observation, strftime(date, '%Y%m'))
WHERE avg_value IS NOT NULL GROUP BY ALL""")
