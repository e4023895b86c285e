"""Named analytic queries over the curated observations.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.  The
``*_SQL`` constants restate what each query returns in DuckDB SQL over the
delivered tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens import elements as E
from stationlens.functions.filters import filter_after
from stationlens.operators import aggregates as agg
from stationlens.operators import align, dashboards, windows
from stationlens.operators.joins import require_element
from stationlens.plans.archive import (
    STATIONS_SQL, curated_observations, curated_sql, load, stations, with_curated,
)
from stationlens.plans.ingest import PARSE_INVENTORY_SQL, archive_rows
from stationlens.sources.inventory import read_inventory

TEMPS = ("TMAX", "TMIN", "TAVG")


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


# ---------------------------------------------------------------- counts

def _since(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Curated observations from the stored decade of a day or month on."""
    return curated_observations(spark, root, stored_years=(int(day[:4]), 9999))


def count_by_element(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings per element."""
    return agg.count_by_element(curated_observations(spark, root))


COUNT_BY_ELEMENT_SQL = with_curated(
    "SELECT observation, count(*) AS count FROM curated GROUP BY observation")


def station_element_counts_2021(spark: SparkSession, root: str, year: str = "2021") -> DataFrame:
    """Quality-passed raw Canadian readings of one year per station and
    element, the yearly archive's check."""
    return agg.count_by_station_element(archive_rows(load(spark, root, "readings")), year)


STATION_ELEMENT_COUNTS_2021_SQL = r"""
SELECT observation, station, count(*) AS count FROM readings
WHERE starts_with(station, 'CA') AND substr(date, 1, 4) = '2021'
  AND (qflag IS NULL OR regexp_full_match(qflag, '\s*'))
GROUP BY observation, station ORDER BY station, observation"""


def station_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Curated records per station and wind-study element, largest first."""
    return agg.station_record_counts(curated_observations(spark, root), E.WIND_COUNTED)


STATION_RECORD_COUNTS_SQL = with_curated(f"""
SELECT state, station, count(*) AS number_of_observations, observation FROM curated
WHERE observation IN {_in(E.WIND_COUNTED)}
GROUP BY state, station, observation
ORDER BY number_of_observations DESC, station, observation""")


def daily_element_counts_2010(spark: SparkSession, root: str, year: int = 2010) -> DataFrame:
    """Benchmark query: curated rows per element and day of one year."""
    return agg.daily_element_counts(curated_observations(spark, root, stored_years=(year, year)), year)


DAILY_ELEMENT_COUNTS_2010_SQL = with_curated("""
SELECT observation, date, count(*) AS count FROM curated
WHERE date BETWEEN DATE '2010-01-01' AND DATE '2010-12-31'
GROUP BY observation, date ORDER BY date, observation""")


def state_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Thunder and peak-gust records per state and year."""
    return agg.state_year_counts(curated_observations(spark, root), ("WT03", "WSFG"))


STATE_YEAR_COUNTS_SQL = with_curated("""
SELECT observation, state, count(*) AS count, strftime(date, '%Y') AS year FROM curated
WHERE observation IN ('WT03', 'WSFG')
GROUP BY observation, state, strftime(date, '%Y')""")


def state_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per state and element, states ranked within each element."""
    return dashboards.state_element_counts(curated_observations(spark, root))


STATE_ELEMENT_COUNTS_SQL = with_curated("""
SELECT state, observation, count,
       CAST(rank() OVER (PARTITION BY observation ORDER BY count DESC) AS INTEGER) AS state_rank
FROM (SELECT state, observation, count(*) AS count FROM curated GROUP BY state, observation)""")


def quality_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings per element split into quality-passed and flagged."""
    return agg.quality_split_counts(load(spark, root, "readings"))


QUALITY_SPLIT_COUNTS_SQL = r"""
SELECT observation,
       count(*) FILTER (WHERE qflag IS NULL OR regexp_full_match(qflag, '\s*')) AS passed,
       count(*) FILTER (WHERE NOT (qflag IS NULL OR regexp_full_match(qflag, '\s*'))) AS flagged
FROM readings GROUP BY observation"""


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Curated station-day-element keys held by more than one row."""
    return agg.duplicate_keys(curated_observations(spark, root))


DUPLICATE_KEYS_SQL = with_curated("""
SELECT station, date, observation, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values
FROM curated GROUP BY station, date, observation HAVING count(*) > 1""")


def distinct_states(spark: SparkSession, root: str) -> DataFrame:
    """Distinct states and provinces in the curated readings."""
    return agg.distinct_values(curated_observations(spark, root), "state")


DISTINCT_STATES_SQL = with_curated("SELECT DISTINCT state FROM curated")


def preview_elements(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Benchmark query: any ``n`` curated TMAX or PRCP rows."""
    return windows.preview_rows(curated_observations(spark, root), ("TMAX", "PRCP"), n)


# ----------------------------------------------------------- statistics

def state_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Highest, mean and lowest temperature per state in degrees."""
    return agg.state_temperature_stats(curated_observations(spark, root), TEMPS)


STATE_TEMPERATURE_STATS_SQL = with_curated("""
SELECT observation, state, CAST(trunc(max(value) / 10) AS INTEGER) AS max_c,
       avg(value) / 10 AS avg_c, CAST(trunc(min(value) / 10) AS INTEGER) AS min_c
FROM curated WHERE observation IN ('TMAX', 'TMIN', 'TAVG')
GROUP BY observation, state ORDER BY observation, avg_c DESC""")


def state_element_stats(spark: SparkSession, root: str) -> DataFrame:
    """Raw highest, mean and lowest gust and thunder marker per state."""
    return agg.state_element_stats(curated_observations(spark, root), ("WSFG", "WT03"))


STATE_ELEMENT_STATS_SQL = with_curated("""
SELECT observation, state, max(value) AS max_value, avg(value) AS avg_value,
       min(value) AS min_value
FROM curated WHERE observation IN ('WSFG', 'WT03')
GROUP BY observation, state ORDER BY observation, avg_value DESC""")


def state_gust_stats_since_2000(spark: SparkSession, root: str, day: str = "2000-01-01") -> DataFrame:
    """Peak-gust statistics per state after a day, with the earliest date."""
    return agg.state_stats_since(_since(spark, root, day), "WSFG", day)


STATE_GUST_STATS_SINCE_2000_SQL = with_curated("""
SELECT state, max(value) AS max_value, avg(value) AS avg_value, min(value) AS min_value,
       min(date) AS min_date
FROM curated WHERE observation = 'WSFG' AND date > DATE '2000-01-01'
GROUP BY state ORDER BY avg_value DESC""")


def monthly_snow_depth_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean snow depth per station and calendar month over all years."""
    return agg.monthly_climatology(curated_observations(spark, root), "SNWD")


MONTHLY_SNOW_DEPTH_CLIMATOLOGY_SQL = with_curated("""
SELECT station, station_name, latitude, longitude, elevation, state,
       strftime(date, '%m') AS month, avg(value) AS avg_value
FROM curated WHERE observation = 'SNWD'
GROUP BY station, station_name, latitude, longitude, elevation, state, strftime(date, '%m')
ORDER BY avg_value DESC""")


def reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    """Map points of stations that recorded peak gust at least once."""
    return dashboards.reporting_stations(curated_observations(spark, root), "WSFG")


REPORTING_STATIONS_SQL = with_curated("""
SELECT DISTINCT station, state, latitude, longitude FROM curated WHERE observation = 'WSFG'""")


def state_gust_box_plot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot data per state over the stations' mean peak gust."""
    return dashboards.state_box_plot(curated_observations(spark, root), "WSFG")


STATE_GUST_BOX_PLOT_SQL = with_curated("""
SELECT state, count(*) AS n_stations, min(m) AS min_value,
       quantile_cont(m, 0.25) AS q1, quantile_cont(m, 0.5) AS median,
       quantile_cont(m, 0.75) AS q3, max(m) AS max_value
FROM (SELECT station, state, avg(value) AS m FROM curated
      WHERE observation = 'WSFG' AND value IS NOT NULL GROUP BY station, state)
GROUP BY state""")


def snow_depth_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Distinct snow-depth readings with station name, deepest first, from
    the raw readings with no quality filter."""
    return agg.snow_depth_ranking(load(spark, root, "readings"), stations(spark, root))


SNOW_DEPTH_RANKING_SQL = "WITH " + STATIONS_SQL + """
SELECT DISTINCT r.station, s.station_name, r.value
FROM readings r JOIN stations s ON r.station = s.station
WHERE r.observation = 'SNWD' AND r.value IS NOT NULL
ORDER BY r.value DESC, r.station"""


def latest_tmax_per_station(spark: SparkSession, root: str, element: str = "TMAX") -> DataFrame:
    """Each station's most recent reading of an element."""
    latest = windows.latest_per_station(curated_observations(spark, root), element)
    return latest.select("station", "date", "value", "latitude", "longitude", "elevation", "state")


LATEST_TMAX_PER_STATION_SQL = with_curated("""
SELECT c.station, c.date, c.value, c.latitude, c.longitude, c.elevation, c.state
FROM curated c
JOIN (SELECT station, max(date) AS date FROM curated WHERE observation = 'TMAX' GROUP BY station) m
  ON c.station = m.station AND c.date = m.date
WHERE c.observation = 'TMAX'""")


def station_elements(spark: SparkSession, root: str) -> DataFrame:
    """Each station's inventory elements, sorted, with their number."""
    return agg.station_elements(read_inventory(load(spark, root, "inventory_lines")))


STATION_ELEMENTS_SQL = f"""
SELECT station, list_sort(list(DISTINCT element)) AS elements,
       CAST(count(DISTINCT element) AS INTEGER) AS number_of_elements
FROM ({PARSE_INVENTORY_SQL}) GROUP BY station"""


def element_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by the wanted wind and temperature elements they
    report."""
    per_station = agg.station_elements(read_inventory(load(spark, root, "inventory_lines")))
    return agg.element_coverage(per_station, E.WIND_SCREEN)


ELEMENT_COVERAGE_SQL = f"""
SELECT station, elements, matches, CAST(len(matches) AS INTEGER) AS number_of_matches
FROM (SELECT station, elements,
             list_sort(list_filter(elements, lambda x: list_contains({list(E.WIND_SCREEN)}, x))) AS matches
      FROM ({STATION_ELEMENTS_SQL}))
WHERE len(matches) > 0
ORDER BY number_of_matches DESC, station"""


# ------------------------------------------------------------- profiles

def state_monthly_wind_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per province and month, mean peak gust (tenths of m/s) and
    mean high, low and average temperature (degrees C) over station-days
    that have all four elements."""
    return align.monthly_profile(curated_observations(spark, root), "WSFG", ["state"]).select(
        "state", "year_month", "wsfg", "tmax", "tmin", "tavg")


def _combos_sql(anchor: str) -> str:
    a = anchor.lower()
    return f"""
combos AS (
  SELECT w.station, w.date, w.state, w.latitude, w.longitude, w.elevation,
         w.value AS {a}, x.value AS tmax, n.value AS tmin, t.value AS tavg
  FROM curated w
  JOIN curated x ON x.station = w.station AND x.date = w.date AND x.observation = 'TMAX'
  JOIN curated n ON n.station = w.station AND n.date = w.date AND n.observation = 'TMIN'
  JOIN curated t ON t.station = w.station AND t.date = w.date AND t.observation = 'TAVG'
  WHERE w.observation = '{anchor}'
)"""


WIND_COMBOS_SQL = "WITH " + STATIONS_SQL + "," + \
    curated_sql() + "," + \
    _combos_sql("WSFG")

STATE_MONTHLY_WIND_PROFILE_SQL = WIND_COMBOS_SQL + """
SELECT state, strftime(date, '%Y%m') AS year_month, avg(wsfg) AS wsfg,
       avg(tmax) / 10 AS tmax, avg(tmin) / 10 AS tmin, avg(tavg) / 10 AS tavg
FROM combos GROUP BY state, strftime(date, '%Y%m')"""


def state_monthly_rain_profile(spark: SparkSession, root: str, first_month: str = "201502") -> DataFrame:
    """Per province and month from February 2015: mean precipitation (tenths
    of mm) and temperatures (degrees C) over days with all four elements."""
    return align.monthly_profile(_since(spark, root, first_month), "PRCP", ["state"],
                                 first_month=first_month).select(
        "state", "year_month", "prcp", "tmax", "tmin", "tavg")


RAIN_COMBOS_SQL = "WITH " + STATIONS_SQL + "," + \
    curated_sql() + "," + \
    _combos_sql("PRCP")

STATE_MONTHLY_RAIN_PROFILE_SQL = RAIN_COMBOS_SQL + """
SELECT state, strftime(date, '%Y%m') AS year_month, avg(prcp) AS prcp,
       avg(tmax) / 10 AS tmax, avg(tmin) / 10 AS tmin, avg(tavg) / 10 AS tavg
FROM combos WHERE strftime(date, '%Y%m') >= '201502'
GROUP BY state, strftime(date, '%Y%m')"""


def station_monthly_wind_profile(spark: SparkSession, root: str) -> DataFrame:
    """The wind profile per station and month, with state and coordinates."""
    return align.monthly_profile(
        curated_observations(spark, root), "WSFG",
        ["station", "state", "latitude", "longitude"]).select(
        "station", "state", "latitude", "longitude", "year_month", "wsfg", "tmax", "tmin", "tavg")


STATION_MONTHLY_WIND_PROFILE_SQL = WIND_COMBOS_SQL + """
SELECT station, state, latitude, longitude, strftime(date, '%Y%m') AS year_month,
       avg(wsfg) AS wsfg, avg(tmax) / 10 AS tmax, avg(tmin) / 10 AS tmin, avg(tavg) / 10 AS tavg
FROM combos GROUP BY station, state, latitude, longitude, strftime(date, '%Y%m')"""


def daily_wind_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Aligned daily gust (raw) and temperatures (whole degrees, cut toward
    zero) on station-days with all four elements."""
    aligned = align.align_elements(curated_observations(spark, root), ["WSFG", *TEMPS],
                                   attributes=())
    return agg.daily_wind_temperature(aligned, truncate=True)


DAILY_WIND_TEMPERATURE_SQL = WIND_COMBOS_SQL + """
SELECT station, date, wsfg AS wsfg_val, CAST(trunc(tmax / 10) AS INTEGER) AS tmax_val,
       CAST(trunc(tmin / 10) AS INTEGER) AS tmin_val, CAST(trunc(tavg / 10) AS INTEGER) AS tavg_val
FROM combos"""


def daily_wind_temperature_since_2015(spark: SparkSession, root: str, after: str = "2015-01-01") -> DataFrame:
    """Aligned daily gust and temperatures in degrees after a day, with the
    station's location."""
    obs = filter_after(_since(spark, root, after), after)
    aligned = align.align_elements(obs, ["WSFG", *TEMPS],
                                   attributes=("latitude", "longitude", "elevation", "state"))
    return agg.daily_wind_temperature(aligned, truncate=False)


DAILY_WIND_TEMPERATURE_SINCE_2015_SQL = WIND_COMBOS_SQL + """
SELECT station, date, elevation, longitude, latitude, state, CAST(wsfg AS DOUBLE) AS wsfg,
       tmax / 10.0 AS tmax, tmin / 10.0 AS tmin, tavg / 10.0 AS tavg
FROM combos WHERE date > DATE '2015-01-01'"""


def snow_wind_rain(spark: SparkSession, root: str, after: str = "2015-01-01") -> DataFrame:
    """Distinct monthly snow-depth, gust, rain and temperature readings on
    days with snow on the ground and rain, after a day."""
    obs = filter_after(_since(spark, root, after), after)
    aligned = align.align_elements(obs, ["SNWD", "WSFG", "PRCP", "TAVG"],
                                   attributes=("state", "elevation"))
    return agg.snow_wind_rain(aligned)


SNOW_WIND_RAIN_SQL = with_curated("""
SELECT station, state, year_month, elevation, snwd AS snow_depth, wsfg AS wind_speed,
       prcp AS precipitation, CAST(trunc(tavg / 10) AS INTEGER) AS tavg
FROM (
  SELECT DISTINCT s.station, s.state, strftime(s.date, '%Y%m') AS year_month, s.elevation,
         s.value AS snwd, w.value AS wsfg, p.value AS prcp, t.value AS tavg
  FROM curated s
  JOIN curated w ON w.station = s.station AND w.date = s.date AND w.observation = 'WSFG'
  JOIN curated p ON p.station = s.station AND p.date = s.date AND p.observation = 'PRCP'
  JOIN curated t ON t.station = s.station AND t.date = s.date AND t.observation = 'TAVG'
  WHERE s.observation = 'SNWD' AND s.date > DATE '2015-01-01' AND s.value > 0 AND p.value > 0
)""")


def wind_left_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every peak-gust reading with its station-day's temperatures, NULL
    where missing."""
    aligned = align.align_elements_left(curated_observations(spark, root), "WSFG", TEMPS,
                                        attributes=())
    return aligned.select("station", "date", "wsfg", "tmax", "tmin", "tavg")


WIND_LEFT_ALIGNMENT_SQL = with_curated("""
SELECT w.station, w.date, w.value AS wsfg, x.value AS tmax, n.value AS tmin, t.value AS tavg
FROM curated w
LEFT JOIN curated x ON x.station = w.station AND x.date = w.date AND x.observation = 'TMAX'
LEFT JOIN curated n ON n.station = w.station AND n.date = w.date AND n.observation = 'TMIN'
LEFT JOIN curated t ON t.station = w.station AND t.date = w.date AND t.observation = 'TAVG'
WHERE w.observation = 'WSFG'""")


# -------------------------------------------------------- monthly means

def rain_station_monthly(spark: SparkSession, root: str, first_month: str = "201502") -> DataFrame:
    """Monthly mean per station and element for rain, hail, freezing rain and
    temperatures from February 2015."""
    return agg.station_monthly_means(_since(spark, root, first_month), E.RAIN_MONTHLY,
                                     first_month)


def _monthly_sql(elements, where: str = "", columns=agg.STATION_MONTHLY_COLUMNS) -> str:
    keys = [c for c in columns if c not in ("avg_value", "year_month")]
    select = ", ".join(
        "avg(value) AS avg_value" if c == "avg_value"
        else "strftime(date, '%Y%m') AS year_month" if c == "year_month" else c
        for c in columns)
    return with_curated(f"""
SELECT {select} FROM curated
WHERE observation IN {_in(elements)} {where}
GROUP BY {', '.join(keys)}, strftime(date, '%Y%m')""")


RAIN_STATION_MONTHLY_SQL = _monthly_sql(E.RAIN_MONTHLY, "AND strftime(date, '%Y%m') >= '201502'")


def snow_station_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean per station and element for snow depth and temperatures."""
    return agg.station_monthly_means(curated_observations(spark, root), E.SNOW_MONTHLY)


SNOW_STATION_MONTHLY_SQL = _monthly_sql(E.SNOW_MONTHLY)


def wind_station_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean per station and element for gust and temperatures, with
    state and coordinates."""
    return agg.station_monthly_means(curated_observations(spark, root), E.WIND_MONTHLY,
                                     columns=agg.WIND_MONTHLY_COLUMNS)


WIND_STATION_MONTHLY_SQL = _monthly_sql(E.WIND_MONTHLY, columns=agg.WIND_MONTHLY_COLUMNS)


def strongest_gusts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` strongest gusts with place and day, strongest first, as a
    record of what a settlement may have to withstand."""
    gusts = curated_observations(spark, root).where("observation = 'WSFG' and value is not null")
    return windows.top_rows(gusts.select("station", "station_name", "state", "date", "value"),
                            [F.desc("value")], k, tie_break=("station", "date"))


STRONGEST_GUSTS_SQL = with_curated("""
SELECT station, station_name, state, date, value FROM curated
WHERE observation = 'WSFG' AND value IS NOT NULL ORDER BY value DESC, station, date LIMIT 20""")


def snow_days_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year with readings, the days with snow on the ground.

    Years without snow count 0.  Stations that never report snow depth are left
    out, since nothing tells whether they had any."""
    obs = curated_observations(spark, root)
    snowy = F.when((F.col("observation") == "SNWD") & (F.col("value") > 0), F.col("date"))
    # Days first, so that a station's year is only counted up afterwards.
    days = obs.groupBy("station", "date").agg(F.count(snowy).alias("n"))
    years = days.groupBy("station", F.year("date").alias("year")).agg(F.count_if(F.col("n") > 0).alias("snow_days"))
    return require_element(years, obs, "SNWD")


SNOW_DAYS_PER_YEAR_SQL = with_curated("""
SELECT station, year(date) AS year, count(DISTINCT date) FILTER (WHERE observation = 'SNWD' AND value > 0) AS snow_days
FROM curated WHERE station IN (SELECT station FROM curated WHERE observation = 'SNWD') GROUP BY ALL""")
