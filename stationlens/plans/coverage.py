"""Coverage and agreement queries over an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.elements import CURATED, DEFAULT_COUNTRY
from stationlens.functions.filters import filter_years, quality_passed
from stationlens.operators.coverage import (
    degree_days, extreme_day_counts as extreme_days, frost_free_period as frost_free,
    growing_season, monthly_totals, series_gaps, snow_seasons, source_agreement,
    wet_day_intensity as wet_days, wind_chill_days as chill_days,
)
from stationlens.operators import precipitation
from stationlens.plans.analytics import _in
from stationlens.plans.archive import CURATED_SQL, STATIONS_SQL, curated_observations, curated_sql, load, with_curated
from stationlens.plans.ingest import DAILY_SUMMARIES_LONG_SQL, DLY_SLOTS_SQL
from stationlens.sources.dly import read_dly_long
from stationlens.sources.summaries import summaries_long

# Summary elements that the curated table also holds.
SHARED_ELEMENTS = ("PRCP", "SNOW", "SNWD", "MDPR", "WESD")


def monthly_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly precipitation totals per station (tenths of mm) with the
    number of reporting days, since a monthly mean hides missing days."""
    return monthly_totals(curated_observations(spark, root), "PRCP").withColumnRenamed(
        "total", "total_prcp")


MONTHLY_PRECIPITATION_TOTALS_SQL = with_curated("""
SELECT station, state, year_month, sum(day_value) AS total_prcp, count(*) AS reporting_days,
       days_in_month, count(*) = days_in_month AS complete
FROM (SELECT station, state, date, strftime(date, '%Y%m') AS year_month,
             CAST(day(last_day(date)) AS INTEGER) AS days_in_month, avg(value) AS day_value
      FROM curated WHERE observation = 'PRCP' AND value IS NOT NULL
      GROUP BY station, state, date)
GROUP BY station, state, year_month, days_in_month""")


def summaries_vs_readings(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the daily-summary delivery with the curated readings, per
    station and shared element: keys with equal values, with different
    values, and keys only one source holds.  Summary rows pass the same
    country, quality and year tests as curation."""
    summaries = summaries_long(load(spark, root, "daily_summaries"))
    summaries = filter_years(
        summaries.where(F.col("station").startswith(DEFAULT_COUNTRY) & quality_passed()
                        & F.col("observation").isin(list(SHARED_ELEMENTS))))
    curated = curated_observations(spark, root).where(
        F.col("observation").isin(list(SHARED_ELEMENTS)))
    return source_agreement(summaries.select("station", "date", "observation", "value"),
                            curated.select("station", "date", "observation", "value"))


SUMMARIES_VS_READINGS_SQL = CURATED_SQL + f""",
s AS (
  SELECT station, date, observation, list_sort(list(DISTINCT value)) AS lv
  FROM ({DAILY_SUMMARIES_LONG_SQL})
  WHERE starts_with(station, '{DEFAULT_COUNTRY}') AND (qflag IS NULL OR regexp_full_match(qflag, '\\s*'))
    AND year(date) BETWEEN 1900 AND 2099 AND observation IN {_in(SHARED_ELEMENTS)}
  GROUP BY station, date, observation
),
c AS (
  SELECT station, date, observation,
         coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []::INTEGER[]) AS rv
  FROM curated WHERE observation IN {_in(SHARED_ELEMENTS)}
  GROUP BY station, date, observation
),
j AS (
  SELECT coalesce(s.station, c.station) AS station, coalesce(s.observation, c.observation) AS observation,
         CASE WHEN s.lv IS NULL THEN 'right_only' WHEN c.rv IS NULL THEN 'left_only'
              WHEN s.lv = c.rv THEN 'equal' ELSE 'different' END AS status
  FROM s FULL JOIN c ON s.station = c.station AND s.date = c.date AND s.observation = c.observation
)
SELECT station, observation, count(*) FILTER (WHERE status = 'equal') AS equal,
       count(*) FILTER (WHERE status = 'different') AS different,
       count(*) FILTER (WHERE status = 'left_only') AS left_only,
       count(*) FILTER (WHERE status = 'right_only') AS right_only
FROM j GROUP BY station, observation"""


def station_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days in each station's curated series per element,
    so coverage can be judged before monthly means are trusted."""
    return series_gaps(curated_observations(spark, root))


STATION_SERIES_GAPS_SQL = with_curated("""
SELECT station, observation, date + 1 AS gap_start, next_day - 1 AS gap_end,
       CAST(next_day - date - 1 AS INTEGER) AS gap_days
FROM (SELECT station, observation, date,
             lead(date) OVER (PARTITION BY station, observation ORDER BY date) AS next_day
      FROM (SELECT DISTINCT station, observation, date FROM curated))
WHERE next_day - date > 1""")


def dly_vs_readings(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the month-record delivery with the curated readings, per
    station and element: days with equal values, different values, and days
    only one source holds.  Month-record days pass the same country, quality,
    element and year tests as curation."""
    days = read_dly_long(load(spark, root, "dly_lines")).withColumnRenamed("element", "observation")
    days = filter_years(
        days.where(F.col("station").startswith(DEFAULT_COUNTRY) & quality_passed()
                   & F.col("observation").isin(list(CURATED))))
    return source_agreement(days.select("station", "date", "observation", "value"),
                            curated_observations(spark, root).select(
                                "station", "date", "observation", "value"))


DLY_VS_READINGS_SQL = CURATED_SQL + "," + DLY_SLOTS_SQL + f""",
s AS (
  SELECT station, date, element AS observation, list_sort(list(DISTINCT value)) AS lv
  FROM dly_days
  WHERE date IS NOT NULL AND starts_with(station, '{DEFAULT_COUNTRY}')
    AND (qflag IS NULL OR regexp_full_match(qflag, '\\s*'))
    AND year(date) BETWEEN 1900 AND 2099 AND element IN {_in(CURATED)}
  GROUP BY station, date, element
),
c AS (
  SELECT station, date, observation,
         coalesce(list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)), []::INTEGER[]) AS rv
  FROM curated GROUP BY station, date, observation
),
j AS (
  SELECT coalesce(s.station, c.station) AS station, coalesce(s.observation, c.observation) AS observation,
         CASE WHEN s.lv IS NULL THEN 'right_only' WHEN c.rv IS NULL THEN 'left_only'
              WHEN s.lv = c.rv THEN 'equal' ELSE 'different' END AS status
  FROM s FULL JOIN c ON s.station = c.station AND s.date = c.date AND s.observation = c.observation
)
SELECT station, observation, count(*) FILTER (WHERE status = 'equal') AS equal,
       count(*) FILTER (WHERE status = 'different') AS different,
       count(*) FILTER (WHERE status = 'left_only') AS left_only,
       count(*) FILTER (WHERE status = 'right_only') AS right_only
FROM j GROUP BY station, observation"""


def extreme_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frost, ice, summer and heavy-rain days per station and year, with the
    number of days each element was reported, for comparing places."""
    return extreme_days(curated_observations(spark, root))


EXTREME_DAY_COUNTS_SQL = with_curated("""
SELECT station, state, strftime(date, '%Y') AS year,
       count(tmin) AS tmin_days, count(tmax) AS tmax_days, count(prcp) AS prcp_days,
       count(*) FILTER (WHERE tmin < 0) AS frost_days, count(*) FILTER (WHERE tmax < 0) AS ice_days,
       count(*) FILTER (WHERE tmax > 250) AS summer_days,
       count(*) FILTER (WHERE prcp >= 100) AS rain_10mm_days,
       count(*) FILTER (WHERE prcp >= 200) AS rain_20mm_days
FROM (SELECT station, state, date,
             min(value) FILTER (WHERE observation = 'TMIN') AS tmin,
             max(value) FILTER (WHERE observation = 'TMAX') AS tmax,
             max(value) FILTER (WHERE observation = 'PRCP') AS prcp
      FROM curated WHERE observation IN ('TMIN', 'TMAX', 'PRCP') AND value IS NOT NULL
      GROUP BY station, state, date)
GROUP BY station, state, strftime(date, '%Y')""")


def snow_season_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per station and winter, the first and last day with snow on the ground
    and the season's length."""
    return snow_seasons(curated_observations(spark, root))


SNOW_SEASON_BOUNDS_SQL = with_curated("""
SELECT station, state, season, min(date) AS first_snow, max(date) AS last_snow,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS season_days, count(DISTINCT date) AS snow_days
FROM (SELECT *, CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season
      FROM curated WHERE observation = 'SNWD' AND value > 0)
GROUP BY station, state, season""")


def growing_season_length(spark: SparkSession, root: str) -> DataFrame:
    """Growing-season length per station and year: from the first six-day
    span above 5 C to the first six-day span below 5 C from July on."""
    return growing_season(curated_observations(spark, root))


GROWING_SEASON_LENGTH_SQL = with_curated("""
, days AS (
  SELECT station, state, date, CAST(year(date) AS INTEGER) AS year, avg(value) AS tg
  FROM curated WHERE observation = 'TAVG' AND value IS NOT NULL GROUP BY station, state, date
),
warm_runs AS (
  SELECT station, year, min(date) AS start, count(*) AS length FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station, year ORDER BY date) AS INTEGER) AS island
    FROM days WHERE tg > 50) GROUP BY station, year, island
),
warm AS (SELECT station, year, min(start) AS warm_start FROM warm_runs WHERE length >= 6 GROUP BY station, year),
cold_runs AS (
  SELECT station, year, min(date) AS start, count(*) AS length FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station, year ORDER BY date) AS INTEGER) AS island
    FROM days WHERE tg < 50 AND month(date) >= 7) GROUP BY station, year, island
),
ends AS (
  SELECT c.station, c.year, min(c.start) AS cold_start FROM cold_runs c
  JOIN warm w ON c.station = w.station AND c.year = w.year
  WHERE c.length >= 6 AND c.start > w.warm_start GROUP BY c.station, c.year
),
years AS (SELECT station, state, year, count(*) AS tavg_days, max(date) AS last_day FROM days GROUP BY station, state, year)
SELECT y.station, y.state, y.year, w.warm_start, e.cold_start,
       CAST(CASE WHEN w.warm_start IS NULL THEN 0
                 WHEN e.cold_start IS NOT NULL OR month(y.last_day) = 12
                 THEN coalesce(e.cold_start, make_date(y.year + 1, 1, 1)) - w.warm_start END AS INTEGER)
         AS growing_season_days,
       y.tavg_days
FROM years y LEFT JOIN warm w ON y.station = w.station AND y.year = w.year
LEFT JOIN ends e ON y.station = e.station AND y.year = e.year""")


def frost_free_period(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year with a frost, the last spring and first autumn
    frost (minimum below 0 C) and the frost-free days between, the planting
    window a settler needs."""
    return frost_free(curated_observations(spark, root))


FROST_FREE_PERIOD_SQL = with_curated("""
, minima AS (
  SELECT station, state, date, CAST(year(date) AS INTEGER) AS year, min(value) AS low
  FROM curated WHERE observation = 'TMIN' AND value IS NOT NULL GROUP BY station, state, date
),
halves AS (
  SELECT station, state, year, max(date) FILTER (WHERE month(date) < 7 AND low < 0) AS spring,
         min(date) FILTER (WHERE month(date) >= 7 AND low < 0) AS autumn,
         count(*) FILTER (WHERE month(date) < 7) AS spring_days,
         count(*) FILTER (WHERE month(date) >= 7) AS autumn_days
  FROM minima GROUP BY station, state, year
)
SELECT station, state, year, spring AS last_spring_frost, autumn AS first_autumn_frost,
       CASE WHEN spring_days > 0 AND autumn_days > 0 THEN
         CAST(coalesce(autumn - 1, make_date(year, 12, 31)) - coalesce(spring + 1, make_date(year, 1, 1)) + 1
              AS INTEGER) END AS frost_free_days, spring_days, autumn_days
FROM halves WHERE spring IS NOT NULL OR autumn IS NOT NULL""")


def heating_degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Monthly heating and cooling degree days per station against an 18 C
    base, an energy-cost indicator for comparing places to live."""
    return degree_days(curated_observations(spark, root))


HEATING_DEGREE_DAYS_SQL = with_curated("""
SELECT station, state, strftime(date, '%Y%m') AS year_month,
       sum(greatest(180 - tg, 0.0)) / 10.0 AS heating_degree_days,
       sum(greatest(tg - 180, 0.0)) / 10.0 AS cooling_degree_days, count(*) AS tavg_days
FROM (SELECT station, state, date, avg(value) AS tg FROM curated
      WHERE observation = 'TAVG' AND value IS NOT NULL GROUP BY station, state, date)
GROUP BY station, state, strftime(date, '%Y%m')""")


def wet_day_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year, wet days (at least 1 mm) and the mean
    precipitation on them, which separates drizzle climates from storm
    climates with equal totals."""
    return wet_days(curated_observations(spark, root))


WET_DAY_INTENSITY_SQL = with_curated("""
SELECT station, state, strftime(date, '%Y') AS year, count(*) AS prcp_days,
       count(*) FILTER (WHERE p >= 10) AS wet_days,
       sum(p) FILTER (WHERE p >= 10) / 10.0 AS wet_total_mm,
       (sum(p) FILTER (WHERE p >= 10) / CAST(count(*) FILTER (WHERE p >= 10) AS DOUBLE)) / 10.0
         AS mm_per_wet_day
FROM (SELECT station, state, date, avg(value) AS p FROM curated
      WHERE observation = 'PRCP' AND value IS NOT NULL GROUP BY station, state, date)
GROUP BY station, state, strftime(date, '%Y')""")


def wind_chill_days(spark: SparkSession, root: str) -> DataFrame:
    """Per station and winter, days whose wind chill from the lowest minimum
    and the highest gust falls below -27 C (frostbite risk), among the days
    with both measured."""
    return chill_days(curated_observations(spark, root))


WIND_CHILL_DAYS_SQL = with_curated("""
SELECT station, state, season, count(*) AS measured_days,
       count(*) FILTER (WHERE t <= 10 AND v >= 4.8
                        AND 13.12 + 0.6215 * t - 11.37 * pow(v, 0.16) + 0.3965 * t * pow(v, 0.16) < -27)
         AS chill_days
FROM (SELECT station, state,
             CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season,
             min(value) FILTER (WHERE observation = 'TMIN') / 10.0 AS t,
             max(value) FILTER (WHERE observation = 'WSFG') / 10.0 * 3.6 AS v
      FROM curated WHERE observation IN ('TMIN', 'WSFG') AND value IS NOT NULL
      GROUP BY station, state, date)
WHERE t IS NOT NULL AND v IS NOT NULL
GROUP BY station, state, season""")


def complete_daily_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Daily precipitation with the totals of gauges that were emptied after
    several days spread over these, which monthly sums otherwise miss."""
    return precipitation.complete_daily_precipitation(
        curated_observations(spark, root, elements=precipitation.PRECIPITATION))


COMPLETE_DAILY_PRECIPITATION_SQL = "WITH " + STATIONS_SQL + "," + curated_sql(elements=precipitation.PRECIPITATION) + """,
r AS (SELECT DISTINCT station, date, observation, value FROM curated WHERE value IS NOT NULL),
daily AS (SELECT station, date, avg(value) AS mean FROM r WHERE observation = 'PRCP' GROUP BY ALL),
shares AS (
  SELECT t.station, t.date - CAST(i AS INTEGER) AS date, avg(t.value / n.value) AS mean
  FROM r t JOIN r n USING (station, date), range(0, 31) AS days(i)
  WHERE t.observation = 'MDPR' AND t.value >= 0 AND n.observation = 'DAPR' AND n.value BETWEEN 1 AND 31 AND i < n.value
  GROUP BY ALL
)
SELECT station, date, mean AS precipitation, 'daily' AS source FROM daily
UNION ALL SELECT station, date, mean, 'spread' FROM shares ANTI JOIN daily USING (station, date)"""
