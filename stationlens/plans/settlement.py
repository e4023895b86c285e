"""Where the climate is fit for settling: provinces and single places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlens.operators import settlement
from stationlens.plans.analytics import with_curated
from stationlens.plans.archive import curated_observations


def settlement_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Provinces ranked by wind, snow, precipitation, temperature and frost,
    the first question of people who look for a place to live."""
    return settlement.settlement_ranking(curated_observations(spark, root))


SETTLEMENT_RANKING_SQL = with_curated("""
, months AS (
  SELECT state, strftime(date, '%Y%m') AS m, avg(value) FILTER (WHERE observation = 'WSFG') AS wind,
         avg(value) FILTER (WHERE observation = 'SNWD') AS snow, avg(value) FILTER (WHERE observation = 'PRCP') AS precipitation,
         avg(value) FILTER (WHERE observation = 'TAVG') AS temperature,
         avg(CASE WHEN value >= 0 THEN 1.0 WHEN value < 0 THEN 0.0 END) FILTER (WHERE observation = 'TMIN') AS frost_free_share
  FROM curated WHERE state IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG') GROUP BY ALL
),
means AS (
  SELECT state, avg(wind) AS wind, avg(snow) AS snow, avg(precipitation) AS precipitation, avg(temperature) AS temperature,
         avg(frost_free_share) AS frost_free_share FROM months GROUP BY state
),
bounds AS (
  SELECT min(wind) AS w0, max(wind) AS w1, min(snow) AS s0, max(snow) AS s1, min(precipitation) AS p0, max(precipitation) AS p1,
         min(temperature) AS t0, max(temperature) AS t1, min(frost_free_share) AS f0, max(frost_free_share) AS f1
  FROM means WHERE wind + snow + precipitation + temperature + frost_free_share IS NOT NULL
),
scored AS (
  SELECT means.*, CASE WHEN wind + snow + precipitation + temperature + frost_free_share IS NOT NULL THEN
      0.2 * coalesce((w1 - wind) / nullif(w1 - w0, 0), 1) + 0.2 * coalesce((s1 - snow) / nullif(s1 - s0, 0), 1)
      + 0.2 * coalesce((p1 - precipitation) / nullif(p1 - p0, 0), 1) + 0.2 * coalesce((temperature - t0) / nullif(t1 - t0, 0), 1)
      + 0.2 * coalesce((frost_free_share - f0) / nullif(f1 - f0, 0), 1) END AS score
  FROM means, bounds
)
SELECT a.state, CASE WHEN a.score IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM scored b
         WHERE round(b.score, 9) > round(a.score, 9)) AS INTEGER) END AS settlement_rank, a.score,
       a.wind, a.snow, a.precipitation, a.temperature, a.frost_free_share
FROM scored a ORDER BY settlement_rank NULLS LAST, a.state""")


def settlement_sites(spark: SparkSession, root: str) -> DataFrame:
    """Candidate places for a map: each station's climate, and whether another
    place is better in every respect."""
    return settlement.settlement_sites(curated_observations(spark, root))


SETTLEMENT_SITES_SQL = with_curated("""
, months AS (
  SELECT station, strftime(date, '%Y%m') AS m, min(station_name) AS station_name, min(state) AS state, min(latitude) AS latitude,
         min(longitude) AS longitude, avg(value) FILTER (WHERE observation = 'WSFG') AS w,
         avg(value) FILTER (WHERE observation = 'SNWD') AS s, avg(value) FILTER (WHERE observation = 'PRCP') AS p,
         avg(value) FILTER (WHERE observation = 'TAVG') AS t
  FROM curated WHERE observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG') GROUP BY 1, 2
),
places AS (
  SELECT station, min(station_name) AS station_name, min(state) AS state, min(latitude) AS latitude, min(longitude) AS longitude,
         avg(w) AS wind_mean, min(w) AS wind_min, max(w) AS wind_max, avg(t) AS temperature_mean, min(t) AS temperature_min,
         max(t) AS temperature_max, avg(s) AS snow_mean, avg(p) AS precipitation_mean
  FROM months GROUP BY station
),
r AS (SELECT station, round(wind_mean, 9) AS w, round(temperature_mean, 9) AS t, round(snow_mean, 9) AS s,
             round(precipitation_mean, 9) AS p FROM places)
SELECT places.*, CASE WHEN a.w + a.t + a.s + a.p IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM r b WHERE b.w <= a.w AND b.t >= a.t AND b.s <= a.s AND b.p <= a.p
           AND (b.w < a.w OR b.t > a.t OR b.s < a.s OR b.p < a.p)) END AS unbeaten
FROM places JOIN r a USING (station)""")
