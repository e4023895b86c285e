"""Long-term climate of an archive: doubtful readings, change, terrain, storms."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.elements import DEFAULT_COUNTRY
from stationlens.operators import breaks, climate, neighbours, twins
from stationlens.plans.analytics import with_curated
from stationlens.plans.archive import STATIONS_SQL, curated_observations, curated_sql, stations
from stationlens.session import run_folder
from stationlens.sinks.writers import write_partitioned


def set_suspects_apart(obs: DataFrame, out: str) -> tuple[DataFrame, str]:
    """The suspect readings of ``obs``, stored under ``out``, and the path of a
    copy of ``obs`` without them."""
    climate.suspect_readings(obs).write.parquet(f"{out}/suspects")
    suspects = obs.sparkSession.read.parquet(f"{out}/suspects")
    trusted = write_partitioned(climate.without_readings(obs, suspects), f"{out}/observations", mode="error",
                                sort=("station", "date"))
    return suspects, trusted


def suspect_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings that are impossible or far outside the station's own
    climate, which the delivered quality flags missed."""
    return set_suspects_apart(curated_observations(spark, root), run_folder(spark, "suspect_readings"))[0]


SUSPECT_READINGS_SQL = with_curated("""
, r AS (SELECT station, date, observation, value FROM curated WHERE value IS NOT NULL),
pairs AS (
  SELECT a.station, a.date, a.value AS high, b.value AS low FROM r a JOIN r b USING (station, date)
  WHERE a.observation = 'TMAX' AND b.observation = 'TMIN' AND a.value < b.value
),
t AS (SELECT *, month(date) AS m FROM r WHERE observation IN ('TMAX', 'TMIN', 'TAVG')),
mid AS (SELECT station, observation, m, median(value) AS mid, count(*) AS n FROM t GROUP BY ALL),
dev AS (SELECT station, observation, m, median(abs(value - mid)) AS s FROM t JOIN mid USING (station, observation, m) GROUP BY ALL)
SELECT station, date, 'TMAX' AS observation, high AS value, 'order' AS failed_check FROM pairs
UNION SELECT station, date, 'TMIN', low, 'order' FROM pairs
UNION SELECT station, date, observation, value, 'sign' FROM r WHERE value < 0 AND observation NOT IN ('TMAX', 'TMIN', 'TAVG')
UNION SELECT station, date, observation, value, 'outlier' FROM t JOIN mid USING (station, observation, m)
  JOIN dev USING (station, observation, m) WHERE n >= 30 AND s > 0 AND abs(value - mid) > 9 * s""")


def climate_departures(spark: SparkSession, root: str) -> DataFrame:
    """Each province's yearly departure from its stations' 1991-2020 normals,
    which tells a changing climate from a changing network."""
    return climate.climate_departures(curated_observations(spark, root))


CLIMATE_DEPARTURES_SQL = with_curated("""
, monthly AS (
  SELECT station, state, observation, year(date) AS y, month(date) AS m, avg(value) AS mean FROM curated
  WHERE value IS NOT NULL AND state IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG') GROUP BY ALL
),
normals AS (
  SELECT station, observation, m, avg(mean) AS normal FROM monthly WHERE y BETWEEN 1991 AND 2020 GROUP BY ALL HAVING count(*) >= 10
),
d AS (SELECT state, observation, y, m, station, mean - normal AS d FROM monthly JOIN normals USING (station, observation, m)),
by_month AS (SELECT state, observation, y, m, avg(d) AS d FROM d GROUP BY ALL)
SELECT state, observation, CAST(y AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
       (SELECT count(DISTINCT station) FROM d WHERE d.state = b.state AND d.observation = b.observation AND d.y = b.y) AS stations,
       avg(d) AS departure
FROM by_month b GROUP BY state, observation, y""")


def terrain_gradients(spark: SparkSession, root: str) -> DataFrame:
    """How climate changes northward, eastward and uphill, to judge places
    without a station."""
    return climate.terrain_gradients(curated_observations(spark, root))


def storm_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each province's storms with their extent, strength and snowfall, since
    disasters count against a place."""
    return climate.storm_episodes(curated_observations(spark, root), folder=run_folder(spark, "storm_episodes"))


STORM_EPISODES_SQL = with_curated("""
, hit AS (SELECT DISTINCT state, station, date FROM curated WHERE observation = 'WSFG' AND value >= 250 AND state IS NOT NULL),
starts AS (
  SELECT state, date, NOT EXISTS (SELECT 1 FROM hit p WHERE p.state = h.state AND p.date = h.date - 1) AS new
  FROM (SELECT DISTINCT state, date FROM hit) h
),
runs AS (SELECT state, date, sum(CAST(new AS INTEGER)) OVER (PARTITION BY state ORDER BY date) AS run FROM starts)
SELECT r.state, min(r.date) AS first_day, max(r.date) AS last_day, CAST(max(r.date) - min(r.date) + 1 AS INTEGER) AS days,
       count(DISTINCT h.station) AS stations, max(value) FILTER (WHERE observation = 'WSFG') AS peak_gust,
       max(value) FILTER (WHERE observation = 'SNOW') AS max_snowfall,
       max(value) FILTER (WHERE observation = 'PRCP') AS max_precipitation,
       coalesce(max(value) FILTER (WHERE observation = 'SNOW') > 0, false) AS blizzard
FROM runs r JOIN hit h ON h.state = r.state AND h.date = r.date
JOIN curated c ON c.state = h.state AND c.station = h.station AND c.date = h.date
GROUP BY r.state, r.run""")


def shelter_design_loads(spark: SparkSession, root: str) -> DataFrame:
    """The snow depth, gust and daily precipitation that a shelter at each
    station must stand once in 50 years."""
    return climate.design_loads(curated_observations(spark, root))


SHELTER_DESIGN_LOADS_SQL = with_curated("""
, annual AS (
  SELECT station, observation, year(date) AS y, max(value) AS top, min(station_name) AS station_name, min(state) AS state,
         min(latitude) AS latitude, min(longitude) AS longitude
  FROM curated WHERE value IS NOT NULL AND observation IN ('SNWD', 'WSFG', 'PRCP') GROUP BY ALL
)
SELECT station, min(station_name) AS station_name, min(state) AS state, min(latitude) AS latitude, min(longitude) AS longitude,
       observation, CAST(count(*) AS INTEGER) AS years, max(top) AS highest, avg(top) + 2.592276 * stddev_samp(top) AS design_value
FROM annual GROUP BY station, observation HAVING count(*) >= 10""")


def neighbour_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of missing monthly means from the three nearest stations, so
    that a map has no holes where a station lacks snow or wind."""
    out = run_folder(spark, "neighbour_estimates")

    def store(rows: DataFrame) -> DataFrame:
        path = f"{out}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    return neighbours.neighbour_estimates(curated_observations(spark, root), store)


NEIGHBOUR_ESTIMATES_SQL = with_curated("""
, places AS (SELECT station, min(latitude) AS la, min(longitude) AS lo FROM curated GROUP BY station),
present AS (SELECT DISTINCT station, strftime(date, '%Y%m') AS m FROM curated WHERE observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG')),
known AS (
  SELECT station, strftime(date, '%Y%m') AS m, observation AS o, avg(value) AS v FROM curated
  WHERE value IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG') GROUP BY ALL
),
distances AS (
  SELECT a.station, b.station AS other, 2 * 6371 * asin(least(1, sqrt(sin(radians(b.la - a.la) / 2) ** 2
           + cos(radians(a.la)) * cos(radians(b.la)) * sin(radians(b.lo - a.lo) / 2) ** 2))) AS km
  FROM places a JOIN places b ON a.station <> b.station
),
near AS (
  SELECT p.station, p.m, k.o, k.v, d.km FROM present p JOIN distances d USING (station) JOIN known k ON k.station = d.other AND k.m = p.m
  QUALIFY row_number() OVER (PARTITION BY p.station, p.m, k.o ORDER BY d.km, d.other) <= 3
),
estimates AS (SELECT station, m, o, avg(v) AS estimate, CAST(count(*) AS INTEGER) AS n, min(km) AS km FROM near GROUP BY ALL),
errors AS (SELECT o, avg(abs(estimate - v)) AS e FROM estimates JOIN known USING (station, m, o) GROUP BY o)
SELECT station, m AS year_month, o AS observation, estimate, n AS neighbours, km AS nearest_km, e AS typical_error
FROM estimates LEFT JOIN errors USING (o) ANTI JOIN known USING (station, m, o)""")


def series_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of each station's series between jumps that its province
    doesn't share, as after a move; trends only hold within one."""
    return breaks.series_breaks(curated_observations(spark, root))


def climate_twins(spark: SparkSession, root: str) -> DataFrame:
    """For each station abroad the three Canadian ones whose climate is most
    alike, so that newcomers can be offered places like home."""
    rows = curated_observations(spark, root, country=None, elements=twins.PROFILE_ELEMENTS, first_year=None, last_year=None)
    path = f"{run_folder(spark, 'climate_twins')}/profiles"
    twins.climate_profiles(rows).write.parquet(path)
    profiles = spark.read.parquet(path)
    here = F.col("station").startswith(DEFAULT_COUNTRY)
    found = twins.nearest_profiles(profiles.where(~here), profiles.where(here), twins.profile_spreads(profiles))
    named = stations(spark, root).select(F.col("station").alias("twin_station"), F.col("station_name").alias("twin_name"),
                                         F.col("state").alias("twin_state"))
    return found.join(named, "twin_station").select(
        "station", F.substring("station", 1, 2).alias("country"), "twin_rank", "twin_station", "twin_name", "twin_state", "distance")


CLIMATE_TWINS_SQL = "WITH " + STATIONS_SQL + "," + curated_sql(
    country="", elements=twins.PROFILE_ELEMENTS, first_year=None, last_year=None) + """,
means AS (SELECT station, observation AS o, month(date) AS m, avg(value) AS mean FROM curated WHERE value IS NOT NULL GROUP BY ALL),
profiles AS (SELECT *, count(*) OVER (PARTITION BY station) AS n FROM means QUALIFY n = 36),
spreads AS (SELECT o, m, stddev_pop(mean) AS spread FROM profiles GROUP BY o, m HAVING min(mean) < max(mean)),
pairs AS (
  SELECT a.station, b.station AS twin, sqrt(sum(coalesce(((a.mean - b.mean) / spread) ** 2, 0)) / 36) AS distance
  FROM profiles a JOIN profiles b USING (o, m) LEFT JOIN spreads USING (o, m)
  WHERE NOT starts_with(a.station, 'CA') AND starts_with(b.station, 'CA') GROUP BY ALL
)
SELECT p.station, substr(p.station, 1, 2) AS country,
       CAST(row_number() OVER (PARTITION BY p.station ORDER BY distance, twin) AS INTEGER) AS twin_rank,
       twin AS twin_station, s.station_name AS twin_name, s.state AS twin_state, distance
FROM pairs p JOIN stations s ON s.station = twin QUALIFY twin_rank <= 3"""
