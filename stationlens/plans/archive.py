"""Loading an archive folder and deriving the curated observations from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.elements import CURATED, DEFAULT_COUNTRY
from stationlens.operators.curate import curate
from stationlens.plans import store
from stationlens.sinks.writers import write_dimension, write_partitioned
from stationlens.session import table_path
from stationlens.sources.stations import parse_stations_fixed


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A delivered table of the archive folder."""
    return spark.read.parquet(table_path(root, name))


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed stations (fixed-width cut), rejects left aside."""
    return parse_stations_fixed(load(spark, root, "station_lines"))[0]


def derive_curated(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY,
                   elements=CURATED, first_year: int | None = 1900,
                   last_year: int | None = 2099, quality: str | None = "passed",
                   keep=(), readings: str = "readings") -> DataFrame:
    """Curated rows derived lazily from the raw tables; the station file's
    row count bounds the broadcast of the station table."""
    lines = load(spark, root, "station_lines")
    return curate(load(spark, root, readings), parse_stations_fixed(lines)[0], country,
                  elements, first_year, last_year, quality, keep, bound=lines)


def _store_inputs(root: str):
    return [table_path(root, "readings"), table_path(root, "station_lines")]


#: Larger archives (in readings) store each decade by itself.  Up to here an
#: element's rows of all years make a file of some 100 MB at most.
DECADES_FROM = 300_000_000


def _write_store(spark: SparkSession, root: str):
    def build(stations_path: str, observations_path: str) -> None:
        lines = load(spark, root, "station_lines")
        write_dimension(parse_stations_fixed(lines)[0], stations_path)
        written = spark.read.parquet(stations_path)
        readings = load(spark, root, "readings")
        obs = curate(readings, written, bound=written)
        large = readings.count() > DECADES_FROM
        decade = F.year("date") - F.year("date") % 10 if large else F.lit(store.ALL_YEARS)
        write_partitioned(obs.withColumn("decade", decade), observations_path, by=("observation", "decade"),
                          sort=("station", "date"))
    return build


def curated_observations(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY,
                         elements=CURATED, first_year: int | None = 1900,
                         last_year: int | None = 2099, quality: str | None = "passed",
                         keep=(), readings: str = "readings",
                         stored_years: tuple[int, int] | None = None) -> DataFrame:
    """The curated observations of an archive folder: Canadian quality-passed
    readings of the curated elements dated 1900-2099, with station
    attributes, one row per distinct row.

    With the standard curation parameters the rows come from the curated
    store (written once per input version, partitioned by element); set
    ``stationlens.store.enabled`` to ``false`` to derive them on every call.
    Other parameters always derive.

    ``stored_years`` (first, last) leaves out the stored decades without any
    of these years.  It saves reading; callers still filter by date.
    """
    standard = (country == DEFAULT_COUNTRY and tuple(elements or ()) == tuple(CURATED)
                and first_year == 1900 and last_year == 2099 and quality == "passed"
                and not keep and readings == "readings")
    enabled = spark.conf.get("stationlens.store.enabled", "true").lower() == "true"
    if not (standard and enabled):
        return derive_curated(spark, root, country, elements, first_year, last_year, quality,
                              keep, readings)
    obs_path, _ = store.curated_store(spark, _store_inputs(root), _write_store(spark, root),
                                      "curated-v5")
    return store.read_observations(spark, obs_path, stored_years)


def store_folder(spark: SparkSession, root: str) -> str:
    """The curated store folder of an archive (built if absent); artifacts
    derived from the same inputs, such as trained models, live beside it."""
    obs_path, _ = store.curated_store(spark, _store_inputs(root), _write_store(spark, root),
                                      "curated-v5")
    return obs_path.rsplit("/", 1)[0]


# Reference SQL (DuckDB dialect) over the delivered tables, registered as
# views under their table names.  It restates the station cut and the
# curation filters independently of the DataFrame code, for tests.
NUMBER_RE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

STATIONS_SQL = rf"""
station_cut AS (
  SELECT line, substr(line, 1, 11) AS id,
         trim(substr(line, 12, 9)) AS lat_t, trim(substr(line, 21, 10)) AS lon_t,
         trim(substr(line, 31, 7)) AS elev_t, trim(substr(line, 39, 2)) AS state_t,
         trim(substr(line, 42, 31)) AS name_t
  FROM station_lines
),
stations AS (
  SELECT DISTINCT id AS station,
         CAST(lat_t AS DOUBLE) AS latitude, CAST(lon_t AS DOUBLE) AS longitude,
         CASE WHEN regexp_full_match(elev_t, '{NUMBER_RE}') THEN CAST(elev_t AS DOUBLE) END AS elevation,
         CASE WHEN state_t <> '' THEN state_t END AS state,
         name_t AS station_name
  FROM station_cut
  WHERE regexp_full_match(id, '[^\s]{{11}}')
    AND regexp_full_match(lat_t, '{NUMBER_RE}') AND regexp_full_match(lon_t, '{NUMBER_RE}')
)"""


def curated_sql(country: str = "CA", elements=CURATED, first_year: int | None = 1900,
                last_year: int | None = 2099, quality: str | None = "passed",
                keep=(), name: str = "curated", source: str = "readings") -> str:
    """A ``name AS (...)`` CTE of curated rows, to follow :data:`STATIONS_SQL`."""
    conds = ["regexp_full_match(r.date, '[0-9]{8}')",
             "try_strptime(r.date, '%Y%m%d') IS NOT NULL"]
    if country:
        conds.append(f"starts_with(r.station, '{country}')")
    if quality == "passed":
        conds.append(r"(r.qflag IS NULL OR regexp_full_match(r.qflag, '\s*'))")
    elif quality == "flagged":
        conds.append(r"(r.qflag IS NOT NULL AND NOT regexp_full_match(r.qflag, '\s*'))")
    if elements is not None:
        conds.append("r.observation IN (" + ", ".join(f"'{e}'" for e in elements) + ")")
    if first_year is not None:
        conds.append(f"substr(r.date, 1, 4) >= '{first_year:04d}'")
    if last_year is not None:
        conds.append(f"substr(r.date, 1, 4) <= '{last_year:04d}'")
    extra = "".join(f", r.{k}" for k in keep)
    return f"""
{name} AS (
  SELECT DISTINCT r.station, CAST(strptime(r.date, '%Y%m%d') AS DATE) AS date, r.observation,
         r.value{extra}, s.latitude, s.longitude, s.elevation, s.state, s.station_name
  FROM {source} r JOIN stations s ON r.station = s.station
  WHERE {' AND '.join(conds)}
)"""


CURATED_SQL = "WITH " + STATIONS_SQL + "," + curated_sql()


def with_curated(select: str) -> str:
    """Reference SQL of a query over the curated rows."""
    return CURATED_SQL + "\n" + select
