"""Ingest jobs and parser queries.

Jobs that the archive workflow runs for their side effects (curated tables,
extracts, exports, archive layouts) write under a fresh folder of the
session's shared checkpoint folder and return what they wrote, read back from
storage, so the result proves the write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationlens import elements as E
from stationlens.functions.columns import blank_to_null, compact_date
from stationlens.operators import aggregates as agg
from stationlens.operators.curate import attach_stations, curate
from stationlens.plans.archive import (
    NUMBER_RE, STATIONS_SQL, curated_observations, curated_sql, load, with_curated,
)
from stationlens.schemas import (
    CURATED, CURATED_COLUMNS, RAW_READINGS, STATION_ATTRIBUTES, with_field,
)
from stationlens.session import run_folder, setting
from stationlens.sinks import exports
from stationlens.sinks.writers import (
    layout_report as files_per_partition, read_archive_parts, read_csv_typed, resplit_csv,
    upsert_keyed, write_csv, write_dimension, write_partitioned,
)
from stationlens.sources.codes import read_countries, read_states
from stationlens.sources.dly import dly_rejects, read_dly_long, read_dly_wide
from stationlens.sources.inventory import read_inventory
from stationlens.sources.readings import FLAGS as FLAG_COLUMNS
from stationlens.sources.stations import parse_stations_delimited as parse_delimited
from stationlens.sources.stations import parse_stations_fixed as parse_fixed
from stationlens.sources.summaries import summaries_long
from stationlens.sources.tables import read_curated, read_table, register_tables as register


# --------------------------------------------------------------- curation

@dataclass
class Curation:
    """What the curation job wrote."""
    observations_path: str
    stations_path: str
    rejects_path: str
    rejected_lines: int
    duplicate_keys: DataFrame


def run_curation(spark: SparkSession, readings: DataFrame, station_lines: DataFrame, out: str,
                 mode: str = "overwrite", country: str = E.DEFAULT_COUNTRY, elements=E.CURATED,
                 first_year: int = 1900, last_year: int = 2099) -> Curation:
    """The main ingest job.

    Parses the station file (rejected lines are written apart and counted),
    curates the readings and writes ``stations/`` as one small Parquet file
    and ``observations/`` partitioned by observation.  ``duplicate_keys/``
    reports station-day-element keys held by more than one row.  One ``mode``
    governs all outputs, so a rerun with ``overwrite`` replaces them.
    """
    stations, rejects = parse_fixed(station_lines)
    stations_path, obs_path, rejects_path = f"{out}/stations", f"{out}/observations", f"{out}/rejects"
    write_dimension(stations, stations_path, mode)
    rejects.write.mode(mode).parquet(rejects_path)
    rejected = spark.read.parquet(rejects_path).count()
    # The station table is read back from its written copy: parsed once, and
    # its size is then known from storage.
    written_stations = spark.read.parquet(stations_path)
    obs = curate(readings, written_stations, country, elements, first_year, last_year,
                 bound=written_stations)
    write_partitioned(obs, obs_path, by=("observation",), mode=mode, sort=("station", "date"))
    duplicates_path = f"{out}/duplicate_keys"
    agg.duplicate_keys(read_curated(spark, obs_path)).write.mode(mode).parquet(duplicates_path)
    return Curation(obs_path, stations_path, rejects_path, rejected, spark.read.parquet(duplicates_path))


def build_curated(spark: SparkSession, root: str) -> DataFrame:
    """Main ingest: writes stations and observations, returns the curated
    observations read back from storage."""
    out = run_folder(spark, "build_curated")
    result = run_curation(spark, load(spark, root, "readings"), load(spark, root, "station_lines"),
                          out)
    return read_curated(spark, result.observations_path)


BUILD_CURATED_SQL = with_curated("SELECT * FROM curated")


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Curates the archive and exposes ``observations`` and ``stations`` to
    SQL; returns the row count SQL sees for each."""
    out = run_folder(spark, "register_tables")
    result = run_curation(spark, load(spark, root, "readings"), load(spark, root, "station_lines"),
                          out)
    return register(spark, result.observations_path, result.stations_path)


REGISTER_TABLES_SQL = with_curated("""
SELECT 'observations' AS table_name, count(*) AS row_count FROM curated
UNION ALL SELECT 'stations' AS table_name, count(*) AS row_count FROM stations""")


def layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the curated observations in three layouts (rebalanced by
    element, 12 round-robin tasks, no repartition) and reports file count and
    bytes per element partition of each."""
    obs = curated_observations(spark, root)
    out = run_folder(spark, "layout_report")
    reports = []
    for name, kwargs in (("rebalance", {}), ("repartition_12", {"n": 12}),
                         ("none", {"how": "none"})):
        path = f"{out}/{name}"
        # Without open files for all elements a task would sort its rows first,
        # and the tasks of the last two layouts grow with the archive.
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", len(E.CURATED)):
            write_partitioned(obs, path, by=("observation",), **kwargs)
        reports.append(files_per_partition(spark, path).withColumn("layout", F.lit(name)))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report.select("layout", "partition", "files", "bytes")


# -------------------------------------------------------- typed readings

def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with parsed dates and NULL for blank flags; rows with an
    unreadable date go to a quarantine table exactly as delivered.

    Only the few unreadable rows are written; typed rows come straight from
    the raw table.
    """
    raw = load(spark, root, "readings")
    parsed = compact_date("date")
    raw.where(parsed.isNull()).write.parquet(f"{run_folder(spark, 'typed_readings')}/quarantine")
    return raw.where(parsed.isNotNull()).select(
        *[parsed.alias(c) if c == "date" else blank_to_null(c).alias(c) if c in FLAG_COLUMNS else F.col(c)
          for c in RAW_READINGS.fieldNames()])


def _blank_null(c: str) -> str:
    return rf"CASE WHEN regexp_full_match({c}, '\s*') THEN NULL ELSE {c} END AS {c}"


TYPED_READINGS_SQL = f"""
SELECT station, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, observation, value,
       {_blank_null('mflag')}, {_blank_null('qflag')}, {_blank_null('sflag')}, {_blank_null('obstime')}
FROM readings
WHERE regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL"""


# ---------------------------------------------------------------- parsers

def parse_stations_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The station file cut at fixed columns (rejects left aside)."""
    return parse_fixed(load(spark, root, "station_lines"))[0]


PARSE_STATIONS_FIXED_SQL = "WITH " + STATIONS_SQL + "\nSELECT * FROM stations"


def parse_stations_delimited(spark: SparkSession, root: str) -> DataFrame:
    """The station file tokenized on runs of spaces (rejects left aside)."""
    return parse_delimited(load(spark, root, "station_lines"))[0]


_NUM = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_DELIM = (rf"^\s*([^\s]{{11}}) +({_NUM}) +({_NUM}) +({_NUM}) +([^\s]{{2}}) +"
          r"([^\s].*?)(?:  .*)?$")

PARSE_STATIONS_DELIMITED_SQL = f"""
SELECT DISTINCT regexp_extract(line, '{_DELIM}', 1) AS station,
       CAST(regexp_extract(line, '{_DELIM}', 2) AS DOUBLE) AS latitude,
       CAST(regexp_extract(line, '{_DELIM}', 3) AS DOUBLE) AS longitude,
       CAST(regexp_extract(line, '{_DELIM}', 4) AS DOUBLE) AS elevation,
       regexp_extract(line, '{_DELIM}', 5) AS state,
       trim(regexp_extract(line, '{_DELIM}', 6)) AS station_name
FROM station_lines WHERE regexp_matches(line, '{_DELIM}')"""


def parse_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country codes and names."""
    return read_countries(load(spark, root, "country_lines"))


PARSE_COUNTRIES_SQL = """
SELECT DISTINCT substr(line, 1, 2) AS code, trim(substr(line, 4)) AS name
FROM country_lines WHERE length(line) >= 4 AND trim(line) <> ''"""


def parse_states(spark: SparkSession, root: str) -> DataFrame:
    """State and province codes and names."""
    return read_states(load(spark, root, "state_lines"))


PARSE_STATES_SQL = """
SELECT DISTINCT substr(line, 1, 2) AS code, trim(substr(line, 4)) AS name
FROM state_lines WHERE length(line) >= 4"""


def parse_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The element inventory as typed rows."""
    return read_inventory(load(spark, root, "inventory_lines"))


PARSE_INVENTORY_SQL = f"""
SELECT DISTINCT f[1] AS station, CAST(f[2] AS DOUBLE) AS latitude, CAST(f[3] AS DOUBLE) AS longitude,
       f[4] AS element, CAST(f[5] AS INTEGER) AS first_year, CAST(f[6] AS INTEGER) AS last_year
FROM (SELECT regexp_split_to_array(trim(line), ' +') AS f FROM inventory_lines)
WHERE len(f) = 6 AND regexp_full_match(f[2], '{NUMBER_RE}') AND regexp_full_match(f[3], '{NUMBER_RE}')
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
  AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL"""


def dly_wide(spark: SparkSession, root: str) -> DataFrame:
    """Month records as one row of 31 day slots each."""
    return read_dly_wide(load(spark, root, "dly_lines"))


def _flag_sql(offset: int) -> str:
    return (f"CASE WHEN trim(substr(line, {offset} + 8 * d, 1)) = '' THEN NULL "
            f"ELSE substr(line, {offset} + 8 * d, 1) END")


DLY_WIDE_SQL = f"""
SELECT substr(line, 1, 11) AS station, TRY_CAST(substr(line, 12, 4) AS INTEGER) AS year,
       TRY_CAST(substr(line, 16, 2) AS INTEGER) AS month, substr(line, 18, 4) AS element,
       list_transform(range(0, 31), lambda d: {{
         'value': TRY_CAST(trim(substr(line, 22 + 8 * d, 5)) AS INTEGER),
         'mflag': {_flag_sql(27)}, 'qflag': {_flag_sql(28)}, 'sflag': {_flag_sql(29)}
       }}) AS days
FROM dly_lines WHERE length(line) = 269"""

DLY_SLOTS_SQL = f"""
dly_slots AS (
  SELECT substr(line, 1, 11) AS station, substr(line, 12, 4) AS y, substr(line, 16, 2) AS m,
         substr(line, 18, 4) AS element, d,
         TRY_CAST(trim(substr(line, 22 + 8 * d, 5)) AS INTEGER) AS value,
         {_flag_sql(27)} AS mflag, {_flag_sql(28)} AS qflag, {_flag_sql(29)} AS sflag
  FROM dly_lines, range(0, 31) AS t(d)
  WHERE length(line) = 269 AND regexp_full_match(substr(line, 12, 4), '[0-9]{{4}}')
    AND regexp_full_match(substr(line, 16, 2), '[0-9]{{2}}')
),
dly_days AS (
  SELECT station, CAST(try_strptime(y || m || lpad(CAST(d + 1 AS VARCHAR), 2, '0'), '%Y%m%d') AS DATE) AS date,
         element, value, mflag, qflag, sflag
  FROM dly_slots WHERE value <> -9999
)"""


def dly_long(spark: SparkSession, root: str) -> DataFrame:
    """Month records unpivoted to one row per recorded day."""
    return read_dly_long(load(spark, root, "dly_lines"))


DLY_LONG_SQL = "WITH " + DLY_SLOTS_SQL + """
SELECT station, date, element, value, mflag, qflag, sflag FROM dly_days WHERE date IS NOT NULL"""


def ingest_dly(spark: SparkSession, root: str) -> DataFrame:
    """Month records to daily readings of all countries with flags and
    station attributes; malformed lines go to a rejects table with their
    counts."""
    lines = load(spark, root, "dly_lines")
    out = run_folder(spark, "ingest_dly")
    dly_rejects(lines).groupBy("line").count().write.parquet(f"{out}/rejects")
    days = read_dly_long(lines).withColumnRenamed("element", "observation")
    station_lines = load(spark, root, "station_lines")
    stations = parse_fixed(station_lines)[0]
    joined = attach_stations(days.repartition("station", "date").dropDuplicates(), stations,
                             bound=station_lines)
    return joined.select("station", "date", "observation", "value", "mflag", "qflag", "sflag",
                         *STATION_ATTRIBUTES)


INGEST_DLY_SQL = "WITH " + STATIONS_SQL + "," + DLY_SLOTS_SQL + """
SELECT DISTINCT d.station, d.date, d.element AS observation, d.value, d.mflag, d.qflag, d.sflag,
       s.latitude, s.longitude, s.elevation, s.state, s.station_name
FROM dly_days d JOIN stations s ON d.station = s.station WHERE d.date IS NOT NULL"""


def daily_summaries_long(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily-summary rows typed and unpivoted to long readings."""
    return summaries_long(load(spark, root, "daily_summaries"))


def _summary_sql(e: str) -> str:
    a = f"string_split({e}_attributes, ',')"
    def flag(i):
        return f"CASE WHEN {a}[{i}] = '' THEN NULL ELSE {a}[{i}] END"
    return f"""
  SELECT station, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, '{e.upper()}' AS observation,
         TRY_CAST(trim({e}) AS INTEGER) AS value, {flag(1)} AS mflag, {flag(2)} AS qflag,
         {flag(3)} AS sflag, {flag(4)} AS obstime,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
         CAST(elevation AS DOUBLE) AS elevation
  FROM (SELECT DISTINCT * FROM daily_summaries)
  WHERE {e} IS NOT NULL AND regexp_full_match(trim({e}), '[+-]?[0-9]+')
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"""


DAILY_SUMMARIES_LONG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _summary_sql(e) for e in E.SUMMARY_ELEMENTS) + ") WHERE date IS NOT NULL AND value IS NOT NULL"


# ---------------------------------------------------------------- extracts

def archive_rows(raw: DataFrame, country: str = E.DEFAULT_COUNTRY) -> DataFrame:
    """One country's raw rows, unchanged, with ``year`` = the first four
    characters of the date text."""
    return raw.where(F.col("station").startswith(country)).withColumn(
        "year", F.substring("date", 1, 4))


def archive_by_year(spark: SparkSession, root: str, country: str = E.DEFAULT_COUNTRY) -> DataFrame:
    """Stores one country's raw readings as Parquet partitioned by year and
    returns them read back."""
    path = run_folder(spark, "archive_by_year")
    write_partitioned(archive_rows(load(spark, root, "readings"), country), path, by=("year",),
                      sort=("station", "date"))
    schema = with_field(RAW_READINGS, "year", StringType())
    return read_table(spark, path, schema).select(*schema.fieldNames())


ARCHIVE_BY_YEAR_SQL = """
SELECT station, date, observation, value, mflag, qflag, sflag, obstime, substr(date, 1, 4) AS year
FROM readings WHERE starts_with(station, 'CA')"""


EXTRACT_SCHEMA_COLUMNS = CURATED_COLUMNS


#: Shuffled bytes that a task sorts and writes.  Station attributes repeat, so
#: the rows take some ten times as much in memory.
EXTRACT_TASK = "16m"


def _extract(spark: SparkSession, root: str, job: str, quality: str, keep=()) -> DataFrame:
    obs = curated_observations(spark, root, elements=None, first_year=None, last_year=None,
                               quality=quality, keep=keep)
    path = run_folder(spark, job)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", EXTRACT_TASK):
        write_partitioned(obs, path, by=("state", "observation"), sort=("station", "date"))
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast(CURATED[c].dataType if c in CURATED.fieldNames()
                                       else "string").alias(c) for c in obs.columns])


def build_regional_extract(spark: SparkSession, root: str) -> DataFrame:
    """All quality-passed Canadian readings of every element and year with
    station attributes, written partitioned by state and element."""
    return _extract(spark, root, "build_regional_extract", "passed")


BUILD_REGIONAL_EXTRACT_SQL = "WITH " + STATIONS_SQL + "," + curated_sql(
    elements=None, first_year=None, last_year=None) + "\nSELECT * FROM curated"


def flagged_readings_extract(spark: SparkSession, root: str) -> DataFrame:
    """Canadian readings that failed a quality check, with their flag and
    station attributes, written partitioned by state and element."""
    return _extract(spark, root, "flagged_readings_extract", "flagged", keep=("qflag",))


FLAGGED_READINGS_EXTRACT_SQL = "WITH " + STATIONS_SQL + "," + curated_sql(
    elements=None, first_year=None, last_year=None, quality="flagged", keep=("qflag",)) + \
    "\nSELECT * FROM curated"


def export_keyed_by_element(spark: SparkSession, root: str) -> DataFrame:
    """Gust, thunder and mean-temperature readings as one keyed table per
    element with decimal numbers; returns the exported rows read back."""
    path = run_folder(spark, "export_keyed_by_element")
    exports.export_by_element(curated_observations(spark, root), path, E.EXPORTED)
    return spark.read.parquet(path).select(*exports.EXPORT_COLUMNS)


def csv_export_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Curated observations as CSV with a header, partitioned by state and
    element; returns the files read back with the curated types."""
    path = run_folder(spark, "csv_export_by_state")
    write_csv(curated_observations(spark, root), path, by=("state", "observation"))
    return read_csv_typed(spark, path, CURATED).select(*CURATED_COLUMNS)


CSV_EXPORT_BY_STATE_SQL = BUILD_CURATED_SQL


def resplit_archive(spark: SparkSession, root: str, max_records: int = 1_000_000) -> DataFrame:
    """Rewrites the raw archive as gzip CSV parts of at most ``max_records``
    rows by year; returns the parts read back with the archive schema."""
    path = run_folder(spark, "resplit_archive")
    resplit_csv(load(spark, root, "readings"), path, max_records)
    schema = with_field(RAW_READINGS, "year", StringType())
    return read_archive_parts(spark, path, schema).select(*schema.fieldNames())


RESPLIT_ARCHIVE_SQL = """
SELECT NULLIF(station, '') AS station, NULLIF(date, '') AS date, NULLIF(observation, '') AS observation,
       value, NULLIF(mflag, '') AS mflag, NULLIF(qflag, '') AS qflag, NULLIF(sflag, '') AS sflag,
       NULLIF(obstime, '') AS obstime, NULLIF(substr(date, 1, 4), '') AS year
FROM readings"""


def deduplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts before and after dropping exact repeats from the readings and
    the station file; the deduplicated copies are written for later use."""
    out = run_folder(spark, "deduplicate_report")
    reports = []
    for name in ("readings", "station_lines"):
        reports.append(agg.deduplicate(load(spark, root, name), f"{out}/{name}", name)[1])
    return reports[0].unionByName(reports[1])


DEDUPLICATE_REPORT_SQL = """
SELECT 'readings' AS table_name, (SELECT count(*) FROM readings) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS rows_after
UNION ALL
SELECT 'station_lines', (SELECT count(*) FROM station_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM station_lines))"""


# ---------------------------------------------------------------- fixes

def accepted_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Corrections passing the curation filters and station join, with their
    delivery time."""
    lines = load(spark, root, "station_lines")
    return curate(load(spark, root, "reading_fixes"), parse_fixed(lines)[0],
                  keep=("delivered_at",), bound=lines)


def latest_fixes(fixes: DataFrame, key=("station", "date", "observation")) -> DataFrame:
    """Per key, the fix with the latest delivery.  Equal delivery times are
    broken by the larger value (NULL last), so every run, batch or
    streaming, picks the same fix."""
    payload = [c for c in fixes.columns if c not in key and c != "delivered_at"]
    order = F.struct("delivered_at", "value")
    return (
        fixes.groupBy(*key)
        .agg(F.max_by(F.struct(*payload), order).alias("_fix"),
             F.max("delivered_at").alias("delivered_at"))
        .select(*key, *[F.col(f"_fix.{c}").alias(c) for c in payload], "delivered_at")
    )


def apply_fixes(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """Upserts the latest fix of each key into the stored rows."""
    winners = latest_fixes(fixes).drop("delivered_at")
    return upsert_keyed(stored.select(*CURATED_COLUMNS), winners.select(*CURATED_COLUMNS),
                        ("station", "date", "observation"))


def apply_reading_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Curated observations with later corrections applied, written to a new
    table location (the stored table is never touched) and read back."""
    merged = apply_fixes(curated_observations(spark, root), accepted_fixes(spark, root))
    path = run_folder(spark, "apply_reading_fixes")
    write_partitioned(merged, path, by=("observation",), sort=("station", "date"))
    return read_curated(spark, path)


APPLY_READING_FIXES_SQL = "WITH " + STATIONS_SQL + "," + curated_sql() + "," + curated_sql(
    keep=("delivered_at",), name="fixes", source="reading_fixes") + """,
winners AS (
  SELECT station, date, observation, value FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, observation
                                 ORDER BY delivered_at DESC, value DESC NULLS LAST) AS rn
    FROM fixes) WHERE rn = 1
)
SELECT c.* FROM curated c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.station = c.station AND w.date = c.date
                  AND w.observation = c.observation)
UNION ALL
SELECT w.station, w.date, w.observation, w.value, s.latitude, s.longitude, s.elevation, s.state,
       s.station_name
FROM winners w JOIN stations s ON w.station = s.station"""
