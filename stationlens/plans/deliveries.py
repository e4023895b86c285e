"""Merging all deliveries of an archive into one, and bringing marts up to date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.functions.columns import compact_date
from stationlens.operators import deliveries, history, marts
from stationlens.operators.joins import bounded_broadcast
from stationlens.plans.archive import STATIONS_SQL, curated_observations, curated_sql, load
from stationlens.plans.ingest import (APPLY_READING_FIXES_SQL, DAILY_SUMMARIES_LONG_SQL, DLY_SLOTS_SQL, accepted_fixes, apply_fixes,
                                      latest_fixes)
from stationlens.session import run_folder
from stationlens.sinks.writers import write_partitioned
from stationlens.sources.dly import read_dly_long
from stationlens.sources.summaries import summaries_long

_MERGED = "station string, date date, value int, source string, n_sources int, agrees boolean, observation string"


@dataclass(frozen=True)
class MergedArchive:
    """Where a merge wrote its tables."""

    #: One value for each station, day and element; partitioned by element.
    readings_path: str
    #: Keys without a value, since their most trusted source holds several:
    #: a row for each of these.
    conflicts_path: str
    #: Rows whose date can't be read, as delivered, partitioned by source.
    quarantine_path: str


def run_merge(spark: SparkSession, readings: DataFrame, fixes: DataFrame, dly_lines: DataFrame,
              summaries: DataFrame, out: str) -> MergedArchive:
    """Merges corrections, yearly readings, month records and daily summaries,
    trusted in this order, into new tables under ``out``."""
    dated = {name: raw.withColumn("_day", compact_date("date")) for name, raw in (("fixes", fixes), ("readings", readings))}
    unreadable = [rows.where("_day is null").drop("_day").withColumn("source", F.lit(name)) for name, rows in dated.items()]
    unreadable[0].unionByName(unreadable[1], allowMissingColumns=True).write.partitionBy("source").parquet(f"{out}/quarantine")

    typed = {name: deliveries.counting(rows.drop("date").withColumnRenamed("_day", "date")) for name, rows in dated.items()}
    sources = {
        "fixes": deliveries.latest_deliveries(typed["fixes"]),
        "readings": typed["readings"],
        "dly": deliveries.counting(read_dly_long(dly_lines).withColumnRenamed("element", "observation")),
        "summaries": deliveries.counting(summaries_long(summaries)),
    }
    # One write holds decided keys and conflicts, each in folders of its own.
    write_partitioned(deliveries.decide(sources), f"{out}/keys", by=("conflict", "observation"), mode="error",
                      sort=("station", "date"))
    undecided = (spark.read.schema(_MERGED + ", conflict boolean").parquet(f"{out}/keys")
                 .where("conflict").select(*deliveries.KEY, "source"))
    # Conflicts are few as a rule, and then no source is shuffled for them.
    values = deliveries.labelled(sources).join(bounded_broadcast(undecided), [*deliveries.KEY, "source"], "left_semi").distinct()
    values.write.parquet(f"{out}/conflicts")
    return MergedArchive(f"{out}/keys/conflict=false", f"{out}/conflicts", f"{out}/quarantine")


def merge_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The merged archive: a single quality-passed value for each station, day
    and element, with its source and whether all sources agree.

    Users who only need one archive don't have to choose among the formats,
    and see where these contradict each other.
    """
    merged = run_merge(spark, *(load(spark, root, name) for name in ("readings", "reading_fixes", "dly_lines", "daily_summaries")),
                       run_folder(spark, "merge_deliveries"))
    return spark.read.schema(_MERGED).parquet(merged.readings_path).select(
        *deliveries.KEY, "value", "source", "n_sources", "agrees")


_PASSED = r"value IS NOT NULL AND (qflag IS NULL OR regexp_full_match(qflag, '\s*'))"
_DATED = r"regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL"

MERGE_DELIVERIES_SQL = f"""WITH {DLY_SLOTS_SQL},
rows AS (
  SELECT station, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, observation, value, 1 AS trust, 'fixes' AS source
  FROM (SELECT *, rank() OVER (PARTITION BY station, date, observation ORDER BY delivered_at DESC) AS nth
        FROM reading_fixes WHERE {_PASSED} AND {_DATED}) WHERE nth = 1
  UNION ALL SELECT station, CAST(strptime(date, '%Y%m%d') AS DATE), observation, value, 2, 'readings'
  FROM readings WHERE {_PASSED} AND {_DATED}
  UNION ALL SELECT station, date, element, value, 3, 'dly' FROM dly_days WHERE date IS NOT NULL AND {_PASSED}
  UNION ALL SELECT station, date, observation, value, 4, 'summaries' FROM ({DAILY_SUMMARIES_LONG_SQL}) WHERE {_PASSED}
),
best AS (SELECT *, min(trust) OVER (PARTITION BY station, date, observation) AS least FROM rows)
SELECT station, date, observation, min(value) FILTER (WHERE trust = least) AS value,
       min(source) FILTER (WHERE trust = least) AS source, CAST(count(DISTINCT source) AS INTEGER) AS n_sources,
       count(DISTINCT value) = 1 AS agrees
FROM best GROUP BY station, date, observation
HAVING count(DISTINCT value) FILTER (WHERE trust = least) = 1"""


def run_refresh(spark: SparkSession, stored_path: str, obs: DataFrame, fixes: DataFrame, out: str) -> str:
    """Applies a delivery of ``fixes`` to the marts at ``stored_path`` and
    writes them to ``out`` for the next one; returns ``out``.

    ``obs`` are the observations that the delivery corrects.
    """
    stored = spark.read.parquet(stored_path).drop("touched")
    marts.refresh_marts(stored, apply_fixes(obs, fixes), latest_fixes(fixes)).write.parquet(out)
    return out


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """The station, province and latitude marts after a delivery of
    corrections; only the months that it touches are computed again."""
    out = run_folder(spark, "refresh_marts")
    obs = curated_observations(spark, root)
    marts.combined_marts(obs).write.parquet(f"{out}/stored")
    return spark.read.parquet(run_refresh(spark, f"{out}/stored", obs, accepted_fixes(spark, root), f"{out}/refreshed"))


_MAIN = "observation IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNWD', 'WSFG')"
_AREAS = """(SELECT 'station' AS mart, station AS area, * FROM {0} UNION ALL SELECT 'state', state, * FROM {0}
   UNION ALL SELECT 'latitude', CAST(CAST(floor(latitude) AS INTEGER) AS VARCHAR), * FROM {0})"""

REFRESH_MARTS_SQL = f"""WITH changed AS ({APPLY_READING_FIXES_SQL}),
delivered AS (WITH {STATIONS_SQL}, {curated_sql(name="fixes", source="reading_fixes")} SELECT * FROM fixes),
touched AS (SELECT DISTINCT mart, area, strftime(date, '%Y%m') AS year_month FROM {_AREAS.format("delivered")} WHERE {_MAIN}),
marts AS (
  SELECT mart, area, strftime(date, '%Y%m') AS year_month, avg(value) FILTER (WHERE observation = 'TMAX') AS tmax,
         avg(value) FILTER (WHERE observation = 'TMIN') AS tmin, avg(value) FILTER (WHERE observation = 'TAVG') AS tavg,
         avg(value) FILTER (WHERE observation = 'PRCP') AS prcp, avg(value) FILTER (WHERE observation = 'SNWD') AS snwd,
         avg(value) FILTER (WHERE observation = 'WSFG') AS wsfg
  FROM {_AREAS.format("changed")} WHERE {_MAIN} GROUP BY ALL
)
SELECT m.*, t.mart IS NOT NULL AS touched FROM marts m LEFT JOIN touched t
ON t.mart = m.mart AND t.area IS NOT DISTINCT FROM m.area AND t.year_month = m.year_month"""


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each curated reading with the time it was valid, so
    that an earlier report can be computed again after corrections.  The
    history is written as a table and read back."""
    path = run_folder(spark, "reading_history")
    versions = history.reading_history(curated_observations(spark, root), accepted_fixes(spark, root))
    write_partitioned(versions, path, mode="error", sort=("station", "date"))
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


READING_HISTORY_SQL = "WITH " + STATIONS_SQL + "," + curated_sql() + "," + curated_sql(
    keep=("delivered_at",), name="fixes", source="reading_fixes") + """,
versions AS (SELECT station, date, observation, max(value) AS value, delivered_at AS t FROM fixes GROUP BY ALL)
SELECT station, date, observation, value, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(t) FROM versions v WHERE v.station = c.station AND v.date = c.date AND v.observation = c.observation) AS valid_to
FROM curated c
UNION ALL
SELECT station, date, observation, value, t, lead(t) OVER (PARTITION BY station, date, observation ORDER BY t) FROM versions"""
