"""Curation: raw readings -> quality-filtered, typed, station-enriched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.elements import CURATED, DEFAULT_COUNTRY
from stationlens.functions.columns import compact_date, is_blank
from stationlens.functions.filters import quality_passed
from stationlens.operators.joins import MAX_BROADCAST_STATIONS, bounded_broadcast
from stationlens.schemas import STATION_ATTRIBUTES


def select_readings(raw: DataFrame, country: str | None = DEFAULT_COUNTRY,
                    quality: str | None = "passed", elements=CURATED,
                    first_year: int | None = 1900, last_year: int | None = 2099,
                    keep=()) -> DataFrame:
    """Filters raw readings and parses their dates.

    ``quality`` is ``"passed"`` (no flag), ``"flagged"`` (a non-blank flag) or
    ``None``.  Rows whose date is not a real ``yyyyMMdd`` date drop.  The
    country, element and year tests are written on the raw columns so they
    reach the scan as pushed filters.  Returns station, date, observation,
    value and the ``keep`` columns.
    """
    cond = F.lit(True)
    if country:
        cond = cond & F.col("station").startswith(country)
    if quality == "passed":
        cond = cond & quality_passed()
    elif quality == "flagged":
        cond = cond & F.col("qflag").isNotNull() & ~is_blank("qflag")
    if elements is not None:
        cond = cond & F.col("observation").isin(list(elements))
    if first_year is not None:
        cond = cond & (F.col("date") >= F.lit(f"{first_year:04d}0101"))
    if last_year is not None:
        cond = cond & (F.col("date") <= F.lit(f"{last_year:04d}1231"))
    return (
        raw.where(cond)
        .select("station", compact_date("date").alias("date"), "observation", "value", *keep)
        .where(F.col("date").isNotNull())
    )


#: So many raw readings at most are compared in one task.  Repeats compress so
#: well that the size of their files says little about the memory they take.
READINGS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int | None:
    """How many tasks ``rows`` need, or None if one is enough."""
    tasks = -(-rows.count() // READINGS_PER_TASK)
    return max(tasks, rows.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else None


def distinct_readings(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Exact repeats once.

    The rows are hash-partitioned by station and day, which spreads even a
    station holding a large share of the archive over many tasks, and which
    the same-day alignments downstream reuse without another shuffle.  Their
    number is ``tasks``, or left to the session.
    """
    keys = ("station", "date")
    return (rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)).dropDuplicates()


def attach_stations(rows: DataFrame, stations: DataFrame, bound: DataFrame | None = None,
                    max_rows: int = MAX_BROADCAST_STATIONS) -> DataFrame:
    """Inner join on the exact station id, broadcasting the station table
    when its size is proven small."""
    return rows.join(bounded_broadcast(stations, max_rows, bound), "station")


def curate(raw: DataFrame, stations: DataFrame, country: str | None = DEFAULT_COUNTRY,
           elements=CURATED, first_year: int | None = 1900, last_year: int | None = 2099,
           quality: str | None = "passed", keep=(), bound: DataFrame | None = None) -> DataFrame:
    """The curated observations: filtered readings, one row per distinct
    output row, with the station's attributes.

    Distinct stations and distinct readings make distinct joined rows, so the
    repeats are removed before the join, on the narrow reading columns.
    """
    rows = distinct_readings(select_readings(raw, country, quality, elements,
                                             first_year, last_year, keep), tasks_for(raw))
    joined = attach_stations(rows, stations, bound)
    return joined.select("station", "date", "observation", "value", *keep,
                         *STATION_ATTRIBUTES)
