"""Counts, regional statistics and monthly means over curated observations.

Every aggregate is a plain ``groupBy().agg()`` so Spark combines partially on
the map side before the exchange; hot stations or states only ever ship one
partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.elements import TEMPERATURES, WIND_COUNTED, WIND_SCREEN
from stationlens.functions.columns import scale_tenths, truncate_tenths, year_month
from stationlens.operators.curate import tasks_for
from stationlens.functions.filters import (
    filter_after, filter_from_month, filter_positive, quality_passed,
)




def count_by_element(obs: DataFrame) -> DataFrame:
    """Rows per element: ``observation, count``."""
    return obs.groupBy("observation").agg(F.count(F.lit(1)).alias("count"))


def count_by_station_element(archive: DataFrame, year: str) -> DataFrame:
    """Quality-passed rows of one year per element and station, ordered by
    station: ``observation, station, count``.  ``archive`` carries the raw
    rows with their ``year`` text, as the yearly archive stores them."""
    return (
        archive.where((F.col("year") == F.lit(year)) & quality_passed())
        .groupBy("observation", "station").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("station", "observation")
    )


def station_record_counts(obs: DataFrame, elements=WIND_COUNTED) -> DataFrame:
    """Records per station and element, largest first:
    ``state, station, number_of_observations, observation``."""
    return (
        obs.where(F.col("observation").isin(list(elements)))
        .groupBy("station", "state", "observation")
        .agg(F.count(F.lit(1)).alias("number_of_observations"))
        .select("state", "station", "number_of_observations", "observation")
        .orderBy(F.desc("number_of_observations"), "station", "observation")
    )


def daily_element_counts(obs: DataFrame, year: int) -> DataFrame:
    """Rows per element and day of one year, ordered by date."""
    d = F.col("date")
    return (
        obs.where((d >= F.lit(dt.date(year, 1, 1))) & (d <= F.lit(dt.date(year, 12, 31))))
        .groupBy("observation", "date").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("date", "observation")
    )


def state_year_counts(obs: DataFrame, elements=("WT03", "WSFG")) -> DataFrame:
    """Records per element, state and year.  Thunder (WT03) rows are ordered
    by year, state, count descending; other elements by state, count
    descending, year."""
    counted = (
        obs.where(F.col("observation").isin(list(elements)))
        .withColumn("year", F.date_format("date", "yyyy"))
        .groupBy("observation", "state", "year").agg(F.count(F.lit(1)).alias("count"))
        .select("observation", "state", "count", "year")
    )
    thunder = F.col("observation") == F.lit("WT03")
    return counted.orderBy(
        "observation", F.when(thunder, F.col("year")).asc_nulls_first(), "state",
        F.desc("count"), "year")


def state_temperature_stats(obs: DataFrame, elements=TEMPERATURES) -> DataFrame:
    """Highest, mean and lowest temperature per element and state in degrees:
    extremes cut toward zero, the mean not cut.  Warmest mean first."""
    return (
        obs.where(F.col("observation").isin(list(elements)))
        .groupBy("observation", "state")
        .agg(F.max("value").alias("_max"), F.avg("value").alias("_avg"), F.min("value").alias("_min"))
        .select("observation", "state",
                truncate_tenths("_max").alias("max_c"),
                (F.col("_avg") / F.lit(10.0)).alias("avg_c"),
                truncate_tenths("_min").alias("min_c"))
        .orderBy("observation", F.desc("avg_c"))
    )


def state_element_stats(obs: DataFrame, elements=("WSFG", "WT03")) -> DataFrame:
    """Raw highest, mean and lowest value per element and state, highest mean
    first."""
    return (
        obs.where(F.col("observation").isin(list(elements)))
        .groupBy("observation", "state")
        .agg(F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
             F.min("value").alias("min_value"))
        .orderBy("observation", F.desc("avg_value"))
    )


def state_stats_since(obs: DataFrame, element: str = "WSFG", after="2000-01-01") -> DataFrame:
    """Statistics of one element per state after a day, with the earliest
    date seen."""
    return (
        filter_after(obs.where(F.col("observation") == element), after)
        .groupBy("state")
        .agg(F.max("value").alias("max_value"), F.avg("value").alias("avg_value"),
             F.min("value").alias("min_value"), F.min("date").alias("min_date"))
        .orderBy(F.desc("avg_value"))
    )


def monthly_climatology(obs: DataFrame, element: str = "SNWD") -> DataFrame:
    """Mean raw value per station and calendar month over all years, with the
    station's attributes, highest first."""
    return (
        obs.where(F.col("observation") == element)
        .withColumn("month", F.date_format("date", "MM"))
        .groupBy("station", "station_name", "latitude", "longitude", "elevation", "state", "month")
        .agg(F.avg("value").alias("avg_value"))
        .select("station", "station_name", "latitude", "longitude", "elevation", "state",
                "month", "avg_value")
        .orderBy(F.desc("avg_value"))
    )


STATION_MONTHLY_COLUMNS = ("station", "station_name", "latitude", "longitude", "elevation",
                           "state", "year_month", "observation", "avg_value")
WIND_MONTHLY_COLUMNS = ("station", "state", "latitude", "longitude", "observation",
                        "avg_value", "year_month")


def station_monthly_means(obs: DataFrame, elements, first_month: str | None = None,
                          columns=STATION_MONTHLY_COLUMNS) -> DataFrame:
    """Mean raw value per station, month and element, with station attributes.

    ``first_month`` (``yyyyMM``) drops earlier months.  ``columns`` picks the
    output columns and their order.
    """
    rows = obs.where(F.col("observation").isin(list(elements)))
    if first_month is not None:
        rows = filter_from_month(rows, first_month)
    attrs = [c for c in ("station_name", "latitude", "longitude", "elevation", "state")
             if c in columns]
    return (
        rows.withColumn("year_month", year_month("date"))
        .groupBy("station", *attrs, "year_month", "observation")
        .agg(F.avg("value").alias("avg_value"))
        .select(*columns)
    )


def daily_wind_temperature(aligned: DataFrame, truncate: bool = True) -> DataFrame:
    """Daily aligned gust and temperatures.

    With ``truncate`` the temperatures are whole degrees cut toward zero and
    the gust stays an integer; without it all four are doubles (gust raw,
    temperatures in degrees) with the station's location.
    """
    if truncate:
        return aligned.select(
            "station", "date",
            F.col("wsfg").alias("wsfg_val"),
            truncate_tenths("tmax").alias("tmax_val"),
            truncate_tenths("tmin").alias("tmin_val"),
            truncate_tenths("tavg").alias("tavg_val"),
        )
    return aligned.select(
        "station", "date", "elevation", "longitude", "latitude", "state",
        F.col("wsfg").cast("double").alias("wsfg"),
        scale_tenths("tmax").alias("tmax"),
        scale_tenths("tmin").alias("tmin"),
        scale_tenths("tavg").alias("tavg"),
    )


def snow_wind_rain(aligned: DataFrame) -> DataFrame:
    """Distinct monthly snow-depth, gust, rain and temperature readings on days
    with snow on the ground and rain.  Distinct raw tuples are taken first and
    TAVG is then cut to whole degrees, so equal output rows may remain."""
    return (
        filter_positive(aligned, ["snwd", "prcp"])
        .withColumn("year_month", year_month("date"))
        .select("station", "state", "year_month", "elevation", "snwd", "wsfg", "prcp", "tavg")
        .distinct()
        .select("station", "state", "year_month", "elevation",
                F.col("snwd").alias("snow_depth"), F.col("wsfg").alias("wind_speed"),
                F.col("prcp").alias("precipitation"), truncate_tenths("tavg").alias("tavg"))
    )


def snow_depth_ranking(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct station, name and snow depth from raw readings (no quality or
    date test), deepest first."""
    snow = raw.where((F.col("observation") == "SNWD") & F.col("value").isNotNull()).select("station", "value")
    # Repeats go first: a station has few distinct depths however many days.
    return (
        snow.distinct().join(stations.select("station", "station_name").distinct(), "station")
        .select("station", "station_name", "value")
        .orderBy(F.desc("value"), "station")
    )


def station_elements(inventory: DataFrame) -> DataFrame:
    """Each station's distinct elements, sorted, with their number."""
    return (
        inventory.groupBy("station")
        .agg(F.sort_array(F.collect_set("element")).alias("elements"))
        .select("station", "elements", F.size("elements").alias("number_of_elements"))
    )


def element_coverage(per_station: DataFrame, wanted=WIND_SCREEN) -> DataFrame:
    """Stations ranked by how many wanted elements they report; stations with
    none drop out."""
    wanted_arr = F.array(*[F.lit(w) for w in sorted(set(wanted))])
    return (
        per_station
        .withColumn("matches", F.array_sort(F.array_intersect("elements", wanted_arr)))
        .withColumn("number_of_matches", F.size("matches"))
        .where(F.col("number_of_matches") > 0)
        .select("station", "elements", "matches", "number_of_matches")
        .orderBy(F.desc("number_of_matches"), "station")
    )


def deduplicate(df: DataFrame, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``df`` without exact repeats (all columns, NULL equal to NULL)
    to ``path``.  Returns the written rows and a one-row report ``table_name,
    rows_before, rows_after``, which counts rows and compares none."""
    df.dropDuplicates().write.parquet(path)
    deduped = df.sparkSession.read.schema(df.schema).parquet(path)
    rows = df.select(F.lit("before").alias("at")).unionByName(deduped.select(F.lit("after").alias("at")))
    return deduped, rows.agg(F.lit(name).alias("table_name"),
                             F.count_if(F.col("at") == "before").alias("rows_before"),
                             F.count_if(F.col("at") == "after").alias("rows_after"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column (NULL once if present)."""
    return df.select(column).distinct()


def duplicate_keys(obs: DataFrame, key=("station", "date", "observation")) -> DataFrame:
    """Keys held by more than one row, with the number of rows and of distinct
    non-NULL values among them.  Empty when the key is unique."""
    # Two plain aggregations instead of a distinct aggregate: rows per
    # (key, value), then per key the rows and the non-NULL values.
    # Nearly all keys are unique, so rows are dealt out before they are counted:
    # a task that reads a large file would hold all of its keys.
    tasks = tasks_for(obs)
    dealt = obs.repartition(tasks, *key) if tasks else obs.repartition(*key)
    per_value = dealt.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*key)
        .agg(F.sum("_n").alias("row_count"), F.count("value").alias("distinct_values"))
        .where(F.col("row_count") > 1)
    )


def quality_split_counts(raw: DataFrame) -> DataFrame:
    """Per element, rows that passed quality checks and rows that were
    flagged; the two add up to the element's row count."""
    passed = quality_passed()
    return raw.groupBy("observation").agg(
        F.count(F.when(passed, F.lit(1))).alias("passed"),
        F.count(F.when(~passed, F.lit(1))).alias("flagged"),
    )
