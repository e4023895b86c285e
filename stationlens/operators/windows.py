"""Latest-reading lookups and next-day rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_station(obs: DataFrame, element: str = "TMAX", non_null: bool = False) -> DataFrame:
    """Every row of each station's latest date for ``element`` (several rows
    when the key repeats).

    The latest date comes from a partial-combining ``max`` per station and is
    joined back on (station, date), so no task ever holds all of one
    station's history, however long its record.
    """
    rows = obs.where(F.col("observation") == element)
    if non_null:
        rows = rows.where(F.col("value").isNotNull())
    latest = rows.groupBy("station").agg(F.max("date").alias("date"))
    return rows.join(latest, ["station", "date"], "left_semi")


def top_rows(df: DataFrame, order, k: int | None = 20, tie_break=()) -> DataFrame:
    """Multi-key, mixed-direction sort (columns or ``Column`` expressions) with
    key columns appended as a tie-break so the order is total, and an
    optional cut to the first ``k`` rows (a top-k, planned as a bounded
    per-task heap and a final merge)."""
    sorted_df = df.orderBy(*order, *tie_break)
    return sorted_df.limit(k) if k is not None else sorted_df


def preview_rows(obs: DataFrame, elements=("TMAX", "PRCP"), n: int = 100) -> DataFrame:
    """Any ``n`` rows of the given elements, unordered; the scan stops once
    ``n`` rows are found."""
    return obs.where(F.col("observation").isin(list(elements))).limit(n)


def append_next_day(latest: DataFrame) -> DataFrame:
    """The latest rows plus a copy dated one day later, unioned by name; the
    copy carries no value (it is what a forecast fills in)."""
    nxt = latest.withColumn("date", F.date_add("date", 1)).withColumn(
        "value", F.lit(None).cast(latest.schema["value"].dataType))
    return latest.unionByName(nxt)
