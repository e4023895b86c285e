"""Pre-aggregated marts: one row per place and month with one mean column per
main element, so dashboards read one narrow table instead of joining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.elements import MART_ELEMENTS
from stationlens.functions.columns import year_month


def _means(elements):
    obs = F.col("observation")
    # Conditional aggregates plan a single exchange (a pivot would plan two).
    return [F.avg(F.when(obs == e, F.col("value"))).alias(e.lower()) for e in elements]


def element_mart(obs: DataFrame, by, elements=MART_ELEMENTS) -> DataFrame:
    """Mean raw value of each element per ``by`` and month; every reading
    weighs the same."""
    rows = obs.where(F.col("observation").isin(list(elements))).withColumn(
        "year_month", year_month("date"))
    return rows.groupBy(*by, "year_month").agg(*_means(elements))


def station_month_mart(obs: DataFrame, elements=MART_ELEMENTS) -> DataFrame:
    """One row per station and month."""
    rows = obs.where(F.col("observation").isin(list(elements))).withColumn(
        "year_month", year_month("date"))
    return (
        rows.groupBy("station", "state", "year_month")
        .agg(*_means(elements))
        .select("station", "state", "year_month", *[e.lower() for e in elements])
    )


def state_month_mart(obs: DataFrame, elements=MART_ELEMENTS) -> DataFrame:
    """One row per state and month."""
    return element_mart(obs, ["state"], elements)


def band_mart(obs: DataFrame, axis: str = "latitude", width: float = 1.0,
              elements=MART_ELEMENTS, name: str = "lat_band") -> DataFrame:
    """One row per band of ``axis`` (``floor(axis / width)``) and month."""
    banded = obs.withColumn(name, F.floor(F.col(axis) / F.lit(width)).cast("int"))
    return element_mart(banded, [name], elements)


def _areas(latitude_width: float = 1.0) -> Column:
    """The mart areas that a reading counts for, one struct ``mart, area`` each."""
    band = F.floor(F.col("latitude") / F.lit(latitude_width)).cast("int").cast("string")
    named = {"station": F.col("station"), "state": F.col("state"), "latitude": band}
    return F.explode(F.array(*[F.struct(F.lit(m).alias("mart"), a.alias("area")) for m, a in named.items()]))


def combined_marts(obs: DataFrame, elements=MART_ELEMENTS) -> DataFrame:
    """The station, province and latitude marts in one table, told apart by
    ``mart`` and ``area``."""
    return element_mart(obs.select("*", _areas().alias("_at")), ["_at"], elements).select("_at.*", "year_month", *[e.lower() for e in elements])


def refresh_marts(stored: DataFrame, changed: DataFrame, delivery: DataFrame, elements=MART_ELEMENTS) -> DataFrame:
    """``stored`` marts after a ``delivery`` that led to the ``changed``
    observations; ``touched`` tells which rows it had a reading for.

    Only those rows are computed, from the observations of their months.  All
    others are carried over.
    """
    touched = (delivery.where(F.col("observation").isin(list(elements)))
               .select(_areas().alias("at"), year_month("date").alias("year_month")).select("at.*", "year_month").distinct())
    # At most twelve rows for each year of the archive.
    months = F.broadcast(touched.select(F.col("year_month").alias("_month")).distinct())
    anew = combined_marts(changed.join(months, year_month("date") == F.col("_month"), "left_semi"), elements)

    def only(rows: DataFrame, how: str) -> DataFrame:
        a, b = rows.alias("a"), touched.alias("b")
        same = (F.col("a.mart") == F.col("b.mart")) & F.col("a.area").eqNullSafe(F.col("b.area")) & (
            F.col("a.year_month") == F.col("b.year_month"))
        return a.join(b, same, how)

    return only(stored, "left_anti").withColumn("touched", F.lit(False)).unionByName(
        only(anew, "left_semi").withColumn("touched", F.lit(True)))
