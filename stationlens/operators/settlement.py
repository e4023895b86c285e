"""Comparison of places by how fit their climate is for settling."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.elements import MART_ELEMENTS
from stationlens.functions.columns import year_month

#: What counts for a province, and how much.
WEIGHTS = {"wind": 0.2, "snow": 0.2, "precipitation": 0.2, "temperature": 0.2, "frost_free_share": 0.2}
#: Of these the least is best, of the others the most.
LESS_IS_BETTER = ("wind", "snow", "precipitation")
#: The element behind each mean.
ELEMENTS = {"wind": "WSFG", "snow": "SNWD", "precipitation": "PRCP", "temperature": "TAVG"}

#: Skylines that one task merges.
FAN_IN = 16


def _value(element: str):
    return F.when(F.col("observation") == element, F.col("value"))


def settlement_ranking(obs: DataFrame, weights: Mapping[str, float] = WEIGHTS) -> DataFrame:
    """Provinces ranked by a weighted sum of points from 0 (worst) to 1 (best).

    Each indicator is a mean over months, so that months with many readings
    don't count for more: gusts, snow depth, precipitation and temperature in
    stored units, and the share of minimum temperatures that are 0 or above.
    Only provinces that have all of them are compared; the others come last,
    without a score.  If an indicator is the same everywhere, all get its point.
    """
    months = (obs.where(F.col("observation").isin(list(MART_ELEMENTS)) & F.col("state").isNotNull())
              .groupBy("state", year_month("date").alias("year_month"))
              .agg(*[F.avg(_value(e)).alias(name) for name, e in ELEMENTS.items()],
                   F.avg((_value("TMIN") >= 0).cast("int")).alias("frost_free_share")))
    means = months.groupBy("state").agg(*[F.avg(name).alias(name) for name in weights])
    complete = F.lit(True)
    for name in weights:
        complete = complete & F.col(name).isNotNull()
    # These windows hold one row for each province.
    compared = Window.partitionBy("complete")
    score = F.lit(0.0)
    for name, weight in weights.items():
        low, high = F.min(name).over(compared), F.max(name).over(compared)
        gained = high - F.col(name) if name in LESS_IS_BETTER else F.col(name) - low
        score = score + weight * F.when(high == low, 1.0).otherwise(F.try_divide(gained, high - low))
    # Rounding keeps ties that only the order of summing would break.
    rank = F.rank().over(compared.orderBy(F.round("score", 9).desc())).cast("int")
    return (means.withColumn("complete", complete).withColumn("score", F.when(F.col("complete"), score))
            .withColumn("settlement_rank", F.when(F.col("complete"), rank))
            .select("state", "settlement_rank", "score", *weights).orderBy(F.col("settlement_rank").asc_nulls_last(), "state"))


def _unbeaten(columns: list[str]):
    """Keeps the distinct points that no other one beats: is at least as high in
    all ``columns`` and higher in one.  Workers need nothing else of this package."""
    def work(table: pa.Table) -> pa.Table:
        points = np.unique(np.column_stack([table.column(c).to_numpy() for c in columns]), axis=0)[::-1]
        # What beats a point comes before it in this order, also if sums are rounded.
        points = points[np.argsort(-points.sum(axis=1), kind="stable")]
        kept, n = np.empty_like(points), 0
        for p in points:
            if not (kept[:n] >= p).all(axis=1).any():
                kept[n] = p
                n += 1
        return pa.table({c: np.ascontiguousarray(kept[:n, i]) for i, c in enumerate(columns)})

    return work


def mark_unbeaten(places: DataFrame, more: list[str], less: list[str]) -> DataFrame:
    """Adds ``unbeaten``: whether no other place is at least as good in all
    columns and better in one.  More is better in the columns ``more`` and less
    in ``less``.  It is null for places that lack a value.  Equal places don't beat each
    other.

    Tasks find the unbeaten points of their share, then merge ``FAN_IN`` such
    results at a time.  No two places are paired, and only points that are
    still unbeaten move on.
    """
    names = [f"_p{i}" for i in range(len(more) + len(less))]
    # Rounding makes means equal that only the order of summing sets apart, and
    # adding 0.0 turns a negative zero into the usual one.
    signed = [*(F.round(F.col(c).cast("double"), 9) + 0.0 for c in more), *(0.0 - F.round(F.col(c).cast("double"), 9) for c in less)]
    pointed = places.withColumns(dict(zip(names, signed, strict=True)))
    best = pointed.select(*names).dropna().distinct()
    groups = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        best = (best.groupBy(F.pmod(F.xxhash64(*names), F.lit(groups)).alias("_group"))
                .applyInArrow(_unbeaten(names), ", ".join(f"{n} double" for n in names)))
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
    known = F.lit(True)
    for n in names:
        known = known & F.col(n).isNotNull()
    return (pointed.join(best.withColumn("_best", F.lit(True)), names, "left")
            .withColumn("unbeaten", F.when(known, F.coalesce("_best", F.lit(False)))).drop(*names, "_best"))


def settlement_sites(obs: DataFrame) -> DataFrame:
    """Each station's place and its monthly gusts, temperatures, snow depth and
    precipitation, with ``unbeaten`` for places that no other beats on all four."""
    months = (obs.where(F.col("observation").isin(list(MART_ELEMENTS)))
              .groupBy("station", year_month("date").alias("year_month"))
              .agg(*[F.min(c).alias(c) for c in ("station_name", "state", "latitude", "longitude")],
                   *[F.avg(_value(e)).alias(name) for name, e in ELEMENTS.items()]))
    ranges = [f(name).alias(f"{name}_{part}") for name in ("wind", "temperature")
              for part, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    places = months.groupBy("station").agg(
        *[F.min(c).alias(c) for c in ("station_name", "state", "latitude", "longitude")], *ranges,
        F.avg("snow").alias("snow_mean"), F.avg("precipitation").alias("precipitation_mean"))
    return mark_unbeaten(places, ["temperature_mean"], ["wind_mean", "snow_mean", "precipitation_mean"])
