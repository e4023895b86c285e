"""Jumps in a station's series that its surroundings don't share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.elements import MART_ELEMENTS

#: Fewest years on each side of a break.
LEAST_YEARS = 5
#: A break explains more than this, as the number of years times the share of variance.
LEAST_GAIN = 12.0


def yearly_differences(obs: DataFrame, elements=MART_ELEMENTS) -> DataFrame:
    """``station, observation, year, value``: how much warmer, wetter or windier
    than usual a station's year was, compared with the other stations of its
    province.  Months in which no other station measured drop out."""
    month = ["year", "month"]
    means = (obs.where(F.col("observation").isin(list(elements)) & F.col("value").isNotNull() & F.col("state").isNotNull())
             .groupBy("station", "state", "observation", F.year("date").alias("year"), F.month("date").alias("month"))
             .agg(F.avg("value").alias("mean")))
    usual = F.avg("mean").over(Window.partitionBy("station", "observation", "month"))
    unusual = means.withColumn("anomaly", F.col("mean") - usual)
    place = Window.partitionBy("state", "observation", *month)
    compared = unusual.withColumns({"total": F.sum("anomaly").over(place), "stations": F.count("*").over(place)}).where("stations > 1")
    others = (F.col("total") - F.col("anomaly")) / (F.col("stations") - 1)
    return (compared.withColumn("value", F.col("anomaly") - others)
            .groupBy("station", "observation", "year").agg(F.avg("value").alias("value")))


def find_breaks(values: np.ndarray, least_years: int = LEAST_YEARS, least_gain: float = LEAST_GAIN) -> list[int]:
    """Where new stretches of a series begin, in order.

    The split whose two means explain most of the variance is a break if it
    explains enough; both sides are then searched in the same way.
    """
    n = len(values)
    if n < 2 * least_years or np.ptp(np.round(values, 6)) == 0:
        return []
    apart = values - values.mean()
    before = np.arange(least_years, n - least_years + 1)
    sums = np.cumsum(apart)[before - 1]
    share = sums ** 2 * n / (before * (n - before)) / (apart ** 2).sum()
    best = int(np.argmax(np.round(share, 12)))  # the first of equal ones
    if n * share[best] <= least_gain:
        return []
    at = int(before[best])
    return [*find_breaks(values[:at], least_years, least_gain), at,
            *(at + k for k in find_breaks(values[at:], least_years, least_gain))]


def _stretches(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("year")
    values, years = series["value"].to_numpy(), series["year"].to_numpy()
    edges = [0, *find_breaks(values), len(values)]
    spans = list(zip(edges, edges[1:]))
    means = [values[a:b].mean() for a, b in spans]
    return pd.DataFrame({
        "station": series["station"].iloc[0], "observation": series["observation"].iloc[0],
        "first_year": [years[a] for a, _ in spans], "last_year": [years[b - 1] for _, b in spans],
        "years": [b - a for a, b in spans], "jump": [None, *np.diff(means)]})


def series_breaks(obs: DataFrame) -> DataFrame:
    """A row for each stretch of a station's series between two breaks, with
    the jump from the stretch before (null for the first).

    A group holds one value for each year of one series.
    """
    return yearly_differences(obs).groupBy("station", "observation").applyInPandas(
        _stretches, "station string, observation string, first_year int, last_year int, years int, jump double")
