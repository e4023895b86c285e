"""Stations whose climate is most alike."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a climate profile describes, for each calendar month.
PROFILE_ELEMENTS = ("PRCP", "TMAX", "TMIN")
PROFILE_LENGTH = 12 * len(PROFILE_ELEMENTS)

#: About so many profiles of each side are compared in one task at a time.
BLOCK = 4096


def climate_profiles(rows: DataFrame) -> DataFrame:
    """``station, profile``: the mean of each element and calendar month over
    all years.  Stations that lack one of them drop out.

    ``rows`` has one row per distinct reading.
    """
    means = (rows.where(F.col("observation").isin(list(PROFILE_ELEMENTS)) & F.col("value").isNotNull())
             .groupBy("station", "observation", F.month("date").alias("month")).agg(F.avg("value").alias("mean")))
    listed = means.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("observation", "month", "mean"))).alias("all"))
    return listed.where(F.size("all") == PROFILE_LENGTH).select("station", F.col("all.mean").alias("profile"))


def profile_spreads(profiles: DataFrame) -> list[float]:
    """The standard deviation of each mean across the stations; 0 if all are equal."""
    means = [F.col("profile")[i] for i in range(PROFILE_LENGTH)]
    row = profiles.agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).otherwise(0.0) for m in means]).first()
    return [s or 0.0 for s in row]


def nearest_profiles(wanted: DataFrame, offered: DataFrame, spreads: list[float], n: int = 3,
                     block: int = BLOCK) -> DataFrame:
    """``station, twin_rank, twin_station, distance``: for each station of
    ``wanted`` the ``n`` of ``offered`` with the nearest profiles, equally near
    ones by id.

    The distance is the root mean square of the differences, each in units of
    its spread; means without spread add none.  Both sides are dealt into
    blocks, every pair of blocks is compared in a task of its own, and only the
    nearest of each block go on.
    """
    spread = np.array(spreads)
    scale = np.divide(1.0, spread, out=np.zeros(len(spread)), where=spread > 0)

    def compare(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(ours) and len(theirs):
            names = theirs["station"].to_numpy(str)
            profiles = np.stack(theirs["profile"].to_numpy()) * scale
            for station, profile in zip(ours["station"], ours["profile"], strict=True):
                distance = np.sqrt(((profiles - profile * scale) ** 2).mean(axis=1))
                last = min(n, len(names)) - 1
                near = np.flatnonzero(distance <= np.partition(distance, last)[last])
                found += [(station, names[i], distance[i]) for i in near[np.lexsort((names[near], distance[near]))][:n]]
        return pd.DataFrame(found, columns=["station", "twin_station", "distance"])

    parts = [max(1, math.ceil(side.count() / block)) for side in (wanted, offered)]
    own = [F.pmod(F.xxhash64("station"), F.lit(p)).cast("int") for p in parts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(p - 1))) for p in parts]
    pairs = (wanted.select("station", "profile", own[0].alias("a"), every[1].alias("b")).groupBy("a", "b")
             .cogroup(offered.select("station", "profile", own[1].alias("b"), every[0].alias("a")).groupBy("a", "b"))
             .applyInPandas(compare, "station string, twin_station string, distance double"))
    rank = F.row_number().over(Window.partitionBy("station").orderBy("distance", "twin_station"))
    return pairs.withColumn("twin_rank", rank).where(F.col("twin_rank") <= n).select(
        "station", "twin_rank", "twin_station", "distance")
