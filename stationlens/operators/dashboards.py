"""Tables behind the dashboard charts.

They aggregate rows that are already station-month means; each station-month
counts once, unweighted by its number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.elements import TEN_PROVINCES, TRADEOFF_PROVINCES
from stationlens.functions.filters import filter_below, filter_states


def _rank_desc(column: str, partition=()) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(F.col(column).desc_nulls_last())
    return F.rank().over(w).cast("int")


def state_time_series(monthly: DataFrame) -> DataFrame:
    """Mean and median per state, month and element of station-month means."""
    return (
        monthly.where(F.col("avg_value").isNotNull())
        .groupBy("state", "year_month", "observation")
        .agg(F.avg("avg_value").alias("mean_value"), F.median("avg_value").alias("median_value"))
    )


def location_stats(monthly: DataFrame, below: float | None = None) -> DataFrame:
    """Mean, min, max and median per station point and element over its
    monthly means, optionally dropping months at or above ``below``."""
    rows = monthly.where(F.col("avg_value").isNotNull())
    if below is not None:
        rows = filter_below(rows, "avg_value", below)
    return (
        rows.groupBy("station", "latitude", "longitude", "state", "observation")
        .agg(F.avg("avg_value").alias("mean_value"), F.min("avg_value").alias("min_value"),
             F.max("avg_value").alias("max_value"), F.median("avg_value").alias("median_value"))
        .select("station", "latitude", "longitude", "state", "observation", "mean_value",
                "min_value", "max_value", "median_value")
    )


def reporting_stations(obs: DataFrame, element: str = "WSFG") -> DataFrame:
    """State and coordinates of each station with at least one row of
    ``element``."""
    return (
        obs.where(F.col("observation") == element)
        .select("station", "state", "latitude", "longitude")
        .distinct()
    )


def state_box_plot(obs: DataFrame, element: str = "WSFG") -> DataFrame:
    """Min, quartiles and max per state of the stations' mean values.

    Two aggregations: station means (partial-combined, so a long-record
    station costs nothing extra), then exact interpolated percentiles over at
    most one value per station.
    """
    station_means = (
        obs.where((F.col("observation") == element) & F.col("value").isNotNull())
        .groupBy("station", "state").agg(F.avg("value").alias("m"))
    )
    q = F.percentile("m", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        station_means.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.min("m").alias("min_value"),
             q.alias("_q"), F.max("m").alias("max_value"))
        .select("state", "n_stations", "min_value",
                F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"), "max_value")
    )


def state_ranking(profile: DataFrame, measures=("wsfg", "tmax", "tmin", "tavg"),
                  rank_by: str = "wsfg") -> DataFrame:
    """Mean, max and median of each monthly measure per state, ranked by the
    mean of ``rank_by`` (ties share a rank, NULL last)."""
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max"),
                 F.median(m).alias(f"{m}_median")]
    per_state = profile.groupBy("state").agg(*aggs)
    ranked = per_state.withColumn("wind_rank", _rank_desc(f"{rank_by}_mean"))
    cols = ["state", "wind_rank"] + [f"{m}_{s}" for m in measures for s in ("mean", "max", "median")]
    return ranked.select(*cols)


def snow_screen(monthly: DataFrame, months=("201501", "201502"), states=TEN_PROVINCES,
                below: float = 400) -> DataFrame:
    """Snow depth beside temperature per location for chosen months and
    states; locations without snow depth below the cap drop out."""
    rows = filter_states(monthly.where(F.col("year_month").isin(list(months))), states)
    obs = F.col("observation")
    snow = (obs == "SNWD") & (F.col("avg_value") < below)

    def mean_of(e):
        return F.avg(F.when(obs == e, F.col("avg_value")))

    return (
        rows.groupBy("station", "latitude", "longitude", "state")
        .agg(F.avg(F.when(snow, F.col("avg_value"))).alias("snwd_mean"),
             F.min(F.when(snow, F.col("avg_value"))).alias("snwd_min"),
             F.max(F.when(snow, F.col("avg_value"))).alias("snwd_max"),
             mean_of("TMAX").alias("tmax_mean"), mean_of("TMIN").alias("tmin_mean"),
             mean_of("TAVG").alias("tavg_mean"),
             F.count(F.when(snow, F.lit(1))).alias("_snow_months"))
        .where(F.col("_snow_months") > 0)
        .drop("_snow_months")
    )


def snow_tradeoff(rows: DataFrame, states=TRADEOFF_PROVINCES) -> DataFrame:
    """Monthly means of snow depth, gust, precipitation and temperature per
    state over the snow-wind-rain rows."""
    return (
        filter_states(rows, states)
        .groupBy("state", "year_month")
        .agg(F.avg("snow_depth").alias("snow_depth"), F.avg("wind_speed").alias("wind_speed"),
             F.avg("precipitation").alias("precipitation"), F.avg("tavg").alias("tavg"))
    )


def state_element_counts(obs: DataFrame) -> DataFrame:
    """Records per state and element, states ranked within each element."""
    counts = obs.groupBy("state", "observation").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("state_rank", _rank_desc("count", ["observation"]))
