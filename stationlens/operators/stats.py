"""Correlations, trends, approximate statistics and coverage checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.elements import TREND_ELEMENTS
from stationlens.operators.align import DAY_KEYS

# Days in a decade, for slopes per decade.
DAYS_PER_DECADE = 3652.5


def safe_corr(x: str, y: str) -> Column:
    """Sample Pearson correlation as an aggregate that yields NULL, not an
    error, for fewer than two pairs or a constant side; clipped to [-1, 1]
    against rounding.  Only pairs where both sides are non-NULL count."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    # greatest/least skip NULLs, so clip only an existing coefficient.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def element_correlation(aligned: DataFrame, anchor: str, others, by=("state",),
                        count_name: str | None = "n_days") -> DataFrame:
    """Per group, the correlation of ``anchor`` with each of ``others``."""
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs += [safe_corr(anchor, o).alias(f"corr_{o}") for o in others]
    return aligned.groupBy(*by).agg(*aggs)


def thunder_days(obs: DataFrame, marker: str = "WT03", measures=("WSFG", "PRCP", "TMAX")) -> DataFrame:
    """Station-days of stations that report ``marker``, with ``thunder`` 1 when
    the day has a marker row and 0 otherwise, and the day's mean of each
    measure.  Only days with a row of some measure count."""
    reporters = obs.where(F.col("observation") == marker).select("station").distinct()
    o = F.col("observation")
    # Readings are grouped by station and day before they meet the reporting
    # stations, so a station's many readings never gather in one task.
    days = obs.where(o.isin([marker, *measures])).groupBy(*DAY_KEYS, "state").agg(
        F.max(F.when(o == marker, F.lit(1)).otherwise(F.lit(0))).alias("thunder"),
        F.count(F.when(o.isin(list(measures)), F.lit(1))).alias("_measured"),
        *[F.avg(F.when(o == m, F.col("value"))).alias(m.lower()) for m in measures],
    )
    return days.where(F.col("_measured") > 0).drop("_measured").join(reporters, "station", "left_semi")


def element_trend(obs: DataFrame, elements=TREND_ELEMENTS, by=("state",)) -> DataFrame:
    """Least-squares slope of value against day number per group and element,
    per decade in the stored unit; NULL when all dates are equal or n < 2."""
    rows = obs.where(F.col("observation").isin(list(elements)) & F.col("value").isNotNull())
    x = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")).cast("double")
    y = F.col("value").cast("double")
    slope = F.try_divide(F.covar_pop(y, x), F.var_pop(x))
    return (
        rows.groupBy(*by, "observation")
        .agg(F.count(F.lit(1)).alias("n"), slope.alias("_slope"))
        .select(*by, "observation", "n",
                F.when(F.col("n") >= 2, F.col("_slope") * F.lit(DAYS_PER_DECADE))
                .alias("slope_per_decade"))
    )


def approx_quantiles(obs: DataFrame, element: str = "WSFG", by=("state",),
                     quantiles=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of raw readings per group, in bounded memory per
    group (a mergeable sketch; rank error at most n / accuracy), with the
    exact count."""
    rows = obs.where((F.col("observation") == element) & F.col("value").isNotNull())
    qs = F.percentile_approx("value", [float(q) for q in quantiles], accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (
        rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(*by, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )


def approx_station_counts(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per element and year (HyperLogLog++)."""
    return (
        obs.withColumn("year", F.date_format("date", "yyyy"))
        .groupBy("observation", "year")
        .agg(F.approx_count_distinct("station", rsd).alias("stations"))
    )


def inventory_coverage(inventory: DataFrame, obs: DataFrame, country: str = "CA") -> DataFrame:
    """Each inventory entry's claimed years beside the years observed in the
    curated readings; ``agrees`` when the observed years exist and lie within
    the claim."""
    inv = (
        inventory.where(F.col("station").startswith(country))
        .groupBy("station", "element")
        .agg(F.min("first_year").alias("inv_first_year"), F.max("last_year").alias("inv_last_year"))
    )
    seen = (
        obs.groupBy("station", F.col("observation").alias("element"))
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"),
             F.count(F.lit(1)).alias("obs_rows"))
        .select("station", "element", F.year("_first").alias("obs_first_year"),
                F.year("_last").alias("obs_last_year"), "obs_rows")
    )
    joined = inv.join(seen, ["station", "element"], "left")
    agrees = (
        F.col("obs_first_year").isNotNull()
        & (F.col("obs_first_year") >= F.col("inv_first_year"))
        & (F.col("obs_last_year") <= F.col("inv_last_year"))
    )
    return joined.select(
        "station", "element", "inv_first_year", "inv_last_year", "obs_first_year",
        "obs_last_year", F.coalesce("obs_rows", F.lit(0)).cast("long").alias("obs_rows"),
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def country_station_counts(stations: DataFrame, passed_readings: DataFrame,
                           countries: DataFrame) -> DataFrame:
    """Stations and quality-passed readings per country code, with the
    country's name (the alphabetically first when a code has several)."""
    per_station = passed_readings.groupBy("station").agg(F.count(F.lit(1)).alias("_n"))
    by_station = stations.select("station").distinct().join(per_station, "station", "left")
    per_country = (
        by_station.groupBy(F.substring("station", 1, 2).alias("code"))
        .agg(F.count(F.lit(1)).alias("stations"),
             F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("readings"))
    )
    names = countries.groupBy("code").agg(F.min("name").alias("name"))
    return per_country.join(names, "code", "left").select("code", "name", "stations", "readings")
