"""Climate of stations and provinces over many years.

Inputs are curated observations.  Medians and fits come from counts and sums
that combine before they are shuffled, so a station with a long record doesn't
gather its readings in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.elements import MART_ELEMENTS, TEMPERATURES

#: A temperature is an outlier if it is further from the median than so many
#: times the median distance; groups with fewer readings aren't judged.
OUTLIER_FACTOR = 9
LEAST_READINGS = 30

#: The years that normals describe, and how many of them must have a value.
NORMAL_YEARS = (1991, 2020)
LEAST_YEARS = 10

#: Damaging gusts, in tenths of m/s (90 km/h).
GUST_LIMIT = 250

UNKNOWN_ELEVATION = -999.9

#: What shelters must bear: snow depth, gusts and daily precipitation.
LOADS = ("SNWD", "WSFG", "PRCP")

#: Standard deviations from the mean to the level that a Gumbel distribution
#: exceeds once in 50 years.
ONCE_IN_50_YEARS = 2.592276


def counted_medians(counts: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """``keys, median, total`` of values that occur ``weight`` times each; the
    median of an even number lies halfway between the middle two.

    A window holds the distinct values of a group, not its readings.
    """
    group = Window.partitionBy(*keys)
    upto, total = F.sum(weight).over(group.orderBy(value)), F.sum(weight).over(group)
    ranked = counts.withColumn("_upto", upto).withColumn("_total", total)
    low = F.min(F.when(F.col("_upto") > F.floor((F.col("_total") - 1) / 2), F.col(value)))
    high = F.min(F.when(F.col("_upto") > F.floor(F.col("_total") / 2), F.col(value)))
    return ranked.groupBy(*keys).agg(((low + high) / 2).alias("median"), F.first("_total").alias("total"))


def outlying_values(obs: DataFrame, factor: float = OUTLIER_FACTOR, least: int = LEAST_READINGS) -> DataFrame:
    """``station, observation, month, value`` of temperatures that lie far
    outside what the station measures in this calendar month."""
    keys = ["station", "observation", "month"]
    counts = (obs.where(F.col("observation").isin(list(TEMPERATURES)))
              .groupBy("station", "observation", F.month("date").alias("month"), "value").agg(F.count("*").alias("n")))
    distance = F.abs(F.col("value") - F.col("median"))
    placed = counts.join(counted_medians(counts, keys, "value", "n"), keys).withColumn("distance", distance)
    spread = counted_medians(placed.groupBy(*keys, "distance").agg(F.sum("n").alias("n")), keys, "distance", "n")
    judged = spread.where((F.col("total") >= least) & (F.col("median") > 0)).select(*keys, F.col("median").alias("usual"))
    return placed.join(judged, keys).where(F.col("distance") > factor * F.col("usual")).select(*keys, "value")


def suspect_readings(obs: DataFrame) -> DataFrame:
    """Readings that can't be right although no quality flag says so, one row
    for each reading and ``failed_check``.

    ``order``: a maximum temperature below a minimum of the same day (both
    fail).  ``sign``: a negative value of an element that has none.
    ``outlier``: see :func:`outlying_values`.
    """
    rows = obs.where(F.col("value").isNotNull()).select("station", "date", "observation", "value")
    element, value = F.col("observation"), F.col("value")
    days = (rows.where(element.isin("TMAX", "TMIN")).groupBy("station", "date")
            .agg(F.min(F.when(element == "TMAX", value)).alias("least_high"), F.max(F.when(element == "TMIN", value)).alias("most_low"))
            .where("least_high < most_low"))
    order = rows.where(element.isin("TMAX", "TMIN")).join(days, ["station", "date"]).where(
        ((element == "TMAX") & (value < F.col("most_low"))) | ((element == "TMIN") & (value > F.col("least_high"))))
    sign = rows.where((value < 0) & ~element.isin(list(TEMPERATURES)))
    outliers = (rows.where(element.isin(list(TEMPERATURES))).withColumn("month", F.month("date"))
                .join(outlying_values(rows), ["station", "observation", "month", "value"]))
    named = [found.select(*rows.columns, F.lit(name).alias("failed_check"))
             for name, found in (("order", order), ("sign", sign), ("outlier", outliers))]
    return reduce(DataFrame.unionByName, named).distinct()


def without_readings(obs: DataFrame, found: DataFrame) -> DataFrame:
    """``obs`` without the readings that ``found`` lists; null values stay."""
    return obs.join(found, ["station", "date", "observation", "value"], "left_anti").select(obs.columns)


def climate_departures(obs: DataFrame, years: tuple[int, int] = NORMAL_YEARS, least: int = LEAST_YEARS) -> DataFrame:
    """How far each province's years depart from its stations' own normals.

    A station only counts where it has a normal for the month, and is compared
    with that alone.  So the result doesn't shift when stations open or close.
    """
    place = ["station", "state", "observation"]
    monthly = (obs.where(F.col("observation").isin(list(MART_ELEMENTS)) & F.col("value").isNotNull() & F.col("state").isNotNull())
               .groupBy(*place, F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg("value").alias("mean")))
    normals = (monthly.where(F.col("year").between(*years)).groupBy(*place, "month")
               .agg(F.avg("mean").alias("normal"), F.count("*").alias("years")).where(F.col("years") >= least).drop("years"))
    departures = monthly.join(normals, [*place, "month"]).withColumn("departure", F.col("mean") - F.col("normal"))
    by = ["state", "observation", "year"]
    months = departures.groupBy(*by, "month").agg(F.avg("departure").alias("departure"))
    stations = departures.groupBy(*by).agg(F.countDistinct("station").alias("stations"))
    return (months.groupBy(*by).agg(F.count("*").cast("int").alias("months"), F.avg("departure").alias("departure"))
            .join(stations, by).select(*by, "months", "stations", "departure"))


def _determinant(m: list[list[Column]]) -> Column:
    """Of three rows of three columns."""
    (a, b, c), (d, e, f), (g, h, i) = m
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_plane(rows: DataFrame, by: list[str], target: str, predictors: dict[str, str], least_spread: float = 1e-9) -> DataFrame:
    """Least-squares fit of ``target`` on three columns, for each group.

    ``predictors`` maps each new gradient column to the column it belongs to.
    Returns ``by``, ``rows``, ``intercept``, the gradients and ``r2``.  The fit
    is solved from sums of products around the means.  All coefficients are
    null if the rows don't determine a single fit: the correlations of the
    predictors then leave (nearly) no volume.
    """
    x = list(predictors.values())
    centers = rows.groupBy(*by).agg(*[F.avg(c).alias(f"_center_{c}") for c in (*x, target)])
    apart = {c: F.col(c) - F.col(f"_center_{c}") for c in (*x, target)}
    pairs = [(a, b) for i, a in enumerate((*x, target)) for b in (*x, target)[i:]]
    sums = (rows.join(centers, by).groupBy(*by, *[f"_center_{c}" for c in (*x, target)])
            .agg(F.count("*").alias("rows"), *[F.sum(apart[a] * apart[b]).alias(f"_{a}_{b}") for a, b in pairs],
                 F.min(target).alias("_low"), F.max(target).alias("_high")))

    def product(a: str, b: str) -> Column:
        return F.col(f"_{a}_{b}" if (a, b) in pairs else f"_{b}_{a}")

    # Scaled to correlations, so that units don't matter.
    scale = {c: F.sqrt(product(c, c)) for c in x}
    spread = reduce(and_, [F.col(f"_{c}_{c}") > 0 for c in x])
    related = [[F.try_divide(product(a, b), scale[a] * scale[b]) for b in x] for a in x]
    answers = [F.try_divide(product(a, target), scale[a]) for a in x]
    flat = F.col("_low") == F.col("_high")
    solved = sums.withColumn("_volume", F.when(spread & (F.col("rows") > len(x)), _determinant(related)))
    known = F.col("_volume") > least_spread
    for k, (name, c) in enumerate(predictors.items()):
        replaced = [[answers[i] if j == k else related[i][j] for j in range(3)] for i in range(3)]
        solved = solved.withColumn(name, F.when(known, F.when(flat, 0.0).otherwise(
            F.try_divide(_determinant(replaced), F.col("_volume") * scale[c]))))
    explained = sum((F.col(name) * product(c, target) for name, c in predictors.items()), F.lit(0.0))
    intercept = F.col(f"_center_{target}") - sum((F.col(name) * F.col(f"_center_{c}") for name, c in predictors.items()), F.lit(0.0))
    return solved.select(*by, "rows", intercept.alias("intercept"), *predictors,
                         F.when(known & ~flat, F.try_divide(explained, product(target, target))).alias("r2"))


def terrain_gradients(obs: DataFrame) -> DataFrame:
    """How each element changes northward, eastward and uphill, for each
    calendar month; every station's mean weighs the same."""
    known = obs.where(F.col("observation").isin(list(MART_ELEMENTS)) & F.col("value").isNotNull()
                      & F.col("elevation").isNotNull() & (F.col("elevation") != UNKNOWN_ELEVATION))
    means = (known.groupBy("station", "observation", F.month("date").alias("month"))
             .agg(F.avg("value").alias("mean"), F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"),
                  (F.min("elevation") / 100).alias("height")))
    fit = fit_plane(means, ["observation", "month"], "mean",
                    {"per_degree_north": "latitude", "per_degree_east": "longitude", "per_100_m": "height"})
    return fit.withColumnRenamed("rows", "stations")


def storm_episodes(obs: DataFrame, gust_limit: int = GUST_LIMIT, folder: str | None = None) -> DataFrame:
    """Each province's storms: unbroken runs of days on which any of its
    stations had a gust of ``gust_limit`` or more.

    Snowfall and precipitation are those of the stations with such gusts, on
    the same day.  The stations' stormy days are needed twice; with ``folder``
    they are stored there, so that the readings are only grouped once.
    """
    def most(element: str) -> Column:
        return F.max(F.when(F.col("observation") == element, F.col("value")))

    stormy = (obs.where(F.col("observation").isin("WSFG", "SNOW", "PRCP") & F.col("state").isNotNull())
              .groupBy("state", "station", "date").agg(most("WSFG").alias("gust"), most("SNOW").alias("snowfall"),
                                                       most("PRCP").alias("precipitation"))
              .where(F.col("gust") >= gust_limit))
    if folder:
        stormy.write.parquet(folder)
        stormy = obs.sparkSession.read.parquet(folder)
    # A province has at most one row for each day here.  In a run, the day and
    # its place in the order grow together.
    days = stormy.select("state", "date").distinct()
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("state").orderBy("date")))
    return (stormy.join(days.withColumn("run", run), ["state", "date"]).groupBy("state", "run")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.countDistinct("station").alias("stations"),
                 F.max("gust").alias("peak_gust"), F.max("snowfall").alias("max_snowfall"),
                 F.max("precipitation").alias("max_precipitation"))
            .select("state", "first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"), "stations",
                    "peak_gust", "max_snowfall", "max_precipitation", F.coalesce(F.col("max_snowfall") > 0, F.lit(False)).alias("blizzard")))


def design_loads(obs: DataFrame, elements=LOADS, deviations: float = ONCE_IN_50_YEARS, least: int = LEAST_YEARS) -> DataFrame:
    """The load to expect once in 50 years at each station, from its highest
    value of each year; stations with fewer than ``least`` years are left out."""
    place = ["station_name", "state", "latitude", "longitude"]
    annual = (obs.where(F.col("observation").isin(list(elements)) & F.col("value").isNotNull())
              .groupBy("station", "observation", F.year("date").alias("year"))
              .agg(F.max("value").alias("top"), *[F.min(c).alias(c) for c in place]))
    return (annual.groupBy("station", "observation")
            .agg(*[F.min(c).alias(c) for c in place], F.count("*").cast("int").alias("years"), F.max("top").alias("highest"),
                 (F.avg("top") + deviations * F.stddev_samp("top")).alias("design_value"))
            .where(F.col("years") >= least).select("station", *place, "observation", "years", "highest", "design_value"))
