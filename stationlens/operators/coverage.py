"""Coverage and cross-source agreement checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.columns import year_month


def monthly_totals(obs: DataFrame, element: str = "PRCP") -> DataFrame:
    """Monthly totals of an element per station, with the number of days that
    reported it and whether every day of the month did.

    A day's value is the mean of its non-NULL readings, so a reading
    delivered twice with different values is not counted twice.  Two plain
    aggregations: per station-day, then per station-month.
    """
    days = (
        obs.where((F.col("observation") == element) & F.col("value").isNotNull())
        .groupBy("station", "state", "date").agg(F.avg("value").alias("day_value"))
    )
    month_start = F.trunc("date", "month")
    return (
        days.withColumn("year_month", year_month("date"))
        .withColumn("days_in_month", F.dayofmonth(F.last_day(month_start)))
        .groupBy("station", "state", "year_month", "days_in_month")
        .agg(F.sum("day_value").alias("total"), F.count(F.lit(1)).alias("reporting_days"))
        .select("station", "state", "year_month", "total", "reporting_days", "days_in_month",
                (F.col("reporting_days") == F.col("days_in_month")).alias("complete"))
    )


def source_agreement(left: DataFrame, right: DataFrame,
                     key=("station", "date", "observation")) -> DataFrame:
    """Per station and element, how many keys two deliveries share with an
    equal value, share with a different value, or hold alone.

    Each side is first reduced to one row per key with its set of non-NULL
    values (bounded: a key holds a handful of rows), then the sides are
    full-outer-joined on the key, which includes the day, so no station
    concentrates in one task.
    """
    def per_key(df, name):
        return df.groupBy(*key).agg(F.array_sort(F.collect_set("value")).alias(name))

    joined = per_key(left, "left_values").join(per_key(right, "right_values"), list(key), "full")
    lv, rv = F.col("left_values"), F.col("right_values")
    status = (
        F.when(lv.isNull(), F.lit("right_only"))
        .when(rv.isNull(), F.lit("left_only"))
        .when(lv == rv, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    o = status.alias("status")
    counted = joined.select("station", "observation", o)
    s = F.col("status")
    return counted.groupBy("station", "observation").agg(
        F.count(F.when(s == "equal", F.lit(1))).alias("equal"),
        F.count(F.when(s == "different", F.lit(1))).alias("different"),
        F.count(F.when(s == "left_only", F.lit(1))).alias("left_only"),
        F.count(F.when(s == "right_only", F.lit(1))).alias("right_only"),
    )


def series_gaps(obs: DataFrame, keys=("station", "observation")) -> DataFrame:
    """Runs of missing days between consecutive reported days of each series.

    The next reported day is found in two bounded steps instead of one window
    over a station's whole history: within each (series, year) by ``lead``
    (at most 366 days), and across years from the first day of the series'
    next reported year (one row per year).  A station holding a large share
    of the archive is thus spread over its years.
    """
    keys = list(keys)
    days = obs.select(*keys, "date").distinct().withColumn("year", F.year("date"))
    in_year = Window.partitionBy(*keys, "year").orderBy("date")
    years = days.groupBy(*keys, "year").agg(F.min("date").alias("first_day"))
    by_year = Window.partitionBy(*keys).orderBy("year")
    next_year = years.select(*keys, "year",
                             F.lead("first_day").over(by_year).alias("next_year_first"))
    linked = (
        days.withColumn("next_in_year", F.lead("date").over(in_year))
        .join(next_year, [*keys, "year"])
        .withColumn("next_day", F.coalesce("next_in_year", "next_year_first"))
    )
    gap = F.datediff("next_day", "date") - 1
    return linked.where(gap > 0).select(
        *keys,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        gap.alias("gap_days"),
    )


# Climate-index thresholds in stored units (tenths of degrees C, tenths of
# mm): frost day TMIN < 0 C, ice day TMAX < 0 C, summer day TMAX > 25 C,
# heavy-rain days PRCP >= 10 mm and >= 20 mm.
FROST_TMIN = 0
ICE_TMAX = 0
SUMMER_TMAX = 250
RAIN_10MM = 100
RAIN_20MM = 200


def extreme_day_counts(obs: DataFrame) -> DataFrame:
    """Per station and year, days reporting each element and days beyond the
    standard climate-index thresholds.

    A day counts once however many readings it holds: each station-day is
    reduced first (lowest TMIN, highest TMAX and PRCP), then counted per
    year, two plain aggregations.
    """
    o = F.col("observation")
    days = (
        obs.where(o.isin("TMIN", "TMAX", "PRCP") & F.col("value").isNotNull())
        .groupBy("station", "state", "date")
        .agg(F.min(F.when(o == "TMIN", F.col("value"))).alias("tmin"),
             F.max(F.when(o == "TMAX", F.col("value"))).alias("tmax"),
             F.max(F.when(o == "PRCP", F.col("value"))).alias("prcp"))
    )
    tmin, tmax, prcp = F.col("tmin"), F.col("tmax"), F.col("prcp")
    return (
        days.withColumn("year", F.date_format("date", "yyyy"))
        .groupBy("station", "state", "year")
        .agg(F.count(tmin).alias("tmin_days"), F.count(tmax).alias("tmax_days"),
             F.count(prcp).alias("prcp_days"),
             F.count(F.when(tmin < FROST_TMIN, F.lit(1))).alias("frost_days"),
             F.count(F.when(tmax < ICE_TMAX, F.lit(1))).alias("ice_days"),
             F.count(F.when(tmax > SUMMER_TMAX, F.lit(1))).alias("summer_days"),
             F.count(F.when(prcp >= RAIN_10MM, F.lit(1))).alias("rain_10mm_days"),
             F.count(F.when(prcp >= RAIN_20MM, F.lit(1))).alias("rain_20mm_days"))
    )


def snow_seasons(obs: DataFrame, element: str = "SNWD", first_month: int = 7) -> DataFrame:
    """Per station and winter (July to June, named by the year it starts),
    the first and last day with snow on the ground, the days between them
    and the days with snow reported."""
    snowy = obs.where((F.col("observation") == element) & (F.col("value") > 0))
    season = F.when(F.month("date") >= first_month, F.year("date")).otherwise(F.year("date") - 1)
    return (
        snowy.select("station", "state", season.cast("int").alias("season"), "date").distinct()
        .groupBy("station", "state", "season")
        .agg(F.min("date").alias("first_snow"), F.max("date").alias("last_snow"),
             F.count(F.lit(1)).alias("snow_days"))
        .withColumn("season_days", F.datediff("last_snow", "first_snow") + 1)
        .select("station", "state", "season", "first_snow", "last_snow", "season_days",
                "snow_days")
    )


# Growing season: daily mean temperature above 5 C (50 tenths) for a span of
# six days starts it; a span below 5 C starting on or after 1 July ends it.
GROWING_THRESHOLD = 50
GROWING_SPAN = 6
GROWING_END_MONTH = 7


def growing_season(obs: DataFrame, threshold: int = GROWING_THRESHOLD,
                   span: int = GROWING_SPAN, end_month: int = GROWING_END_MONTH) -> DataFrame:
    """Growing-season length per station and year from daily mean
    temperature (the day's mean of its TAVG readings).

    The season starts on the first day of the first span of ``span`` days
    above ``threshold`` and ends before the first span below it that starts
    in ``end_month`` or later and after the start; without such a span it
    runs to the year's end, and is NULL if the records stop before December.
    No warm span gives 0.

    The year's days are numbered among the warm, the cold and the other ones,
    so that consecutive days of a kind share date - number.  A window holds
    one station's year, and its runs and the result reuse its partitioning.
    """
    tg, year = F.col("tg"), ["station", "state", "year"]
    kind = (F.when(tg > threshold, "warm")
            .when((tg < threshold) & (F.month("date") >= end_month), "cold").otherwise("other"))
    days = (
        obs.where((F.col("observation") == "TAVG") & F.col("value").isNotNull())
        .groupBy("station", "state", "date").agg(F.avg("value").alias("tg"))
        .select("station", "state", F.year("date").alias("year"), "date", kind.alias("kind"))
    )
    number = F.row_number().over(Window.partitionBy(*year).orderBy("kind", "date"))
    runs = (
        days.withColumn("island", F.date_sub("date", number)).groupBy(*year, "kind", "island")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("length"))
    )
    start_of = lambda k: F.when((F.col("kind") == k) & (F.col("length") >= span), F.col("start"))
    years = runs.groupBy(*year).agg(
        F.min(start_of("warm")).alias("warm_start"), F.collect_list(start_of("cold")).alias("cold_starts"),
        F.sum("length").alias("tavg_days"), F.max("end").alias("last_day"),
    ).withColumn("cold_start", F.array_min(F.filter("cold_starts", lambda d: d > F.col("warm_start"))))
    year_end = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    length = F.datediff(F.coalesce("cold_start", year_end), "warm_start")
    return years.select(
        *year, "warm_start", "cold_start",
        F.when(F.col("warm_start").isNull(), 0)
        .when(F.col("cold_start").isNotNull() | (F.month("last_day") == 12), length)
        .alias("growing_season_days"), "tavg_days")


def frost_free_period(obs: DataFrame, threshold: int = FROST_TMIN, split_month: int = 7) -> DataFrame:
    """Per station and year, the last spring day (before ``split_month``)
    and the first autumn day (from ``split_month``) with a minimum below
    ``threshold``, and the frost-free days between them.  Only years with a
    frost appear.  A year without a spring frost counts from 1 January, one
    without an autumn frost runs to 31 December.  The length is NULL if no
    minimum was reported in one of the halves; ``spring_days`` and
    ``autumn_days`` count the days with one.  One plain aggregation."""
    minima = obs.where((F.col("observation") == "TMIN") & F.col("value").isNotNull())
    days = minima.groupBy("station", "state", "date").agg(F.min("value").alias("value"))
    spring, frost = F.month("date") < split_month, F.col("value") < threshold
    seasons = (
        days.groupBy("station", "state", F.year("date").alias("year"))
        .agg(F.max(F.when(spring & frost, F.col("date"))).alias("last_spring_frost"),
             F.min(F.when(~spring & frost, F.col("date"))).alias("first_autumn_frost"),
             F.count(F.when(spring, 1)).alias("spring_days"), F.count(F.when(~spring, 1)).alias("autumn_days"))
        .where(F.coalesce("last_spring_frost", "first_autumn_frost").isNotNull())
    )
    start = F.coalesce(F.date_add("last_spring_frost", 1), F.make_date("year", F.lit(1), F.lit(1)))
    end = F.coalesce(F.date_sub("first_autumn_frost", 1), F.make_date("year", F.lit(12), F.lit(31)))
    return seasons.select("station", "state", "year", "last_spring_frost", "first_autumn_frost",
                          F.when((F.col("spring_days") > 0) & (F.col("autumn_days") > 0),
                                 F.datediff(end, start) + 1).alias("frost_free_days"),
                          "spring_days", "autumn_days")


# Degree-day base of 18 C and the wet-day threshold of 1 mm, in stored tenths.
DEGREE_DAY_BASE = 180
WET_DAY_PRCP = 10


def _daily_means(obs: DataFrame, element: str) -> DataFrame:
    """Per station-day, the mean of the element's non-NULL readings."""
    return (
        obs.where((F.col("observation") == element) & F.col("value").isNotNull())
        .groupBy("station", "state", "date").agg(F.avg("value").alias("day_value"))
    )


def degree_days(obs: DataFrame, base: int = DEGREE_DAY_BASE) -> DataFrame:
    """Monthly heating and cooling degree days per station (degrees C times
    days) from daily mean temperature against ``base`` (tenths of a degree),
    with the number of days that reported it.  Sums run in tenths and are
    scaled once at the end."""
    days = _daily_means(obs, "TAVG").withColumn("year_month", year_month("date"))
    tg = F.col("day_value")
    return (
        days.groupBy("station", "state", "year_month")
        .agg(F.sum(F.greatest(F.lit(base) - tg, F.lit(0.0))).alias("_heat"),
             F.sum(F.greatest(tg - F.lit(base), F.lit(0.0))).alias("_cool"),
             F.count(F.lit(1)).alias("tavg_days"))
        .select("station", "state", "year_month",
                (F.col("_heat") / F.lit(10.0)).alias("heating_degree_days"),
                (F.col("_cool") / F.lit(10.0)).alias("cooling_degree_days"), "tavg_days")
    )


def wet_day_intensity(obs: DataFrame, wet: int = WET_DAY_PRCP) -> DataFrame:
    """Per station and year, days with precipitation reported, wet days (at
    least ``wet`` tenths of mm), their total and the mean precipitation per
    wet day in mm (NULL without wet days)."""
    days = _daily_means(obs, "PRCP").withColumn("year", F.date_format("date", "yyyy"))
    p = F.col("day_value")
    return (
        days.groupBy("station", "state", "year")
        .agg(F.count(F.lit(1)).alias("prcp_days"),
             F.count(F.when(p >= wet, F.lit(1))).alias("wet_days"),
             F.sum(F.when(p >= wet, p)).alias("_wet_total"))
        .select("station", "state", "year", "prcp_days", "wet_days",
                (F.col("_wet_total") / F.lit(10.0)).alias("wet_total_mm"),
                (F.try_divide(F.col("_wet_total"), F.col("wet_days").cast("double"))
                 / F.lit(10.0)).alias("mm_per_wet_day"))
    )


# Wind chill (the North American index, air temperature in C and wind in
# km/h): 13.12 + 0.6215 T - 11.37 V^0.16 + 0.3965 T V^0.16, defined for
# T <= 10 C and V >= 4.8 km/h; below -27 the risk of frostbite starts.
WIND_CHILL_RISK = -27.0


def wind_chill(t_c, v_kmh):
    """The wind chill index of air temperature (C) and wind speed (km/h)."""
    v16 = F.pow(v_kmh, F.lit(0.16))
    return F.lit(13.12) + F.lit(0.6215) * t_c - F.lit(11.37) * v16 + F.lit(0.3965) * t_c * v16


def wind_chill_days(obs: DataFrame, risk: float = WIND_CHILL_RISK, first_month: int = 7) -> DataFrame:
    """Per station and winter (July to June, named by its starting year), the
    days with both a minimum temperature and a peak gust, and those whose
    wind chill from the day's lowest minimum and highest gust falls below
    ``risk``.  Two plain aggregations: per station-day, then per winter."""
    o = F.col("observation")
    days = (
        obs.where(o.isin("TMIN", "WSFG") & F.col("value").isNotNull())
        .groupBy("station", "state", "date")
        .agg(F.min(F.when(o == "TMIN", F.col("value"))).alias("tmin"),
             F.max(F.when(o == "WSFG", F.col("value"))).alias("gust"))
        .where(F.col("tmin").isNotNull() & F.col("gust").isNotNull())
    )
    t_c = F.col("tmin") / F.lit(10.0)
    v_kmh = F.col("gust") / F.lit(10.0) * F.lit(3.6)
    defined = (t_c <= 10.0) & (v_kmh >= 4.8)
    chilly = defined & (wind_chill(t_c, v_kmh) < F.lit(risk))
    season = F.when(F.month("date") >= first_month, F.year("date")).otherwise(F.year("date") - 1)
    return (
        days.withColumn("season", season.cast("int"))
        .groupBy("station", "state", "season")
        .agg(F.count(F.lit(1)).alias("measured_days"),
             F.count(F.when(chilly, F.lit(1))).alias("chill_days"))
    )
