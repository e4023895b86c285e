"""Next-day forecasting with gradient-boosted trees.

Feature rows pair each reading with the same station and element's reading
one calendar day earlier.  The pairing is an equi-join on
(station, observation, date), not a window over each station's history, so
the work spreads by day and a station with a very long record never lands in
one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("latitude", "longitude", "elevation", "day_of_year", "yesterdays_value")
FEATURE_COLUMNS = ("observation", "station", "date", "day_of_year", "latitude", "longitude",
                   "elevation", "yesterdays_value", "value")


def join_previous_day(obs: DataFrame) -> DataFrame:
    """Adds ``yesterdays_value`` from the same station and element exactly one
    calendar day earlier; rows after a gap drop out, repeated keys give one
    row per combination."""
    yesterday = obs.select(
        "station", "observation",
        F.date_add("date", 1).alias("date"),
        F.col("value").alias("yesterdays_value"),
    )
    return obs.join(yesterday, ["station", "observation", "date"])


def forecast_features(obs: DataFrame) -> DataFrame:
    """Feature rows: each reading paired with the previous day's reading,
    with the day of year and the station's coordinates.  NULL values are
    kept."""
    return (
        join_previous_day(obs)
        .withColumn("day_of_year", F.dayofyear("date"))
        .select(*FEATURE_COLUMNS)
    )


SPLIT_KEY = ("station", "observation", "date", "yesterdays_value", "value")


def in_training_side(fraction: float = 0.75, seed: int = 42, key=SPLIT_KEY):
    """True for rows on the training side of a repeatable split by a hash of
    each row's content, so it depends on neither partitioning nor order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(10_000))
    return bucket < F.lit(int(round(fraction * 10_000)))


def split_train_validation(pairs: DataFrame, fraction: float = 0.75, seed: int = 42,
                           key=SPLIT_KEY):
    """Disjoint training and validation sets (about ``fraction`` and the
    rest)."""
    train = in_training_side(fraction, seed, key)
    return pairs.where(train), pairs.where(~train)


def build_pipeline(seed: int = 42, max_iter: int = 20, max_depth: int = 5,
                   step_size: float = 0.1, max_bins: int = 32) -> Pipeline:
    """Feature assembly and boosted regression trees (squared loss)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features",
                                handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="features", labelCol="value", predictionCol="prediction",
                       maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                       maxBins=max_bins, lossType="squared", seed=seed)
    return Pipeline(stages=[assembler, gbt])


def _with_elevation(pairs: DataFrame) -> DataFrame:
    """A station of unknown elevation counts as one at sea level."""
    return pairs.withColumn("elevation", F.coalesce("elevation", F.lit(0.0)))


def train_forecaster(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Fits the pipeline on training pairs (label ``value``); pairs missing a
    feature or the label are left out of the fit."""
    complete = _with_elevation(train).dropna(subset=[*FEATURES, "value"])
    return build_pipeline(seed).fit(complete.withColumn("value", F.col("value").cast("double")))


def evaluate_forecaster(model: PipelineModel, validation: DataFrame) -> DataFrame:
    """``r2`` and ``rmse`` of predictions on held-out pairs, in one pass."""
    scored = model.transform(_with_elevation(validation).withColumn("value", F.col("value").cast("double")))
    err = F.col("value") - F.col("prediction")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop("value").alias("var"),
    )
    return stats.select(
        F.try_divide(F.col("sse"), F.col("var") * F.col("n")).alias("_u"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n").cast("double"))).alias("rmse"),
    ).select((F.lit(1.0) - F.col("_u")).alias("r2"), "rmse")


def persist_forecaster(model: PipelineModel, path: str) -> PipelineModel:
    """Saves with overwrite and loads the model back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def next_day_rows(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """For each station, the day after its latest non-NULL reading of
    ``element``, with the features a forecast needs.

    The latest reading per station is found with ``max_by`` over a struct, a
    partial-combining aggregate; when the latest day repeats, its highest
    value serves as yesterday's value.
    """
    rows = obs.where((F.col("observation") == element) & F.col("value").isNotNull())
    latest = rows.groupBy("station").agg(
        F.max_by(F.struct("value", "latitude", "longitude", "elevation"),
                 F.struct("date", "value")).alias("_r"),
        F.max("date").alias("_date"),
    )
    return latest.select(
        "station",
        F.lit(element).alias("observation"),
        F.date_add("_date", 1).alias("date"),
        F.col("_r.latitude").alias("latitude"),
        F.col("_r.longitude").alias("longitude"),
        F.col("_r.elevation").alias("elevation"),
        F.dayofyear(F.date_add("_date", 1)).alias("day_of_year"),
        F.col("_r.value").alias("yesterdays_value"),
    )


def forecast_next_day(obs: DataFrame, model: PipelineModel, element: str = "TMAX") -> DataFrame:
    """One prediction per station for the day after its latest reading."""
    scored = model.transform(_with_elevation(next_day_rows(obs, element)))
    return scored.select("station", "observation", "date", F.col("prediction").cast("double"))
