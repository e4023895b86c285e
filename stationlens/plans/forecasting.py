"""Next-day forecast queries: feature pairs, training, and forecasts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.operators import forecast as fc
from stationlens.operators import storm_warning as sw
from stationlens.operators import windows
from stationlens.plans.archive import curated_observations, store_folder, with_curated
from stationlens.session import path_exists, run_folder, setting
from stationlens.sinks.writers import write_partitioned


def forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous-day feature rows over all curated elements."""
    return fc.forecast_features(curated_observations(spark, root))


FORECAST_FEATURES_SQL = with_curated("""
SELECT t.observation, t.station, t.date, CAST(dayofyear(t.date) AS INTEGER) AS day_of_year,
       t.latitude, t.longitude, t.elevation, y.value AS yesterdays_value, t.value
FROM curated t JOIN curated y
  ON y.station = t.station AND y.observation = t.observation AND y.date = t.date - 1""")


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Feature pairs with a label and yesterday's value."""
    pairs = fc.forecast_features(curated_observations(spark, root))
    return pairs.where(F.col("value").isNotNull() & F.col("yesterdays_value").isNotNull())


#: Bytes of stored pairs that a task of the fit holds.  In memory they take
#: several times as much.
PAIRS_PER_TASK = "32m"


def fit_and_save(spark: SparkSession, root: str, path: str, seed: int = 42):
    """Splits the pairs, fits the model on the training side, saves it with
    overwrite and returns ``(reloaded model, pairs flagged by split)``."""
    flagged = training_pairs(spark, root).withColumn("is_train", fc.in_training_side(0.75, seed))
    # The fit reads its input several times, and the caller once more.  Each
    # time would pair all readings anew.
    pairs = run_folder(spark, "training_pairs")
    flagged.write.parquet(pairs)
    flagged = spark.read.parquet(pairs)
    with setting(spark, "spark.sql.files.maxPartitionBytes", PAIRS_PER_TASK):
        model = fc.train_forecaster(flagged.where("is_train"), seed)
    return fc.persist_forecaster(model, path), flagged


def model_path(spark: SparkSession, root: str) -> str:
    """Where the next-day model of an archive is saved: beside its curated
    store, so it is keyed by the same input version and never stale."""
    return f"{store_folder(spark, root)}/models/next_day_gbt"


def train_forecaster(spark: SparkSession, root: str) -> DataFrame:
    """Trains the next-day model on 75% of the pairs, saves it (with
    overwrite) and reports hold-out r2 and rmse, computed with the
    saved-and-reloaded model in one pass."""
    model, flagged = fit_and_save(spark, root, model_path(spark, root))
    scored = model.transform(flagged.withColumn("value", F.col("value").cast("double")))
    val = ~F.col("is_train")
    err = F.when(val, F.col("value") - F.col("prediction"))
    stats = scored.agg(
        F.count(F.when(F.col("is_train"), F.lit(1))).alias("n_train"),
        F.count(F.when(val, F.lit(1))).alias("n_validation"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.when(val, F.col("value"))).alias("_var"),
    )
    n_val = F.col("n_validation").cast("double")
    return stats.select(
        "n_train", "n_validation",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * n_val)).alias("r2"),
        F.sqrt(F.try_divide(F.col("_sse"), n_val)).alias("rmse"),
    )


def forecast_next_day(spark: SparkSession, root: str, element: str = "TMAX") -> DataFrame:
    """Forecasts ``element`` for the day after each station's latest reading
    with the saved model (trained first if this input version has none);
    writes the forecasts partitioned by element and returns them read back."""
    folder = run_folder(spark, "forecast_next_day")
    path = model_path(spark, root)
    if not path_exists(spark, f"{path}/metadata"):
        fit_and_save(spark, root, path)
    model = PipelineModel.load(path)
    forecasts = fc.forecast_next_day(curated_observations(spark, root), model, element)
    write_partitioned(forecasts, f"{folder}/forecasts", by=("observation",))
    back = spark.read.parquet(f"{folder}/forecasts")
    return back.select("station", "observation", "date", "prediction")


def temperature_outlook(spark: SparkSession, root: str, element: str = "TMAX") -> DataFrame:
    """Each station's latest reading of ``element`` and the forecast for the
    day after it, below each other as a chart needs them."""
    latest = (windows.latest_per_station(curated_observations(spark, root), element, non_null=True)
              .groupBy("station", "date").agg(F.max("value").alias("value")))
    forecasts = forecast_next_day(spark, root, element).select("station", "date", "prediction")
    return windows.append_next_day(latest).join(forecasts, ["station", "date"], "left").select(
        "station", "date", F.coalesce(F.col("value").cast("double"), "prediction").alias("value"),
        F.col("value").isNull().alias("forecast"))


def warn_of_storms(cases: DataFrame, first_day: str, out: str) -> DataFrame:
    """``station, date, storm, probability`` of the cases from ``first_day`` on,
    learned from all earlier ones.

    The cases and the model are stored under ``out``, and the forecasts come
    from the reloaded model.  If all learned cases are alike there is nothing
    to tell them by, and each gets their share of storms (NULL without any).
    """
    spark = cases.sparkSession
    cases.write.parquet(f"{out}/cases")
    cases = spark.read.parquet(f"{out}/cases")
    learned, asked = cases.where(F.col("date") < F.lit(first_day).cast("date")), cases.where(F.col("date") >= F.lit(first_day).cast("date"))
    share = learned.agg(F.avg(F.col("storm").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return asked.select("station", "date", "storm", F.lit(share).cast("double").alias("probability"))
    sw.learn_storms(learned).write().save(f"{out}/model")
    return sw.storm_chances(asked, PipelineModel.load(f"{out}/model"))


def storm_warning(spark: SparkSession, root: str, first_day: str = "2020-01-01") -> DataFrame:
    """How likely damaging gusts were on each day since ``first_day``, as
    forecast the day before."""
    return warn_of_storms(sw.storm_cases(curated_observations(spark, root)), first_day, run_folder(spark, "storm_warning"))
