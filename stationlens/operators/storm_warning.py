"""The chance of damaging gusts on the next day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.elements import CURATED
from stationlens.operators.climate import GUST_LIMIT

#: Stands for an element that wasn't measured; trees split it off as lowest.
MISSING = -99_999.0
FEATURES = (*CURATED, "latitude", "longitude", "elevation", "day_of_year")


def storm_cases(obs: DataFrame, gust_limit: int = GUST_LIMIT) -> DataFrame:
    """``station, date, storm`` of each day with a gust and any reading on the
    day before, and what was known by then: the highest value of each element
    on the day before, the station's position and the season."""
    days = obs.where("value is not null").groupBy("station", "date").agg(
        *[F.max(F.when(F.col("observation") == e, F.col("value"))).cast("double").alias(e) for e in CURATED],
        *[F.max(c).alias(c) for c in ("latitude", "longitude", "elevation")])
    gusts = days.where("WSFG is not null").select("station", "date", (F.col("WSFG") >= gust_limit).alias("storm"))
    before = days.withColumn("date", F.date_add("date", 1))
    return gusts.join(before, ["station", "date"]).withColumn("day_of_year", F.dayofyear("date")).select(
        "station", "date", "storm", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in FEATURES])


def learn_storms(cases: DataFrame, seed: int = 42) -> PipelineModel:
    """A forest whose leaves hold 20 cases or more, so that their shares of
    storms serve as probabilities.  ``cases`` must hold storms and others."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8,
                                    minInstancesPerNode=20, featureSubsetStrategy="all", seed=seed)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(cases.withColumn("label", F.col("storm").cast("double")))


def storm_chances(cases: DataFrame, model: PipelineModel) -> DataFrame:
    """``station, date, storm, probability`` of each case."""
    return model.transform(cases).select("station", "date", "storm", vector_to_array("probability")[1].alias("probability"))
