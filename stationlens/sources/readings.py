"""Daily reading files: headerless CSV of 7 or 8 fields, one row per station,
day and element."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.functions.columns import blank_to_null, compact_date
from stationlens.schemas import RAW_READINGS, RAW_READINGS_SHORT

FLAGS = ("mflag", "qflag", "sflag", "obstime")


def read_observations(spark: SparkSession, path, short: bool = False,
                      country_files: str | None = None) -> DataFrame:
    """Reads reading files (plain or gzip CSV) with the archive's fixed schema.

    Empty fields become NULL.  ``short`` reads the seven-field variant
    (no observation time), returned with a NULL ``obstime`` so that both
    variants union by name.  ``country_files`` keeps only files whose name
    starts with that country code (per-station archives name files by id).
    """
    reader = spark.read.schema(RAW_READINGS_SHORT if short else RAW_READINGS)
    if country_files:
        reader = reader.option("pathGlobFilter", f"{country_files}*")
    df = reader.option("mode", "PERMISSIVE").csv(path)
    if short:
        df = df.withColumn("obstime", F.lit(None).cast("string"))
    return df


def scan_filtered(spark: SparkSession, path, predicate, columns=None, short: bool = False) -> DataFrame:
    """Reads reading files shedding rows and columns at the source.

    The predicate and the projection are handed to the CSV scan (Spark pushes
    CSV filters into the parser and reads only the needed columns), the
    columnar equivalent of filtering inside the storage layer.
    """
    df = read_observations(spark, path, short=short).where(predicate)
    return df.select(*columns) if columns else df


def typed_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parses dates and turns blank flags into NULL.

    Returns ``(typed, quarantine)``.  ``typed`` holds every row whose date text
    is eight digits forming a real calendar date; ``quarantine`` holds every
    other row exactly as delivered, so together they account for the input.
    Exact repeats are kept on both sides.
    """
    parsed = raw.withColumn("_date", compact_date("date"))
    typed = parsed.where(F.col("_date").isNotNull()).select(
        "station",
        F.col("_date").alias("date"),
        "observation",
        "value",
        *[blank_to_null(c).alias(c) for c in FLAGS],
    )
    quarantine = parsed.where(F.col("_date").isNull()).drop("_date")
    return typed, quarantine
