"""Wide per-station daily summaries: a CSV with a header, all text.

Each element has a value column (stored unit, as text) and an ``_attributes``
column holding ``mflag,qflag,sflag,obstime``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.elements import SUMMARY_ELEMENTS
from stationlens.functions.columns import decimal_text

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def read_daily_summaries(spark: SparkSession, paths) -> DataFrame:
    """Reads summary CSV files with their headers, all columns as text and
    named in lower case.

    Stations report different elements, so headers differ.  The files of one
    header make one scan; the scans are joined by name, missing columns as NULL.
    Files without a header line can't be read; if none has one, that is an error.
    """
    if isinstance(paths, str):
        paths = [paths]
    # Spark names files as URLs do, where only a plus sign stands for itself.
    file = F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B")))
    headers = (spark.read.text(paths).withColumn("file", file).where(F.upper("value").rlike(r'^[\x{FEFF}]?"?STATION"?,'))
               .groupBy(F.lower("value").alias("header"))
               .agg(F.sort_array(F.collect_set("file")).alias("files"))
               .orderBy("header").collect())
    if not headers:
        raise ValueError("no summary file has a header line that begins with STATION")
    frames = [scan.toDF(*(c.lower() for c in scan.columns)) for h in headers
              for scan in [spark.read.option("header", True).option("inferSchema", False).csv(h["files"])]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def summaries_long(wide: DataFrame, elements=SUMMARY_ELEMENTS) -> DataFrame:
    """Types the wide rows and unpivots them to one reading per station, day
    and element.  Exact repeated rows count once; empty value cells, values
    that are not integers and unreadable dates give no row."""
    present = [e for e in elements if e in wide.columns]
    cells = F.array(*[
        F.struct(
            F.lit(e.upper()).alias("observation"),
            F.col(e).alias("text"),
            (F.col(f"{e}_attributes") if f"{e}_attributes" in wide.columns
             else F.lit(None).cast("string")).alias("attributes"),
        )
        for e in present
    ])
    date_text = F.col("date")
    rows = (
        wide.dropDuplicates()
        .select(
            "station",
            F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date(date_text, "yyyy-MM-dd")).alias("date"),
            decimal_text("latitude").alias("latitude"),
            decimal_text("longitude").alias("longitude"),
            decimal_text("elevation").alias("elevation"),
            F.explode(cells).alias("cell"),
        )
        .where(F.col("date").isNotNull())
    )
    text = F.trim(F.col("cell.text"))
    attrs = F.split(F.col("cell.attributes"), ",", -1)

    def attr(i):
        a = F.get(attrs, i)
        return F.when(a != "", a)

    return (
        rows.where(text.rlike(INTEGER_TEXT))
        .select(
            "station", "date",
            F.col("cell.observation").alias("observation"),
            text.try_cast("int").alias("value"),
            attr(0).alias("mflag"), attr(1).alias("qflag"),
            attr(2).alias("sflag"), attr(3).alias("obstime"),
            "latitude", "longitude", "elevation",
        )
        .where(F.col("value").isNotNull())
    )
