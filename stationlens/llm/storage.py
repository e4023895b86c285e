"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import stationlens
from stationlens.session import run_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of an archive folder.

    Python workers also look for this package where the session's own process
    found it, so it needs no installation on a machine that sees the folder.
    """
    home = str(Path(stationlens.__file__).parent.parent)
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    # Workers with another environment are new processes, so it only changes
    # where it must.
    if home not in [*paths.split(":"), *os.environ.get("PYTHONPATH", "").split(":")]:
        spark.sparkContext.environment["PYTHONPATH"] = f"{home}:{paths}".rstrip(":")
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Rows that go to a Python worker at once.  Few, since texts can be long and
#: both sides hold a batch in memory.
BATCH_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back.  Later steps start from the files, so an executor that is lost costs
    its own tasks and not the steps before them."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    given = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, str(min(int(given), BATCH_ROWS)) if int(given) > 0 else BATCH_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH, given)
    return spark.read.schema(df.schema).parquet(path)


#: Up to so many rows of a few short columns (some 50 MB) go to all executors.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """Marks a stored table for broadcast if its rows are few.  A larger one
    stays as it is, and a join with it shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


#: A join is spread so that no task gets much more than this part of the rows.
JOIN_PARTS = 1000


def join_spread(many: DataFrame, one: DataFrame, key: str, rows: DataFrame, by: str = "doc_id") -> DataFrame:
    """Joins ``many`` with the single row of each ``key`` in ``one``, and
    doesn't gather the rows of a frequent key in one task.

    ``rows`` has ``key, n``: about how many rows of ``many`` each key has.
    Frequent keys are dealt over several parts by a hash of ``by``; their row
    of ``one`` goes to each part.  There are fewer than ``JOIN_PARTS`` such
    keys, since each has more than that part of all rows.
    """
    share = max(1.0, (rows.agg(F.sum("n")).first()[0] or 0) / JOIN_PARTS)
    frequent = F.broadcast(rows.where(F.col("n") > share)
                           .select(key, F.ceil(F.col("n") / share).cast("int").alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    dealt = many.join(frequent, key, "left").withColumn("__part", F.pmod(F.xxhash64(by), parts).cast("int"))
    given = one.join(frequent, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("__parts").join(given.drop("__parts"), [key, "__part"]).drop("__part")
