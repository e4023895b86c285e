"""One archive from deliveries that report the same readings."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.filters import quality_passed

KEY = ("station", "date", "observation")


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of each key with its latest ``delivered_at``, all of them if
    several were delivered at once."""
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("delivered_at").desc())
    return rows.withColumn("_nth", F.rank().over(newest_first)).where("_nth = 1").drop("_nth", "delivered_at")


def counting(rows: DataFrame) -> DataFrame:
    """Rows with a date and a value that no quality check flagged."""
    return rows.where(F.col("date").isNotNull() & F.col("value").isNotNull() & quality_passed())


def labelled(sources: dict[str, DataFrame]) -> DataFrame:
    """All sources' rows below each other, with the name of their ``source``."""
    return reduce(DataFrame.unionByName, [rows.select(*KEY, "value", F.lit(name).alias("source"))
                                          for name, rows in sources.items()])


def decide(sources: dict[str, DataFrame]) -> DataFrame:
    """One row for each key, from the first of ``sources`` (most trusted
    first) that has it.

    Returns the key, ``value``, ``source``, ``n_sources`` that have the key,
    ``agrees`` (whether they all hold that value only) and ``conflict``
    (whether the deciding source holds several values, of which ``value`` is
    then the least).

    Each source adds its least and greatest value to one grouped pass.  These
    combine before the shuffle, so repeated rows cost nothing there.
    """
    source = F.col("source")
    bounds = []
    for i, name in enumerate(sources):
        own = F.when(source == name, F.col("value"))
        bounds += [F.min(own).alias(f"_low{i}"), F.max(own).alias(f"_high{i}")]
    low = [F.col(f"_low{i}") for i in range(len(sources))]
    high = [F.col(f"_high{i}") for i in range(len(sources))]
    value = F.coalesce(*low)
    return labelled(sources).groupBy(*KEY).agg(*bounds).select(
        *KEY, value.alias("value"),
        F.coalesce(*[F.when(c.isNotNull(), name) for c, name in zip(low, sources, strict=True)]).alias("source"),
        reduce(add, [c.isNotNull().cast("int") for c in low]).alias("n_sources"),
        ((F.least(*low) == value) & (F.greatest(*high) == value)).alias("agrees"),
        (F.coalesce(*high) != value).alias("conflict"))
