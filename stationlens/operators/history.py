"""Every version of a reading, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.operators.deliveries import KEY


def reading_history(first: DataFrame, fixes: DataFrame) -> DataFrame:
    """The key, ``value, valid_from`` and ``valid_to`` of each version.

    ``first`` holds the readings as first stored, valid from NULL on; all
    values of a repeated key stay.  Fixes of a key that were delivered at once
    make one version with their highest value.  A version is valid until the
    key's next delivery, the last one until NULL.  Only the fixes are ordered
    by time; the stored readings just look up the first delivery of their key.
    """
    versions = fixes.groupBy(*KEY, F.col("delivered_at").alias("valid_from")).agg(F.max("value").alias("value"))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    earliest = versions.groupBy(*KEY).agg(F.min("valid_from").alias("valid_to"))
    unknown = F.lit(None).cast(versions.schema["valid_from"].dataType)
    stored = first.select(*KEY, "value", unknown.alias("valid_from")).join(earliest, list(KEY), "left")
    return stored.unionByName(versions.select(*KEY, "value", "valid_from", following.alias("valid_to")))


def readings_at(history: DataFrame, moment: Column) -> DataFrame:
    """The readings as they were known at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*KEY, "value")
