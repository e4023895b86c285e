"""Input parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin spreads an input that arrives in fewer splits than the
    cluster has cores, before CPU-heavy per-row work such as unpivoting
    month records.  Inputs that already split widely (any large archive) are
    left alone, so no shuffle is added at scale."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
