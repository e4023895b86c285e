"""Joins between readings and the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest station table broadcast to every executor (rows).  A station row is
# about 100 bytes, so this stays far below executor memory; larger tables are
# joined by shuffle instead.
MAX_BROADCAST_STATIONS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_STATIONS,
                      bound: DataFrame | None = None) -> DataFrame:
    """Marks ``df`` for broadcast only when its row count is proven small.

    ``bound`` may name a cheaper DataFrame with at least as many rows (such as
    the raw station file, whose Parquet row count is read from metadata).  The
    check counts at most ``max_rows + 1`` rows.  Above the limit the planner
    keeps its shuffle join, with adaptive skew handling.
    """
    probe = bound if bound is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def require_element(df: DataFrame, obs: DataFrame, element: str, column: str = "station") -> DataFrame:
    """Keeps rows of stations that report ``element`` at least once, so that
    missing data is not read as zero."""
    reporters = obs.where(F.col("observation") == element).select(column)
    return df.join(reporters, column, "left_semi")
