"""Keyed per-element exports for key-value consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.elements import EXPORTED
from stationlens.functions.columns import to_decimals
from stationlens.sinks.writers import write_partitioned

EXPORT_COLUMNS = ("observation", "station", "date", "value", "latitude", "longitude",
                  "elevation", "state", "station_name")


def keyed_by_element(obs: DataFrame, elements=EXPORTED) -> DataFrame:
    """One row per element, station and date (any one of a repeated key's
    rows), numbers as decimal(12,4)."""
    rows = obs.where(F.col("observation").isin(list(elements)))
    one_per_key = rows.dropDuplicates(["observation", "station", "date"])
    return to_decimals(one_per_key).select(*EXPORT_COLUMNS)


def export_by_element(obs: DataFrame, root: str, elements=EXPORTED, mode: str = "overwrite") -> DataFrame:
    """Writes one keyed table per element under ``root/observation=X`` in a
    single partitioned write; inside each table the element column is implied
    by the folder.  Returns the exported rows."""
    keyed = keyed_by_element(obs, elements)
    write_partitioned(keyed, root, by=("observation",), mode=mode, sort=("station", "date"))
    return keyed
