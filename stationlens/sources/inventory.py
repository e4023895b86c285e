"""Element inventory: ``id latitude longitude element first_year last_year``
separated by runs of spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.columns import DECIMAL_PATTERN

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def read_inventory(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parses inventory lines; lines without exactly six well-formed fields
    are dropped and repeated rows count once."""
    fields = F.split(F.trim(F.col(column)), " +")
    f = [F.get(fields, i) for i in range(6)]
    ok = (
        (F.size(fields) == 6)
        & f[1].rlike(DECIMAL_PATTERN) & f[2].rlike(DECIMAL_PATTERN)
        & f[4].rlike(INTEGER_PATTERN) & f[5].rlike(INTEGER_PATTERN)
    )
    return (
        lines.where(F.coalesce(ok, F.lit(False)))
        .select(
            f[0].alias("station"),
            f[1].cast("double").alias("latitude"),
            f[2].cast("double").alias("longitude"),
            f[3].alias("element"),
            f[4].try_cast("int").alias("first_year"),
            f[5].try_cast("int").alias("last_year"),
        )
        .where(F.col("first_year").isNotNull() & F.col("last_year").isNotNull())
        .distinct()
    )
