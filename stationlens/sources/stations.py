"""The station file: one fixed-width line per station.

Two readers are offered: the fixed-column cut (the file's documented layout)
and a white-space tokenizer for copies of the file whose columns drifted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.columns import decimal_text

# 1-based (start, length) of each field of a station line.
FIXED_COLUMNS = {
    "station": (1, 11),
    "latitude": (12, 9),
    "longitude": (21, 10),
    "elevation": (31, 7),
    "state": (39, 2),
    "station_name": (42, 31),
}

STATION_ID_PATTERN = r"^\S{11}$"

_NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
# id, latitude, longitude, elevation, a two-character state, then the name up
# to the first double space.
DELIMITED_PATTERN = (
    rf"^\s*(\S{{11}}) +({_NUMBER}) +({_NUMBER}) +({_NUMBER}) +(\S{{2}}) +(\S.*?)(?:  .*)?$"
)


def parse_stations_fixed(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Cuts station lines at fixed columns.

    Pieces are trimmed; numbers become doubles with signs kept; a blank state
    is NULL; an elevation that is blank or not a number is NULL (-999.9, the
    archive's "unknown", is kept).  A line is rejected when its id is not 11
    non-blank characters or its latitude or longitude is not a number.
    Returns ``(stations, rejects)``; stations are distinct rows, rejects keep
    the line text.
    """
    line = F.col(column)

    def piece(name):
        start, length = FIXED_COLUMNS[name]
        return F.trim(F.substring(line, start, length))

    state = piece("state")
    parsed = lines.select(
        line.alias("line"),
        F.substring(line, 1, 11).alias("_id"),
        decimal_text(piece("latitude")).alias("latitude"),
        decimal_text(piece("longitude")).alias("longitude"),
        decimal_text(piece("elevation")).alias("elevation"),
        F.when(state != "", state).alias("state"),
        piece("station_name").alias("station_name"),
    )
    ok = F.coalesce(
        F.col("_id").rlike(STATION_ID_PATTERN)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        F.lit(False),
    )
    stations = parsed.where(ok).select(
        F.col("_id").alias("station"), "latitude", "longitude", "elevation", "state",
        "station_name",
    ).distinct()
    rejects = parsed.where(~ok).select("line")
    return stations, rejects


def parse_stations_delimited(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Tokenizes station lines on runs of spaces.

    Accepted lines hold an 11-character id, three signed numbers, a
    two-character state and a name that ends at the first double space.
    Lines without a state token are rejected.  Returns ``(stations, rejects)``.
    """
    line = F.col(column)
    ok = F.coalesce(line.rlike(DELIMITED_PATTERN), F.lit(False))

    def group(i):
        return F.regexp_extract(line, DELIMITED_PATTERN, i)

    stations = lines.where(ok).select(
        group(1).alias("station"),
        group(2).cast("double").alias("latitude"),
        group(3).cast("double").alias("longitude"),
        group(4).cast("double").alias("elevation"),
        group(5).alias("state"),
        F.trim(group(6)).alias("station_name"),
    ).distinct()
    rejects = lines.where(~ok).select(line.alias("line"))
    return stations, rejects

