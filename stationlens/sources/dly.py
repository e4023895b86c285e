"""Month records in the 269-character fixed-width ``.dly`` format.

Columns (1-based): station 1-11, year 12-15, month 16-17, element 18-21, then
31 day slots of 8 characters from column 22: a 5-character value (``-9999``
when missing) and one character each for mflag, qflag and sflag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.columns import calendar_date
from stationlens.sources.layout import spread

RECORD_LENGTH = 269
DAYS = 31
MISSING = -9999


def _flag(line, pos):
    """A one-character flag; a blank one is NULL."""
    c = F.substring(line, pos, F.lit(1))
    return F.when(F.trim(c) != "", c)


def _slot(line, d):
    """Day slot ``d`` (0-based column) of a record: value and three flags."""
    start = F.lit(22) + F.lit(8) * d
    return F.struct(
        F.trim(F.substring(line, start, F.lit(5))).try_cast("int").alias("value"),
        _flag(line, start + 5).alias("mflag"),
        _flag(line, start + 6).alias("qflag"),
        _flag(line, start + 7).alias("sflag"),
    )


def read_dly_wide(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per month record of exactly 269 characters: the four keys and
    ``days``, an array of 31 ``(value, mflag, qflag, sflag)`` structs in day
    order.  ``-9999`` is kept; blank flags are NULL; repeats stay."""
    line = F.col(column)
    return spread(lines).where(F.length(line) == RECORD_LENGTH).select(
        F.substring(line, 1, 11).alias("station"),
        F.substring(line, 12, 4).try_cast("int").alias("year"),
        F.substring(line, 16, 2).try_cast("int").alias("month"),
        F.substring(line, 18, 4).alias("element"),
        F.transform(F.sequence(F.lit(0), F.lit(DAYS - 1)), lambda d: _slot(line, d)).alias("days"),
    )


def dly_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that are not well-formed month records: wrong length, or a year or
    month that is not all digits."""
    line = F.col(column)
    ok = (
        (F.length(line) == RECORD_LENGTH)
        & F.substring(line, 12, 4).rlike("^[0-9]{4}$")
        & F.substring(line, 16, 2).rlike("^[0-9]{2}$")
    )
    return lines.where(~F.coalesce(ok, F.lit(False))).select(line.alias("line"))


def read_dly_long(lines: DataFrame, column: str = "line") -> DataFrame:
    """Unpivots month records to one row per recorded day.

    Missing slots (``-9999``) and impossible dates (day 29 of a common-year
    February, day 31 of a 30-day month) give no row; a fully missing month
    gives none and raises nothing.  Repeated lines give repeated rows.
    """
    line = F.col(column)
    records = spread(lines).where(
        (F.length(line) == RECORD_LENGTH)
        & F.substring(line, 12, 4).rlike("^[0-9]{4}$")
        & F.substring(line, 16, 2).rlike("^[0-9]{2}$")
    ).select(line.alias("line"), F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("d"))
    slots = records.select(
        F.substring("line", 1, 11).alias("station"),
        F.substring("line", 12, 4).cast("int").alias("year"),
        F.substring("line", 16, 2).cast("int").alias("month"),
        F.substring("line", 18, 4).alias("element"),
        "d",
        _slot(F.col("line"), F.col("d")).alias("slot"),
    )
    return (
        slots.where(F.col("slot.value") != MISSING)
        .select(
            "station",
            calendar_date(F.col("year"), F.col("month"), F.col("d") + 1).alias("date"),
            "element",
            F.col("slot.value").alias("value"),
            F.col("slot.mflag").alias("mflag"),
            F.col("slot.qflag").alias("qflag"),
            F.col("slot.sflag").alias("sflag"),
        )
        .where(F.col("date").isNotNull())
    )
