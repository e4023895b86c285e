"""Row filters.

Each filter is written on bare columns so that Catalyst can push it into the
Parquet or CSV scan (a predicate wrapped in a date format would block that).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.functions.columns import is_blank


def quality_passed(qflag: str = "qflag") -> Column:
    """A reading passed its quality checks when its flag is NULL or blank."""
    q = F.col(qflag)
    return q.isNull() | is_blank(q)


def filter_quality_passed(df: DataFrame, qflag: str = "qflag") -> DataFrame:
    """Keeps readings with no quality flag."""
    return df.where(quality_passed(qflag))


def filter_quality_flagged(df: DataFrame, qflag: str = "qflag") -> DataFrame:
    """Keeps readings that carry a quality flag; the complement of
    :func:`filter_quality_passed`."""
    return df.where(~quality_passed(qflag))


def filter_years(df: DataFrame, first: int = 1900, last: int = 2099, date: str = "date") -> DataFrame:
    """Inclusive year range on a date column."""
    d = F.col(date)
    return df.where((d >= F.lit(dt.date(first, 1, 1))) & (d <= F.lit(dt.date(last, 12, 31))))


def filter_after(df: DataFrame, day, date: str = "date") -> DataFrame:
    """Keeps dates strictly later than ``day``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return df.where(F.col(date) > F.lit(day))


def _month_start(month: str) -> dt.date:
    return dt.date(int(month[:4]), int(month[4:6]), 1)


def filter_from_month(df: DataFrame, first: str, date: str = "date") -> DataFrame:
    """Keeps dates in month ``first`` (``yyyyMM``) or later."""
    return df.where(F.col(date) >= F.lit(_month_start(first)))


def filter_months(df: DataFrame, first: str, last: str | None = None, date: str = "date") -> DataFrame:
    """Inclusive month range, ``yyyyMM`` bounds; the upper bound is optional."""
    d = F.col(date)
    cond = d >= F.lit(_month_start(first))
    if last is not None:
        cond = cond & (d < F.add_months(F.lit(_month_start(last)), 1))
    return df.where(cond)


def filter_positive(df: DataFrame, columns) -> DataFrame:
    """Every listed measure is above zero."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def filter_states(df: DataFrame, states, column: str = "state") -> DataFrame:
    """Keeps a set of states or provinces."""
    return df.where(F.col(column).isin(list(states)))


def filter_below(df: DataFrame, column: str = "avg_value", limit: float = 400) -> DataFrame:
    """Drops rows at or above a cap (and NULLs)."""
    return df.where(F.col(column) < F.lit(limit))
