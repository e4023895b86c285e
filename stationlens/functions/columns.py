"""Scalar column transforms.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain signed decimal number: digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters a blank field may hold.
WHITESPACE = " \t\n\r\f\u000b"


def is_blank(c) -> Column:
    """True for empty or white-space-only text (NULL stays NULL)."""
    return F.trim(_col(c), F.lit(WHITESPACE)) == F.lit("")


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def calendar_date(year, month, day) -> Column:
    """The date of year, month and day numbers, or NULL when they form no
    calendar date (month 13, 31 April, 29 February of a common year);
    computed arithmetically and never raising."""
    first = F.make_date(year, month, F.lit(1))
    valid = year.between(1, 9999) & month.between(1, 12) & (day >= 1)
    return F.when(valid, F.when(day <= F.dayofmonth(F.last_day(first)),
                                F.date_add(first, day - 1)))


def compact_date(c) -> Column:
    """``yyyyMMdd`` text to a date; anything but eight digits forming a real
    calendar date gives NULL, never an error."""
    c = _col(c)
    # The cast from ISO text takes half as long as parsing by a pattern.
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def decimal_text(c) -> Column:
    """Trimmed text to a double when it is a plain signed decimal number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def year_month(c="date") -> Column:
    """The ``yyyyMM`` period of a date."""
    return F.date_format(_col(c), "yyyyMM")


def scale_tenths(c) -> Column:
    """Tenths of a unit to units, as a double (-156 gives -15.6)."""
    return _col(c).cast("double") / F.lit(10.0)


def truncate_tenths(c) -> Column:
    """Tenths of a unit to whole units, cutting toward zero (-156 gives -15)."""
    c = _col(c)
    # Spark's remainder keeps the dividend's sign, so this cuts toward zero.
    return ((c - c % F.lit(10)) / F.lit(10)).cast("int")


def to_decimals(df: DataFrame, columns=("value", "latitude", "longitude", "elevation"),
                precision: int = 12, scale: int = 4) -> DataFrame:
    """Numbers to decimals, for key-value exports that require them."""
    return df.withColumns({c: F.col(c).cast(f"decimal({precision},{scale})") for c in columns})
