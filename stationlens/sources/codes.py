"""Country and state code lists: a two-letter code, a space, then a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parse_code_lines(lines: DataFrame, column: str, skip_blank: bool) -> DataFrame:
    line = F.col(column)
    keep = F.length(line) >= 4
    if skip_blank:
        keep = keep & (F.trim(line) != "")
    return (
        lines.where(keep)
        .select(F.substring(line, 1, 2).alias("code"),
                F.trim(F.substring(line, 4, 1 << 20)).alias("name"))
        .distinct()
    )


def read_countries(lines: DataFrame, column: str = "line") -> DataFrame:
    """Country list -> ``code, name``; commas and brackets in names are kept,
    and lines differing only in trailing spaces count once."""
    return _parse_code_lines(lines, column, skip_blank=True)


def read_states(lines: DataFrame, column: str = "line") -> DataFrame:
    """State and province list -> ``code, name``; lines shorter than four
    characters are skipped."""
    return _parse_code_lines(lines, column, skip_blank=False)
