"""Same-day alignment of elements.

The analyses compare several elements of one station and day (gust with the
three temperatures, snow depth with rain, ...).  Written as self-joins this
takes one scan and one exchange per element; here it is a single grouped pass
over (station, date).  Repeated keys keep inner-join semantics: a station-day
with two WSFG rows and one row of each temperature yields two combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.columns import year_month
from stationlens.functions.filters import filter_from_month
from stationlens.schemas import STATION_ATTRIBUTES

DAY_KEYS = ("station", "date")


def _name(element: str) -> str:
    return element.lower()


def align_elements(obs: DataFrame, required, optional=(), attributes=STATION_ATTRIBUTES) -> DataFrame:
    """One row per combination of one row of each element of a station-day.

    Every ``required`` element must be present (inner-join semantics); each
    ``optional`` element contributes NULL when absent (left-join semantics).
    Value columns are named after the lower-case element codes; NULL values
    are kept.  Station-days are small, bounded groups, so collecting their
    rows is safe at any scale.
    """
    required, optional = list(required), list(optional)
    elements = required + optional
    obs_col = F.col("observation")
    grouped = (
        obs.where(obs_col.isin(elements))
        .groupBy(*DAY_KEYS, *attributes)
        .agg(*[
            F.collect_list(F.when(obs_col == e, F.struct(F.col("value").alias("v")))).alias(_name(e))
            for e in elements
        ])
    )
    present = F.lit(True)
    for e in required:
        present = present & (F.size(_name(e)) > 0)
    rows = grouped.where(present)
    # One generator per step; the struct field is read out afterwards.
    for e in required:
        rows = rows.withColumn(_name(e), F.explode(_name(e)))
    for e in optional:
        rows = rows.withColumn(_name(e), F.explode_outer(_name(e)))
    return rows.select(*DAY_KEYS, *attributes,
                       *[F.col(_name(e)).getField("v").alias(_name(e)) for e in elements])


def align_elements_left(obs: DataFrame, anchor: str, others, attributes=STATION_ATTRIBUTES) -> DataFrame:
    """Every anchor reading with the other elements of its station-day, NULL
    where absent."""
    return align_elements(obs, [anchor], others, attributes)


def day_element_sums(obs: DataFrame, elements, attributes=STATION_ATTRIBUTES) -> DataFrame:
    """Per station-day and element: row count ``n_e``, non-NULL count ``c_e``
    and sum ``s_e`` of the values, and the number of combinations ``k``.

    This is what the profile aggregates need: the sum over all combinations
    of element e's values is ``s_e * k / n_e``, computed in exact integers.
    """
    elements = list(elements)
    obs_col = F.col("observation")
    aggs = []
    for e in elements:
        hit = obs_col == e
        aggs += [
            F.count(F.when(hit, F.lit(1))).alias(f"n_{_name(e)}"),
            F.count(F.when(hit, F.col("value"))).alias(f"c_{_name(e)}"),
            F.sum(F.when(hit, F.col("value").cast("long"))).alias(f"s_{_name(e)}"),
        ]
    days = obs.where(obs_col.isin(elements)).groupBy(*DAY_KEYS, *attributes).agg(*aggs)
    k = F.lit(1).cast("long")
    present = F.lit(True)
    for e in elements:
        k = k * F.col(f"n_{_name(e)}")
        present = present & (F.col(f"n_{_name(e)}") > 0)
    return days.where(present).withColumn("k", k)


def combination_means(days: DataFrame, elements, by, tenths=()) -> DataFrame:
    """Means over all combinations per group, from :func:`day_element_sums`.

    Each element's mean ignores its NULL values; elements in ``tenths`` are
    reported in whole units (value / 10), unrounded.
    """
    aggs = []
    for e in elements:
        n = _name(e)
        weight = F.col("k") / F.col(f"n_{n}")  # combinations per row of e
        weight = weight.cast("long")
        total = F.sum(F.col(f"s_{n}") * weight)
        count = F.sum(F.col(f"c_{n}") * weight)
        mean = F.try_divide(total.cast("double"), count.cast("double"))
        aggs.append((mean / F.lit(10.0) if e in tenths else mean).alias(n))
    return days.groupBy(*by).agg(*aggs)


def monthly_profile(obs: DataFrame, anchor: str, by, first_month: str | None = None,
                    temperatures=("TMAX", "TMIN", "TAVG")) -> DataFrame:
    """Means of the anchor (stored unit) and of the temperatures (degrees C)
    over the station-days that have all of them, per ``by`` and year_month.
    Only the station attributes named in ``by`` travel through the shuffle."""
    elements = [anchor, *temperatures]
    attributes = [c for c in by if c in STATION_ATTRIBUTES]
    if first_month is not None:
        obs = filter_from_month(obs, first_month)
    days = day_element_sums(obs, elements, attributes).withColumn("year_month", year_month("date"))
    return combination_means(days, elements, [*by, "year_month"], tenths=set(temperatures))
