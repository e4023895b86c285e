"""Estimates for months that a station didn't measure, from its nearest neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.elements import MART_ELEMENTS
from stationlens.operators.marts import element_mart

EARTH_RADIUS_KM = 6371.0

#: Cells in km: the largest hold the globe, smaller ones than the least save nothing.
GLOBE, LEAST_CELL = 13_000.0, 1.0
#: So many pairs of stations are compared at once.
PAIRS = 2_000_000


def _month_estimates(elements: list[str], n: int):
    """Estimates every station's mean of each element from its ``n`` nearest
    neighbours that have it, for one month.  Workers need nothing else of this package.

    Cells are as small as the stations of the month allow.  All points within
    a cell's size of a station lie in its own cube or the 26 around it, so a
    station is done once its last neighbour is that near; only the others are
    searched for in cells of twice the size.
    """
    radius, globe, least, most = EARTH_RADIUS_KM, GLOBE, LEAST_CELL, PAIRS

    def nearest(lat, lon, known):
        """The ``n`` nearest others among the places ``known`` of each place, by
        distance and then number, and how far these are; -1 where there are fewer."""
        points = radius * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        near, far = np.full((len(lat), n), -1), np.full((len(lat), n), np.inf)

        def cells(size):
            width = int(2 * radius / size) + 6
            x, y, z = np.floor(points / size).astype(np.int64).T + width // 2
            return (x * width + y) * width + z, width

        size = globe
        while size > least and len(known) > 2 * len(np.unique(cells(size)[0][known])):
            size /= 2
        left = np.arange(len(lat))
        while len(left):
            cell, width = cells(size)
            order = known[np.argsort(cell[known], kind="stable")]
            around = cell[left, None] + np.array([(i * width + j) * width for i in (-1, 0, 1) for j in (-1, 0, 1)])
            first = np.searchsorted(cell[order], around - 1, "left")
            count = np.searchsorted(cell[order], around + 1, "right") - first
            total, done, start = np.cumsum(count.sum(axis=1)), np.zeros(len(left), bool), 0
            while start < len(left):
                before = total[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(total, before + most, "right")))
                c = count[start:end].ravel()
                a = np.repeat(np.arange(start, end), count[start:end].sum(axis=1))
                b = order[np.arange(len(a)) + np.repeat(first[start:end].ravel() - np.cumsum(c) + c, c)]
                own = left[a]
                half = (np.sin((lat[b] - lat[own]) / 2) ** 2
                        + np.cos(lat[own]) * np.cos(lat[b]) * np.sin((lon[b] - lon[own]) / 2) ** 2)
                km = 2 * radius * np.arcsin(np.minimum(np.sqrt(half), 1.0))
                use = (b != own) & ((km <= size) | (size >= globe))
                a, b, km = a[use], b[use], km[use]
                rank = np.lexsort((b, km, a))
                a, b, km = a[rank], b[rank], km[rank]
                nth = np.arange(len(a)) - np.searchsorted(a, a)
                a, b, km, nth = (v[nth < n] for v in (a, b, km, nth))
                full = np.bincount(a - start, minlength=end - start) == n
                done[start:end] = full | (size >= globe)
                use = done[a]
                near[left[a[use]], nth[use]], far[left[a[use]], nth[use]] = b[use], km[use]
                start = end
            left, size = left[~done], size * 2 if size * 2 < globe else globe
        return near, far

    def work(month: pa.Table) -> pa.Table:
        month = month.sort_by("station")
        lat, lon = (np.radians(month.column(c).to_numpy()) for c in ("latitude", "longitude"))
        found = []
        for element in elements:
            values = month.column(element.lower())
            known = np.flatnonzero(values.is_valid().to_numpy())
            near, far = nearest(lat, lon, known)
            numbers, total = np.append(values.fill_null(0.0).to_numpy(), 0.0), np.zeros(len(lat))
            for k in range(n):
                total += numbers[near[:, k]]
            neighbours = (near >= 0).sum(axis=1)
            rows = np.flatnonzero(neighbours)
            found.append(pa.table({
                "station": month.column("station").take(rows), "year_month": month.column("year_month").take(rows),
                "observation": pa.array([element] * len(rows), pa.string()), "value": values.take(rows),
                "estimate": total[rows] / neighbours[rows], "neighbours": neighbours[rows].astype(np.int32),
                "nearest_km": far[rows, 0]}))
        return pa.concat_tables(found)

    return work


def neighbour_estimates(obs: DataFrame, store, n: int = 3) -> DataFrame:
    """An estimate for each station, month and main element without a mean,
    if the station measured anything that month and another one has the element.

    It is the mean of the ``n`` nearest stations that have one, at any distance;
    of equally distant ones, those with the lower id count.  ``typical_error``
    tells how far such estimates lie from the measured means: every measured
    month is estimated in the same way, without its own station.

    A task compares the stations of one month, with one row for each.
    ``store`` writes a table and reads it back.
    """
    places = (obs.groupBy("station").agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))
              .where("latitude is not null and longitude is not null"))
    months = element_mart(obs, ["station"]).join(places, "station")
    found = store(months.groupBy("year_month").applyInArrow(
        _month_estimates(list(MART_ELEMENTS), n), "station string, year_month string, observation string, value double, "
        "estimate double, neighbours int, nearest_km double"))
    errors = found.where("value is not null").groupBy("observation").agg(F.avg(F.abs(F.col("estimate") - F.col("value"))).alias("typical_error"))
    return (found.where("value is null").join(F.broadcast(errors), "observation", "left")
            .select("station", "year_month", "observation", "estimate", "neighbours", "nearest_km", "typical_error"))
