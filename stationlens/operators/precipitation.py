"""Daily precipitation, completed with totals over several days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Daily precipitation, a total over several days, and the number of its days.
PRECIPITATION = ("PRCP", "MDPR", "DAPR")
MOST_DAYS = 31


def complete_daily_precipitation(rows: DataFrame) -> DataFrame:
    """``station, date, precipitation, source`` of each day that was measured or
    lies within a total.

    A measured day has the mean of its distinct values (``daily``).  Any other
    day has an equal share of the total that covers it (``spread``), or the
    mean of the shares if there are several.  Totals below 0 and those that
    don't span 1 to 31 days are left out.  ``rows`` has one row per distinct
    reading.
    """
    element, value = F.col("observation"), F.col("value")
    days = rows.where(value.isNotNull()).groupBy("station", "date").agg(
        F.avg(F.when(element == "PRCP", value)).alias("daily"),
        F.collect_set(F.when((element == "MDPR") & (value >= 0), value)).alias("totals"),
        F.collect_set(F.when((element == "DAPR") & value.between(1, MOST_DAYS), value)).alias("spans"))
    measured = days.where("daily is not null").select("station", "date", "daily", F.lit(None).cast("double").alias("share"))
    totals = (days.where((F.size("totals") > 0) & (F.size("spans") > 0))
              .select("station", "date", "spans", F.explode("totals").alias("total"))
              .select("station", "date", "total", F.explode("spans").alias("n")))
    covered = F.explode(F.sequence(F.date_sub("date", F.col("n") - 1), F.col("date")))
    shares = totals.select("station", covered.alias("date"), F.lit(None).cast("double").alias("daily"),
                           (F.col("total") / F.col("n")).alias("share"))
    return measured.unionByName(shares).groupBy("station", "date").agg(
        F.coalesce(F.avg("daily"), F.avg("share")).alias("precipitation"),
        F.when(F.count("daily") > 0, "daily").otherwise("spread").alias("source"))
