"""Curating reading files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlens.elements import CURATED, DEFAULT_COUNTRY
from stationlens.operators.curate import attach_stations, select_readings
from stationlens.schemas import CURATED_COLUMNS, RAW_READINGS
from stationlens.session import path_exists
from stationlens.sources.stations import parse_stations_fixed


def _null_safe_anti(new: DataFrame, old: DataFrame, columns) -> DataFrame:
    cond = None
    for c in columns:
        eq = new[c].eqNullSafe(old[c])
        cond = eq if cond is None else cond & eq
    return new.join(old, cond, "left_anti")


def merge_new_rows(spark: SparkSession, rows: DataFrame, out: str,
                   by=("observation",)) -> None:
    """Appends the rows of ``rows`` not yet in the table at ``out``.

    Rows are deduplicated within the batch and anti-joined (NULL-safe, on
    every column) against the table, limited by partition and date range to
    what the batch can collide with.  Running the same batch twice appends
    nothing the second time.
    """
    rows = rows.dropDuplicates().persist()
    try:
        bounds = rows.agg(F.collect_set("observation").alias("obs"),
                          F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if not bounds["obs"]:
            return
        fresh = rows
        if path_exists(spark, out):
            old = (spark.read.parquet(out).select(*CURATED_COLUMNS)
                   .where(F.col("observation").isin(bounds["obs"])
                          & F.col("date").between(bounds["lo"], bounds["hi"])))
            fresh = _null_safe_anti(rows, old, CURATED_COLUMNS)
        fresh.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(out)
    finally:
        rows.unpersist()


def start_incremental_curation(spark: SparkSession, source: str, station_lines: DataFrame,
                               out: str, checkpoint: str, file_format: str = "parquet",
                               glob: str | None = None, max_files_per_trigger: int | None = None,
                               available_now: bool = True, country: str = DEFAULT_COUNTRY,
                               elements=CURATED) -> StreamingQuery:
    """Starts curating reading files that land in ``source``.

    ``station_lines`` is static.  Progress lives in ``checkpoint``; each
    micro-batch is merged with :func:`merge_new_rows` into ``out``
    (partitioned by observation), so the table equals the batch curation of
    everything that has arrived.
    """
    reader = spark.readStream.schema(RAW_READINGS).format(file_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source)
    stations = parse_stations_fixed(station_lines)[0]
    rows = select_readings(raw, country, "passed", elements, 1900, 2099)

    def merge(batch: DataFrame, batch_id: int) -> None:
        joined = attach_stations(batch, stations, bound=station_lines).select(*CURATED_COLUMNS)
        merge_new_rows(spark, joined, out)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
