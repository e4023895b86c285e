"""Merging corrections into the curated observations as they arrive.

The stored table is a base (the curated observations) plus a log of accepted
corrections, one partition per micro-batch.  A batch's merge is the write of
its log partition: written in one job commit, and overwritten whole if the
batch is replayed after a restart, so it is all-or-nothing and never
doubled.  The current table resolves every key to its latest delivery across
the whole log, so an older fix arriving late never replaces a newer one.
:func:`compact` folds the log into a new base when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from stationlens.operators.curate import attach_stations, distinct_readings, select_readings
from stationlens.plans.ingest import latest_fixes
from stationlens.schemas import CURATED_COLUMNS, RAW_READINGS, with_field
from stationlens.session import path_exists
from stationlens.sinks.writers import upsert_keyed, write_partitioned
from stationlens.sources.stations import parse_stations_fixed
from stationlens.sources.tables import read_curated

FIX_SCHEMA = with_field(RAW_READINGS, "delivered_at", TimestampType())
KEY = ("station", "date", "observation")


def merge_fix_batch(batch: DataFrame, batch_id: int, stations: DataFrame,
                    bound: DataFrame | None, log: str) -> None:
    """Merges one micro-batch of selected corrections: each key's latest fix
    in the batch is written as the log partition of ``batch_id``.  A replay
    of the same batch overwrites that partition with the same rows."""
    fixes = attach_stations(distinct_readings(batch), stations, bound=bound)
    winners = latest_fixes(fixes.select(*CURATED_COLUMNS, "delivered_at"))
    winners.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def start_fix_merge(spark: SparkSession, source: str, station_lines: DataFrame, log: str,
                    checkpoint: str, file_format: str = "parquet", glob: str | None = None,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Starts merging correction files that land in ``source`` into the log
    at ``log``."""
    reader = spark.readStream.schema(FIX_SCHEMA).format(file_format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source)
    stations = parse_stations_fixed(station_lines)[0]
    rows = select_readings(raw, keep=("delivered_at",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_fix_batch(batch, batch_id, stations, station_lines, log)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, base: str, log: str) -> DataFrame:
    """The stored table as of the last merged batch: the base with each
    logged key replaced by its latest delivery."""
    stored = read_curated(spark, base)
    winners = latest_logged(spark, log)
    if winners is None:
        return stored
    return upsert_keyed(stored, winners.select(*CURATED_COLUMNS), KEY)


def latest_logged(spark: SparkSession, log: str) -> DataFrame | None:
    """Each corrected key's latest delivery among the finished batches, or
    None before the first; a batch that is still being written doesn't count."""
    if not path_exists(spark, log):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [s.getPath().toString() for s in fs.listStatus(folder) if s.isDirectory()]
    finished = [b for b in batches if path_exists(spark, f"{b}/_SUCCESS")]
    return latest_fixes(spark.read.parquet(*finished)) if finished else None


def compact(spark: SparkSession, base: str, log: str, out: str, new_log: str) -> str:
    """Writes the current table as a new base at ``out`` (partitioned by
    observation); the old base and log stay untouched.

    ``new_log`` starts with the latest delivery of each corrected key, so an
    older correction that arrives later still loses against it.
    """
    write_partitioned(current_table(spark, base, log), out, by=("observation",))
    winners = latest_logged(spark, log)
    if winners is not None:
        winners.write.mode("overwrite").parquet(f"{new_log}/batch_id=compacted")
    return out


