"""Streaming queries over an archive folder.

The delivered readings and corrections are consumed as file streams; each
query runs its stream to the end of what has arrived and returns the
resulting table.  A table may be a folder of files or a single one.  Table
and progress lie in one folder for each archive, so a later call continues
where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlens.plans.archive import curated_observations, load
from stationlens.plans.ingest import APPLY_READING_FIXES_SQL, BUILD_CURATED_SQL
from stationlens.plans.store import input_digest, is_folder
from stationlens.session import checkpoint_root, path_exists, table_path
from stationlens.sinks.writers import write_partitioned
from stationlens.sources.tables import read_curated
from stationlens.streaming.curation import start_incremental_curation
from stationlens.streaming.fixes import current_table, start_fix_merge


def _source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to keep in it."""
    path = table_path(root, name)
    return (path, None) if is_folder(spark, path) else (root, f"{name}.parquet")


def _home(spark: SparkSession, job: str, root: str, streamed: str, fixed: tuple[str, ...]) -> str:
    """The job's folder for an archive.  A streamed folder may grow; any other
    change of the inputs starts a new one."""
    path = table_path(root, streamed)
    steady = [table_path(root, t) for t in fixed] + ([] if is_folder(spark, path) else [path])
    return f"{checkpoint_root(spark)}/stationlens/{job}/{input_digest(spark, steady, path)}"


def incremental_curation(spark: SparkSession, root: str) -> DataFrame:
    """Curates the readings as a stream of arriving files; returns the
    observations table it appended to."""
    folder = _home(spark, "incremental_curation", root, "readings", ("station_lines",))
    source, glob = _source(spark, root, "readings")
    query = start_incremental_curation(
        spark, source, load(spark, root, "station_lines"), f"{folder}/observations",
        f"{folder}/checkpoint", glob=glob)
    query.awaitTermination()
    return read_curated(spark, f"{folder}/observations")


INCREMENTAL_CURATION_SQL = BUILD_CURATED_SQL


def streaming_fix_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the corrections stream into the curated observations; returns
    the stored table after the last merge."""
    folder = _home(spark, "streaming_fix_upsert", root, "reading_fixes", ("station_lines", "readings"))
    if not path_exists(spark, f"{folder}/base/_SUCCESS"):
        write_partitioned(curated_observations(spark, root), f"{folder}/base", by=("observation",))
    source, glob = _source(spark, root, "reading_fixes")
    query = start_fix_merge(spark, source, load(spark, root, "station_lines"), f"{folder}/log",
                            f"{folder}/checkpoint", glob=glob)
    query.awaitTermination()
    return current_table(spark, f"{folder}/base", f"{folder}/log")


STREAMING_FIX_UPSERT_SQL = APPLY_READING_FIXES_SQL
