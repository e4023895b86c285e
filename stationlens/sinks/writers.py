"""Parquet and CSV writers and write layouts.

Partitioned writes default to a ``rebalance`` hint on the partition columns:
adaptive execution then sizes the write tasks from the real data, so each
element gets a few well-sized files instead of one file per task and element
(round-robin ``repartition(n)``) or one huge task per element
(``repartition('observation')``, which a skewed element would overload).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_dimension(df: DataFrame, path: str, mode: str = "overwrite",
                    single_file: bool = True) -> str:
    """Writes a small table as Parquet, in one file when asked.  Only for
    tables whose size is bounded (stations, code lists)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).parquet(path)
    return path


def layout(df: DataFrame, by=(), n: int | None = None, how: str = "rebalance") -> DataFrame:
    """Sets the write parallelism: ``n`` tasks by round-robin, or (default) a
    rebalance on the partition columns sized by adaptive execution."""
    if n is not None:
        return df.repartition(n)
    if how == "rebalance":
        return df.hint("rebalance", *by) if by else df.hint("rebalance")
    return df


def write_partitioned(df: DataFrame, path: str, by=("observation",), mode: str = "overwrite",
                      n: int | None = None, how: str = "rebalance",
                      max_records_per_file: int | None = None, sort=()) -> str:
    """Parquet partitioned by ``by``.  ``mode`` is checked before anything is
    written, so a rerun either replaces the output or fails up front.

    ``sort`` orders rows inside each file (after the partition columns, which
    the writer needs first; sorting by ``sort`` alone would be undone by the
    writer's own sort on the partition columns).  Sorted files compress
    better and give tight Parquet min/max statistics for pruning.
    """
    if mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown write mode {mode!r}")
    out = layout(df, by, n, how)
    if sort:
        out = out.sortWithinPartitions(*by, *sort)
    writer = out.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, by=(), single_file: bool = False,
              mode: str = "overwrite", compression: str | None = None,
              header: bool = True, max_records_per_file: int | None = None) -> str:
    """CSV with a header, partitioned by ``by`` (or one file for small
    results).  NULL is written as an empty field, which reads back as NULL."""
    out = df.coalesce(1) if single_file else layout(df, by)
    writer = out.write.mode(mode).option("header", header)
    if compression:
        writer = writer.option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
    return path


# Stands for a quoted empty field while it is read; no text holds it.
_EMPTY = "\u0001"


def read_csv_typed(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Reads CSV written by :func:`write_csv` back with a schema; partition
    columns are recovered from the folder names as text and cast.  A quoted
    empty field is empty text, a bare one is NULL."""
    data_fields = [f for f in schema.fields]
    df = (spark.read.option("header", header).option("basePath", path)
          .option("emptyValue", _EMPTY).csv(path))

    def typed(f):
        text = F.col(f.name)
        return F.when(text.cast("string") == _EMPTY, "").otherwise(text).cast(f.dataType).alias(f.name)

    return df.select(*[typed(f) for f in data_fields])


def resplit_csv(raw: DataFrame, path: str, max_records: int = 1_000_000,
                by_year: bool = True, mode: str = "overwrite") -> str:
    """Rewrites a reading archive as headerless gzip CSV parts of at most
    ``max_records`` rows, grouped in ``year=`` folders, so later scans split
    into many parallel tasks (a single gzip file is never split).  Text is
    written unchanged; an empty field reads back as NULL."""
    df = raw.withColumn("year", F.substring("date", 1, 4)) if by_year else raw
    writer = layout(df, ("year",) if by_year else ()).write.mode(mode) \
        .option("compression", "gzip").option("header", False) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("maxRecordsPerFile", max_records)
    if by_year:
        writer = writer.partitionBy("year")
    writer.csv(path)
    return path


def read_archive_parts(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads parts written by :func:`resplit_csv` with the archive schema,
    keeping spaces inside fields; ``year`` comes from the folder names."""
    return (spark.read.schema(schema).option("basePath", path)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def upsert_keyed(target: DataFrame, updates: DataFrame, key) -> DataFrame:
    """Put-by-key: every update row replaces all stored rows with its key;
    other stored rows stay.  Idempotent: applying the same updates again
    gives the same rows.  The caller writes the result to a new location."""
    key = list(key)
    kept = target.join(updates.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def layout_report(spark: SparkSession, path: str) -> DataFrame:
    """File count and bytes per partition folder of a written table, read from
    file metadata only (no file content is loaded)."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(path).select("path", "length")
    )
    rel = F.regexp_replace(F.col("path"), "^.*?" + _escape(path.rstrip("/")) + "/?", "")
    part = F.regexp_replace(rel, "/?[^/]*$", "")
    return (
        files.where(~F.element_at(F.split(F.col("path"), "/"), -1).startswith("_"))
        .where(~F.element_at(F.split(F.col("path"), "/"), -1).startswith("."))
        .groupBy(part.alias("partition"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    )


def _escape(text: str) -> str:
    import re
    return re.escape(text.replace("file://", ""))
