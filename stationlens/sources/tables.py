"""Curated tables on storage: partitioned Parquet, partition selection and
registration for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.schemas import CURATED


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a (partitioned) Parquet table; partition columns come back as
    columns.  Passing ``schema`` fixes their types (a ``year=`` partition
    would otherwise read back as an integer)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Reads the curated observations table written by the curation job."""
    return read_table(spark, path, CURATED).select(*CURATED.fieldNames())


def read_partitions(spark: SparkSession, path: str, **values) -> DataFrame:
    """Reads chosen partitions, e.g. ``observation=['TMAX', 'PRCP']``.

    One scan of the table root with ``isin`` filters on the partition
    columns; Spark prunes the other partitions and absent values simply
    match nothing.
    """
    df = spark.read.parquet(path)
    for column, wanted in values.items():
        if isinstance(wanted, str):
            wanted = [wanted]
        df = df.where(F.col(column).isin(list(wanted)))
    return df


def register_tables(spark: SparkSession, observations_path: str, stations_path: str,
                    observations: str = "observations", stations: str = "stations") -> DataFrame:
    """Exposes the curated tables to SQL by name, for this session.

    Both become temporary views over their Parquet folders, partitions
    included.  So no table of the catalog is dropped or changed; one of the
    same name is hidden until the session ends or drops the view.  Returns one
    row per view with the row count SQL reports.
    """
    spark.read.parquet(observations_path).createOrReplaceTempView(observations)
    spark.read.parquet(stations_path).createOrReplaceTempView(stations)
    return spark.sql(
        f"SELECT '{observations}' AS table_name, COUNT(*) AS row_count FROM {observations} "
        f"UNION ALL SELECT '{stations}' AS table_name, COUNT(*) AS row_count FROM {stations}"
    )
