"""Schemas of the raw and curated tables."""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, StringType, StructField, StructType,
)

# Field order of the yearly reading files (headerless CSV).
RAW_READINGS = StructType([
    StructField("station", StringType()),
    StructField("date", StringType()),
    StructField("observation", StringType()),
    StructField("value", IntegerType()),
    StructField("mflag", StringType()),
    StructField("qflag", StringType()),
    StructField("sflag", StringType()),
    StructField("obstime", StringType()),
])

# Reading files of the short variant carry no observation time.
RAW_READINGS_SHORT = StructType(RAW_READINGS.fields[:7])

STATIONS = StructType([
    StructField("station", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("elevation", DoubleType()),
    StructField("state", StringType()),
    StructField("station_name", StringType()),
])

STATION_ATTRIBUTES = ("latitude", "longitude", "elevation", "state", "station_name")

# The curated observations table: one row per distinct reading and station.
CURATED = StructType([
    StructField("station", StringType()),
    StructField("date", DateType()),
    StructField("observation", StringType()),
    StructField("value", IntegerType()),
    *STATIONS.fields[1:],
])

CURATED_COLUMNS = tuple(f.name for f in CURATED.fields)
READING_KEY = ("station", "date", "observation")


def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more field (``StructType.add`` would
    change the shared schema in place)."""
    return StructType([*schema.fields, StructField(name, data_type)])
