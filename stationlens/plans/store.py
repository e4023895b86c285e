"""The curated store: curated observations and stations written once per
version of the raw inputs and shared by every analytic query.

This is the archive's batch architecture: curation runs once, writing
Parquet partitioned by element, and the analyses read that table (pruning
to the elements they need) instead of re-parsing raw text.  A store is named
by a digest of the path, size and modification time of every input file, so a
new delivery gets a new store and a stale one is never read.  Each build
writes a folder of its own and then commits it with one small pointer file.
A build that stops before that leaves nothing that others would read, and the
next query builds anew.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stationlens.schemas import CURATED, with_field
from stationlens.session import checkpoint_root

#: The ``decade`` of rows that aren't split by it.
ALL_YEARS = 0


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of files and not a single file."""
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def input_digest(spark: SparkSession, paths, extra: str = "") -> str:
    """Digest of the path, size and modification time of every file of the
    input tables.  Folders are listed by Spark; their own times don't count,
    since some object stores have none."""
    parts = [extra]
    for path in paths:
        fs, p = _fs(spark, path)
        status = fs.getFileStatus(p)
        if status.isDirectory():
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                     .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
            parts.append(f"{path}|{tuple(files.agg(F.count('*'), F.sum('h'), F.max('h')).first())}")
        else:
            parts.append(f"{path}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def _committed(spark: SparkSession, folder: str) -> str | None:
    """The build that the pointer file of a store names."""
    fs, pointer = _fs(spark, f"{folder}/CURRENT")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        name = bytes(stream.readNBytes(64)).decode()
    finally:
        stream.close()
    return f"{folder}/{name}" if name else None


def _commit(spark: SparkSession, folder: str, name: str) -> None:
    """Points the store to a finished build, in one rename."""
    fs, draft = _fs(spark, f"{folder}/{name}.pointer")
    stream = fs.create(draft, True)
    stream.write(bytearray(name.encode()))
    stream.close()
    _, pointer = _fs(spark, f"{folder}/CURRENT")
    if fs.exists(pointer) or not fs.rename(draft, pointer):
        fs.delete(draft, False)


def curated_store(spark: SparkSession, inputs, build, tag: str) -> tuple[str, str]:
    """Paths of the store's ``observations`` and ``stations`` for the input
    table paths ``inputs``, building them with ``build(stations_path, observations_path)``
    when absent.  Of two builds at once, the first to commit is kept and the
    other removes its own copy.
    """
    folder = f"{checkpoint_root(spark)}/stationlens/store/{input_digest(spark, inputs, tag)}"
    current = _committed(spark, folder)
    if current is None:
        name = uuid.uuid4().hex
        own = f"{folder}/{name}"
        build(f"{own}/stations", f"{own}/observations")
        _commit(spark, folder, name)
        current = _committed(spark, folder) or own
        if current != own:
            fs, path = _fs(spark, own)
            fs.delete(path, True)
    return f"{current}/observations", f"{current}/stations"


def read_observations(spark: SparkSession, path: str, years: tuple[int, int] | None = None) -> DataFrame:
    """The stored observations; with ``years`` only the decades that hold them."""
    rows = spark.read.schema(with_field(CURATED, "decade", IntegerType())).parquet(path)
    if years:
        rows = rows.where((F.col("decade") == ALL_YEARS) | F.col("decade").between(years[0] - years[0] % 10, years[1]))
    return rows.select(*CURATED.fieldNames())
