"""Token counts of the documents in flat token files without an index.

A token file is a plain sequence of little-endian unsigned ids in which an
end-of-document id follows each document.  The files are cut into blocks that
tasks scan side by side for that id.  A document that crosses blocks is
stitched with a prefix scan over one summary row for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlens.llm.storage import stored

#: Bytes that a task reads at a time.
BLOCK_BYTES = 8 << 20

_SCAN = "file string, block long, nth long, previous long, position long, last boolean"


def open_range(path: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start``, on any file system that Arrow
    reads; Spark writes local paths with one slash and S3 ones as s3a."""
    scheme, _, rest = path.partition(":")
    uri = {"file": "file://" + "/" + rest.lstrip("/"), "s3a": "s3:" + rest}.get(scheme, path)
    system, name = fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as f:
        f.seek(start)
        return f.read(size)


def _scan(separator: int, width: int, read):
    kind = np.dtype(f"<u{width}")

    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                start = row["block"] * BLOCK_BYTES
                size = min(BLOCK_BYTES, row["length"] - start) // width * width
                ids = np.frombuffer(read(row["file"], start, size), kind)
                at = np.flatnonzero(ids == separator) + start // width
                # The block's tokens after its last separator are a row as well.
                at = np.append(at, start // width + len(ids))
                n = len(at)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([row["file"]] * n, pa.string()),
                    "block": pa.array(np.full(n, row["block"]), pa.int64()),
                    "nth": pa.array(np.arange(n), pa.int64()),
                    "previous": pa.array(np.insert(at[:-1], 0, -1), pa.int64(), mask=np.arange(n) == 0),
                    "position": pa.array(at, pa.int64()),
                    "last": pa.array(np.arange(n) == n - 1)})

    return work


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2,
                 read=open_range) -> DataFrame:
    """Tokens of each document: ``file, document, start, n_tokens``.

    ``path`` is a file or folder of token files, ``width`` the bytes of an id
    (2 or 4) and ``separator`` the end-of-document id, which isn't counted.
    ``document`` numbers a file's documents from 0; ``start`` is the index of
    the first token.  Two separators in a row enclose a document of 0 tokens.
    Tokens after the last separator form a document too, unless there are
    none.  An empty file has no documents, and bytes at its end that don't
    fill an id are ignored.  ``read(path, start, size)`` reads a range.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), "length").where(F.col("length") >= width))
    blocks = files.select("file", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / BLOCK_BYTES))).alias("block"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(blocks.repartition(partitions, "file", "block")
                   .mapInArrow(_scan(separator, width, read), _SCAN), "token-scan")
    before = (Window.partitionBy("file").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks_end = (found.where("last").select("file", "block", "previous", "nth")
                  .withColumns({"carry": F.last("previous", ignorenulls=True).over(before),
                                "documents": F.coalesce(F.sum("nth").over(before), F.lit(0)),
                                "final": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()})
                  .select("file", "block", "carry", "documents", "final"))
    start = F.coalesce("previous", "carry", F.lit(-1).cast("long")) + 1
    return (found.join(blocks_end, ["file", "block"])
            .where(~F.col("last") | (F.col("final") & (F.col("position") > start)))
            .select("file", (F.col("documents") + F.col("nth")).alias("document"),
                    start.alias("start"), (F.col("position") - start).alias("n_tokens")))
