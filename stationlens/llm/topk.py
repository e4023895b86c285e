"""Exact top-k search by inner product, through distributed histograms.

Every query is scored against every candidate, block by block.  The tasks send
histograms of the scores instead of the scores; each round narrows a query's
interval to the bin that holds its k-th highest score, until the bin is one
value wide.  A last pass keeps the scores at or above that value and breaks
ties by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.storage import stored

#: Vectors in a block; a block pair is the unit of work and bounds its memory.
BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Bits of the score that each round of histograms settles.
ROUND_BITS = 11

_BLOCK = "slot long, dim int, ids binary, matrix binary, peak double"


def _pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One row for a group of vectors of one length: ids and an int64 matrix."""
    ids = table.column("vec_id").combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
    values = pa.concat_arrays([c.values[c.offsets[0].as_py():c.offsets[-1].as_py()]
                               for c in table.column("scaled").chunks])
    matrix = values.to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    matrix = matrix[order]
    peak = float(np.sqrt((matrix.astype(float) ** 2).sum(axis=1)).max()) if matrix.size else 0.0
    return pa.table({"slot": pa.array([key[0].as_py()], pa.int64()),
                     "dim": pa.array([key[1].as_py()], pa.int32()),
                     "ids": pa.array([ids[order].tobytes()], pa.binary()),
                     "matrix": pa.array([matrix.tobytes()], pa.binary()),
                     "peak": pa.array([peak], pa.float64())})


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    slots = max(1, -(-vectors.count() // rows))
    return stored(
        vectors.withColumn("slot", F.pmod(F.xxhash64("vec_id"), F.lit(slots)))
        .select("slot", "dim", "vec_id", "scaled")
        .groupBy("slot", "dim").applyInArrow(_pack, _BLOCK), name)


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and the scores of a block pair; a query's own
    row gets no valid score (mask False)."""
    dim = row["dim"]
    q_ids, c_ids = (np.frombuffer(row[k], np.int64) for k in ("q_ids", "ids"))
    q = np.frombuffer(row["q_matrix"], np.int64).reshape(len(q_ids), dim)
    c = np.frombuffer(row["matrix"], np.int64).reshape(len(c_ids), dim)
    if row["q_peak"] * row["peak"] < 2 ** 52:  # every partial sum is exact as a double
        scores = (q.astype(float) @ c.T.astype(float)).astype(np.int64)
    else:
        scores = q @ c.T
    return q_ids, c_ids, scores


def _histograms(k: int, shift: int):
    """Counts the scores by ``score >> shift`` inside each query's interval.

    A bin below the one in which this task's own count reaches k can't hold
    the k-th highest score of all, so it isn't sent.
    """

    def work(batches):
        for batch in batches:
            out = {"query_id": [], "bin": [], "n": []}
            for row in batch.to_pylist():
                q_ids, c_ids, scores = _scores(row)
                low = np.frombuffer(row["low"], np.int64) if row["low"] is not None else None
                high = np.frombuffer(row["high"], np.int64) if row["high"] is not None else None
                for i, query in enumerate(q_ids):
                    s = scores[i][c_ids != query]
                    if low is not None:
                        s = s[s >= low[i]]
                    bins, n = np.unique(s >> shift, return_counts=True)
                    bins, n = bins[::-1], n[::-1]
                    need = int(np.searchsorted(np.cumsum(n), k)) + 1
                    out["query_id"].append(np.full(len(bins[:need]), query))
                    out["bin"].append(bins[:need])
                    out["n"].append(n[:need])
            yield pa.RecordBatch.from_pydict(
                {c: pa.array(np.concatenate(v) if v else np.zeros(0, np.int64), pa.int64())
                 for c, v in out.items()})

    return work


def _keep(k: int):
    """The block's scores at or above each query's k-th value, at most k of
    them, ties to the smaller id."""

    def work(batches):
        for batch in batches:
            out = {"query_id": [], "vec_id": [], "score": []}
            for row in batch.to_pylist():
                q_ids, c_ids, scores = _scores(row)
                low = np.frombuffer(row["low"], np.int64)
                for i, query in enumerate(q_ids):
                    at = np.flatnonzero((scores[i] >= low[i]) & (c_ids != query))
                    at = at[np.lexsort((c_ids[at], -scores[i][at]))][:k]
                    out["query_id"].append(np.full(len(at), query))
                    out["vec_id"].append(c_ids[at])
                    out["score"].append(scores[i][at])
            yield pa.RecordBatch.from_pydict(
                {c: pa.array(np.concatenate(v) if v else np.zeros(0, np.int64), pa.int64())
                 for c, v in out.items()})

    return work


def _with_floor(queries: DataFrame, floors: DataFrame | None) -> DataFrame:
    """Adds to each query block the lowest score that still counts, by row."""
    if floors is None:
        return queries.withColumns({"low": F.lit(None).cast("binary"), "high": F.lit(None).cast("binary")})

    def fill(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        low = {q: v for q, v in zip(*(right.column(c).to_pylist() for c in ("query_id", "low")), strict=True)}
        out = []
        for row in left.to_pylist():
            ids = np.frombuffer(row["q_ids"], np.int64)
            row["low"] = np.array([low.get(int(i), -(1 << 62)) for i in ids], np.int64).tobytes()
            row["high"] = None
            out.append(row)
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema([("q_slot", pa.int64()), ("dim", pa.int32()), ("q_ids", pa.binary()),
                        ("q_matrix", pa.binary()), ("q_peak", pa.float64()),
                        ("low", pa.binary()), ("high", pa.binary())])
    return (queries.groupBy("q_slot").cogroup(floors.groupBy("q_slot"))
            .applyInArrow(fill, "q_slot long, dim int, q_ids binary, q_matrix binary, "
                                "q_peak double, low binary, high binary"))


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024,
          id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows.

    ``is_query`` is a condition on the rows.  Components become
    ``floor(scale * x)``, so scores are integers and results exact.  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query
    with fewer than ``k`` partners returns them all.

    Rows whose id or vector is null, or whose vector is empty or holds a null
    or non-finite component, take no part.  Only vectors of one length are
    compared.  A repeated id is no partner of itself; repeated rows of another
    id count each.  An empty table gives an empty result.
    """
    x = F.col("v")
    usable = (vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                             F.col(vector_column).cast("array<double>").alias("v"),
                             is_query.alias("is_query"))
              .where(F.col("vec_id").isNotNull() & (F.size(x) > 0)
                     & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
              .select("vec_id", "is_query", F.size(x).alias("dim"),
                      F.transform(x, lambda c: F.floor(c * F.lit(scale)).cast("long")).alias("scaled")))
    candidates = _blocks(usable, BLOCK_ROWS, "topk-candidates")
    asked = usable.where("is_query").dropDuplicates(["vec_id"])
    queries = _blocks(asked, QUERY_ROWS, "topk-queries").select(
        F.col("slot").alias("q_slot"), "dim", F.col("ids").alias("q_ids"),
        F.col("matrix").alias("q_matrix"), F.col("peak").alias("q_peak"))
    # Every query block goes to every slot of candidates: all of the stated
    # queries meet all rows, a block pair at a time.
    slots = candidates.select("slot", "dim").distinct()

    def pairs(floors: DataFrame | None) -> DataFrame:
        asked_blocks = _with_floor(queries, floors)
        return (asked_blocks.join(slots, "dim")
                .repartition(spark_partitions, "slot", "q_slot")
                .join(candidates, ["slot", "dim"])
                .select("dim", "ids", "matrix", "peak", "q_ids", "q_matrix", "q_peak", "low", "high"))

    spark = vectors.sparkSession
    spark_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = asked.select("vec_id", F.col("dim")).withColumnRenamed("vec_id", "query_id")
    q_slots = max(1, -(-members.count() // QUERY_ROWS))
    slot_of = F.pmod(F.xxhash64("query_id"), F.lit(q_slots))
    peak = candidates.agg(F.max("peak")).first()[0] or 0.0
    shift = max(0, int(peak * peak).bit_length() + 1 - ROUND_BITS)
    floors = None
    while True:
        counts = (pairs(floors).mapInArrow(_histograms(k, shift), "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))
                                .rowsBetween(Window.unboundedPreceding, 0))
        # The bin in which the count from above reaches k, or else the lowest.
        floors = stored(
            counts.withColumn("above", above)
            .where(F.col("above") - F.col("n") < k)
            .groupBy("query_id").agg((F.min("bin") * F.lit(1 << shift)).alias("low"))
            .withColumn("q_slot", slot_of), "topk-floors")
        if shift == 0:
            break
        shift = max(0, shift - ROUND_BITS)
    best = pairs(floors).mapInArrow(_keep(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
