"""Exact top-k search against a full sort; token counts as a round trip."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.llm import token_files, topk


def _expected(rows, k):
    vectors = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in vectors:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                            if i != q and len(v) == len(vectors[q]))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_top_k_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    monkeypatch.setattr(topk, "QUERY_ROWS", 4)
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.normal(0, 1, 6)]) for i in range(60)]
    rows += [(i, rows[3][1]) for i in range(60, 90)]  # ties
    rows += [(90, None), (91, []), (95, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (100, [math.nan] * 6), (105, [math.inf] + [0.0] * 5),
             (None, [1.0] * 6), (110, [1.0, 2.0]), (111, [3.0, 4.0]), (115, [0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("other"))
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=7)
    assert {tuple(r) for r in found.collect()} == _expected(rows, 7)


def test_top_k_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("width", [2, 4])
def test_token_counts_return_what_was_written(spark, tmp_path, monkeypatch, width):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 64)
    random = np.random.default_rng(width)
    separator, expected = 7, set()
    for f, lengths in enumerate([[0, 5, 200, 0, 31, 1], [300], [], [32, 31, 0, 0]]):
        ids, start = [], 0
        for n, length in enumerate(lengths):
            ids += [*random.integers(8, 1000, length), separator]
            expected.add((f, n, start, length))
            start += length + 1
        if f == 3:  # a document that isn't ended, and a byte too many
            ids += [9, 9, 9]
            expected.add((f, len(lengths), start, 3))
        tail = b"\x01" if f == 3 else b""
        (tmp_path / f"{f}.bin").write_bytes(np.array(ids, f"<u{width}").tobytes() + tail)
    found = token_files.count_tokens(spark, str(tmp_path), separator, width).collect()
    assert {(int(r.file[-5]), r.document, r.start, r.n_tokens) for r in found} == expected
    assert len(found) == len(expected)
