"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words in which words one period apart are identical, at
least ``REPEATS`` periods and ``LEAST_WORDS`` words long.  On the diagonal of
its period (the pairs of words that far apart) it is one long match, so some
k-gram must return after exactly one period.  Such returns are the seeds.  The
k-grams grow with the period: long enough that no shorter return can hide the
period, short enough that every run holds one.

A seed is extended to both sides, word by word.  A table of how far each lag
has been covered keeps later seeds of the same match from being extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import bytes_of, mix, runs, word_hashes, word_spans

#: A run holds its period so many times, and so many words, at least.
REPEATS = 4
LEAST_WORDS = 6
#: Words of the first seeds; they find periods of one and two words.
FIRST_GRAM = 4

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first entries of two equally long arrays are the same."""
    at, step = 0, 64
    while at < len(a):
        different = a[at:at + step] != b[at:at + step]
        if different.any():
            return at + int(different.argmax())
        at, step = at + step, step * 2
    return len(a)


def _seeds(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of k-grams and how many words later each returns next, a pair of
    arrays for each k, with the lags that this k is meant for."""
    count = len(words)
    longest = int(np.diff(first).max(initial=0))
    place_bits = np.uint64(max(1, count.bit_length()))
    places = np.uint64((1 << int(place_bits)) - 1)
    # The row is part of each word here, so that k-grams only return within it.
    gram = mix(words + np.repeat(np.arange(1, len(first), dtype=np.uint64) * _ODD, np.diff(first)))
    at, k = np.arange(count), 1
    while len(at) and longest >= REPEATS * -(-k // 3):
        if k >= FIRST_GRAM:
            key = np.sort((gram[at] & ~places) | at.astype(np.uint64))
            place = (key & places).astype(np.int64)
            returns = (key[1:] ^ key[:-1]) <= places
            lag = np.diff(place)
            fits = returns & (3 * lag < 2 * k)
            if k > FIRST_GRAM:
                fits &= 3 * lag >= k
            yield place[:-1][fits], lag[fits]
            # Only k-grams that return can be part of longer ones that do.
            again = np.zeros(count + 1, bool)
            again[place[:-1][returns]] = True
            again[place[1:][returns]] = True
        else:
            again = np.ones(count + 1, bool)
            again[count] = False
        at = np.flatnonzero(again)
        at = at[at + k < count]
        at = at[again[at + k]]
        longer = mix(gram[at] * _ODD + gram[at + k])
        gram = np.zeros(count, np.uint64)
        gram[at] = longer
        k *= 2


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``row, start, length, period`` of all runs, in this order; ``words``
    holds the word hashes of all rows and ``first`` where each row's begin."""
    found = []
    for place, lag in _seeds(words, first):
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        fresh = np.append(True, (np.diff(lag) != 0) | (np.diff(place) != 1))[:len(place)]
        rows = np.searchsorted(first, place[fresh], "right") - 1
        covered: dict[int, int] = {}
        for at, q, row in zip(place[fresh].tolist(), lag[fresh].tolist(), rows.tolist(), strict=True):
            if at < covered.get(q, 0):
                continue
            low, high = int(first[row]), int(first[row + 1])
            end = at + _agreeing(words[at:high - q], words[at + q:high])
            start = at - _agreeing(words[low:at][::-1], words[low + q:at + q][::-1])
            covered[q] = end
            if end - start + q >= max(LEAST_WORDS, REPEATS * q):
                found.append((row, start - low, end - start + q, q))
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = bytes_of(batch.column("text"))
        for low, high in runs(bounds, 1 << 21):
            starts, ends, first = word_spans(data, bounds[low:high + 1])
            found = find_runs(word_hashes(data, starts, ends), first)
            row, start, length, period = found.T
            gone = np.zeros(len(starts) + 1, np.int64)
            np.add.at(gone, first[row] + start + period, 1)
            np.add.at(gone, first[row] + start + length, -1)
            gone = np.cumsum(gone) > 0
            texts = []
            repetitive = set(row.tolist())
            for i in range(high - low):
                a, b = int(first[i]), int(first[i + 1])
                if i in repetitive:
                    texts.append(b" ".join(data[starts[k]:ends[k]].tobytes() for k in range(a, b) if not gone[k]))
                else:
                    texts.append(b" ".join(data[starts[a]:ends[b - 1]].tobytes().split()) if b > a else b"")
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                               ["start", "length", "period"])
            cuts = np.searchsorted(row, np.arange(high - low + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed_text`` for each row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of
    every run, by start and then period.  The period is the smallest that the
    run has, and no neighbouring word continues it.  ``collapsed_text`` joins
    the words that remain by one space when each run keeps its first period.

    Whole texts are read, however long.  A null or empty text has no words, no
    runs and an empty collapsed text.  Rows are treated one by one, so repeated
    or null ids don't matter, an empty table gives an empty result, and columns
    other than ``doc_id`` and ``text`` are left out.  Words count as identical
    if their 64-bit hashes are.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive one and digests.

    The most repetitive run has the greatest length for its period; of equal
    ones the first counts, then the one of the shorter period.  Its columns are
    null where there is no run.  ``runs_sha256`` covers a line ``start,length,period`` for each run
    and ``collapsed_sha256`` the collapsed text.
    """
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"))
