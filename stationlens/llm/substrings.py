"""Removal of word sequences that an earlier document holds already.

Any two places that share a long run of words share a shorter window whose
positions, modulo a period, both lie in a difference cover.  So only windows
that start at cover positions are compared between documents (the anchors).
Where an anchor is shared, the full windows around it are compared next.

Documents are dealt into groups, and a group sends each distinct hash once,
however many of its documents hold it.  A passage that stands in a third of
all documents thus costs one entry for each group, not one for each document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.words import bytes_of, runs, window_hashes, window_starts, word_hashes, word_spans

#: Words of a window: shorter repeats stay.
WINDOW = 13
#: Every distance modulo the period is a difference of two cover positions.
PERIOD = 7
COVER = (0, 1, 3)
#: A match of WINDOW words holds an anchor of this many at a shared offset.
ANCHOR = WINDOW - PERIOD + 1

#: Groups of documents for each partition, so that partitions even out.
GROUPS_PER_PARTITION = 3

_MESSAGE = "to int, `from` int, hashes binary, docs binary"


def _hashed(table, most: int = 1 << 22):
    """For runs of a table's rows: ids, first words, word spans and hashes."""
    data, bounds = bytes_of(table.column("__text"))
    ids = table.column("__id").combine_chunks() if isinstance(table, pa.Table) else table.column("__id")
    ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
    for low, high in runs(bounds, most):
        starts, ends, first = word_spans(data, bounds[low:high + 1])
        yield low, high, ids[low:high], first, starts, ends, word_hashes(data, starts, ends), data


def _anchors(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the windows at cover positions of each row."""
    at = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    chosen = np.flatnonzero(np.isin(at % PERIOD, COVER) & window_starts(first, ANCHOR))
    return chosen, window_hashes(words, ANCHOR)[chosen] if len(chosen) else np.zeros(0, np.uint64)


def _least_doc(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the smallest document of each, and whether it has others."""
    if not len(hashes):
        return hashes, docs, np.zeros(0, bool)
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    last = np.append(new[1:], len(hashes)) - 1
    return hashes[new], docs[new], docs[last] != docs[new]


def _send(sender: int, parts: int, hashes: np.ndarray, docs: np.ndarray) -> pa.Table:
    """One message to each part of the hash range."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(part, np.arange(parts + 1))  # hashes are sorted, so parts are too
    some = np.flatnonzero(np.diff(cuts))
    return pa.table({"to": pa.array(some, pa.int32()), "from": pa.array(np.full(len(some), sender), pa.int32()),
                     "hashes": pa.array([hashes[cuts[k]:cuts[k + 1]].tobytes() for k in some], pa.binary()),
                     "docs": pa.array([docs[cuts[k]:cuts[k + 1]].tobytes() for k in some], pa.binary())})


def _received(table: pa.Table, kind=np.int64) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("from", "hashes", "docs")), strict=True))
    return ([r[0] for r in rows], [np.frombuffer(r[1], np.uint64) for r in rows],
            [np.frombuffer(r[2], kind) for r in rows])


def _shared_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tells each sender which of its anchors stand in two documents or more."""
    senders, hashes, repeated = _received(table, np.uint8)
    distinct, n = np.unique(np.concatenate(hashes), return_counts=True)
    both = [distinct[n > 1]]
    both += [h[r == 1] for h, r in zip(hashes, repeated, strict=True)]
    shared = np.unique(np.concatenate(both))
    found = [h[_member(h, shared)] for h in hashes]
    return _answer(key, senders, found, [np.zeros(0, np.int64)] * len(found))


def _first_docs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tells each sender the smallest document of its windows, where that is
    smaller than its own largest one or where it has the window twice."""
    senders, hashes, docs = _received(table)
    distinct, least, repeated = _least_doc(np.concatenate(hashes), np.concatenate(docs))
    out_hashes, out_docs = [], []
    for h in hashes:
        at = np.searchsorted(distinct, h)
        told = repeated[at]
        out_hashes.append(h[told])
        out_docs.append(least[at][told])
    return _answer(key, senders, out_hashes, out_docs)


def _answer(key, senders, hashes, docs) -> pa.Table:
    some = [k for k, h in enumerate(hashes) if len(h)]
    return pa.table({"to": pa.array([senders[k] for k in some], pa.int32()),
                     "from": pa.array([key[0].as_py()] * len(some), pa.int32()),
                     "hashes": pa.array([hashes[k].tobytes() for k in some], pa.binary()),
                     "docs": pa.array([docs[k].tobytes() for k in some], pa.binary())})


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.searchsorted(among, values)
    at[at == len(among)] = 0
    return among[at] == values


def _near_anchors(words: np.ndarray, first: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Places of the full windows that hold a shared anchor."""
    at, anchors = _anchors(words, first)
    hit = at[_member(anchors, shared)]
    near = np.zeros(len(words) + 1, bool)
    for back in range(PERIOD):
        near[hit[hit >= back] - back] = True
    return np.flatnonzero(near[:-1] & window_starts(first, WINDOW))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds ``kept_text``, ``n_words``, ``n_removed`` and ``kept_sha256`` to ``docs``.

    A word goes if it lies in a window of ``WINDOW`` words that also starts in
    a document with a smaller id; windows are judged on the input.  The kept
    words are joined by one space.  Whole texts are read.  A null or empty text
    has no words.  A document whose id is null counts as the last of all.
    Rows that share an id count as one document.  Existing columns with the
    new names are replaced.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = partitions * GROUPS_PER_PARTITION
    new = ("kept_text", "n_words", "n_removed", "kept_sha256")
    kept = [c for c in docs.columns if c not in new and c != text_column]
    # All three steps name this same exchange, so the texts move once.
    source = docs.select(*kept, F.col(id_column).cast("long").alias("__id"),
                         F.col(text_column).cast("binary").alias("__text"),
                         F.pmod(F.xxhash64(F.col(id_column)), F.lit(groups)).cast("int").alias("__group")
                         ).repartition(partitions, "__group")

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = [_least_doc(h, np.repeat(ids, np.diff(first))[at])
                 for _, _, ids, first, _, _, words, _ in _hashed(table)
                 for at, h in [_anchors(words, first)]]
        hashes = np.concatenate([f[0] for f in found] or [np.zeros(0, np.uint64)])
        low = np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])
        twice = np.concatenate([f[0][f[2]] for f in found] or [np.zeros(0, np.uint64)])
        hashes, _, repeated = _least_doc(hashes, low)
        repeated |= _member(hashes, np.unique(twice))
        return _send(key[0].as_py(), partitions, hashes, repeated.astype(np.uint8))

    def windows(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _send(0, partitions, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        shared = np.sort(np.concatenate([*_received(answers)[1], np.zeros(0, np.uint64)]))
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, doc, first, _, _, words, _ in _hashed(table):
            at = _near_anchors(words, first, shared)
            if len(at):
                h = window_hashes(words, WINDOW)[at]
                owner = np.repeat(doc, np.diff(first))[at]
                least, low, repeated = _least_doc(h, owner)
                # A second document marks the window as repeated for all.
                high = _least_doc(h, -owner)[1]
                hashes += [least, least[repeated]]
                ids += [low, -high[repeated]]
        h, d = np.concatenate(hashes), np.concatenate(ids)
        least, low, repeated = _least_doc(h, d)
        high = -_least_doc(h, -d)[1]
        h, d = np.concatenate([least, least[repeated]]), np.concatenate([low, high[repeated]])
        order = np.lexsort((d, h))
        return _send(key[0].as_py(), partitions, h[order], d[order])

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        _, hashes, least = _received(answers)
        h = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        d = np.concatenate([*least, np.zeros(0, np.int64)])
        order = np.argsort(h, kind="stable")
        h, d = h[order], d[order]
        texts, n_words, n_removed, digests = [], [], [], []
        for low, high, ids, first, starts, ends, words, data in _hashed(table):
            gone = np.zeros(len(words) + 1, np.int64)
            if len(h) and len(words) >= WINDOW:
                valid = np.flatnonzero(window_starts(first, WINDOW))
                own = window_hashes(words, WINDOW)[valid]
                at = np.searchsorted(h, own)
                at[at == len(h)] = 0
                hit = valid[(h[at] == own) & (d[at] < np.repeat(ids, np.diff(first))[valid])]
                gone[hit] += 1
                gone[hit + WINDOW] -= 1
            stay = np.cumsum(gone[:-1]) == 0
            for i in range(high - low):
                a, b = first[i], first[i + 1]
                keep = np.flatnonzero(stay[a:b]) + a
                if len(keep) == b - a and b > a:
                    text = b" ".join(data[starts[a]:ends[b - 1]].tobytes().split())
                else:
                    text = b" ".join(data[starts[k]:ends[k]].tobytes() for k in keep)
                texts.append(text)
                n_words.append(b - a)
                n_removed.append(b - a - len(keep))
                digests.append(hashlib.sha256(text).hexdigest())
        columns = {c: table.column(c) for c in kept}
        return pa.table({**columns, "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_sha256": pa.array(digests, pa.string())})

    first = source.groupBy("__group").applyInArrow(anchors, _MESSAGE)
    shared = first.repartition(partitions, "to").groupBy("to").applyInArrow(_shared_anchors, _MESSAGE)
    full = (source.groupBy("__group").cogroup(shared.groupBy("to")).applyInArrow(windows, _MESSAGE))
    least = full.repartition(partitions, "to").groupBy("to").applyInArrow(_first_docs, _MESSAGE)
    schema = docs.select(*kept).withColumns({
        "kept_text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"),
        "kept_sha256": F.lit("")}).schema
    return source.groupBy("__group").cogroup(least.groupBy("to")).applyInArrow(finish, schema)
