"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

Each document's set of word shingles gets MinHash samples.  Bands of samples
find documents that may be alike.  The samples are also folded into a bitmap
in which each flips one bit (an odd sketch); the bits in which two bitmaps
differ tell how many samples differ, which estimates high similarities well.

Sketches decide only which documents are compared.  Documents that may hang
together are brought into one place with their texts, and links are
confirmed there on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.graph import components
from stationlens.llm.storage import join_spread, small, stored
from stationlens.llm.words import (FOLDED_CODES, bytes_of, mix, runs, window_hashes, window_starts, word_hashes,
                                   word_spans)

SAMPLES = 128
#: Samples in a band: two sets of similarity 0.8 miss all 32 bands once in 2e7.
BAND = 4
SKETCH_BITS = 1024
LONGS = SKETCH_BITS // 64

#: Estimated similarity from which two documents of a band are brought
#: together, and from which one needs no other partner in the band than its
#: least document.  If a and b are alike, their distances to a third differ
#: by 0.2 at most; the margins also cover 3.5 standard errors.
BRING_TOGETHER = 0.3
SETTLED = 0.83

#: Documents of a group that are compared in one place, and their shingles.
GROUP_DOCUMENTS = 2000
GROUP_SHINGLES = 2_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_SKETCH = [f"s{k}" for k in range(LONGS)]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin.

    A row with fewer than ``width`` words has its whole sequence as one
    shingle; a row without words has none.  Hashes keep 48 bits.
    """
    starts, ends, first = word_spans(data, bounds)
    words = word_hashes(data, starts, ends, FOLDED_CODES)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(first))
    whole = window_starts(first, width)[:max(0, len(words) - width + 1)]
    values, rows = [window_hashes(words, width)[whole]], [row[:len(whole)][whole]]
    count = np.diff(first)
    for n in range(1, width):
        short = np.flatnonzero(count == n)
        if len(short):
            values.append(mix(window_hashes(words, n)[first[short]] + np.uint64(n)))
            rows.append(short.astype(np.uint64))
    key = (np.concatenate(rows) << np.uint64(48)) | (np.concatenate(values) >> np.uint64(16))
    # Several times as fast as np.unique, which hashes integers.
    key.sort()
    key = key[np.flatnonzero(np.diff(key, prepend=~key[:1]))]
    cuts = np.searchsorted(key >> np.uint64(48), np.arange(len(bounds), dtype=np.uint64))
    return key & np.uint64((1 << 48) - 1), cuts


def minhash(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The MinHash samples (rows x SAMPLES) of sets that aren't empty."""
    low = values.astype(np.uint32)
    out = np.empty((len(cuts) - 1, SAMPLES), np.uint32)
    buffer = np.empty_like(low)
    for k in range(SAMPLES):
        np.multiply(low, _FACTORS[k], out=buffer)
        np.add(buffer, _OFFSETS[k], out=buffer)
        out[:, k] = np.minimum.reduceat(buffer, cuts[:-1])
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps (rows x LONGS) in which each sample flips one bit."""
    place = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    place = (place >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    flips = np.bincount((place + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel(),
                        minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, LONGS)


def estimate(different_bits):
    """Similarity from the number of differing bits; numpy or Spark column."""
    share = 1 - 2 * different_bits / SKETCH_BITS
    if isinstance(share, np.ndarray):
        return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(np.maximum(share, 1e-3))
    return 1 + F.lit(SKETCH_BITS / (4 * SAMPLES)) * F.log(F.greatest(share, F.lit(1e-3)))


def _sign(width: int):
    def work(batches):
        for batch in batches:
            data, bounds = bytes_of(batch.column("text"))
            ids = batch.column("doc_id")
            for low, high in runs(bounds, most_rows=1024):
                values, cuts = shingle_sets(data, bounds[low:high + 1], width)
                size = np.diff(cuts)
                some = np.flatnonzero(size)
                n = high - low
                sketch, bands = np.zeros((n, LONGS), np.int64), np.zeros((n, SAMPLES // BAND), np.int64)
                sets = np.zeros((n, 2), np.int64)
                if len(some):
                    full = np.append(cuts[some], cuts[-1])
                    samples = minhash(values, full)
                    sketch[some] = odd_sketches(samples)
                    parts = samples.reshape(len(some), -1, BAND).astype(np.uint64)
                    key = np.broadcast_to(np.arange(SAMPLES // BAND, dtype=np.uint64), parts.shape[:2]).copy()
                    for k in range(BAND):
                        key = mix(key + parts[..., k])
                    bands[some] = key.view(np.int64)
                    for k in range(2):
                        sets[some, k] = np.add.reduceat(mix(values + np.uint64(k << 50)), full[:-1]).view(np.int64)
                ragged = np.repeat(size > 0, SAMPLES // BAND)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(low, n), pa.array(size, pa.int64()), pa.array(sets[:, 0]), pa.array(sets[:, 1]),
                     *(pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(LONGS)),
                     pa.ListArray.from_arrays(
                         pa.array(np.append(0, np.cumsum((size > 0) * (SAMPLES // BAND))), pa.int32()),
                         pa.array(bands.ravel()[ragged]))],
                    ["doc_id", "n_shingles", "set_a", "set_b", *_SKETCH, "bands"])

    return work


def _bits(a: str, b: str):
    """Differing bits of two sketches held in prefixed columns."""
    return sum((F.bit_count(F.col(a + s).bitwiseXOR(F.col(b + s))) for s in _SKETCH), F.lit(0))


class _Sets:
    """Disjoint sets of small integers."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, a: int) -> int:
        while self.up[a] != a:
            self.up[a] = self.up[self.up[a]]
            a = self.up[a]
        return a

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


def _rest_of_bands(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Pairs to bring together among documents of a band that its least
    document doesn't settle; no more of them than are needed to connect all.

    One of each pair is ``far`` from the least document.  Two that aren't far
    are brought together with it already."""
    ids = table.column("doc_id").to_numpy()
    band, part = (table.column(c).to_numpy() for c in ("band", "part"))
    far = table.column("far").to_numpy()
    sketch = np.column_stack([table.column(s).to_numpy() for s in _SKETCH]).view(np.uint64)
    order = np.lexsort((ids, ~far, part, band))
    ids, band, part, far, sketch = ids[order], band[order], part[order], far[order], sketch[order]
    distinct, number = np.unique(ids, return_inverse=True)
    joined, a, b = _Sets(len(distinct)), [], []
    cuts = np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (part[1:] != part[:-1])))
    for low, high in zip(cuts, np.append(cuts[1:], len(band)), strict=True):
        for i in range(low, low + int(far[low:high].sum())):
            bits = np.bitwise_count(sketch[i + 1:high] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            for j in np.flatnonzero(estimate(bits) >= BRING_TOGETHER) + i + 1:
                if joined.join(int(number[i]), int(number[j])):
                    a.append(ids[i])
                    b.append(ids[j])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _common(values: np.ndarray, owner: np.ndarray, one: np.ndarray, n: int) -> np.ndarray:
    """Size of the intersection of the sorted set ``one`` with each of n sets."""
    at = np.searchsorted(one, values)
    at[at == len(one)] = 0
    return np.bincount(owner[one[at] == values], minlength=n)


def _alike(common, a, b, percent: int):
    return (common > 0) & (100 * common >= percent * (a + b - common))


def exact_components(values: np.ndarray, cuts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that a chain of links reaches.

    Sets already reached leave the comparison, so a group of copies costs a
    few passes and not one for each pair.
    """
    size, n = np.diff(cuts), len(cuts) - 1
    owner = np.repeat(np.arange(n), size)
    label, waiting, rest = np.arange(n), np.ones(n, bool), values
    for start in range(n):
        if not waiting[start]:
            continue
        waiting[start], queue = False, [start]
        while queue and len(rest):
            k = queue.pop()
            common = _common(rest, owner, values[cuts[k]:cuts[k + 1]], n)
            new = np.flatnonzero(waiting & _alike(common, size[k], size, percent))
            if len(new):
                waiting[new], label[new] = False, start
                queue += new.tolist()
                stay = waiting[owner]
                rest, owner = rest[stay], owner[stay]
        stay = waiting[owner]
        if not stay.all():
            rest, owner = rest[stay], owner[stay]
    return label


def _confirm(width: int, percent: int):
    """Links documents of the same group and part on their full sets."""

    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("part", "ascending"), ("doc_id", "ascending")])
        ids, group, part = (table.column(c).to_numpy() for c in ("doc_id", "group", "part"))
        data, bounds = bytes_of(table.column("text"))
        cuts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (part[1:] != part[:-1])))
        a, b = [], []
        for low, high in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
            values, ends = _sets_of(data, bounds[low:high + 1], width)
            a.append(ids[low:high])
            b.append(ids[low:high][exact_components(values, ends, percent)])
        return pa.table({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return work


def _sets_of(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` of many rows, a run at a time."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for low, high in runs(bounds):
        v, c = shingle_sets(data, bounds[low:high + 1], width)
        values.append(v)
        sizes.append(np.diff(c))
    return np.concatenate(values), np.cumsum(np.concatenate(sizes))


def _across(width: int, percent: int):
    """Links of the documents left over in one part with those of another."""

    def work(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = [], []
        if left.num_rows and right.num_rows:
            ids, others = (t.column("doc_id").to_numpy() for t in (left, right))
            mine, ends = _sets_of(*bytes_of(left.column("text")), width)
            values, cuts = _sets_of(*bytes_of(right.column("text")), width)
            size = np.diff(cuts)
            owner, label = np.repeat(np.arange(len(size)), size), right.column("label").to_numpy()
            for k in range(len(ids)):
                one = mine[ends[k]:ends[k + 1]]
                hit = np.flatnonzero(_alike(_common(values, owner, one, len(size)), len(one), size, percent))
                if len(hit):  # one link to each component is enough
                    first = hit[np.unique(label[hit], return_index=True)[1]]
                    a += [ids[k]] * len(first)
                    b += others[first].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return work


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles (ASCII letters in lower case) is ``percent``
    hundredths or more.  ``component_id`` is the smallest ``doc_id`` that
    links reach, and that document alone is ``kept``.

    Whole texts are read.  A null or empty text has no shingles and no links.
    A row whose ``doc_id`` is null is kept and has no component.  Rows that
    share an id count as one document, linked as any of them is.  An empty
    table gives an empty result; columns other than ``doc_id`` and ``text``
    don't matter.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = ("doc_id long, n_shingles long, set_a long, set_b long, "
              + "".join(f"{s} long, " for s in _SKETCH) + "bands array<long>")
    signed = stored(texts.mapInArrow(_sign(width), schema), "near-signatures")

    # Equal sets are one from here on, under their least document.
    same = ["n_shingles", "set_a", "set_b"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = usable.groupBy(same).agg(F.min("doc_id").alias("first"))
    own = usable.join(firsts, same).select("doc_id", "first").distinct()
    copies = stored(own, "near-copies")
    distinct = signed.join(copies.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")

    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    least = stored(bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
                   .where("n > 1"), "near-least")
    shared = stored(join_spread(bands, least.drop("n"), "band", least.select("band", "n"))
                    .where("doc_id != least"), "near-bands")
    sketches = distinct.select("doc_id", *_SKETCH)
    pairs = stored(
        join_spread(shared.select("doc_id", "least").distinct().join(sketches, "doc_id"),
                    sketches.select(F.col("doc_id").alias("least"), *(F.col(s).alias("o" + s) for s in _SKETCH)),
                    "least", shared.groupBy("least").agg(F.count("*").alias("n")))
        .select("doc_id", "least", estimate(_bits("", "o")).alias("alike")), "near-pairs")
    far = (F.col("alike") < BRING_TOGETHER).alias("far")
    unsettled = (shared.join(pairs.where(F.col("alike") < SETTLED).select("doc_id", "least", far), ["doc_id", "least"])
                 .select("doc_id", "band", "far"))
    several = stored(unsettled.groupBy("band").agg(F.count("*").alias("n"), F.max("far").alias("any"))
                     .where("any and n > 1").select("band", "n"), "near-unsettled")
    # A large band is cut into parts, and its far documents go to each.
    parts = F.ceil(F.col("n") / GROUP_DOCUMENTS).cast("int")
    part = F.explode(F.when(F.col("far"), F.sequence(F.lit(0), parts - 1))
                     .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), parts).cast("int")))).alias("part")
    rest = (join_spread(unsettled, several, "band", several).select("doc_id", "band", "far", part)
            .join(sketches, "doc_id")
            .withColumn("place", F.pmod(F.xxhash64("band", "part"), F.lit(partitions * 4)))
            .groupBy("place").applyInArrow(_rest_of_bands, "a long, b long"))
    together = components(pairs.where(F.col("alike") >= BRING_TOGETHER)
                          .select(F.col("doc_id").alias("a"), F.col("least").alias("b")).unionByName(rest))

    # Large groups are cut into parts; each part also gets the group's first
    # document, which connects what is like it in all parts.
    parts = F.greatest(F.count("*") / GROUP_DOCUMENTS, F.sum("n_shingles") / GROUP_SHINGLES)
    sizes = (together.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.ceil(parts).cast("int").alias("parts")))
    placed = together.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), "parts", F.explode(
            F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("parts") - 1))
            .otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))).alias("part"))
    # Only the texts of these documents move.
    members = stored(texts.join(small(stored(placed, "near-places")), "doc_id"), "near-members")
    place = F.pmod(F.xxhash64("group", "part"), F.lit(partitions * 4))
    inside = stored(members.select("doc_id", "text", "group", "part", place.alias("place"))
                    .groupBy("place").applyInArrow(_confirm(width, percent), "a long, b long"), "near-links")

    links = [inside]
    if not members.where("parts > 1").isEmpty():
        joined = components(inside).select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
        columns = ["doc_id", "text", "label", "group", "part", "own"]
        large = stored(members.where("parts > 1 and doc_id != group").join(joined, "doc_id", "left")
                       .withColumn("label", F.coalesce("label", "doc_id")), "near-large")
        # What isn't joined with the group's first document goes to all other
        # parts; the rest of the group doesn't move again.
        left = stored(large.where("label != group").withColumnRenamed("part", "own")
                      .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                      .where("part != own").select(columns), "near-left")
        right = stored(large.join(left.select("group", "part", "own").distinct(), ["group", "part"])
                       .select(columns), "near-right")
        keys = ["group", "part", "own"]
        links.append(left.groupBy(keys).cogroup(right.groupBy(keys))
                     .applyInArrow(_across(width, percent), "a long, b long"))
    linked = links[0] if len(links) == 1 else components(links[0].unionByName(links[1])).select(
        F.col("node").alias("a"), F.col("component").alias("b"))
    named = linked.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "first")
    found = (copies.join(named, "first", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
