"""Exact Jaccard join of documents' shingle sets, by skipping along set relations.

Two sets can only be alike if they share one of the few rarest shingles of
each (prefix filter).  Each such shingle has an index list, cut into blocks by
set size.  A set enters the next larger block only if the position of the
shingle in it still allows a partner of that size, and skips it otherwise.

The sets of a long list aren't compared pair by pair.  All are compared with
the list's most central set, and the rest of their answers is derived from
that: two sets that aren't both linked with the central one can only be alike
if they differ from it in largely the same shingles.  Such shared differences
form new, shorter lists, which are treated likewise until none holds sets that
aren't connected yet.

Links that follow from others are left out, so the result is complete in terms
of connected documents and no group of copies is expanded into its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.graph import components
from stationlens.llm.near_duplicates import shingle_sets
from stationlens.llm.storage import join_spread, small, stored
from stationlens.llm.words import RUN_BYTES, bytes_of, mix, runs
from stationlens.session import setting

#: Lists of up to so many sets are compared pair by pair.
SHORT = 32
#: Tasks join by a hash table of up to so many (compressed) bytes and only sort
#: larger ones.  Shingles and list numbers make most rows, and sorting them
#: took longer than the rest of a join.
HASHED = "64m"
#: Stands for a null id, so that it comes after all others.
_NO_ID = (1 << 63) - 1
#: Guards bounds that are computed with fractions, where a tie is rare.
_SLACK = 1e-6


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any that it is alike."""
    return -(-n * percent // 100) if isinstance(n, np.ndarray | int) else F.ceil(n * percent / F.lit(100))


def _sampled(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles at the start of a set, in hash order, of which alike sets share
    a tenth of the smaller set's number at least."""
    return n - _least_overlap(n, percent) + np.maximum(1, n // 10)


def _sign(width: int, percent: int, whole: bool):
    """Each row's set: its size, a digest, and its shingles or their start."""
    def work(batches):
        for batch in batches:
            data, bounds = bytes_of(batch.column("text"))
            for low, high in runs(bounds, RUN_BYTES // 4, most_rows=1024):
                values, cuts = shingle_sets(data, bounds[low:high + 1], width)
                n = np.diff(cuts)
                kept = n if whole else np.where(n > 0, np.minimum(n, _sampled(n, percent)), 0)
                at = np.arange(len(values)) - np.repeat(cuts[:-1], n)
                sums = [np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(k << 50)))) for k in (1, 2)]
                digest = [(s[cuts[1:]] - s[cuts[:-1]]).view(np.int64) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(n, pa.int64()),
                     pa.StructArray.from_arrays([pa.array(n, pa.int64()), *map(pa.array, digest)], ["n", "a", "b"]),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()),
                                              pa.array(values[at < np.repeat(kept, n)].view(np.int64)))],
                    ["doc_id", "n", "content", "shingles"])

    return work


_SIGNED = "doc_id long, n long, content struct<n:long,a:long,b:long>, shingles array<long>"


def _with_company(sets: DataFrame, percent: int) -> DataFrame:
    """``node, doc_id, content`` of the sets that may be alike another one, by
    how many shingles at their start others also have there."""
    starts = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    shared = stored(starts.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1"), "join-shared")
    partner = _least_overlap(F.col("n"), percent)
    found = (join_spread(starts, shared.select("shingle"), "shingle", shared.withColumnRenamed("times", "n"), by="node")
             .groupBy("node", "n").agg(F.count("*").alias("found"))
             .where(F.col("found") >= F.greatest(F.lit(1), F.floor(partner / 10))))
    return stored(sets.select("node", "doc_id", "content").join(found, "node", "left_semi"), "join-company")


def _rarest_first(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """The rows whose value others have too, each with its place ``k`` among
    those of its ``keys``, rarest first from 0, and their number ``known``."""
    times = stored(rows.groupBy(value).agg(F.count("*").alias("times")).where("times > 1"), "join-times")
    order = Window.partitionBy(*keys).orderBy("times", value)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (join_spread(rows, times, value, times.withColumnRenamed("times", "n"), by="node")
            .withColumns({"k": F.row_number().over(order) - 1, "known": F.count("*").over(whole)}))


def _index_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``list, node, rank`` for the rarest shingles of each set.

    Shingles that only one set has come first in the order and need no list.
    Their number is the set's ``rank``: the fewer, the more central it is.
    """
    all_ = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    entries = (_rarest_first(all_, "shingle", ["node"]).withColumn("rank", F.col("n") - F.col("known"))
               .where(F.col("k") < F.col("n") - _least_overlap(F.col("n"), percent) + 1 - F.col("rank")))
    # Sizes of a block differ by at most the factor that alike sets may differ by.
    step = math.log(100 / percent * (1 + _SLACK))
    block = F.floor(F.log("n") / step)
    left = F.col("n") - F.col("rank") - F.col("k")
    largest = F.greatest(F.col("n"), left * (1 + 100 / percent) - F.col("n") + _SLACK)
    blocks = F.when(F.floor(F.log(largest) / step) > block, F.array(block, block + 1)).otherwise(F.array(block))
    return entries.select("node", "rank", "shingle", F.explode(blocks).alias("block")).select(
        F.xxhash64("shingle", "block").alias("list"), "node", "rank", F.lit(True).alias("open"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds to pairs ``a, b`` the sets and their sizes, the number of shingles
    that they share and whether they link."""
    def named(side: str) -> DataFrame:
        return sets.select(F.col("node").alias(side), F.col("n").alias("n_" + side), F.col("shingles").alias("set_" + side))

    many = pairs.groupBy("b").agg(F.count("*").alias("n"))
    return (join_spread(pairs.join(named("a"), "a"), named("b"), "b", many, by="a")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
            .withColumn("linked", 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))))


def _similarity() -> Column:
    return F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))


def _shared_differences(compared: DataFrame, percent: int) -> DataFrame:
    """New lists, of sets that differ in the same shingle from the central set.

    With D differences for a set and T as many as two linked sets may have, two
    sets that aren't both linked with the central one must share more than half
    of D for the one that is linked, or for both if neither is.  So it is enough
    to list the rarer half of each set's differences.  Only for a set that isn't
    linked more are needed, where they meet the rarer half of a linked one.
    """
    n, center, d = F.col("n_a"), F.col("n_b"), F.col("n_a") + F.col("n_b") - 2 * F.col("common")
    half = d - F.greatest(F.lit(1), F.floor(((100 + percent) * d + (100 - percent) * (center - n)) / F.lit(2 * (100 + percent))) + 1) + 1
    most = d - F.greatest(F.lit(1), F.ceil((percent * d - (100 - percent) * n) / F.lit(percent))) + 1
    all_ = (compared.where("differences is not null")
            .select(F.col("a").alias("node"), "b", d.alias("rank"), (~F.col("linked")).alias("open"), half.alias("half"),
                    F.when(F.col("linked"), half).otherwise(F.greatest(half, most)).alias("most"), F.explode("differences").alias("shingle"))
            .withColumn("list", F.xxhash64("b", "shingle")))
    place = F.col("k") + F.col("rank") - F.col("known")
    listed = stored(_rarest_first(all_.drop("shingle"), "list", ["node", "b"]).where(place < F.col("most"))
                    .select("list", "node", "rank", "open", (place >= F.col("half")).alias("late")), "join-differences")
    wanted = listed.groupBy("list").agg(F.max(~F.col("late")).alias("early"), F.max(~F.col("open")).alias("met"),
                                        F.max("open").alias("any"), F.count("*").alias("n")).where("n > 1 and any and early")
    return (join_spread(listed, wanted.select("list", "met"), "list", wanted.select("list", "n"), by="node")
            .where("met or not late").select("list", "node", "rank", "open"))


def _undecided(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that hold sets not connected yet."""
    placed = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = stored(placed.groupBy("list").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
                     .where("low < high").select("list", "n"), "join-undecided")
    return join_spread(lists, several.select("list"), "list", several, by="node")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``node, group`` after more links; most of these lie within a group."""
    for side in ("a", "b"):
        links = (links.join(groups.withColumnRenamed("node", side), side, "left")
                 .withColumn("group_" + side, F.coalesce("group", side)).drop("group"))
    across = stored(links.where("group_a != group_b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), "join-links")
    if across.isEmpty():
        return groups
    own = groups.select(F.col("node").alias("a"), F.col("group").alias("b"))
    return stored(components(own.unionByName(across)).withColumnRenamed("component", "group"), "join-groups")


def _connected(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, group`` of all sets that are linked with another one; links are
    only looked for between sets that lists bring together."""
    groups, t = sets.select("node", F.col("node").alias("group")).limit(0), percent / 100
    while True:
        lists = stored(lists.distinct(), "join-lists")
        heads = stored(lists.groupBy("list").agg(F.count("*").alias("n"), F.min(F.struct("rank", "node")).alias("head"),
                                                 F.max("open").alias("open")).where("n > 1 and open")
                       .select("list", "n", F.col("head.node").alias("b")), "join-heads")
        if heads.isEmpty():
            return groups
        few = lists.join(heads.where(F.col("n") <= SHORT).select("list"), "list").select("list", F.col("node").alias("a"))
        pairs = few.join(few.withColumnRenamed("a", "b"), "list").where("a < b").select("a", "b").distinct()
        members = stored(join_spread(lists.select("list", F.col("node").alias("a"), "rank"),
                                     heads.where(F.col("n") > SHORT).select("list", "b"), "list",
                                     heads.select("list", "n"), by="a").where("a != b"), "join-members")
        differences = F.concat(F.array_except("set_a", "set_b"), F.array_except("set_b", "set_a"))
        compared = stored(_compared(members.select("a", "b").distinct(), sets, percent).withColumn(
            "differences", F.when(_similarity() >= 1 - 3 * (1 - t) - _SLACK, differences)).drop("set_a", "set_b"), "join-compared")
        groups = _merged(groups, _compared(pairs, sets, percent).where("linked").select("a", "b")
                         .unionByName(compared.where("linked").select("a", "b")))
        if compared.isEmpty():
            return groups
        # Sets far from the central one stay in their list for the next one.
        # Alike sets are about as far from it, so both stay or both are near.
        far = compared.where(_similarity() < 1 - 2 * (1 - t) + _SLACK).select("a", "b")
        stay = members.join(far, ["a", "b"]).select("list", F.col("a").alias("node"), "rank", F.lit(True).alias("open"))
        lists = _undecided(stay.unionByName(_shared_differences(compared, percent)), groups)


def jaccard_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of
    ``width``-word shingles (ASCII letters in lower case) is ``percent``
    hundredths or more.  A document with fewer words has its whole sequence as
    one shingle.  ``component_id`` is the smallest ``doc_id`` that links reach.

    Whole texts are read.  A null or empty text has no shingles and no links.
    Rows are documents of their own, also those that share an id.  A row with a
    null id takes part, but names a component only if no other row does.  An
    empty table gives an empty result; columns other than ``doc_id`` and
    ``text`` don't matter.  Shingles count as identical if their 48-bit hashes
    are.
    """
    with setting(docs.sparkSession, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASHED):
        return _grouped(docs, width, percent)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_sign(width, percent, False), _SIGNED), "join-signed")
    # Equal sets are one from here on, under their least document.
    distinct = stored(signed.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
                      .withColumn("node", F.monotonically_increasing_id()), "join-distinct")
    own = distinct.select("node", "doc_id", "content")
    # Smaller sets are only alike equal ones.
    least = math.ceil(percent / (100 - percent))
    company = _with_company(signed.where(F.col("n") >= least).join(own, ["doc_id", "content"]), percent)
    sets = stored(texts.join(small(company.select("doc_id").distinct()), "doc_id").mapInArrow(_sign(width, percent, True), _SIGNED)
                  .join(company, ["doc_id", "content"]).select("node", "n", "shingles").dropDuplicates(["node"]), "join-sets")

    groups = _connected(_index_lists(sets, percent), sets, percent)
    sizes = stored(groups.join(own, "node").groupBy("group").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "join-firsts")
    least_ids = join_spread(groups, sizes.select("group", "least"), "group", sizes.select("group", "n"), by="node")
    named = own.select("node", "content", F.col("doc_id").alias("first")).join(least_ids.select("node", "least"), "node", "left")
    named = named.select("content", F.coalesce("least", "first").alias("component_id"))
    with_words = join_spread(signed.where("n > 0").select("doc_id", "n", "content"), named, "content",
                             distinct.select("content", "n"))
    without = signed.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return with_words.select("doc_id", "n", "component_id").unionByName(without).select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif("component_id", F.lit(_NO_ID)).alias("component_id"))
