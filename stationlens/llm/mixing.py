"""Mixing sources to target weights with a splitting tree.

Documents lie in blocks within their source, by a hash.  A source's target is
met by taking its blocks a whole number of times and part of them once more;
single documents of the other blocks fill what is left.
A tree over the output shards then splits these block quotas in two at each
node, drawn from the multivariate hypergeometric distribution, so that every
shard gets an exact, random share of every source.  Each shard draws its own
blocks, disjoint from all others, and is shuffled by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stationlens.llm.storage import small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_COPIES = 3
#: Documents in a block, and the most blocks of a source.
BLOCK_DOCUMENTS = 256
SOURCE_BLOCKS = 4096
#: Sources are dealt to the shards in so many groups, and then within each.
GROUPS = 256


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(totals: DataFrame) -> DataFrame:
    """Adds to ``key, words, n`` of each source its ``place`` in the order of keys, from 0."""
    parts = stored(totals.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "mix-totals")
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    # One row for each partition, however many sources there are.
    starts = F.broadcast(parts.groupBy("part").count().select("part", before.alias("start")))
    place = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return parts.join(starts, "part").withColumn("place", place).drop("part", "start")


def with_targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Adds the ``target`` of each source: all ``words``, shared by ``weight``.

    A target stops at ``most`` times the source's words, and what is over goes
    to the others by weight.  The words for each unit of weight then only grow,
    so each pass needs nothing but the sums of the sources that stopped.
    """
    whole = sources.agg(F.sum("words"), F.sum("weight")).first()
    if not whole[0]:
        return sources.withColumn("target", F.lit(0.0))
    unit, stopped = whole[0] / whole[1], None
    while True:
        over = most * F.col("words") < F.lit(unit) * F.col("weight")
        words, weight, n = sources.where(over).agg(F.sum("words"), F.sum("weight"), F.count("*")).first()
        if n in (0, stopped) or weight == whole[1]:
            break
        unit, stopped = (whole[0] - most * words) / (whole[1] - weight), n
    return sources.withColumn("target", F.when(over, most * F.col("words")).otherwise(F.lit(unit) * F.col("weight")))


def split(quotas: np.ndarray, rooms: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deals the blocks of each quota to shards that take ``rooms`` blocks:
    shard, index of the quota and number of blocks, where there are any.

    A node of the tree deals its blocks to its two sides as their rooms ask;
    which quotas they come from is a multivariate hypergeometric draw, seeded
    by the node.
    """
    ends = np.append(0, np.cumsum(rooms))
    found = [(np.zeros(0, np.int64),) * 3]
    nodes = [(0, len(rooms), np.arange(len(quotas)), quotas.astype(np.int64))]
    while nodes:
        low, high, which, part = nodes.pop()
        which, part = which[part > 0], part[part > 0]
        if not len(part):
            continue
        if high - low == 1:
            found.append((np.full(len(part), low), which, part))
            continue
        middle = (low + high) // 2
        random = np.random.default_rng([seed, low, high])
        left = random.multivariate_hypergeometric(part, int(ends[middle] - ends[low]), method="marginals")
        nodes += [(low, middle, which, left), (middle, high, which, part - left)]
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _deal(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``key, shard, low, high``: which of a source's ``n`` blocks, in random
    order, each shard draws.

    The tree first deals groups of sources, which are few.  Each group's share
    of a shard is then dealt to its sources by the same tree, in Spark.
    """
    spark = quotas.sparkSession
    grouped = quotas.withColumn("group", F.col("place") % GROUPS)
    sums = grouped.groupBy("group").agg(F.sum("n").alias("n")).orderBy("group").toArrow()
    blocks = sums.column("n").to_numpy()
    even = np.diff(np.arange(shards + 1) * int(blocks.sum()) // shards)
    shard, group, n = split(blocks, even, seed)
    rooms = spark.createDataFrame(pa.table({"group": pa.array(sums.column("group").to_numpy()[group], pa.int64()),
                                            "shard": pa.array(shard, pa.int32()), "room": pa.array(n, pa.int64())}))

    def within(rooms: pa.Table, sources: pa.Table) -> pa.Table:
        sources, rooms = sources.sort_by("place"), rooms.sort_by("shard")
        numbers = rooms.column("shard").to_numpy()
        own = [seed, int(sources.column("group")[0].as_py())] if len(sources) else [seed]
        shard, source, n = split(sources.column("n").to_numpy(), rooms.column("room").to_numpy(),
                                 int(np.random.default_rng(own).integers(1 << 32)))
        order = np.lexsort((shard, source))
        shard, source, n = shard[order], source[order], n[order]
        upto = np.cumsum(n)
        first = np.searchsorted(source, source)
        high = upto - (upto - n)[first]
        return pa.table({"key": sources.column("key").take(pa.array(source)), "shard": pa.array(numbers[shard], pa.int32()),
                         "low": pa.array(high - n, pa.int64()), "high": pa.array(high, pa.int64())})

    return (rooms.groupBy("group").cogroup(grouped.select("group", "key", "place", "n").groupBy("group"))
            .applyInArrow(within, "key string, shard int, low long, high long"))


def _fill(table: pa.Table) -> pa.Table:
    """The documents of a partly taken block: in random order, each that still fits."""
    sizes = table.column("size").to_numpy()
    order = np.lexsort((table.column("doc").to_numpy(), table.column("order").to_numpy()))
    room, taken = table.column("room")[0].as_py(), np.zeros(len(sizes), bool)
    for i in order:
        if sizes[i] <= room:
            taken[i] = True
            room -= sizes[i]
    return table.select(["key", "block", "doc", "size"]).filter(pa.array(taken))


def _fill_up(rest: DataFrame, rooms: DataFrame, ahead: WindowSpec) -> DataFrame:
    """``key, block, doc, size``: documents of ``rest`` that fill the words
    ``left`` of each source in ``rooms``.

    Each pass takes the documents that fit, block by block, and the next one
    goes on with the room that is left, until nothing fits.  One more document
    is taken if that comes nearer.
    """
    names = ["key", "block", "doc", "size"]
    found = rest.select(names).limit(0)
    rooms = stored(rooms.withColumn("open", F.col("left") >= 1), "mix-left")
    while not (open_ := rooms.where("open")).isEmpty():
        fitting = rest.join(small(open_.select("key", "left")), "key").where("size > 0 and size <= left")
        sums = (fitting.groupBy("key", "block", "place", "left").agg(F.sum("size").alias("words"))
                .withColumn("end", F.sum("words").over(ahead))
                .withColumn("room", F.col("left") - (F.col("end") - F.col("words"))).where("room > 0")
                .select("key", "block", "room", (F.col("end") <= F.col("left")).alias("whole")))
        entered = fitting.join(small(stored(sums, "mix-rooms")), ["key", "block"])
        taken = stored(entered.where("whole").select(names).unionByName(
            entered.where("not whole").select(*names, "order", "room").groupBy("key")
            .applyInArrow(_fill, found.schema)), "mix-parts")
        used = taken.groupBy("key").agg(F.sum("size").alias("used"))
        left = F.col("left") - F.coalesce("used", F.lit(0))
        rooms = stored(rooms.join(used, "key", "left").select(
            "key", left.alias("left"), (F.col("used").isNotNull() & (left >= 1)).alias("open")), "mix-left")
        found = found.unionByName(taken)
        rest = rest.join(small(taken.select("key", "doc")), ["key", "doc"], "left_anti")
    nearer = rest.join(small(rooms.where("left > 0")), "key").where("size > left and size < 2 * left")
    one = nearer.groupBy("key").agg(F.min_by(F.struct(*names[1:]), F.struct("size", "order", "doc")).alias("one"))
    return stored(found.unionByName(one.select("key", "one.*")), "mix-parts")


def plan_mix(docs: DataFrame, shards: int | None = None, seed: int = 0,
             weights: tuple = WEIGHTS) -> DataFrame:
    """Adds to ``docs`` how the mix takes each document.

    New columns: ``size`` (words), ``source_size``, ``target`` (words that the
    mix should take of the source), ``draws`` (the shard of each copy, empty
    if the document isn't taken) and ``taken`` (words, repeats counted).

    Sources are ordered by code point and weighted in turn; documents without
    a source form one of their own, last.  A null or empty text has size 0.
    The same input gives the same mix.  Repeated rows are taken alike.  An
    empty table gives an empty result; columns named like the new ones are
    replaced.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = ("size", "source_size", "target", "draws", "taken")
    kept = [c for c in docs.columns if c not in new]
    # Null sources need a key that joins: no name is the plain letter n.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("n"))
    order = F.xxhash64("doc_id", F.lit(seed))
    size = word_count(F.col("text")).alias("size")
    sized = docs.select(*kept, size, key.alias("__key"), order.alias("__order"))
    sizes = stored(docs.select(key.alias("key"), size, order.alias("order"), F.xxhash64("doc_id").alias("doc")),
                   "mix-sizes")
    # Keys sort as the sources do, with null last.
    totals = ranked(sizes.groupBy("key").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    wanted = with_targets(stored(totals.withColumn("weight", weight.cast("long")), "mix-weights"))
    copies = F.coalesce(F.floor(F.try_divide("target", "words")), F.lit(0)).cast("int")
    sources = stored(wanted.select(
        "key", "place", F.col("words").alias("source_size"), "target", copies.alias("copies"),
        F.least(F.lit(SOURCE_BLOCKS), F.ceil(F.col("n") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"),
        F.when(F.col("words") > 0, F.col("target") - copies * F.col("words")).otherwise(0.0).alias("rest")), "mix-sources")

    # How far each source's blocks, in random order, go towards the last copy.
    block = F.pmod(F.col("order"), F.col("blocks"))
    place = F.xxhash64("key", "block", F.lit(seed))
    ahead = (Window.partitionBy("key").orderBy("place", "block").rowsBetween(Window.unboundedPreceding, 0))
    blocks = (sizes.join(small(sources.drop("place")), "key").withColumn("block", block)
              .groupBy("key", "block", "copies", "rest").agg(F.sum("size").alias("words"))
              .withColumn("place", place).withColumn("end", F.sum("words").over(ahead))
              .withColumn("whole", F.col("end") <= F.col("rest")))
    blocks = stored(blocks, "mix-blocks")
    full = blocks.where("whole").groupBy("key").agg(F.sum("words").alias("full"))
    rooms = sources.join(full, "key", "left").select("key", (F.col("rest") - F.coalesce("full", F.lit(0))).alias("left"))
    # Rows that share an id are taken together.
    rest = stored(sizes.join(small(sources.select("key", "blocks")), "key").withColumn("block", block)
                  .join(small(blocks.where("not whole").select("key", "block", "place")), ["key", "block"])
                  .groupBy("key", "block", "place", "doc", "order").agg(F.sum("size").alias("size")), "mix-rest")
    partial = _fill_up(rest, rooms, ahead)
    blocks = blocks.join(small(partial.select("key", "block", F.lit(True).alias("part")).distinct()), ["key", "block"], "left")
    extra = F.when(F.col("whole"), "whole").when(F.col("part"), "part")
    blocks = stored(blocks.withColumn("extra", extra).withColumn(
        "n", F.col("copies") + F.col("extra").isNotNull().cast("int")), "mix-quotas")

    quotas = blocks.groupBy("key").agg(F.sum("n").alias("n")).join(small(sources.select("key", "place")), "key")
    ranges = _deal(quotas, shards, seed)
    turn = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("key", "block", "copy", F.lit(seed + 1)),
                                                                 "block", "copy")) - 1
    drawn = (blocks.where("n > 0").select("key", "block", "extra", "n", F.explode(
        F.sequence(F.lit(1), F.col("n"))).alias("copy")).withColumn("turn", turn.cast("long")))
    shard_of = ranges.select("key", "shard", F.explode(F.sequence("low", F.col("high") - 1)).alias("turn"))
    drawn = drawn.join(shard_of, ["key", "turn"])
    assigned = (drawn.groupBy("key", "block", "extra").agg(F.sort_array(F.collect_list(
        F.struct("copy", "shard"))).getField("shard").alias("all")))

    whole = F.coalesce("__all", F.array().cast("array<int>"))
    draws = F.when((F.col("__extra") == "part") & F.col("__chosen").isNull(),
                   F.slice(whole, 1, F.greatest(F.size(whole) - 1, F.lit(0)))).otherwise(whole)
    # Names with two underscores can't clash with the caller's columns.
    # The blocks are few against the documents, whose texts then stay in place.
    placed = assigned.select(F.col("key").alias("__key"), F.col("block").alias("__block"),
                             F.col("extra").alias("__extra"), F.col("all").alias("__all"))
    return (sized.join(small(sources.select(F.col("key").alias("__key"), "source_size", "target",
                                            F.col("blocks").alias("__blocks"))), "__key")
            .withColumns({"__block": F.pmod(F.col("__order"), F.col("__blocks")), "__doc": F.xxhash64("doc_id")})
            .join(small(stored(placed, "mix-places")), ["__key", "__block"], "left")
            .join(small(partial.select(F.col("key").alias("__key"), F.col("doc").alias("__doc"),
                                       F.lit(True).alias("__chosen"))), ["__key", "__doc"], "left")
            .withColumn("draws", draws)
            .select(*kept, "size", "source_size", "target", "draws",
                    (F.col("size") * F.size("draws")).alias("taken")))


def shuffled(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each copy that ``plan_mix`` draws, with its
    ``shard``; each shard lies in one partition, in random order."""
    shards = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (mixed.select("*", F.posexplode("draws").alias("copy", "shard")).drop("draws", "taken")
            .repartition(shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64("doc_id", "copy", F.lit(seed))))
