"""Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves of one tree for each group, ordered by id, and the trees' roots
are the leaves of a last tree.  Digests travel upwards and proofs downwards as
messages, each handled when its node's turn comes (time-forward processing):

- Within a block of up to 4096 neighbouring nodes, a priority queue ordered by
  node label hands the children's digests to their parent.  A sweep through the
  same nodes in reverse hands each node's proof to its children.
- Between blocks the queue is external: the blocks' last digests are written as
  a table, and Spark's shuffle brings them to the next blocks in label order.

Each pass leaves a 4096th of the nodes, so a few passes reach the root of any
table, and no task holds more than a block.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.llm.storage import small, stored

#: Children of a node, and levels that one pass handles.
ARITY = 8
LEVELS = 4

_PROOF = "array<struct<before:string,after:string>>"
_NODE = "tree string, at long, n long, digest string"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: SHA-256 of its values, each with its length in bytes
    before it, so that no two rows are written alike; a null is ``-``."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(
        F.concat(level.before, digest, level.after).cast("binary"), 256))


def _sweep_up(digests: list[str], whole: int, levels: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """Inner nodes of a block as ``level, index, digests of its children``, in
    the order of their labels, and the block's last digest.  ``whole`` is the
    number of nodes of the whole tree on the block's lowest level."""
    queue = [((0, i), d) for i, d in enumerate(digests)]
    nodes, level, left = [], 0, whole
    while left > 1 and level < levels:
        while queue[0][0][0] == level:
            parent, children = queue[0][0][1] // ARITY, []
            while queue and queue[0][0] < (level, (parent + 1) * ARITY):
                children.append(heapq.heappop(queue)[1])
            nodes.append((level + 1, parent, children))
            heapq.heappush(queue, ((level + 1, parent), hashlib.sha256("".join(children).encode()).hexdigest()))
        level, left = level + 1, -(-left // ARITY)
    return nodes, queue[0][1]


def _sweep_down(nodes: list[tuple[int, int, list[str]]], above: list[tuple[str, str]], n: int) -> list[list[tuple[str, str]]]:
    """The proof of each of the block's ``n`` lowest nodes: what stands before
    and after its digest in each node up to the root."""
    proofs = {nodes[-1][:2] if nodes else (0, 0): above}
    for level, index, children in reversed(nodes):
        upper = proofs.pop((level, index))
        for i in range(len(children)):
            siblings = "".join(children[:i]), "".join(children[i + 1:])
            proofs[level - 1, index * ARITY + i] = [siblings, *upper]
    return [proofs[0, i] for i in range(n)]


def _digest_block(levels: int):
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        at, n = (table.column(c)[0].as_py() for c in ("at", "n"))
        _, digest = _sweep_up(table.column("digest").to_pylist(), n, levels)
        block = ARITY ** levels
        return pa.table({"tree": table.column("tree").slice(0, 1), "at": [at // block], "n": [-(-n // block)], "digest": [digest]})

    return work


def _prove_block(levels: int):
    def work(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        above = [(p["before"], p["after"]) for p in upper.column("proof")[0].as_py()]
        nodes, _ = _sweep_up(table.column("digest").to_pylist(), table.column("n")[0].as_py(), levels)
        proofs = _sweep_down(nodes, above, table.num_rows)
        cuts = [0, *accumulate(map(len, proofs))]
        before, after = (pa.array([level[k] for p in proofs for level in p], pa.string()) for k in (0, 1))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"]))
        return table.drop_columns(["block"]).append_column("proof", lists)

    return work


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, a row's place in its tree from 0, and the tree's size ``n``.

    Rows are sorted over all tasks, so a tree may span many of them; only a
    count for each tree and task is brought together."""
    keys = ["tree", *order]
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("row", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("row", 33)), "manifest-order")
    counts = ordered.groupBy("tree", "part").agg(F.min("row").alias("least"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = stored(counts.select("tree", "part", (F.col("least") - before).alias("zero"),
                                  F.sum("rows").over(tree).alias("n")), "manifest-counts")
    return ordered.join(small(starts), ["tree", "part"]).withColumn("at", F.col("row") - F.col("zero")).drop("row", "part", "zero")


def _block(levels: int) -> Column:
    return F.floor(F.col("at") / ARITY ** levels).alias("block")


def _passes(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the last nodes of their blocks, and so on to one for each tree."""
    out = [nodes]
    while not out[-1].where("n > 1").isEmpty():
        blocks = out[-1].select("tree", "at", "n", "digest").groupBy("tree", _block(levels))
        out.append(stored(blocks.applyInArrow(_digest_block(levels), _NODE), "manifest-nodes"))
    return out


def _proven(passes: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The first pass's nodes with their proofs, from those of the trees' roots."""
    def down(upper: DataFrame, nodes: DataFrame) -> DataFrame:
        blocks = nodes.withColumn("block", _block(levels)).groupBy("tree", "block")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        return blocks.cogroup(upper.select("tree", "at", "proof").groupBy("tree", "at")).applyInArrow(
            _prove_block(levels), f"{fields}, proof {_PROOF}")

    top = passes[-1].join(proofs, "tree")
    return top if len(passes) == 1 else reduce(down, reversed(passes[:-1]), top)


def with_proofs(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` for each row.

    ``digest`` names the column with the rows' digests.  Rows of each ``group``
    are ordered by ``order``, nulls first, and rows that still tie by their
    digest.  While several nodes remain, eight neighbours at a time become the
    digest of their digests (the last ones may be fewer).  What remains is the
    group's ``subroot``.  The subroots, ordered by group with a null one first,
    lead to ``root`` in the same way.  ``proof`` lists for each level what
    stands before and after the digest on the way from leaf to root.

    A task handles blocks of eight to the power of ``levels`` nodes, and a
    group's size isn't limited.  Rows of equal content each have a place of
    their own.  An empty table gives an empty result.  Columns of ``leaves``
    that have the names of new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = _numbered(leaves.select(tree, F.struct(*kept).alias("given"), F.col(digest).alias("digest"),
                                   *(F.col(c).alias(f"o{i}") for i, c in enumerate(order))),
                     [*(f"o{i}" for i in range(len(order))), "digest"])
    passes = _passes(rows.select("tree", "at", "n", "digest", "given"), levels)
    subroots = passes[-1].select("tree", F.col("digest").alias("subroot"))
    tops = _passes(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")),
                             ["name"]).select("tree", "at", "n", "digest", "name"), levels)
    start = tops[-1].select("tree", F.array().cast(_PROOF).alias("proof"))
    named = _proven(tops, start, levels).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof")
    roots = stored(named.withColumn("root", folded(F.col("subroot"), F.col("proof"))), "manifest-roots")
    return (_proven(passes, roots.select("tree", "proof"), levels).join(small(roots.drop("proof")), "tree")
            .select("given.*", "subroot", "root", "proof"))


def verify_delivery(docs: DataFrame, delivered: str, levels: int = LEVELS) -> DataFrame:
    """Checks texts as they arrived against the manifest of the originals.

    ``docs`` has the columns of documents, and ``delivered`` names the column
    with the arrived text.  Returns ``doc_id, leaf, subroot, root,
    proof_sha256`` (digest of the proof), ``folded_root`` (where the arrived
    row and the original's proof lead) and ``verified`` (whether that is the
    root).
    """
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", leaf_digest(*values, F.col("text")).alias("leaf"),
                         leaf_digest(*values, F.col(delivered)).alias("arrived"))
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p.before, p.after)), "")
    return (with_proofs(leaves, "lang", ["doc_id"], levels=levels)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                    folded(F.col("arrived"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
