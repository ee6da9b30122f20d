"""Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of a group form a tree in which up to ``fanout`` neighbours share a
parent, and the roots of the groups form another tree above them.  Each level
is one grouped aggregate: conditional aggregates spread a parent's children
into one column a slot, the columns put together are hashed, and all columns
but a child's own are its siblings.  On the way down, a parent's siblings go to
its children, so a record's proof needs no join of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cagestat.session import stored

#: What a record's manifest adds to its columns.
ADDED = ["subroot", "root", "path"]


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, each with its length, so that no two records share an input; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def prove(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 16) -> DataFrame:
    """``leaves`` with the root of their group's tree, the root of all, and their path to it.

    ``leaf`` is a record's digest.  Leaves ascend by ``order`` in their group,
    and groups by their name's bytes, null first in both; rows that share an
    ``order`` ascend by ``leaf``.  ``path`` holds the siblings of each step as
    two texts, those ``before`` and those ``after`` the own digest.  A group of
    one leaf has this leaf as its root.  Columns named like the new ones are
    replaced, and an empty table gives an empty one.
    """
    kept = [c for c in leaves.columns if c not in ADDED]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels, roots = _climb(leaves.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                         F.struct(*kept).alias("row")), fanout)
    top_levels, top = _climb(roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                          F.struct("tree", "level", "digest").alias("row")), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = top.select("tree", "level", F.struct(F.col("digest").alias("root"), F.lit(None).cast("string").alias("subroot"),
                                               nothing.alias("path")).alias("above"))
    roots = _descend(top_levels, top, fanout).select(
        "row.tree", "row.level", F.struct("above.root", F.col("row.digest").alias("subroot"), "above.path").alias("above"))
    return _descend(levels, stored(roots, "subroots"), fanout).select("row.*", *(f"above.{name}" for name in ADDED))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a record's digest and its path."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the record up to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``nodes`` with their ``place`` in their tree and its number ``of`` nodes; and the largest such number.

    Nodes are sorted in ranges, so that a tree of any size spreads over many
    tasks; only the numbers of nodes in each range are added up.
    """
    nodes = stored(nodes, "nodes")
    ranged = nodes.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    at = stored(ranged.drop("key").withColumn("at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("at", 33).alias("part")
    parts = at.groupBy("tree", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    own = Window.partitionBy("tree")
    before = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    parts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("of")), "parts")
    placed = at.withColumn("part", part).join(parts, ["tree", "part"])
    return (placed.select("tree", (F.col("at") + F.col("shift")).alias("place"), "of", "digest", "row"),
            parts.agg(F.max("of")).first()[0] or 0)


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level with a column a slot, and each tree's root with the level that holds it."""
    nodes, most = _placed(nodes)
    levels: list[DataFrame] = []
    while most > 1 or not levels:
        slot = F.col("place") % fanout
        columns = [F.first(F.when(slot == k, F.struct("digest", "row")), ignorenulls=True).alias(f"slot{k}") for k in range(fanout)]
        parents = nodes.groupBy("tree", F.floor(F.col("place") / fanout).alias("place"), "of").agg(*columns)
        every = F.concat(*(F.coalesce(f"slot{k}.digest", F.lit("")) for k in range(fanout)))
        parents = stored(parents.withColumn("digest", F.when(F.col("of") > 1, F.sha2(every, 256)).otherwise(F.col("slot0.digest"))),
                         "parents")
        levels.append(parents)
        nodes = parents.filter(F.col("of") > fanout).select(
            "tree", "place", F.ceil(F.col("of") / fanout).alias("of"), "digest", F.lit(None).cast("int").alias("row"))
        most = -(-most // fanout)
    roots = [level.filter(F.col("of") <= fanout).select("tree", F.lit(k).alias("level"), "digest") for k, level in enumerate(levels)]
    return levels, reduce(DataFrame.union, roots)


def _descend(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The leaves (``row``) with what ``above`` says of their way to the root."""
    lower = None
    for k, level in reversed(list(enumerate(levels))):
        known = roots.filter(F.col("level") == k).select("tree", F.lit(0).cast("long").alias("place"), "above")
        if lower is not None:
            known = known.union(lower.select("tree", "place", "above"))
        slots = F.array(*(f"slot{k}" for k in range(fanout)))
        digests = F.array(*(f"slot{k}.digest" for k in range(fanout)))
        step = F.struct(F.array_join(F.slice("digests", 1, F.col("slot")), "").alias("before"),
                        F.array_join(F.slice("digests", F.col("slot") + 2, fanout), "").alias("after"))
        path = F.when(F.col("of") > 1, F.concat(F.array(step), "above.path")).otherwise(F.col("above.path"))
        lower = (level.join(known, ["tree", "place"])
                 .select("tree", "place", "of", "above", digests.alias("digests"), F.posexplode(slots).alias("slot", "child"))
                 .filter("child is not null")
                 .select("tree", (F.col("place") * fanout + F.col("slot")).alias("place"), "child.row",
                         F.struct("above.root", "above.subroot", path.alias("path")).alias("above")))
    return lower


def verify_copies(docs: DataFrame, received: str = "received") -> DataFrame:
    """Hold received copies of the documents' texts against the manifest of the originals.

    ``docs`` are ``documents`` with the received text in column ``received``.
    A copy is verified if its record's digest leads to the root.  Repeated
    rows are records of their own.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", record_digest(*fields, F.col("text")).alias("leaf"),
                         F.when(~F.col(received).eqNullSafe(F.col("text")), record_digest(*fields, F.col(received))).alias("copy"))
    proved = prove(leaves, "source", "doc_id").withColumn("folded_root", folded(F.coalesce("copy", "leaf"), F.col("path")))
    return proved.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
