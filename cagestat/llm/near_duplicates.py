"""Near-duplicate documents, found by a chosen-path similarity join.

Every document is the set of its five-word shingles.  Several independent
trees branch the documents by selected minwise values: documents that agree
on the values along a path meet in a node.  Nodes that are still large branch
again, small nodes are compared exhaustively on the full sets.  Two documents
of similarity s share a tree's first branch with probability s, so ten trees
miss a pair at 0.75 about once in a million.

How it holds up at scale:

* Equal sets are one representative from the start, so a group of exact
  copies, however large, costs one row.
* Only documents whose minwise values agree often enough with those of another
  one in a node have their text read again;
  bitmaps of fixed size keep most other texts out of the shuffle.  Nodes with
  the same members are compared once.
* Later trees skip nodes whose documents are already connected.
* Within a node, a search over the not yet reached documents confirms the
  links that connect groups instead of listing all pairs.
* A node of near copies that no branching can shrink is dealt out in blocks;
  the documents closest to its most common values join every block, so the
  blocks connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cagestat.llm.components import connected_components
from cagestat.llm.words import MIX, Words, _byte_table, powers, shingles, slices, split_words
from cagestat.session import stored

#: Minwise values a document: one for each tree, the others to branch further.
VALUES = 32
FACTORS = powers(np.uint64(0xD6E8FEB86659FD93), VALUES + 1)[1:]
#: Words are runs of anything but ASCII white space.
SPACED = _byte_table([range(0x20, 0x21), range(0x09, 0x0E)])
SPACED[0] = 0xFF

#: Bitmaps of 4 KB that mark which documents have candidates.
BITMAPS = 1024

#: Documents closest to a crowded node's common values that join all its blocks.
CENTRES = 32


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75, words: int = 5, trees: int = 10,
                    node_documents: int = 4096, node_shingles: int = 4_000_000) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their shingle sets' Jaccard similarity is at least
    ``percent`` hundredths; ``component_id`` is the smallest id reachable over
    links, and the document with that id is ``kept``.  A text with fewer words
    than a shingle is one shingle.  A null, empty or blank text has none and
    is linked with nothing.  Rows without an id are kept, with a null
    component; rows that repeat an id share its result.  Other columns of
    ``docs`` are ignored.  ``node_documents`` and ``node_shingles`` bound what
    one task compares at once.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(partial(_sign, words=words),
                                     "id long, n_shingles long, low long, high long, minwise array<int>"), "signatures")
    key = ["low", "high", "n_shingles"]
    distinct = stored(signed.filter("id is not null and n_shingles > 0").groupBy(*key).agg(
        F.min("id").alias("first"), F.first("minwise").alias("minwise")), "distinct_sets")

    members = _members(distinct, trees, node_documents, node_shingles)
    members = stored(_promising(members, distinct, percent), "nodes")
    nodes = members.groupBy("id").agg(F.collect_list(F.struct("tree", "node")).alias("nodes"))
    held = stored(_marked(texts, members).join(nodes, "id"), "candidates")
    first = F.filter("nodes", lambda n: n["tree"] < 2)["node"]
    links = _confirmed(held.select("id", "text", F.explode(first).alias("node")), words, percent)
    linked = connected_components(links)
    later = members.filter("tree >= 2").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = later.groupBy("node").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    later = stored(later.join(apart, "node", "left_semi").select("id", "node"), "open_nodes")
    links = links.union(_confirmed(held.select("id", "text").join(later, "id"), words, percent))
    linked = connected_components(links)
    component = F.coalesce("component", "first")
    return (signed.drop("minwise").join(distinct.drop("minwise"), key, "left")
            .join(linked.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), component))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def _marked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and some others.

    Ids are marked by their hash in bitmaps of at most 4 MB in all, which are
    broadcast, so most texts that meet no others are left out before the
    shuffle.  The more ids there are, the more others pass.
    """
    spread = F.xxhash64("id")
    bitmap = F.pmod(spread, F.lit(BITMAPS)).alias("bitmap")
    position = F.shiftrightunsigned(spread, 49).alias("position")
    marks = ids.select(bitmap, position).groupBy("bitmap").agg(F.bitmap_construct_agg("position").alias("marks"))
    byte = F.conv(F.hex(F.expr("substring(marks, cast(position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (texts.select("*", bitmap, position).join(F.broadcast(marks), "bitmap")
            .filter(F.getbit(byte, (F.col("position") % 8).cast("int")) == 1).select(texts.columns))


def _confirmed(at: DataFrame, words: int, percent: int) -> DataFrame:
    """The links found in nodes, from rows of node, id and text."""
    return stored(at.select("node", "id", "text").repartition("node").sortWithinPartitions("node")
                  .mapInArrow(partial(_compare, words=words, percent=percent), "a long, b long"), "confirmed")


def _members(distinct: DataFrame, trees: int, most: int, most_shingles: int, levels: int = 3) -> DataFrame:
    """Which documents meet in which node: tree, node, id; one meeting in any tree is enough."""
    here = distinct.select(F.col("first").alias("id"), "n_shingles",
                           F.posexplode(F.slice("minwise", 1, trees)).alias("tree", "value")).select(
        "tree", F.xxhash64("tree", "value").alias("node"), "id", "n_shingles")
    shared = here.groupBy("node").count().filter("count > 1")
    here = stored(here.join(shared, "node", "left_semi"), "branches")
    minwise = distinct.select(F.col("first").alias("id"), "minwise")
    done = []
    for level in range(levels + 1):
        sizes = here.groupBy("node").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.min("tree").alias("tree"),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")).filter("n > 1")
        sizes = stored(sizes.withColumn("blocks", F.ceil(F.greatest(
            F.col("n") / most, F.col("weight") / most_shingles))), "node_sizes")
        small = sizes.filter("blocks <= 1").groupBy("n", "who").agg(F.min(F.struct("tree", "node")).alias("at"))
        done.append(here.drop("tree").join(small.select("at.*"), "node").select("tree", "node", "id"))
        large = sizes.filter("blocks > 1").select("node", "blocks")
        if not large.head(1):
            break
        here = here.join(large, "node").join(minwise, "id")
        if level == levels:
            done.append(_blocks(here))
            break
        turn = (F.pmod("node", F.lit(VALUES - trees)) + trees).cast("int")
        here = stored(here.select("tree", F.xxhash64("node", F.get("minwise", turn)).alias("node"),
                                  "id", "n_shingles"), "branches")
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _promising(members: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """Members of nodes that hold another one which may be similar enough, by all their minwise values.

    Leaves out only what is six standard deviations below the similarity: a
    link is lost once in some ten million.
    """
    share = percent / 100
    least = VALUES * share - 6 * (VALUES * share * (1 - share)) ** 0.5
    return (members.join(distinct.select(F.col("first").alias("id"), "minwise"), "id").repartition("node").sortWithinPartitions("node")
            .mapInArrow(partial(_agreeing, least=least), "tree int, node long, id long"))


def _agreeing(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Rows with ``least`` minwise values in common with another of their node; a node's rows follow each other."""
    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        values, node = rows["minwise"].flatten().to_numpy().reshape(-1, VALUES), rows["node"].to_numpy()
        keep = np.zeros(len(node), bool)
        edges = [0, *(np.flatnonzero(np.diff(node)) + 1).tolist(), len(node)]
        for start, end in zip(edges, edges[1:]):
            for at in range(start, end, 256):
                part = values[at:min(at + 256, end)]
                same = (part[:, None] == values[start:end]).sum(2)
                same[np.arange(len(part)), np.arange(len(part)) + at - start] = 0
                keep[at:at + len(part)] = same.max(1) >= least
        return rows.select(["tree", "node", "id"]).filter(pa.array(keep))

    left = None                            # the last node may go on in the next batch
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([left, batch]) if left else batch
            node = rows["node"].to_numpy()
            whole = int(np.flatnonzero(node != node[-1])[-1]) + 1 if (node != node[-1]).any() else 0
            if whole:
                yield kept(rows.slice(0, whole))
            left = rows.slice(whole)
    if left:
        yield kept(left)


def _blocks(here: DataFrame) -> DataFrame:
    """Deal crowded nodes out in blocks that share the node's central documents."""
    common = (here.select("node", F.posexplode("minwise")).groupBy("node", "pos", "col").count()
              .groupBy("node", "pos").agg(F.max_by("col", F.struct("count", "col")).alias("col"))
              .groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("pos", "col"))).alias("common")))
    agree = F.size(F.filter(F.transform("minwise", lambda v, i: F.col("common")[i] == v), lambda same: same))
    ranked = here.join(common, "node").select("tree", "node", "id", "blocks", agree.alias("agree"))
    order = Window.partitionBy("node").orderBy(F.desc("agree"), "id")
    centres = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= CENTRES)
    spread = centres.select("tree", "node", "id", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"))
    dealt = ranked.select("tree", "node", "id", F.pmod(F.xxhash64("id", "tree"), "blocks").cast("int").alias("block"))
    return dealt.union(spread).select("tree", F.xxhash64("node", "block").alias("node"), "id").distinct()


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, _, data, offsets in slices(column):
        split: Words = split_words(data, offsets, SPACED)
        yield from map(np.unique, shingles(split, words))


def _minwise(found: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of the hash functions."""
    return np.concatenate([(part[:, None] * FACTORS >> np.uint64(32)).min(0, keepdims=True)
                           for part in np.array_split(found, len(found) // 50_000 + 1)]).min(0)


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, low, high, minwise = [], [], [], []
        for found in _sets(batch["text"], words):
            n.append(len(found))
            low.append(found.sum(dtype=np.uint64))
            high.append((found * MIX ^ found >> np.uint64(31)).sum(dtype=np.uint64))
            minwise.append(_minwise(found) if len(found) else np.zeros(VALUES, np.uint64))
        values = np.concatenate(minwise or [np.zeros(0, np.uint64)]).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n, pa.int64()), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)),
             pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * VALUES, values)],
            ["id", "n_shingles", "low", "high", "minwise"])


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents of each node; a node's rows follow each other."""
    node, ids, sets, links = None, [], [], []
    for batch in batches:
        for at, doc, found in zip(batch["node"].to_pylist(), batch["id"].to_pylist(), _sets(batch["text"], words)):
            if at != node:
                links += _connect(ids, sets, percent)
                node, ids, sets = at, [], []
            ids.append(doc)
            sets.append(found)
        if links:
            yield _links(links)
            links = []
    yield _links([*links, *_connect(ids, sets, percent)])


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _connect(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Confirmed links that join all documents of a node that any links join.

    Each reached document is held against those not reached yet, so a dense
    group takes about one comparison a document.  In larger nodes, minwise
    values that agree too rarely for the similarity (by over four standard
    deviations) spare the full comparison.
    """
    size = np.array([len(s) for s in sets])
    left, out = np.arange(len(ids)), []
    wide = len(ids) > 32
    signs = np.array([_minwise(s) for s in sets]) if wide else None
    share = percent / 100
    least = VALUES * share - 4.5 * (VALUES * share * (1 - share)) ** 0.5
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            small, large = np.minimum(size[left], size[x]), np.maximum(size[left], size[x])
            near = left[100 * small >= percent * large]
            if wide:
                near = near[(signs[near] == signs[x]).sum(1) >= least]
            if not len(near):
                continue
            tokens = np.concatenate([sets[i] for i in near])
            same = sets[x][np.minimum(np.searchsorted(sets[x], tokens), size[x] - 1)] == tokens
            common = np.add.reduceat(same, np.cumsum(size[near]) - size[near], dtype=np.int64)
            near = near[100 * common >= percent * (size[near] + size[x] - common)]
            out += [(ids[i], ids[x]) for i in near]
            queue += near.tolist()
            left = np.setdiff1d(left, near, assume_unique=True)
    return out


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
