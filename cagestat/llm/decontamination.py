"""Benchmark decontamination: find and remove test items inside training texts.

The benchmark's windows of consecutive normalised words are broadcast as a
sorted hash set; every task scans its own texts' windows against it, and each
hit is confirmed word by word.  The corpus is read once and never shuffled.

Only a block of bounded size is ever broadcast: a larger benchmark is split
into blocks, and each further block scans the texts again, adding its hits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.words import ALNUM, Words, grams, slices, split_words
from cagestat.session import stored

RESULT = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
          "runs:array<struct<word:bigint,end_word:bigint,start:bigint,end:bigint>>>")
ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("runs", pa.list_(pa.struct([(k, pa.int64()) for k in ("word", "end_word", "start", "end")])))])


class Windows(NamedTuple):
    """A block's windows, sorted by hash within each length."""

    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]   # hashes, item numbers, first words
    words: list[list[bytes]]
    items: list[str]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                         item_column: str = "item_id", item_text: str = "text", window: int = 10,
                         block_bytes: int = 8_000_000, column: str = "contamination") -> DataFrame:
    """``docs`` with a new column, ``contamination`` by default; one of that name is replaced.

    Words are runs of ASCII letters and digits and non-ASCII characters, ASCII
    letters in lower case.  Every ``window`` consecutive words of an item are
    a window; an item with fewer words is one window, an item without words
    has none.  The column holds ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``items``, the sorted ids of the items with an
    occurring window, once each (null ids don't show, but their words count);
    and ``runs``, the longest runs of hit words with their places in words and
    in characters.  A null text has no words.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs.withColumn(column, F.lit(None).cast(RESULT))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(_windows(part, window))
        if block:
            out = stored(out, "decontaminated")
        out = out.withColumn(column, _scanner(sent)(F.col(text_column), F.col(column)))
    return out


def remove_documents(docs: DataFrame, least_words: int = 1, column: str = "contamination") -> DataFrame:
    """The documents without a run of at least ``least_words`` hit words, without the column of hits.

    Items of a word or two also occur in texts that have nothing to do with
    them; a higher ``least_words`` keeps those texts.
    """
    passages = F.filter(F.col(column)["runs"], lambda run: run["end_word"] - run["word"] >= least_words)
    return docs.filter(F.size(passages) == 0).drop(column)


def without_hits(text: Column, contamination: Column) -> Column:
    """The text with each run of hit words cut out, for keeping the rest of a document."""
    ends = F.concat(F.array(F.lit(0).cast("long")), contamination["runs"]["end"])
    starts = F.concat(contamination["runs"]["start"], F.array(F.length(text).cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substr(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(kept, "")


def _windows(items: list, window: int) -> Windows:
    column = pa.array([r["text"] for r in items], pa.string())
    found: dict[int, list] = {}
    words: list[list[bytes]] = []
    for _, _, data, offsets in slices(column):
        split = split_words(data, offsets, ALNUM)
        for a, b in zip(split.first[:-1], split.first[1:]):
            length = min(window, int(b - a))
            if length:
                hashes = grams(split.hashes[a:b], length)
                found.setdefault(length, []).append(
                    (hashes, np.full(len(hashes), len(words)), np.arange(len(hashes))))
            words.append(_bytes(split, a, b))
    by_length = {}
    for length, parts in found.items():
        hashes, item, first = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        by_length[length] = hashes[order], item[order], first[order]
    return Windows(by_length, words, [r["item"] for r in items])


def _bytes(split: Words, a: int, b: int) -> list[bytes]:
    return [split.data[s:e].tobytes() for s, e in zip(split.starts[a:b], split.ends[a:b])]


def _scanner(sent):
    @F.arrow_udf(RESULT)
    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        earlier, out = before.to_pylist(), []
        windows = sent.value
        for a, b, data, offsets in slices(text):
            out += _scan(split_words(data, offsets, ALNUM), windows, earlier[a:b])
        return pa.array(out, ARROW)

    return scan


def _scan(split: Words, windows: Windows, earlier: list) -> list[dict]:
    rows = len(split.first) - 1
    hit = np.zeros(len(split.hashes) + 1, np.int64)
    items: dict[int, set] = {}
    for length, (hashes, item, first) in windows.by_length.items():
        if len(split.hashes) < length:
            continue
        every = grams(split.hashes, length)
        at = np.searchsorted(hashes, every)
        for i in np.flatnonzero(hashes[np.minimum(at, len(hashes) - 1)] == every):
            row = int(np.searchsorted(split.first, i, "right")) - 1
            if i + length > split.first[row + 1]:
                continue
            own = _bytes(split, i, i + length)
            for k in range(at[i], len(hashes)):
                if hashes[k] != every[i]:
                    break
                if windows.words[item[k]][first[k]:first[k] + length] == own:
                    items.setdefault(row, set()).add(windows.items[item[k]])
                    hit[i] += 1
                    hit[i + length] -= 1
    for row, old in enumerate(earlier):
        for run in old["runs"] if old else []:
            hit[split.first[row] + run["word"]] += 1
            hit[split.first[row] + run["end_word"]] -= 1
        if old and old["items"]:
            items.setdefault(row, set()).update(old["items"])
    marked = np.cumsum(hit)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(marked)])
    n_hit = before[split.first[1:]] - before[split.first[:-1]]
    chars = np.concatenate([[0], np.cumsum((split.data & 0xC0) != 0x80)]) if marked.any() else None
    out = []
    for row in range(rows):
        a, b = split.first[row], split.first[row + 1]
        runs = []
        if n_hit[row]:
            change = np.flatnonzero(np.diff(np.concatenate([[0], marked[a:b].view(np.int8), [0]])))
            start = chars[split.offsets[row]]
            runs = [{"word": x, "end_word": y, "start": chars[split.starts[a + x]] - start,
                     "end": chars[split.ends[a + y - 1]] - start} for x, y in zip(change[::2], change[1::2])]
        out.append({"n_words": b - a, "n_hit": n_hit[row], "runs": runs,
                    "items": sorted(x for x in items.get(row, ()) if x is not None)})
    return out


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words inside benchmark passages, and which items they come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (hit["n_hit"] > 0).alias("contaminated"), hit["runs"].alias("runs"))
