"""Periodic runs of words: stretches that repeat the same few words over and over.

A run with period q is a pair of equal passages q words apart that can't be
extended to either side.  All such maximal pairs come from the tree of LCP
intervals of the text's suffixes, built bottom-up: where two intervals join,
their passages differ in the next word, and the words on their left tell
whether they are maximal there too.  A pair whose distance is at most a third
of its length is exactly a run of four periods or more, so nothing is extended
or searched again.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.words import Words, mix, slices, split_words

#: A run has at least so many periods and so many words.
PERIODS, LEAST = 4, 6
#: Words are divided by ASCII white space; letter case matters, and byte 0 is a character like others.
SPACED = np.arange(1, 257, dtype=np.uint16)
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
ARROW = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                   ("collapsed", pa.string())])


def with_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the text's ``runs`` and its ``collapsed`` words.

    ``runs`` ascend by start, then period; start, length and period count
    words.  ``collapsed`` keeps what no run holds after its first period, its
    words joined by one space.  A null, empty or blank text has no runs and
    collapses to an empty text.  Existing columns of these names are replaced.
    """
    found = docs.withColumn("_found", F.arrow_udf(_collapse, RUNS)(F.col(text_column)))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; of equals the first; null without runs."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def _collapse(texts: pa.Array) -> pa.Array:
    out = []
    for _, _, data, offsets in slices(texts):
        split = split_words(data, offsets, SPACED)
        found = find_runs(split)
        raw = data.tobytes()
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            words, runs = raw[a:b].split(), found.get(row, [])
            if runs:
                dropped = bytearray(len(words))
                for start, length, period in runs:
                    dropped[start + period:start + length] = b"\1" * (length - period)
                words = [word for word, gone in zip(words, dropped) if not gone]
            out.append({"runs": [{"start": s, "length": n, "period": q} for s, n, q in runs], "collapsed": b" ".join(words).decode()})
    return pa.array(out, ARROW)


def find_runs(split: Words) -> dict[int, list[tuple[int, int, int]]]:
    """Per row with runs: start, length and period of each, in this order."""
    word, first = _symbols(split)
    suffixes, lcp = _suffixes(word)
    ends: dict[tuple[int, int], int] = {}
    start = np.flatnonzero(lcp < LEAST - 1)
    word = word.tolist() if len(start) else []
    for a, b in zip(start.tolist(), np.append(start[1:], len(lcp)).tolist()):
        for left, right, length in _maximal_pairs(suffixes[a:b].tolist(), lcp[a:b].tolist(), word):
            # a run's own period is the smallest of those with the same ends
            stretch = left, right + length
            ends[stretch] = min(ends.get(stretch, right), right - left)
    rows: dict[int, list[tuple[int, int, int]]] = {}
    for (a, b), period in sorted(ends.items(), key=lambda run: (run[0][0], run[1])):
        row = int(np.searchsorted(first, a, "right")) - 1
        rows.setdefault(row, []).append((a - int(first[row]), b - a, period))
    return rows


def _symbols(split: Words) -> tuple[np.ndarray, np.ndarray]:
    """The rows' words as one array of numbers, equal only for equal words of a row, and where each row starts.

    A symbol of its own ends every row, and stands before the first.
    """
    rows = np.arange(len(split.first) - 1)
    row = np.repeat(rows, np.diff(split.first))
    _, number = np.unique(mix(split.hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True)
    word = np.arange(len(number), len(number) + len(row) + len(rows) + 1)
    word[np.arange(len(row)) + row + 1] = number
    return word, split.first[:-1] + rows + 1


def _suffixes(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before.

    Ranks by the first 1, 2, 4, ... words come from those of half as many.  A
    suffix that no other shares its words with is settled and left out of
    later steps; those that share fewer than four are left out of the result,
    and so are groups whose nearest members lie too far apart for any run.
    """
    order = np.argsort(word, kind="stable")
    rank = np.empty(len(word), np.int32)
    rank[order] = _starts(np.diff(word[order], prepend=-1) != 0)
    ranks, active = [rank], order[_shared(rank[order])]
    shared = active
    while len(active):
        size = 1 << len(ranks) - 1
        key = rank[active].astype(np.int64) * len(word) + rank[active + size]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        rank = rank.copy()
        rank[active] = old + _starts(np.diff(key, prepend=-1) != 0) - _starts(np.diff(old, prepend=-1) != 0)
        ranks.append(rank)
        active = active[_shared(rank[active])]
        if size <= 2:
            shared = active
    suffixes = shared[np.argsort(rank[shared])]
    lcp = np.zeros(len(suffixes), np.int64)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        lcp[1:] += same
        a += same
        b += same
    return _close(suffixes, lcp)


def _close(suffixes: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves out groups that share five words or more, but never a passage long enough for its distance."""
    group = np.cumsum(lcp < LEAST - 1)
    if not len(group):
        return suffixes, lcp
    order = np.lexsort((suffixes, group))
    gap = np.diff(suffixes[order], prepend=0)
    start = np.flatnonzero(np.diff(group, prepend=0))
    gap[start] = np.iinfo(np.int64).max // PERIODS
    longest = lcp.copy()
    longest[start] = 0
    kept = ((PERIODS - 1) * np.minimum.reduceat(gap, start) <= np.maximum.reduceat(longest, start))[group - 1]
    return suffixes[kept], lcp[kept]


def _starts(new: np.ndarray) -> np.ndarray:
    """For each element, where its group starts."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _shared(ranks: np.ndarray) -> np.ndarray:
    """Which of the ascending ranks occur more than once."""
    same = ranks[1:] == ranks[:-1]
    return np.concatenate([same, [False]]) | np.concatenate([[False], same])


def _maximal_pairs(suffixes: list[int], lcp: list[int], word: list[int]) -> list[tuple[int, int, int]]:
    """Equal passages long enough for their distance that end and begin with different neighbours.

    Walks the LCP intervals from the leaves up.  Of an interval's places only
    neighbours can be a run's two passages, as one between them would give a
    smaller period; so joining takes the smaller list into the larger.
    """
    # places in periodic text come in one direction; it decides the end at which lists grow
    sign = 1 if suffixes[0] < suffixes[-1] else -1
    out: list[tuple[int, int, int]] = []

    def join(a: list[int], b: list[int], length: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for place in b:
            at = bisect_left(a, place)
            for other in a[max(at - 1, 0):at + 1]:
                distance = abs(place - other)
                if (PERIODS - 1) * distance <= length and distance + length >= LEAST:
                    left = min(abs(place), abs(other))
                    right = left + distance
                    if word[left - 1] != word[right - 1] and word[left + length] != word[right + length]:
                        out.append((left, right, length))
            a.insert(at, place)
        return a

    open_intervals: list[tuple[int, list[int]]] = []
    below = [sign * suffixes[0]]
    for place, length in zip(suffixes[1:], lcp[1:]):
        while open_intervals and open_intervals[-1][0] >= length:
            own, places = open_intervals.pop()
            below = join(places, below, own)
        open_intervals.append((length, below))
        below = [sign * place]
    while open_intervals:
        own, places = open_intervals.pop()
        below = join(places, below, own)
    return out


def collapse_documents(docs: DataFrame) -> DataFrame:
    """The runs of ``docs`` (doc_id, text): their number, the strongest, and digests of all and of what is left."""
    found = with_runs(docs.select("doc_id", "text"))
    best = strongest(F.col("runs"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    every = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(every, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic runs of the ``documents`` table."""
    return collapse_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
