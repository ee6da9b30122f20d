"""Personal data: patterns, plus terms that give protected entities away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Corpus statistics then show which other terms reveal one of them: a
term that stands near an entity in several different contexts, and so rarely
elsewhere that seeing it leaves almost no doubt about the entity, is personal
data too.  ``redacted`` replaces the former by their kind, removes the latter.

The counts come from all documents and are aggregated before each shuffle.
Terms go to the tasks in blocks of bounded size; more terms take more passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.words import ALNUM, mix, slices, split_words
from cagestat.session import stored

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, text_column: str = "text", near_words: int = 8, contexts: int = 3,
                       doubt_bits: float = 1.0, block_terms: int = 1_000_000, column: str = "personal") -> DataFrame:
    """``docs`` with its spans by start, in characters, in a new column, ``personal`` by default.

    A column of that name is replaced; a null text has no spans.  A term counts
    as revealing if it is within ``near_words`` words of one entity in at least
    ``contexts`` different contexts and, over all documents that hold the term,
    leaves at most ``doubt_bits`` bits of doubt about the entity.  Copies of a
    text are one context.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    terms = stored(_revealing_terms(texts, near_words, contexts, doubt_bits, block_terms), "revealing_terms")
    out = docs.withColumn(column, F.lit(None).cast(SPANS))
    for k, sent in enumerate(_blocks(terms, block_terms)):
        if k:
            out = stored(out, "personal_data")
        out = out.withColumn(column, _finder(sent)(F.col(text_column), F.col(column)))
    return out


def redacted(text: Column, personal: Column) -> Column:
    """The text with entities replaced by their kind, such as [EMAIL], and revealing terms removed.

    Of spans that overlap, the first one's replacement stands for all.
    """
    def replace(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        more = F.concat(F.substr(text, done["upto"] + 1, span["start"].cast("int") - done["upto"]), label)
        return F.struct(F.concat(done["text"], F.when(span["start"] >= done["upto"], more).otherwise("")).alias("text"),
                        F.greatest(done["upto"], span["end"].cast("int")).alias("upto"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    spliced = F.aggregate(personal, start, replace, lambda done: F.concat(done["text"], F.substr(text, done["upto"] + 1)))
    return F.when(F.size(personal) > 0, spliced).otherwise(text)


def _revealing_terms(texts: DataFrame, near: int, contexts: int, doubt: float, block: int) -> DataFrame:
    """Hashes of the terms that reveal an entity: column ``term``."""
    seen = texts.mapInArrow(partial(_neighbours, near=near), "entity long, term long, context long")
    together = stored(seen.groupBy("entity", "term", "context").count().groupBy("entity", "term").agg(
        F.count("*").alias("contexts"), F.sum("count").alias("docs")).filter(F.col("contexts") >= contexts), "near_terms")
    candidates = together.select("term").distinct()
    held = None
    for sent in _blocks(candidates, block):
        some = texts.mapInArrow(partial(_occurrences, sent=sent), "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("all_docs"))
        held = some if held is None else held.union(some)
    return together.join(held, "term").filter(
        F.log2(F.col("all_docs") / F.least("docs", "all_docs")) <= doubt).select("term").distinct()


def _blocks(terms: DataFrame, most: int) -> Iterator[Broadcast]:
    """The terms as sorted arrays of about ``most`` at most, one block at a time."""
    blocks = -(-terms.count() // most) or 1
    for block in range(blocks):
        part = terms.filter(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block).toArrow()
        yield terms.sparkSession.sparkContext.broadcast(np.sort(part["term"].to_numpy()))


def _luhn(digits: str) -> bool:
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as start, number of the kind, end; leftmost and apart within a kind."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            out.append((start, 0, last := m.end()))
        at = text.find("@", max(at + 1, last))
    if DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(out)


def _neighbours(batches: Iterator[pa.RecordBatch], near: int) -> Iterator[pa.RecordBatch]:
    """Each document's entities with the terms near them and a hash of the closest words."""
    for batch in batches:
        rows: list[tuple] = []
        for text in batch["text"].to_pylist():
            own = set()
            for start, kind, end in entities(text or ""):
                entity = hash_text(f"{kind} {re.sub('[^0-9]', '', text[start:end]) if kind else text[start:end].lower()}")
                before, after = _words_before(text, start, near), _words_after(text, end, near)
                context = int(np.bitwise_xor.reduce(mix(np.array([*before[-2:], *after[:2]], np.int64).view(np.uint64))).view(np.int64))
                own |= {(entity, int(term), context) for term in (*before, *after)}
            rows += own
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["entity", "term", "context"])


def _words_before(text: str, end: int, n: int) -> np.ndarray:
    """The last ``n`` words before a place; one more shows that the first of them is whole."""
    size = 16 * n
    while len(found := _hashes(text[max(0, end - size):end])) <= n and size < end:
        size *= 4
    return found[-n:]


def _words_after(text: str, start: int, n: int) -> np.ndarray:
    size = 16 * n
    while len(found := _hashes(text[start:start + size])) <= n and start + size < len(text):
        size *= 4
    return found[:n]


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return split_words(data, np.array([0, len(data)]), ALNUM).hashes.view(np.int64)


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    return int(mix(np.array([sum(int(b) * pow(1_000_003, k, 1 << 64) for k, b in enumerate(data)) % (1 << 64)], np.uint64)).view(np.int64)[0])


def _held(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the words are among the terms."""
    if not len(terms):
        return np.zeros(len(hashes), bool)
    own = hashes.view(np.int64)
    return terms[np.minimum(np.searchsorted(terms, own), len(terms) - 1)] == own


def _occurrences(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many documents of the batch each term occurs."""
    terms = sent.value
    for batch in batches:
        found = [np.zeros(0, np.int64)]
        for _, _, data, offsets in slices(batch["text"]) if len(terms) else ():
            split = split_words(data, offsets, ALNUM)
            at = np.flatnonzero(_held(terms, split.hashes))
            row = np.searchsorted(split.first, at, "right")
            pairs = np.unique(np.stack([row, split.hashes[at].view(np.int64)]), axis=1)
            found.append(pairs[1])
        term, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n.astype(np.int64))], ["term", "docs"])


def _finder(sent: Broadcast):
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        earlier, out = before.to_pylist(), []
        for a, b, data, offsets in slices(texts):
            split = split_words(data, offsets, ALNUM)
            at = np.flatnonzero(_held(sent.value, split.hashes))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(at) else None
            terms: dict[int, list] = {}
            for i in at:
                row = int(np.searchsorted(split.first, i, "right")) - 1
                start = chars[offsets[row]]
                terms.setdefault(row, []).append((int(chars[split.starts[i]] - start), 4, int(chars[split.ends[i]] - start)))
            for row in range(b - a):
                old = earlier[a + row]
                if old is None:
                    spans = entities(texts[a + row].as_py() or "")
                else:
                    spans = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in old]
                out.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted({*spans, *terms.get(row, ())})])
        return pa.array(out, ARROW)

    return find


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("personal")
    base = F.filter(spans, lambda s: s["kind"] != "term")
    kinds = spans["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:-1]]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
