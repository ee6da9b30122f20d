"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every five-word shingle's hash below a fixed fraction of the
hash range, so sketches of very unequal texts compare and merge like the
texts themselves.  So that short texts have one too, the smallest hashes are
kept in any case.  Everything runs on built-in functions inside one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
#: One hash in so many is kept, and the smallest LEAST of a text in any case.
SCALE = 8
LEAST = 128
BELOW = -(1 << 63) + (1 << 64) // SCALE


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the text's sketch, an ascending array of hashes, as column ``name``.

    Words are split at white space and compared in lower case.  A text of
    fewer than five words is one shingle; a null, empty or blank text has an
    empty sketch.  An existing column ``name`` is replaced.
    """
    words, hashes = f"_{name}_words", f"_{name}_hashes"
    split = F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"\s+")
    out = docs.withColumn(words, F.array_remove(split, ""))
    own = F.col(words)
    shingles = F.transform(own, lambda word, i: F.xxhash64(word, *(F.get(own, i + k) for k in range(1, WORDS))))
    out = out.withColumn(hashes, F.sort_array(F.array_distinct(F.slice(shingles, 1, F.greatest(F.size(own) - WORDS + 1, F.lit(1))))))
    return out.withColumn(name, trimmed(F.col(hashes))).drop(words, hashes)


def trimmed(hashes: Column) -> Column:
    """What a sketch keeps of ascending hashes."""
    below = F.size(F.filter(hashes, lambda h: h < BELOW))
    return F.slice(hashes, 1, F.greatest(below, F.lit(LEAST)))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together."""
    upto = F.least(complete_upto(a), complete_upto(b))
    return trimmed(F.filter(F.sort_array(F.array_union(a, b)), lambda h: h <= upto))


def complete_upto(sketch: Column) -> Column:
    """The hash up to which the sketch holds all of its text's."""
    last = F.greatest(F.get(sketch, F.size(sketch) - 1), F.lit(BELOW - 1))
    return F.when(F.size(sketch) < LEAST, F.lit((1 << 63) - 1)).otherwise(last)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; 1 for two without words."""
    x, y = _comparable(a, b)
    common = F.size(F.array_intersect(x, y))
    every = F.size(x) + F.size(y) - common
    return F.when(every > 0, common / every).otherwise(F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; null if it has none to compare."""
    x, y = _comparable(a, b)
    return F.when(F.size(x) > 0, F.size(F.array_intersect(x, y)) / F.size(x))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    upto = F.least(complete_upto(a), complete_upto(b))
    return F.filter(a, lambda h: h <= upto), F.filter(b, lambda h: h <= upto)


def as_text(sketch: Column) -> Column:
    """The sketch as one string of hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def compare_edits(texts: DataFrame) -> DataFrame:
    """How like each document's fingerprint is to its edited text's and the next document's.

    ``texts`` has doc_id, n_chars, fingerprint, next_fingerprint and edited_text.
    """
    found = with_fingerprint(texts.withColumn("edited_sha256", F.sha2(F.col("edited_text").cast("binary"), 256)),
                             "edited_text", "edited_fingerprint")
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return found.withColumns({"near_edited": likeness(own, edited), "near_next": likeness(own, F.col("next_fingerprint"))}).select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
        as_text(edited).alias("edited_fingerprint"), "near_edited", "near_next")
