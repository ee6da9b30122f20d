"""Toxicity scores from a counterfactually regularised linear classifier.

The classifier reads which words a text holds.  Training also sees every
labelled text with its identity terms swapped for others of the same kind and
penalises any change of score between the two, so that naming a group doesn't
make a neutral text toxic.

The model is fitted on the driver from a bounded sample of labelled rows;
their hashed words are computed on the executors.  Scoring reads every whole
text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.words import ALNUM, slices, split_words

#: Terms that name groups of people; those of one line can stand for each other.
IDENTITY_TERMS = """
women men woman man girls boys female male
black white asian latino african european
muslims christians jews hindus buddhists atheists
muslim christian jewish hindu buddhist atheist
gay straight lesbian bisexual transgender heterosexual
immigrants refugees foreigners locals
disabled blind deaf autistic
frauen männer frau mann
muslime christen juden hindus atheisten
femmes hommes femme homme
musulmans chrétiens juifs hindous athées
mujeres hombres mujer hombre
musulmanes cristianos judíos hindúes ateos
"""

#: Bits of a hashed word: the model has 2 ** BITS weights.
BITS = 18

#: Labelled rows that the tables' classifier is fitted on, about.
SAMPLE_ROWS = 20_000

#: Texts of average toxicity that each word is counted in besides its own.
SMOOTHING = 20.0


class Classifier(NamedTuple):
    weights: np.ndarray
    bias: float


def train_classifier(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                     sample_rows: int | None = SAMPLE_ROWS, fairness: float = 1.0, ridge: float = 1e-4,
                     steps: int = 200, seed: int = 0) -> Classifier:
    """Fit on at most about ``sample_rows`` labelled rows, chosen by a hash of all their columns; None takes all.

    So an id column lets copies of a text into the sample one by one.  Rows
    that repeat in every column count once, rows without a label not at all;
    a null text counts as empty.  With no labelled row left, or one class
    only, the scores are constant.
    """
    rows = labelled.filter(F.col(label_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label"), F.expr("xxhash64(*)").alias("row"))
    if sample_rows is not None:
        rows = rows.filter(_drawn(rows, sample_rows, seed))
    rows = rows.dropDuplicates(["row"]).drop("row")
    table = rows.mapInArrow(_features, "label double, words array<int>, gone array<int>, added array<int>").toArrow()
    label = table["label"].to_numpy()
    if not 0 < label.sum() < len(label):
        return Classifier(np.zeros(1 << BITS, np.float32), 10.0 if label.sum() else -10.0)
    return _fit(label, *(_entries(table[k]) for k in ("words", "gone", "added")), fairness, ridge, steps)


def _drawn(rows: DataFrame, sample_rows: int, seed: int = 0) -> Column:
    """Whether a row's hash, column ``row``, is among about ``sample_rows`` of the distinct ones."""
    share = min(1.0, sample_rows / max(1, rows.agg(F.approx_count_distinct("row")).first()[0]))
    return F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))


def score(text: Column, model: Classifier) -> Column:
    """Probability that the text is toxic; a null text scores like an empty one."""
    spark = SparkSession.getActiveSession()
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        weights, bias = sent.value
        out = [np.zeros(0)]
        for _, _, data, offsets in slices(texts):
            row, word = _held(data, offsets)
            out.append(np.bincount(row, weights[word], len(offsets) - 1) + bias)
        return pa.array(1 / (1 + np.exp(-np.concatenate(out))))

    return scores(text)


def _held(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hashed word of each row once: row numbers and words."""
    split = split_words(data, offsets, ALNUM)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(split.first))
    held = np.unique(row << BITS | (split.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return held >> BITS, held & (1 << BITS) - 1


def _swaps() -> dict[int, int]:
    """Each identity term's hashed word and that of the next term of its line."""
    out = {}
    for line in IDENTITY_TERMS.strip().splitlines():
        data = np.frombuffer(line.encode(), np.uint8)
        terms = _ordered(data)
        out |= dict(zip(terms, [*terms[1:], terms[0]]))
    return out


def _ordered(data: np.ndarray) -> list[int]:
    return (split_words(data, np.array([0, len(data)]), ALNUM).hashes >> np.uint64(64 - BITS)).tolist()


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    swaps = _swaps()
    for batch in batches:
        words, gone, added = [], [], []
        for _, _, data, offsets in slices(batch["text"]):
            row, word = _held(data, offsets)
            for held in np.split(word, np.searchsorted(row, np.arange(1, len(offsets) - 1))):
                own = set(held.tolist())
                other = {swaps.get(w, w) for w in own}
                words.append(held)
                gone.append(sorted(own - other))
                added.append(sorted(other - own))
        yield pa.RecordBatch.from_arrays(
            [batch["label"], *(pa.array(x, pa.list_(pa.int32())) for x in (words, gone, added))],
            ["label", "words", "gone", "added"])


def _entries(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and word of every held word."""
    column = column.combine_chunks()
    return np.repeat(np.arange(len(column)), np.diff(column.offsets)), column.flatten().to_numpy()


def _fit(label, words, gone, added, fairness, ridge, steps) -> Classifier:
    """Minimise log loss, squared weights and squared score changes by Adam.

    A word counts by how much likelier it is in toxic texts than in others
    (a smoothed log ratio), and words that tell nothing are left out; so a few
    clear words outweigh the many rare ones of wrongly labelled texts.
    """
    n, size, share = len(label), 1 << BITS, label.mean()
    row, word = words
    toxic = np.bincount(word, label[row], size) + SMOOTHING * share
    other = np.bincount(word, 1 - label[row], size) + SMOOTHING * (1 - share)
    scale = np.log(toxic / other * (1 - share) / share)
    scale[np.abs(scale) < 0.5] = 0
    row, word = row[scale[word] != 0], word[scale[word] != 0]
    (from_row, from_word), (to_row, to_word) = gone, added
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scaled = weights * scale
        error = (1 / (1 + np.exp(-np.bincount(row, scaled[word], n) - bias)) - label) / n
        drift = 2 * fairness / n * (np.bincount(from_row, scaled[from_word], n) - np.bincount(to_row, scaled[to_word], n))
        slope = scale * (np.bincount(word, error[row], size) + np.bincount(from_word, drift[from_row], size)
                         - np.bincount(to_word, drift[to_row], size))
        slope = np.append(slope + 2 * ridge * weights, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-7)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier((weights * scale).astype(np.float32), bias)


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept out of training, to measure on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_tables(spark: SparkSession, tables_dir: str) -> Classifier:
    """A classifier from ``labels`` and their ``documents``, without those held out.

    The sample is drawn by hashes, so only its texts are sent to their labels.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(
        ~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    drawn = docs.filter(_drawn(docs.select("doc_id", "row").join(labels, "doc_id"), SAMPLE_ROWS)).drop("row")
    # to draw again would send every text to its label once more, to count them
    return train_classifier(drawn.join(labels, "doc_id"), sample_rows=None)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    model = train_on_tables(spark, tables_dir)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
