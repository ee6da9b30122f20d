"""From raw documents to packed training sequences.

``run`` applies the stages in order; each is written as Parquet in the shared
folder and read again by the next, so a lost executor costs one stage's tasks.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.decontamination import find_benchmark_items, remove_documents
from cagestat.llm.near_duplicates import near_duplicates
from cagestat.llm.packing import pack_documents
from cagestat.llm.personal_data import find_personal_data, redacted
from cagestat.llm.toxicity import score, train_on_tables
from cagestat.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier holds for toxic."""
    model = train_on_tables(spark, sf_dir)
    return docs.filter(score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all others."""
    row = _unused(docs, "row")              # tells rows apart that share an id or have none
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    # stored, so that their size is known: few numbers go to the documents, not all texts to the numbers
    gone = stored(near_duplicates(numbered, id_column=row).filter(~F.col("kept")).select(row), "near_duplicates")
    return numbered.join(gone, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items, of five words or more."""
    hits, items = _unused(docs, "contamination"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return remove_documents(find_benchmark_items(docs, items, column=hits), least_words=5, column=hits)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind, and count characters anew."""
    spans = _unused(docs, "personal")
    found = find_personal_data(docs, column=spans).withColumn("text", redacted(F.col("text"), F.col(spans)))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of every document in sequences of one length."""
    return pack_documents(docs)


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
