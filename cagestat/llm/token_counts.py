"""Token counts of texts through a cache of digests.

Encoding is by far the dearest step, and corpora repeat texts within and
between runs.  So each text is reduced to the digest of its content, counts are
looked up by it, and only one text of each unknown digest is encoded.  New
counts are appended to the cache, under the digest of the tokenizer, so that a
changed tokenizer never meets the counts of another.
"""

from __future__ import annotations

import hashlib
import importlib.metadata
import os
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.near_duplicates import _marked
from cagestat.session import run_dir, stored

#: The mark that sentencepiece models put in place of a blank.
BLANK = "▁"
CACHED = "digest binary, n_tokens long"
#: Texts that a task encodes at once.
TEXTS = 256


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The UTF-8 bytes and tokens of each row's text: the id column, n_bytes, n_tokens.

    ``tokenizer_file`` is a tokenizers file (.json) or a sentencepiece model
    (.model); texts are encoded as the library does by default, without added
    special tokens, and whole.  ``cache_dir`` is a shared folder that this and
    later runs read and append to; runs at the same time may share it.  Null
    counts as empty.  Rows with repeated or null ids each give a row.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    sentencepiece = tokenizer_file.endswith(".model")
    cache = f"{cache_dir}/{_version(content, 'sentencepiece' if sentencepiece else 'tokenizers')}"
    text = F.coalesce(F.col(text_column), F.lit(""))
    same = F.replace(text, F.lit(BLANK), F.lit(" ")) if sentencepiece and _blank_is_mark(content) else text
    digest = F.unhex(F.sha2(same, 256)).alias("digest")

    spark.createDataFrame([], CACHED).write.mode("ignore").parquet(cache)
    rows = stored(docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), digest), "digests")
    misses = stored(rows.select("digest").distinct().join(_cached(spark, cache), "digest", "left_anti"), "misses")
    texts = _marked(docs.select(digest, text.alias("text")).withColumn("id", F.xxhash64("digest")),
                    misses.select(F.xxhash64("digest").alias("id")))
    fresh = texts.groupBy("digest").agg(F.first("text").alias("text")).join(misses, "digest", "left_semi")
    sent = spark.sparkContext.broadcast(content)
    fresh.mapInArrow(partial(_count, sent=sent, sentencepiece=sentencepiece), CACHED).write.mode("append").parquet(cache)
    return rows.join(_cached(spark, cache), "digest").drop("digest")


def _cached(spark: SparkSession, cache: str) -> DataFrame:
    """Each digest's count once, also where two runs have stored it."""
    return spark.read.schema(CACHED).parquet(cache).groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def _version(content: bytes, library: str) -> str:
    """Digest of all that decides a tokenizer's counts: its file and the library's version."""
    return hashlib.sha256(content + f"{library} {importlib.metadata.version(library)}".encode()).hexdigest()


def _blank_is_mark(content: bytes) -> bool:
    """Whether the model can't tell a blank from its mark, wherever they stand."""
    from sentencepiece import SentencePieceProcessor

    return len(set(SentencePieceProcessor(model_proto=content).normalize([f" a{c}{c}b{c}" for c in (" ", BLANK)]))) == 1


def _encoder(content: bytes, sentencepiece: bool) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    if sentencepiece:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _count(batches: Iterator[pa.RecordBatch], sent: Broadcast, sentencepiece: bool) -> Iterator[pa.RecordBatch]:
    encode = _encoder(sent.value, sentencepiece)
    for batch in batches:
        counts = []
        for at in range(0, len(batch), TEXTS):
            counts += encode(batch["text"].slice(at, TEXTS).to_pylist())
        yield pa.RecordBatch.from_arrays([batch["digest"].cast(pa.binary()), pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def document_tokens(spark: SparkSession, tables_dir: str, cache_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without a ``cache_dir`` the run has a cache of its own.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(docs, model, cache_dir or run_dir(spark, "token_counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
