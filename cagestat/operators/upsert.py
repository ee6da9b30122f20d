"""Keyed merge into a persistent Parquet table.

Without a transactional table format, the table is a folder of immutable
versions ``<table>/v=<n>``.  A merge reads the newest version, combines it
with the updates per key and writes version ``n + 1``; readers always take
the newest complete version (a version is complete once Spark's commit
protocol has written its ``_SUCCESS`` marker), so a failed merge leaves the
previous version in place and a rerun is safe.  Because the merge keeps the
newer row per key (or the stored one on a tie), merging the same input again
gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete version of ``table``, or None when it has none."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table, f"v={versions[-1]}"))


def merge_by_key(spark: SparkSession, table: str, updates: DataFrame, key: list[str],
                 newer: Column | None = None) -> DataFrame:
    """Merge ``updates`` into ``table`` on ``key`` and return the new version.

    ``newer`` orders rows of one key (for example a scrape timestamp); the
    greatest wins and the stored row wins ties.  Without it, updates replace
    the stored rows of their keys; either way a key never has two rows.
    """
    current = read_latest(spark, table)
    cols = updates.columns
    rank = newer if newer is not None else F.lit(0)
    incoming = updates.select(*cols, rank.alias("_rank"), F.lit(0).alias("_stored"))
    if current is not None:
        stored = current.select(*cols, (rank if newer is not None else F.lit(0)).alias("_rank"),
                                F.lit(1).alias("_stored"))
        incoming = stored.unionByName(incoming)
    others = [c for c in cols if c not in key]
    order = F.struct("_rank", "_stored") if newer is not None else -F.col("_stored")
    merged = incoming.groupBy(*key).agg(
        F.max_by(F.struct(*others), order).alias("r"))
    result = merged.select(*key, *[F.col(f"r.{c}").alias(c) for c in others]).select(*cols)
    versions = _versions(spark, table)
    target = os.path.join(table, f"v={(versions[-1] + 1) if versions else 0}")
    result.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
