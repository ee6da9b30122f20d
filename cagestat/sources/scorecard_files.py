"""Saved scorecard files: each one JSON array of events with their fights, judge tables and rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = """array<struct<event_url: string, name: string, location: string, date: string,
  fights: array<struct<fight_url: string, tables: array<struct<
    judge_no: int, judge_name: string, fighter1: string, fighter2: string,
    rounds: array<struct<round: string, fighter1: int, fighter2: int>>, total_fighter1: int, total_fighter2: int>>>>>>"""


def read_scorecard_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``: ``file``, ``documents``, and ``readable``, false for text that isn't a JSON array."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    whole = F.try_parse_json("value")
    readable = F.coalesce(F.schema_of_variant(whole).startswith("ARRAY"), F.lit(False))
    return files.select(F.input_file_name().alias("file"), readable.alias("readable"),
                        F.when(readable, F.from_json("value", DOCUMENTS)).alias("documents"))


def judge_tables(files: DataFrame) -> DataFrame:
    """One row per judge table of the readable files, with its event's texts."""
    events = files.where("readable").select(F.inline("documents"))
    fights = events.select("event_url", F.col("name").alias("event_name"), F.col("location").alias("event_location"),
                           F.col("date").alias("event_date"), F.inline("fights"))
    return fights.select("event_url", "event_name", "event_location", "event_date", "fight_url", F.inline("tables"))
