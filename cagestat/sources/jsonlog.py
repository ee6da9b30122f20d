"""Files of back-to-back pretty-printed JSON objects.

Odds logs hold one indented JSON object after another, each starting on a
new line with ``{``.  A multi-line JSON read would stop after the first
object, so the files are read as text records split on a newline followed by
``{`` (the brace is restored), then parsed with ``from_json`` against a
declared schema.  An object that does not parse is kept, flagged, with its
text, and reading continues with the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

#: One poll of the odds log: the poll time and the quoted lines of a bout.
ODDS_LOG_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("bout_id", StringType()),
    StructField("commence_time", StringType()),
    StructField("lines", ArrayType(StructType([
        StructField("book", StringType()), StructField("market", StringType()),
        StructField("name", StringType()), StructField("price", DoubleType()),
        StructField("point", DoubleType())]))),
])


def scan_concatenated_json(spark: SparkSession, path: str, schema: StructType = ODDS_LOG_SCHEMA) -> DataFrame:
    """Objects of every file under ``path``: ``file``, ``record``, ``valid`` and the raw ``text``."""
    raw = spark.read.option("lineSep", "\n{").text(path).select(
        F.input_file_name().alias("file"), F.col("value"))
    text = F.when(F.ltrim("value").startswith("{"), F.col("value")).otherwise(F.concat(F.lit("{"), F.col("value")))
    with_corrupt = StructType(schema.fields + [StructField("_corrupt", StringType())])
    parsed = raw.where(F.trim("value") != "").select(
        "file", text.alias("text"),
        F.from_json(text, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("r"))
    valid = F.col("r").isNotNull() & F.col("r._corrupt").isNull()
    return parsed.select("file", F.when(valid, F.struct(*[F.col(f"r.{f.name}") for f in schema.fields]))
                         .alias("record"), valid.alias("valid"), "text")


def odds_log_lines(objects: DataFrame) -> DataFrame:
    """The valid objects flattened to one row per quoted line."""
    return objects.where("valid").select(
        F.col("record.timestamp").alias("timestamp"), F.col("record.bout_id").alias("bout_id"),
        F.col("record.commence_time").alias("commence_time"), F.explode("record.lines").alias("l")) \
        .select("timestamp", "bout_id", "commence_time", "l.*")


def scan_json_documents(spark: SparkSession, path: str, schema: StructType,
                        one_array_per_file: bool = False) -> DataFrame:
    """Nested documents written as JSON, read with a declared schema.

    Documents written one per line (as the document jobs write them) are
    read line by line; files that each hold one JSON array of documents are
    read whole (``multiLine``) and the array is expanded to rows.
    """
    if not one_array_per_file:
        return spark.read.schema(schema).json(path)
    text = spark.read.text(path, wholetext=True)
    docs = F.from_json("value", ArrayType(schema))
    return text.select(F.explode(docs).alias("d")).select("d.*")
