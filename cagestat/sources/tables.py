"""Scans of the landed tables.

Every table is stored as Parquet under one folder, ``<folder>/<name>.parquet``
(a single file or a folder of part files).  Jobs read only the columns they
use so the scan prunes columns and pushes filters into the Parquet reader.
Other formats (for example JDBC) can be read with ``scan_tables`` through
reader options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.session import prepare

#: Column lists of the five relational tables used by the style analytics.
RELATIONAL_COLUMNS = {
    "fights": ["fight_id", "event_id", "weightclass", "method", "fighter_1_id",
               "fighter_2_id", "winner_id", "rds_sched", "rd_ended", "bonus"],
    "rounds": ["rd_id", "fight_id", "rd_num", "rd_length"],
    "fight_events": ["event_id", "event_date"],
}
#: Relational tables read with all their columns.
WHOLE_TABLES = ["fighters", "round_results"]


class Tables:
    """Lazy access to the tables of one folder.

    ``Tables(spark, path).fights`` reads ``path/fights.parquet``.  Nothing is
    read until a job runs an action.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = prepare(spark)
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.options = options or {}

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.fmt == "parquet":
            return reader.load(f"{self.path}/{name}.parquet")
        if self.fmt == "jdbc":
            return reader.option("dbtable", name).load()
        return reader.load(f"{self.path}/{name}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def scan_tables(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict | None = None) -> dict[str, DataFrame]:
    """The five relational tables of the style analytics, each with its column list."""
    tables = Tables(spark, path, fmt, options)
    out = {name: tables.table(name).select(*cols)
           for name, cols in RELATIONAL_COLUMNS.items()}
    return out | {name: tables.table(name) for name in WHOLE_TABLES}


def filled_values(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its rows and its values that aren't NULL."""
    counts = table.agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.count(F.col(f"`{c}`")).alias("n_filled"))
        for c in table.columns]).alias("columns"))
    return counts.select("n", F.inline("columns")).select(
        F.lit(name).alias("table_name"), "column_name", F.col("n").alias("n_rows"), "n_filled")
