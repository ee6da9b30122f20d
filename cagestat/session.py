"""Session settings the jobs rely on, and the shared work folder.

All jobs compute days and cut-offs in UTC, so the session time zone is pinned
to UTC.  Jobs that persist state (streams, upserts, saved models) write under
the folder the cluster names in ``spark.checkpoint.dir``; that folder must be
shared storage on a real cluster.  Only a local session that has none gets a
fresh private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC time zone and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new private folder; any other
    session must be configured, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running "
            "stateful or persisting jobs on a cluster")
    path = tempfile.mkdtemp(prefix="cagestat-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def log_dir(spark: SparkSession, name: str) -> str:
    """The stable folder of append-only log ``name``; every run appends to it."""
    return f"{shared_dir(spark)}/logs/{name}"


def log_records(records: DataFrame, path: str, fmt: str = "json") -> None:
    """Append the records of one run to the log at ``path``, as partition ``run`` of it.

    A run is named by the digest of its records, so a run that is repeated,
    after a failure or by mistake, finds them there and leaves the log as it is.
    """
    spark = records.sparkSession
    n, digest = records.agg(F.count("*"), F.sum(F.xxhash64(*records.columns).cast("decimal(38,0)"))).first()
    run = f"{n}_{digest or 0}"
    try:
        known = spark.read.format(fmt).schema(f"`{records.columns[0]}` string, run string").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if n and (known is None or known.where(F.col("run") == run).isEmpty()):
        records.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").format(fmt).save(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one result feeds several outputs (a log and the returned
    table, clean and quarantined rows), so it is not computed twice; the
    reliable checkpoint survives the loss of the executors that made it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Like ``materialize`` it cuts the lineage and survives lost executors, but
    the table is compressed and later reads take only the columns they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
