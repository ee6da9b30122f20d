import datetime
import glob
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from cagestat.operators import upsert
from cagestat.plans import jobs
from cagestat.session import shared_dir


def test_merge_keeps_newer_rows_and_is_idempotent(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "profiles")
    t = datetime.datetime
    first = spark.createDataFrame([("a", "old name", t(2025, 1, 1)), ("b", "b name", t(2025, 1, 1))],
                                  "fighter_id string, name string, fetched_at timestamp")
    newer = spark.createDataFrame([("a", "new name", t(2025, 2, 1))], "fighter_id string, name string, fetched_at timestamp")
    older = spark.createDataFrame([("a", "stale name", t(2024, 1, 1)), ("c", "c name", t(2024, 1, 1))],
                                  "fighter_id string, name string, fetched_at timestamp")
    newer_col = F.col("fetched_at")
    upsert.merge_by_key(spark, table, first, ["fighter_id"], newer=newer_col)
    upsert.merge_by_key(spark, table, newer, ["fighter_id"], newer=newer_col)
    out = upsert.merge_by_key(spark, table, older, ["fighter_id"], newer=newer_col)
    names = {r.fighter_id: r.name for r in out.collect()}
    assert names == {"a": "new name", "b": "b name", "c": "c name"}
    again = upsert.merge_by_key(spark, table, older, ["fighter_id"], newer=newer_col)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_membership_report_csv_is_sorted(spark, sf001):
    report = jobs.membership_report(spark, sf001)
    folders = sorted(glob.glob(os.path.join(shared_dir(spark).removeprefix("file:"), "membership_report", "*")), key=os.path.getmtime)
    parts = sorted(glob.glob(os.path.join(folders[-1], "part-*.csv")))
    csv = pd.concat([pd.read_csv(p) for p in parts], ignore_index=True)
    assert len(csv) == report.count()
    keys = list(zip(csv["last_name"].fillna("￿"), csv["fighter_id"]))
    assert keys == sorted(keys)
