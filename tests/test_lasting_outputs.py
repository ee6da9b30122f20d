"""Jobs that are stopped, resumed and repeated on the same folders; the small tables are made up for the tests."""

import csv
import os

import numpy as np
from pyspark.sql import functions as F
from cagestat.session import log_records


def test_repeated_run_leaves_the_log_unchanged(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.createDataFrame([("e1", [1, 2]), ("e2", None)], "event_id string, bouts array<int>")
    for records in (rows, rows.orderBy(F.desc("event_id")), rows.limit(0)):
        log_records(records, path)
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.startswith("part")}
    log_records(rows, path)
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    assert spark.read.json(path).count() == 2
    log_records(rows.where("event_id = 'e1'"), path)
    assert spark.read.json(path).groupBy("run").count().count() == 2
