import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cagestat.operators import bouts
from cagestat.plans import jobs


def _split_table(spark, src_dir, name, parts, arrival):
    """Write a table as several part files cut by arrival time, returned in arrival order."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    tmp = tempfile.mkdtemp(prefix="run-")
    cuts = df.selectExpr(f"CAST({arrival} AS double) AS t").approxQuantile(
        "t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf")] + cuts + [float("inf")]
    t = F.col(arrival).cast("double")
    pieces = [df.where((t > lo) & (t <= hi)) for lo, hi in zip(bounds, bounds[1:])]
    paths = []
    for i, p in enumerate(pieces):
        out = os.path.join(tmp, f"piece{i}")
        p.coalesce(1).write.parquet(out)
        paths.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return paths


def _land(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        os.link(p, os.path.join(folder, f"part-{i:05d}.parquet"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_live_bout_stream_equals_batch_state(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    streamed = {(r.card_url, r.bout_no): r.asDict(recursive=True) for r in jobs.track_live_bouts(spark, d).collect()}
    batch = {(r.card_url, r.bout_no): r.asDict(recursive=True)
             for r in bouts.current_bout_state(spark.read.parquet(os.path.join(d, "bout_status.parquet"))).collect()}
    assert streamed == batch
