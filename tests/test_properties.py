"""Results must not depend on how the input is partitioned, even with a hot key."""

import os

import pytest
from pyspark.sql import functions as F

from cagestat.operators import odds as od
from cagestat.operators import results as res
from cagestat.operators import rounds as rd
from conftest import rows_of


def _same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pa.columns)
    assert rows_of(pa, cols) == rows_of(pb, cols)


@pytest.fixture(scope="module")
def tables(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {t: spark.read.parquet(os.path.join(d, f"{t}.parquet"))
            for t in ("round_results", "rounds", "fights", "odds_snapshots")}


def test_round_jobs_ignore_partitioning(tables):
    rr, rounds = tables["round_results"], tables["rounds"]
    # one fighter's rows repeated many times: a hot key made of exact copies
    hot = rr.where(F.col("fighter_id") == rr.first().fighter_id)
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("_k")
    skewed = rr.unionByName(copies)
    for fn in (rd.career_totals, rd.totals_by_round, rd.per_minute_rates):
        _same(fn(skewed.repartition(1), rounds.repartition(1)),
              fn(skewed.repartition(11, "fighter_id"), rounds.repartition(5)))
        _same(fn(skewed, rounds), fn(rr, rounds))
    _same(rd.mirror_opponent_stats(skewed.repartition(1)), rd.mirror_opponent_stats(rr.repartition(13, "rd_id")))


def test_fight_and_feed_jobs_ignore_partitioning(tables):
    f = tables["fights"]
    _same(res.finish_rates(f.repartition(1)), res.finish_rates(f.repartition(9, "winner_id")))
    s = tables["odds_snapshots"]
    _same(od.late_arrivals_report(s.repartition(1)), od.late_arrivals_report(s.repartition(7, "book")))
