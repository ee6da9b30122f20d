"""Broadcast card polls: typed statuses and the current state of each bout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.functions.status import parse_status

BOUT_KEY = ["card_url", "bout_no"]


def type_bout_status(bout_status: DataFrame) -> DataFrame:
    """Phase, method, round, clock and elapsed fight seconds of every status poll."""
    p = parse_status(F.col("status"))
    return bout_status.select("card_url", "bout_no", "fetched_at",
                              *[p[k].alias(k) for k in ("status", "phase", "method", "round",
                                                        "clock_s", "elapsed_s")])


def stats_map(stats: Column) -> Column:
    """``label -> (left, right)`` of a stats array; a repeated label keeps its last item."""
    last_only = F.filter(stats, lambda x, i: x["label"].isNotNull() & ~F.exists(
        F.slice(stats, i + 2, F.greatest(F.size(stats) - i - 1, F.lit(0))),
        lambda y: y["label"] == x["label"]))
    return F.map_from_entries(F.transform(last_only, lambda x: F.struct(
        x["label"].alias("key"),
        F.struct(x["left"].alias("left"), x["right"].alias("right")).alias("value"))))


def typed_polls(bout_status: DataFrame) -> DataFrame:
    """Every poll with its parsed status fields."""
    p = parse_status(F.col("status"))
    return bout_status.select(
        "card_url", "bout_no", "fetched_at", "fighter1", "fighter2",
        *[p[k].alias(k) for k in ("status", "phase", "method", "round", "elapsed_s")],
        "victory_mark", "stats")


STATE_FIELDS = ["fetched_at", "fighter1", "fighter2", "status", "phase", "method", "round",
                "victory_mark", "stats"]


def bout_state_aggregates() -> list[Column]:
    """Aggregates giving a bout's current state from any set of its polls.

    The newest poll wins (``max_by`` on ``fetched_at``), so a poll that
    arrives late never replaces a newer one; the elapsed time comes from the
    newest poll that has a clock.  Both aggregates can be merged across
    batches, which is what the streaming state relies on.
    """
    latest = F.max_by(F.struct(*STATE_FIELDS), "fetched_at").alias("s")
    clock = F.max(F.struct(F.when(F.col("elapsed_s").isNotNull(), F.col("fetched_at")).alias("t"),
                           F.col("elapsed_s").alias("e"))).alias("c")
    return [latest, clock]


def state_columns() -> list[Column]:
    return [F.col("card_url"), F.col("bout_no"), F.col("s.fetched_at").alias("fetched_at"),
            F.col("s.fighter1").alias("fighter1"), F.col("s.fighter2").alias("fighter2"),
            F.col("s.status").alias("status"), F.col("s.phase").alias("phase"),
            F.col("s.method").alias("method"), F.col("s.round").alias("round"),
            F.col("c.e").cast("int").alias("elapsed_s"),
            F.col("s.victory_mark").alias("victory_mark"),
            stats_map(F.col("s.stats")).alias("stats")]


def current_bout_state(bout_status: DataFrame) -> DataFrame:
    """One row per bout: its newest poll, with elapsed time carried from the newest clock."""
    return typed_polls(bout_status).groupBy(*BOUT_KEY).agg(*bout_state_aggregates()) \
        .select(*state_columns())


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

TYPE_BOUT_STATUS_SQL = r"""
WITH s AS (SELECT card_url, bout_no, fetched_at, trim(status) AS status FROM bout_status),
p AS (
  SELECT *,
    regexp_matches(status, '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)$') AS fin,
    regexp_matches(status, '^R(\d+), (\d+):(\d\d)$') AS live,
    regexp_matches(status, '^END R(\d+)$') AS fend
  FROM s),
q AS (
  SELECT card_url, bout_no, fetched_at, status,
    CASE WHEN upper(status) IN ('PRE-FIGHT', 'WALKOUTS', 'INTROS') THEN upper(status) END AS phase,
    CASE WHEN fin THEN regexp_extract(status, '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)$', 1) END AS method,
    CASE WHEN fin THEN TRY_CAST(regexp_extract(status, '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)$', 2) AS INTEGER)
         WHEN live THEN TRY_CAST(regexp_extract(status, '^R(\d+), (\d+):(\d\d)$', 1) AS INTEGER)
         WHEN fend THEN TRY_CAST(regexp_extract(status, '^END R(\d+)$', 1) AS INTEGER) END AS round,
    CASE WHEN fin THEN TRY_CAST(regexp_extract(status, '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)$', 3) AS INTEGER) * 60
                     + TRY_CAST(regexp_extract(status, '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R(\d+), (\d+):(\d\d)$', 4) AS INTEGER)
         WHEN live THEN TRY_CAST(regexp_extract(status, '^R(\d+), (\d+):(\d\d)$', 2) AS INTEGER) * 60
                     + TRY_CAST(regexp_extract(status, '^R(\d+), (\d+):(\d\d)$', 3) AS INTEGER) END AS clock_s
  FROM p)
SELECT card_url, bout_no, fetched_at, status, phase, method, round, clock_s,
  (round - 1) * 300 + clock_s AS elapsed_s
FROM q"""
