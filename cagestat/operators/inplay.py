"""Winner prices during a bout: the polled odds feed beside the live broadcast card."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cagestat.functions.odds import valid_price
from cagestat.functions.status import parse_status
from cagestat.session import stored

BOUT = ["card_url", "bout_no"]
HOURS_APART = 24


def _pair(a: Column, b: Column) -> Column:
    """Both names in one fixed order, trimmed and in lower case."""
    return F.array_sort(F.array(F.lower(F.trim(a)), F.lower(F.trim(b))))


def link_card_bouts(odds_snapshots: DataFrame, bout_status: DataFrame) -> DataFrame:
    """Card bouts and feed bouts with the same two names that start within a day of each other."""
    cards = bout_status.groupBy(*BOUT, _pair(F.col("fighter1"), F.col("fighter2")).alias("names")).agg(
        F.min("fetched_at").alias("first_seen"))
    cards = cards.withColumn("first_seen", F.min("first_seen").over(Window.partitionBy(*BOUT)))
    winner = F.col("market") == "h2h"
    # A bout has few names and start times, however often it is polled.
    feed = stored(odds_snapshots.select("bout_id", "commence_time", winner.alias("winner"), F.when(
        winner, F.col("name")).alias("name")).distinct(), "feed_bouts")
    names = feed.where("winner").select("bout_id", F.lower(F.trim("name")).alias("name")).distinct().groupBy("bout_id").agg(
        F.count(F.lit(1)).alias("n"), F.array(F.min("name"), F.max("name")).alias("names")).where("n = 2")
    starts = feed.select("bout_id", "commence_time").distinct()
    apart = F.abs(F.unix_micros("commence_time") - F.unix_micros("first_seen"))
    return cards.join(names, "names").join(starts, "bout_id").where(
        apart <= HOURS_APART * 3_600_000_000).select(*BOUT, "bout_id").distinct()


def rounds_at(polls: DataFrame, bout_status: DataFrame) -> DataFrame:
    """The polls (bout and ``snapshot_ts``) with the ``round`` that the bout's newest status tells.

    0 before the first round; polls after a final result are left out.  A
    bout's statuses are ordered hour by hour, and only the last one of each
    hour is carried on, so no task holds a whole long-running bout.
    """
    status = parse_status(F.col("status"))
    told = F.when(status["phase"].isNotNull(), F.lit(0)).otherwise(status["round"])
    known = bout_status.select(*BOUT, F.col("fetched_at").alias("at"), F.struct(
        F.col("fetched_at").alias("at"), status["method"].isNotNull().alias("final"), told.alias("round")).alias("told")).where(
        "told.round is not null").distinct()
    times = polls.select(*BOUT, F.col("snapshot_ts").alias("at"), F.lit(None).cast(known.schema["told"].dataType).alias("told"))
    events = known.withColumn("poll", F.lit(False)).unionByName(times.distinct().withColumn("poll", F.lit(True)))
    events = events.withColumn("hour", F.date_trunc("hour", "at"))
    # Structs compare by time, then final results, then rounds: the greatest is the newest, furthest status.
    hours = events.groupBy(*BOUT, "hour").agg(F.max("told").alias("last"))
    earlier = hours.select(*BOUT, "hour", F.max("last").over(
        Window.partitionBy(*BOUT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    within = F.max("told").over(Window.partitionBy(*BOUT, "hour").orderBy("at"))
    now = F.coalesce("within", "earlier")
    return events.withColumn("within", within).where("poll").join(earlier, [*BOUT, "hour"]).where(
        ~F.coalesce(now["final"], F.lit(False))).select(
        *BOUT, F.col("at").alias("snapshot_ts"), F.coalesce(now["round"], F.lit(0)).alias("round"))


def linked_prices(odds_snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Winner prices of the linked bouts, one for each poll, book and name: the one that arrived last.

    Other bouts' prices are left out before the grouping, so they aren't
    shuffled when the links are few enough to broadcast.
    """
    prices = odds_snapshots.where((F.col("market") == "h2h") & valid_price(F.col("price"))).join(links, "bout_id", "left_semi")
    return prices.groupBy("bout_id", "book", "name", "snapshot_ts").agg(
        F.max(F.struct("ingested_at", "price"))["price"].alias("price")).join(links, "bout_id")


def inplay_prices_by_round(odds_snapshots: DataFrame, bout_status: DataFrame) -> DataFrame:
    """First and last winner price of each bookmaker and name in every round of a linked bout.

    The links are stored so that their size is known when the prices are
    joined, and the linked prices because their poll times are needed again.
    """
    links = stored(link_card_bouts(odds_snapshots, bout_status), "linked_bouts")
    linked = stored(linked_prices(odds_snapshots, links), "linked_prices")
    placed = linked.join(rounds_at(linked, bout_status), [*BOUT, "snapshot_ts"])
    return placed.groupBy(*BOUT, "bout_id", "round", "book", "name").agg(
        F.min_by("price", "snapshot_ts").alias("first_price"), F.max_by("price", "snapshot_ts").alias("last_price"),
        F.count(F.lit(1)).alias("n_polls"))


# The job's result stated in SQL (DuckDB dialect); the tests compare them.

INPLAY_PRICES_BY_ROUND_SQL = r"""
WITH typed AS (
  SELECT *, trim(status) AS s, regexp_matches(trim(status), '^Final(KO/TKO|S Dec|U Dec|Sub|No Contest) ?R\d+, \d+:\d\d$') AS final
  FROM bout_status),
told AS (
  SELECT card_url, bout_no, fetched_at, final, CASE
    WHEN upper(s) IN ('PRE-FIGHT', 'WALKOUTS', 'INTROS') THEN 0
    WHEN final OR regexp_matches(s, '^(R\d+, \d+:\d\d|END R\d+)$') THEN CAST(regexp_extract(s, 'R(\d+)(, |$)', 1) AS INTEGER) END AS round
  FROM typed),
cards AS (
  SELECT DISTINCT card_url, bout_no, list_sort([lower(trim(fighter1)), lower(trim(fighter2))]) AS names,
    min(fetched_at) OVER (PARTITION BY card_url, bout_no) AS seen FROM bout_status),
feed AS (
  SELECT bout_id, list_sort(list(DISTINCT lower(trim(name)))) AS names FROM odds_snapshots WHERE market = 'h2h' GROUP BY bout_id),
links AS (
  SELECT DISTINCT card_url, bout_no, bout_id
  FROM cards JOIN feed USING (names) JOIN (SELECT DISTINCT bout_id, commence_time FROM odds_snapshots) USING (bout_id)
  WHERE commence_time BETWEEN seen - INTERVAL 24 HOUR AND seen + INTERVAL 24 HOUR),
prices AS (
  SELECT bout_id, book, name, snapshot_ts, arg_max(price, (ingested_at, price)) AS price
  FROM odds_snapshots WHERE market = 'h2h' AND price IS NOT NULL AND NOT isnan(price) GROUP BY ALL),
placed AS (
  SELECT l.card_url, l.bout_no, p.*, (
    SELECT max((t.fetched_at, t.final, t.round)) FROM told t
    WHERE t.card_url = l.card_url AND t.bout_no = l.bout_no AND t.round IS NOT NULL AND t.fetched_at <= p.snapshot_ts) AS now
  FROM links l JOIN prices p USING (bout_id))
SELECT card_url, bout_no, bout_id, coalesce(now[3], 0) AS round, book, name, arg_min(price, snapshot_ts) AS first_price,
  arg_max(price, snapshot_ts) AS last_price, count(*) AS n_polls
FROM placed WHERE NOT coalesce(now[2], false) GROUP BY ALL"""
