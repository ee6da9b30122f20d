"""Odds: historical closing prices and the polled odds feed.

Historical prices come from the American-odds file, linked to fights by day
and similar names.  The polled feed (``odds_snapshots``)
is the largest table; every job over it starts with a partial aggregate or
a pushed-down filter, so the shuffle carries per-group summaries rather than
raw polls, and a bout or book that holds a large share of the rows is
combined map-side before it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cagestat.functions.odds import AMERICAN_BOOKS, american_to_decimal, valid_price
from cagestat.operators import linkage
from cagestat.operators.results import distinct_fights

# --- historical closing odds ---------------------------------------------------


def _unpivot_books(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(b).alias("book"), F.col(b).alias("raw")) for b in AMERICAN_BOOKS])).alias("c")) \
        .select(*keep, "c.book", "c.raw")


def convert_odds(american_odds: DataFrame) -> DataFrame:
    """One row per odds row and book column: the raw cell and its decimal odds."""
    cells = _unpivot_books(american_odds, ["row_no"])
    return cells.select("row_no", "book", "raw", american_to_decimal(F.col("raw")).alias("decimal_odds"))


def resolve_book_prices(fights: DataFrame, fight_events: DataFrame, fighters: DataFrame, american_odds: DataFrame,
                        threshold: int = 80, tolerance: int = 1) -> DataFrame:
    """One decimal price per corner and book: the valid cell of the latest matching row.

    Rows match as in ``linkage.match_fighter_odds_rows``, but their pairs with
    corners are never built: where many rows and many corners of a day hold
    similar names, these grow with the product of both.  Each name's latest
    valid cells are found first, then those of all names similar to a corner's.
    """
    def latest(cells: DataFrame, *keys: str) -> DataFrame:
        return cells.groupBy(*keys, "book").agg(F.max("cell").alias("cell"))

    corners = linkage.named_corners(fights, fight_events, fighters)
    cells = _unpivot_books(linkage.named_odds(american_odds), ["_card_day", "right_name", "row_no"]).withColumn(
        "price", american_to_decimal(F.col("raw"))).where(F.col("price").isNotNull())
    dated = latest(cells.withColumn("cell", F.struct("row_no", "price")), "_card_day", "right_name").withColumn(
        "event_date", F.explode(linkage.day_band(F.col("_card_day"), tolerance)))
    similar = linkage.similar_corners(corners, dated, threshold)
    named = latest(similar.join(dated, ["event_date", "right_name"]), "event_date", "left_name")
    return latest(corners.join(named, ["event_date", "left_name"]), "fight_id", "fighter_id").select(
        "fight_id", "fighter_id", "book", "cell.price", "cell.row_no")


def bookmaker_accuracy(fights: DataFrame, prices: DataFrame) -> DataFrame:
    """How well each book's prices foretold the winners: Brier score, log loss, favourites' share of wins.

    Counts fights won by one of two different corners that the book both
    priced; the winner's probability is freed of the book's margin.  Equal
    prices have no favourite.
    """
    won = distinct_fights(fights, "fight_id", "fighter_1_id", "fighter_2_id", "winner_id").where(
        "fighter_1_id <> fighter_2_id AND winner_id IN (fighter_1_id, fighter_2_id)")
    corner = F.col("fighter_id").isin(F.col("fighter_1_id"), F.col("fighter_2_id"))
    winner = F.col("fighter_id") == F.col("winner_id")
    both = prices.join(won, "fight_id").where(corner).groupBy("fight_id", "book").agg(
        F.max(F.when(winner, F.col("price"))).alias("won"), F.max(F.when(~winner, F.col("price"))).alias("lost"))
    p = 1 / F.col("won") / (1 / F.col("won") + 1 / F.col("lost"))
    uneven = F.when(F.col("won") != F.col("lost"), (F.col("won") < F.col("lost")).cast("double"))
    return both.where("won IS NOT NULL AND lost IS NOT NULL").groupBy("book").agg(
        F.count("*").alias("n_fights"), F.avg((1 - p) * (1 - p)).alias("brier"), F.avg(-F.log(p)).alias("log_loss"),
        F.avg(uneven).alias("favourite_share"))


def split_priced_events(fight_events: DataFrame, fights: DataFrame, prices: DataFrame) -> DataFrame:
    """Events with at least one priced fight are 'priced'; the others are 'rejected'."""
    priced_fights = prices.select("fight_id").distinct().withColumn("_priced", F.lit(True))
    f = distinct_fights(fights, "fight_id", "event_id").join(priced_fights, "fight_id", "left")
    per_event = f.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_fights"), F.count_if(F.col("_priced")).alias("n_priced"))
    out = fight_events.select("event_id").join(per_event, "event_id", "left").select(
        "event_id", F.coalesce("n_fights", F.lit(0)).cast("bigint").alias("n_fights"),
        F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced"))
    return out.withColumn("status", F.when(F.col("n_priced") > 0, F.lit("priced")).otherwise(F.lit("rejected")))


def reject_lines(fight_events: DataFrame, split: DataFrame) -> DataFrame:
    """One text line (URL, name, date) per rejected event, for the reject log."""
    rejected = split.where(F.col("status") == "rejected").select("event_id")
    return fight_events.join(rejected, "event_id").select(F.format_string(
        "%s, %s, %s", F.col("event_url"), F.col("event_name"),
        F.date_format("event_date", "yyyy-MM-dd")).alias("value"))


def union_fight_books(fights: DataFrame, prices: DataFrame) -> DataFrame:
    """Per priced fight, every book quoting either corner, plus a no-vig mean book.

    Each book row holds both corners' decimal prices (NULL when the book
    quotes only one).  The extra book ``novig_mean`` holds the margin-free
    price of each corner averaged over the books quoting both corners.
    """
    f = distinct_fights(fights, "fight_id", "fighter_1_id", "fighter_2_id")
    p = prices.select("fight_id", "fighter_id", "book", "price")
    by_book = f.join(p, "fight_id").groupBy("fight_id", "book").agg(
        F.max(F.when(F.col("fighter_id") == F.col("fighter_1_id"), F.col("price"))).alias("price_1"),
        F.max(F.when(F.col("fighter_id") == F.col("fighter_2_id"), F.col("price"))).alias("price_2"))
    both = by_book.where(F.col("price_1").isNotNull() & F.col("price_2").isNotNull())
    overround = F.lit(1.0) / F.col("price_1") + F.lit(1.0) / F.col("price_2")
    novig = both.groupBy("fight_id").agg(
        F.avg(F.lit(1.0) / F.col("price_1") / overround).alias("p1"),
        F.avg(F.lit(1.0) / F.col("price_2") / overround).alias("p2")).select(
        "fight_id", F.lit("novig_mean").alias("book"),
        (F.lit(1.0) / F.col("p1")).alias("price_1"), (F.lit(1.0) / F.col("p2")).alias("price_2"))
    return by_book.select("fight_id", "book", "price_1", "price_2").unionByName(novig)


# --- polled odds feed ------------------------------------------------------------


def _ts_at(day: Column, hh: int, mm: int) -> Column:
    """``day`` at ``hh:mm`` UTC (the session time zone is UTC)."""
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hh), F.lit(mm), F.lit(0))


def pull_odds_references(fight_events: DataFrame, odds_snapshots: DataFrame,
                         known_at: tuple[int, int] = (10, 5), tolerance: int = 1) -> DataFrame:
    """Feed bouts known at ``known_at`` UTC on each event day that start within a day of it.

    The feed is first reduced to one row per (bout, start time) holding the
    earliest poll, a partial aggregate; the band between start day and event
    day is an equi-join on exploded days.
    """
    first_seen = odds_snapshots.groupBy("bout_id", "commence_time").agg(
        F.min("snapshot_ts").alias("first_seen"))
    keyed = first_seen.withColumn("_day", F.to_date("commence_time"))
    events = fight_events.select("event_id", "event_date",
                                 F.explode(linkage.day_band(F.col("event_date"), tolerance)).alias("_day"))
    joined = events.join(keyed, "_day").where(
        F.col("first_seen") <= _ts_at(F.col("event_date"), *known_at))
    return joined.groupBy("event_id", "event_date", "bout_id").agg(
        F.max("commence_time").alias("commence_time"))


def reference_records(references: DataFrame) -> DataFrame:
    """One record per event with its referenced bout ids, for the reference log."""
    return references.groupBy("event_id", "event_date").agg(
        F.array_sort(F.collect_list("bout_id")).alias("bout_ids"))


CLOSING_MARKETS = ["h2h", "spreads"]


def pull_closing_odds(references: DataFrame, odds_snapshots: DataFrame,
                      markets: list[str] | None = None) -> DataFrame:
    """Each book's latest poll at or before midnight UTC of the event day, per referenced bout.

    The feed is first reduced to the latest poll time of each book and day (a
    plain maximum, combined before the shuffle).  Only rows of the poll times
    that close a bout are then read, a handful of names each.  Rows of one name
    at one poll are resolved by the largest ``ingested_at``, then the larger
    price (then the larger point, so the choice is stable).
    """
    markets = markets or CLOSING_MARKETS
    polls = odds_snapshots.where(F.col("market").isin(markets) & valid_price(F.col("price")))
    line = ["bout_id", "book", "market"]
    # a poll at midnight still counts for the day that begins
    day = F.date_add(F.to_date(F.col("snapshot_ts") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    daily = polls.groupBy(*line, day.alias("day")).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    closing = daily.join(references.select("event_id", "bout_id", "event_date"), "bout_id").where(
        F.col("day") <= F.col("event_date")).groupBy("event_id", *line).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return polls.join(closing, [*line, "snapshot_ts"]).groupBy("event_id", *line, "name", "snapshot_ts").agg(
        F.max(F.struct("ingested_at", "price", "point")).alias("r")).select(
        "event_id", *line, "name", "r.price", "r.point", "snapshot_ts")


def closing_records(closing: DataFrame) -> DataFrame:
    """One record per event with its closing lines, for the closing-odds log."""
    line = F.struct("bout_id", "book", "market", "name", "price", "point", "snapshot_ts")
    return closing.groupBy("event_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))


def _two_way(closing: DataFrame) -> DataFrame:
    """Closing h2h lines of books quoting exactly two distinct names for a bout.

    Closing lines hold one row per name, so the name count of a book is its
    row count.
    """
    h2h = closing.where(F.col("market") == "h2h")
    w = Window.partitionBy("event_id", "bout_id", "book")
    return (h2h.withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") == 2)
            .withColumn("_overround", F.sum(F.lit(1.0) / F.col("price")).over(w)))


def book_margins(closing: DataFrame) -> DataFrame:
    """Margin of each book's closing winner market per bout: 1/p1 + 1/p2 - 1."""
    return (_two_way(closing).groupBy("event_id", "bout_id", "book")
            .agg(F.first("_overround").alias("o"))
            .select("event_id", "bout_id", "book", (F.col("o") - 1.0).alias("margin")))


def closing_consensus_probability(closing: DataFrame) -> DataFrame:
    """Margin-free closing win probability of each name, averaged over two-way books."""
    p = _two_way(closing).withColumn("p", (F.lit(1.0) / F.col("price")) / F.col("_overround"))
    return p.groupBy("event_id", "bout_id", "name").agg(
        F.avg("p").alias("probability"), F.count(F.lit(1)).alias("n_books"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_price_quantiles(odds_snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of valid prices per book and market.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error at
    most ``n / accuracy``), so the shuffle carries sketches, not prices.
    """
    valid = odds_snapshots.where(valid_price(F.col("price")))
    agg = valid.groupBy("book", "market").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", QUANTILES, accuracy).alias("q"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("book", "market", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_bouts_per_day(odds_snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct bouts per book and UTC day (HyperLogLog++ sketches)."""
    return odds_snapshots.groupBy("book", F.to_date("snapshot_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("bout_id", rsd).alias("approx_bouts"))


def late_arrivals_report(odds_snapshots: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per book: rows, rows arriving more than ``late_after_s`` after their poll, worst delay."""
    delay = ((F.unix_micros("ingested_at") - F.unix_micros("snapshot_ts")) / F.lit(1_000_000)) \
        .cast("bigint")
    return odds_snapshots.select("book", delay.alias("d")).groupBy("book").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("d") > late_after_s).alias("n_late"),
        F.max("d").alias("max_delay_s"))


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

_CELLS_SQL = "\n  UNION ALL ".join(
    f"SELECT row_no, '{b}' AS book, {b} AS raw FROM american_odds" for b in AMERICAN_BOOKS)

CONVERT_ODDS_SQL = f"""
WITH c AS (
  {_CELLS_SQL}),
n AS (SELECT row_no, book, raw,
  CASE WHEN regexp_matches(trim(raw), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN CAST(regexp_replace(trim(raw), '^\\+', '') AS DOUBLE) END AS o FROM c)
SELECT row_no, book, raw,
  CASE WHEN o > 0 THEN o / 100 + 1 WHEN o < 0 THEN 100 / abs(o) + 1 WHEN o = 0 THEN 1.0 END AS decimal_odds
FROM n"""

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT book, CAST(trunc((epoch_us(ingested_at) - epoch_us(snapshot_ts)) / 1000000.0) AS BIGINT) AS d
           FROM odds_snapshots)
SELECT book, count(*) AS n_rows, count(*) FILTER (WHERE d > 3600) AS n_late, max(d) AS max_delay_s
FROM d GROUP BY book"""

PULL_ODDS_REFERENCES_SQL = """
WITH b AS (SELECT bout_id, commence_time, min(snapshot_ts) AS first_seen FROM odds_snapshots
           GROUP BY bout_id, commence_time)
SELECT e.event_id, e.event_date, b.bout_id, max(b.commence_time) AS commence_time
FROM fight_events e JOIN b
  ON CAST(timezone('UTC', b.commence_time) AS DATE) BETWEEN e.event_date - 1 AND e.event_date + 1
 AND timezone('UTC', b.first_seen) <= CAST(e.event_date AS TIMESTAMP) + INTERVAL 10 HOUR + INTERVAL 5 MINUTE
GROUP BY e.event_id, e.event_date, b.bout_id"""

PULL_CLOSING_ODDS_SQL = f"""
WITH refs AS ({PULL_ODDS_REFERENCES_SQL}),
p AS (
  SELECT r.event_id, s.bout_id, s.book, s.market, s.name, s.price, s.point, s.snapshot_ts, s.ingested_at
  FROM odds_snapshots s JOIN refs r ON r.bout_id = s.bout_id
  WHERE s.market IN ('h2h', 'spreads') AND s.price IS NOT NULL AND NOT isnan(s.price)
    AND timezone('UTC', s.snapshot_ts) <= CAST(r.event_date AS TIMESTAMP)),
l AS (SELECT *, max(snapshot_ts) OVER (PARTITION BY event_id, bout_id, book, market) AS last_ts FROM p),
k AS (SELECT *, row_number() OVER (PARTITION BY event_id, bout_id, book, market, name
                                   ORDER BY ingested_at DESC, price DESC, point DESC NULLS LAST) AS rn
      FROM l WHERE snapshot_ts = last_ts)
SELECT event_id, bout_id, book, market, name, price, point, snapshot_ts FROM k WHERE rn = 1"""

CLOSING_CTE = f"""closing AS ({PULL_CLOSING_ODDS_SQL}),
tw AS (
  SELECT *, count(*) OVER (PARTITION BY event_id, bout_id, book) AS n,
         sum(1.0 / price) OVER (PARTITION BY event_id, bout_id, book) AS overround
  FROM closing WHERE market = 'h2h')"""

BOOK_MARGINS_SQL = f"""
WITH {CLOSING_CTE}
SELECT event_id, bout_id, book, any_value(overround) - 1 AS margin FROM tw WHERE n = 2
GROUP BY event_id, bout_id, book"""

CLOSING_CONSENSUS_PROBABILITY_SQL = f"""
WITH {CLOSING_CTE}
SELECT event_id, bout_id, name, avg((1.0 / price) / overround) AS probability, count(*) AS n_books
FROM tw WHERE n = 2 GROUP BY event_id, bout_id, name"""
