"""Sure profits across bookmakers: moments at which backing both fighters pays whoever wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
#: A bout's feed is put together in stretches of so many times the quotes' longest hold.
STRETCH = 24

WINNER_QUOTES = "market = 'h2h' AND snapshot_ts < commence_time AND price > 1 AND NOT isnan(price)"


def holding_quotes(odds_snapshots: DataFrame, hold_seconds: int = 3600) -> DataFrame:
    """Winner quotes before the bout by ``stretch`` of its feed, each with the last microsecond at which it holds.

    ``until`` is just before the book's next quote for that name, or the end of
    ``hold_seconds``.  A quote that may hold into the next stretch stands in
    both, so each stretch is complete and no task needs another's rows.
    """
    hold = hold_seconds * SECOND
    seen = F.unix_micros("snapshot_ts")
    quotes = odds_snapshots.where(WINNER_QUOTES).select(
        "bout_id", "book", "name", seen.alias("at"), "ingested_at", "price",
        F.explode(F.sequence(F.floor(seen / (STRETCH * hold)), F.floor((seen + hold) / (STRETCH * hold)))).alias("stretch"))
    quotes = quotes.repartition("bout_id", "stretch").groupBy("bout_id", "stretch", "book", "name", "at").agg(
        F.max(F.struct("ingested_at", "price"))["price"].alias("price"))
    following = F.lead("at").over(Window.partitionBy("bout_id", "stretch", "book", "name").orderBy("at"))
    return quotes.withColumn("until", F.least(following - 1, F.col("at") + hold))


def find_arbitrage(odds_snapshots: DataFrame, hold_seconds: int = 3600) -> DataFrame:
    """Moments of a quote at which the best holding prices of both fighters give a sure profit.

    The feed is dealt out once; each moment then looks back over the quotes of
    the last ``hold_seconds`` in its own task.
    """
    hold = hold_seconds * SECOND
    recent = Window.partitionBy("bout_id", "stretch").orderBy("at").rangeBetween(-hold, 0)
    # in this order, the smallest entry is the best price of the first name
    quote = F.struct("name", (-F.col("price")).alias("price"), "book", "until")
    moments = holding_quotes(odds_snapshots, hold_seconds).withColumn("recent", F.collect_list(quote).over(recent)).where(
        F.floor(F.col("at") / (STRETCH * hold)) == F.col("stretch"))
    held = F.filter("recent", lambda q: q["until"] >= F.col("at"))
    first = F.transform(F.array(held), lambda h: F.struct(h.alias("held"), F.array_min(h).alias("one")))
    best = F.transform(first, lambda b: F.struct(
        b["one"].alias("one"), F.array_min(F.filter(b["held"], lambda q: q["name"] > b["one"]["name"])).alias("two")))
    priced = moments.select("bout_id", F.col("at").alias("now"), F.inline(best)).withColumns(
        {"price_1": -F.col("one.price"), "price_2": -F.col("two.price")})
    paid = 1 / F.col("price_1") + 1 / F.col("price_2")
    found = priced.where(1 - paid > 1e-9).select(
        "bout_id", F.timestamp_micros("now").alias("snapshot_ts"), F.col("one.name").alias("name_1"), F.col("one.book").alias("book_1"), "price_1",
        F.col("two.name").alias("name_2"), F.col("two.book").alias("book_2"), "price_2", (1 / paid - 1).alias("profit")).distinct()
    pairs = odds_snapshots.where(WINNER_QUOTES).select("bout_id", "name").distinct().groupBy("bout_id").count().where("count = 2")
    return found.join(pairs, "bout_id", "left_semi")


# The job's result stated in SQL (DuckDB dialect); the tests compare them.

FIND_ARBITRAGE_SQL = """
WITH quotes AS (
  SELECT bout_id, book, name, snapshot_ts, arg_max(price, (ingested_at, price)) AS price
  FROM odds_snapshots WHERE market = 'h2h' AND snapshot_ts < commence_time AND price > 1 AND NOT isnan(price) GROUP BY ALL),
held AS (SELECT *, lead(snapshot_ts) OVER (PARTITION BY bout_id, book, name ORDER BY snapshot_ts) AS following FROM quotes),
names AS (SELECT bout_id, min(name) AS name_1, max(name) AS name_2 FROM quotes GROUP BY bout_id HAVING count(DISTINCT name) = 2),
best AS (
  SELECT m.bout_id, m.snapshot_ts, name_1, name_2, h.name, max(price) AS price, arg_min(book, (-price, book)) AS book
  FROM (SELECT DISTINCT bout_id, snapshot_ts FROM quotes) m JOIN names USING (bout_id) JOIN held h ON h.bout_id = m.bout_id
    AND h.snapshot_ts <= m.snapshot_ts AND m.snapshot_ts <= h.snapshot_ts + INTERVAL 1 HOUR
    AND (following IS NULL OR following > m.snapshot_ts)
  GROUP BY ALL)
SELECT a.bout_id, a.snapshot_ts, a.name_1, a.book AS book_1, a.price AS price_1, a.name_2, b.book AS book_2, b.price AS price_2,
  1 / (1 / a.price + 1 / b.price) - 1 AS profit
FROM best a JOIN best b ON a.bout_id = b.bout_id AND a.snapshot_ts = b.snapshot_ts AND a.name = a.name_1 AND b.name = b.name_2
WHERE 1 - (1 / a.price + 1 / b.price) > 1e-9"""
