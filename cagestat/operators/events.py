"""Stats-site events: date filters, latest events, locations, keys, dates and names."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cagestat.functions.dates import parse_date_text, render_dmy, render_iso
from cagestat.functions.text import SPECIAL_FOLDS, fold_latin

EVENT_COLUMNS = ["event_id", "event_name", "event_date", "event_location"]

#: Events from this day on are always kept by ``filter_events_by_date``.
RECENT_FROM = datetime.date(2022, 6, 25)
#: Default cut-off of ``filter_events_by_date``.
DEFAULT_CUTOFF = datetime.date(2021, 1, 15)


def filter_events_by_date(fight_events: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF,
                          recent_from: datetime.date = RECENT_FROM) -> DataFrame:
    """Events dated on or before ``cutoff`` or on or after ``recent_from``; undated ones drop."""
    d = F.col("event_date")
    return (fight_events.where(d.isNotNull() & ((d <= F.lit(cutoff)) | (d >= F.lit(recent_from))))
            .select(*EVENT_COLUMNS))


def latest_events(fight_events: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """Every event held on the latest event day on or before ``as_of`` (today by default).

    The latest day is a global maximum (a partial aggregate, one row), then
    an equi-join on that day picks its events; the one-row side is the only
    thing broadcast.
    """
    day = F.lit(as_of) if as_of is not None else F.current_date()
    past = fight_events.where(F.col("event_date") <= day).select(*EVENT_COLUMNS)
    last = past.agg(F.max("event_date").alias("event_date"))
    return past.join(last, "event_date").select(*EVENT_COLUMNS)


def latest_decision_events(decision_events: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` scorecard events listed first (the listing is newest first)."""
    return decision_events.orderBy("list_pos").limit(n)


def enrich_event_locations(fight_events: DataFrame, places: DataFrame) -> DataFrame:
    """Coordinates and elevation of each event from its location's first geocoder candidate.

    ``places`` holds candidate rows per location; the best one
    (smallest ``candidate_no``) is taken with ``min_by`` before the join.
    """
    best = places.groupBy("location").agg(
        F.min_by(F.struct("lat", "lng", "elevation"), "candidate_no").alias("c"))
    events = fight_events.select("event_id", "event_location",
                                 F.trim(F.col("event_location")).alias("_loc"))
    return (events.join(best, events["_loc"] == best["location"], "left")
            .select("event_id", "event_location", F.col("c.lat").alias("lat"),
                    F.col("c.lng").alias("lng"), F.col("c.elevation").alias("elevation")))


def entity_id(url, marker: str):
    """The run of ASCII letters and digits right after ``marker`` in a URL; NULL if none."""
    got = F.regexp_extract(url, marker + r"([A-Za-z0-9]+)", 1)
    return F.when(got != "", got)


def derive_entity_keys(fight_events: DataFrame, fights: DataFrame) -> DataFrame:
    """Event ids from event URLs and fight ids from fight URLs."""
    events = fight_events.select(F.col("event_url").alias("url"), F.lit("event").alias("kind"))
    fight_urls = fights.select(F.col("fight_url").alias("url"), F.lit("fight").alias("kind"))
    urls = events.unionByName(fight_urls).distinct()
    ident = (F.when(F.col("kind") == "event", entity_id(F.col("url"), "event-details/"))
             .otherwise(entity_id(F.col("url"), "fight-details/")))
    return urls.select("url", "kind", ident.alias("entity_id"))


def normalize_dates(decision_events: DataFrame, american_odds: DataFrame,
                    fighters: DataFrame) -> DataFrame:
    """All source date texts as dates, with ISO and dd/mm/yyyy renderings."""
    texts = (decision_events.select(F.lit("decision_events").alias("source"),
                                    F.col("event_url").alias("ref"), F.col("event_date").alias("raw"))
             .unionByName(american_odds.select(F.lit("american_odds").alias("source"),
                                               F.col("row_no").cast("string").alias("ref"),
                                               F.col("card_date").alias("raw")))
             .unionByName(fighters.select(F.lit("fighters").alias("source"),
                                          F.col("fighter_id").alias("ref"), F.col("dob").alias("raw"))))
    d = parse_date_text(F.col("raw"))
    return texts.select("source", "ref", "raw", d.alias("date")).select(
        "source", "ref", "raw", "date", render_iso(F.col("date")).alias("iso"),
        render_dmy(F.col("date")).alias("ddmmyyyy"))


def fold_names(fighters: DataFrame, judge_cards: DataFrame) -> DataFrame:
    """Every distinct fighter and judge name with its ASCII transliteration."""
    names = (fighters.select(F.col("first_name").alias("name"))
             .unionByName(fighters.select(F.col("last_name").alias("name")))
             .unionByName(judge_cards.select(F.col("judge_name").alias("name")))
             .unionByName(judge_cards.select(F.col("fighter1").alias("name")))
             .unionByName(judge_cards.select(F.col("fighter2").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", fold_latin(F.col("name")).alias("folded"))


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

FILTER_EVENTS_BY_DATE_SQL = """
SELECT event_id, event_name, event_date, event_location FROM fight_events
WHERE event_date IS NOT NULL AND (event_date <= DATE '2021-01-15' OR event_date >= DATE '2022-06-25')"""

ENRICH_EVENT_LOCATIONS_SQL = """
WITH best AS (SELECT location, arg_min(lat, candidate_no) AS lat, arg_min(lng, candidate_no) AS lng,
  arg_min(elevation, candidate_no) AS elevation, min(candidate_no) AS c FROM places GROUP BY location)
SELECT e.event_id, e.event_location, b.lat, b.lng,
  (SELECT p.elevation FROM places p WHERE p.location = b.location AND p.candidate_no = b.c LIMIT 1) AS elevation
FROM fight_events e LEFT JOIN best b ON b.location = trim(e.event_location)"""

DERIVE_ENTITY_KEYS_SQL = """
WITH u AS (SELECT DISTINCT event_url AS url, 'event' AS kind FROM fight_events
  UNION SELECT DISTINCT fight_url, 'fight' FROM fights)
SELECT url, kind,
  NULLIF(regexp_extract(url, CASE WHEN kind = 'event' THEN 'event-details/([A-Za-z0-9]+)'
                                  ELSE 'fight-details/([A-Za-z0-9]+)' END, 1), '') AS entity_id
FROM u"""

LATEST_EVENTS_SQL = """
WITH past AS (SELECT event_id, event_name, event_date, event_location FROM fight_events
              WHERE event_date <= current_date)
SELECT * FROM past WHERE event_date = (SELECT max(event_date) FROM past)"""

NORMALIZE_DATES_SQL = r"""
WITH t AS (
  SELECT 'decision_events' AS source, event_url AS ref, event_date AS raw FROM decision_events
  UNION ALL SELECT 'american_odds', CAST(row_no AS VARCHAR), card_date FROM american_odds
  UNION ALL SELECT 'fighters', fighter_id, dob FROM fighters),
d AS (
  SELECT source, ref, raw, trim(raw) AS x FROM t),
p AS (
  SELECT source, ref, raw, CAST(coalesce(
    CASE WHEN regexp_matches(x, '^[A-Za-z]+ \d{1,2}, \d{4}$') THEN try_strptime(x, '%B %d, %Y') END,
    CASE WHEN regexp_matches(x, '^[A-Za-z]{3} \d{1,2}, \d{4}$') THEN try_strptime(x, '%b %d, %Y') END,
    CASE WHEN regexp_matches(x, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(x, '%d/%m/%Y') END,
    CASE WHEN regexp_matches(x, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(x, '%Y-%m-%d') END) AS DATE) AS date
  FROM d)
SELECT source, ref, raw, date, strftime(date, '%Y-%m-%d') AS iso, strftime(date, '%d/%m/%Y') AS ddmmyyyy FROM p"""

FOLD_NAMES_SQL = """
WITH n AS (
  SELECT first_name AS name FROM fighters UNION SELECT last_name FROM fighters
  UNION SELECT judge_name FROM judge_cards UNION SELECT fighter1 FROM judge_cards
  UNION SELECT fighter2 FROM judge_cards)
SELECT name, strip_accents(""" + "".join("replace(" for _ in SPECIAL_FOLDS) + "name" + "".join(
    ", '{}', '{}')".format(k, v.replace("'", "''")) for k, v in SPECIAL_FOLDS.items()) + """) AS folded
FROM n WHERE name IS NOT NULL"""

LATEST_DECISION_EVENTS_SQL = """
SELECT event_url, list_pos, event_name, event_location, event_date FROM decision_events
ORDER BY list_pos LIMIT 1"""
