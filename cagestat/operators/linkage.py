"""Record linkage between sources that share no key.

Scorecard events, stats events and odds rows are linked by date and fuzzy
text.  The date band (within one day) is turned into an equi-join: each row
of one side is exploded into the days it may match.  Texts are scored apart
from the rows that hold them: two locations once, and two names once a day,
however many events or odds rows they stand in, and names only if
``operators.names`` finds that they can reach the threshold.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.functions.dates import parse_dmy, parse_iso
from cagestat.functions.text import full_name, token_set, token_set_score_of
from cagestat.operators.names import name_key, similar_names_at
from cagestat.operators.results import distinct_fights


def day_band(day: Column, tolerance: int = 1) -> Column:
    """The days within ``tolerance`` of ``day`` (inclusive), for exploding into join keys."""
    return F.sequence(F.date_sub(day, tolerance), F.date_add(day, tolerance))


def scorecard_events(decision_events: DataFrame) -> DataFrame:
    """Scorecard events with their parsed ``dd/mm/yyyy`` date."""
    return decision_events.select("event_url", "list_pos", "event_name", "event_location",
                                  parse_dmy(F.col("event_date")).alias("card_date"))


def _place(location: Column) -> Column:
    """A location's sorted words: locations with equal words score the same with any other."""
    return F.array_join(token_set(location), " ")


def _scored(met: DataFrame) -> DataFrame:
    """``met`` with the score of ``card_place`` and ``stats_place``, each pair of places scored once."""
    # few bytes, but long to score: a fixed number of partitions keeps them out of one task
    tasks = 4 * met.sparkSession.sparkContext.defaultParallelism
    pairs = met.select("card_place", "stats_place").repartition(tasks, "card_place", "stats_place").distinct().withColumn(
        "score", token_set_score_of(F.split("card_place", " "), F.split("stats_place", " ")))
    return met.join(pairs, ["card_place", "stats_place"])


def match_decision_events(decision_events: DataFrame, fight_events: DataFrame,
                          name_marker: str = "UFC", tolerance: int = 1) -> DataFrame:
    """Each scorecard event naming ``name_marker`` gets the stats event within a day
    whose location scores best; ties go to the later stats event."""
    cards = scorecard_events(decision_events).withColumn("card_place", _place(F.col("event_location")))
    taking_part = cards.where(F.col("event_name").contains(name_marker) & F.col("card_date").isNotNull())
    asked = taking_part.select("card_date", "card_place").distinct()
    stats = fight_events.groupBy(F.col("event_date").alias("day"), _place(F.col("event_location")).alias("stats_place")).agg(
        F.max("event_id").alias("event_id"))
    met = asked.withColumn("day", F.explode(day_band(F.col("card_date"), tolerance))).join(stats, "day")
    best = _scored(met).groupBy("card_date", "card_place").agg(F.max_by(
        F.struct("event_id", "score"), F.struct("score", "day", "event_id")).alias("b"))
    found = taking_part.join(best, ["card_date", "card_place"]).select("event_url", "b.*")
    return cards.select("event_url").join(found, "event_url", "left").select(
        "event_url", "event_id", F.col("score").alias("match_score"))


def backfill_scorecard_event_ids(decision_events: DataFrame, fight_events: DataFrame,
                                 since: datetime.date = datetime.date(2022, 6, 25),
                                 tolerance: int = 1) -> DataFrame:
    """Each recent stats event picks its best scorecard event (ties: listed earlier);
    when several pick one scorecard event, the earliest-dated stats event keeps it."""
    cards = scorecard_events(decision_events)
    # of the scorecard events at one place that a day can match, only the one listed first is ever picked
    dated = cards.where(F.col("card_date").isNotNull()).select(
        "event_url", "list_pos", _place(F.col("event_location")).alias("card_place"),
        F.explode(day_band(F.col("card_date"), tolerance)).alias("day")).groupBy("day", "card_place").agg(
        F.min(F.struct("list_pos", "event_url")).alias("card"))
    # and of the stats events at one place and day, one wins
    stats = fight_events.where(F.col("event_date") >= F.lit(since)).groupBy(
        F.col("event_date").alias("day"), _place(F.col("event_location")).alias("stats_place")).agg(F.min("event_id").alias("event_id"))
    picks = _scored(stats.join(dated, "day")).groupBy("event_id", "day").agg(F.max_by(
        F.struct("card.event_url", "score"), F.struct("score", -F.col("card.list_pos"))).alias("p"))
    winners = picks.groupBy("p.event_url").agg(F.min_by(
        F.struct("event_id", "p.score"), F.struct("day", "event_id")).alias("w"))
    return cards.select("event_url").join(winners, "event_url", "left").select(
        "event_url", "w.event_id", F.col("w.score").alias("match_score"))


def fight_corners(fights: DataFrame, fight_events: DataFrame, fighters: DataFrame) -> DataFrame:
    """Both corners of every distinct fight with the event date and the fighter's name."""
    f = distinct_fights(fights, "fight_id", "event_id", "fighter_1_id", "fighter_2_id")
    corners = f.select("fight_id", "event_id", F.explode(F.array(
        F.struct(F.lit(1).alias("corner"), F.col("fighter_1_id").alias("fighter_id")),
        F.struct(F.lit(2).alias("corner"), F.col("fighter_2_id").alias("fighter_id")))).alias("c")) \
        .select("fight_id", "event_id", "c.corner", "c.fighter_id")
    names = fighters.select("fighter_id", full_name(F.col("first_name"), F.col("last_name")).alias("name"))
    dates = fight_events.select("event_id", "event_date")
    return corners.join(dates, "event_id").join(names, "fighter_id")


def named_corners(fights: DataFrame, fight_events: DataFrame, fighters: DataFrame) -> DataFrame:
    """Corners with a date and a name, which ``left_name`` holds as it is compared."""
    return (fight_corners(fights, fight_events, fighters)
            .where(F.col("event_date").isNotNull() & F.col("name").isNotNull())
            .select("fight_id", "fighter_id", "event_date", "name").distinct()
            .withColumn("left_name", name_key(F.col("name"))))


def named_odds(american_odds: DataFrame) -> DataFrame:
    """Odds rows with a readable date, ``_card_day``, and the name as it is compared, ``right_name``."""
    return american_odds.withColumn("_card_day", parse_iso(F.col("card_date"))) \
        .where(F.col("_card_day").isNotNull()).withColumn("right_name", name_key(F.col("fighter")))


def similar_corners(corners: DataFrame, keyed: DataFrame, threshold: int) -> DataFrame:
    """The similar names of each day: ``event_date``, ``left_name`` of corners, ``right_name`` of odds rows, ``score``."""
    return similar_names_at(corners.select("event_date", F.col("left_name").alias("name")),
                            keyed.select("event_date", F.col("right_name").alias("name")), ["event_date"], threshold)


def match_fighter_odds_rows(fights: DataFrame, fight_events: DataFrame, fighters: DataFrame,
                            american_odds: DataFrame, threshold: int = 80,
                            tolerance: int = 1) -> DataFrame:
    """Every (corner, odds row) pair within ``tolerance`` days whose names score at least
    ``threshold``; carries all odds row columns."""
    corners = named_corners(fights, fight_events, fighters)
    keyed = named_odds(american_odds).withColumn("event_date", F.explode(day_band(F.col("_card_day"), tolerance)))
    similar = similar_corners(corners, keyed, threshold)
    return corners.join(similar, ["event_date", "left_name"]).join(keyed, ["event_date", "right_name"]).drop("left_name", "right_name")


def match_fighter_odds(fights: DataFrame, fight_events: DataFrame, fighters: DataFrame,
                       american_odds: DataFrame, threshold: int = 80, tolerance: int = 1) -> DataFrame:
    """Historical odds rows of every fight corner: one row per matching (fight, fighter, row)."""
    return match_fighter_odds_rows(fights, fight_events, fighters, american_odds, threshold,
                                   tolerance).select("fight_id", "fighter_id", "row_no", "score")
