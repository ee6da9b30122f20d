"""Fights across the sources: the stats site, the scorecard site and the odds feed share no key.

Printed names lead to the fighters they may mean among those of the same event
or day, and these to their fights, all by equal keys.  A fight is found only if both of its
fighters are, in either corner order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.operators.linkage import day_band
from cagestat.operators.names import similar_fighters
from cagestat.operators.results import distinct_fights


def _corners(fights: DataFrame) -> DataFrame:
    """Both corners of every distinct fight."""
    f = distinct_fights(fights, "fight_id", "event_id", "fighter_1_id", "fighter_2_id")
    return f.select("fight_id", "event_id", F.posexplode(F.array("fighter_1_id", "fighter_2_id")).alias("corner", "fighter_id"))


def _orders(found: DataFrame, *keys: str) -> DataFrame:
    """Per key and fight, the better corner order's lower name score, and whether only the reverse order has it.

    ``found`` holds the score of the name in ``place`` 0 or 1 with the fighter
    in ``corner`` 0 or 1.
    """
    def lower(first: int, second: int) -> Column:
        scores = [F.max(F.when((F.col("place") == place) & (F.col("corner") == corner), F.col("score")))
                  for place, corner in ((0, first), (1, second))]
        return F.when(scores[0].isNotNull() & scores[1].isNotNull(), F.least(*scores))

    both = found.groupBy(*keys, "fight_id").agg(lower(0, 1).alias("straight"), lower(1, 0).alias("reverse"))
    return both.withColumn("match_score", F.greatest("straight", "reverse")).where("match_score IS NOT NULL").withColumn(
        "swapped", F.col("straight").isNull() | F.coalesce(F.col("reverse") > F.col("straight"), F.lit(False))).drop("straight", "reverse")


def match_scorecard_fights(judge_cards: DataFrame, matched_events: DataFrame, fights: DataFrame, fighters: DataFrame,
                           threshold: int = 80) -> DataFrame:
    """Each decision page's fight of the stats event that its event was matched with.

    The best score of at least ``threshold`` wins, then the smaller fight id;
    pages without one keep a row.  ``swapped`` tells that the page names the
    corners in reverse.
    """
    pages = judge_cards.groupBy(F.col("fight_url").alias("decision_url")).agg(F.min_by(
        F.struct("event_url", "fighter1", "fighter2"), "table_no").alias("card")).select("decision_url", "card.*")
    named = pages.join(matched_events.select("event_url", "event_id"), "event_url").select(
        "decision_url", "event_id", F.posexplode(F.array("fighter1", "fighter2")).alias("place", "name"))
    corners = _corners(fights)
    found = named.join(similar_fighters(named, corners, fighters, ["event_id"], threshold), ["event_id", "name"]).join(
        corners, ["event_id", "fighter_id"])
    best = _orders(found, "decision_url").groupBy("decision_url").agg(F.min_by(
        F.struct("fight_id", "match_score", "swapped"), F.struct(-F.col("match_score"), "fight_id")).alias("b"))
    return pages.select("decision_url").join(best, "decision_url", "left").select("decision_url", "b.*")


def match_feed_bouts(odds_snapshots: DataFrame, fights: DataFrame, fight_events: DataFrame, fighters: DataFrame,
                     threshold: int = 80, tolerance: int = 1) -> DataFrame:
    """Each feed bout's fight within ``tolerance`` days of its start, with the feed's names by corner.

    The feed is reduced to one row a bout and start, and one a bout and name,
    before anything is joined.  The best score of at least ``threshold`` wins,
    then the nearer day, then the smaller fight id; other bouts keep a row.
    """
    starts = odds_snapshots.groupBy("bout_id", "commence_time").agg(F.max("snapshot_ts").alias("polled")).groupBy("bout_id").agg(
        F.max(F.struct("polled", "commence_time"))["commence_time"].alias("start"))
    names = odds_snapshots.where("market = 'h2h'").select("bout_id", "name").distinct().groupBy("bout_id").agg(
        F.count("*").alias("n"), F.min("name").alias("low"), F.max("name").alias("high")).where("n = 2").drop("n")
    bouts = starts.join(names, "bout_id", "left").withColumn("day", F.to_date("start"))
    named = bouts.where("low IS NOT NULL").select("bout_id", "day", F.posexplode(F.array("low", "high")).alias("place", "name")).withColumn(
        "event_date", F.explode(day_band(F.col("day"), tolerance)))
    dated = _corners(fights).join(fight_events.select("event_id", "event_date"), "event_id")
    found = named.join(similar_fighters(named, dated, fighters, ["event_date"], threshold), ["event_date", "name"]).join(
        dated, ["event_date", "fighter_id"])
    apart = F.abs(F.datediff("day", "event_date"))
    best = _orders(found.withColumn("apart", apart), "bout_id", "apart").groupBy("bout_id").agg(F.min_by(
        F.struct("fight_id", "match_score", "swapped"), F.struct(-F.col("match_score"), "apart", "fight_id")).alias("b"))
    return bouts.join(best, "bout_id", "left").select(
        "bout_id", "b.fight_id", "b.match_score", F.when(F.col("b.swapped"), F.col("high")).when(~F.col("b.swapped"), F.col("low")).alias("name_1"),
        F.when(F.col("b.swapped"), F.col("low")).when(~F.col("b.swapped"), F.col("high")).alias("name_2"))


def unify_fight_sources(fights: DataFrame, fight_events: DataFrame, decisions: DataFrame, decision_types: DataFrame,
                        feed_bouts: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Every fight with its result, its judges' decision and its closing odds, where matched.

    ``decisions`` and ``feed_bouts`` are the matches above; of several for one
    fight the best score counts, then the smaller URL or bout id.
    """
    f = distinct_fights(fights, "fight_id", "event_id", "fighter_1_id", "fighter_2_id", "method", "winner_id")
    judged = decisions.where("fight_id IS NOT NULL").groupBy("fight_id").agg(F.min_by(
        F.struct("decision_url", "swapped"), F.struct(-F.col("match_score"), "decision_url")).alias("d")).select("fight_id", "d.*")
    judged = judged.join(decision_types.withColumnsRenamed({"fight_url": "decision_url", "kind": "judged_kind"}), "decision_url", "left")
    priced = feed_bouts.where("fight_id IS NOT NULL").groupBy("fight_id").agg(F.min_by(
        F.struct("bout_id", "name_1", "name_2"), F.struct(-F.col("match_score"), "bout_id")).alias("b")).select("fight_id", "b.*")
    first = (F.col("winner_side") == "fighter1") != F.col("swapped")
    out = (f.join(fight_events.select("event_id", "event_date"), "event_id", "left").join(judged, "fight_id", "left")
           .join(priced, "fight_id", "left"))
    for k in (1, 2):
        out = out.join(probabilities.select("event_id", "bout_id", F.col("name").alias(f"name_{k}"),
                                            F.col("probability").alias(f"probability_{k}")), ["event_id", "bout_id", f"name_{k}"], "left")
    winner = F.when(first, F.col("fighter_1_id")).when(~first, F.col("fighter_2_id"))
    return out.select("fight_id", "event_id", "event_date", "fighter_1_id", "fighter_2_id", "method", "winner_id", "decision_url",
                      "judged_kind", winner.alias("judged_winner_id"), "bout_id", "probability_1", "probability_2")
