"""What judges reward: their round scores beside the statistics of the same rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Criteria and the sum of round statistics that each compares.
CRITERIA = {"knockdowns": ["kd"], "sig_strikes": ["sig_head_land", "sig_body_land", "sig_leg_land"],
            "takedowns": ["takedown_land"], "control": ["ctrl_time"]}


def round_leaders(fights: DataFrame, round_results: DataFrame) -> DataFrame:
    """Per round, each criterion by which one corner leads, and whether corner 1 does.

    One grouped pass over the statistics; a round without both fighters' values,
    or with equal ones, has no leader.
    """
    corners = fights.select("fight_id", "fighter_1_id", "fighter_2_id").distinct().where("fighter_1_id <> fighter_2_id")
    values = [sum((F.col(c) for c in columns[1:]), F.col(columns[0])).alias(name) for name, columns in CRITERIA.items()]
    stats = round_results.select("rd_id", F.regexp_extract("rd_id", "^(.*)-", 1).alias("fight_id"), "fighter_id", *values)
    rounds = stats.join(corners, "fight_id").groupBy("rd_id").agg(*[
        (F.max(F.when(F.col("fighter_id") == F.col("fighter_1_id"), F.col(c)))
         - F.max(F.when(F.col("fighter_id") == F.col("fighter_2_id"), F.col(c)))).alias(c) for c in CRITERIA])
    return rounds.select("rd_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("criterion"), F.col(c).alias("lead")) for c in CRITERIA]))).where("lead <> 0").select(
        "rd_id", "criterion", (F.col("lead") > 0).alias("corner_1_leads"))


def judge_scoring_criteria(valid_cards: DataFrame, matched: DataFrame, fights: DataFrame, round_results: DataFrame) -> DataFrame:
    """How often each judge's rounds go to the fighter who leads by a criterion.

    ``valid_cards`` as ``filter_valid_scorecards`` gives them, ``matched`` as
    ``match_scorecard_fights`` does.  Even rounds don't count, nor does a round
    listed again on the same card.
    """
    def listed_before(entry, place):
        return F.exists(F.slice("rounds", 1, place), lambda other: other["round"] == entry["round"])

    first = F.filter("rounds", lambda r, i: ~F.coalesce(listed_before(r, i), F.lit(False)))
    scored = valid_cards.select("fight_url", "judge_name", F.inline(first)).where("fighter1 <> fighter2")
    placed = scored.join(matched.where("fight_id IS NOT NULL").withColumnRenamed("decision_url", "fight_url"), "fight_url").select(
        "judge_name", F.concat("fight_id", F.lit("-"), F.trim("round")).alias("rd_id"),
        ((F.col("fighter1") > F.col("fighter2")) != F.col("swapped")).alias("corner_1_scored"))
    followed = F.count_if(F.col("corner_1_scored") == F.col("corner_1_leads"))
    return placed.join(round_leaders(fights, round_results), "rd_id").groupBy("judge_name", "criterion").agg(
        F.count(F.lit(1)).alias("n_rounds"), followed.alias("n_followed")).withColumn("share", F.col("n_followed") / F.col("n_rounds"))
