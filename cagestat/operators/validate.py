"""Round statistics checks and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cagestat.operators.rounds import ROUND_RESULT_COLUMNS, ZONES


def round_rule_flags(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Distinct round rows with their number of copies and the rules each breaks.

    Counting copies is a grouped aggregate over the whole row (partial before
    the shuffle), so a row repeated many times costs one group.
    """
    counted = (round_results.select(*ROUND_RESULT_COLUMNS)
               .groupBy(*ROUND_RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    known = rounds.select("rd_id", "rd_length", F.lit(True).alias("_known"))
    rows = counted.join(known, "rd_id", "left")
    pairs = [(f"sig_{z}_land", f"sig_{z}_att") for z in ZONES]
    pairs += [("total_strike_land", "total_strike_att"), ("takedown_land", "takedown_att")]
    land_gt_att = F.exists(F.array(*[F.col(a) > F.col(b) for a, b in pairs]), lambda x: x)

    def zones(kind: str, names: list[str]):
        return sum((F.col(f"sig_{z}_{kind}") for z in names[1:]), F.col(f"sig_{names[0]}_{kind}"))

    mismatch = ((zones("land", ["head", "body", "leg"]) != zones("land", ["dist", "clinch", "ground"]))
                | (zones("att", ["head", "body", "leg"]) != zones("att", ["dist", "clinch", "ground"])))
    rules = F.array(
        F.when(F.coalesce(land_gt_att, F.lit(False)), F.lit("land_gt_att")),
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("zone_mismatch")),
        F.when(F.coalesce(F.col("ctrl_time") + F.col("ctrl_time_taken") > F.col("rd_length"),
                          F.lit(False)), F.lit("ctrl_over_length")),
        F.when(F.col("_known").isNull(), F.lit("unknown_round")),
        F.when(F.col("ctrl_time").isNull() | F.col("ctrl_time_taken").isNull(), F.lit("missing_ctrl")),
        F.when(F.col("copies") > 1, F.lit("repeated")))
    return rows.withColumn("rules", F.filter(rules, lambda r: r.isNotNull()))


def violations(flagged: DataFrame) -> DataFrame:
    """One row per (round, fighter, rule) from flagged rows."""
    return flagged.select("rd_id", "fighter_id", F.explode("rules").alias("rule")).distinct()


def validate_round_results(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """One row per (round, fighter, rule) broken by some statistics row."""
    return violations(round_rule_flags(round_results, rounds))


def quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one copy each) and broken rows with their rules, from flagged rows."""
    clean = flagged.where(F.size("rules") == 0).select(*ROUND_RESULT_COLUMNS)
    broken = flagged.where(F.size("rules") > 0).select(*ROUND_RESULT_COLUMNS, "copies", "rules")
    return clean, broken


def quarantine_round_results(round_results: DataFrame, rounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one copy each) and broken rows with their rules."""
    return quarantine(round_rule_flags(round_results, rounds))


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

VALIDATE_ROUND_RESULTS_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY """ + ", ".join(ROUND_RESULT_COLUMNS) + """) AS copies
           FROM round_results),
j AS (SELECT c.*, r.rd_length, r.rd_id IS NOT NULL AS known FROM c LEFT JOIN rounds r ON r.rd_id = c.rd_id),
rules AS (
  SELECT rd_id, fighter_id, 'land_gt_att' AS rule FROM j WHERE
    sig_head_land > sig_head_att OR sig_body_land > sig_body_att OR sig_leg_land > sig_leg_att OR
    sig_dist_land > sig_dist_att OR sig_clinch_land > sig_clinch_att OR sig_ground_land > sig_ground_att OR
    total_strike_land > total_strike_att OR takedown_land > takedown_att
  UNION SELECT rd_id, fighter_id, 'zone_mismatch' FROM j WHERE
    sig_head_land + sig_body_land + sig_leg_land <> sig_dist_land + sig_clinch_land + sig_ground_land OR
    sig_head_att + sig_body_att + sig_leg_att <> sig_dist_att + sig_clinch_att + sig_ground_att
  UNION SELECT rd_id, fighter_id, 'ctrl_over_length' FROM j WHERE ctrl_time + ctrl_time_taken > rd_length
  UNION SELECT rd_id, fighter_id, 'unknown_round' FROM j WHERE NOT known
  UNION SELECT rd_id, fighter_id, 'missing_ctrl' FROM j WHERE ctrl_time IS NULL OR ctrl_time_taken IS NULL
  UNION SELECT rd_id, fighter_id, 'repeated' FROM j WHERE copies > 1)
SELECT DISTINCT rd_id, fighter_id, rule FROM rules"""
