"""Career averages before each fight, as the pre-fight lookups read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cagestat.operators.results import distinct_fights
from cagestat.operators.rounds import distinct_round_results

#: Averaged statistics and the round columns that add up to them, in the file's order.
STATISTICS = {"knockdowns": ["kd"], "sub_attempts": ["sub_att"], "reversals": ["reversals"], "control": ["ctrl_time"],
              "takedowns_landed": ["takedown_land"], "takedowns_attempts": ["takedown_att"]}
for _name, _columns in {"sig": ["sig_head", "sig_body", "sig_leg"], "total": ["total_strike"], "head": ["sig_head"], "body": ["sig_body"],
                        "leg": ["sig_leg"], "distance": ["sig_dist"], "clinch": ["sig_clinch"], "ground": ["sig_ground"]}.items():
    STATISTICS |= {f"{_name}_strikes_{part}": [f"{c}_{suffix}" for c in _columns]
                   for part, suffix in (("landed", "land"), ("attempts", "att"))}


def prefight_averages(fights: DataFrame, fight_events: DataFrame, rounds: DataFrame, round_results: DataFrame) -> DataFrame:
    """Per fight and corner, the fighter's averages a fight and a minute over all fights of earlier days.

    Rounds without a control time count neither for control nor for its time.
    Totals are added up by day, then within a year and over the years before
    it, so no task sorts a whole career.
    """
    corners = (distinct_fights(fights, "fight_id", "fight_url", "event_id", "fighter_1_id", "fighter_2_id")
               .join(fight_events.select("event_id", "event_date"), "event_id")
               .select("fight_id", "fight_url", "event_date", F.explode(F.array("fighter_1_id", "fighter_2_id")).alias("fighter_id")).distinct())
    rows = distinct_round_results(round_results).join(rounds.select("rd_id", "fight_id", "rd_length"), "rd_id")
    known = F.col("ctrl_time").isNotNull()
    sums = {name: sum((F.col(c) for c in columns[1:]), F.col(columns[0])) for name, columns in STATISTICS.items()}
    sums |= {"seconds": F.col("rd_length"), "control_seconds": F.when(known, F.col("rd_length"))}
    per_fight = rows.groupBy("fight_id", "fighter_id").agg(
        *(F.sum(total).alias(name) for name, total in sums.items()), F.max(known.cast("int")).alias("control_fights"))
    totals = [*sums, "control_fights", "n_prior"]
    daily = (per_fight.withColumn("n_prior", F.lit(1)).join(corners, ["fight_id", "fighter_id"])
             .groupBy("fighter_id", "event_date").agg(*(F.sum(c).alias(c) for c in totals)))
    # days without statistics need totals of the days before them too
    days = corners.select("fighter_id", "event_date").distinct().join(daily, ["fighter_id", "event_date"], "left").withColumn(
        "year", F.year("event_date"))
    in_year = Window.partitionBy("fighter_id", "year").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    years_before = Window.partitionBy("fighter_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = days.groupBy("fighter_id", "year").agg(*(F.sum(c).alias(c) for c in totals)).select(
        "fighter_id", "year", *(F.coalesce(F.sum(c).over(years_before), F.lit(0)).alias(f"{c}_before") for c in totals))
    prior = days.select("fighter_id", "event_date", "year", *(F.coalesce(F.sum(c).over(in_year), F.lit(0)).alias(c) for c in totals)).join(
        years, ["fighter_id", "year"]).select("fighter_id", "event_date", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in totals))
    averages = []
    for name in STATISTICS:
        n, seconds = ("control_fights", "control_seconds") if name == "control" else ("n_prior", "seconds")
        averages += [F.when(F.col(n) > 0, F.col(name) / F.col(n)).alias(f"precomp_avg_{name}"),
                     F.when(F.col(seconds) > 0, 60 * F.col(name) / F.col(seconds)).alias(f"precomp_avg_{name}_per_min")]
    site = F.regexp_replace("fight_url", "/fight-details/.*", "")
    return corners.join(prior, ["fighter_id", "event_date"]).select(
        "fight_id", "fighter_id", "fight_url", F.concat(site, F.lit("/fighter-details/"), "fighter_id").alias("fighter_url"),
        F.col("n_prior").cast("long").alias("n_prior"), *averages)
