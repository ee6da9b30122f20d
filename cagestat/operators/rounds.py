"""Per-round statistics: cleaning, derived columns, career sums, rates and ratios.

A *round row* is one distinct ``round_results`` row (exact repeats of a
re-scrape count once) with the round number and length from ``rounds``.
Rows missing either control time are not *valid* and are left out of every
rate, because the control-adjusted time bases cannot be computed for them.

Plan shape: the distinct step is a hash aggregate with map-side combine, so
a row repeated many times collapses before the shuffle; the join to
``rounds`` is an equi-join on ``rd_id`` chosen by adaptive execution; the
per-fighter sums are partial aggregates, so one very active fighter does not
pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONES = ["head", "body", "leg", "dist", "clinch", "ground"]

#: Own statistics of a round row, in table order.
OWN_STATS = (["kd"]
             + [f"sig_{z}_{m}" for z in ZONES for m in ("land", "att")]
             + ["total_strike_land", "total_strike_att", "takedown_land",
                "takedown_att", "sub_att", "reversals", "ctrl_time"])

#: The opponent's value of each own statistic, as stored on my row.
OPPONENT_OF = {"kd": "kd_taken"}
OPPONENT_OF.update({f"sig_{z}_land": f"sig_{z}_taken" for z in ZONES})
OPPONENT_OF.update({f"sig_{z}_att": f"sig_{z}_seen" for z in ZONES})
OPPONENT_OF.update({
    "total_strike_land": "total_strike_taken",
    "total_strike_att": "total_strike_seen",
    "takedown_land": "takedown_taken",
    "takedown_att": "takedown_seen",
    "sub_att": "sub_seen",
    "reversals": "reversals_taken",
    "ctrl_time": "ctrl_time_taken",
})

#: Opponent statistics in table order.
OPP_STATS = (["kd_taken"]
             + [f"sig_{z}_{m}" for z in ZONES for m in ("taken", "seen")]
             + ["total_strike_taken", "total_strike_seen", "takedown_taken",
                "takedown_seen", "sub_seen", "reversals_taken", "ctrl_time_taken"])

#: All 40 statistics of ``round_results`` in table order.
STATS = OWN_STATS + OPP_STATS
ROUND_RESULT_COLUMNS = ["rd_id", "fighter_id"] + STATS

#: Columns derived per round row.
DERIVED = ["total_sig_land", "total_sig_att", "total_sig_land_opp",
           "total_sig_att_opp"]
TIME_BASES = ["rd_length", "ctrl_plus_neutral", "neutral_time"]

#: Columns summed per fighter by ``career_totals``.
SUMMED = STATS + DERIVED + TIME_BASES


def fight_of_round(rd_id: Column) -> Column:
    """The fight id of a round id: the text before its last ``-`` (NULL without one)."""
    last = F.substring_index(rd_id, "-", -1)
    n = F.length(rd_id) - F.length(last) - 1
    return F.when(n > 0, rd_id.substr(F.lit(1), n))


def distinct_round_results(round_results: DataFrame) -> DataFrame:
    """Distinct ``round_results`` rows: re-scraped copies count once."""
    return round_results.select(*ROUND_RESULT_COLUMNS).dropDuplicates()


def round_rows(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Valid round rows with round number, length and the derived columns.

    ``total_sig_*`` add head, body and leg; ``ctrl_plus_neutral`` is the round
    length less the opponent's control time, and ``neutral_time`` further
    removes my own control time.
    """
    valid = (round_results.select(*ROUND_RESULT_COLUMNS)
             .where(F.col("ctrl_time").isNotNull() & F.col("ctrl_time_taken").isNotNull())
             .dropDuplicates())
    rows = valid.join(rounds.select("rd_id", "rd_num", "rd_length"), "rd_id", "left")

    def zsum(suffix: str) -> Column:
        return (F.col(f"sig_head_{suffix}") + F.col(f"sig_body_{suffix}")
                + F.col(f"sig_leg_{suffix}"))

    cpn = F.col("rd_length") - F.col("ctrl_time_taken")
    return rows.withColumns({
        "total_sig_land": zsum("land"),
        "total_sig_att": zsum("att"),
        "total_sig_land_opp": zsum("taken"),
        "total_sig_att_opp": zsum("seen"),
        "ctrl_plus_neutral": cpn,
        "neutral_time": cpn - F.col("ctrl_time"),
    })


def derive_round_columns(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per valid round row: significant-strike totals by target and the time bases."""
    return round_rows(round_results, rounds).select(
        "rd_id", "fighter_id", "rd_num", *DERIVED, *TIME_BASES)


def _sums(cols: list[str]) -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def career_totals_from_rows(rows: DataFrame) -> DataFrame:
    """Per fighter: number of valid rounds and the sum of every statistic."""
    return rows.groupBy("fighter_id").agg(
        F.count(F.lit(1)).alias("n_rounds"), *_sums(SUMMED))


def career_totals(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Sum every round statistic per fighter over all valid rounds, and count them."""
    return career_totals_from_rows(round_rows(round_results, rounds))


def totals_by_round(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """The career sums split by round number (rows without a round number drop)."""
    rows = round_rows(round_results, rounds).where(F.col("rd_num").isNotNull())
    return rows.groupBy("fighter_id", "rd_num").agg(
        F.count(F.lit(1)).alias("n_rounds"), *_sums(SUMMED))


def rate_per_minute(num: str, den: str) -> Column:
    return F.try_divide(F.col(num), F.col(den)) * F.lit(60.0)


#: (output name, summed statistic, time base) of the 14 per-minute rates.
PER_MINUTE = [
    ("kd_per_min", "kd", "ctrl_plus_neutral"),
    ("kd_taken_per_min", "kd_taken", "ctrl_plus_neutral"),
    ("sig_land_per_min", "total_sig_land", "ctrl_plus_neutral"),
    ("sig_att_per_min", "total_sig_att", "ctrl_plus_neutral"),
    ("strike_land_per_min", "total_strike_land", "ctrl_plus_neutral"),
    ("strike_att_per_min", "total_strike_att", "ctrl_plus_neutral"),
    ("sig_absorbed_per_min", "total_sig_land_opp", "ctrl_plus_neutral"),
    ("strike_absorbed_per_min", "total_strike_taken", "ctrl_plus_neutral"),
    ("sub_att_per_min", "sub_att", "ctrl_plus_neutral"),
    ("takedown_att_per_min", "takedown_att", "neutral_time"),
    ("takedown_land_per_min", "takedown_land", "neutral_time"),
    ("takedown_absorbed_per_min", "takedown_taken", "neutral_time"),
    ("ctrl_time_per_min", "ctrl_time", "rd_length"),
    ("ctrl_time_opp_per_min", "ctrl_time_taken", "rd_length"),
]


def per_minute_rates_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select("fighter_id", *[rate_per_minute(s, t).alias(n) for n, s, t in PER_MINUTE])


def per_minute_rates(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Fourteen per-minute rates per fighter from career sums."""
    return per_minute_rates_from_totals(career_totals(round_results, rounds))


def _ratio_defs() -> list[tuple[str, str, str]]:
    defs = [("ctrl_time_ratio", "ctrl_time", "ctrl_time_taken"),
            ("takedown_perc", "takedown_land", "takedown_att"),
            ("opp_takedown_perc", "takedown_taken", "takedown_seen")]
    order = ["leg", "body", "head", "dist", "clinch", "ground"]
    defs += [(f"{z}_strike_rate", f"sig_{z}_att", "total_sig_att") for z in order]
    defs += [(f"{z}_strike_acc", f"sig_{z}_land", f"sig_{z}_att") for z in order]
    defs += [("sig_strike_acc", "total_sig_land", "total_sig_att"),
             ("opp_sig_strike_acc", "total_sig_land_opp", "total_sig_att_opp"),
             ("total_strike_acc", "total_strike_land", "total_strike_att"),
             ("opp_total_strike_acc", "total_strike_taken", "total_strike_seen"),
             ("kd_per_sig_strike", "kd", "total_sig_att"),
             ("kd_per_sig_head_strike", "kd", "sig_head_att"),
             ("opp_kd_per_sig_strike", "kd_taken", "total_sig_att_opp"),
             ("opp_kd_per_sig_head_strike", "kd_taken", "sig_head_seen")]
    return defs


#: (output name, numerator sum, denominator sum) of the 23 career ratios.
RATIOS = _ratio_defs()


def fight_ratios_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select("fighter_id", *[
        F.try_divide(F.col(n), F.col(d)).alias(name) for name, n, d in RATIOS])


def fight_ratios(round_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Twenty-three career ratios per fighter (ratios of sums, NULL on a zero denominator)."""
    return fight_ratios_from_totals(career_totals(round_results, rounds))


def distinct_fight_schedule(fights: DataFrame) -> DataFrame:
    """One (fight_id, rds_sched) per fight; re-scraped fight rows are identical."""
    return fights.select("fight_id", "rds_sched").distinct()


def pace_metrics(round_results: DataFrame, rounds: DataFrame, fights: DataFrame) -> DataFrame:
    """Late-versus-early ratios of control rate and significant-strike rate.

    Early rounds are 1-2 of a three-round fight and 1-3 otherwise.  Only
    fighters with rounds in both phases are returned.  One aggregate with
    conditional sums computes both phases in a single pass.
    """
    rows = (round_rows(round_results, rounds)
            .where(F.col("rd_num").isNotNull())
            .withColumn("fight_id", fight_of_round(F.col("rd_id")))
            .join(distinct_fight_schedule(fights), "fight_id", "inner"))
    early = F.when(F.col("rds_sched") == 3, F.col("rd_num") <= 2).otherwise(F.col("rd_num") <= 3)
    rows = rows.withColumn("early", early)

    def phase_sum(col: str, flag: bool) -> Column:
        return F.sum(F.when(F.col("early") == F.lit(flag), F.col(col)))

    agg = rows.groupBy("fighter_id").agg(
        F.count_if(F.col("early")).alias("n_early"),
        F.count_if(~F.col("early")).alias("n_late"),
        *[phase_sum(c, flag).alias(f"{c}_{'early' if flag else 'late'}")
          for c in ("rd_length", "ctrl_time", "total_sig_land") for flag in (True, False)])

    def rate(col: str, phase: str) -> Column:
        return F.try_divide(F.col(f"{col}_{phase}"), F.col(f"rd_length_{phase}"))

    return agg.where((F.col("n_early") > 0) & (F.col("n_late") > 0)).select(
        "fighter_id",
        F.try_divide(rate("ctrl_time", "late"), rate("ctrl_time", "early"))
        .alias("control_rate_late_vs_early"),
        F.try_divide(rate("total_sig_land", "late"), rate("total_sig_land", "early"))
        .alias("sig_strike_rate_late_vs_early"))


def attach_round_context(round_results: DataFrame, rounds: DataFrame,
                         fights: DataFrame) -> DataFrame:
    """Every distinct round statistics row with its fight, round number, length and schedule."""
    keys = round_results.select("rd_id", "fighter_id").dropDuplicates()
    with_round = keys.join(rounds.select("rd_id", "rd_num", "rd_length"), "rd_id", "left")
    with_fight = with_round.withColumn("fight_id", fight_of_round(F.col("rd_id")))
    return (with_fight.join(distinct_fight_schedule(fights), "fight_id", "left")
            .select("rd_id", "fighter_id", "fight_id", "rd_num", "rd_length", "rds_sched"))


def mirror_opponent_stats(round_results: DataFrame) -> DataFrame:
    """Give each round row its opponent's statistics as the ``*_taken``/``*_seen`` columns.

    Instead of a self-join, which would pair every row of a round with every
    other, one aggregate per round keeps the number of rows and, per
    statistic, the sum and the count of non-NULL values.  In a round with
    exactly two fighters the opponent's value is then the sum less my own
    (or the sum itself when mine is NULL), and NULL when the opponent's is
    NULL.  The aggregate is a hash aggregate of fixed-width buffers, partial
    before the shuffle, and has one row per round, so the join back on
    ``rd_id`` stays skew-safe under adaptive execution.
    """
    rows = round_results.select("rd_id", "fighter_id", *OWN_STATS).dropDuplicates()
    per_round = rows.groupBy("rd_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{c}") for c in OWN_STATS],
        *[F.count(c).alias(f"_c_{c}") for c in OWN_STATS])
    joined = rows.join(per_round, "rd_id")
    own_of = {opp: own for own, opp in OPPONENT_OF.items()}

    def other(c: str) -> Column:
        mine, total, known = F.col(c), F.col(f"_s_{c}"), F.col(f"_c_{c}")
        value = (F.when(mine.isNull() & (known == 1), total)
                 .when(mine.isNotNull() & (known == 2), total - mine))
        return F.when(F.col("_n") == 2, value).cast("int")

    return joined.select("rd_id", "fighter_id", *[other(own_of[o]).alias(o) for o in OPP_STATS])


# The results of the jobs above stated in SQL (DuckDB dialect) over the raw
# tables; the tests compare each job with its statement.

_Z = ", ".join(ROUND_RESULT_COLUMNS)

ROUND_ROWS_CTE = f"""
valid AS (
  SELECT DISTINCT {_Z} FROM round_results
  WHERE ctrl_time IS NOT NULL AND ctrl_time_taken IS NOT NULL),
round_rows AS (
  SELECT v.*, r.rd_num, r.rd_length,
    v.sig_head_land + v.sig_body_land + v.sig_leg_land AS total_sig_land,
    v.sig_head_att + v.sig_body_att + v.sig_leg_att AS total_sig_att,
    v.sig_head_taken + v.sig_body_taken + v.sig_leg_taken AS total_sig_land_opp,
    v.sig_head_seen + v.sig_body_seen + v.sig_leg_seen AS total_sig_att_opp,
    r.rd_length - v.ctrl_time_taken AS ctrl_plus_neutral,
    r.rd_length - v.ctrl_time_taken - v.ctrl_time AS neutral_time
  FROM valid v LEFT JOIN rounds r ON v.rd_id = r.rd_id)"""

_SUMS_SQL = ",\n  ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in SUMMED)

DERIVE_ROUND_COLUMNS_SQL = f"""
WITH {ROUND_ROWS_CTE}
SELECT rd_id, fighter_id, rd_num, total_sig_land, total_sig_att, total_sig_land_opp,
  total_sig_att_opp, rd_length, ctrl_plus_neutral, neutral_time
FROM round_rows"""

CAREER_TOTALS_SQL = f"""
WITH {ROUND_ROWS_CTE}
SELECT fighter_id, CAST(count(*) AS BIGINT) AS n_rounds,
  {_SUMS_SQL}
FROM round_rows GROUP BY fighter_id"""

TOTALS_BY_ROUND_SQL = f"""
WITH {ROUND_ROWS_CTE}
SELECT fighter_id, rd_num, CAST(count(*) AS BIGINT) AS n_rounds,
  {_SUMS_SQL}
FROM round_rows WHERE rd_num IS NOT NULL GROUP BY fighter_id, rd_num"""

CAREER_CTE = f"""{ROUND_ROWS_CTE},
career AS (
  SELECT fighter_id, count(*) AS n_rounds,
  {_SUMS_SQL}
  FROM round_rows GROUP BY fighter_id)"""

RATE_SQL_COLUMNS = ",\n  ".join(
    f"CAST({s} AS DOUBLE) / NULLIF({t}, 0) * 60 AS {n}" for n, s, t in PER_MINUTE)
RATIO_SQL_COLUMNS = ",\n  ".join(
    f"CAST({a} AS DOUBLE) / NULLIF({b}, 0) AS {n}" for n, a, b in RATIOS)

PER_MINUTE_RATES_SQL = f"""
WITH {CAREER_CTE}
SELECT fighter_id,
  {RATE_SQL_COLUMNS}
FROM career"""

FIGHT_RATIOS_SQL = f"""
WITH {CAREER_CTE}
SELECT fighter_id,
  {RATIO_SQL_COLUMNS}
FROM career"""

PACE_METRICS_SQL = f"""
WITH {ROUND_ROWS_CTE},
f AS (SELECT fight_id, any_value(rds_sched) AS rds_sched FROM fights GROUP BY fight_id),
p AS (
  SELECT x.fighter_id, x.rd_length, x.ctrl_time, x.total_sig_land,
    CASE WHEN f.rds_sched = 3 THEN x.rd_num <= 2 ELSE x.rd_num <= 3 END AS early
  FROM round_rows x
  JOIN f ON f.fight_id = NULLIF(regexp_extract(x.rd_id, '^(.*)-[^-]*$', 1), '')
  WHERE x.rd_num IS NOT NULL),
g AS (
  SELECT fighter_id,
    count(*) FILTER (WHERE early) AS n_early, count(*) FILTER (WHERE NOT early) AS n_late,
    sum(rd_length) FILTER (WHERE early) AS len_e, sum(rd_length) FILTER (WHERE NOT early) AS len_l,
    sum(ctrl_time) FILTER (WHERE early) AS ctrl_e, sum(ctrl_time) FILTER (WHERE NOT early) AS ctrl_l,
    sum(total_sig_land) FILTER (WHERE early) AS sig_e, sum(total_sig_land) FILTER (WHERE NOT early) AS sig_l
  FROM p GROUP BY fighter_id)
SELECT fighter_id,
  (CAST(ctrl_l AS DOUBLE) / NULLIF(len_l, 0)) / NULLIF(CAST(ctrl_e AS DOUBLE) / NULLIF(len_e, 0), 0)
    AS control_rate_late_vs_early,
  (CAST(sig_l AS DOUBLE) / NULLIF(len_l, 0)) / NULLIF(CAST(sig_e AS DOUBLE) / NULLIF(len_e, 0), 0)
    AS sig_strike_rate_late_vs_early
FROM g WHERE n_early > 0 AND n_late > 0"""

ATTACH_ROUND_CONTEXT_SQL = """
WITH k AS (SELECT DISTINCT rd_id, fighter_id FROM round_results),
f AS (SELECT fight_id, any_value(rds_sched) AS rds_sched FROM fights GROUP BY fight_id)
SELECT k.rd_id, k.fighter_id,
  NULLIF(regexp_extract(k.rd_id, '^(.*)-[^-]*$', 1), '') AS fight_id,
  r.rd_num, r.rd_length, f.rds_sched
FROM k LEFT JOIN rounds r ON r.rd_id = k.rd_id
LEFT JOIN f ON f.fight_id = NULLIF(regexp_extract(k.rd_id, '^(.*)-[^-]*$', 1), '')"""

_OWN_OF = {opp: own for own, opp in OPPONENT_OF.items()}
_MIRROR_SQL = ",\n  ".join(
    f"CASE WHEN n.n = 2 THEN o.{_OWN_OF[opp]} END AS {opp}" for opp in OPP_STATS)
_OWN_SQL = ", ".join(["rd_id", "fighter_id"] + OWN_STATS)

MIRROR_OPPONENT_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT {_OWN_SQL} FROM round_results),
n AS (SELECT rd_id, count(DISTINCT fighter_id) AS n FROM d GROUP BY rd_id)
SELECT d.rd_id, d.fighter_id,
  {_MIRROR_SQL}
FROM d JOIN n ON n.rd_id = d.rd_id
LEFT JOIN d o ON o.rd_id = d.rd_id AND o.fighter_id <> d.fighter_id AND n.n = 2"""
