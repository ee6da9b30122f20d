"""The fighter feature table and the model inputs drawn from it.

``fighter_features`` joins three per-fighter tables (finish rates, per-minute
rates and ratios).  The two round-based ones come from the same career sums,
so the round statistics are scanned, cleaned and aggregated once; the joins
are between one-row-per-fighter tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.operators import results, rounds as rd

FINISH_COLUMNS = ["num_fights", "tko_win_per_fight", "sub_win_per_fight", "dec_win_per_fight",
                  "tko_win_per_win", "sub_win_per_win", "dec_win_per_win",
                  "tko_loss_per_fight", "sub_loss_per_fight", "dec_loss_per_fight",
                  "tko_loss_per_loss", "sub_loss_per_loss", "dec_loss_per_loss",
                  "finish_rate", "opp_finish_rate"]
RATE_COLUMNS = [name for name, _, _ in rd.PER_MINUTE]
RATIO_COLUMNS = [name for name, _, _ in rd.RATIOS]

#: The 52 numeric columns of the feature table, in order.
FEATURE_COLUMNS = FINISH_COLUMNS + RATE_COLUMNS + RATIO_COLUMNS

#: The fourteen clustering features, picked by hand from six groups, in model order.
MODEL_FEATURES = ["head_strike_rate", "dist_strike_rate", "sig_att_per_min",
                  "kd_per_sig_strike", "sig_strike_acc", "total_strike_acc",
                  "opp_kd_per_sig_strike", "opp_sig_strike_acc", "sig_absorbed_per_min",
                  "takedown_land_per_min", "ctrl_time_per_min", "sub_att_per_min",
                  "takedown_absorbed_per_min", "opp_takedown_perc"]


def fighter_features(round_results: DataFrame, rounds: DataFrame, fights: DataFrame,
                     min_fights: int = 10, min_rounds: int = 15) -> DataFrame:
    """Finish rates, per-minute rates and ratios of experienced fighters.

    A fighter is kept with at least ``min_fights`` counted fights and at least
    ``min_rounds`` valid rounds whose fight exists in ``fights``.
    """
    rows = rd.round_rows(round_results, rounds)
    fight_ids = fights.select("fight_id").distinct()
    known = (rows.select("fighter_id", rd.fight_of_round(F.col("rd_id")).alias("fight_id"))
             .join(fight_ids, "fight_id", "left_semi")
             .groupBy("fighter_id").agg(F.count(F.lit(1)).alias("_valid_rounds")))
    totals = rd.career_totals_from_rows(rows)
    per_fighter = totals.select(
        "fighter_id",
        *[rd.rate_per_minute(s, t).alias(n) for n, s, t in rd.PER_MINUTE],
        *[F.try_divide(F.col(n), F.col(d)).alias(name) for name, n, d in rd.RATIOS])
    finish = results.finish_rates(fights).where(F.col("num_fights") >= min_fights)
    eligible = known.where(F.col("_valid_rounds") >= min_rounds).select("fighter_id")
    return (finish.join(eligible, "fighter_id", "left_semi")
            .join(per_fighter, "fighter_id")
            .select("fighter_id", *FEATURE_COLUMNS))


def zero_fill(c: Column) -> Column:
    """NULL, NaN and infinities become 0.0."""
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def select_model_features(features: DataFrame) -> DataFrame:
    """The fourteen clustering features with missing or infinite values set to zero."""
    return features.select("fighter_id", *[zero_fill(F.col(c)).alias(c) for c in MODEL_FEATURES])


def feature_correlations(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every pair of feature columns, before any fill.

    Each pair uses the fighters where both values are present and finite.
    Every fighter row is expanded to one row per column pair (the pair list
    is fixed by the schema: 52 columns give 1,326 pairs, held as one array
    literal of index pairs so the expression stays small), then a grouped
    aggregate per pair takes the central moments with ``regr_count``,
    ``regr_sxx``, ``regr_syy`` and ``regr_sxy``; these skip rows with a NULL
    side and are numerically stable.  The aggregate is partial before the
    shuffle, so each task sends at most one row per pair.
    """
    cols = sorted(columns or FEATURE_COLUMNS)

    def finite(c: str) -> Column:
        d = F.col(c).cast("double")
        return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)

    values = features.select(F.array(*[finite(c) for c in cols]).alias("v"))
    pairs = F.lit([[i, j] for i in range(len(cols)) for j in range(i + 1, len(cols))])
    expanded = values.select("v", F.explode(pairs).alias("p")).select(
        F.get(F.col("p"), 0).alias("i"), F.get(F.col("p"), 1).alias("j"),
        F.get(F.col("v"), F.get(F.col("p"), 0)).alias("x"),
        F.get(F.col("v"), F.get(F.col("p"), 1)).alias("y"))
    names = F.lit(cols)
    moments = expanded.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")).select(
        F.get(names, F.col("i")).alias("feature_a"), F.get(names, F.col("j")).alias("feature_b"),
        "n", "sxx", "syy", "sxy")
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))
    return moments.select("feature_a", "feature_b", n.cast("bigint").alias("n"), r.alias("r"))


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

FIGHTER_FEATURES_CTE = f"""{rd.CAREER_CTE},
{results.FINISH_RATES_CTE.strip()},
vr AS (
  SELECT fighter_id, count(*) AS n FROM round_rows
  WHERE NULLIF(regexp_extract(rd_id, '^(.*)-[^-]*$', 1), '') IN (SELECT fight_id FROM fights)
  GROUP BY fighter_id),
features AS (
  SELECT finish.*,
    {rd.RATE_SQL_COLUMNS},
    {rd.RATIO_SQL_COLUMNS}
  FROM finish JOIN career c ON c.fighter_id = finish.fighter_id
  JOIN vr ON vr.fighter_id = finish.fighter_id
  WHERE finish.num_fights >= 10 AND vr.n >= 15)"""

FIGHTER_FEATURES_SQL = f"""
WITH {FIGHTER_FEATURES_CTE}
SELECT * FROM features"""

SELECT_MODEL_FEATURES_SQL = f"""
WITH {FIGHTER_FEATURES_CTE}
SELECT fighter_id,
  {", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END AS {c}"
             for c in MODEL_FEATURES)}
FROM features"""
