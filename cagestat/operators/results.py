"""Fight outcomes per fighter: corners, result classes, counts and finish rates.

Every job starts from the distinct fights (a re-scraped fight appears as
identical copies) and produces both corners from one scan with
``explode(array(...))`` rather than a union of two scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Method texts grouped into the result classes used by all outcome features.
DECISION_METHODS = ["Decision - Unanimous", "Decision - Split", "Decision - Majority"]
TKO_METHODS = ["KO/TKO", "TKO - Doctor's Stoppage", "Could Not Continue"]
SUB_METHODS = ["Submission"]
EXCLUDED_METHODS = ["Overturned", "Other", "DQ"]

RESULTS = ["win", "loss", "draw"]
CLASSES = ["decision", "tko", "sub"]


def method_class(method: Column) -> Column:
    """decision / tko / sub / exclude for the known methods; other text passes through."""
    return (F.when(method.isin(DECISION_METHODS), F.lit("decision"))
            .when(method.isin(TKO_METHODS), F.lit("tko"))
            .when(method.isin(SUB_METHODS), F.lit("sub"))
            .when(method.isin(EXCLUDED_METHODS), F.lit("exclude"))
            .otherwise(method))


def distinct_fights(fights: DataFrame, *cols: str) -> DataFrame:
    """One row per fight id with the requested columns.

    Re-scraped fight rows are identical copies, so a hash ``distinct`` over
    the projected columns (partially aggregated before the shuffle) gives one
    row per fight without a sort-based ``first()``.
    """
    cols = cols or ("fight_id", "event_id", "weightclass", "method", "fighter_1_id",
                    "fighter_2_id", "winner_id", "rds_sched", "rd_ended", "end_time")
    return fights.select(*cols).distinct()


def fights_by_fighter(fights: DataFrame) -> DataFrame:
    """One row per fighter per fight: corner 1 and corner 2 with the opponent."""
    base = distinct_fights(fights, "fight_id", "fighter_1_id", "fighter_2_id",
                           "method", "winner_id")
    corners = F.explode(F.array(
        F.struct(F.lit(1).alias("corner"), F.col("fighter_1_id").alias("fighter_id"),
                 F.col("fighter_2_id").alias("opponent_id")),
        F.struct(F.lit(2).alias("corner"), F.col("fighter_2_id").alias("fighter_id"),
                 F.col("fighter_1_id").alias("opponent_id")))).alias("c")
    return (base.select("fight_id", "method", "winner_id", corners)
            .select("fight_id", "c.corner", "c.fighter_id", "c.opponent_id",
                    "method", "winner_id"))


def classify_results(fights: DataFrame) -> DataFrame:
    """Each fighter's fight labelled win/loss/draw with its method class.

    No contests and excluded methods are dropped.
    """
    rows = fights_by_fighter(fights)
    result = (F.when(F.col("fighter_id") == F.col("winner_id"), F.lit("win"))
              .when(F.col("winner_id") == "Draw", F.lit("draw"))
              .when(F.col("winner_id") == "NC", F.lit("no contest"))
              .otherwise(F.lit("loss")))
    labelled = rows.select("fight_id", "fighter_id",
                           method_class(F.col("method")).alias("method_class"),
                           result.alias("result"))
    kept = labelled.where((F.col("result") != "no contest")
                          & (F.col("method_class") != "exclude"))
    return kept.withColumn("result_method",
                           F.concat(F.col("result"), F.lit(" - "), F.col("method_class")))


def _result_summary(fights: DataFrame) -> DataFrame:
    """Per fighter: kept fights and the nine result x class counts, in one aggregate."""
    rows = classify_results(fights)
    counts = [F.count_if((F.col("result") == r) & (F.col("method_class") == c))
              .alias(f"{r}_{c}") for r in RESULTS for c in CLASSES]
    return rows.groupBy("fighter_id").agg(F.count(F.lit(1)).alias("num_fights"), *counts)


def result_counts(fights: DataFrame) -> DataFrame:
    """Zero-filled counts of each fighter's kept fights by result and method class."""
    return _result_summary(fights).select(
        "fighter_id", *[f"{r}_{c}" for r in RESULTS for c in CLASSES])


def finish_rates(fights: DataFrame) -> DataFrame:
    """Counted fights and the win and loss rates by method, plus finish rates."""
    s = _result_summary(fights)
    n = F.col("num_fights")
    wins = F.col("win_decision") + F.col("win_tko") + F.col("win_sub")
    losses = F.col("loss_decision") + F.col("loss_tko") + F.col("loss_sub")
    short = {"tko": "tko", "sub": "sub", "decision": "dec"}
    cols = [F.col("fighter_id"), n]
    cols += [F.try_divide(F.col(f"win_{c}"), n).alias(f"{short[c]}_win_per_fight")
             for c in ("tko", "sub", "decision")]
    cols += [F.try_divide(F.col(f"win_{c}"), wins).alias(f"{short[c]}_win_per_win")
             for c in ("tko", "sub", "decision")]
    cols += [F.try_divide(F.col(f"loss_{c}"), n).alias(f"{short[c]}_loss_per_fight")
             for c in ("tko", "sub", "decision")]
    cols += [F.try_divide(F.col(f"loss_{c}"), losses).alias(f"{short[c]}_loss_per_loss")
             for c in ("tko", "sub", "decision")]
    cols += [F.try_divide(F.col("win_tko") + F.col("win_sub"), n).alias("finish_rate"),
             F.try_divide(F.col("loss_tko") + F.col("loss_sub"), n).alias("opp_finish_rate")]
    return s.select(*cols)


def most_active_fighters(fights: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fighters with the most counted fights (ties: smaller id first)."""
    top = (finish_rates(fights).select("fighter_id", "num_fights")
           .orderBy(F.desc("num_fights"), F.asc("fighter_id")).limit(n))
    order = Window.orderBy(F.desc("num_fights"), F.asc("fighter_id"))
    return top.select(F.row_number().over(order).alias("rank"), "fighter_id", "num_fights")


def event_card_summary(fight_events: DataFrame, fights: DataFrame) -> DataFrame:
    """Per event: fights, decisions, stoppages, submissions, excluded, title and five-round fights."""
    f = distinct_fights(fights, "fight_id", "event_id", "weightclass", "method", "rds_sched")
    cls = method_class(F.col("method"))
    per_event = f.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_fights"),
        F.count_if(cls == "decision").alias("n_decision"),
        F.count_if(cls == "tko").alias("n_tko"),
        F.count_if(cls == "sub").alias("n_sub"),
        F.count_if(cls == "exclude").alias("n_exclude"),
        F.count_if(F.col("weightclass").contains("Title")).alias("n_title"),
        F.count_if(F.col("rds_sched") == 5).alias("n_five_round"))
    counts = ["n_fights", "n_decision", "n_tko", "n_sub", "n_exclude", "n_title", "n_five_round"]
    return (fight_events.select("event_id", "event_date")
            .join(per_event, "event_id", "left")
            .select("event_id", "event_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def fighter_record_reconcile(bios: DataFrame, fights: DataFrame) -> DataFrame:
    """Page record (wins, losses, draws) against the counts from the fight table.

    ``bios`` is the typed fighter table (``normalize_fighter_bios``).
    """
    rows = fights_by_fighter(fights)
    counted = rows.groupBy("fighter_id").agg(
        F.count_if(F.col("winner_id") == F.col("fighter_id")).alias("c_wins"),
        F.count_if(F.col("winner_id") == F.col("opponent_id")).alias("c_losses"),
        F.count_if(F.col("winner_id") == "Draw").alias("c_draws"),
        F.count_if(F.col("winner_id") == "NC").alias("c_nc"))
    joined = bios.select("fighter_id", "wins", "losses", "draws").join(counted, "fighter_id", "left")
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("bigint") for k in ("c_wins", "c_losses", "c_draws", "c_nc")}
    matches = ((F.col("wins") == c["c_wins"]) & (F.col("losses") == c["c_losses"])
               & (F.col("draws") == c["c_draws"]))
    return joined.select("fighter_id", "wins", "losses", "draws",
                         *[v.alias(k) for k, v in c.items()],
                         F.coalesce(matches, F.lit(False)).alias("matches"))


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

DISTINCT_FIGHTS_CTE = """
df AS (SELECT fight_id, any_value(event_id) AS event_id, any_value(weightclass) AS weightclass,
  any_value(method) AS method, any_value(fighter_1_id) AS fighter_1_id,
  any_value(fighter_2_id) AS fighter_2_id, any_value(winner_id) AS winner_id,
  any_value(rds_sched) AS rds_sched FROM fights GROUP BY fight_id)"""

FIGHTS_BY_FIGHTER_SQL = f"""
WITH {DISTINCT_FIGHTS_CTE}
SELECT fight_id, 1 AS corner, fighter_1_id AS fighter_id, fighter_2_id AS opponent_id, method, winner_id FROM df
UNION ALL
SELECT fight_id, 2 AS corner, fighter_2_id, fighter_1_id, method, winner_id FROM df"""

CLASSIFIED_CTE = f"""{DISTINCT_FIGHTS_CTE},
fb AS (
  SELECT fight_id, fighter_1_id AS fighter_id, method, winner_id FROM df
  UNION ALL SELECT fight_id, fighter_2_id, method, winner_id FROM df),
lab AS (
  SELECT fight_id, fighter_id,
    CASE WHEN method IN ('Decision - Unanimous', 'Decision - Split', 'Decision - Majority') THEN 'decision'
         WHEN method IN ('KO/TKO', 'TKO - Doctor''s Stoppage', 'Could Not Continue') THEN 'tko'
         WHEN method = 'Submission' THEN 'sub'
         WHEN method IN ('Overturned', 'Other', 'DQ') THEN 'exclude'
         ELSE method END AS method_class,
    CASE WHEN fighter_id = winner_id THEN 'win' WHEN winner_id = 'Draw' THEN 'draw'
         WHEN winner_id = 'NC' THEN 'no contest' ELSE 'loss' END AS result
  FROM fb),
kept AS (SELECT * FROM lab WHERE result <> 'no contest' AND method_class <> 'exclude'),
counts AS (
  SELECT fighter_id, count(*) AS num_fights,
    {", ".join(f"count(*) FILTER (WHERE result = '{r}' AND method_class = '{c}') AS {r}_{c}"
               for r in RESULTS for c in CLASSES)}
  FROM kept GROUP BY fighter_id)"""

CLASSIFY_RESULTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT fight_id, fighter_id, method_class, result, result || ' - ' || method_class AS result_method
FROM kept"""

RESULT_COUNTS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT fighter_id, {", ".join(f"CAST({r}_{c} AS BIGINT) AS {r}_{c}" for r in RESULTS for c in CLASSES)}
FROM counts"""

FINISH_RATES_CTE = f"""{CLASSIFIED_CTE},
finish AS (
  SELECT fighter_id, CAST(num_fights AS BIGINT) AS num_fights,
    CAST(win_tko AS DOUBLE) / NULLIF(num_fights, 0) AS tko_win_per_fight,
    CAST(win_sub AS DOUBLE) / NULLIF(num_fights, 0) AS sub_win_per_fight,
    CAST(win_decision AS DOUBLE) / NULLIF(num_fights, 0) AS dec_win_per_fight,
    CAST(win_tko AS DOUBLE) / NULLIF(win_decision + win_tko + win_sub, 0) AS tko_win_per_win,
    CAST(win_sub AS DOUBLE) / NULLIF(win_decision + win_tko + win_sub, 0) AS sub_win_per_win,
    CAST(win_decision AS DOUBLE) / NULLIF(win_decision + win_tko + win_sub, 0) AS dec_win_per_win,
    CAST(loss_tko AS DOUBLE) / NULLIF(num_fights, 0) AS tko_loss_per_fight,
    CAST(loss_sub AS DOUBLE) / NULLIF(num_fights, 0) AS sub_loss_per_fight,
    CAST(loss_decision AS DOUBLE) / NULLIF(num_fights, 0) AS dec_loss_per_fight,
    CAST(loss_tko AS DOUBLE) / NULLIF(loss_decision + loss_tko + loss_sub, 0) AS tko_loss_per_loss,
    CAST(loss_sub AS DOUBLE) / NULLIF(loss_decision + loss_tko + loss_sub, 0) AS sub_loss_per_loss,
    CAST(loss_decision AS DOUBLE) / NULLIF(loss_decision + loss_tko + loss_sub, 0) AS dec_loss_per_loss,
    CAST(win_tko + win_sub AS DOUBLE) / NULLIF(num_fights, 0) AS finish_rate,
    CAST(loss_tko + loss_sub AS DOUBLE) / NULLIF(num_fights, 0) AS opp_finish_rate
  FROM counts)"""

FINISH_RATES_SQL = f"""
WITH {FINISH_RATES_CTE}
SELECT * FROM finish"""

MOST_ACTIVE_FIGHTERS_SQL = f"""
WITH {FINISH_RATES_CTE}
SELECT CAST(row_number() OVER (ORDER BY num_fights DESC, fighter_id) AS INTEGER) AS rank,
  fighter_id, num_fights
FROM finish ORDER BY num_fights DESC, fighter_id LIMIT 5"""

EVENT_CARD_SUMMARY_SQL = f"""
WITH {DISTINCT_FIGHTS_CTE},
c AS (
  SELECT event_id, count(*) AS n_fights,
    count(*) FILTER (WHERE method IN ('Decision - Unanimous', 'Decision - Split', 'Decision - Majority')) AS n_decision,
    count(*) FILTER (WHERE method IN ('KO/TKO', 'TKO - Doctor''s Stoppage', 'Could Not Continue')) AS n_tko,
    count(*) FILTER (WHERE method = 'Submission') AS n_sub,
    count(*) FILTER (WHERE method IN ('Overturned', 'Other', 'DQ')) AS n_exclude,
    count(*) FILTER (WHERE contains(weightclass, 'Title')) AS n_title,
    count(*) FILTER (WHERE rds_sched = 5) AS n_five_round
  FROM df GROUP BY event_id)
SELECT e.event_id, e.event_date,
  {", ".join(f"CAST(coalesce(c.{k}, 0) AS BIGINT) AS {k}" for k in
             ["n_fights", "n_decision", "n_tko", "n_sub", "n_exclude", "n_title", "n_five_round"])}
FROM fight_events e LEFT JOIN c ON c.event_id = e.event_id"""

FIGHTER_RECORD_RECONCILE_SQL = r"""
WITH b AS (
  SELECT fighter_id, string_split(trim(replace(record, 'Record:', '')), '-') AS parts FROM fighters),
p AS (SELECT *, list_transform(parts, lambda x: trim(regexp_replace(x, '\([^)]*\)', '', 'g'))) AS clean FROM b),
r AS (
  SELECT fighter_id, len(clean) = 3 AND list_bool_and(list_transform(clean, lambda x: regexp_matches(x, '^\d+$'))) AS ok,
    clean FROM p),
page AS (
  SELECT fighter_id, CASE WHEN ok THEN CAST(clean[1] AS INTEGER) ELSE 0 END AS wins,
    CASE WHEN ok THEN CAST(clean[2] AS INTEGER) ELSE 0 END AS losses,
    CASE WHEN ok THEN CAST(clean[3] AS INTEGER) ELSE 0 END AS draws FROM r),
df AS (SELECT DISTINCT fight_id, fighter_1_id, fighter_2_id, winner_id FROM fights),
c AS (
  SELECT fighter_1_id AS fighter_id, fighter_2_id AS opponent_id, winner_id FROM df
  UNION ALL SELECT fighter_2_id, fighter_1_id, winner_id FROM df),
counted AS (
  SELECT fighter_id, count(*) FILTER (WHERE winner_id = fighter_id) AS c_wins,
    count(*) FILTER (WHERE winner_id = opponent_id) AS c_losses,
    count(*) FILTER (WHERE winner_id = 'Draw') AS c_draws,
    count(*) FILTER (WHERE winner_id = 'NC') AS c_nc
  FROM c GROUP BY fighter_id)
SELECT p.fighter_id, p.wins, p.losses, p.draws,
  CAST(coalesce(c.c_wins, 0) AS BIGINT) AS c_wins, CAST(coalesce(c.c_losses, 0) AS BIGINT) AS c_losses,
  CAST(coalesce(c.c_draws, 0) AS BIGINT) AS c_draws, CAST(coalesce(c.c_nc, 0) AS BIGINT) AS c_nc,
  coalesce(p.wins = coalesce(c.c_wins, 0) AND p.losses = coalesce(c.c_losses, 0)
           AND p.draws = coalesce(c.c_draws, 0), false) AS matches
FROM page p LEFT JOIN counted c ON c.fighter_id = p.fighter_id"""

UPSERT_FIGHTS_SQL = """
SELECT DISTINCT fight_id, event_id, weightclass, method, fighter_1_id, fighter_2_id, winner_id,
  rds_sched, rd_ended, end_time FROM fights"""
