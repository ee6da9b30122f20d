"""Judges' scorecards: validation, valid cards, decision types and agreement.

A fight's judge tables are few (three, sometimes two or four), but the jobs
never sort all of a fight's tables in one place: of the "first three tables"
each task keeps its own three before the shuffle, and per-round comparisons
are grouped by (fight, round).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INT = r"^[+-]?\d+$"


def _is_int(c: Column) -> Column:
    return F.coalesce(F.trim(c).rlike(_INT), F.lit(False))


def _as_int(c: Column) -> Column:
    return F.when(_is_int(c), F.trim(c).try_cast("int"))


def first_tables(judge_cards: DataFrame, first: int = 3) -> DataFrame:
    """The first ``first`` distinct tables of each fight that has as many, with their ``position``.

    Each task keeps no more than ``first`` tables of a fight before these are
    put together, so a fight of any size stays small.
    """
    fight = Window.partitionBy("fight_url")
    placed = judge_cards.distinct().withColumn("position", F.dense_rank().over(fight.orderBy("table_no"))).where(F.col("position") <= first)
    return placed.withColumn("_last", F.max("position").over(fight)).where(F.col("_last") == first).drop("_last")


def ranked_tables(judge_cards: DataFrame, first: int = 3) -> DataFrame:
    """All distinct tables with their position in the fight and its number of tables.

    Positions beyond ``first`` are reported as ``first + 1``; the table numbers
    at the others come from the few that each task keeps of a fight.
    """
    cards = judge_cards.distinct()
    pairs = cards.select("fight_url", "table_no").distinct()
    place = F.row_number().over(Window.partitionBy("fight_url").orderBy("table_no"))
    early = pairs.withColumn("position", place).where(F.col("position") <= first)
    counts = pairs.groupBy("fight_url").agg(F.count(F.lit(1)).alias("n_tables"))
    return cards.join(early, ["fight_url", "table_no"], "left").join(counts, "fight_url").withColumn(
        "position", F.coalesce("position", F.lit(first + 1)))


def filter_valid_scorecards(judge_cards: DataFrame) -> DataFrame:
    """Valid judge cards: fights with 3+ tables, first three tables, named judges, integer scores.

    A table without a judge is skipped but keeps its number, so ``judge_no``
    can have gaps.  Round entries keep only integer scores; totals are kept
    when both are integers.
    """
    named = F.trim(F.coalesce(F.col("judge_name"), F.lit(""))) != ""
    kept = first_tables(judge_cards).where(named)
    rounds = F.transform(
        F.filter("rounds", lambda r: _is_int(r["fighter1"]) & _is_int(r["fighter2"])),
        lambda r: F.struct(r["round"].alias("round"), _as_int(r["fighter1"]).alias("fighter1"),
                           _as_int(r["fighter2"]).alias("fighter2")))
    both = _is_int(F.col("total_fighter1")) & _is_int(F.col("total_fighter2"))
    return kept.select(
        "event_url", "fight_url", F.col("position").cast("int").alias("judge_no"), "judge_name",
        "fighter1", "fighter2", rounds.alias("rounds"),
        F.when(both, _as_int(F.col("total_fighter1"))).alias("total_fighter1"),
        F.when(both, _as_int(F.col("total_fighter2"))).alias("total_fighter2"))


def distinct_decision_links(judge_cards: DataFrame) -> DataFrame:
    """The distinct decision page links of each scorecard event."""
    return judge_cards.select("event_url", "fight_url").distinct()


def _pick(a: Column, b: Column, first: str, second: str) -> Column:
    return F.when(a > b, F.lit(first)).when(a < b, F.lit(second)).otherwise(F.lit("even"))


def decision_type_from_cards(valid: DataFrame) -> DataFrame:
    """Unanimous, split or majority decision, or draw, from three valid judges' totals."""
    per_judge = valid.where(F.col("judge_no").between(1, 3)
                            & F.col("total_fighter1").isNotNull()).select(
        "fight_url", "judge_no",
        _pick(F.col("total_fighter1"), F.col("total_fighter2"), "fighter1", "fighter2").alias("pick"))
    agg = per_judge.groupBy("fight_url").agg(
        F.count_distinct("judge_no").alias("judges"),
        F.count_if(F.col("pick") == "fighter1").alias("f1"),
        F.count_if(F.col("pick") == "fighter2").alias("f2"),
        F.count_if(F.col("pick") == "even").alias("ev"))
    f1, f2, ev = F.col("f1"), F.col("f2"), F.col("ev")
    kind = (F.when((f1 == 3) | (f2 == 3), F.lit("unanimous"))
            .when(((f1 == 2) & (f2 == 1)) | ((f2 == 2) & (f1 == 1)), F.lit("split"))
            .when(((f1 == 2) | (f2 == 2)) & (ev == 1), F.lit("majority"))
            .otherwise(F.lit("draw")))
    side = F.when(kind == "draw", F.lit(None).cast("string")).when(f1 > f2, F.lit("fighter1")) \
        .otherwise(F.lit("fighter2"))
    return agg.where(F.col("judges") == 3).select("fight_url", kind.alias("kind"),
                                                  side.alias("winner_side"))


def judge_agreement(valid: DataFrame) -> DataFrame:
    """How often each judge's round pick agrees with the majority of the three judges."""
    scores = valid.where(F.col("judge_no").between(1, 3)).select(
        "fight_url", "judge_no", "judge_name", F.explode("rounds").alias("r"))
    picks = scores.select("fight_url", "judge_no", "judge_name", F.col("r.round").alias("round"),
                          _pick(F.col("r.fighter1"), F.col("r.fighter2"),
                                "fighter1", "fighter2").alias("pick"))
    per_round = picks.groupBy("fight_url", "round").agg(
        F.count_distinct("judge_no").alias("judges"),
        F.count_if(F.col("pick") == "fighter1").alias("n1"),
        F.count_if(F.col("pick") == "fighter2").alias("n2"),
        F.count_if(F.col("pick") == "even").alias("ne"))
    majority = (F.when(F.col("n1") >= 2, F.lit("fighter1")).when(F.col("n2") >= 2, F.lit("fighter2"))
                .when(F.col("ne") >= 2, F.lit("even")))
    counted = per_round.where(F.col("judges") == 3) \
        .select("fight_url", "round", majority.alias("majority")).where(F.col("majority").isNotNull())
    joined = picks.join(counted, ["fight_url", "round"])
    return joined.groupBy("judge_name").agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.count_if(F.col("pick") == F.col("majority")).alias("n_agree")).select(
        "judge_name", "n_rounds", "n_agree",
        (F.col("n_agree") / F.col("n_rounds")).alias("agree_share"))


def judge_consistency_by_event(decision_events: DataFrame, valid: DataFrame) -> DataFrame:
    """Per scorecard event, how often all three judges pick the same side of a round.

    A round counts if all three judges scored it; a judge's repeated round
    counts once, by its first entry.  Events without counted rounds have NULL shares.
    """
    scores = valid.select("event_url", "fight_url", "judge_no", F.posexplode("rounds").alias("at", "r"))
    pick = _pick(F.col("r.fighter1"), F.col("r.fighter2"), "fighter1", "fighter2")
    picks = scores.groupBy("event_url", "fight_url", F.col("r.round").alias("round"), "judge_no").agg(
        F.min_by(pick, "at").alias("pick"))
    rounds = picks.groupBy("event_url", "fight_url", "round").agg(
        F.count("*").alias("judges"), (F.min("pick") == F.max("pick")).alias("agreed")).where("judges = 3")
    fights = rounds.groupBy("event_url", "fight_url").agg(
        F.count("*").alias("n"), F.count_if("agreed").alias("n_agreed"))
    events = fights.groupBy("event_url").agg(
        F.sum("n").alias("n_rounds"), F.sum("n_agreed").alias("n_agreed_rounds"), F.count("*").alias("n_fights"),
        F.count_if(F.col("n") == F.col("n_agreed")).alias("n_agreed_fights"))
    counted = decision_events.select("event_url", "event_name").join(events, "event_url", "left").fillna(0)
    return counted.select("event_url", "event_name", "n_rounds", "n_agreed_rounds",
                          F.try_divide("n_agreed_rounds", "n_rounds").alias("round_share"), "n_fights", "n_agreed_fights",
                          F.try_divide("n_agreed_fights", "n_fights").alias("fight_share"))


def validate_judge_cards(judge_cards: DataFrame) -> DataFrame:
    """The rules each judge table breaks: one row per (fight, table, rule)."""
    t = ranked_tables(judge_cards)
    blank = F.trim(F.coalesce(F.col("judge_name"), F.lit(""))) == ""
    scores_ok = F.forall("rounds", lambda r: _is_int(r["fighter1"]) & _is_int(r["fighter2"]))
    totals_ok = _is_int(F.col("total_fighter1")) & _is_int(F.col("total_fighter2"))
    sum1 = F.aggregate("rounds", F.lit(0).cast("bigint"), lambda acc, r: acc + _as_int(r["fighter1"]))
    sum2 = F.aggregate("rounds", F.lit(0).cast("bigint"), lambda acc, r: acc + _as_int(r["fighter2"]))
    mismatch = scores_ok & totals_ok & ((sum1 != _as_int(F.col("total_fighter1")))
                                        | (sum2 != _as_int(F.col("total_fighter2"))))
    rules = F.array(
        F.when(F.col("n_tables") < 3, F.lit("few_tables")),
        F.when(F.col("position") > 3, F.lit("extra_table")),
        F.when(blank, F.lit("no_judge")),
        F.when(~F.coalesce(scores_ok, F.lit(False)), F.lit("bad_score")),
        F.when(~totals_ok, F.lit("bad_total")),
        F.when(F.coalesce(mismatch, F.lit(False)), F.lit("total_mismatch")))
    broken = t.select("fight_url", "table_no", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return broken.distinct()


def quarantine_judge_cards(judge_cards: DataFrame, broken: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split judge tables into valid ones and broken ones with their rules.

    ``broken`` is the result of ``validate_judge_cards`` when already computed.
    """
    broken = broken if broken is not None else validate_judge_cards(judge_cards)
    keys = broken.select("fight_url", "table_no").distinct()
    clean = judge_cards.distinct().join(keys, ["fight_url", "table_no"], "left_anti")
    bad = judge_cards.distinct().join(
        broken.groupBy("fight_url", "table_no").agg(F.array_sort(F.collect_set("rule")).alias("rules")),
        ["fight_url", "table_no"])
    return clean, bad


# The result of each job above stated in SQL (DuckDB dialect); the tests compare the jobs with it.

DISTINCT_DECISION_LINKS_SQL = "SELECT DISTINCT event_url, fight_url FROM judge_cards"

_IS_INT = "coalesce(regexp_matches(trim({x}), '^[+-]?\\d+$'), false)"

RANKED_CARDS_CTE = """
cards AS (SELECT DISTINCT * FROM judge_cards),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY fight_url ORDER BY table_no) AS position FROM cards),
counted AS (SELECT *, max(position) OVER (PARTITION BY fight_url) AS n_tables FROM ranked)"""

VALID_CARDS_CTE = RANKED_CARDS_CTE + f""",
valid AS (
  SELECT event_url, fight_url, position AS judge_no, judge_name, rounds,
    CASE WHEN {_IS_INT.format(x='total_fighter1')} AND {_IS_INT.format(x='total_fighter2')}
         THEN CAST(trim(total_fighter1) AS INTEGER) END AS t1,
    CASE WHEN {_IS_INT.format(x='total_fighter1')} AND {_IS_INT.format(x='total_fighter2')}
         THEN CAST(trim(total_fighter2) AS INTEGER) END AS t2
  FROM counted WHERE n_tables >= 3 AND position <= 3 AND trim(coalesce(judge_name, '')) <> '')"""

DECISION_TYPE_FROM_CARDS_SQL = f"""
WITH {VALID_CARDS_CTE},
picks AS (
  SELECT fight_url, judge_no,
    CASE WHEN t1 > t2 THEN 'fighter1' WHEN t1 < t2 THEN 'fighter2' ELSE 'even' END AS pick
  FROM valid WHERE judge_no BETWEEN 1 AND 3 AND t1 IS NOT NULL),
agg AS (
  SELECT fight_url, count(DISTINCT judge_no) AS judges,
    count(*) FILTER (WHERE pick = 'fighter1') AS f1, count(*) FILTER (WHERE pick = 'fighter2') AS f2,
    count(*) FILTER (WHERE pick = 'even') AS ev
  FROM picks GROUP BY fight_url),
k AS (
  SELECT fight_url, f1, f2,
    CASE WHEN f1 = 3 OR f2 = 3 THEN 'unanimous'
         WHEN (f1 = 2 AND f2 = 1) OR (f2 = 2 AND f1 = 1) THEN 'split'
         WHEN (f1 = 2 OR f2 = 2) AND ev = 1 THEN 'majority' ELSE 'draw' END AS kind
  FROM agg WHERE judges = 3)
SELECT fight_url, kind,
  CASE WHEN kind = 'draw' THEN NULL WHEN f1 > f2 THEN 'fighter1' ELSE 'fighter2' END AS winner_side
FROM k"""

JUDGE_AGREEMENT_SQL = f"""
WITH {VALID_CARDS_CTE},
s AS (SELECT fight_url, judge_no, judge_name, unnest(rounds) AS r FROM valid WHERE judge_no BETWEEN 1 AND 3),
picks AS (
  SELECT fight_url, judge_no, judge_name, r.round AS round,
    CASE WHEN CAST(trim(r.fighter1) AS INTEGER) > CAST(trim(r.fighter2) AS INTEGER) THEN 'fighter1'
         WHEN CAST(trim(r.fighter1) AS INTEGER) < CAST(trim(r.fighter2) AS INTEGER) THEN 'fighter2'
         ELSE 'even' END AS pick
  FROM s WHERE {_IS_INT.format(x='r.fighter1')} AND {_IS_INT.format(x='r.fighter2')}),
per_round AS (
  SELECT fight_url, round, count(DISTINCT judge_no) AS judges,
    CASE WHEN count(*) FILTER (WHERE pick = 'fighter1') >= 2 THEN 'fighter1'
         WHEN count(*) FILTER (WHERE pick = 'fighter2') >= 2 THEN 'fighter2'
         WHEN count(*) FILTER (WHERE pick = 'even') >= 2 THEN 'even' END AS majority
  FROM picks GROUP BY fight_url, round)
SELECT p.judge_name, count(*) AS n_rounds, count(*) FILTER (WHERE p.pick = m.majority) AS n_agree,
  count(*) FILTER (WHERE p.pick = m.majority) / count(*) AS agree_share
FROM picks p JOIN per_round m ON m.fight_url = p.fight_url AND m.round = p.round
WHERE m.judges = 3 AND m.majority IS NOT NULL
GROUP BY p.judge_name"""

JUDGE_CONSISTENCY_BY_EVENT_SQL = f"""
WITH {VALID_CARDS_CTE},
s AS (SELECT fight_url, judge_no, generate_subscripts(rounds, 1) AS pos, unnest(rounds) AS r FROM valid),
picks AS (
  SELECT fight_url, judge_no, r.round AS round,
         arg_min(sign(CAST(trim(r.fighter1) AS INTEGER) - CAST(trim(r.fighter2) AS INTEGER)), pos) AS pick
  FROM s WHERE {_IS_INT.format(x='r.fighter1')} AND {_IS_INT.format(x='r.fighter2')} GROUP BY ALL),
scored AS (SELECT fight_url, round, count(DISTINCT pick) = 1 AS agreed FROM picks GROUP BY ALL HAVING count(*) = 3),
fights AS (SELECT fight_url, count(*) AS n, count(*) FILTER (WHERE agreed) AS ok FROM scored GROUP BY ALL),
events AS (
  SELECT event_url, sum(n) AS n, sum(ok) AS ok, count(*) AS f, count(*) FILTER (WHERE n = ok) AS f_ok
  FROM fights JOIN (SELECT DISTINCT fight_url, event_url FROM judge_cards) USING (fight_url) GROUP BY ALL)
SELECT d.event_url, event_name, CAST(coalesce(n, 0) AS BIGINT) AS n_rounds, CAST(coalesce(ok, 0) AS BIGINT) AS n_agreed_rounds,
       ok / n AS round_share, coalesce(f, 0) AS n_fights, coalesce(f_ok, 0) AS n_agreed_fights, f_ok / f AS fight_share
FROM decision_events d LEFT JOIN events e ON e.event_url = d.event_url"""

_ALL_SCORES_INT = ("coalesce(list_bool_and(list_transform(rounds, lambda r: "
                   + _IS_INT.format(x="r.fighter1") + " AND " + _IS_INT.format(x="r.fighter2") + ")), true)")

VALIDATE_JUDGE_CARDS_SQL = f"""
WITH {RANKED_CARDS_CTE},
f AS (
  SELECT *, {_ALL_SCORES_INT} AS scores_ok,
    {_IS_INT.format(x='total_fighter1')} AND {_IS_INT.format(x='total_fighter2')} AS totals_ok
  FROM counted),
rules AS (
  SELECT fight_url, table_no, 'few_tables' AS rule FROM f WHERE n_tables < 3
  UNION SELECT fight_url, table_no, 'extra_table' FROM f WHERE position > 3
  UNION SELECT fight_url, table_no, 'no_judge' FROM f WHERE trim(coalesce(judge_name, '')) = ''
  UNION SELECT fight_url, table_no, 'bad_score' FROM f WHERE NOT scores_ok
  UNION SELECT fight_url, table_no, 'bad_total' FROM f WHERE NOT totals_ok
  UNION SELECT fight_url, table_no, 'total_mismatch' FROM f WHERE scores_ok AND totals_ok AND (
    coalesce(list_sum(list_transform(rounds, lambda r: CAST(trim(r.fighter1) AS BIGINT))), 0)
      <> CAST(trim(total_fighter1) AS BIGINT)
    OR coalesce(list_sum(list_transform(rounds, lambda r: CAST(trim(r.fighter2) AS BIGINT))), 0)
      <> CAST(trim(total_fighter2) AS BIGINT)))
SELECT DISTINCT fight_url, table_no, rule FROM rules"""
