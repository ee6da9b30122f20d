import math
import os

import pytest

from cagestat.operators import events as ev
from cagestat.operators import odds as od
from cagestat.operators import scorecards as sc
from cagestat.plans import jobs
from conftest import assert_same, duck

CARD_CASES = [
    (jobs.decision_type_from_cards, sc.DECISION_TYPE_FROM_CARDS_SQL),
    (jobs.judge_agreement, sc.JUDGE_AGREEMENT_SQL),
    (jobs.judge_consistency_by_event, sc.JUDGE_CONSISTENCY_BY_EVENT_SQL),
    (jobs.validate_judge_cards, sc.VALIDATE_JUDGE_CARDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CARD_CASES, ids=[c[0].__name__ for c in CARD_CASES])
def test_cards_match_reference_sql(spark, job, sql, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, d), duck(sql, d))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fold_names_matches_reference_sql(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(jobs.fold_names(spark, d), duck(ev.FOLD_NAMES_SQL, d))


def test_bookmaker_accuracy_on_small_rows(spark):
    fights = spark.createDataFrame(
        [("a", "x", "y", "x"), ("a", "x", "y", "x"), ("b", "x", "y", "y"), ("c", "x", "y", "Draw"), ("d", "x", "x", "x")],
        "fight_id string, fighter_1_id string, fighter_2_id string, winner_id string")
    prices = [("a", "x", "k", 1.5), ("a", "y", "k", 3.0), ("b", "x", "k", 2.0), ("b", "y", "k", 2.0), ("c", "x", "k", 1.5),
              ("c", "y", "k", 3.0), ("d", "x", "k", 2.0), ("a", "x", "one side", 1.5)]
    [got] = od.bookmaker_accuracy(fights, spark.createDataFrame(
        prices, "fight_id string, fighter_id string, book string, price double")).collect()
    assert (got.book, got.n_fights, got.favourite_share) == ("k", 2, 1.0)
    assert got.brier == pytest.approx((1 / 9 + 1 / 4) / 2)
    assert got.log_loss == pytest.approx((math.log(1.5) + math.log(2)) / 2)


def test_filled_values_of_every_column(spark, sf001):
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_filled) for r in jobs.scan_tables(spark, sf001).collect()}
    want = duck("SELECT count(*) AS n, count(bonus) AS filled FROM fights", sf001)
    assert got["fights", "bonus"] == (want.n[0], want.filled[0])
    assert {t for t, _ in got} == {"fights", "rounds", "fight_events", "fighters", "round_results"}
