"""Plan shape: no cartesian products, no Python workers outside page parsing."""

import os

import pytest

from cagestat.plans import jobs

BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")

LINKAGE_AND_ODDS = ["match_decision_events", "backfill_scorecard_event_ids", "match_fighter_odds",
                    "resolve_book_prices", "pull_odds_references", "pull_closing_odds",
                    "book_margins", "closing_consensus_probability", "mirror_opponent_stats",
                    "fighter_features", "feature_correlations", "pace_metrics", "filter_valid_scorecards",
                    "judge_agreement", "latest_events", "event_card_summary", "union_fight_books"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINKAGE_AND_ODDS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(b in plan for b in BAD_JOINS), plan
    assert not any(p in plan for p in PYTHON_NODES), plan


def test_page_parsing_is_the_only_python_step(spark, sf001):
    from cagestat.sources import pages as pg
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    plan = _plan(pg.extract_page_cells(pages))
    assert "PythonMapInArrow" in plan or "MapInArrow" in plan
