import os

import pytest

from cagestat.operators import features as feat
from cagestat.operators import results as res
from cagestat.operators import rounds as rd
from cagestat.plans import jobs
from conftest import assert_same, duck

CASES = [
    (jobs.derive_round_columns, rd.DERIVE_ROUND_COLUMNS_SQL),
    (jobs.career_totals, rd.CAREER_TOTALS_SQL),
    (jobs.totals_by_round, rd.TOTALS_BY_ROUND_SQL),
    (jobs.per_minute_rates, rd.PER_MINUTE_RATES_SQL),
    (jobs.fight_ratios, rd.FIGHT_RATIOS_SQL),
    (jobs.pace_metrics, rd.PACE_METRICS_SQL),
    (jobs.attach_round_context, rd.ATTACH_ROUND_CONTEXT_SQL),
    (jobs.mirror_opponent_stats, rd.MIRROR_OPPONENT_STATS_SQL),
    (jobs.fights_by_fighter, res.FIGHTS_BY_FIGHTER_SQL),
    (jobs.classify_results, res.CLASSIFY_RESULTS_SQL),
    (jobs.result_counts, res.RESULT_COUNTS_SQL),
    (jobs.finish_rates, res.FINISH_RATES_SQL),
    (jobs.most_active_fighters, res.MOST_ACTIVE_FIGHTERS_SQL),
    (jobs.event_card_summary, res.EVENT_CARD_SUMMARY_SQL),
    (jobs.fighter_features, feat.FIGHTER_FEATURES_SQL),
    (jobs.select_model_features, feat.SELECT_MODEL_FEATURES_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, d), duck(sql, d))
