"""Pre-fight averages against SQL that adds up each earlier fight for every corner."""

import os

import pytest

from cagestat.operators.prefight import STATISTICS
from cagestat.plans import jobs
from conftest import assert_same, duck


def sql():
    sums = ", ".join(f"sum({' + '.join(columns)}) AS {name}" for name, columns in STATISTICS.items())
    averages = ", ".join(
        f"avg(p.{name}) AS precomp_avg_{name}, 60.0 * sum(p.{name}) / nullif(sum(p.{'control_s' if name == 'control' else 's'}), 0) "
        f"AS precomp_avg_{name}_per_min" for name in STATISTICS)
    return f"""
WITH f AS (SELECT DISTINCT fight_id, fight_url, event_date, unnest([fighter_1_id, fighter_2_id]) AS fighter_id
           FROM fights JOIN fight_events USING (event_id)),
r AS (SELECT fight_id, fighter_id, {sums}, sum(rd_length) AS s, sum(rd_length) FILTER (WHERE ctrl_time IS NOT NULL) AS control_s
      FROM (SELECT DISTINCT * FROM round_results) JOIN rounds USING (rd_id) GROUP BY ALL),
p AS (SELECT * FROM r JOIN f USING (fight_id, fighter_id))
SELECT f.fight_id, f.fighter_id, f.fight_url,
  regexp_replace(f.fight_url, '/fight-details/.*', '') || '/fighter-details/' || f.fighter_id AS fighter_url,
  count(p.fight_id) AS n_prior, {averages}
FROM f LEFT JOIN p ON p.fighter_id = f.fighter_id AND p.event_date < f.event_date GROUP BY ALL"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_prefight_averages(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(jobs.prefight_averages(spark, d), duck(sql(), d))
