from pyspark.sql import functions as F

from cagestat.plans import jobs
from conftest import duck


def test_event_documents_round_trip(spark, sf001):
    docs = jobs.ingest_event_documents(spark, sf001)
    per_event = {r.event_id: r.n for r in docs.select("event_id", F.size("fights").alias("n")).collect()}
    expected = duck("""SELECT e.event_id, count(DISTINCT f.fight_id) AS n FROM fight_events e
                       LEFT JOIN fights f ON f.event_id = e.event_id GROUP BY e.event_id""", sf001)
    assert per_event == {r.event_id: r.n for r in expected.itertuples()}
    rounds = docs.select(F.explode("fights").alias("f")).select(
        F.explode(F.concat(F.coalesce("f.fighter1.rounds", F.array()), F.coalesce("f.fighter2.rounds", F.array()))))
    n_rounds = duck("""SELECT count(*) AS n FROM (SELECT DISTINCT * FROM round_results) r
                       JOIN rounds USING (rd_id)
                       WHERE fighter_id IN (SELECT fighter_1_id FROM fights f WHERE f.fight_id = rounds.fight_id
                                            UNION SELECT fighter_2_id FROM fights f WHERE f.fight_id = rounds.fight_id)
                    """, sf001).n[0]
    assert rounds.count() == n_rounds


def test_scorecard_documents_hold_every_valid_card(spark, sf001):
    docs = jobs.ingest_scorecards(spark, sf001)
    judges = docs.select(F.explode("fights").alias("f")).select(F.explode("f.judges"))
    assert judges.count() == jobs.filter_valid_scorecards(spark, sf001).count()
    matched = {r.event_url: r.event_id for r in jobs.match_decision_events(spark, sf001).collect()}
    for r in docs.select("event_url", "event_id").collect():
        assert r.event_id == matched[r.event_url]


def test_odds_documents_hold_every_price(spark, sf001):
    docs = jobs.attach_historical_odds(spark, sf001)
    outcomes = (docs.select(F.explode("fights").alias("f")).select(F.explode("f.bookmakers").alias("b"))
                .select(F.explode("b.markets").alias("m")).select(F.explode("m.outcomes")))
    assert outcomes.count() == jobs.resolve_book_prices(spark, sf001).count()
