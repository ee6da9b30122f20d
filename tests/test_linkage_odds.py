import datetime
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cagestat.operators import odds as od
from cagestat.plans import jobs
from conftest import assert_same, duck
from fuzzy_reference import token_set

CASES = [
    (jobs.convert_odds, od.CONVERT_ODDS_SQL),
    (jobs.late_arrivals_report, od.LATE_ARRIVALS_REPORT_SQL),
    (jobs.pull_odds_references, od.PULL_ODDS_REFERENCES_SQL),
    (jobs.pull_closing_odds, od.PULL_CLOSING_ODDS_SQL),
    (jobs.book_margins, od.BOOK_MARGINS_SQL),
    (jobs.closing_consensus_probability, od.CLOSING_CONSENSUS_PROBABILITY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, d), duck(sql, d))


def _dmy(s):
    try:
        return datetime.datetime.strptime(s.strip(), "%d/%m/%Y").date() if len(s.strip()) == 10 else None
    except (ValueError, AttributeError):
        return None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_decision_events_brute_force(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    cards = duck("SELECT * FROM decision_events", d)
    stats = duck("SELECT * FROM fight_events", d)
    expected = {}
    for c in cards.itertuples():
        day = _dmy(c.event_date)
        best = None
        if "UFC" in c.event_name and day:
            for s in stats.itertuples():
                if abs((s.event_date.date() - day).days) <= 1:
                    sc = token_set(c.event_location or "", s.event_location or "")
                    key = (sc, s.event_date.date())
                    if best is None or key > best[0]:
                        best = (key, s.event_id)
        expected[c.event_url] = (best[0][0] if best else None)
    got = {r.event_url: r.match_score for r in jobs.match_decision_events(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_backfill_scorecard_event_ids_brute_force(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    cards = duck("SELECT * FROM decision_events", d)
    stats = duck("SELECT * FROM fight_events WHERE event_date >= DATE '2022-06-25'", d)
    picks = {}
    for s in stats.itertuples():
        best = None
        for c in cards.itertuples():
            day = _dmy(c.event_date)
            if day and abs((s.event_date.date() - day).days) <= 1:
                sc = token_set(c.event_location or "", s.event_location or "")
                key = (sc, -c.list_pos)
                if best is None or key > best[0]:
                    best = (key, c.event_url)
        if best:
            picks.setdefault(best[1], []).append((s.event_date.date(), s.event_id, best[0][0]))
    expected = {c.event_url: None for c in cards.itertuples()}
    for url, lst in picks.items():
        first_day = min(x[0] for x in lst)
        expected[url] = {x[1] for x in lst if x[0] == first_day}
    got = jobs.backfill_scorecard_event_ids(spark, d).collect()
    assert len(got) == len(expected)
    for r in got:
        if expected[r.event_url] is None:
            assert r.event_id is None
        else:
            assert r.event_id in expected[r.event_url]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_fighter_odds_brute_force(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    corners = duck("""
        WITH f AS (SELECT DISTINCT fight_id, event_id, fighter_1_id, fighter_2_id FROM fights),
        c AS (SELECT fight_id, event_id, fighter_1_id AS fighter_id FROM f
              UNION SELECT fight_id, event_id, fighter_2_id FROM f)
        SELECT c.fight_id, c.fighter_id, e.event_date,
               concat_ws(' ', x.first_name, x.last_name) AS name
        FROM c JOIN fight_events e USING (event_id) JOIN fighters x USING (fighter_id)""", d)
    odds = duck("SELECT row_no, card_date, fighter FROM american_odds", d)
    odds["day"] = pd.to_datetime(odds["card_date"], format="%Y-%m-%d", errors="coerce")
    expected = set()
    for c in corners.itertuples():
        for o in odds.itertuples():
            if pd.isna(o.day) or abs((o.day - c.event_date).days) > 1:
                continue
            sc = token_set(c.name.lower(), o.fighter.lower())
            if sc >= 80:
                expected.add((c.fight_id, c.fighter_id, o.row_no, sc))
    got = {tuple(r) for r in jobs.match_fighter_odds(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_aggregates_within_tolerance(spark, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    exact = duck("""SELECT book, CAST(snapshot_ts AS DATE) AS day, count(*) AS n,
                    count(DISTINCT bout_id) AS b FROM odds_snapshots GROUP BY 1, 2""", d)
    got = jobs.approx_distinct_bouts_per_day(spark, d).toPandas()
    exact["day"] = pd.to_datetime(exact["day"]).dt.strftime("%Y-%m-%d")
    got["day"] = pd.to_datetime(got["day"]).dt.strftime("%Y-%m-%d")
    m = got.merge(exact, on=["book", "day"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert (m["n_rows"] == m["n"]).all()
    within = (abs(m["approx_bouts"] - m["b"]) <= 0.05 * m["b"]).mean()
    assert within >= 0.95
    q = jobs.approx_price_quantiles(spark, d).toPandas()
    prices = duck("SELECT book, market, price FROM odds_snapshots WHERE price IS NOT NULL AND NOT isnan(price)", d)
    for row in q.itertuples():
        vals = sorted(prices[(prices.book == row.book) & (prices.market == row.market)].price)
        n = len(vals)
        assert row.n == n
        for qq, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], [row.p10, row.p25, row.p50, row.p75, row.p90]):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_split_and_union_agree_with_resolved_prices(spark, sf001):
    prices = jobs.resolve_book_prices(spark, sf001).toPandas()
    fights = duck("SELECT DISTINCT fight_id, event_id, fighter_1_id, fighter_2_id FROM fights", sf001)
    events = duck("SELECT event_id FROM fight_events", sf001)
    priced = set(prices.fight_id)
    split = {r.event_id: (r.n_fights, r.n_priced, r.status) for r in jobs.split_priced_events(spark, sf001).collect()}
    for e in events.event_id:
        f = fights[fights.event_id == e]
        n_priced = int(f.fight_id.isin(priced).sum())
        assert split[e] == (len(f), n_priced, "priced" if n_priced else "rejected")
    books = jobs.union_fight_books(spark, sf001).toPandas()
    by_fight = fights.set_index("fight_id")
    for r in books[books.book != "novig_mean"].itertuples():
        f1, f2 = by_fight.loc[r.fight_id, "fighter_1_id"], by_fight.loc[r.fight_id, "fighter_2_id"]
        q = prices[(prices.fight_id == r.fight_id) & (prices.book == r.book)].set_index("fighter_id").price
        assert (pd.isna(r.price_1) and f1 not in q.index) or math.isclose(r.price_1, q[f1])
        assert (pd.isna(r.price_2) and f2 not in q.index) or math.isclose(r.price_2, q[f2])
    for r in books[books.book == "novig_mean"].itertuples():
        both = books[(books.fight_id == r.fight_id) & (books.book != "novig_mean")].dropna(subset=["price_1", "price_2"])
        over = 1 / both.price_1 + 1 / both.price_2
        assert math.isclose(r.price_1, 1 / ((1 / both.price_1) / over).mean())


def _most_rows(df) -> int:
    """The most rows that any step of the collected ``df`` put out."""
    nodes, most = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_prices_of_a_crowded_day_grow_with_its_rows(spark):
    n, day = 300, datetime.date(2020, 5, 2)
    fights = spark.range(n).selectExpr("concat('f', id) AS fight_id", "'e' AS event_id", "'a' AS fighter_1_id", "'b' AS fighter_2_id")
    events = spark.createDataFrame([("e", day)], "event_id string, event_date date")
    fighters = spark.createDataFrame([("a", "Pavel", "Venbra"), ("b", "Zaur", "Kalu")], "fighter_id string, first_name string, last_name string")
    books = [f"CASE WHEN id < {n - k} THEN '+' || (100 + id) ELSE 'n/a' END AS {b}" for k, b in enumerate(od.AMERICAN_BOOKS)]
    odds = spark.range(n).selectExpr("id AS row_no", "'2020-05-0' || (1 + id % 3) AS card_date", "'venbra PAVEL' AS fighter", *books)
    prices = od.resolve_book_prices(fights, events, fighters, odds)
    expected = {(f"f{i}", "a", b, 2 + (n - 1 - k) / 100, n - 1 - k) for i in range(n) for k, b in enumerate(od.AMERICAN_BOOKS)}
    got = [tuple(r) for r in prices.collect()]
    assert len(got) == len(expected)
    assert {(f, c, b, round(p, 9), row) for f, c, b, p, row in got} == {(f, c, b, round(p, 9), row) for f, c, b, p, row in expected}
    assert _most_rows(prices) <= 32 * n
