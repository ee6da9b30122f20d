"""Judging criteria against plain Python loops, sure profits against SQL, scorecard files."""

import datetime as dt

import pytest
from conftest import assert_same, data_dir, duck

from cagestat.operators.arbitrage import FIND_ARBITRAGE_SQL, find_arbitrage, holding_quotes
from cagestat.operators.judging import CRITERIA
from cagestat.plans import jobs
from cagestat.sources.scorecard_files import judge_tables, read_scorecard_files


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001"])
def test_sure_profits(spark, tables):
    assert_same(jobs.find_arbitrage(spark, data_dir(tables)), duck(FIND_ARBITRAGE_SQL, data_dir(tables)))


def test_a_quote_holds_until_the_next_one_or_an_hour(spark):
    start, bout = dt.datetime(2024, 5, 1, 12, 30), dt.datetime(2024, 5, 2)
    # Made-up quotes: minutes after the start, book, name, price.
    quotes = [(0, "x", "Ann", 2.2), (60, "y", "Bo", 2.0), (61, "y", "Bo", 2.0), (70, "x", "Ann", 2.2), (75, "x", "Ann", 1.5), (80, "z", "Ann", 2.2)]
    rows = [("b", bout, book, "h2h", name, float(price), start + dt.timedelta(minutes=at), bout) for at, book, name, price in quotes]
    feed = spark.createDataFrame(rows, "bout_id string, commence_time timestamp, book string, market string, name string, price double, "
                                       "snapshot_ts timestamp, ingested_at timestamp")
    found = find_arbitrage(feed).orderBy("snapshot_ts").collect()
    assert [((r.snapshot_ts - start).seconds // 60, r.book_1, round(r.profit, 6)) for r in found] == [
        (60, "x", 0.047619), (70, "x", 0.047619), (80, "z", 0.047619)]


def test_quotes_are_not_repeated_for_the_time_they_hold(spark):
    """Made-up quotes, one an hour over four days: only those near the end of a stretch stand in two."""
    start, bout = dt.datetime(2024, 5, 1, 0, 30), dt.datetime(2024, 5, 9)
    rows = [("b", bout, "x", "h2h", "Ann", 2.0, start + dt.timedelta(hours=at), bout) for at in range(96)]
    feed = spark.createDataFrame(rows, "bout_id string, commence_time timestamp, book string, market string, name string, price double, "
                                       "snapshot_ts timestamp, ingested_at timestamp")
    assert holding_quotes(feed).count() == 100


def test_judging_criteria(spark):
    folder = data_dir("sf0.01")
    matched = {r.decision_url: r for r in jobs.match_scorecard_fights(spark, folder).collect() if r.fight_id}
    fights = {r.fight_id: (r.fighter_1_id, r.fighter_2_id) for r in duck("SELECT * FROM fights", folder).itertuples()}
    stats = {(r["rd_id"], r["fighter_id"]): r for r in duck("SELECT * FROM round_results", folder).to_dict("records")}
    expected = {}
    for card in jobs.filter_valid_scorecards(spark, folder).collect():
        match, seen = matched.get(card.fight_url), set()
        for r in card.rounds:
            if r["round"] in seen or not match or len(set(fights[match.fight_id])) < 2:
                continue
            seen.add(r["round"])
            sides = [stats.get((f"{match.fight_id}-{r['round'].strip()}", fighter)) for fighter in fights[match.fight_id]]
            if r["fighter1"] == r["fighter2"] or None in sides:
                continue
            for criterion, columns in CRITERIA.items():
                values = [[side[c] for c in columns] for side in sides]
                one, two = (float("nan") if None in side else sum(side) for side in values)
                if one < two or one > two:
                    n, followed = expected.get((card.judge_name, criterion), (0, 0))
                    same = (one > two) == ((r["fighter1"] > r["fighter2"]) != match.swapped)
                    expected[card.judge_name, criterion] = n + 1, followed + same
    got = jobs.judge_scoring_criteria(spark, folder).collect()
    assert expected and {(r.judge_name, r.criterion): (r.n_rounds, r.n_followed) for r in got} == expected


def test_scorecard_files(spark, tmp_path):
    # Made-up files: a nested document with awkward texts, an empty array, broken text, an object.
    (tmp_path / "a.json").write_text("""[\n {"event_url": "u", "name": "Caf\\u00e9 \\"X\\"\\n \\\\ ", "fights": [{"fight_url": "f", "tables": [
      {"judge_no": 1, "judge_name": " J", "rounds": [{"round": "1", "fighter1": 10, "fighter2": 9}], "total_fighter1": 10}]}]},
      {"event_url": "v"}]""")
    for name, text in {"b": "[]", "c": '[{"event_url": "w", "fights"', "d": "{}"}.items():
        (tmp_path / f"{name}.json").write_text(text)
    files = read_scorecard_files(spark, str(tmp_path))
    assert sorted(r.file[-6:] for r in files.where("NOT readable").collect()) == ["c.json", "d.json"]
    row, = judge_tables(files).collect()
    assert (row.event_name, row.judge_name, row.total_fighter1, row.total_fighter2) == ('Café "X"\n \\ ', " J", 10, None)
