"""Links between sources against plain Python that compares every name with every other."""

import datetime
import os
import random

import pytest

from cagestat.operators import names
from cagestat.plans import jobs
from conftest import duck
from fuzzy_reference import token_set


def folder(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.mark.parametrize("threshold", [70, 80, 90])
def test_no_similar_name_is_missed(spark, threshold):
    """Made-up names: short, edited, reordered, repeated letters, and names within longer ones."""
    rnd = random.Random(threshold)
    base = ["".join(rnd.choice("abcdeno") for _ in range(rnd.randrange(1, 9))) for _ in range(60)]
    made = []
    for _ in range(220):
        parts = [rnd.choice(base) for _ in range(rnd.choice([1, 2, 2, 3]))]
        if rnd.random() < 0.6:
            k = rnd.randrange(len(parts))
            at = rnd.randrange(len(parts[k]) + 1)
            parts[k] = parts[k][:at] + rnd.choice(["", "x", "aa"]) + parts[k][at + rnd.randrange(2):]
        made.append(" ".join(parts))
    made += ["ab", "axb", "a", "a a", "", "aaaa", "aaaaa", "İo łę", "O'Neil-Smith"]
    half = len(made) // 2
    sides = [spark.createDataFrame([(n,) for n in side], "name string").select(names.name_key(names.F.col("name")).alias("name")).distinct()
             for side in (made[:half], made[half:] + made[:9])]
    left, right = ([r.name for r in side.collect()] for side in sides)
    expected = {(a, b, score) for a in left for b in right if (score := token_set(a, b)) >= threshold}
    got = [tuple(r) for r in names.similar_names(*sides, threshold).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_few_names_are_scored(spark):
    d = folder("sf0.1")
    fighters = duck("SELECT DISTINCT lower(concat_ws(' ', first_name, last_name)) AS name FROM fighters", d)
    odds = duck("SELECT DISTINCT lower(trim(fighter)) AS name FROM american_odds", d)
    sides = [spark.createDataFrame(side).select(names.name_key(names.F.col("name")).alias("name")).distinct() for side in (fighters, odds)]
    scored = names.proposed_names(*sides, 80).count()
    assert scored < 0.05 * sides[0].count() * sides[1].count()


def name_scores(printed, fighters):
    """Score of every printed name with every fighter, by full name or with the nickname."""
    out = {}
    for name in set(printed):
        for f in fighters.itertuples():
            full = " ".join(p for p in (f.first_name, f.last_name) if isinstance(p, str))
            nick = f"{full} {f.nickname}" if isinstance(f.nickname, str) else full
            out[name, f.fighter_id] = max(token_set((name or "").lower(), full.lower()), token_set((name or "").lower(), nick.lower()))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_scorecard_fights(spark, sf):
    d = folder(sf)
    cards = duck("SELECT * FROM judge_cards", d).sort_values("table_no").drop_duplicates("fight_url")
    fights = duck("SELECT DISTINCT fight_id, event_id, fighter_1_id, fighter_2_id FROM fights", d)
    events = {r.event_url: r.event_id for r in jobs.match_decision_events(spark, d).collect()}
    scores = name_scores([*cards.fighter1, *cards.fighter2], duck("SELECT * FROM fighters", d))
    expected = set()
    for c in cards.itertuples():
        best = None
        for f in fights[fights.event_id == events.get(c.event_url)].itertuples():
            straight, reverse = (min(scores.get((c.fighter1, a), 0), scores.get((c.fighter2, b), 0))
                                 for a, b in ((f.fighter_1_id, f.fighter_2_id), (f.fighter_2_id, f.fighter_1_id)))
            key = (-max(straight, reverse), f.fight_id, reverse > straight)
            if -key[0] >= 80 and (best is None or key < best):
                best = key
        expected.add((c.fight_url, best[1], -best[0], best[2]) if best else (c.fight_url, None, None, None))
    got = jobs.match_scorecard_fights(spark, d)
    assert got.columns == ["decision_url", "fight_id", "match_score", "swapped"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_bouts_and_unified_fights(spark, sf):
    d = folder(sf)
    bouts = duck("""SELECT bout_id, CAST(timezone('UTC', arg_max(commence_time, (snapshot_ts, commence_time))) AS DATE)::VARCHAR AS day,
                    list_sort(list(DISTINCT name) FILTER (WHERE market = 'h2h')) AS names FROM odds_snapshots GROUP BY 1""", d)
    fights = duck("""SELECT DISTINCT fight_id, event_id, fighter_1_id, fighter_2_id, event_date::VARCHAR AS day
                     FROM fights JOIN fight_events USING (event_id)""", d)
    scores = name_scores([n for row in bouts.names if row is not None for n in row], duck("SELECT * FROM fighters", d))
    expected = {}
    for b in bouts.itertuples():
        best, start = None, datetime.date.fromisoformat(b.day)
        for f in fights.itertuples() if b.names is not None and len(b.names) == 2 else ():
            apart = abs((datetime.date.fromisoformat(f.day[:10]) - start).days)
            if apart > 1:
                continue
            low, high = b.names
            straight, reverse = (min(scores.get((low, x), 0), scores.get((high, y), 0))
                                 for x, y in ((f.fighter_1_id, f.fighter_2_id), (f.fighter_2_id, f.fighter_1_id)))
            key = (-max(straight, reverse), apart, f.fight_id, *((high, low) if reverse > straight else (low, high)))
            if -key[0] >= 80 and (best is None or key < best):
                best = key
        expected[b.bout_id] = (b.bout_id, best[2], -best[0], *best[3:]) if best else (b.bout_id, None, None, None, None)
    got = jobs.match_feed_bouts(spark, d)
    assert got.columns == ["bout_id", "fight_id", "match_score", "name_1", "name_2"]
    assert {r.bout_id: tuple(r) for r in got.collect()} == expected

    odds = {(r.event_id, r.bout_id, r.name): r.probability for r in jobs.closing_consensus_probability(spark, d).collect()}
    kinds = {r.fight_url: r for r in jobs.decision_type_from_cards(spark, d).collect()}
    pages = {}
    for r in jobs.match_scorecard_fights(spark, d).where("fight_id IS NOT NULL").collect():
        pages.setdefault(r.fight_id, []).append((-r.match_score, r.decision_url, r.swapped))
    feed = {}
    for bout, fight, score, *name in expected.values():
        feed.setdefault(fight, []).append((-(score or 0), bout, *name))
    rows = jobs.unify_fight_sources(spark, d).collect()
    assert len(rows) == len(duck("SELECT DISTINCT * FROM fights", d).drop_duplicates("fight_id"))
    for r in rows:
        _, url, swapped = min(pages.get(r.fight_id, [(0, None, None)]))
        _, bout, name_1, name_2 = min(feed.get(r.fight_id, [(0, None, None, None)]))
        kind = kinds.get(url)
        side = kind and kind.winner_side
        winner = None if not side else r.fighter_1_id if (side == "fighter1") != swapped else r.fighter_2_id
        assert (r.decision_url, r.judged_kind, r.judged_winner_id, r.bout_id) == (url, kind and kind.kind, winner, bout)
        assert (r.probability_1, r.probability_2) == (odds.get((r.event_id, bout, name_1)), odds.get((r.event_id, bout, name_2)))


def test_names_are_compared_within_their_day_only(spark):
    """Made-up names: each day finds what a comparison with all names finds there, and no score is taken elsewhere."""
    rnd = random.Random(5)
    parts = ["ana", "anna", "bela", "bella", "carlo", "karlo", "de", "dee", "silva", "silvia", "x"]
    sides = [{(day, " ".join(sorted({rnd.choice(parts) for _ in range(rnd.randrange(1, 4))}))) for day in range(40) for _ in range(12)} for _ in range(2)]
    left, right = (spark.createDataFrame(sorted(side), "day int, name string") for side in sides)
    expected = {(day, a, b, score) for day, a in sides[0] for other, b in sides[1] if day == other and (score := token_set(a, b)) >= 80}
    got = names.similar_names_at(left, right, ["day"]).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_names_are_scored_outside_the_loop_over_all_pairs(spark):
    """With the score in the join's condition, that loop is too long to be compiled."""
    sides = [spark.createDataFrame([(1, name)], "day int, name string") for name in ("ana silva", "ana silvia")]
    plan = names.similar_names_at(*sides, ["day"])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and "levenshtein" in plan and not any("levenshtein" in line for line in joins)
