import datetime
import os
import random
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cagestat.functions.odds import american_to_decimal
from cagestat.functions.text import fold_latin, token_set_score, token_set_score_of
from cagestat.operators import bouts, events as ev, scorecards as sc, validate as va
from cagestat.plans import jobs
from conftest import assert_same, duck
from fuzzy_reference import token_set as _py_token_set

CASES = [
    (jobs.filter_events_by_date, ev.FILTER_EVENTS_BY_DATE_SQL),
    (jobs.enrich_event_locations, ev.ENRICH_EVENT_LOCATIONS_SQL),
    (jobs.derive_entity_keys, ev.DERIVE_ENTITY_KEYS_SQL),
    (jobs.distinct_decision_links, sc.DISTINCT_DECISION_LINKS_SQL),
    (jobs.type_bout_status, bouts.TYPE_BOUT_STATUS_SQL),
    (jobs.validate_round_results, va.VALIDATE_ROUND_RESULTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    d = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(job(spark, d), duck(sql, d))


def test_token_set_score_matches_brute_force(spark):
    rnd = random.Random(7)
    words = ["santa", "irela", "nevada", "usa", "arena", "dome", "port", "velmar", "ł", "josé",
             "o'neil", "jr", "x", ""]
    pairs = [("Pavilion Santa Irela, Santa Irela, Nevada, USA", "Santa Irela, Nevada, USA"),
             ("", "abc"), (None, "abc"), ("A B", "b a"), ("Łukasz Rodor", "lukasz rodor"),
             ("José Aldo", "jose aldo"), ("!!!", "???")]
    for _ in range(150):
        pairs.append((" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 5))),
                      ", ".join(rnd.choice(words) for _ in range(rnd.randint(0, 5)))))
    df = spark.createDataFrame([Row(a=a, b=b) for a, b in pairs], "a string, b string")
    got = df.select("a", "b", token_set_score(F.col("a"), F.col("b")).alias("s")).collect()
    for row in got:
        assert row.s == _py_token_set(row.a, row.b), (row.a, row.b, row.s)


def test_fold_names_laws(spark, sf001):
    out = jobs.fold_names(spark, sf001).collect()
    assert out
    for row in out:
        assert row.folded.isascii() or not any("LATIN" in __import__("unicodedata").name(c, "")
                                               for c in row.folded if not c.isascii())
        if row.name.isascii():
            assert row.folded == row.name
    df = spark.createDataFrame([("Łukasz Ørsted-Bæk Straße Œuvre đ ı",), ("Sørensen",)], "n string")
    once = df.select(fold_latin(F.col("n")).alias("f"))
    twice = once.select(fold_latin(F.col("f")).alias("g"), "f").collect()
    assert [r.f for r in twice] == ["Lukasz Orsted-Baek Strasse OEuvre d i", "Sorensen"]
    assert all(r.f == r.g for r in twice)


def test_american_odds_conversion(spark):
    # made-up price cells, including malformed ones
    cells = ["+150", "-200", "0", " 100 ", "", None, "n/a", "abc", "+-5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.d for r in df.select(american_to_decimal(F.col("c")).alias("d")).collect()]
    assert got == [2.5, 1.5, 1.0, 2.0, None, None, None, None, None]


def test_normalize_dates_forms(spark):
    from cagestat.functions.dates import parse_date_text
    texts = ["February 01, 2025", "Oct 1, 1991", "13/07/2024", "2024-07-13", "--", None,
             "31/02/2024", " 2024-07-13 ", "7/13/2024", "Sept 1, 2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [datetime.date(2025, 2, 1), datetime.date(1991, 10, 1), datetime.date(2024, 7, 13),
                   datetime.date(2024, 7, 13), None, None, None, datetime.date(2024, 7, 13), None,
                   None]


def _card(fight, table, judge, rounds, t1, t2):
    return Row(event_url="e", fight_url=fight, table_no=table, judge_name=judge, fighter1="A",
               fighter2="B", rounds=[Row(round=r, fighter1=a, fighter2=b) for r, a, b in rounds],
               total_fighter1=t1, total_fighter2=t2)


def test_scorecards_rules(spark, sf001):
    # made-up judge tables, including broken ones
    rs = [("1", "10", "9"), ("2", "9", "10"), ("3", "10", "9")]
    cards = [
        _card("f1", 1, "J1", rs, "29", "28"), _card("f1", 2, "J2", rs, "29", "28"),
        _card("f1", 3, " ", rs, "29", "28"), _card("f1", 4, "J4", rs, "29", "28"),
        _card("f1", 1, "J1", rs, "29", "28"),  # exact repeat counts once
        _card("f2", 1, "J1", rs, "28", "28"), _card("f2", 2, "J2", [("1", "x", "9")], "-", "28"),
        _card("f3", 1, "J1", rs, "29", "28"), _card("f3", 2, "J2", rs, "28", "29"),
        _card("f3", 3, "J3", [("1", "10", "9"), ("2", "10", "9"), ("3", "10", "10")], "30", "29"),
    ]
    schema = spark.read.parquet(os.path.join(sf001, "judge_cards.parquet")).schema
    df = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in cards], schema)
    valid = sc.filter_valid_scorecards(df).collect()
    assert sorted((r.fight_url, r.judge_no, r.judge_name) for r in valid) == [
        ("f1", 1, "J1"), ("f1", 2, "J2"), ("f3", 1, "J1"), ("f3", 2, "J2"), ("f3", 3, "J3")]
    rules = {(r.fight_url, r.table_no, r.rule) for r in sc.validate_judge_cards(df).collect()}
    assert ("f1", 3, "no_judge") in rules and ("f1", 4, "extra_table") in rules
    assert ("f2", 1, "few_tables") in rules and ("f2", 2, "bad_score") in rules
    assert ("f2", 2, "bad_total") in rules and ("f3", 3, "total_mismatch") in rules
    assert ("f1", 1, "no_judge") not in rules
    kinds = {r.fight_url: (r.kind, r.winner_side)
             for r in sc.decision_type_from_cards(sc.filter_valid_scorecards(df)).collect()}
    assert kinds == {"f3": ("split", "fighter1")}
    agree = {r.judge_name: (r.n_rounds, r.n_agree) for r in
             sc.judge_agreement(sc.filter_valid_scorecards(df)).collect()}
    assert agree == {"J1": (3, 3), "J2": (3, 3), "J3": (3, 1)}


def test_current_bout_state(spark, sf001):
    # made-up broadcast polls, one arriving out of order
    t = datetime.datetime
    stats = [Row(label="Sig. Strikes", left="1", right="2"), Row(label="Sig. Strikes", left="3", right="4")]
    rows = [
        Row(fetched_at=t(2024, 1, 1, 0, 0, 0), card_url="c", bout_no=1, fighter1="A", fighter2="B",
            status="R2, 3:41", victory_mark=None, stats=stats),
        Row(fetched_at=t(2024, 1, 1, 0, 0, 9), card_url="c", bout_no=1, fighter1="A", fighter2="B",
            status=" END R2 ", victory_mark=None, stats=stats[:1]),
        Row(fetched_at=t(2024, 1, 1, 0, 0, 5), card_url="c", bout_no=1, fighter1="A", fighter2="B",
            status="R2, 4:00", victory_mark=None, stats=stats),  # arrives out of order
        Row(fetched_at=t(2024, 1, 1, 0, 0, 1), card_url="c", bout_no=2, fighter1="C", fighter2="D",
            status="FinalU Dec R3, 5:00", victory_mark="C", stats=stats),
    ]
    schema = spark.read.parquet(os.path.join(sf001, "bout_status.parquet")).schema
    df = spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema)
    out = {r.bout_no: r for r in bouts.current_bout_state(df).collect()}
    assert (out[1].status, out[1].round, out[1].elapsed_s) == ("END R2", 2, 540)
    assert out[1].stats == {"Sig. Strikes": Row(left="1", right="2")}
    assert (out[2].method, out[2].round, out[2].elapsed_s) == ("U Dec", 3, 900)
    assert out[2].stats == {"Sig. Strikes": Row(left="3", right="4")}


def test_upserts_are_idempotent(spark, sf001):
    a = jobs.upsert_fights(spark, sf001)
    assert a.count() == a.select("fight_id").distinct().count()
    p = jobs.refresh_fighter_profiles(spark, sf001)
    assert p.count() == p.select("fighter_id").distinct().count()


def test_every_latin_letter_folds_to_ascii(spark):
    letters = [chr(c) for lo, hi in ((0xC0, 0x250), (0x1E00, 0x1F00)) for c in range(lo, hi) if chr(c).isalpha()]
    rows = spark.createDataFrame([(x,) for x in letters], "x string").select("x", fold_latin(F.col("x")).alias("y")).collect()
    assert [r.x for r in rows if not (r.y and r.y.isascii())] == []


def test_key_score_matches_brute_force(spark):
    rnd = random.Random(5)
    keys = [" ".join(sorted({"".join(rnd.choices("abc", k=rnd.randint(1, 4))) for _ in range(rnd.randint(0, 3))})) for _ in range(150)]
    keys += ["anna lee", "ana lee", "x" * 90 + " y"]
    left, right = (spark.createDataFrame([(k,) for k in keys], f"{side} string") for side in "ab")
    scored = left.crossJoin(right).select("a", "b", token_set_score_of(*(F.filter(F.split(c, " "), lambda w: w != "") for c in "ab")).alias("s"))
    assert [r for r in scored.collect() if r.s != _py_token_set(r.a, r.b)] == []
