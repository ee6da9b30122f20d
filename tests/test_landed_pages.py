"""Landed pages against a plain text search of their source, and prices by round against SQL."""

import datetime
import os
import re

import pytest
from conftest import assert_same, data_dir, duck
from pyspark.sql import functions as F

from cagestat.operators import inplay, landed_pages
from cagestat.operators.fight_pages import typed_value
from cagestat.operators.inplay import INPLAY_PRICES_BY_ROUND_SQL
from cagestat.plans import jobs
from cagestat.session import stored

PAIRS = ["Head", "Body", "Leg", "Distance", "Clinch", "Ground"]


def number(text):
    if text == "---":
        return 0
    if re.fullmatch(r"\d+:\d\d", text):
        return int(text[:-3]) * 60 + int(text[-2:])
    return int(text) if text.isdigit() else None


def pair(text):
    return [0, 0] if text == "---" else [int(x) for x in text.split(" of ")]


def page_rounds(html):
    """{(round, corner): own numbers} of one page, None for a broken one."""
    people = re.findall(r'person-link" href="[^"]*/fighter-details/(\w+)"', html)
    tables = {}
    for table in re.findall(r"(?s)<table.*?(?:</table>|$)", html):
        parts = re.split(r"<th[^>]*>Round (\d+)</th>", table)
        if len(parts) > 1:
            labels = re.findall(r"<th[^>]*>([^<]*)</th>", parts[0])
            rounds = {}
            for n, part in zip(parts[1::2], parts[2::2]):
                cells = [[re.sub(r"<[^>]*>", "", p).strip() for p in re.findall(r"(?s)<p[^>]*>(.*?)</p>", cell)]
                         for cell in re.findall(r"(?s)<td[^>]*>(.*?)</td>", part)]
                if len(cells) != len(labels) or any(len(c) != 2 or "" in c for c in cells):
                    return None
                rounds[int(n)] = dict(zip(labels, cells))
            tables["totals" if "KD" in labels else "strikes"] = rounds
    if len(set(people)) != 2 or len(tables) != 2 or set(tables["totals"]) != set(tables["strikes"]):
        return None
    out = {}
    for n, total in tables["totals"].items():
        for corner, fighter in enumerate(people):
            strikes = [x for label in PAIRS for x in pair(tables["strikes"][n][label][corner])]
            out[n, fighter] = [*pair(total["Sig. str."][corner]), number(total["KD"][corner]), *strikes,
                               *pair(total["Total str."][corner]), *pair(total["Td"][corner]),
                               *[number(total[label][corner]) for label in ("Sub. att", "Rev.", "Ctrl")]]
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001"])
def test_round_statistics_equal_a_text_search(spark, tables, tmp_path):
    pages = duck("SELECT url, fetched_at, html FROM site_pages WHERE status = 200 AND url LIKE '%/fight-details/%' ORDER BY fetched_at",
                 data_dir(tables))
    expected = {}
    for url, html in zip(pages.url, pages.html):
        rounds = page_rounds(html)
        if rounds:
            fight = re.search(r"fight-details/(\w+)", url)[1]
            expected[fight] = {(f"{fight}-{n}", fighter): tuple(values) for (n, fighter), values in rounds.items()}
    expected = {key: values for rounds in expected.values() for key, values in rounds.items()}
    rows = jobs.ingest_landed_pages(spark, data_dir(tables), str(tmp_path)).collect()
    assert {(r.rd_id, r.fighter_id): tuple(r[c] for c in landed_pages.OWN) for r in rows} == expected
    assert len(rows) == len(expected)
    by_round = {}
    for r in rows:
        by_round.setdefault(r.rd_id, []).append(r)
    for a, b in by_round.values():
        assert all(a[taken] == b[own] and b[taken] == a[own] for taken, own in landed_pages.OPPONENTS.items())
    fights = spark.read.parquet(os.path.join(tmp_path, "fights.parquet"))
    assert {r.fight_id for r in fights.collect()} == {key[0].split("-")[0] for key in expected}
    assert spark.read.parquet(os.path.join(tmp_path, "rounds.parquet")).count() == len(by_round)


def test_broken_and_older_pages(spark, tmp_path):
    good = duck("SELECT url, fetched_at, html FROM site_pages WHERE status = 200 AND url LIKE '%/fight-details/%' LIMIT 1", data_dir("sf0.01"))
    url, at, html = good.url[0], good.fetched_at[0].to_pydatetime(), good.html[0]
    cut = html[:html.rindex("<td")]
    # Made-up deliveries: an older good page, then newer ones that are cut off, empty or failed.
    rows = [(url, at.replace(year=2020), 200, html), (url, at.replace(year=2021), 200, cut), (url, at.replace(year=2022), 200, None),
            (url, at.replace(year=2023), 503, html)]
    pages = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")
    found = landed_pages.ingest_landed_pages(pages, str(tmp_path / "some"))
    assert found.count() == len(page_rounds(html))
    problems = spark.read.parquet(str(tmp_path / "some/broken_pages.parquet")).orderBy("fetched_at")
    assert [r.problem for r in problems.collect()] == ["lacks values of a round", "does not link two different fighters"]
    assert landed_pages.ingest_landed_pages(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_only_extracted_rows_are_shuffled(spark, sf0001):
    """Whole pages stay where they are, even if the list of current pages is too long to broadcast."""
    trees = stored(landed_pages.landed_trees(spark.read.parquet(f"{sf0001}/site_pages.parquet")), "trees")
    sound = landed_pages.newest(landed_pages.check_fight_pages(trees).where("problem is null"), "fight_id").select("page_id")
    sound = stored(sound, "sound")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        fights = landed_pages.fight_rows(trees, sound)
        plan = spark._jvm.PythonSQLUtils.explainString(fights._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part.strip().split("\n")[0]]
    assert shuffles and not any("elements" in part for part in shuffles)
    assert fights.count() == sound.count()


def test_typed_values_of_odd_texts(spark):
    """Texts that fit no pattern, or only nearly, and numbers too large for an integer."""
    expected = {"---": (0, 0, 0.0), " 3 of 7 ": (3, 7, None), "99999999999 of 3": (None, 3, None), "4:59": (None, None, 299.0),
                "42.5%": (None, None, 42.5), "-3": (None, None, -3.0), **dict.fromkeys(["--", "", None, "4:5", "3 of", "99999999999"], (None,) * 3)}
    rows = spark.createDataFrame([(text,) for text in expected], "text string")
    typed = typed_value(F.col("text"))
    found = rows.select("text", *[typed[name].alias(name) for name in ("landed", "attempted", "number")]).collect()
    assert {r.text: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.001"])
def test_inplay_prices(spark, tables):
    expected = duck(INPLAY_PRICES_BY_ROUND_SQL, data_dir(tables))
    assert len(expected)
    assert_same(jobs.inplay_prices_by_round(spark, data_dir(tables)), expected)


def test_inplay_prices_of_odd_rows(spark, tmp_path):
    """Repeats, ties, missing values, a bout on two cards, and bouts that no card shows; all rows are made up."""
    def at(minute):
        return datetime.datetime(2024, 5, 4, 20, minute)

    def price(bout, minute, name, value, market="h2h", ingested=0, book="b"):
        return bout, at(0), book, market, name, value, at(minute), at(minute + ingested)

    feed = [price("x", m, name, 1.5 + m / 10 + k) for m in (1, 5, 9, 20) for k, name in enumerate((" Ann", "Bea"))]
    feed += [*feed, price("x", 5, "Bea", 9.0, ingested=1), price("x", 5, "Bea", 8.0, ingested=1), price("x", 1, " Ann", None),
             price("x", 9, "Bea", float("nan"), ingested=2), price("x", 9, "Over", 2.0, "totals"), price("x", 5, "Bea", 3.0, book=None),
             price("other", 5, "Ann", 2.0), price("other", 5, "Cat", 2.0), price("one", 5, "Ann", 2.0)]
    cards = [(card, 1, "ANN", "bea ", status, at(m)) for card in ("card", "again")
             for m, status in ((0, "PRE-FIGHT"), (4, "R1, 1:00"), (4, "R1, 1:00"), (8, "R2, 1:00"), (8, None), (15, "FinalSub R2, 3:00"))]
    spark.createDataFrame(feed, "bout_id string, commence_time timestamp, book string, market string, name string, price double, "
                          "snapshot_ts timestamp, ingested_at timestamp").write.parquet(str(tmp_path / "feed"))
    spark.createDataFrame([*cards, ("none", 1, None, "Bea", "R1, 1:00", at(4))], "card_url string, bout_no int, fighter1 string, "
                          "fighter2 string, status string, fetched_at timestamp").write.parquet(str(tmp_path / "cards"))
    odds, status = (spark.read.parquet(str(tmp_path / name)) for name in ("feed", "cards"))
    sql = INPLAY_PRICES_BY_ROUND_SQL.replace("odds_snapshots", f"'{tmp_path}/feed/*.parquet'").replace("bout_status", f"'{tmp_path}/cards/*.parquet'")
    found = inplay.inplay_prices_by_round(odds, status)
    assert found.count() == 14
    assert_same(found, duck(sql, str(tmp_path)))


def test_only_prices_of_linked_bouts_are_shuffled(spark, sf0001):
    odds, status = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("odds_snapshots", "bout_status"))
    links = stored(inplay.link_card_bouts(odds, status), "links")
    plan = inplay.linked_prices(odds, links)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")  # what runs first stands last
    assert plan.count("odds_snapshots.parquet") == 1
    assert "odds_snapshots.parquet" not in inplay.inplay_prices_by_round(odds, status)._jdf.queryExecution().executedPlan().toString()
