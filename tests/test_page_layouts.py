"""Extraction from small pages in the sites' layout; all names and numbers are made up for the tests."""

from cagestat.operators import site_pages
from cagestat.sources import pages as pg
from cagestat.sources.elements import extract_links, page_elements

FIGHT = """<body><div class="b-fight-details__persons clearfix">
<div class="b-fight-details__person"><i class="b-fight-details__person-status b-fight-details__person-status_style_gray"> L </i>
 <h3 class="b-fight-details__person-name"><a class="b-link" href="http://s.test/fighter-details/f1 ">Ann&nbsp;One</a></h3>
 <p class="b-fight-details__person-title">"Ace" </p></div>
<div class="b-fight-details__person"><i class="b-fight-details__person-status"> W </i>
 <h3 class="b-fight-details__person-name"><a href="http://s.test/fighter-details/f2">Bea Two</a></h3>
 <p class="b-fight-details__person-title"> </p></div></div>
<div class="b-fight-details__content"><p class="b-fight-details__text">
<i class="b-fight-details__text-item_first"><i class="b-fight-details__label"> Method: </i><i> Decision - Split </i></i>
<i class="b-fight-details__text-item"><i class="b-fight-details__label">Round:</i> 3 </i>
<i class="b-fight-details__text-item"><i class="b-fight-details__label">Time:</i> 5:00 </i>
<i class="b-fight-details__text-item"><i class="b-fight-details__label">Time format:</i> 3 Rnd (5-5-5) </i>
<i class="b-fight-details__text-item"><i class="b-fight-details__label">Referee:</i> <span>Cy Three</span></i></p>
<p class="b-fight-details__text"><i class="b-fight-details__text-item_first"><i class="b-fight-details__label">Details:</i></i>
<i class="b-fight-details__text-item"><span>Di Four</span> 28 - 29. </i>
<i class="b-fight-details__text-item"><span>Ed Five</span> 29 - 28. </i></p></div></body>"""

CARD = """<div class="mb6"><span class="truncate tc db">Ann One</span><span class="truncate tc db">Bea Two</span>
<div class="ScoreCell__Time Gamestrip__Time ScoreCell__Time--post"><div>Final<b>Sub</b>R2, 1:10</div></div>
<div data-testid="gameStripBarVictory">Bea Two</div><div data-wrapping="MMAMatchup"><ul>
<li><div class="MMAMatchup__Stat ns8 MMAMatchup__Stat__Text">3</div><div class="ns9 fw-medium ttu nowrap">KD</div>
<div class="MMAMatchup__Stat ns8 MMAMatchup__Stat__Text">0</div></li><li><div class="ns9 fw-medium">no values</div></li></ul></div></div>
<div class="mb6"></div>
<div class="mb6"><span class="truncate tc db">Flo Six</span><span class="truncate tc db">Gil Seven</span>
<div class="ScoreCell__Time ScoreCell__Time--in">R1, 4:50</div></div>"""


def trees(spark, *pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    return page_elements(spark.createDataFrame(rows, "page_id bigint, url string, html string"))


def test_fight_page(spark):
    page = trees(spark, ("http://s.test/fight-details/ab", FIGHT), ("http://s.test/fight-details/none", None))
    corners = [tuple(r) for r in site_pages.extract_fight_corners(page).orderBy("corner").collect()]
    assert corners == [("ab", 1, "L", "Ann One", "http://s.test/fighter-details/f1", '"Ace"'),
                       ("ab", 2, "W", "Bea Two", "http://s.test/fighter-details/f2", None)]
    [out] = site_pages.extract_fight_outcomes(page).collect()
    assert tuple(out)[:6] == ("ab", "Decision - Split", 3, "5:00", "3 Rnd (5-5-5)", "Cy Three")
    assert [tuple(j) for j in out.judges] == [("Di Four", "28 - 29."), ("Ed Five", "29 - 28.")]
    assert [r.href for r in extract_links(page, "fighter-details/", "b-link").collect()] == ["http://s.test/fighter-details/f1"]


def test_card_page_with_several_bouts(spark):
    page = trees(spark, ("http://s.test/mma/fightcenter/_/id/1", CARD))
    bouts = site_pages.extract_card_bouts(page).drop("card_url", "fetched_at").orderBy("bout_no").collect()
    assert [tuple(b) for b in bouts] == [(1, "Ann One", "Bea Two", "FinalSubR2, 1:10", "Bea Two"),
                                         (3, "Flo Six", "Gil Seven", "R1, 4:50", None)]
    stats = site_pages.extract_card_stats(page).drop("card_url", "fetched_at").collect()
    assert [tuple(s) for s in stats] == [(1, "KD", "3", "0")]


def test_scorecard_without_both_names(spark):
    page = trees(spark, ("http://s.test/decision/1/x", """<td class="decision-top"><a>Ann One</a></td>
        <table style="border-spacing: 1px; width: 100%"><tr><td class="judge"><a>Di Four</a><br>ringside</td></tr>
        <tr class="decision"><td>1</td><td>10</td><td>9</td></tr><tr class="decision"><td>2</td></tr></table>"""))
    [card] = site_pages.extract_scorecards(page).collect()
    assert (card.table_no, card.judge_name, card.fighter1, card.fighter2) == (1, "Di Four", "", "")
    assert [tuple(r) for r in card.rounds] == [("1", "10", "9")] and card.total_fighter1 == "-"


def test_page_kinds(spark):
    urls = {"http://s.test/statistics/events/completed": "event_list", "http://s.test/decisions-by-event/2024/": "scorecard_list",
            "http://s.test/decision/1/x": "scorecard", "http://s.test/event/1/x": "scorecard_event",
            "http://s.test/mma/fightcenter/_/league/l/year/2024": "card_list", "http://s.test/mma/fightcenter/_/id/1": "card",
            "http://s.test/about": "other", None: "other"}
    pages = spark.createDataFrame([(1, u, "") for u in urls], "page_id bigint, url string, html string")
    assert {r.url: r.kind for r in pg.scan_pages(pages).collect()} == urls
