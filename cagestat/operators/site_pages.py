"""Stats-site, scorecard-site and broadcast pages to rows.

Every extractor selects from the element trees of ``sources.elements`` by the
sites' own tags and classes, and builds finished rows within each page.
Values stay text; the typing jobs (``normalize_fighter_bios``,
``normalize_dates``) type them.  Some extractors take names of page columns to
``keep`` in front of a page's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.functions.dates import parse_date_text, render_dmy
from cagestat.operators.events import entity_id
from cagestat.sources.elements import find, first, href, links_to, pieces, tagged, text, text_after


def _of_kind(trees: DataFrame, kind: str) -> DataFrame:
    return trees.where(F.col("kind") == kind)


def _or_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def _or_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit(""))


# --- stats site -----------------------------------------------------------------------------------

def _labelled(items: Column, label_class: str) -> Column:
    """Items such as ``<li><i>Date:</i> ...</li>`` as (label in lower case, value)."""
    def split(item: Column) -> Column:
        label = first(tagged("i", label_class), item)
        return F.struct(F.lower(F.regexp_replace(text(label), r"\s*:$", "")).alias("label"),
                        text_after(label, item).alias("value"))
    return F.transform(items, split)


def _value(label: str) -> Column:
    """The value of column ``items`` with this label, the last one if it repeats."""
    same = F.filter("items", lambda i: i["label"] == label)
    return F.get(same, F.size(same) - 1)["value"]


def _box_items() -> Column:
    return _labelled(find(tagged("li", "b-list__box-list-item")), "b-list__box-item-title")


def extract_event_index(trees: DataFrame) -> DataFrame:
    """Listing rows to (event id, name, date, location, url); rows without a link or date drop.

    A missing location is the empty text.
    """
    def event(row: Column) -> Column:
        link = first(tagged("a", "b-link"), row)
        return F.struct(
            href(link).alias("event_url"), text(link).alias("event_name"),
            text(first(tagged("span", "b-statistics__date"), row)).alias("date_text"),
            _or_empty(text(first(tagged("td", "b-statistics__table-col_style_big-top-padding"), row))).alias("event_location"))

    rows = _of_kind(trees, "event_list").select(F.inline(F.transform(find(tagged("tr", "b-statistics__table-row")), event)))
    dated = rows.withColumn("event_date", parse_date_text(F.col("date_text")))
    return dated.where(F.col("event_url").contains("/event-details/") & F.col("event_date").isNotNull()).select(
        entity_id(F.col("event_url"), "event-details/").alias("event_id"), "event_name", "event_date", "event_location",
        "event_url")


def extract_event_headers(trees: DataFrame, *keep: str) -> DataFrame:
    """Event pages to (event id, name, date, location) from the title and labelled items."""
    return _of_kind(trees, "event").select(
        *keep, "url", text(first(tagged("span", "b-content__title-highlight"))).alias("event_name"),
        _box_items().alias("items")).select(
        *keep, entity_id(F.col("url"), "event-details/").alias("event_id"), "event_name",
        parse_date_text(_value("date")).alias("event_date"), _or_empty(_value("location")).alias("event_location"))


def extract_event_bouts(trees: DataFrame) -> DataFrame:
    """Bout rows of event pages: fight id from ``doNav('...')`` and both fighters' names and URLs.

    Rows with fewer than two fighter links are skipped.
    """
    def bout(row: Column) -> Column:
        fighters = find(links_to("fighter-details/"), row)
        one, two = F.get(fighters, F.lit(0)), F.get(fighters, F.lit(1))
        return F.struct(F.regexp_extract(row["attrs"]["onclick"], r"doNav\('([^']*)'\)", 1).alias("fight_url"),
                        text(one).alias("fighter1"), href(one).alias("fighter1_url"),
                        text(two).alias("fighter2"), href(two).alias("fighter2_url"))

    bouts = _of_kind(trees, "event").select(
        "url", F.inline(F.transform(find(tagged("tr", "js-fight-details-click")), bout)))
    return bouts.where(F.col("fighter2_url").isNotNull()).select(
        entity_id(F.col("url"), "event-details/").alias("event_id"),
        entity_id(F.col("fight_url"), "fight-details/").alias("fight_id"), "fight_url",
        "fighter1", "fighter1_url", "fighter2", "fighter2_url")


#: Labelled items of a fighter page and their column names.
BIO_LABELS = {"height": "height", "weight": "weight", "reach": "reach", "stance": "stance",
              "dob": "dob", "slpm": "slpm", "str. acc.": "str_acc", "sapm": "sapm",
              "str. def": "str_def", "td avg.": "td_avg", "td acc.": "td_acc", "td def.": "td_def",
              "sub. avg.": "sub_avg"}


def extract_fighter_bios(trees: DataFrame, *keep: str) -> DataFrame:
    """Fighter pages to raw biography text: name, nickname, record and the labelled items."""
    return _of_kind(trees, "fighter").select(
        *keep, F.regexp_extract("url", r"fighter-details/([A-Za-z0-9]+)", 1).alias("fighter_id"),
        text(first(tagged("span", "b-content__title-highlight"))).alias("name"),
        _or_null(text(first(tagged("p", "b-content__Nickname")))).alias("nickname"),
        text(first(tagged("span", "b-content__title-record"))).alias("record"), _box_items().alias("items")).select(
        *keep, "fighter_id", "name", "nickname", "record", *[_value(k).alias(v) for k, v in BIO_LABELS.items()])


def extract_fight_corners(trees: DataFrame, *keep: str) -> DataFrame:
    """Fight pages to one row per corner: result flag, name, fighter URL and nickname."""
    def corner(person: Column, at: Column) -> Column:
        link = first(tagged("a"), first(tagged("h3", "b-fight-details__person-name"), person))
        return F.struct((at + 1).alias("corner"),
                        text(first(tagged("i", "b-fight-details__person-status"), person)).alias("result"),
                        text(link).alias("name"), href(link).alias("fighter_url"),
                        _or_null(text(first(tagged("p", "b-fight-details__person-title"), person))).alias("nickname"))

    return _of_kind(trees, "fight").select(
        *keep, entity_id(F.col("url"), "fight-details/").alias("fight_id"),
        F.inline(F.transform(find(tagged("div", "b-fight-details__person")), corner)))


def extract_fight_outcomes(trees: DataFrame, *keep: str) -> DataFrame:
    """Fight pages to method, round, time, time format, referee and the judges' scores.

    ``judges`` lists judge and score text; it is empty for fights that were not judged.
    """
    def judge(item: Column) -> Column:
        name = first(tagged("span"), item)
        return F.struct(text(name).alias("judge"), text_after(name, item).alias("score"))

    label = "b-fight-details__label"
    items = find(lambda e: (e["tag"] == "i") & e["attrs"]["class"].contains("b-fight-details__text-item"), F.col("content"))
    scores = F.filter("found", lambda i: (F.size(find(tagged("i", label), i)) == 0) & (F.size(find(tagged("span"), i)) > 0))
    content = first(tagged("div", "b-fight-details__content")).alias("content")
    pages = _of_kind(trees, "fight").select(*keep, "url", "elements", "texts", content).where("content is not null")
    return pages.select(*keep, "url", "elements", "texts", items.alias("found")).select(
        *keep, "url", F.transform(scores, judge).alias("judges"), _labelled(F.col("found"), label).alias("items")).select(
        *keep, entity_id(F.col("url"), "fight-details/").alias("fight_id"), _value("method").alias("method"),
        _value("round").try_cast("int").alias("round"), _value("time").alias("time"),
        _or_null(_value("time format")).alias("time_format"), _or_null(_value("referee")).alias("referee"), "judges")


# --- judges' scorecard site -----------------------------------------------------------------------

def extract_decision_index(trees: DataFrame, first_year: int = 2000, last_year: int = 2025) -> DataFrame:
    """Yearly decision listings to absolute scorecard event URLs, for years in range (inclusive)."""
    year = F.regexp_extract("url", r"/decisions-by-event/(\d{4})", 1).try_cast("int")
    paths = F.transform(find(tagged("tr", "decision")), lambda row: href(first(tagged("a"), first(tagged("td", "list"), row))))
    links = _of_kind(trees, "scorecard_list").where(year.between(first_year, last_year)).select(
        year.alias("year"), F.regexp_extract("url", r"^(https?://[^/]+)", 1).alias("site"), F.explode(paths).alias("path"))
    whole = F.when(F.col("path").startswith("http"), F.col("path")).otherwise(
        F.concat("site", F.lit("/"), F.ltrim("path", F.lit("/"))))
    return links.where(F.col("path").isNotNull()).select("year", whole.alias("event_url")).distinct()


def extract_decision_events(trees: DataFrame) -> DataFrame:
    """Scorecard event pages to name, location and date.

    The heading cell holds the name and then the parts of the location; dates
    become dd/mm/yyyy, and stay as they are if they can't be read.
    """
    heading = pieces(first(tagged("td", "decision-top2"), first(tagged("tr", "top-row"))))
    day = text(first(tagged("td", "decision-bottom2"), first(tagged("tr", "bottom-row"))))
    return _of_kind(trees, "scorecard_event").select(
        "url", _or_empty(day).alias("day"), F.coalesce(heading, F.array().cast("array<string>")).alias("heading")).select(
        F.col("url").alias("event_url"), _or_empty(F.get("heading", F.lit(0))).alias("event_name"),
        F.array_join(F.slice("heading", 2, F.greatest(F.size("heading"), F.lit(1))), ", ").alias("event_location"),
        F.coalesce(render_dmy(parse_date_text(F.col("day"))), "day").alias("event_date"))


def extract_scorecards(trees: DataFrame) -> DataFrame:
    """Decision pages to one row per judge table: judge, both names, round scores and totals (text).

    Names are empty unless the page links both fighters; a missing total is ``-``.
    """
    def scores(row: Column) -> Column:
        cells = F.transform(find(tagged("td"), row), text)
        return F.struct(*[F.get(cells, F.lit(i)).alias(name) for i, name in enumerate(("round", "fighter1", "fighter2"))])

    def card(table: Column, at: Column) -> Column:
        total = scores(first(tagged("tr", "bottom-row"), table))
        return F.struct((at + 1).alias("table_no"),
                        F.get(pieces(first(tagged("td", "judge"), table)), F.lit(0)).alias("judge_name"),
                        F.filter(F.transform(find(tagged("tr", "decision"), table), scores),
                                 lambda r: r["fighter2"].isNotNull()).alias("rounds"),
                        F.coalesce(total["fighter1"], F.lit("-")).alias("total_fighter1"),
                        F.coalesce(total["fighter2"], F.lit("-")).alias("total_fighter2"))

    top, bottom = tagged("td", "decision-top"), tagged("td", "decision-bottom")
    links = F.filter(F.transform(find(lambda e: top(e) | bottom(e)), lambda cell: text(first(tagged("a"), cell))),
                     lambda name: name.isNotNull())
    tables = find(tagged("table", style="border-spacing: 1px; width: 100%"))
    both = F.size("names") >= 2
    return _of_kind(trees, "scorecard").select(F.col("url").alias("fight_url"), links.alias("names"),
                                               F.inline(F.transform(tables, card))).select(
        "fight_url", "table_no", "judge_name",
        F.when(both, F.get("names", F.lit(0))).otherwise("").alias("fighter1"),
        F.when(both, F.get("names", F.lit(1))).otherwise("").alias("fighter2"),
        "rounds", "total_fighter1", "total_fighter2")


# --- broadcast card -------------------------------------------------------------------------------

def _card_bouts(trees: DataFrame, **columns) -> DataFrame:
    """One row per bout block of a card page, numbered from 1; blocks that don't name two fighters are skipped."""
    def bout(block: Column, at: Column) -> Column:
        names = find(tagged("span", "truncate tc db"), block)
        return F.struct((at + 1).alias("bout_no"), text(F.get(names, F.lit(0))).alias("fighter1"),
                        text(F.get(names, F.lit(1))).alias("fighter2"),
                        *[make(block).alias(name) for name, make in columns.items()])

    return _of_kind(trees, "card").select(
        F.col("url").alias("card_url"), "fetched_at",
        F.inline(F.transform(find(tagged("div", "mb6")), bout))).where(F.col("fighter2").isNotNull())


def extract_card_bouts(trees: DataFrame) -> DataFrame:
    """Broadcast card pages to one row per bout: names, status text and winner mark (NULL if none)."""
    def status(block: Column) -> Column:
        clock = first(tagged("div", "ScoreCell__Time"), block)
        return F.coalesce(text(first(tagged("div"), clock)), text(clock))

    return _card_bouts(trees, status=status, victory_mark=lambda block: _or_null(
        text(first(tagged(data_testid="gameStripBarVictory"), block))))


def extract_card_stats(trees: DataFrame) -> DataFrame:
    """Matchup items with exactly two values: label, left and right; a repeated label keeps the last."""
    def stat(item: Column) -> Column:
        values = F.transform(find(tagged("div", "MMAMatchup__Stat__Text"), item), text)
        return F.struct(text(first(tagged("div", "ns9 fw-medium"), item)).alias("label"),
                        _or_null(F.get(values, F.lit(0))).alias("left"), _or_null(F.get(values, F.lit(1))).alias("right"),
                        F.size(values).alias("n"))

    def stats(block: Column) -> Column:
        lists = F.transform(find(tagged(data_wrapping="MMAMatchup"), block), lambda box: find(tagged("li"), box))
        return F.filter(F.transform(F.flatten(lists), stat), lambda s: (s["n"] == 2) & s["label"].isNotNull())

    found = _card_bouts(trees, stats=stats)
    last = F.filter("stats", lambda s, at: ~F.exists(
        F.slice("stats", at + 2, F.size("stats")), lambda later: later["label"] == s["label"]))
    return found.select("card_url", "fetched_at", "bout_no", F.inline(last)).drop("n")
