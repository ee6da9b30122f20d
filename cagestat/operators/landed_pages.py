"""Newly landed stats-site pages to the tables that the analytics read.

Each page is parsed once into its element tree.  Everything about a page, its
soundness too, is decided within the page; only finished rows are shuffled, to
keep the newest sound page of each event, fight and fighter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cagestat.operators.events import entity_id
from cagestat.operators.fight_pages import typed_value
from cagestat.operators.site_pages import (extract_event_headers, extract_fight_corners, extract_fight_outcomes,
                                           extract_fighter_bios)
from cagestat.session import stored
from cagestat.sources.elements import find, first, href, links_to, page_elements, tagged, text
from cagestat.sources.pages import page_kind

ROUND_SECONDS = 300
ROUND_HEADING = r"^Round (\d+)$"

#: Pair and count columns of a round row: its table, and its label there.
PAIRS = {"sig": ("totals", "Sig. str."), "sig_head": ("strikes", "Head"), "sig_body": ("strikes", "Body"),
         "sig_leg": ("strikes", "Leg"), "sig_dist": ("strikes", "Distance"), "sig_clinch": ("strikes", "Clinch"),
         "sig_ground": ("strikes", "Ground"), "total_strike": ("totals", "Total str."), "takedown": ("totals", "Td")}
COUNTS = {"kd": "KD", "sub_att": "Sub. att", "reversals": "Rev.", "ctrl_time": "Ctrl"}
#: Columns in table order: a fighter's own numbers, then the opponent's.
OWN = ["sig_land", "sig_att", "kd", *[f"{p}_{part}" for p in list(PAIRS)[1:] for part in ("land", "att")], *list(COUNTS)[1:]]
OPPONENTS = {"kd_taken": "kd"} | {f"{p}_{new}": f"{p}_{part}" for p in list(PAIRS)[1:] for new, part in
                                  (("taken", "land"), ("seen", "att"))} | {
    "sub_seen": "sub_att", "reversals_taken": "reversals", "ctrl_time_taken": "ctrl_time"}


def landed_trees(site_pages: DataFrame) -> DataFrame:
    """Element trees of the answered event, fight and fighter pages."""
    pages = site_pages.withColumn("page_id", F.xxhash64("url", "fetched_at"))
    return page_elements(pages, ["event", "fight", "fighter"])


def _read_tables() -> Column:
    """Each table of rounds: its headings, and its rows as cells that list their values, one a corner."""
    def headings(table: Column) -> Column:
        return F.transform(find(tagged("th"), table), lambda h: F.struct(h["seq"].alias("seq"), text(h).alias("text")))

    def row(element: Column) -> Column:
        return F.struct(element["seq"].alias("seq"), F.transform(
            find(tagged("td"), element), lambda cell: F.transform(find(tagged("p"), cell), text)).alias("cells"))

    headed = F.transform(find(tagged("table")), lambda table: F.struct(table.alias("table"), headings(table).alias("heads")))
    of_rounds = F.filter(headed, lambda t: F.exists(t["heads"], lambda h: h["text"].startswith("Round ")))
    return F.transform(of_rounds, lambda t: F.struct(t["heads"], F.transform(find(tagged("tr"), t["table"]), row).alias("rows")))


def _round_table(label: str) -> Column:
    """The per-round one of ``tables`` that has a column ``label``: its labels, and each round's cells.

    NULL if the page has no such table.
    """
    def rounds(table: Column) -> Column:
        def numbered(row: Column) -> Column:
            above = F.filter(table["heads"], lambda h: (h["seq"] < row["seq"]) & h["text"].startswith("Round "))
            number = F.regexp_extract(F.element_at(F.concat(F.array(F.lit("")), above["text"]), -1), ROUND_HEADING, 1)
            return F.struct(number.try_cast("int").alias("round"), row["cells"].alias("cells"))

        labels = F.filter(table["heads"]["text"], lambda h: ~h.startswith("Round "))
        rows = F.transform(F.filter(table["rows"], lambda r: F.size(r["cells"]) > 0), numbered)
        return F.struct(labels.alias("labels"), F.filter(rows, lambda r: r["round"].isNotNull()).alias("rounds"))

    own = F.filter("tables", lambda t: F.array_contains(t["heads"]["text"], label))
    return F.get(F.filter(F.transform(own, rounds), lambda t: F.size(t["rounds"]) > 0), F.lit(0))


def _numbers(table: Column) -> Column:
    return F.array_sort(F.transform(table["rounds"], lambda r: r["round"]))


def _full(table: Column) -> Column:
    """Whether every column of every round has a value for both corners."""
    return F.forall(table["rounds"], lambda r: (F.size(r["cells"]) == F.size(table["labels"])) & F.forall(
        r["cells"], lambda c: (F.size(c) == 2) & ~F.array_contains(c, "")))


def check_fight_pages(trees: DataFrame) -> DataFrame:
    """Fight pages with their fighters, their two per-round tables and what is wrong with them.

    ``problem`` is NULL for a sound page: it links two different fighters, both
    tables hold the same rounds, and every cell has a value for each corner.
    """
    def fighter(person: Column) -> Column:
        return entity_id(href(first(links_to("fighter-details/"), person)), "fighter-details/")

    read = trees.where(F.col("kind") == "fight").select(
        "page_id", "url", "fetched_at", "error", entity_id(F.col("url"), "fight-details/").alias("fight_id"),
        F.transform(find(tagged("div", "b-fight-details__person")), fighter).alias("fighters"),
        _read_tables().alias("tables"))
    read = read.withColumns({"totals": _round_table("KD"), "strikes": _round_table("Head")}).drop("tables")
    totals, strikes = F.col("totals"), F.col("strikes")
    one, two = F.get("fighters", F.lit(0)), F.get("fighters", F.lit(1))
    problem = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(~F.coalesce((one != two) & (one != "") & (two != ""), F.lit(False)), "does not link two different fighters")
               .when(totals.isNull() | strikes.isNull(), "lacks a table of rounds")
               .when(_numbers(totals) != _numbers(strikes), "tables hold different rounds")
               .when(~(_full(totals) & _full(strikes)), "lacks values of a round"))
    return read.withColumn("problem", problem).drop("error")


def newest(pages: DataFrame, key: str) -> DataFrame:
    """The page fetched last of each ``key``; each task passes on one page of a key."""
    order = Window.partitionBy(key).orderBy(F.desc("fetched_at"), "page_id")
    return pages.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == 1).drop("_place")


def round_results(sound: DataFrame) -> DataFrame:
    """One row per round and corner of sound fight pages, with the opponent's numbers beside.

    Significant strikes come from the totals table, even where the other
    table differs; targets and positions come from the other one.
    """
    def cell(table: str, label: str, corner: Column) -> Column:
        at = F.array_position(F.col(f"{table}.labels"), label).cast("int") - 1
        return F.get(F.get(F.col(f"{table}_cells"), at), corner)

    strikes = F.filter("strikes.rounds", lambda r: r["round"] == F.col("totals_round"))
    rows = sound.select("*", F.inline("totals.rounds").alias("totals_round", "totals_cells")).withColumn(
        "strikes_cells", F.get(strikes, F.lit(0))["cells"])

    labels = [*PAIRS.values(), *(("totals", label) for label in COUNTS.values())]

    def typed(at: int) -> Column:
        texts = F.array(*[cell(table, label, F.lit(at)) for table, label in labels])
        return F.transform(texts, lambda t: F.struct(*[typed_value(t)[part].alias(part) for part in ("landed", "attempted", "number")]))

    def corner(at: int) -> Column:
        values = []
        for place, name in enumerate([*PAIRS, *COUNTS]):
            value = F.get(f"typed_{at}", F.lit(place))
            values += [value["number"].cast("int").alias(name)] if name in COUNTS else [
                value["landed"].alias(f"{name}_land"), value["attempted"].alias(f"{name}_att")]
        return F.struct(F.get("fighters", F.lit(at)).alias("fighter_id"), *values)

    rows = rows.withColumns({"typed_0": typed(0), "typed_1": typed(1)})
    both = rows.select(F.concat_ws("-", "fight_id", "totals_round").alias("rd_id"), corner(0).alias("a"), corner(1).alias("b"))
    sides = both.select("rd_id", F.inline(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                                  F.struct(F.col("b").alias("own"), F.col("a").alias("other")))))
    return sides.select("rd_id", "own.fighter_id", *[f"own.{c}" for c in OWN],
                        *[F.col(f"other.{c}").alias(name) for name, c in OPPONENTS.items()])


def rows_of(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows whose ``page_id`` is among ``pages``, which has each once.

    Spark would move a semi join below the extraction of the rows, and shuffle whole pages for it.
    """
    return rows.join(pages.select("page_id"), "page_id").drop("page_id")


def fight_rows(trees: DataFrame, pages: DataFrame) -> DataFrame:
    """Fights with their event, corners, winner and outcome; ``pages`` tells the one page of each fight."""
    corners = rows_of(pages, extract_fight_corners(trees, "page_id")).groupBy("fight_id").agg(*[
        F.max(F.when(F.col("corner") == n, entity_id(F.col("fighter_url"), "fighter-details/"))).alias(f"fighter_{n}_id") for n in (1, 2)],
        F.max(F.when(F.col("result") == "W", entity_id(F.col("fighter_url"), "fighter-details/"))).alias("winner_id"))
    events = rows_of(pages, trees.where(F.col("kind") == "fight").select(
        "page_id", entity_id(F.col("url"), "fight-details/").alias("fight_id"), F.col("url").alias("fight_url"),
        entity_id(href(first(links_to("event-details/"))), "event-details/").alias("event_id"))).distinct()
    outcomes = rows_of(pages, extract_fight_outcomes(trees, "page_id")).distinct()
    return events.join(corners, "fight_id", "left").join(outcomes, "fight_id", "left").select(
        "fight_id", "event_id", "method", "fighter_1_id", "fighter_2_id", "winner_id",
        F.regexp_extract("time_format", r"^(\d+)", 1).try_cast("int").alias("rds_sched"),
        F.col("round").alias("rd_ended"), F.col("time").alias("end_time"), "referee", "fight_url")


def round_rows(results: DataFrame, fights: DataFrame) -> DataFrame:
    """Rounds with their length: the last one ends with the fight, the others are full."""
    rounds = results.select("rd_id", F.substring_index("rd_id", "-", 1).alias("fight_id"),
                            F.substring_index("rd_id", "-", -1).cast("int").alias("rd_num")).distinct()
    ended = fights.select("fight_id", "rd_ended", typed_value(F.col("end_time"))["number"].cast("int").alias("seconds"))
    length = F.when(F.col("rd_num") == F.col("rd_ended"), F.col("seconds")).otherwise(F.lit(ROUND_SECONDS))
    return rounds.join(ended, "fight_id", "left").select("rd_id", "fight_id", "rd_num", length.alias("rd_length"))


def ingest_landed_pages(site_pages: DataFrame, path: str) -> DataFrame:
    """Write the tables of newly landed pages under ``path`` and return the round statistics.

    Writes ``fight_events``, ``fights``, ``rounds``, ``fighters`` and
    ``round_results``, each as ``<name>.parquet``, and ``broken_pages`` with the
    url, fetch time and problem of every page set aside.  A fight without a
    sound page is in none of the tables.
    """
    spark = site_pages.sparkSession
    trees = stored(landed_trees(site_pages), "page_trees")

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}.parquet")

    checked = stored(check_fight_pages(trees), "checked_fights")
    sound = newest(checked.where("problem is null"), "fight_id")
    results = write("round_results", round_results(sound))
    others = trees.where(F.col("kind") != "fight")
    unread = others.where("error is not null").select("url", "fetched_at", F.col("error").alias("problem"))
    write("broken_pages", checked.where("problem is not null").select("url", "fetched_at", "problem").union(unread).distinct())

    latest = newest(others.where("error is null").select("page_id", "url", "fetched_at"), "url")
    urls = latest.where(page_kind(F.col("url")) == "event").select(
        entity_id(F.col("url"), "event-details/").alias("event_id"), F.col("url").alias("event_url"))
    headers = rows_of(latest, extract_event_headers(others, "page_id"))
    write("fight_events", headers.distinct().join(urls.distinct(), "event_id"))
    write("fighters", rows_of(latest, extract_fighter_bios(others, "page_id")).distinct())
    fights = write("fights", fight_rows(trees, sound))
    write("rounds", round_rows(results, fights))
    return results
