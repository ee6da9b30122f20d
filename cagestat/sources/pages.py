"""Landed web pages: scanning, kind tagging and table-cell extraction.

``scan_pages`` tags each page by its URL.  ``extract_page_cells`` turns the
statistics tables of stats-site fight pages into long cells
``(page_id, table_no, table_kind, round, col, label, corner, text)``.  It is
the one step that runs Python on the workers: a standard-library
``html.parser`` per page inside ``mapInArrow``, shuffle-free, with a fixed
output schema and an ``error`` column for pages that fail to parse.
Everything after it (typing, pivots, merges) is native.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Page kinds by the text their URL contains (% stands for anything), checked in order.
PAGE_KINDS = [
    ("event", "/event-details/"),
    ("fight", "/fight-details/"),
    ("fighter", "/fighter-details/"),
    ("event_list", "/statistics/events/"),
    ("scorecard_list", "/decisions-by-event/"),
    ("scorecard", "/decision/"),
    ("scorecard_event", "/event/"),
    ("card_list", "/fightcenter/%/year/"),
    ("card", "/fightcenter/"),
    ("card", "/card/"),
]


def page_kind(url: Column) -> Column:
    """The first kind that fits the URL; ``other`` if none does or the URL is NULL."""
    out = F.lit("other")
    for kind, marker in reversed(PAGE_KINDS):
        out = F.when(url.like(f"%{marker}%"), F.lit(kind)).otherwise(out)
    return out


def read_page_files(spark, path: str, pattern: str = "*.html", url_prefix: str | None = None) -> DataFrame:
    """Landed pages stored as files: one row per file with ``page_id``, ``url`` and ``html``.

    Read with the ``binaryFile`` source (one file per row, files spread over
    tasks).  The URL is the file's path, or ``url_prefix`` followed by the
    path below ``path`` when a prefix is given; ``page_id`` hashes the URL.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(path))
    url = F.col("path")
    if url_prefix is not None:
        below = F.regexp_extract(F.col("path"), re.escape(path.rstrip("/")) + r"/(.*)$", 1)
        url = F.concat(F.lit(url_prefix.rstrip("/") + "/"), below)
    return files.select(F.xxhash64(url).alias("page_id"), url.alias("url"),
                        F.decode(F.col("content"), "UTF-8").alias("html"))


def scan_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with their kind; pages with a ``status`` other than 200 are dropped, if they carry one."""
    kept = pages.where(F.col("status") == 200) if "status" in pages.columns else pages
    return kept.withColumn("kind", page_kind(F.col("url")))


CELL_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("table_no", pa.int32()),
    ("table_kind", pa.string()), ("round", pa.int32()), ("col", pa.int32()),
    ("label", pa.string()), ("corner", pa.int32()), ("text", pa.string()),
    ("fighter_url", pa.string()), ("error", pa.string()),
])

CELL_DDL = ("page_id bigint, url string, table_no int, table_kind string, round int, col int, "
            "label string, corner int, text string, fighter_url string, error string")


class _Tables(HTMLParser):
    """Collects tables as rows of cells; a cell is the list of its ``<p>`` texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.links = [], []
        self._row = self._cell = self._p = None
        self._depth = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._depth += 1
            self.tables.append({"head": [], "rows": []})
        elif tag == "tr" and self._depth:
            self._row = []
        elif tag in ("td", "th") and self._depth:
            if self._row is None:  # a heading cell straight inside thead
                self._row = []
            self._cell = {"tag": tag, "ps": [], "text": ""}
        elif tag == "p" and self._cell is not None:
            self._p = ""
        elif tag == "a":
            href = dict(attrs).get("href") or ""
            if "fighter-details/" in href and not self._depth:
                self.links.append(href.strip())

    def handle_endtag(self, tag):
        if tag == "table" and self._depth:
            self._depth -= 1
        elif tag == "p" and self._p is not None and self._cell is not None:
            self._cell["ps"].append(self._p.strip())
            self._p = None
        elif tag in ("td", "th") and self._cell is not None and self._row is not None:
            self._row.append(self._cell)
            self._cell = None
        elif tag in ("tr", "thead") and self._row is not None and self.tables:
            table = self.tables[-1]
            if self._row and all(c["tag"] == "th" for c in self._row) and not table["head"] \
                    and len(self._row) > 1:
                table["head"] = [c["text"].strip() for c in self._row]
            else:
                table["rows"].append(self._row)
            self._row = None

    def handle_data(self, data):
        if self._p is not None:
            self._p += data
        if self._cell is not None:
            self._cell["text"] += data


def _cells_of_page(page_id, url, html):
    parser = _Tables()
    parser.feed(html or "")
    out = []
    for t_no, table in enumerate(parser.tables, start=1):
        head = table["head"]
        if "KD" in head:
            kind = "totals"
        elif "Head" in head:
            kind = "breakdown"
        else:
            continue
        current_round = None
        for row in table["rows"]:
            text = " ".join(c["text"].strip() for c in row).strip()
            if len(row) == 1 and text.startswith("Round "):
                num = text.split()[-1]
                current_round = int(num) if num.isdigit() else None
                continue
            for col, cell in enumerate(row):
                label = head[col] if col < len(head) else f"col{col}"
                values = cell["ps"] or [cell["text"].strip()]
                for corner, value in enumerate(values, start=1):
                    link = parser.links[corner - 1] if corner - 1 < len(parser.links) else None
                    out.append((page_id, url, t_no, kind, current_round, col, label, corner,
                                value, link, None))
    return out


#: Pages whose cells are held at once: a page has hundreds.
PAGES_AT_ONCE = 50


def _extract_batches(batches):
    for batch in (whole.slice(at, PAGES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAGES_AT_ONCE)):
        cols = {name: batch.column(name).to_pylist() for name in ("page_id", "url", "html")}
        rows = []
        for pid, url, html in zip(cols["page_id"], cols["url"], cols["html"]):
            try:
                rows.extend(_cells_of_page(pid, url, html))
            except Exception as exc:  # a malformed page becomes one error row
                rows.append((pid, url, None, None, None, None, None, None, None, None,
                             f"{type(exc).__name__}: {exc}"))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(CELL_SCHEMA.names, r)) for r in rows], schema=CELL_SCHEMA)


def extract_page_cells(pages: DataFrame) -> DataFrame:
    """Statistics table cells of fight pages, one row per (table, round, column, corner)."""
    fights = scan_pages(pages).where(F.col("kind") == "fight").select("page_id", "url", "html")
    return fights.mapInArrow(_extract_batches, CELL_DDL)


def extract_card_index(pages: DataFrame, first_year: int = 1993, last_year: int = 2025,
                       base: str | None = None) -> DataFrame:
    """Absolute card URLs listed on yearly broadcast listing pages, placeholders skipped.

    The ``option data-url`` values are pulled with a native
    ``regexp_extract_all``; relative paths are joined to the page's origin.
    """
    listings = scan_pages(pages).where(F.col("kind") == "card_list")
    year = F.regexp_extract("url", r"/year/(\d{4})", 1).try_cast("int")
    listings = listings.withColumn("year", year).where(F.col("year").between(first_year, last_year))
    origin = F.lit(base) if base else F.regexp_extract("url", r"^(https?://[^/]+)", 1)
    paths = F.regexp_extract_all("html", F.lit(r"<option[^>]*data-url=\"([^\"]*)\""), 1)
    links = listings.select("page_id", "year", origin.alias("origin"), F.explode(paths).alias("path"))
    links = links.where((F.trim("path") != "#") & (F.trim("path") != ""))
    absolute = F.when(F.col("path").startswith("http"), F.col("path")).otherwise(
        F.concat(F.col("origin"), F.when(F.col("path").startswith("/"), F.lit("")).otherwise(F.lit("/")),
                 F.col("path")))
    return links.select("year", absolute.alias("card_url")).distinct()
