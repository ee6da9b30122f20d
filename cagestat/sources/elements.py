"""Landed pages as element trees that native expressions select from.

``page_elements`` parses each page once and keeps one row per page: its
elements in document order, and its pieces of text.  An element knows how many
elements and pieces lie inside it, so ``find`` looks at a slice of the page and
extraction needs no shuffle and no second parse.
"""

from __future__ import annotations

from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cagestat.sources.pages import scan_pages

Match = Callable[[Column], Column]

#: Elements without content or end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Pages a task turns into Arrow rows at once.
PAGES_AT_ONCE = 32

TREE_DDL = ("page_id bigint, url string, kind string, fetched_at timestamp, "
            "elements array<struct<seq: int, size: int, tag: string, attrs: map<string, string>, "
            "piece: int, pieces: int>>, texts array<string>, error string")
_ELEMENT = pa.struct([("seq", pa.int32()), ("size", pa.int32()), ("tag", pa.string()),
                      ("attrs", pa.map_(pa.string(), pa.string())), ("piece", pa.int32()), ("pieces", pa.int32())])


class _Tree(HTMLParser):
    """Numbers elements and texts from 1; ``size`` and ``pieces`` count what an element holds."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.texts, self.open = [], [], []

    def handle_starttag(self, tag, attrs):
        element = {"seq": len(self.elements) + 1, "size": 0, "tag": tag,
                   "attrs": [(k, v or "") for k, v in dict(attrs).items()], "piece": len(self.texts) + 1, "pieces": 0}
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(e["tag"] == tag for e in reversed(self.open)):
            while self._end() != tag:
                pass

    def handle_data(self, data):
        self.texts.append(data)

    def close(self):
        super().close()
        while self.open:
            self._end()

    def _end(self) -> str:
        element = self.open.pop()
        element["size"] = len(self.elements) - element["seq"]
        element["pieces"] = len(self.texts) + 1 - element["piece"]
        return element["tag"]


def _parse(html: str | None) -> dict:
    tree = _Tree()
    try:
        tree.feed(html or "")
        tree.close()
    except Exception as problem:  # one malformed page must not end the job; its row says why it is empty
        return {"elements": [], "texts": [], "error": f"{type(problem).__name__}: {problem}"}
    return {"elements": tree.elements, "texts": tree.texts, "error": None}


def _parse_batches(batches):
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            part = batch.slice(at, PAGES_AT_ONCE)
            parsed = [_parse(html) for html in part["html"].to_pylist()]
            columns = [part[name] for name in ("page_id", "url", "kind", "fetched_at")]
            columns += [pa.array([p["elements"] for p in parsed], pa.list_(_ELEMENT)),
                        pa.array([p["texts"] for p in parsed], pa.list_(pa.string())),
                        pa.array([p["error"] for p in parsed], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "kind", "fetched_at", "elements", "texts", "error"])


def page_elements(pages: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """One row per page of the given kinds: its elements, its texts, or the error that kept it from parsing.

    ``fetched_at`` is NULL for pages that carry no fetch time.
    """
    scanned = scan_pages(pages)
    if kinds:
        scanned = scanned.where(F.col("kind").isin(kinds))
    fetched = F.col("fetched_at") if "fetched_at" in scanned.columns else F.lit(None)
    return scanned.select("page_id", "url", "kind", fetched.cast("timestamp").alias("fetched_at"),
                          "html").mapInArrow(_parse_batches, TREE_DDL)


def tagged(tag: str | None = None, classes: str = "", **attrs: str) -> Match:
    """Matches elements by tag, by class names they must all carry, and by exact attributes (``_`` for ``-``)."""
    def match(e: Column) -> Column:
        found = e["tag"] == tag if tag else F.lit(True)
        own = F.split(F.coalesce(e["attrs"]["class"], F.lit("")), r"\s+")
        for name in classes.split():
            found = found & F.array_contains(own, name)
        for name, value in attrs.items():
            found = found & F.coalesce(e["attrs"][name.replace("_", "-")] == value, F.lit(False))
        return found
    return match


def links_to(marker: str) -> Match:
    """Matches anchors whose address contains ``marker``."""
    return lambda e: (e["tag"] == "a") & F.coalesce(e["attrs"]["href"].contains(marker), F.lit(False))


def find(match: Match, within: Column | None = None) -> Column:
    """All matching elements of the page, or of those inside the element ``within``."""
    among = F.col("elements") if within is None else F.slice("elements", within["seq"] + 1, within["size"])
    return F.filter(among, match)


def first(match: Match, within: Column | None = None) -> Column:
    """The first matching element, NULL if there is none."""
    return F.get(find(match, within), F.lit(0))


def squeezed(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[\s\u00a0]+", " "))


def pieces(element: Column) -> Column:
    """The element's separate texts, blank ones left out."""
    return F.filter(F.transform(F.slice("texts", element["piece"], element["pieces"]), squeezed), lambda t: t != "")


def text(element: Column) -> Column:
    """The element's whole text with white space squeezed; NULL without an element."""
    return squeezed(F.array_join(F.slice("texts", element["piece"], element["pieces"]), ""))


def text_after(inner: Column, outer: Column) -> Column:
    """The text of ``outer`` that follows ``inner``, an element inside it."""
    start = inner["piece"] + inner["pieces"]
    return squeezed(F.array_join(F.slice("texts", start, outer["piece"] + outer["pieces"] - start), ""))


def href(anchor: Column) -> Column:
    return F.trim(anchor["attrs"]["href"])


def extract_links(trees: DataFrame, marker: str, classes: str = "") -> DataFrame:
    """Anchors whose address contains ``marker`` and that carry the given classes, in page order."""
    wanted = tagged("a", classes)
    anchors = find(lambda e: wanted(e) & links_to(marker)(e))
    return trees.select("page_id", F.inline(F.transform(anchors, lambda a: F.struct(
        href(a).alias("href"), text(a).alias("text"), a["seq"].alias("seq")))))
