"""The main text of web pages, by a linear-chain conditional random field.

A page is the sequence of its leaf blocks: runs of text between block tags.
Each block is described by the elements around it and by its own text; the
field, trained on labelled pages, weighs these and how labels follow each
other, and Viterbi decoding finds the most likely labels of the whole page.
Pages are independent, so the corpus is read once, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cagestat.llm.page_examples import labelled_pages

#: A comment, an element whose content isn't text, or one tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|button)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+>""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same row starts.
FOLLOWS = {tag: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
                   "nav ol p pre section table ul".split())
#: Words in class, id and role that hint at what an element is for.
HINTS = {word: kind for kind, words in {
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc skip",
    "replies": "comment comments commentlist disqus replies reply respond discussion",
    "bottom": "footer copyright legal contentinfo colophon",
    "top": "header masthead topbar logo branding",
    "side": "sidebar aside widget related recommended trending popular complementary share social more",
    "notice": "cookie cookies consent notice gdpr popup modal alert overlay warning",
    "form": "form newsletter subscribe signup login search",
    "article": "article content post entry story main body text",
}.items() for word in words.split()}


class Block(NamedTuple):
    text: str
    features: list[str]


class Field(NamedTuple):
    weights: dict[str, float]     # for being article text
    moves: np.ndarray             # from label, to label


def blocks(html: str) -> list[Block]:
    """The page's leaf blocks in order, white space as single spaces, without empty ones."""
    out: list[Block] = []
    around: Counter[str] = Counter()
    open_tags: list[tuple[str, list[str]]] = []
    depth: Counter[str] = Counter()
    parts: list[str] = []
    linked, at = 0, 0

    def close(tags: tuple[str, ...]) -> None:
        while open_tags:
            tag, features = open_tags.pop()
            depth[tag] -= 1
            around.subtract(features)
            if tag in tags:
                return

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            own = [f for f, n in around.items() if n > 0]
            out.append(Block(text, [*own, *_look(text, linked, open_tags[-1][0] if open_tags else "", around)]))
        parts.clear()
        linked = 0

    html += ">"                         # ends a tag that the page breaks off in, so no search for its end runs twice
    for m in MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += (m.start() - at) * (depth["a"] > 0)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        names = NAMES.findall(m["attributes"]) if not m["end"] and "=" in m["attributes"] else ()
        hints = {HINTS[w] for name in names for w in re.split(r"[^a-z]+", "".join(name).lower()) if w in HINTS}
        if tag in INLINE and tag != "a" and not (hints and tag in ("span", "ins")):
            if tag == "br":
                parts.append(" ")
            if not (m["end"] and depth[tag]):
                continue
        if tag != "a":
            flush()
        if m["end"]:
            if depth[tag] > 0:
                close((tag,))
            continue
        if tag in ENDS_P and depth["p"] > 0:
            close(("p",))
        if tag in FOLLOWS and open_tags and open_tags[-1][0] in FOLLOWS[tag]:
            close(FOLLOWS[tag])
        if tag not in VOID:
            features = [f"in:{tag}", *(f"hint:{h}" for h in hints)] if tag != "a" else []
            open_tags.append((tag, features))
            depth[tag] += 1
            around.update(features)
    parts.append(html[at:-1])
    flush()
    return out


def _look(text: str, linked: int, tag: str, around: Counter) -> list[str]:
    words = text.count(" ") + 1
    within = around["in:article"] > 0 or around["in:main"] > 0 or around["hint:article"] > 0
    return ["any", f"tag:{tag}", f"words:{min(6, words.bit_length())}", f"links:{min(4, 4 * linked // max(1, len(text)))}",
            f"stop:{text[-1] in '.!?:;'}", f"sign:{text[0] in '©®'}", f"header within:{within and around['in:header'] > 0}", f"within:{within}"]


def train_field(pages: list[list[tuple[str, bool]]], steps: int = 400, ridge: float = 1e-5) -> Field:
    """Fit the field to labelled pages by maximum likelihood (Adam on the forward-backward gradient)."""
    rows, labels, names = [], [], {}
    for page in pages:
        found, label = [], []
        for block, main in zip(blocks("".join(html for html, _ in page)), _labels(page), strict=True):
            found.append([names.setdefault(f, len(names)) for f in block.features])
            label.append(main)
        rows.append(found)
        labels.append(label)
    length = max(map(len, rows))
    held = np.zeros((len(rows), length, len(names)), np.float32)
    truth, there = np.zeros((len(rows), length), int), np.zeros((len(rows), length), bool)
    for i, (found, label) in enumerate(zip(rows, labels)):
        for k, features in enumerate(found):
            held[i, k, features] = 1
        truth[i, :len(label)], there[i, :len(label)] = label, True
    pair = there[:, 1:, None, None] * np.eye(2)[truth[:, :-1]][..., None] * np.eye(2)[truth[:, 1:]][:, :, None]
    weights = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        moves = weights[-4:].reshape(2, 2)
        local = np.stack([np.zeros(truth.shape), held @ weights[:-4]], -1)
        chance, pairs = _marginals(local, moves, there)
        slope = np.concatenate([np.einsum("ikf,ik->f", held, (chance - truth) * there), (pairs - pair).sum((0, 1)).ravel()])
        slope = slope / there.sum() + 2 * ridge * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Field({name: float(weights[k]) for name, k in names.items()}, weights[-4:].reshape(2, 2))


def _labels(page: list[tuple[str, bool]]) -> list[bool]:
    """The label of each block, from parts that each end at a block tag."""
    return [main for html, main in page for _ in blocks(html)]


def _marginals(local: np.ndarray, moves: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 at each place, and of each pair of labels at neighbouring places."""
    ahead, back = local.copy(), np.zeros_like(local)
    for k in range(1, local.shape[1]):
        ahead[:, k] += np.logaddexp.reduce(ahead[:, k - 1, :, None] + moves, 1)
    for k in range(local.shape[1] - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (local[:, k + 1] + back[:, k + 1])[:, None], 2)
        back[:, k] = np.where(there[:, k + 1, None], step, 0)
    both = ahead + back
    chance = np.exp(both[..., 1] - np.logaddexp.reduce(both, 2))
    pairs = ahead[:, :-1, :, None] + moves + (local + back)[:, 1:, None]
    pairs = np.exp(pairs - np.logaddexp.reduce(np.logaddexp.reduce(pairs, 3), 2)[..., None, None])
    return chance, pairs * there[:, 1:, None, None]


def article(html: str, field: Field) -> str:
    """The text of the blocks that the most likely labelling counts to the article."""
    found = blocks(html)
    stay, leave, join, keep = field.moves.ravel().tolist()
    other, main, came = 0.0, 0.0, []
    for k, block in enumerate(found):
        score = sum(map(field.weights.get, block.features, [0.0] * len(block.features)))
        if k:
            from_main = (main + join > other + stay, main + keep > other + leave)
            other, main = max(other + stay, main + join), max(other + leave, main + keep)
            came.append(from_main)
        main += score
    label, kept = main > other, []
    for k in range(len(found) - 1, -1, -1):
        if label:
            kept.append(found[k].text)
        if k:
            label = came[k - 1][label]
    return "\n".join(reversed(kept))


def main_text(html: Column, field: Field) -> Column:
    """The main text of a page; empty for a null or empty page."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([article(page.as_py() or "", sent.value) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    field = train_field(labelled_pages())
    return pages.select("page_id", "url", main_text(F.col("html"), field).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
