"""Labelled web pages to train the page extractor on.

All pages are made up: common page parts, each known to be article text or
not, are filled with invented words and put together in many ways.
"""

from __future__ import annotations

import random

#: Parts around an article: W is a word or two, S a sentence, L some links, N a number.
AROUND = {
    "top": ["<header><a href=/>W</a><p>S</p></header>", '<div class="header"><h1>W</h1><span>W</span></div>',
            "<header><h1>W</h1>L</header>", '<div id="masthead"><div>W</div></div>', '<div class="cookie-notice"><p>S S</p><button>W</button></div>',
            '<div id="consent"><p>S</p><a href=#>W</a></div>', '<div class="alert notice">S S</div>', '<div role="banner"><p>S</p></div>', ""],
    "menu": ["<nav>L</nav>", "<nav><ul>L</ul></nav>", '<ul class="menu">L</ul>', '<div id="nav">L</div>', '<div role="navigation"><p>L</p></div>',
             '<div class="breadcrumbs">L</div>', "<ul>L</ul>", "<nav><p>S</p></nav>", "<menu>L</menu>", ""],
    "advert": ['<div class="ad">S</div>', '<div class="ad">S S S</div>', '<div class="advertisement"><p>S S</p></div>', '<div class="sponsored"><p>S</p><a href=#>W</a></div>',
               '<aside class="promo"><p>S S</p></aside>', '<section id="ads"><h3>W</h3><p>S S S</p></section>', '<ins class="adsbygoogle">S</ins>', "", ""],
    "side": ["<aside><h2>W</h2><p>S S</p>L</aside>", "<aside><p>S S S S</p></aside>", '<div class="sidebar"><h3>W</h3><ul>L</ul><p>S</p></div>',
             '<div class="related"><h4>W</h4>L</div>', '<section class="widget"><p>S S</p></section>', '<div id="recommended"><p>S</p>L</div>', "", ""],
    "form": ["<form><label>W</label><input><p>S</p><button>W</button></form>", '<form class="newsletter"><p>S S</p><input></form>',
             '<div class="subscribe"><h3>S</h3><p>S S</p></div>', "<form><fieldset><legend>W</legend><p>S</p></fieldset></form>", "", ""],
    "replies": ['<section class="comments"><h2>N W</h2><div class="comment"><p>S S S</p></div><div class="comment"><p>S</p></div></section>',
                '<div id="comments"><article><header>W</header><p>S S</p></article><article><p>S S S S</p></article></div>',
                '<ol class="commentlist"><li><p>S S</p></li><li><p>S</p></li></ol>', '<div id="disqus_thread"><p>S S</p></div>',
                '<div class="replies"><p>W</p><p>S S</p></div>', "", ""],
    "bottom": ["<footer>&copy; W</footer>", "<footer><p>S</p>L</footer>", '<div class="footer"><p>S S</p></div>', '<div id="footer">&copy; N W. S</div>',
               '<footer><div><h4>W</h4><p>S S S</p></div></footer>', '<div role="contentinfo"><p>S</p></div>', ""],
}
#: What an article stands in, and what it is made of.
FRAMES = ["<article>|</article>", "<main>|</main>", "<main><article>|</article></main>", '<div class="content">|</div>', '<div id="article-body">|</div>',
          '<div class="post"><div class="entry">|</div></div>', "<div>|</div>", '<div class="page"><section>|</section></div>', "<article><div>|</div></article>",
          '<div role="main">|</div>', "|"]
ARTICLE = ["<h1>W W</h1>", "<h1>S</h1>", "<header><h1>S</h1></header>", "<h2>W</h2>", "<h3>S</h3>", "<p>S S S</p>", "<p>S S S S S S</p>", "<p>S</p>", "<p>W</p>",
           "<p>S <a href=#>W</a> S</p>", "<p><b>S S<br><p>S S</p>", "<blockquote><p>S S</p></blockquote>", "<ul><li>S</li><li>W</li></ul>", "<ol><li>S S</li></ol>",
           "<div>S S S</div>", "<pre>S S</pre>", "<table><tr><th>W</th><td>N</td></tr></table>", "<figure><figcaption>S</figcaption></figure>", "<section><h2>W</h2><p>S S</p></section>"]


def labelled_pages(count: int = 400, seed: int = 7) -> list[list[tuple[str, bool]]]:
    """Pages as parts in order: HTML and whether its text is the article's."""
    rnd = random.Random(seed)

    def word() -> str:
        return "".join(rnd.choice("aeiourstnlmdéñü") for _ in range(rnd.randint(1, 11)))

    def fill(part: str) -> str:
        out = []
        for c in part.replace("L", "".join("<li><a href=#>W</a></li>" for _ in range(rnd.randint(1, 7)))):
            if c == "W":
                c = " ".join(word() for _ in range(rnd.randint(1, 3))).capitalize()
            elif c == "S":
                c = " ".join(word() for _ in range(rnd.randint(1, 24))).capitalize() + rnd.choice([".", ".", ".", "!!", ""])
            elif c == "N":
                c = str(rnd.randint(1, 2030))
            out.append(c)
        return "".join(out)

    def other(kind: str) -> tuple[str, bool]:
        return fill(rnd.choice(AROUND[kind])), False

    pages = []
    for _ in range(count):
        start, end = rnd.choice(FRAMES).split("|")
        body = [(fill(rnd.choice(ARTICLE[:5])), True)]
        for _ in range(rnd.randint(0, 12)):
            body.append((fill(rnd.choice(ARTICLE[3:])), True))
            if rnd.random() < 0.08:
                body.append(other(rnd.choice(["advert", "form", "side"])))
        if rnd.random() < 0.1:                          # nothing but the article
            pages.append([(start, True), *[part for part in body if part[1]], (end, True)])
            continue
        inside = [other("replies")] if rnd.random() < 0.2 else []
        pages.append([("<body>", False), other("top"), other("menu"), other("advert"), (start, True), *body, *inside, (end, True),
                      other("advert"), other("form"), other("replies"), other("side"), other("bottom")])
    return pages
