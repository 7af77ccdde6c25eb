"""Main text of web pages, by the containers that a host's pages agree on.

Each page scores its containers by the running text they hold outside links, and
widens the best one until it holds the whole article. Its path of tags and classes, with numbers taken out, is a vote; the votes
of a host are summed in Spark, and every page is read again through the path that won.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is no part of an article.
OUTSIDE = {"nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "button", "select", "option",
           "textarea", "label", "dialog", "menu", "svg", "title", "head"}
#: The same by a whole class, id or role, numbers at its end left out; what holds a page or an article is never judged by them.
OUTSIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                 "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                 "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
HOLDERS = {"html", "body", "main", "article"}
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "blockquote", "pre",
                       "figure", "figcaption", "address", "hr", "details", "summary"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_words = re.compile(r"[a-z]+").findall


class _Page(HTMLParser):
    """Collects the text blocks of a page, each with the containers that it stands in.

    Of the containers, numbered as they open, it keeps the parent, the tag, whether a name of theirs begins
    with a word for what is outside articles, and a digest of the path of tags and classes that leads to them.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether outside, container
        self.held: Counter[str] = Counter()  # open elements by tag
        self.paths, self.parents, self.tags, self.named = [""], [0], [""], [False]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, letters in links
        self.text: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        self._weigh()

    def _container(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self._container(), text, self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self._end_block()
        if tag in EMPTY:
            return
        if tag in ("p", "li", "td", "tr") and any(t == tag for t, _, _ in self.open[-3:]):
            self.handle_endtag(tag)
        names = [w.rstrip("0123456789-_") for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()]
        # A header within an article is the article's own: it holds the headline.
        beyond = tag in OUTSIDE and not (tag == "header" and (self.held["article"] or self.held["main"]))
        named = tag not in HOLDERS and bool(OUTSIDE_WORDS.intersection(names))
        outside = (self.open[-1][1] if self.open else False) or beyond or named
        if outside and not (self.open and self.open[-1][1]):
            self._end_block()
        at = self._container()
        begins = tag not in HOLDERS and any(OUTSIDE_WORDS.intersection(_words(name)[:1]) for name in names)
        if (tag in CONTAINERS or begins) and not outside:
            self._end_block()
            classes = sorted({w for k, v in attrs if k == "class" and v for w in _words(v.lower())})
            step = f"{self.paths[at]}/{'.'.join([tag, *classes])}"
            self.paths.append(blake2b(step.encode("utf-8", "replace"), digest_size=8).hexdigest())
            self.parents.append(at)
            self.tags.append(tag)
            self.named.append(begins)
            at = len(self.paths) - 1
        self.open.append((tag, outside, at))
        self.held[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self.held[tag]:
            return
        at = next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag)
        if not self.open[-1][1] and (tag in BLOCKS or self.open[at][2] != (self.open[at - 1][2] if at else 0)):
            self._end_block()
        self.held.subtract(t for t, _, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        if self.held["a"]:
            self.linked += len(data)

    def _weigh(self) -> None:
        """Sum the running text of every container, from the innermost outwards.

        A container named like something outside articles is taken out, unless it holds most of the page.
        """
        n = len(self.paths)
        every, self.scores, self.size, self.links = ([0] * n for _ in range(4))
        for at, text, linked in self.blocks:
            every[at] += max(0, len(text) - 2 * linked)
            self.size[at] += len(text)
            self.links[at] += linked
        self.scores = every[:]
        for at in range(n - 1, 0, -1):
            every[self.parents[at]] += every[at]
        self.cut = [named and 2 * all_in <= every[0] for named, all_in in zip(self.named, every, strict=True)]
        for at in range(n - 1, 0, -1):
            if not self.cut[at]:
                for sums in (self.scores, self.size, self.links):
                    sums[self.parents[at]] += sums[at]

    def best(self) -> int:
        """The container that holds the whole article.

        It is the ``article`` or else the ``main`` around the innermost container with most of the running
        text. Without them it is the widest one that adds text which is not mostly links.
        """
        found = 0
        for at in range(1, len(self.paths)):  # of the containers with most of the text, each lies in the one before
            if 2 * self.scores[at] > self.scores[0] and self.parents[at] == found and not self.cut[at]:
                found = at
        around = [found]
        while around[-1]:
            around.append(self.parents[around[-1]])
        for tag in ("article", "main"):
            for at in around:
                if self.tags[at] == tag:
                    return at
        for at in around[1:]:
            if self.size[at] - self.size[found] > 2 * (self.links[at] - self.links[found]):
                found = at
        return found

    def vote(self) -> tuple[str, int]:
        """Path and score of the page's best container."""
        at = self.best()
        return self.paths[at], self.scores[at]

    def extract(self, path: str | None) -> str:
        """The blocks in the containers of this path.

        The page's own best container counts instead if it holds over twice as much, or is an ``article`` or ``main`` within them.
        """
        own = self.best()
        shared = sum(score for score, p in zip(self.scores, self.paths, strict=True) if p == path)
        around = own
        while around and self.paths[around] != path:
            around = self.parents[around]
        marked = self.tags[own] in ("article", "main") and self.paths[around] == path
        wanted = path if shared and 2 * shared >= self.scores[own] and not marked else self.paths[own]
        inside = [self.paths[0] == wanted]
        for at in range(1, len(self.paths)):
            inside.append(not self.cut[at] and (inside[self.parents[at]] or self.paths[at] == wanted))
        return "\n".join(text for at, text, _ in self.blocks if inside[at])


def _vote(html: pa.Array) -> pa.Array:
    votes = [_Page(x.as_py() or "").vote() for x in html]
    return pa.StructArray.from_arrays([pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes], pa.int64())], ["path", "score"])


def _text(html: pa.Array, path: pa.Array) -> pa.Array:
    return pa.array([_Page(x.as_py() or "").extract(p.as_py()) for x, p in zip(html, path, strict=True)], pa.string())


def with_main_text(pages: DataFrame, url: str, html: str, to: str) -> DataFrame:
    """Add each page's main text as column ``to`` (replaced, if there is one).

    Blocks are joined by a line feed, white space within one is a single space.
    Pages without text, and NULL ones, get an empty string; pages without a host vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    vote, read = F.arrow_udf(_vote, "struct<path:string,score:long>"), F.arrow_udf(_text, "string")
    host_name, path_name = (next(n for n in (c + "_" * k for k in range(1, 1000)) if n not in pages.columns) for c in ("host", "path"))
    rows = pages.withColumn(host_name, host)
    votes = rows.select(F.col(host_name).alias("host"), vote(html).alias("vote")).where("vote.score > 0")
    sums = votes.groupBy("host", "vote.path").agg(F.count("*").alias("n"), F.sum("vote.score").alias("score"))
    won = sums.groupBy(F.col("host").alias(host_name)).agg(F.max_by("path", F.struct("n", "score", "path")).alias(path_name))
    return rows.join(won, host_name, "left").withColumn(to, read(html, path_name)).drop(host_name, path_name)
