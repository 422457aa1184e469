"""Main texts of web pages by template deduction.

Pages of one host come from a few templates. The tokens of a page are the paths of its elements and the texts that stand in
them. Tokens with the same occurrence vector (the same number of times in the same pages) form an equivalence class; the
vector is never built: its sum of hashes over the pages, a grouped aggregation, identifies it, so a host with a third of all
pages is no burden. A class is valid if it is found in several different pages and holds an element: then its texts are as
constant as the markup of one type of page, however rare that type is on its host. A passage that only some pages of a type
share has no element in its class and is content. Classes nest by the paths of their elements.

What the template leaves open are slots. The main text is what stands in the slots of one region: the article element if
there is one, else the container found by going down from class to class to where most text is. Regions that the markup marks
as menus, headers, footers, sidebars, notices, adverts, forms or comments are left out. An article that consists of template
texts alone (all pages of its type are copies) is kept. A page with too few neighbours is judged by its markup alone.

Null and empty pages give an empty text. Markup that is cut off or never closed is read as browsers do: a new paragraph
ends the one before, text ends the head, and HTML ends a drawing. Repeated pages count once towards a template and each get a
row; other columns of the pages are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from climaframe.llm.frames import checkpointed, new_folder
from climaframe.llm.url_filter import host_and_path

#: A class needs this many different pages. They are told apart by 64 values of a hash, so a few more may be needed.
LEAST_PAGES = 5
#: A container is gone into if it has this share of a page's text.
LEAST_SHARE = 0.5
#: Elements nested deeper than this count as the one at this depth; articles and regions with marks are noted to twice the depth.
DEEPEST = 64
#: Templates with at most this many tokens together (32 MB) are sent to the pages, so that pages need no shuffle.
MOST_SENT_TOKENS = 1 << 22
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "img", "br"}
UNSEEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "title"}
#: Elements that do not end a block of text.
FLOW = INLINE | UNSEEN | {"area", "embed", "input", "link", "meta", "source", "track"}
IN_HEAD = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: HTML elements that end a drawing which was never closed.
ENDS_SVG = {"article", "aside", "blockquote", "body", "br", "center", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
            "header", "hr", "img", "li", "main", "nav", "ol", "p", "pre", "section", "span", "table", "ul"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog"}
#: Words in a class, id or role that mark a region as something else than the article.
MARKS = {"ad", "ads", "advert", "advertisement", "advertisements", "adverts", "banner", "promo", "promotion", "sponsor", "sponsored",
         "cookie", "cookies", "consent", "gdpr", "notice", "notices", "notification", "alert", "sidebar", "menu", "nav", "navbar",
         "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "reply", "replies", "disqus", "share",
         "sharing", "social", "related", "recommended", "newsletter", "subscribe", "subscription", "signup", "login", "popup",
         "modal", "widget", "pagination", "pager", "search", "complementary", "contentinfo", "skip"}
#: Marks that may also stand on the heading of an article.
HEADER = {"header", "masthead", "topbar"}
CONTAINERS = {"html", "body", "div", "section", "main", "article", "center", "table", "tbody", "tr", "td"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
_DIGITS = re.compile(r"\d+")
_WORDS = re.compile(r"[a-z]+")


class Blocks(HTMLParser):
    """The blocks of a page: ``found`` has the path of elements around each (a line for each element), and its text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.path: list[str] = []
        self.tags: list[str] = []
        self.deeper: Counter = Counter()
        self.parts: list[tuple[str, str]] = []
        self.found: list[tuple[str, str]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        """Join the parts since the last block. Inline elements with marks are left out of running text, but for links."""
        if any(text.strip() for _, text in self.parts):
            running = any(text.strip() for label, text in self.parts if not label)
            text = "".join(text for label, text in self.parts if not running or not label or label.startswith("a:"))
            labels = [x for x, tag in zip(self.path, self.tags) if tag not in FLOW]
            if not running:
                labels.append(next(label for label, text in self.parts if label and text.strip()))
            self.found.append(("\n".join(labels), " ".join(text.split())))
        self.parts = []

    def _pop(self, at: int) -> None:
        if any(tag not in FLOW for tag in self.tags[at:]):
            self.end_block()
        del self.tags[at:], self.path[at:]

    def _last(self, tag: str) -> int:
        return len(self.tags) - 1 - self.tags[::-1].index(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        if "head" in self.tags and tag not in IN_HEAD:
            self._pop(self.tags.index("head"))
        if "svg" in self.tags and tag in ENDS_SVG and "foreignobject" not in self.tags:
            self._pop(self.tags.index("svg"))
        if tag not in FLOW:
            self.end_block()
            if "p" in self.tags:
                self._pop(self._last("p"))
        if tag == "br":
            self.parts.append(("", " "))
        for k in range(len(self.tags) - 1, -1, -1):
            if self.tags[k] in SIBLINGS.get(tag, ()):
                self._pop(k)
                break
            if self.tags[k] in ("ul", "ol", "dl", "table", "select") or tag not in SIBLINGS:
                break
        if tag not in VOID:
            label = f"{tag}:{' '.join(_DIGITS.sub('', marks).split())}" if marks else tag
            telling = tag in UNSEEN or tag in ("article", "main") or _marked(label, False)
            if len(self.tags) < (2 * DEEPEST if telling else DEEPEST):
                self.tags.append(tag)
                self.path.append(label)
            else:
                self.deeper[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if "svg" in self.tags:  # only drawings have elements that close themselves
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.deeper[tag]:
            self.deeper[tag] -= 1
            if tag not in FLOW:
                self.end_block()
        elif tag in self.tags:
            self._pop(self._last(tag))

    def handle_data(self, data: str) -> None:
        if self.tags and self.tags[-1] == "head" and data.strip():
            self._pop(len(self.tags) - 1)
        if not UNSEEN & set(self.tags):
            self.parts.append((next((x for x, tag in zip(self.path, self.tags) if tag in INLINE and _marked(x, True)), ""), data))


@lru_cache(1 << 16)
def _marked(label: str, inside: bool) -> bool:
    """Whether an element is something else than the article; ``inside`` the article a header is its heading."""
    tag, _, marks = label.partition(":")
    found = set(_WORDS.findall(marks))
    return tag not in ("html", "body") and (
        tag in ASIDE or bool(found & MARKS) or (not inside and (tag == "header" or bool(found & HEADER))))


def _hashes(tokens: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(tokens, dtype=object), categorize=False).view("int64")


@lru_cache(1 << 16)
def _element(path: tuple[str, ...]) -> int:
    """The token of an element."""
    return int(_hashes(["\n".join(path)])[0])


def elements(paths: Iterable[str]) -> Counter:
    """How many times the blocks of a page, in order, enter each path of elements. Neighbours with equal paths count as one."""
    entered, before = Counter(), []
    for path in paths:
        now = path.split("\n") if path else []
        same = next((k for k, (x, y) in enumerate(zip(now, before)) if x != y), min(len(now), len(before)))
        entered.update(tuple(now[:n]) for n in range(same + 1, len(now) + 1))
        before = now
    return entered


def main_text(paths: Iterable[str], texts: Iterable[str], marks: Iterable[int], template: set[int]) -> str:
    """The main text of a page's blocks, whose text tokens are ``marks``; ``template`` has the tokens of its host's valid classes."""
    blocks = [(tuple(path.split("\n")) if path else (), text, mark in template) for path, text, mark in zip(paths, texts, marks)]
    articles = Counter()
    for path, text, _ in blocks:
        at = next((k for k, x in enumerate(path) if x.split(":")[0] in ("article", "main") or "articlebody" in x), None)
        if at is not None and not any(_marked(x, False) for x in path[:at]) and not _marked(path[at], True):
            articles[path[:at + 1]] += len(text)
    if articles:
        root = articles.most_common(1)[0][0]
        inside = [(text, fixed) for path, text, fixed in blocks
                  if path[:len(root)] == root and not any(_marked(x, True) for x in path[len(root):])]
        return "\n".join([text for text, fixed in inside if not fixed] or [text for text, _ in inside])
    # Slots: texts that are not the template's own, outside marked regions.
    slots = [(path, text) for path, text, fixed in blocks if not fixed and not any(_marked(x, False) for x in path)]
    within, inner = Counter(), defaultdict(set)
    for path, text in slots:
        for n in range(len(path) + 1):
            within[path[:n]] += len(text)
            if n:
                inner[path[:n - 1]].add(path[:n])
    root = ()
    while True:  # down into the container that holds most of the text
        fit = [path for path in inner[root] if path[-1].split(":")[0] in CONTAINERS and within[path] >= LEAST_SHARE * within[()]
               and (not template or _element(path) in template)]
        if not fit:
            break
        root = max(fit, key=lambda path: (within[path], path))
    return "\n".join(text for path, text in slots if path[:len(root)] == root)


def page_blocks(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) parsed: ``host``, and of the blocks their ``paths`` (a line for each element),
    ``texts`` and ``marks``, the hashes of both."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [Blocks(html or "").found for html in frame.pop("html")]
            frame["paths"] = [[path for path, _ in blocks] for blocks in found]
            frame["texts"] = [[text for _, text in blocks] for blocks in found]
            frame["marks"] = [_hashes([f"{path}\n\n{text}" for path, text in blocks]) for blocks in found]
            yield frame

    return pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html").mapInPandas(
        parse, "page_id long, url string, host string, paths array<string>, texts array<string>, marks array<long>")


def templates(parsed: DataFrame) -> DataFrame:
    """For each ``host`` that has any: the ``template``, all tokens of its valid classes. ``parsed``: see ``page_blocks``."""

    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page, paths, marks in frame.itertuples(index=False, name=None):
                rows += [(host, page, _element(path), times, True) for path, times in elements(paths).items()]
                rows += [(host, page, mark, times, False) for mark, times in Counter(marks.tolist()).items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "times", "element"])

    # Pages with the same blocks are one page.
    rows = parsed.select("host", F.xxhash64("marks").alias("page"), "paths", "marks").mapInPandas(
        occurrences, "host string, page long, token long, times long, element boolean")
    several = F.bit_count("cells") >= LEAST_PAGES
    tokens = rows.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"), F.max("element").alias("element"),
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(page, 64) as int))")).alias("cells")).filter(several)
    classes = tokens.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens"), F.max("element").alias("valid"))
    return classes.filter("valid").groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (``page_id``, ``url``, ``html``). Pages are parsed once; their
    blocks are kept in a new folder under the shared one."""
    folder = new_folder(pages.sparkSession, "page-blocks")
    page_blocks(pages).write.parquet(folder)
    parsed = pages.sparkSession.read.parquet(folder)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            known = {host: set() if x is None else set(x.tolist())
                     for host, x in frame.drop_duplicates("host")[["host", "template"]].itertuples(index=False, name=None)}
            frame["text"] = [main_text(paths, texts, marks.tolist(), known[host]) for host, paths, texts, marks in
                             frame[["host", "paths", "texts", "marks"]].itertuples(index=False, name=None)]
            yield frame[["page_id", "url", "text"]]

    known = checkpointed(templates(parsed))
    if (known.agg(F.sum(F.size("template"))).first()[0] or 0) <= MOST_SENT_TOKENS:
        known = F.broadcast(known)  # otherwise both sides are shuffled by host
    return parsed.join(known, "host", "left").select("page_id", "url", "host", "paths", "texts", "marks", "template").mapInPandas(
        extract, "page_id long, url string, text string")
