"""Extracting the main text of web pages with a style tree for each site.

The pages of a host are merged into one tree of elements.  An element that looks and reads the same
on all pages tells nothing about a page, so its entropy over the pages, of layout and of content,
measures how much it matters.  Branches of low importance are cut from each page, along with those
that say themselves that they are menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.tables import read

#: Branches below this entropy (0: always the same, 1: always different) are cut ...
LEAST_IMPORTANCE = 0.3
#: ... if at least so many pages of the host have them.
LEAST_PAGES = 10

SKIPPED = frozenset("aside button datalist dialog footer form head iframe input label menu nav noscript object script select style svg template textarea title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of class and role, and whole ids, that name a branch outside the article.
NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_WORD = re.compile(r"[a-z]+")


def _hash(*parts: int | str) -> int:
    """A signed 64-bit hash, so that paths and contents of deep trees take no more room than others."""
    return xxhash.xxh3_64_intdigest(repr(parts)) - (1 << 63)


class _Element:
    __slots__ = ("tag", "path", "skipped", "article", "judged", "layout", "content")

    def __init__(self, tag: str, path: int, skipped: bool, article: bool, judged: bool):
        self.tag, self.path, self.skipped, self.article, self.judged = tag, path, skipped, article, judged
        self.layout = self.content = 0


class Page(HTMLParser):
    """Reads a page into ``blocks`` (text, whether in the article) and ``nodes`` of the style tree.

    Nodes are hashes of an element's path, of the tags in it, and of its text.  ``noise`` lists the
    paths of branches to cut.
    """

    def __init__(self, html: str, noise: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.noise = noise
        self.open = [_Element("", 0, False, False, True)]
        self.tags: Counter[str] = Counter()
        self.blocks: list[tuple[str, bool]] = []
        self.nodes: list[tuple[int, int, int]] = []
        self.block: list[str] = []
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._break()

    def _break(self) -> None:
        text = " ".join("".join(self.block).split())
        self.block = []
        if text:
            self.blocks.append((text, self.open[-1].article))

    def _end(self) -> None:
        if self.open[-1].tag not in INLINE:
            self._break()
        done = self.open.pop()
        self.tags[done.tag] -= 1
        above = self.open[-1]
        if done.content:
            above.content = _hash(above.content, done.content)
        if done.judged:
            self.nodes.append((done.path, done.layout, done.content))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.block.append(" ")
        inline = tag in INLINE
        # In a branch that is cut, inline elements are followed too, so their ends don't end the branch.
        if tag in EMPTY or inline and not attrs and not self.open[-1].skipped:
            return
        given = dict(attrs)
        named = " ".join(given.get(k) or "" for k in ("class", "role")).lower()
        style = (given.get("style") or "").replace(" ", "").lower()
        cut = bool(NAMES.intersection(_WORD.findall(named))) or given.get("id") in NAMES and tag not in HEADINGS or "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style
        if inline and not cut and not self.open[-1].skipped:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") or self.open[-1].tag == "p" and not inline:
            self._close_implied(tag)
        above = self.open[-1]
        if not inline:
            self._break()
        above.layout = _hash(above.layout, tag)
        main = tag in ("article", "main") or given.get("role") == "main"
        article = above.article or main
        classes = sorted(set((given.get("class") or "").split()))
        path = _hash(above.path, tag, *classes)
        # Plain text blocks of an article differ in number from page to page; like the article itself, they aren't judged.
        judged = not main and (not article or bool(classes))
        skipped = above.skipped or cut and tag not in ("html", "body", "article", "main") or tag in SKIPPED or tag == "header" and not above.article or judged and path in self.noise
        self.open.append(_Element(tag, path, skipped, article, judged))
        self.tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        """End what a start tag ends without an end tag: a paragraph, or the list item or cell before."""
        ends = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}.get(tag, "").split()
        while self.open[-1].tag == "p" or self.open[-1].tag in ends:
            self._end()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self._end()
            self._end()

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not top.skipped:
            self.block.append(data)
        if data.strip():
            top.content = _hash(top.content, data.strip())

    def text(self) -> str:
        """The blocks of the article, or of the whole page if none is marked, one to a line."""
        marked = [text for text, article in self.blocks if article]
        return "\n".join(marked or [text for text, _ in self.blocks])


def _style_nodes(pages: pa.Array) -> pa.Array:
    rows = []
    for html in pages.to_pylist():
        page = Page(html or "")
        rows.append({"text": _hash(page.text()), "nodes": [{"node": p, "layout": a, "content": b} for p, a, b in sorted(set(page.nodes))]})
    return pa.array(rows, pa.struct([("text", pa.int64()), ("nodes", pa.list_(pa.struct([("node", pa.int64()), ("layout", pa.int64()), ("content", pa.int64())])))]))


def site_noise(pages: DataFrame) -> DataFrame:
    """For each ``host`` the paths of its unimportant branches, as ``noise``.

    Pages of a host with the same text count once, so copies of a page don't make its content look unimportant.
    """
    nodes = F.arrow_udf(_style_nodes, "struct<text: bigint, nodes: array<struct<node: bigint, layout: bigint, content: bigint>>>")
    distinct = pages.select("host", nodes("html").alias("page")).groupBy("host", "page.text").agg(F.min("page.nodes").alias("nodes"))
    seen = distinct.select("host", F.explode("nodes").alias("x")).select("host", "x.node", F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("x.layout").alias("value")), F.struct(F.lit(1).alias("kind"), F.col("x.content").alias("value")))).alias("v"))
    # Counts meet by value first, so the pages of a large host don't meet in one task.
    counts = seen.groupBy("host", "node", "v").agg(F.count("*").alias("n"))
    entropy = (F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")) / F.log(F.sum("n"))
    importance = counts.groupBy("host", "node", "v.kind").agg(entropy.alias("importance"), F.sum("n").alias("pages"))
    weak = importance.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "node").agg(F.max("importance").alias("importance")).where(F.col("importance") < LEAST_IMPORTANCE)
    return weak.groupBy("host").agg(F.collect_list("node").alias("noise"))


def _main_text(pages: pa.Array, noise: pa.Array) -> pa.Array:
    return pa.array([Page(html or "", frozenset(cut or ())).text() for html, cut in zip(pages.to_pylist(), noise.to_pylist())], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks in page order.  The article itself is never judged unimportant, so a page
    that a site repeats keeps its text.  A null page gives an empty text, and pages without a
    readable url form one site.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")).alias("host"))
    return rows.join(site_noise(rows), "host", "left").select("page_id", "url", F.arrow_udf(_main_text, "string")("html", "noise").alias("text"))


def text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
