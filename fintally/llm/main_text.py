"""Main text of web pages by the text that their tag paths carry.

Text length and punctuation are summed for every root-to-leaf tag path of a page,
smoothed with the paths beside it under the same parent, and fused into one
weight. Blocks on paths with a weight well above noise are the article, and so is
all else in the element that holds nearly all of them, and the page's heading.
Marked elements are passed over unless they hold most of the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm.common import read_table

KEEP_SHARE = 0.1
# Shares of text by which an element holds the article, and by which a marked element is a wrapper of the page.
HOLD_SHARE, WRAP_SHARE, SURE_WRAP_SHARE = 0.8, 0.5, 0.9
ARTICLE_WEIGHT = 20.0
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr br img".split())
# Elements that never hold article text.
SKIPPED = frozenset("head script style noscript template nav footer aside button select textarea iframe object svg "
                    "canvas audio video dialog menu".split())
# Elements that divide a page, not a text.
CONTAINERS = frozenset("html body div section article main form center td".split())
# Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie "
                  "cookies consent disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
                  "notices overlay pagination popup promo promoted promotion related replies reply respond share sharing "
                  "sidebar signup social sponsor sponsored subscribe subscription widget complementary contentinfo".split())
HEADER_MARKS = frozenset(["header"])
SPLIT = re.compile(r"[^a-z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，]")
# An opening tag of the first kind ends an open element of the second.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}


class _Blocks(HTMLParser):
    """Blocks of text in page order, each with its tag path, parent path, whether it lies in an article, and element.

    Elements are numbered in page order, so that a parent comes before its children.
    Tag paths are numbered as they first occur, so that a path costs the same at any depth.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, path, skipped, in article
        self.paths: dict[tuple[int, str], int] = {}  # parent path and tag -> path
        self.blocks: list[tuple[int, int, bool, str, int, int]] = []
        self.tags, self.parents, self.marked, self.open = [""], [0], [False], [0]
        self.text: list[str] = []
        self.linked = self.links = 0

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            blocks = [e for e in self.stack if e[0] not in INLINE]
            parent = blocks[-2][1] if len(blocks) > 1 else 0
            self.blocks.append((blocks[-1][1], parent, blocks[-1][3], text, self.linked, self.open[-1]))
        self.text, self.linked = [], 0

    def close_to(self, at: int):
        self.links -= sum(e[0] == "a" for e in self.stack[at:])
        ended = sum(e[0] not in INLINE for e in self.stack[at:])
        del self.open[len(self.open) - ended:]
        del self.stack[at:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
        else:
            self.flush()
            self.end_implied(tag)
        if tag in VOID:
            return
        _, path, skipped, article = self.stack[-1]
        marked = False
        if not skipped:
            words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in SPLIT.split(v.lower())}
            hidden = any(k == "hidden" for k, _ in attrs)
            marked = tag == "form" or bool(words & (MARKS if article else MARKS | HEADER_MARKS))
            skipped = tag in SKIPPED or hidden or tag == "header" and not article or marked and tag in INLINE
        self.links += tag == "a"
        if tag not in INLINE:
            path = self.paths.setdefault((path, tag), len(self.paths) + 1)
            self.tags.append(tag)
            self.parents.append(self.open[-1])
            self.marked.append(marked)
            self.open.append(len(self.tags) - 1)
        self.stack.append((tag, path, skipped, article or tag in ("article", "main")))

    def end_implied(self, tag):
        ends = IMPLIED_END.get(tag)
        for at in range(len(self.stack) - 1, 0, -1):
            open_tag = self.stack[at][0]
            if open_tag == "p" or ends and open_tag in ends:
                self.close_to(at)
                if not ends or open_tag == "p":
                    return
            elif open_tag not in INLINE:
                return

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] == tag:
                self.close_to(at)
                return
            if tag in INLINE and self.stack[at][0] not in INLINE:
                return

    def handle_data(self, data):
        if not self.stack[-1][2]:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


    def sums(self, amounts: list[tuple[int, float]]) -> list[float]:
        """For every element, the sum of the amounts of the elements in it."""
        total = [0.0] * len(self.tags)
        for element, amount in amounts:
            total[element] += amount
        for element in range(len(total) - 1, 0, -1):
            total[self.parents[element]] += total[element]
        return total

    def outside_marks(self) -> list[tuple[int, int, bool, str, int, int]]:
        """The blocks that lie in no marked element, other than one around the page."""
        text = self.sums([(element, max(0, len(text) - linked)) for *_, text, linked, element in self.blocks])
        articles = [tag in ("article", "main") and not self.marked[e] for e, tag in enumerate(self.tags)]
        titles = self.sums([(e, 1) for e, tag in enumerate(self.tags) if tag == "h1"])
        heads = self.sums([(e, 1) for e, article in enumerate(articles) if article or self.tags[e] == "h1"])
        shut = [False] * len(self.tags)
        for e in range(1, len(shut)):
            wraps = text[e] > text[0] * (WRAP_SHARE if heads[e] else SURE_WRAP_SHARE)
            own = self.marked[e] and self.tags[e] not in ("html", "body", "article", "main")
            shut[e] = shut[self.parents[e]] and not (articles[e] and titles[e]) or own and not wraps
        return [block for block in self.blocks if not shut[block[-1]]]

    def in_article(self, amounts: list[tuple[int, float]]) -> list[bool]:
        """For every element, whether it lies in the smallest container of nearly all the amounts, or its article."""
        total = self.sums(amounts)
        holder = max(e for e in range(len(total)) if total[e] >= HOLD_SHARE * total[0]
                     and (e == 0 or self.tags[e] in CONTAINERS))
        above = [holder]
        while above[-1]:
            above.append(self.parents[above[-1]])
        articles = [e for e in above if self.tags[e] == "article"] or [e for e in above if self.tags[e] == "main"][:1]
        holder = articles[-1] if articles else holder
        inside = [False] * len(total)
        for e in range(holder, len(total)):
            inside[e] = e == holder or e > 0 and inside[self.parents[e]]
        return inside


def main_text(html: str) -> str:
    """The article's blocks joined by line feeds; empty when the page has none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = parser.outside_marks()
    length, marks, beside = defaultdict(float), defaultdict(float), defaultdict(float)
    for path, _, article, text, linked, _ in blocks:
        factor = ARTICLE_WEIGHT if article else 1.0
        length[path] += factor * max(0, len(text) - linked)
        marks[path] += factor * len(PUNCTUATION.findall(text)) * (linked < len(text) / 2)
    parents = {path: parent for path, parent, *_ in blocks}
    weight = {path: length[path] + 20 * marks[path] for path in parents}
    for path, parent in parents.items():
        beside[parent] += weight[path]
    smooth = {path: (weight[path] + beside[parent]) / 2 for path, parent in parents.items()}
    most = max(smooth.values(), default=0)
    if not most:
        return ""
    kept = {path for path in smooth if smooth[path] >= KEEP_SHARE * most}
    inside = parser.in_article([(element, max(0, len(text) - linked))
                                for path, _, _, text, linked, element in blocks if path in kept])
    return "\n".join(text for path, _, _, text, linked, element in blocks
                     if path in kept or inside[element] or parser.tags[element] == "h1" and linked < len(text) / 2)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, text and n_chars of every page.

    A null or empty page has an empty text. Rows with null or repeated ids stay.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["html"] = [main_text(html) for html in batch["html"]]
            yield batch

    rows = pages.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.select(F.to_json("kept").alias("kept"), "html")
    kinds = pages.select(*keep).schema
    return (rows.mapInPandas(run, "kept string, html string")
            .select(F.from_json("kept", kinds).alias("kept"), F.col("html").alias("text"))
            .select("kept.*", "text", F.length("text").cast("long").alias("n_chars")))


def run_page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
