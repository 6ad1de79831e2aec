"""Extract the main text of web pages from how text is spread over their lines.

Markup is stripped so that every block of a page is one line. Where the text
of a few lines together surges, the article starts; where it dives to nothing,
it ends, and all between the two is kept. Article tags only weigh lines, as
many pages mark teasers with them. Parts that markup names as something else,
such as menus, adverts or comments, are left out, unless they hold the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.tokens import chunks

#: Lines whose text is summed, and the sum at which text surges.
WINDOW, SURGE = 3, 80
#: Weight of text in article tags that hold most of a page's text, and of the text beside them.
MARKED, BESIDE = 8, 0.25

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.I | re.S | re.X)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = set("head nav header footer aside form button menu dialog".split())
_MAIN = {"article", "main"}
#: Class, id or role of a part which is not the article: words anywhere in a name, and words of layout that are all of it.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|breadcrumbs?|"
    r"comments?|respond|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|pagination|pager)(?:$|[\s_-])|"
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right)[_-])?(?:nav|navbar|navigation|menu|sidebar|footer|header|masthead|search|widget|toolbar)(?:$|\s)", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


class _Parts:
    """The parts of a page that may not belong to the article; part 0 is the page."""

    def __init__(self):
        self.outer, self.sizes, self.wraps = [0], [0], [False]
        self.open: list[list] = []  # name, elements of that name still open, number
        self.articles: list[list[int]] = []  # text in each article tag by itself, part that it lies in

    @property
    def now(self) -> int:
        return self.open[-1][2] if self.open else 0

    def start(self, name: str, wraps: bool) -> None:
        self.outer.append(self.now)
        self.sizes.append(0)
        self.wraps.append(wraps)
        self.open.append([name, 1, len(self.outer) - 1])

    def step(self, name: str, close: bool) -> None:
        """An element inside the open parts starts or ends, maybe a part itself."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == name:
                self.open[k][1] += -1 if close else 1
                if not self.open[k][1]:
                    del self.open[k:]
                return

    def left_out(self) -> list[bool]:
        """Which parts go: all but those around the longest article or most of the text."""
        sizes = list(self.sizes)
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.outer[k]] += sizes[k]
        size, at = max(self.articles, default=[0, 0], key=lambda x: x[0])
        around = set()
        while size and at:
            around.add(at)
            at = self.outer[at]
        out = [False]
        for k in range(1, len(sizes)):
            holds = k in around or (2 * sizes[k] > sizes[0] and sizes[k] > max(SURGE, 2 * size))
            out.append(out[self.outer[k]] or not (self.wraps[k] and holds))
        return out


def _lines(html: str) -> list[tuple[str, bool, bool]]:
    """Text of each block, whether it is in an article, and whether it is mostly links."""
    blocks, pieces, parts, link = [], [], _Parts(), False
    marked: list[int] = []  # open article tags

    def end() -> None:
        if pieces:
            blocks.append((list(pieces), bool(marked)))
            pieces.clear()

    for m in _MARKUP.finditer(html):
        if text := m["text"]:
            pieces.append((text, link, parts.now))
            size = len(text.strip())
            parts.sizes[parts.now] += size
            if marked:
                parts.articles[marked[-1]][0] += size
            continue
        if not (name := m["name"]):
            continue
        name, close = name.lower(), bool(m["close"])
        if name == "br":
            pieces.append(("\n", False, parts.now))
        elif name == "a":
            link = not close
        if name not in _INLINE:
            end()
        if name in _VOID:
            continue
        if name in _MAIN:
            if not close:
                marked.append(len(parts.articles))
                parts.articles.append([0, parts.now])
            elif marked:
                marked.pop()
        elif not close and name not in ("html", "body") and (name in _ASIDE or any(_ASIDE_NAMES.search("".join(x)) for x in _NAMED.findall(m["rest"]))):
            parts.start(name, name == "form" or name not in _ASIDE)
        else:
            parts.step(name, close)
    end()

    out, gone = [], parts.left_out()
    for block, inside in blocks:
        kept = [(text, link) for text, link, part in block if not gone[part]]
        if text := " ".join(unescape("".join(x for x, _ in kept)).split()):
            out.append((text, inside, 2 * sum(len(x) for x, link in kept if link) > sum(len(x) for x, _ in kept)))
    return out


def _stretches(sizes: list[int], weights: list[float], goal: float) -> list[tuple[int, int]]:
    """Lines from each surge to its dive; a list of links between two longer stretches joins them."""
    sums = [sum(weights[k : k + WINDOW]) for k in range(len(weights))]
    out, start = [], None
    for k, total in enumerate([*sums, 0]):
        if start is None and total >= goal and k < len(weights) and weights[k]:
            start = k
        elif start is not None and not total:
            if out and sum(sizes[out[-1][1] : start]) < min(sum(sizes[slice(*out[-1])]), sum(sizes[start:k])):
                start = out.pop()[0]
            out.append((start, k))
            start = None
    return out


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    lines = _lines(html)
    within = sum(len(text) for text, inside, _ in lines if inside)
    beside = sum(len(text) for text, inside, links in lines if not (inside or links))
    few = within + beside < SURGE  # words, which have no surge to find
    trusted = within > (0 if few else beside)
    kept = []
    for inside, run in groupby(lines, key=lambda x: x[1]):
        run = list(run)
        factor = (MARKED if inside else BESIDE) if trusted else 1
        weights = [len(text) * factor if not links or (inside and trusted) else 0 for text, _, links in run]
        goal = 1 if few and inside >= trusted else SURGE
        for start, end in _stretches([len(text) for text, _, _ in run], weights, goal):
            kept += [text for text, _, _ in run[start:end]]
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text` and `n_chars` to every page, from its whole `html`.

    Null, empty and text-free pages give an empty text. Earlier columns of
    those two names are replaced, and `html` is dropped.
    """
    kept = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in chunks(batches, "html"):
            texts = [main_text(x or "") for x in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], ["kept", "text", "n_chars"])

    packed = pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col("html").cast("string").alias("html"))
    return packed.mapInArrow(run, f"kept {packed.schema['kept'].dataType.simpleString()}, text string, n_chars long").select("kept.*", "text", "n_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(tables.read(spark, data_dir, "pages").select("page_id", "url", "html"))
