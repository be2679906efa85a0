"""Main text of web pages by minimum-cut labelling.

A page is split into blocks of text. Cues about each block (the elements and class names
around it, its share of link text, its length) set what it costs to call the block content
or boilerplate; neighbouring blocks, and siblings under one element, cost something if
their labels differ. The labelling with the least total cost is a minimum cut between a
source (content) and a sink (boilerplate), found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefcast.llm.columns import read

# Elements that run within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q rb rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown.
UNSEEN = frozenset("head title script style noscript template svg math iframe object canvas audio video select textarea datalist".split())
BOILERPLATE = frozenset("nav footer aside form menu dialog button".split())
MAIN = frozenset("article main".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
# Words in class names and ids that tell what an element is for.
BAD_NAMES = frozenset(
    """ad ads adv advert adverts advertisement advertisements advertising sponsor sponsored sponsors promo promoted promotion banner
    cookie cookies consent gdpr notice notices notification alert nav navbar navigation menu menus breadcrumb breadcrumbs
    sidebar sidebars aside footer masthead toolbar comment comments commentlist respond disqus reply replies share sharing social
    related recommended recommendations newsletter subscribe subscription signup login popup modal overlay widget widgets
    pagination pager copyright disclaimer""".split()
)
GOOD_NAMES = frozenset("article articlebody content main post entry story text body".split())

# What a cue costs the label that speaks against it. Cues from elements outweigh all the
# smoothness edges of a block together, so these decide only where cues are weak.
ELEMENT_COST = 8.0
MAIN_COST = 4.0
NAME_COST = 1.5
NEIGHBOUR_COST = 0.2
SIBLING_COST = 0.25


@dataclass
class Block:
    """`content`, `boilerplate`: costs of these labels; `parent`: number of its element."""

    text: str
    parent: int
    content: float
    boilerplate: float


@dataclass
class _Open:
    tag: str
    number: int
    unseen: bool
    bad: bool
    main: bool
    good: bool


def _names(attributes: dict[str, str | None]) -> set[str]:
    joined = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    return set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", joined).lower()))


class _Blocks(HTMLParser):
    """Collects the blocks of a page; character references are decoded by the parser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", 0, False, False, False, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.seen = self.count = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        top = next(x for x in reversed(self.stack) if x.tag not in INLINE)
        if text and not top.unseen:
            share = self.linked / max(1, self.seen)
            long = min(1.0, len(text) / 100)
            self.blocks.append(Block(
                text, top.number,
                0.3 + ELEMENT_COST * top.bad + 2.5 * (share > 0.5),
                1.0 + 2 * long + (MAIN_COST * top.main + NAME_COST * top.good) * (not top.bad),
            ))
        self.parts, self.linked, self.seen = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"):
                self._end_open_sibling(tag)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        top, named = self.stack[-1], dict(attrs)
        names, role = _names(named), (named.get("role") or "").lower()
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", named.get("style") or "")
        main = top.main or tag in MAIN or role in ("main", "article") or named.get("itemprop") == "articleBody"
        whole = tag in ("html", "body")
        bad = top.bad or tag in BOILERPLATE or role in ROLES or (tag == "header" and not top.main) or bool(not whole and tag not in MAIN and names & BAD_NAMES)
        self.count += 1
        self.links += tag == "a"
        self.stack.append(_Open(tag, self.count, top.unseen or tag in UNSEEN or bool(hidden), bad, main, top.good or bool(not whole and names & GOOD_NAMES)))

    def _end_open_sibling(self, tag: str) -> None:
        """A new paragraph, item or cell ends an open one in the same container."""
        ends = {"p"} | ({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {"tr", "td", "th"} if tag == "tr" else {tag} if tag in ("li", "option") else set())
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in ends:
                self._close(i)
            elif self.stack[i].tag not in INLINE:
                break

    def _close(self, i: int) -> None:
        self.links -= sum(x.tag == "a" for x in self.stack[i:])
        del self.stack[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close(i)
                break
            if tag in INLINE and self.stack[i].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].unseen:
            self.parts.append(data)
            self.seen += len(data)
            self.linked += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    """Visible text blocks in page order, with white space made single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source's side (content) of a minimum cut.

    `content[i]` and `boilerplate[i]` are the costs of the labels, an edge's number what it
    costs to cut it. Flow that passes a single node is taken off first; the rest is pushed
    along shortest augmenting paths through the edges. Nodes that either side could have at
    the same cost count as content.
    """
    spare = [b - c for c, b in zip(content, boilerplate)]  # above 0: flow in, below: flow out
    rooms: list[dict[int, float]] = [{} for _ in spare]
    for a, b, cost in edges:
        rooms[a][b] = rooms[a].get(b, 0.0) + cost
        rooms[b][a] = rooms[b].get(a, 0.0) + cost
    for start in range(len(spare)):
        while spare[start] > 1e-12:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                at = queue.popleft()
                for to, room in rooms[at].items():
                    if room > 1e-12 and to not in came:
                        came[to] = at
                        if spare[to] < -1e-12:
                            end = to
                            break
                        queue.append(to)
            if end < 0:
                break
            path, at = [], end
            while at != start:
                path.append((came[at], at))
                at = came[at]
            flow = min(spare[start], -spare[end], *(rooms[a][b] for a, b in path))
            spare[start] -= flow
            spare[end] += flow
            for a, b in path:
                rooms[a][b] -= flow
                rooms[b][a] += flow
    # Boilerplate is whatever can still reach the sink.
    lost, queue = {i for i, x in enumerate(spare) if x < -1e-12}, deque(i for i, x in enumerate(spare) if x < -1e-12)
    while queue:
        at = queue.popleft()
        for to in rooms[at]:
            if to not in lost and rooms[to][at] > 1e-12:
                lost.add(to)
                queue.append(to)
    return [i not in lost for i in range(len(spare))]


def main_text(html: str | None) -> str:
    """The page's content blocks in order, joined by an empty line; empty if there are none."""
    blocks = page_blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOUR_COST))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING_COST))
        last[block.parent] = i
    kept = minimum_cut([b.content for b in blocks], [b.boilerplate for b in blocks], edges)
    return "\n\n".join(b.text for b, k in zip(blocks, kept) if k)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` without `html` but with `text`, the main text of each (null page: empty).

    An existing column `text` is replaced; repeated rows and null values in other columns
    pass through.
    """
    rest = [c for c in pages.columns if c.lower() not in (html.lower(), "text")]
    taken = pages.select(*(F.col(f"`{c}`") for c in rest), F.col(html).alias("text"))
    schema = T.StructType([*taken.schema[:-1], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return taken.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
