"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks.  A classifier of each block's markup, links and sentences
gives the cost of calling it content or boilerplate; neighbouring blocks, the more so the
closer they stand in the document tree, are linked by the cost of labelling them apart.
The cheapest labelling is a minimum cut between content and boilerplate.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)|<|[^<]+""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose text is never shown as prose.
UNREAD = frozenset("script style title noscript template textarea select option button iframe svg object canvas form".split())
#: Those that hold no markup: all up to their end tag is text, whatever it looks like.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
#: A form that holds one of these before its end is wrapped around the page.
PAGE_IN_FORM = re.compile(r"<(?:(/form)|article|main|h1)(?=[\s/>])", re.I)
#: Class names that begin so tell what a page has, not what an element is.
STATES = ("has-", "with-", "without-", "no-", "is-")
#: Elements that are part of a line; all others end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
#: Elements that hold text themselves and end when their kind or their parent does.
LEAVES = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 td th tr pre blockquote figcaption summary hr".split())
BOILERPLATE = frozenset("""ad ads advert adverts advertisement aside author banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer discussion disqus feedback footer gdpr login masthead menu menubar modal
    nav navbar navigation newsletter notice notices overlay pager pagination popup privacy promo promotion related recommended
    replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toc toolbar
    trending widget""".split())
#: Boilerplate on a page, but an article's own head is part of it.
PAGE_ONLY = frozenset("header heading top".split())
CONTENT = frozenset("article main post entry story content text prose".split())
#: Most that the links to other blocks can outweigh.
SMOOTHNESS = 1.0


@dataclass
class Block:
    """Text between two block ends; ``path`` numbers the open elements around it."""

    path: tuple[int, ...]
    marks: int
    leaf: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def element_mark(tag: str, attributes: str, around: int) -> int:
    """1 inside content markup, -1 inside boilerplate markup, which nothing within undoes."""
    if around < 0:
        return around
    if tag in ("html", "body"):  # their names describe the whole page
        return around
    names = {tag}
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            if not name.lower().startswith(STATES):
                names.update(part.lower() for part in NAME_PART.findall(name))
    if names & BOILERPLATE or (around == 0 and names & PAGE_ONLY and tag not in LEAVES and not names & CONTENT):
        return -1
    return 1 if names & CONTENT else around


def wraps_page(html: str, at: int) -> bool:
    """Whether the form that begins before ``at`` holds the page's article."""
    first = PAGE_IN_FORM.search(html, at)
    return first is not None and not first[1]


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order.  Unclosed, stray and cut off tags are put up with."""
    found: list[Block] = []
    opened: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, number, mark
    leaf, leaf_mark, number, links, unread, fresh = "", 0, 0, 0, "", True
    at = 0
    while at < len(html):
        token = TOKEN.match(html, at)
        at = token.end()
        end, tag, attributes = token.groups()
        if tag is None:
            text = token[0]
            if unread or text[:2] in ("<!", "</", "<?") or (text[0] == "<" and len(text) > 1):
                continue
            if fresh:
                if text.isspace():
                    continue
                mark = min(opened[-1][2], leaf_mark) if leaf_mark < 0 else opened[-1][2]
                found.append(Block(tuple(n for _, n, _ in opened), mark, leaf))
                fresh = False
            found[-1].parts.append(text)
            found[-1].linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if unread:
            unread = "" if end and tag == unread else unread
        elif tag in UNREAD and not (tag == "form" and (end or wraps_page(html, at))):
            if not end and not attributes.endswith("/"):
                if tag in RAW:
                    close = RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
                unread, fresh = tag, fresh or tag not in ("button", "svg")
        elif tag in INLINE:
            links = max(links + (-1 if end else 1), 0) if tag == "a" else links
            if tag == "br" and not fresh:
                found[-1].parts.append(" ")
        elif tag in LEAVES:
            fresh, links = True, 0
            leaf, leaf_mark = ("", 0) if end else (tag, element_mark(tag, attributes, opened[-1][2]))
        else:
            fresh, links, leaf, leaf_mark = True, 0, "", 0
            if not end:
                number += 1
                opened.append((tag, number, element_mark(tag, attributes, opened[-1][2])))
            elif any(name == tag for name, _, _ in opened):
                while opened.pop()[0] != tag:
                    pass
    return [block for block in found if block.text]


def content_score(block: Block) -> float:
    """How much dearer it is to call the block boilerplate than content."""
    text = block.text
    score = {1: 3.0, 0: -0.6, -1: -6.0}[block.marks]
    score += min(len(text) / 80, 2.0) + (0.6 if text[-1] in ".!?:…。\"'”»" else 0.0)
    score -= 4.0 * block.linked / max(len("".join(block.parts)), 1)
    return score + {"li": -0.5, "h1": 0.8, "td": -0.3}.get(block.leaf, 0.0)


def links_of(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Neighbours in page order, and the nearest earlier block of the same element."""
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = next((n for n, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            yield i - 1, i, SMOOTHNESS / (1 + len(before) + len(block.path) - 2 * shared)
        if last.get(block.path, i - 1) != i - 1:
            yield last[block.path], i, SMOOTHNESS / 2
        last[block.path] = i


def minimum_cut(scores: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling (True: content) with the least sum of costs.

    A node costs its score's size if labelled against its sign, a link its weight if its
    ends differ.  A node whose score outweighs all its links is labelled at once, and its
    links become scores of its neighbours; augmenting paths settle the others.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in links:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    scores, labels = list(scores), [None] * len(scores)
    todo = deque(range(len(scores)))
    while todo:
        i = todo.popleft()
        if labels[i] is None and abs(scores[i]) >= sum(near[i].values()):
            labels[i] = scores[i] > 0
            for j, weight in near[i].items():
                scores[j] += weight if labels[i] else -weight
                del near[j][i]
                todo.append(j)
    while True:  # shortest paths from content scores to boilerplate scores
        came = {i: i for i, label in enumerate(labels) if label is None and scores[i] > 1e-9}
        reach, goal = deque(came), None
        while reach and goal is None:
            i = reach.popleft()
            for j, room in near[i].items():
                if room > 1e-9 and j not in came:
                    came[j] = i
                    if scores[j] < -1e-9:
                        goal = j
                        break
                    reach.append(j)
        if goal is None:
            return [i in came if label is None else label for i, label in enumerate(labels)]
        path = [goal]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-scores[goal], scores[path[-1]], *(near[a][b] for b, a in zip(path, path[1:])))
        scores[goal] += flow
        scores[path[-1]] -= flow
        for b, a in zip(path, path[1:]):
            near[a][b] -= flow
            near[b][a] += flow


def main_text(html: str | None) -> str:
    """The page's content blocks, one a line, white space within a block as one space."""
    blocks = blocks_of(html or "")
    labels = minimum_cut([content_score(block) for block in blocks], list(links_of(blocks)))
    return "\n".join(block.text for block, label in zip(blocks, labels) if label)


def extract(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text``: one row for each row of ``df``; a null page has an empty text."""
    def texts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            text = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=[id_col, url_col, "text"])

    source = df.select(id_col, url_col, html_col)
    kinds = [source.schema[i].dataType.simpleString() for i in (0, 1)]
    return source.mapInArrow(texts, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
