"""Extracting a page's main text by a minimum cut between content and boilerplate.

A page is read as blocks of text. What elements declare to be no part of the article (comments,
sidebars, adverts, forms, footers) is left out however well it is written, unless it holds nearly all
the page's text and so only wraps the page. A classifier says how much each other block looks like
content; its log-odds, with what the surrounding elements declare, become the capacities that tie the
block to one of two terminals. Neighbouring blocks, and blocks of one parent element, are tied to each
other by how close they lie in the document. The cheapest cut labels all blocks together, so a short
paragraph follows the article around it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object|canvas|audio|video"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+|[^>]*)>"""
    r"|<[!?/][^>]*>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that hold blocks, and those that are one.
PARENTS = frozenset(
    "html head body div section article main nav header footer aside form ul ol dl table figure fieldset details dialog menu".split()
)
BLOCKS = PARENTS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre figcaption address hr legend summary center".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that are boilerplate by their name, and words in class, id or role that say so.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog head".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification popup
    promo promoted promotion recommended related search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget contentinfo complementary""".split()
)
CONTENT_WORDS = frozenset("article content story post entry main".split())
ELSEWHERE = frozenset("has with without no is".split())
#: Elements and words of boilerplate that some pages also put around their whole body.
WRAPPER_TAGS = frozenset("form fieldset".split())
WRAPPER_WORDS = frozenset(["widget"])

CONTENT, NEUTRAL, WRAPPER, BOILERPLATE = 1.0, 0.0, -0.4, -1.0
#: Capacity that a declared element adds to its blocks' own log-odds, which are held within LIMIT.
DECLARED = 2.5
LIMIT = 3.0
#: Percent of a page's text from which on a declared element is a wrapper of the page: for elements that
#: pages put around their body, and for any other.
WRAPPED, ALL_WRAPPED = 50, 90
#: Ties between neighbouring blocks, by whether they share their parent element.
SIBLINGS, STRANGERS = 1.5, 0.5


class Block(NamedTuple):
    text: str
    links: int
    heading: bool
    parent: int
    declared: float


def boilerplate_names(names: str) -> set[str]:
    """The words in class, id and role names that declare boilerplate.

    In a name made of several words the last one counts, as in ``post-sidebar``; names such as
    ``has-sidebar`` say what lies elsewhere.
    """
    found = set()
    for name in names.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        if words and words[0] not in ELSEWHERE and (words[-1] in BOILERPLATE_WORDS or not CONTENT_WORDS & set(words)):
            found |= BOILERPLATE_WORDS & set(words)
    return found


def declared_by(tag: str, attributes: str, outer: float, in_article: bool) -> float:
    """What an element and those around it say about the text inside.

    An article inside a wrapper is content; inside other boilerplate only a main element is.
    """
    if tag == "main":
        return CONTENT
    if outer == BOILERPLATE:
        return BOILERPLATE
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return BOILERPLATE
    if tag in WRAPPER_TAGS:
        return WRAPPER
    if tag not in ("html", "body") and attributes:
        names = " ".join(map("".join, ATTRIBUTE.findall(attributes)))
        words = set(re.split(r"[^a-z]+", names.lower()))
        if words & {"comment", "comments"}:
            return BOILERPLATE
        if said := boilerplate_names(names):
            if said <= WRAPPER_WORDS:
                return CONTENT if tag == "article" else WRAPPER
            return BOILERPLATE
        if words & CONTENT_WORDS and outer in (NEUTRAL, WRAPPER):
            return CONTENT
    return CONTENT if tag == "article" else outer


def read_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and single spaces."""
    blocks: list[Block] = []
    parents: list[tuple[str, int, float, bool]] = [("", 0, NEUTRAL, False)]
    said: list[str] = []
    linked: list[str] = []
    in_link = heading = False
    count = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(said)).split())
        if text:
            links = len(" ".join(html.unescape("".join(linked)).split()))
            blocks.append(Block(text, links, heading, parents[-1][1], parents[-1][2]))
        said.clear()
        linked.clear()

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            said.append(page[at : mark.start()])
            if in_link:
                linked.append(said[-1])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            said.append(" ")
        elif tag in BLOCKS:
            close()
            heading = tag in HEADINGS and not mark["end"]
            if tag not in PARENTS:
                continue
            in_link = False
            if not mark["end"]:
                count += 1
                _, _, outer, in_article = parents[-1]
                declared = declared_by(tag, mark["attributes"], outer, in_article)
                parents.append((tag, count, declared, in_article or tag == "article"))
            elif any(p[0] == tag for p in parents):
                while parents.pop()[0] != tag:
                    pass
    said.append(page[at:])
    close()
    return blocks


def features(block: Block) -> list[float]:
    text = block.text
    words = text.count(" ") + 1
    return [
        1.0,
        float(np.log1p(words)),
        block.links / len(text),
        float(text[-1] in ".!?:;\"'”»…"),
        min(text.count(",") / words, 1.0),
        float(block.heading),
    ]


#: Log-odds of the features above where no page declares its parts.
PLAIN_WEIGHTS = (-2.0, 1.0, -4.0, 1.0, 1.0, 0.5)


def fit_classifier(pages: list[str], passes: int = 300) -> np.ndarray:
    """Weights of a logistic regression from text features to what pages declare about their blocks."""
    rows, wanted = [], []
    for page in pages:
        for block in read_blocks(page):
            if block.declared in (CONTENT, BOILERPLATE):
                rows.append(features(block))
                wanted.append(block.declared == CONTENT)
    known = np.array(wanted, float)
    if not len(known) or known.all() or not known.any():
        return np.array(PLAIN_WEIGHTS)
    table = np.array(rows)
    share = np.where(known == 1, 0.5 / known.mean(), 0.5 / (1 - known.mean())) / len(known)
    weights = np.zeros(table.shape[1])
    for _ in range(passes):
        chance = 1 / (1 + np.exp(-table @ weights))
        slope = table.T @ (share * (chance - known)) + 1e-3 * weights
        bend = (table.T * (share * chance * (1 - chance))) @ table + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def minimum_cut(towards: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays with the source when the cheapest cut parts it from the sink.

    A positive entry of ``towards`` ties the node to the source, a negative one to the sink.
    Shortest paths are filled level by level until none is left.
    """
    size = len(towards)
    source, sink = size, size + 1
    ends: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(size + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for node, pull in enumerate(towards):
        if pull > 0:
            tie(source, node, pull, 0.0)
        elif pull < 0:
            tie(node, sink, -pull, 0.0)
    for a, b, strength in ties:
        tie(a, b, strength, strength)

    while True:
        level = [-1] * (size + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in leaving[node]:
                if room[edge] > 1e-9 and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if level[sink] < 0:
            return [depth >= 0 for depth in level[:size]]
        following = [0] * (size + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                least = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= least
                    room[edge ^ 1] += least
                full = next(i for i, edge in enumerate(path) if room[edge] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            while following[node] < len(leaving[node]):
                edge = leaving[node][following[node]]
                if room[edge] > 1e-9 and level[ends[edge]] == level[node] + 1:
                    break
                following[node] += 1
            else:
                if node == source:
                    break
                node = ends[path.pop() ^ 1]
                following[node] += 1
                continue
            path.append(edge)
            node = ends[edge]


def unwrapped(blocks: list[Block]) -> list[Block]:
    """The blocks without declared boilerplate.

    An element around most of the page's text says nothing about it; one that holds nearly all, on a page
    that declares no article, is still a small reason against its blocks.
    """
    total = sum(len(b.text) for b in blocks)
    article = any(b.declared == CONTENT for b in blocks)
    for kind, share, instead in ((WRAPPER, WRAPPED, NEUTRAL), (BOILERPLATE, ALL_WRAPPED, WRAPPER)):
        held = sum(len(b.text) for b in blocks if b.declared == kind)
        if 100 * held > share * total and not (article and kind == BOILERPLATE):
            blocks = [b._replace(declared=instead) if b.declared == kind else b for b in blocks]
        else:
            blocks = [b for b in blocks if b.declared != kind]
    return blocks


def main_text(page: str, weights: np.ndarray) -> str:
    """The page's content blocks in order, joined by line breaks; empty if it has none."""
    blocks = unwrapped(read_blocks(page))
    if not blocks:
        return ""
    odds = np.clip(np.array([features(b) for b in blocks]) @ weights, -LIMIT, LIMIT)
    towards = [float(o) + DECLARED * b.declared for o, b in zip(odds, blocks)]
    ties: list[tuple[int, int, float]] = []
    last_of: dict[int, int] = {}
    for i, block in enumerate(blocks):
        before = last_of.get(block.parent)
        if before is not None:
            ties.append((before, i, SIBLINGS))
        if i and before != i - 1:
            ties.append((i - 1, i, STRANGERS))
        last_of[block.parent] = i
    if any(t > 0 for t in towards) and any(t < 0 for t in towards):
        kept = minimum_cut(towards, ties)
    else:
        kept = [t > 0 for t in towards]
    return "\n".join(b.text for b, k in zip(blocks, kept) if k)


def extract_main_text(pages: DataFrame, sample_pages: int = 500, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` for every row, from the whole page.

    The classifier is fitted on at most ``sample_pages`` pages, from those whose ids hash lowest. A null
    or empty page, or one with nothing but boilerplate, has an empty text. Repeated rows give the
    same text; extra columns are left out; an empty table gives an empty result.
    """
    ids = pages.select(id_col).dropna().distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_pages)
    sample = pages.join(F.broadcast(ids), id_col, "left_semi").select(F.coalesce(html_col, F.lit("")))
    weights = fit_classifier([row[0] for row in sample.limit(sample_pages).collect()])
    types = {c: pages.schema[c].dataType.simpleString() for c in (id_col, url_col)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select(
        F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html")
    )
    return rows.mapInArrow(extract, f"page_id {types[id_col]}, url {types[url_col]}, text string")
