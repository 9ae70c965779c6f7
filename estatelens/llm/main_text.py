"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read as a sequence of text blocks, each with its place in the document tree.
A small scoring table turns the look of a block (links, length, sentences, telling tag
and class names around it) into log-odds of being content. These become the terminal
capacities of a flow network; blocks that follow each other or share a container are tied
by edges that cost more the closer the blocks are. The minimum cut is the cheapest
labelling: one odd paragraph stays with its article, one odd link with its menu.

Telling names also stand on wrappers around a whole page, such as ``<body class="has-sidebar">``
or one form around everything. A container that holds most of the page's text, with no article
beside it, therefore does not count against the blocks inside.

Defined results for unusual input: null and empty pages, and pages without content, give
an empty text; unclosed or stray tags never fail; pages are independent, so repeated rows
and null ids need no care; extra columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*+>)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg head title iframe object select button textarea".split())
# Elements that hold blocks.
CONTAINERS = frozenset("html body main article section div nav aside header footer form ul ol dl table tbody thead "
                       "tfoot tr figure blockquote details fieldset".split())
# Elements that are blocks themselves.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre address figcaption summary legend caption option hr".split())

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
SENTENCE_ENDS = ".!?…\"'”»"

# Log-odds of content for elements around a block.
TAG_SCORES = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "header": -5.0}
# Words in class, id and role names.
GOOD_NAMES = frozenset("article content post story entry main body text".split())
BAD_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie "
                      "cookies copyright disclaimer discussion footer form header login menu nav navbar navigation newsletter "
                      "notice notices popup promo promoted recommended related replies respond responses search share sharing "
                      "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Of these, what readers write: no section of an article is about it.
READERS = frozenset("comment comments discussion replies respond responses".split())
GOOD_NAME, BAD_NAME = 3.0, -12.0
SAME_CONTAINER, NEXT_BLOCK = 2.0, 1.0
# Text beside a container that shows it is no wrapper: any in an article or main element, so many
# characters under a good name, or this share of the container's own text.
NAMED_BESIDE, SHARE_BESIDE = 150, 0.2
# A list that follows so many characters of sentences in their own container belongs to them, links or not.
LIST_AFTER, LIST_SCORE = 150, 6.0


@dataclass
class _Element:
    tag: str
    own: float  # by its tag and names alone
    depth: int
    parent: "_Element | None" = None
    score: float = 0.0  # with all elements around it
    topics: frozenset[str] = frozenset()  # words of its id that may also be what it is about
    by_id: float = 0.0  # the part of ``own`` that its id gives


@dataclass
class _Block:
    home: _Element
    tag: str
    score: float
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def unlinked(self) -> int:
        return max(len(self.text()) - self.linked, 0)


def _words(text: str) -> frozenset[str]:
    return frozenset(re.split(r"[^a-z]+", text.lower())) - {""}


def _name_scores(attributes: str) -> tuple[float, float, frozenset[str]]:
    """Scores of the class and role names and of the id, and the id's words."""
    names_score = id_score = 0.0
    id_words = frozenset()
    for kind, *values in _NAMES.findall(attributes):
        names = _words("".join(values))
        score = BAD_NAME if names & BAD_NAMES else GOOD_NAME if names & GOOD_NAMES else 0.0
        if kind.lower() == "id":
            id_score, id_words = score, names
        else:
            names_score += score
    return names_score, id_score, id_words


def read_blocks(page: str) -> list[_Block]:
    """Text blocks in page order, each with the container it stands in."""
    home = _Element("", 0.0, 0)
    block = _Block(home, "", 0.0)
    elements, blocks, links, at = [home], [block], 0, 0

    def say(raw: str) -> None:
        if raw:
            shown = html.unescape(raw) if "&" in raw else raw
            block.parts.append(shown)
            block.linked += len(shown.strip()) if links else 0

    while match := _TAG.search(page, at):
        say(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            block.parts.append(" ")
        elif tag in CONTAINERS or tag in BLOCKS:
            links, score, by_id, id_words = 0, 0.0, 0.0, frozenset()
            if tag in CONTAINERS and closing:
                open_element = home
                while open_element.parent and open_element.tag != tag:
                    open_element = open_element.parent
                home = open_element.parent or home
            elif not closing:
                if attributes:
                    score, by_id, id_words = _name_scores(attributes)  # the id of a block is a link target only
                if tag in CONTAINERS:
                    topics = frozenset() if id_words & READERS else id_words
                    home, score = _Element(tag, TAG_SCORES.get(tag, 0.0) + score + by_id, home.depth + 1, home,
                                           topics=topics, by_id=by_id), 0.0
                    elements.append(home)
            block = _Block(home, "" if closing else tag, score)
            blocks.append(block)
    say(page[at:])
    blocks = [b for b in blocks if b.text()]
    wrappers = _wrappers(elements, blocks)
    headed, begun = set(), set()  # elements whose first block is a heading that repeats their id
    for block in blocks:
        if id(block.home) not in begun and block.tag in HEADINGS and block.home.topics & _words(block.text()):
            headed.add(id(block.home))
        begun.add(id(block.home))
    for element in elements[1:]:
        around = element.parent.score
        own = 0.0 if id(element) in wrappers else element.own
        if element.tag == "header" and around > 0 and own:
            own -= TAG_SCORES["header"]  # an article's own heading
        if id(element) in headed and around > 0 and own:
            own -= element.by_id  # a section of the article; its id says what it is about
        element.score = around + own
    _keep_lists(blocks)
    return blocks


def _keep_lists(blocks: list[_Block]) -> None:
    """Raise the score of lists that follow sentences in the same container, such as an article's sources."""
    said: dict[int, int] = {}
    for block in blocks:
        home = block.home
        around = home.parent
        if home.tag in ("ul", "ol") and around.tag not in ("", "html", "body") and said.get(id(around), 0) >= LIST_AFTER:
            block.score += LIST_SCORE
        elif block.text()[-1] in SENTENCE_ENDS:
            said[id(home)] = said.get(id(home), 0) + block.unlinked()


def _wrappers(elements: list[_Element], blocks: list[_Block]) -> set[int]:
    """Ids of the elements with a negative score that only wrap the page's content.

    ``elements`` lists parents before their children.
    """
    held = dict.fromkeys(map(id, elements), 0)
    for block in blocks:
        held[id(block.home)] += block.unlinked()
    for element in reversed(elements[1:]):
        held[id(element.parent)] += held[id(element)]
    # Two containers with most of the text share some, so one lies in the other.
    nested = [e for e in elements if e.own < 0 and 2 * held[id(e)] > held[id(elements[0])]]
    if not nested:
        return set()

    path, element = set(), nested[-1]
    while element:
        path.add(id(element))
        element = element.parent
    level = {id(e): k for k, e in enumerate(nested, start=1)}  # how many of them an element lies in
    beside = {}  # score since leaving the path to the innermost one
    for e in elements:
        level.setdefault(id(e), level[id(e.parent)] if e.parent else 0)
        beside[id(e)] = 0.0 if id(e) in path else beside[id(e.parent)] + e.own
    named, free = [0] * (len(nested) + 1), [0] * (len(nested) + 1)
    for block in blocks:
        score, at = beside[id(block.home)] + block.score, level[id(block.home)]
        free[at] += block.unlinked() if score >= 0 else 0
        if score > 0:
            named[at] += NAMED_BESIDE if score >= TAG_SCORES["main"] else block.unlinked()

    found, named_beside, free_beside = set(), 0, 0
    for k, element in enumerate(nested):
        named_beside += named[k]
        free_beside += free[k]
        if named_beside >= NAMED_BESIDE or free_beside >= SHARE_BESIDE * held[id(element)]:
            break
        found.add(id(element))
    return found


def _log_odds(block: _Block) -> float:
    """How much a block looks like content; positive for content."""
    text = block.text()
    words = text.count(" ") + 1
    score = block.home.score + block.score - 1.0 + 0.7 * math.log1p(words / 4)
    score -= 5.0 * min(block.linked / len(text), 1.0)
    score += 0.8 * (text[-1] in SENTENCE_ENDS)
    return score + 1.0 * (block.tag in HEADINGS[:3])


def _distance(a: _Element, b: _Element) -> int:
    """Steps from one container to the other through the tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def min_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node with a positive score is tied to the source, one with a negative score to the
    sink; edges hold two nodes together. Flow is raised along shortest paths, level by level.
    """
    n = len(scores)
    source, sink = n, n + 1
    out: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def tie(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        to.append(b)
        room.append(there)
        out[b].append(len(to))
        to.append(a)
        room.append(back)

    for node, score in enumerate(scores):
        if score > 0:
            tie(source, node, score, 0.0)
        elif score < 0:
            tie(node, sink, -score, 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
            while tried[node] < len(out[node]):
                e = out[node][tried[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def extract(page: str | None) -> str:
    """The page's content blocks, joined by empty lines."""
    blocks = read_blocks(page or "")
    # Neighbours of one kind in one container share a node, which keeps the network small.
    nodes: list[tuple] = []
    members: list[int] = []
    scores: list[float] = []
    for block in blocks:
        score = _log_odds(block)
        kind = (id(block.home), block.tag, block.score, score > 0)
        if not nodes or nodes[-1][0] != kind:
            nodes.append((kind, block.home))
            scores.append(0.0)
        scores[-1] += score
        members.append(len(nodes) - 1)
    edges, latest = [], {}
    for i, (_, home) in enumerate(nodes):
        if i:
            edges.append((i - 1, i, NEXT_BLOCK / (1 + _distance(nodes[i - 1][1], home))))
        if id(home) in latest:
            edges.append((latest[id(home)], i, SAME_CONTAINER))
        latest[id(home)] = i
    content = min_cut(scores, edges)
    return "\n\n".join(b.text() for b, node in zip(blocks, members) if content[node])


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """page_id, url and main ``text`` of every page."""
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([extract(p.as_py()) for p in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], names=["page_id", "url", "text"])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:2], T.StructField("text", T.StringType())]))
