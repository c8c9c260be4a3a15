"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text. A small classifier gives each block a cost for being
called content or boilerplate, from the elements around it, its class names, its links and
its punctuation; these are the terminal capacities. Neighbouring blocks, and blocks that follow in
the same region of the page, are joined by smoothness edges. The minimum cut labels all blocks at once.

Names such as `sidebar` or `search`, and elements such as `form`, mark margins, but also stand on
containers of a whole page. A form, or an element with such a name around the article or beside a name
such as `page` or `content`, is therefore no margin if it holds most of the main text. Navigation, asides,
footers, adverts, notices, related links and comments stay margins also where nothing else is on a page.

Defined results: a missing or empty page, or one without content, gives an empty text. White
space within a block becomes one space; blocks are joined by two line breaks in page order.
Columns of the input are kept; `text` replaces a column of the same name.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr "
             "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom mfenced menclose msub msup "
             "msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd maction semantics annotation annotation-xml".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style noscript template title textarea select option button svg iframe object annotation annotation-xml".split())
RAW = set("script style title textarea".split())
MARGIN = set("nav aside footer form menu dialog header".split())
MARGIN_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe signup popup modal overlay sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer "
    "header masthead comment comments reply replies respond disqus share sharing social related recommended widget login "
    "search pagination pager toolbar contentinfo complementary form".split())
# Names that also say how a page is laid out, and names of what wraps one.
LAYOUT_NAMES = set("sidebar menu nav navbar header masthead footer search toolbar form widget sharing social login".split())
WRAPPER_NAMES = set("page content wrapper wrap container main layout site root body outer inner with without has no".split())
TALK_NAMES = set("comment comments reply replies respond disqus".split())
MAIN = {"article", "main"}
MAIN_NAMES = set("article content post entry story".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*|[^<>]*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SENTENCE = re.compile(r"[.!?…](?:\s|$)")
NEXT, SAME_REGION = 0.4, 0.4  # smoothness between neighbours; and between blocks of one region


class _Element:
    __slots__ = ("tag", "parent", "hidden", "margin", "main", "link", "talk", "prose", "wraps")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = set()
        if attributes:
            for found in _NAMES.findall(attributes):
                names.update(re.split(r"[\s_-]+", "".join(found).lower()))
        self.tag, self.parent = tag, parent
        self.main = parent is not None and parent.main or tag in MAIN or bool(names & MAIN_NAMES)
        in_main = parent is not None and parent.main
        self.hidden = parent is not None and parent.hidden or tag in HIDDEN
        own = tag in MARGIN or tag not in ("html", "body", "main") and bool(names & MARGIN_NAMES)
        if own and in_main and (tag == "header" or names & MARGIN_NAMES == {"header"}):
            own = False  # the heading of the article itself
        self.margin = own  # until `_settle_margins`, without the elements around it
        # whether it can be a container of the main text: around an article (1), or in any case (2)
        named = tag not in MARGIN and names & MARGIN_NAMES <= LAYOUT_NAMES and not in_main
        self.wraps = 2 if tag == "form" or named and names & WRAPPER_NAMES else int(named)
        self.talk = parent is not None and parent.talk or tag not in ("html", "body", "main") and bool(names & TALK_NAMES)
        self.prose = [0, 0, 0]  # characters: of the main region; of prose but comments; of all prose
        self.link = parent is not None and parent.link or tag == "a"


def _settle_margins(elements: list[_Element], blocks: list[tuple[str, _Element, int]]) -> None:
    """Let margins hold for all that is in them, but for containers with most of the page's main text:
    of its main region, or without one of all prose but comments, or else of all prose."""
    for text, element, linked in blocks:
        size, prose = max(0, len(text) - linked), _SENTENCE.search(text) is not None
        for kind, counts in enumerate((element.main and not element.talk, prose and not element.talk, prose)):
            element.prose[kind] += size * counts
    for element in reversed(elements):  # parents come before their children
        if element.parent:
            element.parent.prose = [a + b for a, b in zip(element.parent.prose, element.prose)]
    total = elements[0].prose
    kind = next((k for k in range(3) if total[k]), 2)
    for element in elements:
        wraps = element.wraps > (kind > 0) and 2 * element.prose[kind] > total[kind]
        element.margin = element.margin and not wraps or element.parent is not None and element.parent.margin


def read_blocks(page: str) -> list[tuple[str, _Element, int]]:
    """(text, enclosing element, characters in links) of the visible blocks of a page."""
    blocks, stack = [], [_Element("html", "", None)]
    elements, pieces = stack[:], []
    linked = at = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].hidden:
            pieces.append(raw)
            linked += len(raw) * stack[-1].link

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            block = next(e for e in reversed(stack) if e.tag not in INLINE)
            blocks.append((text, block, linked))
        pieces.clear()
        linked = 0

    while found := _TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        ends, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            close()
        if ends:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
        elif tag not in VOID:
            if tag not in INLINE:  # a paragraph, or an item, ends where the next block begins
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == "p" or tag == stack[i].tag == "li":
                        del stack[i:]
                        break
                    if stack[i].tag not in INLINE:
                        break
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
                if end:
                    at = page.find(">", at) + 1 or len(page)
            elif not attributes.endswith("/") or tag not in ("svg", "path"):
                stack.append(_Element(tag, attributes, stack[-1]))
                elements.append(stack[-1])
    add(page[at:])
    close()
    _settle_margins(elements, blocks)
    return blocks


def content_score(text: str, element: _Element, linked: int) -> float:
    """Above 0 for content, below for boilerplate."""
    score = -0.5 + 3 * element.main - 8 * element.margin
    score += 0.8 * (element.tag == "p" or re.fullmatch("h[1-6]", element.tag) is not None)
    score += 0.4 * min(3, len(_SENTENCE.findall(text))) + 0.3 * math.log10(1 + len(text))
    return score - 2.5 * min(1, linked / len(text)) * (not element.main)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when node i is tied to it by its score (to the sink, if
    negative) and `edges` join the nodes: the labelling with the least total of cut capacities."""
    n = len(scores)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    # A node whose own score outweighs all its edges is on its side of every minimum cut
    label: list[bool | None] = [None] * n
    scores, todo = list(scores), deque(range(n))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(scores[i]) > sum(near[i].values()):
            label[i] = scores[i] > 0
            for j, weight in near[i].items():
                del near[j][i]
                scores[j] += weight if label[i] else -weight
                todo.append(j)
            near[i] = {}
    rest = [i for i in range(n) if label[i] is None]
    if rest:  # maximum flow over the undecided nodes, by shortest augmenting paths
        source, sink = n, n + 1
        room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
        for i in rest:
            room[source][i], room[i][source] = max(0.0, scores[i]), 0.0
            room[i][sink], room[sink][i] = max(0.0, -scores[i]), 0.0
        while True:
            came, todo = {source: source}, deque([source])
            while todo and sink not in came:
                i = todo.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came:
                        came[j] = i
                        todo.append(j)
            if sink not in came:
                break
            path, j = [], sink
            while j != source:
                path.append((came[j], j))
                j = came[j]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
        for i in rest:
            label[i] = i in came
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The main text of one page."""
    blocks = read_blocks(page) if page else []
    edges, last = [], {}
    for i, (_, element, _) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        near = (element.main, element.margin)
        if near in last:
            edges.append((last[near], i, SAME_REGION))
        last[near] = i
    labels = minimum_cut([content_score(*block) for block in blocks], edges)
    return "\n\n".join(block[0] for block, content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """`pages` with the main text of the column `source` in `text`."""

    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.col(source)))
