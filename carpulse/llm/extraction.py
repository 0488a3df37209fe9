"""Main-text extraction from HTML by a minimum cut.

A page becomes a row of text blocks. A small classifier gives each block a cost
for being called content and one for being called boilerplate; these are the
capacities of its edges to the two terminals. Neighbouring blocks, and
successive blocks of one container, are joined by smoothness edges. The minimum
cut labels all blocks at once at the least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from carpulse.llm.common import map_rows

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z",
    re.S | re.I,
)
HINT = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
# A new block of these kinds ends an open one of the same family.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
# Elements, and words in class, id and role, that speak against or for content.
AGAINST_TAGS = frozenset("nav footer aside form menu head title button select option dialog fieldset".split())
FOR_TAGS = frozenset("article main".split())
AGAINST_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disclaimer disqus footer header legal login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promoted reader recommended related reply respond rail search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that name texts of others. They hold for articles inside, too.
OTHERS_WORDS = frozenset("comment comments disqus reader recommended related reply respond".split())
# Characters outside links from which a block counts as a paragraph.
PARAGRAPH = 80
FOR_WORDS = frozenset("article body content entry main post story text".split())


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    tag: str
    container: int  # number of the element that holds the block
    depth: int
    hint: float  # what the elements around it say, the nearest most


def element_hint(tag: str, attributes: str, above: tuple[float, bool], wraps: bool, frame: bool) -> tuple[float, bool]:
    """The verdict of an element and those around it: negative is boilerplate.

    With it comes whether an article inside is bound by it. Words in class, id
    and role of a page's frame often tell what else is there ("has-sidebar"), so
    they do not count against an element that ``wraps`` most of the page's text.
    A ``frame`` also holds the page's first paragraph. Neither a form nor a word for
    readers' texts counts against it; a section of comments comes later.
    """
    if tag in AGAINST_TAGS and not (frame and tag == "form"):
        return -6.0, True
    values = [(m[1] or m[2] or m[3] or "").lower() for m in HINT.finditer(attributes)] if attributes else []
    words = {w for v in values for w in re.split(r"[^a-z]+", v)}
    if tag in FOR_TAGS:
        # An article's classes list its topics; only a whole one says what it is.
        against = not OTHERS_WORDS.isdisjoint(w for v in values for w in v.split())
    else:
        against = tag not in ("html", "body") and not frame and not OTHERS_WORDS.isdisjoint(words)
    if against or tag == "header" and above[0] <= 0:
        return -6.0, True
    if not (wraps or tag in FOR_TAGS or tag in ("html", "body") or AGAINST_WORDS.isdisjoint(words)):
        return -6.0, False
    if tag in FOR_TAGS and not above[1] or above[0] >= 0 and not FOR_WORDS.isdisjoint(words):
        return 4.0, False
    return above


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order; white space is one space, references are decoded."""
    out: list[Block] = []
    stack = [("", 0)]  # tag, number
    elements = [("", "", 0)]  # tag, attributes, number of the element around it
    inside = []  # the element of each block
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tag, own = stack[-1]
            holder = stack[-2][1] if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and len(stack) > 1 else own
            out.append(Block(text, linked, tag, holder, len(stack), 0.0))
            inside.append(own)
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            if m[2]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif tag not in VOID:
                if stack[-1][0] in CLOSES.get(tag, ()) or stack[-1][0] == "p":
                    stack.pop()
                elements.append((tag, m[4], stack[-1][1]))
                stack.append((tag, len(elements) - 1))
    parts.append(html[at:])
    close_block()
    held = [0] * len(elements)
    for block, own in zip(out, inside, strict=True):
        held[own] += len(block.text) - block.linked
    for own in range(len(elements) - 1, 0, -1):
        held[elements[own][2]] += held[own]
    around_first, own = set(), next((own for block, own in zip(out, inside, strict=True) if len(block.text) - block.linked >= PARAGRAPH), 0)
    while own:
        around_first.add(own)
        own = elements[own][2]
    hints = [(0.0, False)]
    for i, ((tag, attributes, around), n) in enumerate(zip(elements[1:], held[1:], strict=True), 1):
        wraps = 2 * n > held[0]
        hints.append(element_hint(tag, attributes, hints[around], wraps, wraps and i in around_first))
    for block, own in zip(out, inside, strict=True):
        block.hint = hints[own][0]
    return out


def content_odds(block: Block) -> float:
    """Log-odds that a block is content, from its surroundings, length and links."""
    n = len(block.text)
    odds = block.hint + min(2.0, np.log2(1 + n) / 3 - 1.5) - 4.0 * min(1.0, block.linked / n)
    odds += (block.text[-1] in ".!?:;\"'") * 0.5 + (block.tag in ("p", "h1", "blockquote", "pre")) * 0.5
    return float(odds - 2.0 * (block.text[0] == "\N{COPYRIGHT SIGN}"))


def minimum_cut(for_content: list[int], for_other: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the content side of a minimum cut.

    ``for_content`` and ``for_other`` are capacities to the two terminals,
    ``edges`` are (node, node, capacity) in both directions. Each node with
    capacity left at the source pushes flow along shortest paths. Once its search
    finds no way to the sink, all it has reached is on the content side for good:
    no open edge leads out of there, so later searches pass it by.
    """
    n = len(for_content)
    straight = [min(a, b) for a, b in zip(for_content, for_other, strict=True)]
    source = [a - s for a, s in zip(for_content, straight, strict=True)]
    sink = [b - s for b, s in zip(for_other, straight, strict=True)]
    left: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, c in edges:
        left[a][b] = left[a].get(b, 0) + c
        left[b][a] = left[b].get(a, 0) + c
    settled = [False] * n
    for start in range(n):
        while source[start] and not settled[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                if sink[a]:
                    end = a
                for b, c in left[a].items():
                    if c and b not in came and not settled[b]:
                        came[b] = a
                        queue.append(b)
            if end < 0:
                for a in came:
                    settled[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path[:-1], strict=True))
            flow = min(sink[end], source[start], *(left[a][b] for a, b in steps))
            sink[end] -= flow
            source[start] -= flow
            for a, b in steps:
                left[a][b] -= flow
                left[b][a] += flow
    return settled


def main_text(html: str | None, smoothness: float = 1.0) -> str:
    """The content blocks of a page, one to a line."""
    blocks = blocks_of(html or "")
    odds = [content_odds(b) for b in blocks]
    # The cost of a label is the logistic loss against it, in hundredths.
    content, other = ([int(100 * np.logaddexp(0, s * x)) for x in odds] for s in (1, -1))
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            near = blocks[i - 1].container == b.container
            edges.append((i - 1, i, int(100 * smoothness * (1 if near else 0.25))))
        if last.get(b.container, i - 1) != i - 1:
            edges.append((last[b.container], i, int(50 * smoothness)))
        last[b.container] = i
    kept = minimum_cut(content, other, edges)
    return "\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract_pages(pages: DataFrame, smoothness: float = 1.0) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out. A page without content, a null and an empty
    page give an empty text. Broken markup ends where the page ends. Repeated
    pages are rows of their own.
    """
    def run(ids: list, urls: list, pages_html: list) -> list[list]:
        texts = [main_text(h, smoothness) for h in pages_html]
        return [ids, urls, texts, [len(t) for t in texts]]

    return map_rows(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", run)
