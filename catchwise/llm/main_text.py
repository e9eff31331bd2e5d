"""Main text of web pages by a minimum cut.

A page is cut into blocks of text at its block-level tags.  A classifier looks at each block: how
long it is, how much of it is links, and what its enclosing elements say they are.  Its two costs,
of calling the block content and of calling it boilerplate, become capacities to a source and a
sink.  Neighbouring blocks, and blocks inside the same element, are joined by edges that cost
something to cut, so a short line amid an article stays with it.  The minimum cut is the cheapest
labelling of the whole page.

Text in scripts, styles, form fields and comments is no block at all.  An element that is never shown ends
at its end tag; without one, only scripts and styles hide the rest of the page.  A form counts as boilerplate
unless it holds so much text that it must be wrapped around the page itself.  Character references are
decoded, white space inside a block becomes one space, and blocks join by line feeds in page order.

A null or empty page has an empty text.  Repeated rows are extracted one by one.  Time grows with the length
of a page and hardly faster, whatever its tags and quotes look like.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import slices

#: Elements that hide the rest of the page if they have no end tag, and others whose text is never shown.
RAW = {"script", "style"}
HIDDEN = {"title", "template", "noscript", "select", "textarea", "svg", "iframe", "object"}
#: Parts of forms; their text ends with the next block at the latest.
FIELDS = {"button", "label", "legend", "option"}
#: A form with at least this many characters outside links is the page itself.
FORM_CHARS = 1000
#: Elements that do not break the line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: What elements, and words in their class, id or role, say about the text inside.
ELEMENTS = {"article": 5.0, "main": 3.0, "nav": -9.0, "header": -3.0, "footer": -9.0, "aside": -9.0, "menu": -9.0, "dialog": -9.0,
            "h1": 2.5, "h2": 1.0, "h3": 1.0}
BOILERPLATE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|nav\w*|"
                         r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?:$|[\s_-])", re.I)

#: Words that say what a page has, not what an element is, such as `has-sidebar` or `comments-open`.
MODIFIER = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without)-\S+|\S+-(?:open|closed|enabled|disabled|on|off))(?!\S)", re.I)

# A quoted value begins right after an equals sign.  Nothing is tried twice, so a match takes one pass.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ADJACENT = 1.0
SAME_ELEMENT = 0.5


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(begin, end, whether it closes, name, attributes) of each tag; comments and declarations have no name.

    What is sent back becomes the place to go on from.
    """
    at, pattern = 0, TAG
    while (begin := html.find("<", at)) >= 0:
        at = begin + 1
        following = html[at:at + 2]
        if html.startswith("!--", at):
            end = html.find("-->", at + 3)
            at = end + 3 if end >= 0 else len(html)
            yield begin, at, False, "", ""
        elif following[:1] in ("!", "?"):
            end = html.find(">", at)
            at = end + 1 if end >= 0 else len(html)
            yield begin, at, False, "", ""
        elif following.lstrip("/")[:1].isalpha():
            tag = pattern.match(html, begin)
            if tag is None and pattern is TAG:
                pattern = PLAIN_TAG
                tag = pattern.match(html, begin)
            if tag:
                at = (yield begin, tag.end(), bool(tag[1]), tag[2].lower(), tag[3]) or tag.end()
            elif html.find(">", at) < 0:
                return


def blocks(html: str) -> list[tuple[str, float, float, int]]:
    """(text, share of link characters, hints of the enclosing elements, parent element) of each block."""
    found: list[tuple[str, float, float, int, int]] = []
    stack: list[tuple[str, float, int, int]] = [("", 0.0, 0, 0)]
    parts: list[str] = []
    form_chars: dict[int, float] = {0: FORM_CHARS}
    endless: set[str] = set()
    opened: Counter[str] = Counter()
    linked, in_link, made, at, field = 0, False, 0, 0, ""
    lowered = html.lower() if len(html.lower()) == len(html) else html

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, hints, parent, form = stack[-1]
            share = min(1.0, linked / len(text))
            found.append((text, share, hints, parent, form))
            if form:
                form_chars[form] = form_chars.get(form, 0) + len(text) * (1 - share)
        parts.clear()
        linked = 0

    reader = tags(html)
    tag = next(reader, None)
    while tag:
        begin, end, closing, name, attributes = tag
        if begin > at and not field:
            parts.append(html[at:begin])
            linked += begin - at if in_link else 0
        at, skip = end, None
        if name in FIELDS:
            field = "" if closing else name
        elif name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
        elif name in RAW or name in HIDDEN:
            if not closing and not attributes.endswith("/") and name not in endless:
                stop = lowered.find(f"</{name}", end)
                if stop >= 0 or name in RAW:
                    stop = lowered.find(">", stop) if stop >= 0 else -1
                    at = skip = stop + 1 if stop >= 0 else len(html)
                else:
                    endless.add(name)
        elif name:
            close()
            field = ""
            if closing:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                if name in ("p", "li") and stack[-1][0] == name:
                    stack.pop()
                    opened[name] -= 1
                _, hints, parent, form = stack[-1]
                made += 1
                opened[name] += 1
                if name not in ("html", "body"):
                    named = MODIFIER.sub("", " ".join(a or b or c for a, b, c in NAMED.findall(attributes)))
                    hints = max(hints, 0.0) if name == "main" else hints
                    hints += ELEMENTS.get(name, 0.0) - 9.0 * bool(BOILERPLATE.search(named)) + 1.5 * bool(CONTENT.search(named))
                stack.append((name, hints, parent if name in ("p", "li", "h1", "h2", "h3") else made, made if name == "form" else form))
        tag = next(reader, None) if skip is None else _next_from(reader, skip)
    if not field:
        parts.append(html[at:])
        linked += len(html) - at if in_link else 0
    close()
    return [(text, share, hints - 9.0 * (form_chars[form] < FORM_CHARS), parent) for text, share, hints, parent, form in found]


def _next_from(reader: Iterator, place: int) -> tuple | None:
    try:
        return reader.send(place)
    except StopIteration:
        return None


def leaning(text: str, link_share: float, hints: float) -> float:
    """Log-odds that a block is content."""
    return hints - 1.5 + 0.8 * log(1 + len(text) / 25) - 5.0 * link_share


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks stay with the source in the cheapest cut.

    A block's costs are -log of the probability of the label it does not get.  As much as the smaller one
    flows straight through the block, so only what is left needs paths to others.  These are found for all
    blocks at once, the shortest first, in few rounds that each look at an edge once.
    """
    n = len(leanings)
    rest = [log((1 + exp(x)) / (1 + exp(-x))) if abs(x) < 50 else x for x in leanings]
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    while True:
        level = [0 if x > 1e-9 else -1 for x in rest]
        queue, sinks = deque(i for i in range(n) if level[i] == 0), False
        while queue:
            i = queue.popleft()
            sinks = sinks or rest[i] < -1e-9
            for j, capacity in room[i].items():
                if capacity > 1e-9 and level[j] < 0:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not sinks:
            return [x >= 0 for x in level]
        ways = [iter(list(room[i])) for i in range(n)]
        for source in range(n):
            path = [source] if rest[source] > 1e-9 else []
            while path:
                i = path[-1]
                if rest[i] < -1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(rest[source], -rest[i], *(room[a][b] for a, b in steps))
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    rest[source] -= flow
                    rest[i] += flow
                    path = [source] if rest[source] > 1e-9 else []
                    continue
                following = next((j for j in ways[i] if level[j] == level[i] + 1 and room[i][j] > 1e-9), None)
                if following is None:
                    level[i] = -2
                    path.pop()
                else:
                    path.append(following)


def extract(html: str | None) -> str:
    """The main text of one page."""
    found = blocks(html or "")
    last: dict[int, int] = {}
    edges = []
    for i, (_, _, _, parent) in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT))
        if parent in last:
            edges.append((last[parent], i, SAME_ELEMENT))
        last[parent] = i
    kept = minimum_cut([leaning(*b[:3]) for b in found], edges)
    return "\n".join(b[0] for b, keep in zip(found, kept) if keep)


def extract_pages(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) for every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            text = pa.array([extract(h) for h in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], names=["page_id", "url", "text"])

    return (pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
            .mapInArrow(run, "page_id long, url string, text string"))
