"""Main-text extraction: paragraphs score their ancestors, and the best container is kept."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold article text; forms are judged by what they hold, as some pages lie in one.
_NEVER = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
#: Words of class, id and role that mark parts around an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|"
    r"gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
_WHOLE = {"html", "body", "main", "article"}
#: Elements that an article's wrapper holds, and how surely.
_TITLE = {"main": 2, "h1": 2, "article": 1}
_ENDS_PARAGRAPH = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


class _Page(HTMLParser):
    """Builds the tree of block elements and the text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.dropped = [-1], ["#page"], [False]
        self.marked, self.title = [False], [0]  # named like a part around an article; holds one's title
        self.open: list[tuple[str, int]] = [("#page", 0)]  # open elements with the block node they lie in
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open``
        self.open_blocks = [0]  # where its block elements stand
        self.blocks: list[tuple[int, str, int]] = []  # node, text, characters inside links
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        node = self.open[-1][1]
        if text and not self.dropped[node]:
            self.blocks.append((node, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _open(self, tag: str, node: int) -> None:
        self.places[tag].append(len(self.open))
        if tag not in _INLINE:
            self.open_blocks.append(len(self.open))
        self.open.append((tag, node))

    def _close(self, depth: int) -> None:
        """End all elements from ``depth`` on."""
        if self.open_blocks[-1] >= depth:
            self.flush()
        while len(self.open) > depth:
            tag, _ = self.open.pop()
            self.places[tag].pop()
            if tag not in _INLINE:
                self.open_blocks.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        node = self.open[-1][1]
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        around = tag not in _WHOLE and (tag in _NEVER or hidden)
        named = bool(marks and _AROUND.search(marks))
        if named and tag in _INLINE:  # highlighted code names its parts "comment" and the like
            named = tag != "code" and not self.places["pre"] and not self.places["code"]
        marked = tag == "form" or (named and tag not in _WHOLE)
        if tag in _INLINE and not around and not marked:
            self._open(tag, node)
            return
        # a new block ends an open paragraph, and a list item or cell ends the one before
        last = self.open[self.open_blocks[-1]][0]
        if last in _ENDS_PARAGRAPH or (last == tag and tag in ("li", "td", "th", "tr", "dd", "dt", "option")):
            self._close(self.open_blocks[-1])
        self.flush()
        node = self.open[-1][1]
        if tag == "header":  # a page's header goes, an article's own holds its title
            around = around or not (self.places["article"] or self.places["main"])
        self.parent.append(node)
        self.tag.append(tag)
        self.dropped.append(self.dropped[node] or around)
        self.marked.append(marked)
        self.title.append(0 if named or self.dropped[-1] else _TITLE.get(tag, 0))
        self._open(tag, len(self.parent) - 1)

    def handle_endtag(self, tag: str) -> None:
        places = self.places[tag]
        # an inline element's end tag does not reach out of the block it stands in
        if places and (tag not in _INLINE or places[-1] > self.open_blocks[-1]):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1][1]]:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)


def _score(text: str) -> int:
    """Points of a text block for its length and commas."""
    return 1 + text.count(",") + min(len(text) // 100, 3) if len(text) >= 25 else 0


def _without_parts_around(page: _Page) -> list[tuple[int, str, int]]:
    """The page's blocks outside marked elements, and inside those that wrap the article.

    A marked element is a wrapper if it has more points than all text found so far
    and holds the page's title.  Where no text with points is found that way, the
    marked element with the most points is one.
    """
    if not any(page.marked):
        return page.blocks
    count = len(page.parent)
    area = [0] * count  # the innermost marked element around each node, 0 for none
    for node in range(1, count):
        area[node] = node if page.marked[node] else area[page.parent[node]]
    own, size, title = [0.0] * count, [0] * count, [0] * count
    for node, text, links in page.blocks:
        own[area[node]] += _score(text) * (1 - links / len(text))
        size[area[node]] += len(text)
    for node in range(count):
        title[area[node]] = max(title[area[node]], page.title[node])
    marked = [n for n in range(1, count) if page.marked[n]]
    whole, best_title = own.copy(), title.copy()
    for node in reversed(marked):
        up = area[page.parent[node]]
        whole[up] += whole[node]
        best_title[up] = max(best_title[up], best_title[node])
    marked.sort(key=lambda n: (-whole[n], n))  # an element comes before those inside it
    kept, points, found = {0}, own[0], title[0]
    for node in marked:
        if whole[node] <= points:
            break
        if area[page.parent[node]] in kept and best_title[node] > (0 if not found else 1):
            kept.add(node)
            points, found = points + own[node], max(found, title[node])
    for node in marked:
        # a lone notice beside a short text is no article
        if points or not whole[node] or (whole[node] < 8 and any(size[n] for n in kept)):
            break
        if node not in kept and area[page.parent[node]] in kept:
            kept.add(node)
            points += own[node]
    return [block for block in page.blocks if area[block[0]] in kept]


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = _without_parts_around(page)
    if not blocks:
        return ""
    count = len(page.parent)
    points, length, linked = [0.0] * count, [0] * count, [0] * count
    for node, text, links in blocks:
        length[node] += len(text)
        linked[node] += links
        share = _score(text)
        if share:
            # headings and paragraphs score what holds them; bare text scores its own container
            at = page.parent[node] if page.tag[node] in {*_ENDS_PARAGRAPH, "li", "pre", "td", "blockquote"} else node
            for level in range(5):
                if at < 0:
                    break
                points[at] += share / (1, 2, 6, 9, 12)[level]
                at = page.parent[at]
    for node in range(count - 1, 0, -1):  # children come after their parents
        length[page.parent[node]] += length[node]
        linked[page.parent[node]] += linked[node]
    value = [p * (1 - linked[n] / max(1, length[n])) for n, p in enumerate(points)]
    best = max(range(count), key=value.__getitem__)
    if not value[best]:  # only short blocks: take the declared article, else the page
        best = next((n for n in range(count) if page.tag[n] in ("article", "main") and length[n]), 0)
    at = best
    while at > 0:  # an article element around the best container is its real extent
        if page.tag[at] in ("article", "main"):
            best = at
            break
        at = page.parent[at]
    keep = _with_siblings(page, blocks, best, value, length, linked)
    return "\n".join(text for node, text, _ in blocks if keep[node])


def _with_siblings(
    page: _Page, blocks: list[tuple[int, str, int]], best: int, value: list[float], length: list[int], linked: list[int]
) -> list[bool]:
    """Which nodes belong to the article: the best container, and what stands beside it.

    From the best container up to the element that also holds the title, all siblings
    belong to it but lists of links; directly under the page's body they must hold a
    paragraph.  Where the container has the title itself, only siblings that read like
    further sections do.
    """
    count = len(page.parent)
    titled, headed, worded = [False] * count, [False] * count, [False] * count
    for node, text, _ in blocks:
        titled[node] = titled[node] or page.tag[node] == "h1"
        headed[node] = headed[node] or page.tag[node] in _ENDS_PARAGRAPH - {"p"}
        worded[node] = worded[node] or (page.tag[node] not in _ENDS_PARAGRAPH - {"p"} and _score(text) > 0)
    for node in range(count - 1, 0, -1):
        for marks in (titled, headed, worded):
            marks[page.parent[node]] = marks[page.parent[node]] or marks[node]
    children: defaultdict[int, list[int]] = defaultdict(list)
    for node in range(1, count):
        children[page.parent[node]].append(node)

    keep = [False] * count
    keep[best] = True
    at, whole = best, page.tag[best] in ("article", "main")
    while at > 0 and not (whole and (titled[at] or not titled[0])):
        beside = page.parent[at]
        to_title = titled[beside] and not titled[at]
        outermost = page.tag[beside] in ("body", "html", "#page")
        for node in children[beside]:
            prose = linked[node] <= 0.5 * length[node]
            alike = page.tag[node] in _ENDS_PARAGRAPH and linked[node] <= 0.25 * length[node]
            if to_title:
                alike = alike or titled[node] or (prose and (worded[node] or not outermost))
            else:
                alike = alike or (prose and headed[node] and worded[node]) or value[node] >= max(10, 0.2 * value[best])
            keep[node] = keep[node] or alike
        at, whole = beside, True
    for node in range(1, count):
        keep[node] = keep[node] or keep[page.parent[node]]
    return keep


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text`` (the article, one block per line) and ``n_chars`` to every row.

    Every text block of 25 characters or more passes points for its length and
    commas to its ancestors, fewer to farther ones; an element's points shrink
    with the share of its text that is links.  The best element, or the article
    element around it, is kept with all that stands between it and the title, and
    with further sections beside it, however short; only lists of links stay out.  Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out wherever they stand, but an element that is only named
    like one of them and wraps the article stays.

    Pages are read whole.  Null, empty or text-free pages give an empty text.
    Existing columns of the two names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("text", "n_chars", html_column)]
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(html_column).cast("string").alias("__html"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(v.as_py()) for v in batch.column("__html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"]
            )

    return rows.mapInArrow(run, ", ".join([x for x in (fields, "text string, n_chars long") if x]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
