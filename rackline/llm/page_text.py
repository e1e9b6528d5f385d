"""Main text of web pages, by differencing each page with its nearest neighbour.

Pages of a site that lie next to each other by path share a template.  Their
text lines are aligned by a longest common subsequence, and what both have is
deleted.  A copy would delete the whole page, so the neighbour is the nearest
page with another text.  Two things temper that: lines inside a page's own article are never
deleted, since neighbours may carry the same story, and what markup declares
to be a menu, header, footer, sidebar, notice, advert, form or comment is
left out also where the neighbour has a different one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is no text of the page, up to their end tag.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object", "canvas"}
# Elements that begin and end a line of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements and names (of classes, ids and roles) that stand beside the main text.
ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "header"}
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion footer header masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promotion related replies respond search share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = {"article", "main"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)


class Line(NamedTuple):
    """One block's text, whether it lies in an article, and whether markup sets it aside."""

    text: str
    main: bool
    aside: bool


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in ASIDE_ELEMENTS:
        return not (tag == "header" and in_main)
    if not attributes or tag in MAIN_ELEMENTS or tag in ("html", "body"):
        return False
    if _HIDDEN.search(attributes):
        return True
    names = {w for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()
             for w in (n, n.split("-")[0], n.split("_")[0])}
    return bool(names & (ASIDE_NAMES - {"header"} if in_main else ASIDE_NAMES))


def page_lines(html: str) -> list[Line]:
    """The text lines of a page in order, white space turned into single spaces."""
    lines: list[Line] = []
    parts: list[str] = []
    # Open elements that matter: name, in an article, set aside.
    stack: list[tuple[str, bool, bool]] = [("", False, False)]

    def end_line() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                lines.append(Line(text, *stack[-1][1:]))
            parts.clear()

    at = 0
    while found := _MARKUP.search(html, at):
        if found.start() > at:
            parts.append(html[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        block = tag in BLOCKS
        if block:
            end_line()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                end_line()
                del stack[depth:]
            continue
        if tag in UNREAD:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if block and stack[-1][0] == "p" or tag == "li" == stack[-1][0]:
            stack.pop()
        _, main, aside = stack[-1]
        set_aside = _is_aside(tag, found[3], main)
        if set_aside or block and tag != "p":
            end_line()
            stack.append((tag, main or tag in MAIN_ELEMENTS, aside or set_aside))
    parts.append(html[at:])
    end_line()
    return lines


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``other``.

    The nth copy of a line is aligned with the nth copy, so that the work
    grows with the number of lines and not with its square.
    """
    seen: Counter = Counter()
    places = {}
    for j, line in enumerate(other):
        places[line, seen[line]] = j
        seen[line] += 1
    seen.clear()
    ends: list[int] = []
    chain: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(one):
        j = places.get((line, seen[line]))
        seen[line] += 1
        if j is None:
            continue
        k = bisect_left(ends, j)
        before[i] = chain[k - 1] if k else -1
        if k == len(ends):
            ends.append(j)
            chain.append(i)
        else:
            ends[k], chain[k] = j, i
    found = set()
    i = chain[-1] if chain else -1
    while i >= 0:
        found.add(i)
        i = before[i]
    return found


def main_text(lines: list[Line], neighbour: list[Line] | None) -> str:
    """What is left of a page's lines without those it shares with its neighbour."""
    shared = common_lines([x.text for x in lines], [x.text for x in neighbour]) if neighbour else set()
    left = [x for i, x in enumerate(lines) if (x.main or i not in shared) and not x.aside]
    if any(x.main for x in left):
        left = [x for x in left if x.main]
    return "\n".join(x.text for x in left)


class _Page(NamedTuple):
    key: object
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _nearest(page: _Page, before: _Page | None, after: _Page | None) -> list[Line] | None:
    """The lines of the neighbour on the same host whose path agrees longest, the earlier one in a tie."""
    def agreement(other: _Page) -> int:
        return next((i for i, (a, b) in enumerate(zip(page.path, other.path, strict=False)) if a != b),
                    min(len(page.path), len(other.path)))
    near = [p for p in (before, after) if p and page.host and p.host == page.host]
    return max(near, key=agreement).lines if near else None


def _compared_alike(page: _Page, other: _Page) -> bool:
    """Whether two pages of a host have one text and so need the same neighbours; with an article none is needed."""
    return page.host == other.host and page.lines == other.lines and not any(x.main and not x.aside for x in page.lines)


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """``text`` and ``n_chars`` (its code points) of every page, beside its id and URL.

    Pages are sorted by host and path over the whole cluster; a large host
    spreads over many tasks.  Each task holds the text of three pages at a
    time, and the ids and URLs of copies that wait for the next other page.
    A page without a neighbour on its host, or with a null URL, is judged by
    its markup alone.  A null or empty page has an empty text, repeated rows
    each give a row, an empty table gives none.
    """
    schema = T.StructType([
        T.StructField(id_column, pages.schema[id_column].dataType), T.StructField(url_column, T.StringType()),
        T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType()),
    ])
    url = F.coalesce(F.col(url_column), F.lit(""))
    located = pages.select(
        id_column, url_column, F.coalesce(F.col(html_column), F.lit("")).alias("_html"),
        F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)).alias("_host"),
        F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1).alias("_path"),
    )
    ordered = located.repartitionByRange("_host", "_path", id_column).sortWithinPartitions("_host", "_path", id_column)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[_Page]:
        for batch in batches:
            for key, url, html, host, path in zip(*(column for column in batch.columns), strict=True):
                yield _Page(key, url.as_py(), host.as_py(), path.as_py(), page_lines(html.as_py()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0].as_py() for r in rows], rows[0][0].type), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.string()), pa.array([len(r[2]) for r in rows], pa.int64())],
                names=schema.names)

        before = None
        waiting: list[_Page] = []  # neighbours with one text
        for page in _then_none(read(batches)):
            if waiting and not (page and _compared_alike(page, waiting[0])):
                texts: dict[int, str] = {}
                for held in waiting:
                    near = _nearest(held, before, page)
                    if id(near) not in texts:
                        texts[id(near)] = main_text(held.lines, near)
                    rows.append((held.key, held.url, texts[id(near)]))
                    size += len(rows[-1][2])
                    if size > 8_000_000 or len(rows) >= 5000:
                        yield batch()
                        rows, size = [], 0
                before, waiting = waiting[-1], []
            if page:
                waiting.append(page._replace(lines=waiting[0].lines) if waiting else page)
        if rows:
            yield batch()

    return ordered.mapInArrow(run, schema)


def _then_none(pages: Iterator[_Page]) -> Iterator[_Page | None]:
    yield from pages
    yield None
