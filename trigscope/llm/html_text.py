"""Visible text of web pages, laid out as a browser would show it.

A tree is built first, adding the end tags that HTML lets authors leave out.  It is then
rendered: hidden elements are skipped, white space is collapsed as in inline text, blocks
stand on their own lines, list items get marks and indents, and the cells of a table are
padded to columns.  All visible text is kept; nothing is judged to be boilerplate.

Pages may be nested to any depth.  Time and output grow in line with a page's length, whatever it holds:
indents and columns stop at ``ALIGNED_WIDTH``, and a table inside a cell is not aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from trigscope.llm.batches import by_bytes
from trigscope.sources.tables import read_table

MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
TAG_PART = re.compile(r">|=\s*([\"'])")
ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW_TEXT = {"script", "style", "textarea", "title", "noframes", "xmp", "iframe"}
NOT_SHOWN = {"head", "script", "style", "title", "template", "noscript", "noframes", "iframe", "datalist", "object", "svg", "canvas", "audio", "video"}
WITH_MARGIN = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCKS = WITH_MARGIN | {"html", "body", "address", "article", "aside", "center", "details", "dialog", "dd", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "legend", "li", "main", "nav", "option", "section", "summary", "tr", "caption"}
# An open element on the left ends before one on the right begins.
ENDED_BY = {
    "p": BLOCKS - {"option", "html", "body", "tr", "caption"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option", "optgroup"},
    "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "tr": {"tr", "tbody", "thead", "tfoot"},
    "tbody": {"tbody", "thead", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tfoot": {"tbody"},
    "head": {"body"} | (BLOCKS - {"html"}),
}
# Implied ends don't reach out of these.
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "td": {"table"}, "th": {"table"}, "tr": {"table"}, "tbody": {"table"}, "thead": {"table"}, "tfoot": {"table"}, "p": {"td", "th", "table", "button"}}
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "thead", "tfoot"}
ENDS = defaultdict(list)  # the open elements that a tag ends
STOPS = defaultdict(set)  # and those it doesn't reach out of
for open_tag, enders in ENDED_BY.items():
    for ender in enders:
        ENDS[ender].append(open_tag)
        STOPS[ender] |= SCOPES.get(open_tag, set())

# Lines aren't indented further than this, nor columns aligned beyond it.
ALIGNED_WIDTH = 120
# Cells wider than this don't widen their column; they push the rest of their row aside.
WIDEST_COLUMN = 60


class Element:
    __slots__ = ("tag", "shown", "start", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.shown = tag not in NOT_SHOWN
        self.start = 1
        self.children: list[Element | str] = []
        if attributes and self.shown:
            for name, value in ATTRIBUTE.findall(attributes):
                name, value = name.lower(), value.strip("\"'")
                if name == "hidden" or name == "style" and INVISIBLE_STYLE.search(value) or tag == "input" and name == "type" and value.lower() == "hidden":
                    self.shown = False
                elif name == "start" and value.lstrip("-").isdigit():
                    self.start = int(value)
                elif name == "alt" and tag == "img":
                    self.children.append(unescape(value))


class OpenElements:
    """The elements that are open at some point of a page, outermost first."""

    def __init__(self, root: Element):
        self.elements = [root]
        self.places: dict[str, list[int]] = defaultdict(list)

    def open(self, element: Element) -> None:
        self.places[element.tag].append(len(self.elements))
        self.elements.append(element)

    def close_from(self, place: int) -> None:
        for element in self.elements[place:]:
            self.places[element.tag].pop()
        del self.elements[place:]

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_implied(self, tag: str) -> None:
        """End the open elements that can't hold ``tag``."""
        stop = self.innermost(STOPS[tag])
        ended = [at[bisect_right(at, stop)] for at in (self.places[inner] for inner in ENDS[tag]) if at and at[-1] > stop]
        if ended:
            self.close_from(min(ended))

    def close(self, tag: str) -> None:
        """Carry out an end tag; one without an open element, or from inside a cell to outside of it, has no effect."""
        place = self.innermost({tag})
        if place and (tag in ROW_GROUPS | {"table", "tr"} or place >= self.innermost(CELLS | {"table"})):
            self.close_from(place)


def tag_ends(html: str) -> Iterator[int]:
    """Takes positions inside tags and gives the positions of the ``>`` that end them (-1: none).

    A ``>`` in a quoted value doesn't end a tag.  A quote that never closes is an ordinary character, and
    after a tag that finds no end that way, quotes no longer count.
    """
    last_quote = {quote: html.rfind(quote) for quote in "\"'"}
    quotes_count = True
    at = yield -1
    while True:
        start, end = at, -1
        while quotes_count and end < 0:
            part = TAG_PART.search(html, at)
            if not part:
                quotes_count = False
            elif not part[1]:
                end = part.start()
            else:
                at = html.index(part[1], part.end()) + 1 if part.end() <= last_quote[part[1]] else part.end()
        at = yield end if end >= 0 else html.find(">", start)


def parse(html: str) -> Element:
    """Tree of a page; unclosed, stray and crossed tags are repaired."""
    root = Element("html")
    open_ = OpenElements(root)
    ends = tag_ends(html)
    next(ends)
    last_end, at = html.rfind(">"), 0
    while (match := MARKUP.search(html, at)) and (match.start() < last_end or match[0] == "<!--"):
        if match.start() > at:
            open_.elements[-1].children.append(unescape(html[at : match.start()]))
        if not match[2]:
            end = html.find("-->" if match[0] == "<!--" else ">", match.end())
            at = len(html) if end < 0 else end + (3 if match[0] == "<!--" else 1)
            continue
        tag = match[2].lower()
        end = html.find(">", match.end()) if match[1] else ends.send(match.end())
        at = end + 1
        if match[1]:
            open_.close(tag)
            continue
        if tag in ("html", "body") and len(open_.elements) == 1:
            continue
        open_.close_implied(tag)
        if tag in CELLS and open_.elements[-1].tag in ROW_GROUPS | {"table"}:
            row = Element("tr")
            open_.elements[-1].children.append(row)
            open_.open(row)
        element = Element(tag, html[match.end() : end])
        open_.elements[-1].children.append(element)
        if tag in RAW_TEXT:
            closing = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            if tag in ("title", "textarea"):
                element.children.append(unescape(html[at : closing.start() if closing else len(html)]))
            at = html.find(">", closing.end()) + 1 if closing else 0
            at = at or len(html)
        elif tag not in VOID:
            open_.open(element)
    if at < len(html):
        open_.elements[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Lines of text under construction, of a whole page or of one table cell."""

    def __init__(self, is_cell: bool = False):
        self.is_cell = is_cell
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.indent, self.mark = 0, ""
        self.gap = False

    def write(self, text: str) -> None:
        words = text.split()
        if not words:
            if text and self.parts:
                self.parts.append(" ")
            return
        self.parts.append(f"{' ' if text[0].isspace() else ''}{' '.join(words)}{' ' if text[-1].isspace() else ''}")

    def end_line(self, keep: bool = False) -> None:
        text = re.sub(" {2,}", " ", "".join(self.parts)).strip()
        self.parts = []
        if text or keep:
            self.put(text)

    def put(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        lead = " " * max(0, min(self.indent, ALIGNED_WIDTH) - len(self.mark)) + self.mark
        self.lines.append((lead + text).rstrip())
        self.mark = ""


def run_nested(steps: Iterator) -> None:
    """Run a generator and those that it yields, each to its end before the one that yielded it goes on.

    This is recursion without its limit on depth.
    """
    running = [steps]
    while running:
        inner = next(running[-1], None)
        if inner is None:
            running.pop()
        else:
            running.append(inner)


def render(element: Element, page: Page, in_list: bool = False) -> Iterator:
    """Write the content of an element to a page; for ``run_nested``."""
    number = element.start
    for child in element.children:
        if isinstance(child, str):
            page.write(child)
            continue
        tag = child.tag
        if not child.shown:
            continue
        if tag == "br":
            page.end_line(keep=True)
            continue
        if tag not in BLOCKS:
            if tag in CELLS:
                page.write(" ")
            yield render(child, page, in_list)
            continue
        page.end_line()
        margin = tag in WITH_MARGIN and not (in_list and tag in ("ul", "ol", "p"))
        page.gap |= margin
        if tag == "table" and not page.is_cell and max(map(len, table_rows(child)[1]), default=0) > 1:
            yield render_table(child, page)
        elif tag == "pre":
            for line in plain(child).strip("\n").split("\n"):
                page.put(line)
        elif tag == "li":
            page.mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            page.indent += max(2, len(page.mark))
            before = page.indent
            yield render(child, page, True)
            page.end_line()
            page.indent, page.mark = before - (max(2, len(f"{number - 1}. ")) if element.tag == "ol" else 2), ""
        else:
            page.indent += 4 * (tag in ("dd", "blockquote"))
            yield render(child, page, in_list and tag in ("ul", "ol", "div"))
            page.end_line()
            page.indent -= 4 * (tag in ("dd", "blockquote"))
        page.gap |= margin


def plain(element: Element) -> str:
    """Shown text with its white space."""
    parts, waiting = [], element.children[::-1]
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif node.shown:
            waiting.extend(node.children[::-1])
    return "".join(parts)


def table_rows(table: Element) -> tuple[list[Element | str], list[list[Element | str]]]:
    """What is shown of a table: captions and stray content, and the cells of each row."""
    above, rows, waiting = [], [], table.children[::-1]
    while waiting:
        node = waiting.pop()
        if not (node.strip() if isinstance(node, str) else node.shown):
            continue
        if isinstance(node, str) or node.tag not in ROW_GROUPS | {"tr"}:
            above.append(node)
        elif node.tag == "tr":
            rows.append([cell for cell in node.children if (cell.strip() if isinstance(cell, str) else cell.shown)])
        else:
            waiting.extend(node.children[::-1])
    return above, rows


def render_table(table: Element, page: Page) -> Iterator:
    """Write a table with its cells side by side, each column as wide as its widest cell up to ``WIDEST_COLUMN``."""
    above, rows = table_rows(table)
    caption = Element("caption")
    caption.children = above
    yield render(caption, page)
    page.end_line()
    laid = []
    for row in rows:
        laid.append([])
        for node in row:
            holder, cell = Element("td"), Page(is_cell=True)
            holder.children = [node]
            yield render(holder, cell)
            cell.end_line()
            laid[-1].append([line for line in cell.lines if line])
    width: dict[int, int] = defaultdict(int)
    for row in laid:
        for column, cell in enumerate(row):
            width[column] = max([width[column], *(len(line) for line in cell if len(line) <= WIDEST_COLUMN)])
    start = [min(at, ALIGNED_WIDTH) for at in accumulate((width[column] + 2 for column in range(len(width))), initial=0)]
    for row in laid:
        lines: list[list[str]] = [[] for _ in range(max(map(len, row), default=0))]
        ends = [0] * len(lines)
        for column, cell in enumerate(row):
            for i, line in enumerate(cell):
                gap = max(start[column] - ends[i], 2 if ends[i] else 0)
                lines[i] += " " * gap, line
                ends[i] += gap + len(line)
        for parts in lines:
            page.put("".join(parts))


def visible_text(html: str | None) -> str:
    """Text of a page as shown; null and empty pages give the empty text."""
    page = Page()
    run_nested(render(parse(html or ""), page))
    page.end_line()
    return "\n".join(page.lines).strip("\n")


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """All rows of ``pages`` with the column ``html`` replaced by its visible text.

    The text goes to the column ``into``; an existing column of that name is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, into)]

    def run(batches):
        for piece in by_bytes(batches, html):
            texts = pa.array([visible_text(value) for value in piece.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), texts], names=[*kept, into])

    return pages.select(*kept, html).mapInArrow(run, StructType([*(pages.schema[c] for c in kept), StructField(into, StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))
