"""Renders HTML pages as plain text the way a text browser lays them out.

A tree is built with the end tags that HTML lets authors leave out.  Walking it
gives all visible text: blocks on lines of their own with blank lines where the
page has margins, bullets and numbers for lists, and table cells in columns.
"""

import re
import sys
import unicodedata
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist object iframe canvas svg audio video select".split())
# Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure form fieldset hr".split())
BLOCKS = SPACED | frozenset("html body div section article main header footer nav aside address li dt dd tr caption figcaption details summary legend center option thead tbody tfoot".split())
# A start tag in the key's group ends an open element of the value's, unless one of the third stands between.
CLOSES = [
    (frozenset({"li"}), frozenset({"li"}), frozenset({"ul", "ol"})),
    (frozenset({"dt", "dd"}), frozenset({"dt", "dd"}), frozenset({"dl"})),
    (frozenset({"td", "th"}), frozenset({"td", "th"}), frozenset({"tr", "table"})),
    (frozenset({"tr"}), frozenset({"tr"}), frozenset({"table"})),
    (frozenset({"thead", "tbody", "tfoot"}), frozenset({"thead", "tbody", "tfoot"}), frozenset({"table"})),
    (frozenset({"body"}), frozenset({"head"}), frozenset()),
    (BLOCKS - {"li", "dt", "dd", "tr", "thead", "tbody", "tfoot", "caption", "html", "body", "option"}, frozenset({"p"}), frozenset({"td", "th", "li", "div", "table"})),
]
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
BLANKS = re.compile(r"[ \t\n\r\f]+")
# Cells wider than this are not padded, so one long cell doesn't blow up its column.
WIDEST = 60


class Node:
    __slots__ = ("tag", "hidden", "children", "start")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1):
        self.tag, self.hidden, self.start, self.children = tag, hidden, start, []


class TreeBuilder(HTMLParser):
    """Builds the element tree; unknown end tags are ignored and open elements end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        # How many elements of each tag are open, so that deep pages aren't searched in vain.
        self.counts = Counter()

    def _close(self, k: int) -> None:
        """Ends the open elements from the k-th on."""
        self.counts.subtract(node.tag for node in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag, attrs):
        for tags, ended, barrier in CLOSES:
            if tag in tags and any(self.counts[t] for t in ended):
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k].tag in ended:
                        self._close(k)
                        break
                    if self.open[k].tag in barrier:
                        break
        attrs = dict(attrs)
        hidden = tag in HIDDEN or "hidden" in attrs or bool(INVISIBLE.search(attrs.get("style") or ""))
        start = attrs.get("start") or "1"
        node = Node(tag, hidden, int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.open[k].tag == tag:
                self._close(k)
                return
            if self.open[k].tag == "table":
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


class Page:
    """Text laid out so far: finished lines, the current one, and the space owed before the next text."""

    def __init__(self):
        self.lines, self.line, self.gap = [], "", 0

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            *whole, last = text.split("\n")
            for part in whole:
                self.line += part
                self.end(0, keep=True)
            self.line += last
            return
        text = BLANKS.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._pay()
            self.line += text

    def _pay(self) -> None:
        if self.gap and self.lines and not self.line and self.lines[-1]:
            self.lines.append("")
        self.gap = 0

    def end(self, gap: int, keep: bool = False) -> None:
        if self.line.strip() or keep:
            self._pay()
            self.lines.append(self.line.rstrip())
        self.line, self.gap = "", max(self.gap, gap)

    def text(self) -> str:
        self.end(0)
        return "\n".join(self.lines).strip("\n")


def _width(text: str) -> int:
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text) if not text.isascii() else len(text)


def _rows(table: Node):
    """The table's rows, those in row groups included, and anything else that stands in it."""
    for child in table.children:
        if isinstance(child, Node) and child.tag in ("thead", "tbody", "tfoot") and not child.hidden:
            yield from _rows(child)
        else:
            yield child


def _run(step):
    """Result of a layout step.  Steps yield the steps they need, which wait on a list here, so nesting can't exhaust the stack."""
    waiting, result = [step], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as done:
            waiting.pop()
            result = done.value
    return result


def _table(table: Node, page: Page):
    rows = []
    for row in _rows(table):
        if isinstance(row, Node) and row.tag == "tr":
            cells = []
            for c in [] if row.hidden else row.children:
                if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden:
                    cells.append((yield _render(c)))
            other = [c for c in row.children if not (isinstance(c, Node) and c.tag in ("td", "th"))]
            for c in [] if row.hidden else other:
                yield _walk(c, page, False, 0)
            if any(cells):
                rows.append([c.split("\n") for c in cells])
        else:
            yield _walk(row, page, False, 0)
    page.end(0)
    widths = [min(WIDEST, max((_width(x) for r in rows if k < len(r) for x in r[k]), default=0)) for k in range(max(map(len, rows), default=0))]
    for row in rows:
        for k in range(max(map(len, row))):
            parts = [(c[k] if k < len(c) else "") for c in row]
            line = "  ".join(p + " " * (w - _width(p)) for p, w in zip(parts, widths)).rstrip()
            page.write(line, keep=True)
            page.end(0)


def _walk(node, page: Page, pre: bool, depth: int):
    if isinstance(node, str):
        page.write(node, keep=pre)
        return
    if node.hidden:
        return
    tag = node.tag
    if tag == "br":
        page.end(0, keep=bool(page.line))
        return
    gap = 1 if tag in SPACED and not (tag in ("ul", "ol") and depth) else 0
    if tag in BLOCKS:
        page.end(gap)
    if tag == "table":
        yield _table(node, page)
    elif tag in ("ul", "ol"):
        number = node.start
        for child in node.children:
            if isinstance(child, Node) and child.tag == "li" and not child.hidden:
                page.end(0)
                item = yield _render(child, depth + 1)
                mark = f"{number}. " if tag == "ol" else "- "
                number += 1
                if item:
                    page.write((mark + item.replace("\n", "\n" + " " * len(mark))), keep=True)
                page.end(0)
            else:
                yield _walk(child, page, pre, depth + 1)
    else:
        for child in node.children:
            yield _walk(child, page, pre or tag == "pre", depth)
        if tag in ("td", "th"):
            page.write(" ")
    if tag in BLOCKS:
        page.end(gap)


def _render(node: Node, depth: int = 0):
    page = Page()
    for child in node.children:
        yield _walk(child, page, node.tag == "pre", depth)
    return page.text()


def html_to_text(html: str) -> str:
    """All visible text of a page or fragment."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return _run(_render(builder.root))


def _extract(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            rows = batch.slice(first, 200)
            texts = [html_to_text(h) for h in rows.column(1).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], names=["id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(id_col, text)`` for every row of ``pages``.

    A null, empty or fully hidden page gives an empty text.  Malformed markup is
    read as leniently as browsers do.  Repeated rows and rows without an id keep
    a result row each; other columns are ignored.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(html_col).cast("string").alias("html"))
    return pages.mapInArrow(_extract, "id long, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page in ``pages``, with its length."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
