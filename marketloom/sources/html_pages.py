"""HTML extraction for company pages and news listings.

Spark has no HTML parser (``xpath`` needs well-formed XML), so landed pages
pass through one ``mapInPandas`` step that uses the standard library's
``html.parser`` to emit long, string-typed rows. Everything after that step
(number parsing, period resolution, pivots and merges) is native Spark.

Only the columns the step needs are selected before it, because a Python
stage is opaque to column pruning.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.session import ship_by_value
from marketloom.sources.landed import ok_payloads

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Elements whose end tag a page may omit: which open elements a new one ends, and where the search for them stops.
_ROW = {"td", "th", "tr"}
_GROUP = _ROW | {"thead", "tbody", "tfoot"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": (_ROW, {"table"}),
    "thead": (_GROUP, {"table"}),
    "tbody": (_GROUP, {"table"}),
    "tfoot": (_GROUP, {"table"}),
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self) -> Iterator["Node"]:
        """Descendants in document order (excluding self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def texts(self) -> list[str]:
        out = []
        for c in self.children:
            if isinstance(c, Node):
                out.extend(c.texts())
            else:
                out.append(c)
        return out

    def text(self, sep: str = "") -> str:
        """Stripped text fragments joined by ``sep``; empty fragments dropped."""
        return sep.join(t.strip() for t in self.texts() if t.strip())

    def find(self, pred) -> "Node | None":
        return next((n for n in self.iter() if pred(n)), None)

    def find_all(self, pred) -> list["Node"]:
        return [n for n in self.iter() if pred(n)]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _end_implied(self, tag):
        ended, scope = IMPLIED_ENDS.get(tag, ((), ()))
        node = self.cur
        while ended and node.parent is not None and node.tag not in scope:
            if node.tag in ended:
                self.cur = node.parent
            node = node.parent

    def handle_starttag(self, tag, attrs):
        self._end_implied(tag)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(text: str) -> Node:
    """Parse one HTML page into a small element tree with the standard library parser."""
    b = _TreeBuilder()
    b.feed(text or "")
    b.close()
    return b.root


def _tag(name):
    return lambda n: n.tag == name


def _cls(name):
    return lambda n: name in n.classes


def _id(name):
    return lambda n: n.attrs.get("id") == name


def _cells(tr: Node) -> list[Node]:
    return tr.find_all(lambda n: n.tag in ("td", "th"))


STATEMENT_SECTIONS = ("quarters", "profit-loss", "balance-sheet", "cash-flow")

PAGE_SCHEMA = (
    "payload_id string, kind string, section string, row_pos int, col_pos int, label string, header string, text string"
)


def company_page_rows(payload_id: str, html: str) -> list[tuple]:
    """Long rows for one company page.

    kinds: ``ratio`` (label = panel key, text = value), ``header`` (statement
    column labels), ``cell`` (row label x column header), ``share`` (holder
    category and its latest cell, header = latest column label).
    """
    root = parse_html(html)
    out: list[tuple] = []
    panel = root.find(_id("top-ratios"))
    if panel is not None:
        for i, li in enumerate(panel.find_all(_tag("li"))):
            name = li.find(_cls("name"))
            value = li.find(_cls("value"))
            if name is None or value is None:
                continue
            key = name.text().lower().replace(" ", "_")
            out.append((payload_id, "ratio", None, i, None, key, None, value.text(" ").strip()))
    for section in STATEMENT_SECTIONS + ("shareholding",):
        sec = root.find(_id(section))
        table = sec.find(_tag("table")) if sec is not None else None
        if table is None:
            continue
        heads = [th.text() for thead in table.find_all(_tag("thead")) for th in thead.find_all(_tag("th"))][1:]
        rows = [tr for tbody in table.find_all(_tag("tbody")) for tr in tbody.find_all(_tag("tr"))]
        if section == "shareholding":
            for r, tr in enumerate(rows):
                cells = _cells(tr)
                if len(cells) < 2:
                    continue
                label = cells[0].text().split("+")[0].strip().lower()
                out.append((payload_id, "share", section, r, None, label, heads[-1] if heads else None, cells[-1].text()))
                for c, (h, cell) in enumerate(zip(heads, cells[1:])):
                    out.append((payload_id, "sharecell", section, r, c, label, h.strip(), cell.text()))
            continue
        for c, h in enumerate(heads):
            out.append((payload_id, "header", section, None, c, None, h.strip(), None))
        for r, tr in enumerate(rows):
            cells = _cells(tr)
            if not cells:
                continue
            label = cells[0].text().split("+")[0].strip()
            for c, (h, cell) in enumerate(zip(heads, cells[1:])):
                out.append((payload_id, "cell", section, r, c, label, h, cell.text()))
    return out


NEWS_SCHEMA = "payload_id string, item_pos int, href string, headline string"
NEWS_BASE = "https://www.moneycontrol.com"
NEWS_ITEM_LIMIT = 50


def _news_nodes(root: Node) -> list[Node]:
    lists = root.find_all(lambda n: n.tag == "ul" and "news_list" in n.classes)
    items = [li for ul in lists for li in ul.find_all(_tag("li"))]
    if items:
        return _unique(items)
    items = root.find_all(_cls("article_box"))
    if items:
        return items
    outer = root.find_all(_cls("news-list"))
    return _unique([a for o in outer for a in o.find_all(_cls("article"))])


def _unique(nodes: list[Node]) -> list[Node]:
    seen, out = set(), []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def news_rows(payload_id: str, html: str) -> list[tuple]:
    """News items of one listing page: the first 50 nodes, then those with a link."""
    root = parse_html(html)
    out = []
    for i, node in enumerate(_news_nodes(root)[:NEWS_ITEM_LIMIT]):
        link = node.find(lambda n: n.tag == "a" and "href" in n.attrs)
        if link is None:
            continue
        h2 = node.find(_tag("h2"))
        head = h2.text() if h2 is not None else ""
        if not head:
            a = node.find(_tag("a"))
            head = a.text() if a is not None else ""
        out.append((payload_id, i, link.attrs.get("href"), head.strip()))
    return out


def _map_pages(fn, columns):
    def run(batches):
        for pdf in batches:
            rows = []
            for pid, ts, sym, body in zip(pdf["payload_id"], pdf["fetched_at"], pdf["symbol"], pdf["body"]):
                rows.extend((ts, sym) + r for r in fn(pid, body))
            yield pd.DataFrame(rows, columns=["fetched_at", "symbol"] + columns)

    return run


def company_page_cells(landed: DataFrame) -> DataFrame:
    """Long extraction rows of every successful company page, with its order columns."""
    pages = ok_payloads(landed, "company_page").select(
        "payload_id",
        "fetched_at",
        F.regexp_extract("url", r"/company/([^/?#]+)", 1).alias("symbol"),
        "body",
    )
    cols = [c.split()[0] for c in PAGE_SCHEMA.split(", ")]
    return pages.mapInPandas(_map_pages(company_page_rows, cols), "fetched_at timestamp, symbol string, " + PAGE_SCHEMA)


def news_items(landed: DataFrame) -> DataFrame:
    """News items of every successful listing page, with its order columns and symbol."""
    pages = ok_payloads(landed, "news_page").select(
        "payload_id",
        "fetched_at",
        F.upper(F.regexp_extract("url", r"/stocks/([^/?#]+)", 1)).alias("symbol"),
        "body",
    )
    cols = [c.split()[0] for c in NEWS_SCHEMA.split(", ")]
    return pages.mapInPandas(_map_pages(news_rows, cols), "fetched_at timestamp, symbol string, " + NEWS_SCHEMA)


ship_by_value(__import__(__name__, fromlist=["_"]))
