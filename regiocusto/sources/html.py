"""Links and table rows from raw HTML pages.

Pages are parsed with Python's standard, error-tolerant ``html.parser`` in an
Arrow-batched ``mapInArrow`` pass: each task parses the pages of its
partition and emits flat rows, so the work spreads over pages and only the
columns that are needed cross to Python.  Everything after extraction is
Spark expressions.  Script and style bodies are raw text to the parser, so
tag-like text inside them is never read as markup.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from regiocusto.session import ship_package
from regiocusto.sources.batches import inputs, outputs

LINK_SCHEMA = "page_id long, link_idx int, href string, text string, url string"
ROW_SCHEMA = "page_id long, table_idx int, row_idx int, cells array<string>, th_cells array<string>, n_th int"


class LinkParser(HTMLParser):
    """Collects every <a> that has an href, with its text content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, str]] = []
        self._open: list[int] = []
        self._texts: list[list[str]] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        # A new anchor closes an open one, as browsers do.
        self._close()
        href = next((v for k, v in attrs if k == "href"), None)
        if href is not None:
            self.links.append((href, ""))
            self._open.append(len(self.links) - 1)
            self._texts.append([])

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        for t in self._texts:
            t.append(data)

    def _close(self):
        while self._open:
            i = self._open.pop()
            text = "".join(self._texts.pop())
            self.links[i] = (self.links[i][0], text.strip())

    def close(self):
        super().close()
        self._close()


class TableParser(HTMLParser):
    """Collects the rows of every <table>, tolerating unclosed cells and rows."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, int, list[str], list[str]]] = []
        self._tables: list[dict] = []
        self._count = 0

    def _close_cell(self, t):
        if t["cell"] is not None:
            kind, parts = t["cell"]
            text = "".join(parts).strip()
            t["row"].append(text)
            if kind == "th":
                t["th"].append(text)
            t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            self.rows.append((t["idx"], t["n"], t["row"], t["th"]))
            t["n"] += 1
            t["row"] = None
            t["th"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._tables.append({"idx": self._count, "n": 0, "row": None, "th": None, "cell": None})
            self._count += 1
        elif not self._tables:
            return
        elif tag == "tr":
            self._close_row(self._tables[-1])
            self._tables[-1]["row"], self._tables[-1]["th"] = [], []
        elif tag in ("td", "th"):
            t = self._tables[-1]
            self._close_cell(t)
            if t["row"] is None:
                t["row"], t["th"] = [], []
            t["cell"] = (tag, [])

    def handle_endtag(self, tag):
        if not self._tables:
            return
        t = self._tables[-1]
        if tag == "table":
            self._close_row(t)
            self._tables.pop()
        elif tag == "tr":
            self._close_row(t)
        elif tag in ("td", "th"):
            self._close_cell(t)

    def handle_data(self, data):
        for t in self._tables:
            if t["cell"] is not None:
                t["cell"][1].append(data)

    def close(self):
        super().close()
        while self._tables:
            self._close_row(self._tables.pop())


def resolve_url(href: str, base_url: str | None) -> str:
    """An href starting with 'http' as is; others resolved against the page URL (RFC 3986)."""
    if href.startswith("http") or not base_url:
        return href
    return urljoin(base_url, href)


def page_links(html: str, base_url: str | None):
    p = LinkParser()
    p.feed(html or "")
    p.close()
    return [(href, text, resolve_url(href, base_url)) for href, text in p.links]


def page_tables(html: str):
    p = TableParser()
    p.feed(html or "")
    p.close()
    return p.rows


def extract_links(pages: DataFrame) -> DataFrame:
    """Every <a href> of every page: ``page_id, link_idx, href, text, url`` (url resolved)."""
    ship_package(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("link_idx", pa.int32()), ("href", pa.string()),
                        ("text", pa.string()), ("url", pa.string())])

    def parse(batches):
        return outputs(((pid, i, *link) for pid, url, html in inputs(batches)
                        for i, link in enumerate(page_links(html, url))), schema)

    return pages.select("page_id", "url", "html").mapInArrow(parse, LINK_SCHEMA)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Every table row of every page: ``page_id, table_idx, row_idx, cells, th_cells, n_th``."""
    ship_package(pages.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("table_idx", pa.int32()), ("row_idx", pa.int32()),
                        ("cells", pa.list_(pa.string())), ("th_cells", pa.list_(pa.string())),
                        ("n_th", pa.int32())])

    def parse(batches):
        return outputs(((pid, t, r, cells, ths, len(ths)) for pid, html in inputs(batches)
                        for t, r, cells, ths in page_tables(html)), schema)

    return pages.select("page_id", "html").mapInArrow(parse, ROW_SCHEMA)
