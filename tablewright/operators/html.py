"""CSS-like element matching over stored HTML pages, as a distributed scan.

``html_elements`` runs inside ``mapInPandas``: each task parses its own pages
with the standard library's lenient ``html.parser`` and emits one row per
matched element. Page bodies never cross a shuffle; everything after the match
(first link of a card, the cell after a label, one field per page) is ordinary
DataFrame work on the small element rows.

Selector grammar (a CSS subset): compound selectors joined by white space
(descendant) or ``>`` (child). A compound is an optional tag or ``*``, any
number of ``.class`` tests (class tokens, not the whole attribute), attribute
tests ``[name]``, ``[name=value]``, ``[name*=value]``, and an optional
``:nth-of-type(n)`` ordinal among same-tag siblings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, MapType, StringType, StructField, StructType)

# Elements that never have content.
VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                           "param", "source", "track", "wbr"])
# A start tag of the key closes an open element of the listed kinds first.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "p": {"p"}}
# Block-level start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset(["address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer",
                              "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav",
                              "ol", "pre", "section", "table", "ul"])
RAW_TEXT = frozenset(["script", "style"])
# Matched elements are handed back to Spark in chunks of this many rows.
OUTPUT_CHUNK_ROWS = 10_000

ELEMENT_FIELDS = [
    StructField("selector", StringType()), StructField("position", IntegerType()),
    StructField("anchor", IntegerType()), StructField("element", IntegerType()),
    StructField("tag", StringType()), StructField("text", StringType()), StructField("own_text", StringType()),
    StructField("attrs", MapType(StringType(), StringType())),
]

_COMPOUND = re.compile(
    r"(?P<tag>[a-zA-Z][a-zA-Z0-9]*|\*)?(?P<rest>(?:\.[-\w]+|\[[^\]]+\]|:nth-of-type\(\d+\))*)$")
_PART = re.compile(r"\.([-\w]+)|\[([^\]=*]+)(?:(\*?=)\"?([^\"\]]*)\"?)?\]|:nth-of-type\((\d+)\)")


class Compound:
    """One compound selector: tag, class tokens, attribute tests and an ordinal."""

    def __init__(self, text: str):
        m = _COMPOUND.match(text)
        if not m:
            raise ValueError(f"unsupported selector part: {text!r}")
        tag = m.group("tag")
        self.tag = None if tag in (None, "*") else tag.lower()
        self.classes, self.attrs, self.nth = set(), [], None
        for cls, name, op, value, nth in _PART.findall(m.group("rest")):
            if cls:
                self.classes.add(cls)
            elif name:
                self.attrs.append((name.strip().lower(), op or None, value))
            elif nth:
                self.nth = int(nth)

    def matches(self, el: "Element") -> bool:
        if self.tag and el.tag != self.tag:
            return False
        if self.classes and not self.classes <= el.classes:
            return False
        for name, op, value in self.attrs:
            if name not in el.attrs:
                return False
            have = el.attrs[name] or ""
            if op == "=" and have != value:
                return False
            if op == "*=" and value not in have:
                return False
        return self.nth is None or el.nth_of_type == self.nth


def parse_selector(selector: str) -> list[tuple[str, Compound]]:
    """Compounds from left to right, each with the combinator that precedes it."""
    tokens = selector.replace(">", " > ").split()
    out, combinator = [], " "
    for tok in tokens:
        if tok == ">":
            combinator = ">"
            continue
        out.append((combinator, Compound(tok)))
        combinator = " "
    return out


class Element:
    __slots__ = ("index", "tag", "attrs", "classes", "parent", "start", "end", "own", "has_child",
                 "nth_of_type", "counts")

    def __init__(self, index, tag, attrs, parent, start):
        self.index, self.tag, self.parent, self.start, self.end = index, tag, parent, start, None
        self.attrs = {k.lower(): (v if v is not None else "") for k, v in attrs}
        self.classes = set(self.attrs.get("class", "").split())
        self.own, self.has_child, self.counts, self.nth_of_type = [], False, {}, 1


class _TreeBuilder(HTMLParser):
    """Builds a flat element list from possibly broken markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.chunks: list[str] = []
        self.stack: list[Element] = []

    def _close(self, el: Element) -> None:
        el.end = len(self.chunks)

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self._close(self.stack.pop())

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in IMPLIED_END and self.stack and self.stack[-1].tag in IMPLIED_END[tag]:
            self._close(self.stack.pop())
        if tag in ("tr",) and self.stack and self.stack[-1].tag == "tr":
            self._close(self.stack.pop())
        if tag in CLOSES_PARAGRAPH and self.stack and self.stack[-1].tag == "p":
            self._close(self.stack.pop())
        parent = self.stack[-1] if self.stack else None
        el = Element(len(self.elements), tag, attrs, parent, len(self.chunks))
        if parent is not None:
            parent.has_child = True
            parent.counts[tag] = parent.counts.get(tag, 0) + 1
            el.nth_of_type = parent.counts[tag]
        self.elements.append(el)
        if tag in VOID_ELEMENTS:
            self._close(el)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.stack and self.stack[-1].tag == tag.lower() and tag.lower() not in VOID_ELEMENTS:
            self._close(self.stack.pop())

    def handle_endtag(self, tag):
        tag = tag.lower()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data):
        if self.stack and self.stack[-1].tag in RAW_TEXT:
            return
        self.chunks.append(data)
        if self.stack and not self.stack[-1].has_child:
            self.stack[-1].own.append(data)

    def finish(self) -> None:
        self.close()
        self._pop_to(0)


def parse_html(html: str) -> tuple[list[Element], list[str]]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.finish()
    return builder.elements, builder.chunks


def _match_chain(el: Element, chain: list[tuple[str, Compound]]) -> Element | None:
    """The element matched by the first compound when ``el`` ends the chain, else None."""
    if not chain[-1][1].matches(el):
        return None
    if len(chain) == 1:
        return el
    node = el.parent
    while node is not None:
        anchor = _match_chain(node, chain[:-1])
        if anchor is not None or chain[-1][0] == ">":
            return anchor
        node = node.parent    # a farther ancestor may fit where a nearer one does not
    return None


def match_page(html: str, selectors: dict[str, list[tuple[str, Compound]]]) -> Iterator[tuple]:
    """(selector, position, anchor, element, tag, text, own_text, attrs) for every match in a page."""
    elements, chunks = parse_html(html)
    for name, chain in selectors.items():
        position = 0
        for el in elements:
            anchor = _match_chain(el, chain)
            if anchor is None:
                continue
            position += 1
            text = "".join(chunks[el.start:el.end if el.end is not None else len(chunks)])
            yield (name, position, anchor.index, el.index, el.tag, text, "".join(el.own), dict(el.attrs))


PAGE_MARKER = "__page"


def html_elements(pages: DataFrame, selectors: dict[str, str] | Sequence[str],
                  keys: Sequence[str] = ("page_id",), html_col: str = "html",
                  page_marker: bool = False) -> DataFrame:
    """One row per element of each page matching each selector.

    Output: the key columns, ``selector`` (its name), ``position`` (1-based
    order among that selector's matches in the page), ``anchor`` (document index
    of the element matched by the selector's first compound, e.g. the card a
    link sits in), ``element`` (document index), ``tag``, ``text`` (all text
    inside, scripts excluded), ``own_text`` (text before the first child) and
    ``attrs``. A page that cannot be parsed yields the matches found so far.
    With ``page_marker`` every page with a body also yields one row whose
    selector is ``PAGE_MARKER``, so callers learn which pages had a body
    without reading the bodies again. Select and filter pages before calling:
    the Python stage hides later filters from the optimizer.
    """
    named = dict(selectors) if isinstance(selectors, dict) else {s: s for s in selectors}
    keys = list(keys)
    key_fields = [f for f in pages.schema.fields if f.name in keys]
    schema = StructType(key_fields + ELEMENT_FIELDS)
    out_cols = keys + [f.name for f in ELEMENT_FIELDS]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed = {name: parse_selector(sel) for name, sel in named.items()}
        for batch in batches:
            rows = []
            for rec in batch.itertuples(index=False):
                html = getattr(rec, html_col)
                if html is None:
                    continue
                key_vals = tuple(getattr(rec, k) for k in keys)
                if page_marker:
                    rows.append(key_vals + (PAGE_MARKER, 0, -1, -1, None, None, None, {}))
                try:
                    for match in match_page(html, parsed):
                        rows.append(key_vals + match)
                except Exception:  # a broken page must not fail the job
                    continue
                if len(rows) >= OUTPUT_CHUNK_ROWS:
                    yield pd.DataFrame(rows, columns=out_cols)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=out_cols)

    return pages.select(*keys, html_col).mapInPandas(scan, schema)


def latest_fetch(fetches: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                 page_id: str = "page_id") -> DataFrame:
    """(url, page_id) of each url's latest fetch (greatest fetched_at, then page_id).

    Only the small key columns are shuffled; callers join the winning ids back
    to element rows instead of moving page bodies.
    """
    return fetches.groupBy(url).agg(F.max_by(page_id, F.struct(fetched_at, page_id)).alias(page_id))


def latest_usable_fetch(pages: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                        page_id: str = "page_id") -> DataFrame:
    """(url, page_id) of each url's latest fetch with status 200 and a body."""
    return latest_fetch(pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()),
                        url, fetched_at, page_id)


def first_per(df: DataFrame, group: Sequence[str], order: str, value: str) -> DataFrame:
    """Value at the smallest ``order`` within each group (``min_by``, partial on the map side)."""
    return df.groupBy(*group).agg(F.min_by(value, order).alias(value))
