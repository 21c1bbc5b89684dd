"""Extraction of links, titles and listing scripts from fetched HTML pages.

Fetched pages are not well-formed XML, and scripts hold tag-like text, so
Spark's ``xpath`` cannot read them. One UDF parses each page
once with the standard library's HTML tokenizer, builds the element tree the
way a browser does for the cases that matter here (void elements, script,
style, title and textarea content as text, implied ends of ``a``/``li``/``p``/``dt``/``dd``/
``option``/table cells, stray end tags ignored) and returns every value the crawl jobs
need as one struct. Everything after that is plain DataFrame work. Pages are
long, so the UDF gets them a hundred at a time and not in Arrow batches of 10,000.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Element paths and attributes the crawl reads.
GROUP_PATH = ("div", "ul", "li", "ul", "li", "a")
CATEGORY_QA = "categoryLinkCta"
FILTER_QA = "filterLinkCta"
LISTING_DIV_ID = "fragment-listing"
NO_RESULTS_CLASS = "products-no-results"

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# A start tag of one of these closes an open <p>.
P_CLOSERS = frozenset(
    ("address article aside blockquote details dialog div dl fieldset figcaption figure "
     "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul")
    .split()
)
# Elements whose content a browser reads as text, not markup (script and
# style are handled by the tokenizer itself). The title's text then has its
# character references decoded.
RAW_TEXT_ELEMENTS = frozenset(("title", "textarea", "xmp", "iframe", "noembed", "noframes"))
LIST_SCOPE = frozenset(("ul", "ol"))
DEFINITION_SCOPE = frozenset(("dl",))
TABLE_SCOPE = frozenset(("table",))

PAGE_SCHEMA = StructType([
    StructField("links", ArrayType(StringType()), True),
    StructField("title", StringType(), True),
    StructField("group_links", ArrayType(StringType()), True),
    StructField("category_links", ArrayType(StringType()), True),
    StructField("filter_links", ArrayType(StringType()), True),
    StructField("scripts", ArrayType(StringType()), True),
    StructField("no_results", BooleanType(), True),
])


class _Element:
    __slots__ = ("tag", "attrs", "parent", "text")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.text = []


class _PageParser(HTMLParser):
    """Collects the crawl's values while building a browser-like element stack."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.links: list[str] = []
        self.group_links: list[str] = []
        self.category_links: list[str] = []
        self.filter_links: list[str] = []
        self.scripts: list[_Element] = []
        self.no_results = False
        self.title: _Element | None = None
        self.title_done = False

    # -- tree maintenance
    def _close_until(self, tag: str, scope: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in scope:
                return

    def _pop_to(self, i: int) -> None:
        while len(self.stack) > i:
            el = self.stack.pop()
            if el is self.title:
                self.title_done = True

    def _implied_ends(self, tag: str) -> None:
        if tag in P_CLOSERS:
            self._close_until("p", frozenset(("button",)))
        if tag == "a":
            self._close_until("a")
        elif tag == "li":
            self._close_until("li", LIST_SCOPE)
        elif tag in ("dt", "dd"):
            self._close_until("dt", DEFINITION_SCOPE)
            self._close_until("dd", DEFINITION_SCOPE)
        elif tag == "option":
            self._close_until("option")
        elif tag in ("td", "th"):
            self._close_until("td", TABLE_SCOPE)
            self._close_until("th", TABLE_SCOPE)
        elif tag == "tr":
            self._close_until("tr", TABLE_SCOPE)

    def handle_starttag(self, tag, attrs):
        self._implied_ends(tag)
        values = {}
        for k, v in attrs:
            values.setdefault(k, "" if v is None else v)
        parent = self.stack[-1] if self.stack else None
        el = _Element(tag, values, parent)
        if tag == "a" and "href" in values:
            href = values["href"].strip()
            self.links.append(href)
            if self._on_path(el, GROUP_PATH):
                self.group_links.append(href)
            qa = values.get("data-qa")
            if qa == CATEGORY_QA:
                self.category_links.append(href)
            elif qa == FILTER_QA:
                self.filter_links.append(href)
        elif tag == "div" and values.get("class") == NO_RESULTS_CLASS:
            self.no_results = True
        elif tag == "script" and parent is not None and parent.tag == "div" \
                and parent.attrs.get("id") == LISTING_DIV_ID:
            self.scripts.append(el)
        elif tag == "title" and self.title is None:
            self.title = el
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)
        if tag in RAW_TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        # In HTML a trailing slash does not close a non-void element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close_until(tag)

    def handle_data(self, data):
        if self.stack:
            top = self.stack[-1]
            if top.tag == "script" or (top is self.title and not self.title_done):
                top.text.append(data)

    @staticmethod
    def _on_path(el: _Element, path: tuple[str, ...]) -> bool:
        """Whether ``el`` ends a chain of parent-child steps matching ``path``."""
        node = el
        for tag in reversed(path):
            if node is None or node.tag != tag:
                return False
            node = node.parent
        return True


def parse_page(html: str | None) -> dict | None:
    if html is None:
        return None
    p = _PageParser()
    p.feed(html)
    p.close()
    title = unescape("".join(p.title.text)).strip() if p.title is not None else ""
    return {
        "links": p.links,
        "title": title,
        "group_links": p.group_links,
        "category_links": p.category_links,
        "filter_links": p.filter_links,
        "scripts": ["".join(s.text) for s in p.scripts],
        "no_results": p.no_results,
    }


@F.udf(returnType=PAGE_SCHEMA, useArrow=False)
def page_features(html: str | None) -> tuple:
    """Parse a page once; NULL html gives a struct of NULLs."""
    found = parse_page(html) or {}
    return tuple(found.get(f.name) for f in PAGE_SCHEMA.fields)


def features(html: Column | str) -> Column:
    return page_features(F.col(html) if isinstance(html, str) else html)
