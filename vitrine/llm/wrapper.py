"""Main text of web pages by wrapper induction.

Pages of one host are compared in small groups: simple tree matching aligns each
page with one of median size, and with others for texts that this one lacks. A node whose text is the same on nearly every
aligned page belongs to the host's template; slots whose text varies hold content.
What the markup itself declares as menu, header, footer, sidebar, notice, advert,
form, script or comment section is left out before, unless it holds the article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.html import P_CLOSERS, RAW_TEXT_ELEMENTS, VOID_ELEMENTS
from vitrine.llm.common import read_table, staged

#: Elements that never hold main text.
SKIPPED = frozenset("aside audio button canvas datalist dialog embed footer form head iframe input label menu nav noscript object option script select style svg template textarea title video".split())
#: Words of a class, id or role that mark such a part.
MARKS = frozenset("""
ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion
nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar
header masthead footer contentinfo copyright sidebar complementary widget widgets
cookie cookies consent gdpr notice popup modal overlay alert
comment comments disqus discussion replies respond reply
share sharing social related recommended newsletter subscribe signup login search hidden
""".split())
#: Words that may stand beside a mark in one name, as in "site-header"; any other, as in "has-sidebar", makes it the name of something else.
BESIDE_MARKS = frozenset("""
site main global top bottom left right upper lower primary secondary area box bar body section block panel container wrap wrapper inner
slot unit list item items link links button buttons icon icons form text message thread count post entry article
""".split())
#: Marks of parts that hold texts about or beside the article, however long, and even articles of their own.
REPLIES = frozenset("comment comments disqus discussion replies respond reply related recommended".split())
#: Elements that hold an article as a whole.
ARTICLES = frozenset(("article", "main"))
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
#: Pages and characters compared in one group.
GROUP_PAGES, GROUP_CHARS = 64, 8 << 20
#: Up to so many hosts of several groups, a row of some bytes each, are broadcast; beyond, they are joined by shuffle.
BROADCAST_HOSTS = 100_000
#: A text is template if it is the same on this share of at least so many aligned pages.
SAME, LEAST_PAGES = 0.9, 5
#: Pages are near copies if they share more than this part of their text.
NEAR_COPY = 0.75
#: Children of two nodes are compared each with each up to so many pairs; longer lists are first cut at equal children.
TABLE = 256
#: Elements nested deeper than this are taken as children of the last allowed one.
DEPTH = 60


@lru_cache(100_000)
def marks_of(name: str) -> frozenset[str]:
    """The marks in one class, id or role."""
    parts = frozenset(re.findall(r"[a-z]+", name.lower()))
    of_article = not parts.isdisjoint(("post", "entry", "article")) and not parts.isdisjoint(("header", "footer"))
    return frozenset() if of_article or parts - MARKS - BESIDE_MARKS else parts & MARKS


class Node:
    __slots__ = ("tag", "children", "words", "skipped", "marked", "article", "links", "_text", "_content")

    def __init__(self, tag: str, skipped: bool = False, article: bool = False) -> None:
        self.tag, self.skipped, self.marked, self.article = tag, skipped, False, article
        self.children: list[Node] = []
        self.words: list[str] = []
        self.links = 0
        self._text: str | None = None
        self._content: int | None = None

    @property
    def text(self) -> str:
        """The words of a text leaf, for use once the page is read."""
        if self._text is None:
            self._text = " ".join("".join(self.words).split())
        return self._text

    @property
    def content(self) -> int:
        """A hash of the element with all below it."""
        if self._content is None:
            self._content = hash((self.tag, self.text, *(child.content for child in self.children)))
        return self._content


class _TreeBuilder(HTMLParser):
    """Builds a tree of block elements whose leaves are blocks of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open: list[tuple[str, Node]] = [("html", self.root)]
        self.line: Node | None = None
        self.in_link = False

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                self.line = None
                return
            if self.open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in P_CLOSERS:
            self._close("p", ("button",))
        if tag in CLOSES_ITSELF:
            for other in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                self._close(other, CLOSES_ITSELF[tag])
        if tag == "a":
            self.in_link = True
        parent = self.open[-1][1]
        values = dict(attrs)
        marks = {m for k in ("class", "id", "role") for name in (values.get(k) or "").split() for m in marks_of(name)}
        if parent.article:
            marks.discard("header")
        skipped = tag in SKIPPED or "hidden" in values or values.get("aria-hidden") == "true" or not marks.isdisjoint(REPLIES)
        marked = bool(marks) and tag not in ARTICLES
        if tag in ("html", "body"):
            skipped = marked = False
        if tag == "header" and not parent.article:
            skipped = True
        if tag in INLINE and not skipped and not marked:
            if tag in ("br", "img"):
                self.handle_data(" ")
            return
        if tag in VOID_ELEMENTS:
            self.line = None
            return
        node = Node(tag, parent.skipped or skipped, parent.article or tag in ARTICLES or values.get("role") == "main")
        node.marked = marked
        if len(self.open) < DEPTH:
            parent.children.append(node)
        else:
            node = parent if not skipped and not marked else node
        self.open.append((tag, node))
        self.line = None
        if tag in RAW_TEXT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        self._close(tag)

    def handle_data(self, data: str) -> None:
        parent = self.open[-1][1]
        if parent.skipped:
            return
        if self.line is None:
            if not data.strip():
                return
            self.line = Node("#text", article=parent.article)
            parent.children.append(self.line)
        self.line.words.append(data)
        self.line.links += len(data.strip()) * self.in_link


def page_tree(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _skip_marked(builder.root)
    return builder.root


def _skip_marked(root: Node) -> None:
    """Skip marked parts, except one that holds most of the page's text, or its article if none stands elsewhere."""
    def size(blocks: list[Node]) -> int:
        return sum(len(t.text) for t in blocks)

    def parts(node: Node) -> list[Node]:
        return [node] if node.marked else [p for child in node.children if not child.skipped for p in parts(child)]

    marked = parts(root)
    if not marked:
        return
    texts = text_blocks(root)
    within = {id(t) for part in marked for t in text_blocks(part)}
    declared, half = any(t.article and id(t) not in within for t in texts), size(texts) / 2
    while marked:
        part = marked.pop()
        held = text_blocks(part)
        part.skipped = size(held) <= half and (declared or not any(t.article for t in held))
        if not part.skipped:
            marked += [p for child in part.children if not child.skipped for p in parts(child)]


def text_blocks(node: Node) -> list[Node]:
    """The text leaves below a node in page order, without those in skipped parts."""
    if node.tag == "#text":
        return [node]
    return [] if node.skipped else [t for child in node.children for t in text_blocks(child)]


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most node pairs of equal tags that keep order and ancestry, and their text pairs.

    Texts pair with any text; equal ones count double, so that they find each other. Between
    long lists of children, equal children that stand once in both are paired first.
    """
    if a.tag != b.tag:
        return 0, []
    if a.tag == "#text":
        return 1 + (a.text == b.text), [(a, b)]
    score, pairs = _align_lists(a.children, b.children)
    return 1 + score, pairs


def _align_lists(xs: list[Node], ys: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    shorter, head, tail = min(len(xs), len(ys)), 0, 0
    while head < shorter and xs[head].content == ys[head].content:
        head += 1
    while tail < shorter - head and xs[-1 - tail].content == ys[-1 - tail].content:
        tail += 1
    inner_x, inner_y = xs[head:len(xs) - tail], ys[head:len(ys) - tail]
    if len(inner_x) * len(inner_y) <= TABLE:
        inner = [_align_table(inner_x, inner_y)]
    else:
        # Without equal children, the lists are cut in the middle.
        cuts = _equal_children(inner_x, inner_y) or [(len(inner_x) // 2, len(inner_y) // 2)]
        inner = [_align_lists(inner_x[i:k], inner_y[j:n]) for (i, j), (k, n) in zip([(0, 0), *cuts], [*cuts, (len(inner_x), len(inner_y))])]
    ends = lambda nodes: [*nodes[:head], *nodes[len(nodes) - tail:]]
    parts = [*map(align, ends(xs), ends(ys)), *inner]
    return sum(score for score, _ in parts), [pair for _, pairs in parts for pair in pairs]


def _equal_children(xs: list[Node], ys: list[Node]) -> list[tuple[int, int]]:
    """Places, other than the beginning, of equal children that stand once in both lists: the longest chain in the same order."""
    once = lambda nodes: {c for c, n in Counter(node.content for node in nodes).items() if n == 1}
    shared, place = once(xs) & once(ys), {node.content: k for k, node in enumerate(ys)}
    last: list[int] = []
    chains: list[tuple] = []
    for k, node in enumerate(xs):
        if node.content in shared:
            at = bisect_left(last, place[node.content])
            chain = (k, place[node.content], chains[at - 1] if at else None)
            last[at:at + 1], chains[at:at + 1] = [place[node.content]], [chain]
    found, chain = [], chains[-1] if chains else None
    while chain:
        k, n, chain = chain
        found.append((k, n))
    return [pair for pair in reversed(found) if pair != (0, 0)]


def _align_table(xs: list[Node], ys: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    """The best pairs of two short lists, each child compared with each."""
    best = [(0, ())] * (len(ys) + 1)
    for x in xs:
        row = [(0, ())]
        for k, y in enumerate(ys):
            option = max(best[k + 1], row[k], key=lambda o: o[0])
            if x.tag == y.tag:
                score, pairs = align(x, y)
                if best[k][0] + score > option[0]:
                    option = best[k][0] + score, (best[k][1], pairs)
            row.append(option)
        best = row
    score, chain = best[-1]
    pairs = []
    while chain:
        chain, last = chain
        pairs.append(last)
    return score, [pair for found in reversed(pairs) for pair in found]


def _is_menu(node: Node) -> bool:
    """Whether an undeclared list consists of links."""
    texts = text_blocks(node)
    return node.tag in ("ul", "ol") and len(texts) > 2 and sum(t.links for t in texts) >= 0.8 * sum(len(t.text) for t in texts)


def _drop_menus(node: Node) -> None:
    for child in node.children:
        child.skipped = child.skipped or not child.article and _is_menu(child)
        _drop_menus(child)


def _independent(blocks: list[list[Node]]) -> list[int]:
    """Pages that are no near copies of earlier ones: leaving aside what stands on nearly all pages, little of their text is shared.

    Where that would leave next to nothing of a page, the pages are copies that differ in a line or two, and all of it counts.
    """
    texts = [{t.text for t in page} for page in blocks]
    pages_with = Counter(text for page in texts for text in page)
    size = lambda page: sum(map(len, page))
    own = [{text for text in page if pages_with[text] < SAME * len(blocks)} for page in texts]
    own = [rest if size(rest) > (1 - NEAR_COPY) * size(page) else page for rest, page in zip(own, texts)]
    sizes = [size(page) for page in own]
    kept: list[int] = []
    for k, page in enumerate(own):
        if not any(size(page & own[j]) > NEAR_COPY * max(sizes[k], sizes[j]) for j in kept):
            kept.append(k)
    return kept


def _template(trees: list[Node], blocks: list[list[Node]]) -> set[int]:
    """Ids of the text blocks that belong to the template of these pages; near copies of a page are no evidence of their own.

    Only texts that stand on several pages can be template. All pages are aligned with a page of
    median size that has such texts, then with another one for those that the first lacks, and so on.
    """
    pages = _independent(blocks)
    texts = {k: {t.text for t in blocks[k]} for k in pages}
    pages_with = Counter(text for page in texts.values() for text in page)
    left = {text for text, n in pages_with.items() if n >= LEAST_PAGES}
    template: set[int] = set()
    while left:
        able = sorted((k for k in pages if texts[k] & left), key=lambda k: len(blocks[k]))
        reference = able[len(able) // 2]
        left -= texts[reference]
        aligned = [align(trees[reference], tree)[1] for tree in trees]
        seen, same = Counter(), Counter()
        for k in pages:
            seen.update(id(slot) for slot, _ in aligned[k])
            same.update(id(slot) for slot, text in aligned[k] if slot.text == text.text)
        constant = {slot for slot, n in seen.items() if n >= LEAST_PAGES and same[slot] >= SAME * n}
        template |= {id(text) for pairs in aligned for slot, text in pairs if id(slot) in constant and slot.text == text.text}
    return template


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page, given pages of one host. Pages of equal content count once and get the same text."""
    trees = {html: page_tree(html) for html in dict.fromkeys(pages)}
    contents = {}
    for html, tree in trees.items():
        _drop_menus(tree)
        contents[html] = tuple((t.text, t.article) for t in text_blocks(tree))
    distinct = {content: trees[html] for html, content in contents.items() if content}
    blocks = [text_blocks(tree) for tree in distinct.values()]
    template = _template(list(distinct.values()), blocks)
    found = {(): ""}
    for content, texts in zip(distinct, blocks):
        found[content] = "\n".join(t.text for t in texts if id(t) not in template and t.text)
    return [found[contents[html]] for html in pages]


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", id_col: str = "page_id") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Character references are decoded, white space within a block becomes one space
    and blocks are joined by line feeds. Text beside article and main elements
    counts like theirs. Null and empty pages, and pages of nothing but template,
    give an empty text. Pages without a readable host form a host of their own.
    """
    host = F.regexp_extract(F.coalesce(F.lower(url_col), F.lit("")), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # A large host is cut into groups of similar size, so none fills a task.
    groups = F.ceil(F.greatest(F.count("*") / GROUP_PAGES, F.sum(F.length("html")) / GROUP_CHARS))
    large = staged(rows.groupBy("host").agg(groups.alias("groups")).where("groups > 1"), "large-hosts")
    large = F.broadcast(large) if large.count() <= BROADCAST_HOSTS else large
    group = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))

    def of_group(frame: pd.DataFrame) -> pd.DataFrame:
        return frame[["page_id", "url"]].assign(text=main_texts(frame["html"].tolist()))

    return (rows.join(large, "host", "left")
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "host", group.alias("group")).repartition("host", "group")
            .groupBy("host", "group").applyInPandas(of_group, "page_id string, url string, text string")
            .withColumn("page_id", F.col("page_id").cast(pages.schema[id_col].dataType)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
