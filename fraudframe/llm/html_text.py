"""Main text of web pages by composite text density.

Every node of a page has a density: its characters per tag, lowered by the share of its
text that stands in links. The node whose children's densities have the largest sum
holds the article. On the way from there up to the body, whatever is about as dense as the
article belongs to it too, as do headings and paragraphs; an ``article`` or ``main`` element
on that way ends it. Class names only support this: what they call a sidebar stays if the
page has no article without it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.sources.ingest import table_path

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())

# Elements that are never part of an article.
OUTSIDE = frozenset(
    "aside button canvas dialog footer form head iframe input menu nav noscript object option script select style "
    "svg template textarea title".split())

# Words in class, id and role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice notices popup promo promoted replies sidebar sponsor sponsored subscribe toolbar widget".split())

# Words that name lists of links, but often topics too.
LINK_LISTS = frozenset("promotion related share sharing social".split())

# Words before the name of something that a node has or lacks, and isn't.
LAYOUT = frozenset("has no with without".split())

# Elements that may belong to an article by themselves.
TEXT_BLOCKS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())

# Text this many times as dense as all other text of a page is its article, whatever its name.
FAR_DENSER = 10

# Elements whose start tag ends an open element of the listed names.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
LIMITS = frozenset("table ul ol dl body article section div td th".split())


class Node:
    __slots__ = ("name", "kind", "named", "parent", "parts", "outside", "chars", "tags", "link_chars", "link_tags", "density",
                 "total", "longest", "marked")

    def __init__(self, name: str, parent: Node | None, attributes: list[tuple[str, str | None]] = ()):
        self.name, self.parent = name, parent
        self.kind = [(key, value) for key, value in attributes if key == "class"]
        self.named = _furniture_words(name, attributes)
        self.outside = name in OUTSIDE or name == "header" and not _in_article(parent)
        self.parts: list[Node | str] = []


def _in_article(node: Node | None) -> bool:
    while node is not None and node.name not in ("article", "main"):
        node = node.parent
    return node is not None


def _furniture_words(name: str, attributes: list[tuple[str, str | None]]) -> set[str]:
    """Words that call a node furniture. Those of longer names, as in ``post-comments``, count for containers only."""
    if name in ("html", "header", "body", "main", "article"):
        return set()
    found = set()
    for key, value in attributes:
        for label in (value or "").lower().split() if key in ("class", "id", "role") else ():
            words = re.split(r"[^a-z0-9]+", label)
            if len(words) == 1 or name not in TEXT_BLOCKS and words[0] not in LAYOUT:
                found.update(words)
    return found & (FURNITURE | LINK_LISTS)


class PageParser(HTMLParser):
    """Builds the tree of a page; missing end tags are supplied as browsers do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None)

    def handle_starttag(self, name, attributes):
        if name in BLOCKS:
            self._close(("p",), ("button",))
        if name in CLOSES:
            self._close(CLOSES[name], LIMITS - set(CLOSES[name]))
        if name == "html":
            return
        node = Node(name, self.node, attributes)
        self.node.parts.append(node)
        if name not in VOID:
            self.node = node

    def handle_startendtag(self, name, attributes):
        self.handle_starttag(name, attributes)

    def handle_endtag(self, name):
        if name not in VOID and name != "html":
            self._close((name,), ())

    def _close(self, names, limits) -> None:
        node = self.node
        while node.parent is not None and node.name not in names:
            if node.name in limits:
                return
            node = node.parent
        if node.parent is not None:
            self.node = node.parent

    def handle_data(self, data):
        self.node.parts.append(data)


def _measure(root: Node) -> list[Node]:
    """Fill in counts, densities and density sums; returns the nodes that may hold text."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        node.chars = node.tags = node.link_chars = node.link_tags = node.longest = 0
        node.density = node.total = 0.0
        node.marked = False
        stack.extend(p for p in node.parts if isinstance(p, Node) and not p.outside)
    for node in reversed(order):
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars += own
        node.longest = max(node.longest, own)
        node.marked = node.marked or node.name in ("article", "main") and node.chars > 0
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.longest, up.marked = max(up.longest, node.longest), up.marked or node.marked
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        chars, tags = node.chars, max(node.tags, 1)
        if chars:
            links, link_tags = max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(chars / max(chars - node.link_chars, 1) * node.link_chars + share * chars + math.e)
            node.density = chars / tags * math.log(chars / links * tags / link_tags + 1) / math.log(base + 1)
        if node.parent is not None:
            node.parent.total += node.density
    return order


def _leave_out_named(root: Node) -> None:
    """Mark what names call furniture as outside, unless it holds the only article of the page."""
    stack, named, longest, marked = [root], [], 0, False
    while stack:
        while stack:
            node = stack.pop()
            longest = max(longest, sum(len(p.strip()) for p in node.parts if isinstance(p, str)))
            marked = marked or node.name in ("article", "main") and node.chars > 0
            for part in node.parts:
                if isinstance(part, Node) and not part.outside:
                    called = part.named and (part.named & FURNITURE or part.density < root.density)
                    (named if called else stack).append(part)
        if named and not marked:
            first = max(named, key=lambda n: (n.marked, n.longest))
            if first.marked or first.longest > FAR_DENSER * longest:
                named.remove(first)
                stack.append(first)
    for node in named:
        node.outside = True


def _article(order: list[Node]) -> Node:
    """The top of the article; what lies below it and doesn't belong to it is marked as outside."""
    best = max(order, key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None and path[-1].name not in ("article", "main"):
        path.append(path[-1].parent)
    if path[-1].name in ("article", "main"):
        return path[-1]
    inside = [n for n in order if n.name == "article" and n.chars] or [n for n in order if n.name == "main" and n.chars]
    if len(inside) == 1:
        above = inside[0]
        while above is not None and above is not best:
            above = above.parent
        if above is best:
            return inside[0]
    for below, node in zip(path, path[1:]):
        for part in node.parts:
            if isinstance(part, Node) and part is not below and part.name in BLOCKS - TEXT_BLOCKS:
                alike = part.name == below.name and part.kind == below.kind
                part.outside = part.outside or not alike and part.density * 2 < best.density
    return path[-1]


def _texts(top: Node, threshold: float) -> list[str]:
    """Blocks of text below ``top`` in page order, each with single spaces."""
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [top]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.name == "br":
            blocks[-1].append(" ")
        elif not part.outside and not (part.density < threshold and part.link_chars * 2 > part.chars
                                       and part.name in ("div", "section", "ul", "ol", "table")):
            edge = [None] if part.name in BLOCKS else []
            stack.extend(edge + part.parts[::-1] + edge)
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment without an end hides the rest
        parser.rawdata = ""
    parser.close()
    _measure(parser.root)
    _leave_out_named(parser.root)
    top = _article(_measure(parser.root))
    threshold, node = top.density, top
    while node.parent is not None:
        threshold, node = min(threshold, node.density), node.parent
    return "\n".join(_texts(top, threshold))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``html_column`` replaced by text and n_chars (its code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, and nothing else. A null or empty page has an empty text. All
    other columns but text and n_chars are kept as they are.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    source = pages.select(*kept, F.col(html_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("text")]
            columns = [batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*kept, "text", "n_chars"])

    return source.mapInArrow(extract, source.withColumn("n_chars", F.lit(0).cast("long")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(tables_dir, "pages"))).select("page_id", "url", "text", "n_chars")
