"""Main text of web pages, by comparing pages of the same host.

Pages of a host are made from one template. Their trees are aligned in pairs by simple tree
matching: the largest set of nodes that correspond in label, nesting and order, around those whose
content is equal. Text that stays the same between different articles belongs to the template and
is dropped. Within an element marked as the article, that takes most articles of the host, as a few
may share a line of their own; a heading there goes only if nothing of its section is left. Text that
varies is kept, except menus, adverts, comments and the like, which are told by their element or class. Where too few pages can be compared, an element
marked as the article decides.
"""

from __future__ import annotations

import html
import re
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

GROUP_PAGES = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = set("html head body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
#: Elements that a new one of the given kind closes, if they are open within the same container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"html", "body", "article", "aside", "div", "section", "main", "nav", "footer", "header", "form", "table", "ul", "ol", "dl", "select", "td", "th", "blockquote"}
#: Elements, and whole names in a class, id or role, that mark what isn't the article.
_OTHER_ELEMENTS = {"head", "nav", "footer", "aside", "form", "select", "button", "menu", "dialog", "header"}
_OTHER_NAMES = set("""ad ads adbox advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
consent cookie cookies copyright disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
notices paywall popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor
sponsored subscribe subscription toolbar widget widgets
ad-banner ad-container ad-slot ad-wrapper adsbygoogle comment-list comments-area comments-section cookie-banner cookie-consent
cookie-notice main-menu main-nav nav-menu navigation-menu newsletter-signup page-footer page-header related-articles related-posts
share-buttons site-footer site-header site-nav site-navigation skip-link social-links social-share widget-area""".split())


class Node:
    """An element with its own text, which is what its inline elements hold too."""

    __slots__ = ("label", "other", "main", "children", "parts", "text", "parent", "tag", "content")

    def __init__(self, tag: str, names: str, parent: Node | None):
        words = set(re.split(r"[^a-z]+", names.lower()))
        self.tag, self.parent, self.label = tag, parent, f"{tag}.{'.'.join(sorted(words - {''}))}"
        self.other = tag in _OTHER_ELEMENTS or _names_other(names)
        self.main = tag in ("article", "main") or "main" in names.lower().split()
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.text = ""
        self.content = 0  # equal for nodes with the same label and the same content


def _names_other(names: str) -> bool:
    return not _OTHER_NAMES.isdisjoint(names.lower().split())


def parse(page: str) -> Node:
    """The tree of a page, however broken its markup is. Text between blocks becomes a child of its own."""
    root = node = Node("html", "", None)
    inline: list[tuple[str, Node]] = []

    def close(tags: set[str], within: set[str]) -> None:
        nonlocal node
        at = node
        while at is not root and at.tag not in within:
            if at.tag in tags:
                node = at.parent
                return
            at = at.parent

    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            node.parts.append(page[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
        if tag in ("html", "body") and (m["close"] or node is root and tag == "html"):
            continue
        if tag == "br":
            node.parts.append(" ")
        if tag in _VOID:
            continue
        if tag not in _BLOCKS:
            if m["close"]:
                if node.tag == tag:
                    node = node.parent
                continue
            if not (tag == "button" or _names_other(names)):
                continue
        elif m["close"]:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                node = up.parent
            continue
        else:
            close({"p"}, _CONTAINERS)
            if tag in _CLOSES:
                close(_CLOSES[tag], _CONTAINERS - {"td", "th"} if tag in ("tr", "td", "th") else _CONTAINERS)
        new = Node(tag, names, node)
        node.parts.append(new)
        node = new
    if at < len(page):
        node.parts.append(page[at:])

    todo, seen = [root], []
    while todo:
        node = todo.pop()
        seen.append(node)
        run: list[str] = []
        for part in [*node.parts, None]:
            if isinstance(part, str):
                run.append(part)
                continue
            text = " ".join(html.unescape("".join(run)).split())
            run = []
            if text:
                leaf = Node("#text", "", node)
                leaf.text = text
                leaf.content = hash(text)
                node.children.append(leaf)
            if part is not None:
                node.children.append(part)
                todo.append(part)
        node.parts = []
    for node in reversed(seen):
        node.content = hash((node.label, *(child.content for child in node.children)))
    return root


def _runs(nodes: list[Node]) -> list[list[Node]]:
    """Neighbours of one label taken together, as lists repeat them freely."""
    out: list[list[Node]] = []
    for node in nodes:
        if out and out[-1][0].label == node.label:
            out[-1].append(node)
        else:
            out.append([node])
    return out


def _equal(x: list[Node], y: list[Node]) -> list[tuple[int, int]]:
    """Places of nodes with equal content, in an order that both lists share."""
    places: dict[int, list[int]] = {}
    for j in range(len(y) - 1, -1, -1):
        if y[j].text or y[j].children:
            places.setdefault(y[j].content, []).append(j)
    ends, last, links = [], [], []
    for i, node in enumerate(x):
        if left := places.get(node.content):
            j = left.pop()
            k = bisect_left(ends, j)
            links.append((i, j, last[k - 1] if k else -1))
            ends[k : k + 1], last[k : k + 1] = [j], [len(links) - 1]
    out, at = [], last[-1] if last else -1
    while at >= 0:
        i, j, at = links[at]
        out.append((i, j))
    return out[::-1]


def match_trees(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Text nodes that correspond in the largest top-down matching of two trees."""
    memo: dict[tuple[int, int], tuple[int, list]] = {}

    def weigh(x: list[Node], y: list[Node]) -> tuple[int, list]:
        """Size of the best matching of two runs of equal nodes, and its pairs of nodes."""
        key = (id(x[0]), id(y[0]))
        if key not in memo:
            pairs = [(p, q, *below(p, q)) for p, q in zip(x, y)]
            memo[key] = (sum(1 + size for _, _, size, _ in pairs), pairs)
        return memo[key]

    def below(p: Node, q: Node) -> tuple[int, list]:
        """The best matching of the children of two nodes: equal ones first, then the others between those."""
        size, chosen, i, j = 0, [], 0, 0
        for k, m in [*_equal(p.children, q.children), (len(p.children), len(q.children))]:
            if i < k and j < m:
                more, found = align(_runs(p.children[i:k]), _runs(q.children[j:m]))
                size, chosen = size + more, chosen + found
            if k < len(p.children):
                more, found = weigh(p.children[k : k + 1], q.children[m : m + 1])
                size += more
                chosen.append(found)
            i, j = k + 1, m + 1
        return size, chosen

    def align(x: list[list[Node]], y: list[list[Node]]) -> tuple[int, list]:
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, p in enumerate(x):
            for j, q in enumerate(y):
                same = best[i][j] + weigh(p, q)[0] if p[0].label == q[0].label else 0
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], same)
        i, j, chosen = len(x), len(y), []
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append(weigh(x[i], y[j])[1])
        return best[len(x)][len(y)], chosen

    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(1_000_000)  # pages nest as deeply as they like
    try:
        found, todo = [], [below(a, b)[1]]
    finally:
        sys.setrecursionlimit(limit)
    while todo:
        for pairs in todo.pop():
            for p, q, _, inner in pairs:
                if p.tag == "#text":
                    found.append((p, q))
                todo.append(inner)
    return found


def _texts(root: Node) -> dict[Node, str]:
    """Text nodes in page order, with the slot of each: the labels down to it."""
    out, todo = {}, [(root, "")]
    while todo:
        node, path = todo.pop()
        path = f"{path}/{node.label}"
        if node.tag == "#text":
            out[node] = path
        todo += [(child, path) for child in reversed(node.children)]
    return out


def _ancestors(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def _is_other(node: Node, spared: set[Node] = frozenset()) -> bool:
    """Whether a node is, or is within, a menu, an advert, comments or the like."""
    for up in _ancestors(node):
        # A header within the article holds its title.
        if up.other and up not in spared and not (up.tag == "header" and any(above.main for above in _ancestors(up))):
            return True
    return False


def _spared(varying: list[Node]) -> set[Node]:
    """Elements that hold the article, so that their names don't count against it."""
    size: Counter[Node] = Counter()
    for node in varying:
        for up in _ancestors(node):
            size[up] += len(node.text)
    marked = [up for up in size if up.main]
    if any(not _is_other(up) for up in marked):
        return set()
    article = max(marked, key=size.get, default=None)
    if article and size[article] > sum(len(node.text) for node in varying if not _is_other(node)):
        return set(_ancestors(article))
    total = sum(len(node.text) for node in varying)
    return {up for up, n in size.items() if 2 * n > total}


def _widespread(texts: list[dict[Node, str]]) -> set[tuple[str, str]]:
    """Slots with a text that most articles hold there. Copies of an article, told by its longest text, count once."""
    holders: dict[tuple[str, str], set[str]] = {}
    articles = set()
    for page in texts:
        body = [node.text for node in page if any(up.main for up in _ancestors(node))]
        if body:
            article = max(body, key=len)
            articles.add(article)
            for node, path in page.items():
                holders.setdefault((path, node.text), set()).add(article)
    return {key for key, found in holders.items() if 2 * len(found) > len(articles)}


def _varying(page: dict[Node, str], template: set[tuple[str, str]], widespread: set[tuple[str, str]]) -> list[Node]:
    """Text nodes of a page that don't belong to the template."""
    out, below = [], 0  # level of what is kept next: that of a heading, or one under all headings for text
    for node, path in reversed(page.items()):
        above = list(_ancestors(node))
        inside = any(up.main for up in above)
        level = next((int(up.tag[1]) for up in above if up.tag in _HEADINGS), 7)
        shared = (path, node.text) in template
        if shared and inside:
            shared = (path, node.text) in widespread and (level == 7 or below <= level)
        if not shared:
            out.append(node)
            if inside and not _is_other(node):
                below = level
    return out[::-1]


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each page of one host."""
    trees = [parse(page) for page in pages]
    texts = [_texts(tree) for tree in trees]
    aligned, constant, compared = Counter(), Counter(), 0
    for k in range(len(trees) - 1):
        pairs = match_trees(trees[k], trees[k + 1])
        spared = _spared(list(texts[k]))
        body = [(p, q) for p, q in pairs if not _is_other(p, spared)]
        if 2 * sum(len(p.text) for p, q in body if p.text == q.text) > sum(len(p.text) for p, _ in body):
            continue  # copies of one article say nothing about the template
        compared += 1
        for p, q in pairs:
            for text in {p.text, q.text}:
                aligned[texts[k][p], text] += 1
            if p.text == q.text:
                constant[texts[k][p], p.text] += 1
    template = {key for key, n in constant.items() if n > 1 and 2 * n > aligned[key]}
    widespread = _widespread(texts) if template else set()
    out = []
    for page in texts:
        varying = _varying(page, template, widespread)
        spared = _spared(varying)
        kept = [node for node in varying if not _is_other(node, spared)]
        if compared < 2:
            kept = [node for node in kept if any(up.main for up in _ancestors(node))] or kept
        out.append("\n".join(node.text for node in kept))
    return out


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``id, url, text, n_chars`` for every page: the blocks of its article, one on each line.

    Pages of a host are compared in groups of bounded size, so a host of any size spreads over many
    tasks. Pages of a host with fewer than three articles are judged by their own markup. Null and empty pages have
    an empty text. Null addresses count as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(page).cast("string"), F.lit("")).alias("html"), host.alias("host"))
    order = ["host", "place"]
    rows = rows.withColumn("place", F.xxhash64("id", "html")).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([rows.schema["id"], rows.schema["url"], StructField("text", StringType()), StructField("n_chars", LongType())])

    def texts(part: pa.Table) -> Iterator[pa.RecordBatch]:
        found = main_texts(part.column("html").to_pylist())
        part = part.select(["id", "url"]).append_column("text", pa.array(found, pa.string())).append_column("n_chars", pa.array([len(t) for t in found], pa.int64()))
        yield from part.combine_chunks().to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            hosts = np.asarray(batch.column(3).to_pylist(), dtype=object)
            edges = [0, *(np.flatnonzero(hosts[1:] != hosts[:-1]) + 1).tolist(), len(batch)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if held and hosts[begin] != last:
                    yield from texts(pa.Table.from_batches(held))
                    held, size = [], 0
                last = hosts[begin]
                while size + end - begin >= 2 * GROUP_PAGES:
                    # What is left for the last group of a host is enough to compare, too.
                    take = max(GROUP_PAGES - size, 0)
                    yield from texts(pa.Table.from_batches([*held, batch.slice(begin, take)]))
                    held, size, begin = [], 0, begin + take
                held.append(batch.slice(begin, end - begin))
                size += end - begin
        if held:
            yield from texts(pa.Table.from_batches(held))

    return rows.select("id", "url", "html", "host").mapInArrow(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumnRenamed("id", "page_id")
