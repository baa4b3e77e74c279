"""The main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, adjusted for the share of its
text that is links. Every branch that is as dense as the sparsest node on the way from the body to
the densest part belongs to the main text, and so does what stands between such branches, like titles
and short paragraphs.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.llm.tables import read

# Elements without end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not text of the page.
HIDDEN = set("script style noscript template iframe object svg math canvas head title".split())
# Elements that hold no main text, and words in class, id or role that hint at such parts.
ASIDE = set("nav header footer aside menu dialog select button".split())
ASIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo
    nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget
    comment comments disqus reply replies respond notice notices cookie cookies consent gdpr popup
    modal newsletter subscribe signup login share sharing social related recommended
    complementary contentinfo search""".split())
# Names that start like this tell what else the page has: "no-sidebar", "has-comments".
_ABOUT_OTHERS = re.compile(r"(?:no|not|has|have|with|without)[-_]\S*")
# Elements that authors put around main text.
MAIN = {"article", "main"}
# Elements that stand within a line of text; all others start a new block.
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr""".split())
# An open element of the key ends where one of the values starts.
CLOSED_BY = {"p": set("""address article aside blockquote div dl fieldset figure footer form h1 h2
    h3 h4 h5 h6 header hr main nav ol p pre section table ul""".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_TAG = re.compile(r"<(?:(!--)|[!?]|/\s*([a-zA-Z][^\s/>]*)|([a-zA-Z][^\s/>]*))")
# The rest of a start tag: a ">" counts as text only in a quoted value after "=".
_ATTRIBUTES = re.compile(r"""((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "title", "textarea",
                                                         "iframe", "noscript")}


class Node:
    """An element: its children are nodes and strings in page order."""

    __slots__ = ("tag", "skip", "hint", "children", "chars", "tags", "link_chars", "link_tags",
                 "density")

    def __init__(self, tag: str, skip: bool = False, hint: bool = False):
        self.tag, self.skip, self.hint, self.children = tag, skip or hint, hint, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def parse(page: str) -> Node:
    """The tree of a page. Missing end tags are added, stray ones ignored."""
    root = Node("body")
    path, at, quotes = [root], 0, True
    while found := _TAG.search(page, at):
        comment, end, start = found.groups()
        rest = _ATTRIBUTES.match(page, found.end()) if start and quotes else None
        # Once a quoted value swallows all that is left, quotes are no longer trusted.
        quotes = quotes and (not start or rest is not None)
        close = page.find("-->" if comment else ">", found.end()) if rest is None else rest.end() - 1
        if close < 0 and not comment:
            break  # what never ends is text
        if found.start() > at:
            path[-1].children.append(page[at:found.start()])
        attributes = page[found.end():close] if start else ""
        at = len(page) if close < 0 else close + (3 if comment else 1)
        if end:
            end = end.lower()
            depth = next((k for k in range(len(path) - 1, 0, -1) if path[k].tag == end), 0)
            if depth and not (end in INLINE and any(n.tag not in INLINE for n in path[depth:])):
                del path[depth:]
        elif start:
            tag = start.lower()
            if tag in ("html", "body"):
                continue
            while len(path) > 1 and (tag in CLOSED_BY.get(path[-1].tag, ())
                                     or path[-1].tag in INLINE and tag not in INLINE
                                     and tag not in VOID and len(path) > 2
                                     and tag in CLOSED_BY.get(path[-2].tag, ())):
                path.pop()
            names = {w for m in _NAMES.finditer(attributes) for w in
                     re.split(r"[^a-z]+", _ABOUT_OTHERS.sub(
                         "", (m[1] or m[2] or m[3] or "").lower()))}
            node = Node(tag, tag in HIDDEN or tag in ASIDE,
                        tag == "form" or bool(names & ASIDE_NAMES))
            path[-1].children.append(node)
            if tag in _RAW:  # its content is no markup
                closing = _RAW[tag].search(page, at)
                at = closing.end() if closing else len(page)
            elif tag not in VOID and not attributes.rstrip().endswith("/"):
                path.append(node)
    if at < len(page):
        path[-1].children.append(page[at:])
    return root


def _inner(node: Node) -> list[Node]:
    """The elements right below a node that may hold main text."""
    return [c for c in node.children if isinstance(c, Node) and not c.skip]


def _walk(root: Node) -> list[Node]:
    """All nodes that may hold main text, parents before children."""
    order = [root]
    for node in order:
        order += _inner(node)
    return order


def _own_chars(node: Node) -> int:
    return sum(len(c.strip()) for c in node.children if isinstance(c, str))


def keep_wrappers(root: Node) -> None:
    """Take back the hints at elements that hold most of the text outside links.

    Such an element is a wrapper, whatever its name; hints at parts inside it still count. Comments
    may be longer than the text they are about, so a part without article or main heading stays out
    if there is an article beside it, or a quarter as much other text.
    """
    order = [(root, False)]
    for node, link in order:
        order += [(c, link or c.tag == "a") for c in node.children
                  if isinstance(c, Node) and (c.hint or not c.skip)]
    plain, main = {}, {}  # characters outside links, and whether an article or heading is in it
    for node, link in reversed(order):
        inner = [c for c in node.children if id(c) in plain]
        plain[id(node)] = (0 if link else _own_chars(node)) + sum(plain[id(c)] for c in inner)
        main[id(node)] = plain[id(node)] > 0 and (node.tag in MAIN or node.tag == "h1"
                                                  or any(main[id(c)] for c in inner))
    outside, has_main, hinted, todo = 0, False, [], [root]
    while todo:
        while todo:
            node = todo.pop()
            inner = [c for c in node.children if id(c) in plain]
            outside += plain[id(node)] - sum(plain[id(c)] for c in inner)
            has_main |= node.tag in MAIN and plain[id(node)] > 0
            todo += [c for c in inner if not c.skip]
            hinted += [c for c in inner if c.skip]
        hinted.sort(key=lambda n: (main[id(n)], plain[id(n)]))
        for k in range(len(hinted) - 1, -1, -1):
            node = hinted[k]
            if plain[id(node)] > outside * (1 if main[id(node)] else 4) and (
                    main[id(node)] or not has_main):
                node.skip = False
                todo.append(hinted.pop(k))
                break


def main_node(root: Node) -> Node:
    """The smallest node around all dense parts of a page, without lists of links beside articles.

    The threshold is the smallest density on the way from the body to the node with the largest sum
    of its children's densities. From the body down, every branch that reaches it gives the node
    with the largest sum in it.
    """
    keep_wrappers(root)
    order = _walk(root)
    parents = {id(c): n for n in order for c in n.children if isinstance(c, Node)}
    for node in reversed(order):
        inner = _inner(node)
        node.chars = sum(c.chars for c in inner) + _own_chars(node)
        node.tags = sum(c.tags + 1 for c in inner)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        else:
            node.link_chars = sum(c.link_chars for c in inner)
            node.link_tags = sum(c.link_tags for c in inner)
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = (node.chars / max(node.link_chars, 1)) * (max(node.tags, 1)
                                                             / max(node.link_tags, 1))
            node.density = (node.chars / max(node.tags, 1) * math.log(max(ratio, math.e))
                            / max(math.log(base), 1.0))
    sums, largest = {}, {}
    for node in reversed(order):
        inner = _inner(node)
        sums[id(node)] = sum(c.density for c in inner) + _own_chars(node)
        largest[id(node)] = max([node, *(largest[id(c)] for c in inner)], key=lambda n: sums[id(n)])
    node = largest[id(root)]
    threshold = node.density
    while node is not root:
        node = parents[id(node)]
        threshold = min(threshold, node.density)
    dense, around, todo = set(), set(), [root]
    while todo:
        node = todo.pop()
        if node.chars and node.density >= threshold and id(node) not in dense:
            best = largest[id(node)]
            dense.add(id(best))
            while best is not root and id(parents[id(best)]) not in around:
                best = parents[id(best)]
                around.add(id(best))
            todo += _inner(node)
    best = root
    while id(best) not in dense and _own_chars(best) < max(threshold, 1):
        inner = [c for c in _inner(best) if id(c) in dense or id(c) in around]
        if len(inner) != 1:
            break
        best = inner[0]
    # A text that is cut in sections goes on in the elements around its largest one.
    while best is not root and best.tag in ("section", "div", "p", "blockquote", "b", "span", "td",
                                            "tr", "tbody", "table", "ul", "ol", "li", "pre"):
        above = parents[id(best)]
        if above.link_chars * 2 > above.chars:
            break
        best = above
    todo = [best]
    while todo:
        node = todo.pop()
        if node.tag in MAIN:
            continue
        inner = _inner(node)
        parts = [c for c in inner if id(c) in dense or id(c) in around]
        todo += parts
        if any(c.tag in MAIN for c in parts):
            for c in inner:
                if c.tag not in INLINE and c.link_tags > 1 and c.link_chars * 2 > c.chars:
                    c.skip = c.tag not in MAIN
    return best


def text_of(node: Node) -> str:
    """Text below a node: blocks in page order, each with single spaces."""
    blocks, line = [], []

    def finish() -> None:
        words = " ".join(html.unescape("".join(line)).split())
        if words:
            blocks.append(words)
        line.clear()

    todo: list = [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            line.append(item)
        elif item is None:
            finish()
        elif not item.skip or item is node:
            if item.tag not in INLINE:
                finish()
                todo.append(None)
            todo += reversed(item.children)
    finish()
    return " ".join(blocks)


def main_text(page: str | None) -> str:
    """The main text of a whole page; empty if it has none."""
    return text_of(main_node(parse(page))) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Main texts of all pages: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A null or empty page
    has an empty text. Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["html"].map(main_text)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": texts.map(len)})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", F.col("html")).mapInPandas(
        run, f"page_id {kind}, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of all pages of ``folder``."""
    return extract_text(read(spark, folder, "pages"))
