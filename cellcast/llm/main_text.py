"""The main text of web pages, found by scoring the element tree.

Each paragraph earns points for its length and its commas and passes them to its ancestors, less to
farther ones. An element's points are discounted by the share of its text that is link text. The
best container is kept, or all of the article or main element that it lies in, together with siblings
that score well beside it and their headings. Menus, page headers and
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellcast.llm.tables import read_table
from cellcast.llm.text import text_slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
CLASSES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
MAY_HIDE = re.compile(r"hidden|display\s*:\s*none", re.I)
ASIDE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|sidebar|menu|nav\w*|breadcrumbs?|pagination|share|sharing|social|related|recommended|footer|"
    r"masthead|toolbar|widget|login|search)"
)
ASIDE_NAME = re.compile(ASIDE, re.I)
ASIDE_PART = re.compile(rf"{ASIDE}[_-].*|.*[_-]{ASIDE}", re.I)
#: Names such as has-sidebar say what a container holds, not what it is.
HOLDS = re.compile(r"(?:^|.*[_-])(?:has|with|without|no|show|hide|is)[_-]", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg math select object canvas audio video".split())
SKIPPED = RAW | frozenset("head nav footer aside form button dialog menu".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element of the key is closed by the start of any of its values.
CLOSED_BY = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
REACH = 5  # ancestors that a paragraph's points reach


class Node:
    __slots__ = ("tag", "parent", "children", "skipped", "aside", "link", "chars", "link_chars", "points")

    def __init__(self, tag: str, parent: Node | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.aside = ""
        self.children: list[Node | str] = []
        self.link = tag == "a" or parent is not None and parent.link
        self.chars = self.link_chars = 0
        self.points = 0.0


@lru_cache(10_000)
def aside(marks: str) -> str:
    """Whether class names call an element page furniture: by a whole ``name``, by ``part`` of one, or not at all."""
    names = marks.replace('"', " ").replace("'", " ").split()
    if any(ASIDE_NAME.fullmatch(name) for name in names):
        return "name"
    return "part" if any(ASIDE_PART.fullmatch(name) and not HOLDS.match(name) for name in names) else ""


def is_hidden(attributes: str) -> bool:
    """Whether an element is hidden by its own attributes; the same words in a title or class name don't count."""
    if not MAY_HIDE.search(attributes):
        return False
    own = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    return "hidden" in own or own.get("aria-hidden") == "true" or "display:none" in "".join(own.get("style", "").split())


def skip_asides(nodes: list[Node]) -> None:
    """Skip elements that are furniture by their class names, unless the page's content lies in them.

    That is so if they hold the main element, every article or all text outside links; where only
    part of a name matches, most of that text is enough. ``nodes`` are in page order.
    """
    if not any(node.aside for node in nodes):
        return
    held = {id(node): [0, 0, 0] for node in nodes}  # main elements, articles, characters outside links
    for node in reversed(nodes):
        own = held[id(node)]
        if node.skipped:
            continue
        own[0] += node.tag == "main"
        own[1] += node.tag == "article"
        if not node.link:
            own[2] += sum(len(child.strip()) for child in node.children if isinstance(child, str))
        if node.parent is not None:
            above = held[id(node.parent)]
            for k in range(3):
                above[k] += own[k]
    _, articles, chars = held[id(nodes[0])]
    for node in nodes:
        if node.aside:
            mains, own_articles, own_chars = held[id(node)]
            content = mains or own_articles and own_articles == articles
            content = content or own_chars and (own_chars == chars or node.aside == "part" and 2 * own_chars > chars)
            node.skipped = node.skipped or not content


def parse(html: str) -> Node:
    """An element tree that forgives unclosed and stray tags; text stays raw."""
    root = at = Node("html", None, False)
    nodes = [root]
    position, size = 0, len(html)
    while position < size:
        tag = TAG.search(html, position)
        if not tag:
            at.children.append(html[position:])
            break
        if tag.start() > position:
            at.children.append(html[position : tag.start()])
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if tag[1]:
            open_node = at
            while open_node is not root and open_node.tag != name:
                open_node = open_node.parent
            if open_node is not root:
                at = open_node.parent
            continue
        if name in BLOCK or name in CLOSED_BY:
            while at is not root and name in CLOSED_BY.get(at.tag, ()):
                at = at.parent
            inline = at
            while inline is not root and inline.tag not in BLOCK:  # a paragraph with an unclosed <b> ends as well
                inline = inline.parent
            if inline.tag == "p" and name in BLOCK:
                at = inline.parent
        marks = " ".join(CLASSES.findall(tag[3]))
        skipped = at.skipped or name in SKIPPED or is_hidden(tag[3])
        skipped = skipped or name == "header" and not inside(at, ("article", "main"))
        node = Node(name, at, skipped)
        node.aside = aside(marks) if marks else ""
        nodes.append(node)
        at.children.append(node)
        if name in RAW and not tag[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, position)
            position = end.end() if end else size
        elif name not in VOID and not tag[3].endswith("/"):
            at = node
    skip_asides(nodes)
    return root


def inside(node: Node | None, tags: tuple[str, ...]) -> bool:
    while node is not None:
        if node.tag in tags:
            return True
        node = node.parent
    return False


def walk(top: Node) -> Iterator[tuple[Node, str | None]]:
    """Everything below ``top`` in page order: (element, None) at its start and end, (element, text) between."""
    stack: list[tuple[Node, int]] = [(top, 0)]
    while stack:
        node, k = stack.pop()
        if k == 0:
            yield node, None
        while k < len(node.children) and isinstance(node.children[k], str):
            yield node, node.children[k]
            k += 1
        if k < len(node.children):
            stack.append((node, k + 1))
            child = node.children[k]
            if not child.skipped:
                stack.append((child, 0))
        else:
            yield node, None


def blocks(top: Node) -> Iterator[tuple[Node, str, int]]:
    """Text of each block below ``top`` with white space made single, its element and its link characters."""
    parts: list[str] = []
    links, owner = 0, top
    for node, text in walk(top):
        if text is not None:
            if not parts:
                owner = node
            text = unescape(text)
            parts.append(text)
            links += len(text.strip()) if node.link else 0
        elif node.tag in BLOCK or node is top:
            if line := " ".join("".join(parts).split()):
                yield owner, line, links
            parts, links = [], 0
        elif node.tag == "br":
            parts.append(" ")
    if line := " ".join("".join(parts).split()):
        yield owner, line, links


def siblings(best: Node, scored: dict[int, Node]) -> list[Node]:
    """The elements beside ``best`` and itself; text and inline elements between them are held by elements without a tag."""
    units: list[Node] = []
    for child in best.parent.children:
        if isinstance(child, Node) and (child.tag in BLOCK or child.skipped or id(child) in scored):
            units.append(child)
            continue
        if not units or units[-1].tag:
            units.append(Node("", best.parent, False))
        units[-1].children.append(child)
    return [unit for unit in units if unit.tag or any(line for _, line, _ in blocks(unit))]


def main_text(html: str | None) -> str:
    """The best container's text, one line a block; empty if the page has none."""
    root = parse(html or "")
    scored: dict[int, Node] = {}
    for owner, line, links in blocks(root):
        while owner.tag not in BLOCK and owner.parent is not None:
            owner = owner.parent
        points, node = 1 + line.count(",") + len(line) / 100, owner
        if node.tag in ("p", "li", "pre", "td", "blockquote", *HEADINGS, "dd", "dt") and node.parent is not None:
            node = node.parent
        for distance in range(1, REACH + 1):
            node.points += points / distance
            node.chars += len(line)
            node.link_chars += links
            scored[id(node)] = node
            if node.parent is None:
                break
            node = node.parent
    value = {key: node.points * (1 - node.link_chars / max(1, node.chars)) * (1.5 if node.tag in ("article", "main") else 1) for key, node in scored.items()}
    if not value:
        return ""
    best = scored[max(value, key=value.__getitem__)]
    # Parts of one article can stand side by side, or lists and quotes within it can have won.
    while best.parent is not None and best.tag in ("ul", "ol", "dl", "blockquote", "table", "tbody", "tr", "figure"):
        best = best.parent
    least, node = value.get(id(best), 0) / 5, best
    while node is not None:  # a headline or a short section of an article scores little, but belongs to it
        best = node if node.tag in ("article", "main") else best
        node = node.parent
    kept = [best]
    if best.parent is not None:
        whole, units = best.tag in ("article", "main"), siblings(best, scored)
        keeps = [False] * len(units)
        follows = False  # a heading stays with what it stands above
        for k in range(len(units) - 1, -1, -1):
            child = units[k]
            if child.tag and not child.skipped and child.tag not in VOID:
                if child.tag not in HEADINGS:
                    follows = child is best or value.get(id(child), 0) > least or child.tag == "p" and not whole
                keeps[k] = follows or child is best
        first, last = keeps.index(True), len(keeps) - 1 - keeps[::-1].index(True)
        # Loose text belongs to what stands around it; at the ends only within a container of its own.
        reach = 0 if best.parent.parent is None or whole else 1
        kept = [child for k, child in enumerate(units) if keeps[k] or not child.tag and first - reach <= k <= last + reach]
    return "\n".join(line for node in kept for _, line, _ in blocks(node))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; null or empty html gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
