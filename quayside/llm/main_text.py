"""Main text of raw HTML pages by composite text density.

Every element gets the density of its text: characters per tag, lowered by the share of them
that are link text. The element whose children have the largest sum of densities lies in the
article; the smallest density on its path to the body is the threshold below which an
element may be page furniture. The text is that of the <article> or <main> around the densest
element or, on pages without them, of all blocks but menus and stray labels below the threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import extended_schema

#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never article text.
FURNITURE = frozenset(
    "script style noscript template head title nav footer aside button select option textarea input label iframe object svg canvas audio video dialog menu".split()
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open <p> ends where one of these starts.
ENDS_PARAGRAPH = BLOCKS - {"br", "body", "html"}
#: Opening one of these closes an open one of the named elements, up to the enclosing list or table.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Parts of class, id, role or aria-label values that name page furniture, and parts that say nothing by themselves.
FURNITURE_NAMES = r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|commentlist|respond|cookies?|consent|disqus|footer|menu|nav|navbar|navigation|newsletter|notices?|outbrain|pager|pagination|popup|modal|promo[^\W_]*|related|recommended|replies|reactions|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|subscription|taboola|toolbar|widgets?|complementary|contentinfo|search)"
PLAIN_NAMES = r"(?:area|articles|bar|block|bottom|box|buttons?|container|form|icons?|inner|left|links?|list|outer|posts?|primary|right|secondary|section|site|stories|top|wrap|wrapper|\d+)"
#: A whole name that means furniture: `related-posts` does, `related-work` and `content-sidebar-wrap` do not.
FURNITURE_NAME = re.compile(rf"(?:{PLAIN_NAMES}[\s_-]+)*{FURNITURE_NAMES}(?:[\s_-]+(?:{FURNITURE_NAMES}|{PLAIN_NAMES}))*", re.I)
#: Names of readers' replies, which may be longer than the article and consist of <article> elements.
REPLIES = re.compile(r"comment|respond|disqus|replies|reactions", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text, however short.
RUNNING_TEXT = HEADINGS | frozenset("blockquote caption dd dt figcaption li p pre td th".split())
#: Characters from which any other block counts as running text.
LONG_TEXT = 80
WHITE = re.compile(r"\s+")


class Element:
    """A DOM element with the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "children", "hidden", "doubtful", "chars", "link_chars", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, hidden: bool) -> None:
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.doubtful = False
        self.children: list[Element | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.total = 0.0


def _is_hidden(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is never article text, whatever it contains."""
    if tag in FURNITURE:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    return any(name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and value and re.search(r"display\s*:\s*none", value)) for name, value in attrs)


def _furniture_name(tag: str, attrs: list[tuple[str, str | None]], parent: Element) -> str:
    """The name that makes an element look like furniture, or an empty string.

    Ids of headings, and of sections within an article, often repeat their title.
    """
    if tag == "form" or (tag == "header" and not _inside(parent, {"article", "main"})):
        return tag
    if tag in ("html", "body", "article", "main"):
        return ""
    for name, value in attrs:
        if value and name in ("class", "id", "role", "aria-label"):
            for word in [value.strip()] if name == "aria-label" else value.split():
                if FURNITURE_NAME.fullmatch(word):
                    title = name == "id" and (tag in HEADINGS or (tag == "section" and not REPLIES.search(word) and _inside(parent, {"article", "main"})))
                    if not title:
                        return word
    return ""


def _inside(element: Element | None, tags: set[str]) -> bool:
    while element is not None:
        if element.tag in tags:
            return True
        element = element.parent
    return False


class _TreeBuilder(HTMLParser):
    """Builds the elements; unclosed and stray tags are mended as browsers do in common cases."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.doubtful: list[Element] = []
        self.replies: set[Element] = set()
        self.mains: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(*CLOSES[tag], outermost=True)
        element = Element(tag, self.open, self.open.hidden or _is_hidden(tag, attrs))
        if not element.hidden and (name := _furniture_name(tag, attrs, self.open)):
            element.doubtful = True
            self.doubtful.append(element)
            if REPLIES.search(name):
                self.replies.add(element)
        if tag == "main" and not element.hidden:
            self.mains.append(element)
        self.open.children.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"article", "main", "body"} - {tag} if tag not in ("body", "html") else set())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def _close(self, tags: set[str], until: set[str] | frozenset[str], outermost: bool = False) -> None:
        """Closes the nearest (or outermost) open element of these tags below the nearest of `until`."""
        at, found = self.open, None
        while at.parent is not None and at.tag not in until and (outermost or found is None):
            found = at if at.tag in tags else found
            at = at.parent
        if found is not None:
            self.open = found.parent


@dataclass
class _Text:
    """Characters outside links below an element, those of them in <article> or <main>, and the doubtful elements there."""

    chars: int = 0
    article_chars: int = 0
    doubtful: list[tuple[Element, bool]] = field(default_factory=list)


def _visible(element: Element, within: bool = False) -> _Text:
    """The text below an element without that of doubtful elements, which come with whether an article holds them."""
    found, stack = _Text(), [(element, within)]
    while stack:
        at, inside = stack.pop()
        inside |= at.tag in ("article", "main")
        for child in at.children:
            if isinstance(child, str):
                n = len(WHITE.sub(" ", child).strip())
                found.chars += n
                found.article_chars += n * inside
            elif child.doubtful:
                found.doubtful.append((child, inside))
            elif not child.hidden and child.tag != "a":
                stack.append((child, inside))
    return found


def _hide_furniture(page: _TreeBuilder) -> None:
    """Hides the elements that are named like furniture, but for those around the article.

    An element stays if it holds <main>; if it holds an <article> and no other is to be seen;
    or if it has more text than the rest of the article, or of a page without one. Replies
    only stay if there is no other text.
    """

    whole: dict[Element, tuple[bool, int]] = {}  # whether there is an article with text, and all characters, without replies
    for element in reversed(page.doubtful):  # inner elements come first
        found = _visible(element)
        inner = [whole[x] for x, _ in found.doubtful if x not in page.replies]
        whole[element] = found.article_chars > 0 or element.tag in ("article", "main") or any(a for a, _ in inner), found.chars + sum(n for _, n in inner)

    for element in page.mains:
        while element is not None:
            element.doubtful = False
            element = element.parent
    now = _visible(page.root)
    while now.doubtful:
        rest = now.article_chars or now.chars
        others = [(*whole[x], x, inside) for x, inside in now.doubtful if x not in page.replies and (inside or not now.article_chars)]
        holds, most, largest, inside = max(others, key=lambda x: x[:2], default=(False, 0, page.root, False))
        if most > rest or (holds and not now.article_chars):
            largest.doubtful = False
            now.doubtful.remove((largest, inside))
            if largest.tag != "a":
                more = _visible(largest, inside)
                now.chars += more.chars
                now.article_chars += more.article_chars
                now.doubtful += more.doubtful
        elif not now.chars and any(x in page.replies for x, _ in now.doubtful):
            for x, _ in now.doubtful:
                x.doubtful = x not in page.replies
            now = _visible(page.root)
        else:
            break
    for element in page.doubtful:
        element.hidden |= element.doubtful


def _measure(root: Element) -> list[Element]:
    """Counts characters and tags bottom-up and sets densities; returns elements in page order."""
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(c for c in reversed(element.children) if isinstance(c, Element) and not c.hidden)
    for element in reversed(order):
        own = sum(len(WHITE.sub(" ", c).strip()) for c in element.children if isinstance(c, str))
        element.chars += own
        element.link_chars = element.chars if element.tag == "a" else element.link_chars
        if element.parent is not None:
            up = element.parent
            up.chars += element.chars
            up.link_chars += element.link_chars
            up.tags += element.tags + 1
            up.link_tags += element.link_tags + (element.tag == "a")
    body = next((e for e in order if e.tag == "body"), root)
    share = body.link_chars / max(body.chars, 1)
    for element in order:
        chars, links = element.chars, element.link_chars
        if chars:
            base = 1 + math.log(chars / max(chars - links, 1) * links + share * chars + math.e)
            ratio = chars / max(links, 1) * max(element.tags, 1) / max(element.link_tags, 1)
            element.density = chars / max(element.tags, 1) * math.log(1 + ratio) / math.log(base)
        if element.parent is not None:
            element.parent.total += element.density
    return order


def _read(element: Element) -> str:
    """The visible text below an element: blocks in page order, joined by one space."""
    parts: list[str] = []
    stack: list[Element | str] = [element]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            parts.append(at)
        elif not at.hidden:
            if at.tag in BLOCKS:
                parts.append(" ")
                stack.append(" ")
            stack.extend(reversed(at.children))
    return WHITE.sub(" ", "".join(parts)).strip()


def _hide_sparse(path: list[Element], threshold: float) -> None:
    """Takes menus and stray labels out of the page around the densest element, path[0].

    A block below the threshold loses its own text if nearly all of it is links or, outside the
    densest element, if it is short and no running text. The page's title stays, and so do
    headings and paragraphs of the densest element. Blocks inside are judged by themselves.
    """
    on_path = set(path)
    stack = [(path[-1], False, False)]
    while stack:
        element, dense, linked = stack.pop()
        dense |= element is path[0]
        linked |= element.tag == "a"
        if element.tag in BLOCKS and element not in on_path and element.density < threshold:
            title = element.tag == "h1" or (dense and (element.tag == "p" or element.tag in HEADINGS))
            links = (linked or 10 * element.link_chars >= 9 * element.chars) and not title
            if links or not (dense or element.tag in RUNNING_TEXT or element.chars >= LONG_TEXT):
                element.children = [c for c in element.children if isinstance(c, Element) and _has_blocks(c)]
        stack.extend((c, dense, linked) for c in element.children if isinstance(c, Element) and not c.hidden)


def _has_blocks(element: Element) -> bool:
    stack = [element]
    while stack:
        at = stack.pop()
        if at.tag in BLOCKS and at.tag != "br":
            return True
        stack.extend(c for c in at.children if isinstance(c, Element))
    return False


def main_text(html: str) -> str:
    """The article of a page; empty if the page has no text besides furniture."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _hide_furniture(builder)
    order = _measure(builder.root)
    best = max(order, key=lambda e: e.total)
    if best.total <= 0:
        return _read(builder.root)
    path = [best]
    while path[-1].parent is not None and path[-1].tag != "body":
        path.append(path[-1].parent)
    named = [e for e in path if e.tag in ("article", "main")]
    if named:
        return _read(named[-1])
    _hide_sparse(path, min(e.density for e in path))
    return _read(path[-1])


def extract_main_text(pages: DataFrame, keys: list[str], html: str = "html") -> DataFrame:
    """The `keys` columns of every page and `text`, its main text; empty for NULL or empty HTML."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) if page.is_valid else "" for page in batch.column("page_html")]
            names = [n for n in batch.schema.names if n != "page_html"]
            yield pa.record_batch([*(batch.column(n) for n in names), pa.array(texts, pa.string())], names=[*names, "text"])

    rows = pages.select(*[F.col(k) for k in keys], F.col(html).alias("page_html"))
    return rows.mapInArrow(extract, extended_schema(rows, ["page_html"], "text string"))
