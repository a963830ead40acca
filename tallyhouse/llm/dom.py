"""Parse an HTML page into a simplified DOM tree of block elements and text nodes."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# In a labelled page, this attribute ("true" or "false") marks whether an element's text is content.
LABEL_ATTRIBUTE = "data-main-text"

# HTML void elements, elements whose content is not rendered as text, and inline elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var".split()
)

# Maps elements with optional end tags to the start tags that close them. Any block closes a `p`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_TEXT = "#text"

# Semantic tags, grouped into categories with similar meaning.
TAG_KINDS = {
    "text": _TEXT,
    "page": "#root html body",
    "article": "article main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset label legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot caption tr td th",
    "other": "",
}
_SEMANTIC_TAGS = frozenset(" ".join(TAG_KINDS.values()).split())

# Keywords in a class, id or role attribute that usually indicate main content or boilerplate.
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip "
    "header masthead banner logo footer foot contentinfo copyright legal disclaimer "
    "sidebar side aside rail widget complementary related recommended popular trending teaser "
    "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall "
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo "
    "form newsletter subscribe signup login search share sharing social tags meta byline "
    "comment comments reply replies respond responses discussion disqus feedback".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element or a text node between blocks. Character counts include all descendants."""

    tag: str
    parent: int
    named_content: bool = False
    named_furniture: bool = False
    is_content: bool = False
    text: str = ""
    characters: int = 0
    linked: int = 0


@dataclass(frozen=True)
class Page:
    """The nodes of a page that contain text, in document order."""

    nodes: list[Node]

    @classmethod
    def parse(cls, html: str | None) -> "Page":
        """Parse any string as HTML, tolerating malformed markup."""
        builder = _TreeBuilder()
        builder.feed(html or "")
        builder.finish()
        nodes = builder.nodes
        for node in reversed(nodes[1:]):
            parent = nodes[node.parent]
            parent.characters += node.characters
            parent.linked += node.linked
            parent.is_content |= node.is_content

        # Prune empty elements and non-semantic elements that only wrap another element.
        wrappers = {
            node.parent
            for node in nodes[1:]
            if node.tag != _TEXT and node.characters == nodes[node.parent].characters
        }
        retained_nodes, index_map = [], {-1: -1}
        for index, node in enumerate(nodes):
            is_semantic = (
                node.tag in _SEMANTIC_TAGS or node.named_content or node.named_furniture
            )
            index_map[index] = node.parent = index_map[node.parent]
            if not index or (
                node.characters and (is_semantic or index not in wrappers)
            ):
                index_map[index] = len(retained_nodes)
                retained_nodes.append(node)
        return cls(retained_nodes)

    def labels(self) -> np.ndarray:
        """Return whether each node is or contains text that `LABEL_ATTRIBUTE` marks as content."""
        return np.array([node.is_content for node in self.nodes])


@lru_cache(maxsize=4096)
def _get_content_hints(names: str) -> tuple[bool, bool]:
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    return bool(words & _CONTENT_WORDS), bool(words & _BOILERPLATE_WORDS)


class _TreeBuilder(HTMLParser):
    """An HTML parser that builds the node list, closing open elements much as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#root", -1)]
        self._open = [(0, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

    def finish(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        self.close()
        self._end_text()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag == "head":
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = dict(attrs)
        hints = _get_content_hints(
            " ".join([attributes.get(name) or "" for name in ("class", "id", "role")])
        )
        style = attributes.get("style") or ""
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(style)
        )
        self._in_link |= tag == "a" and "href" in attributes
        if tag in _INLINE_TAGS and not (
            hints[1] or is_hidden or LABEL_ATTRIBUTE in attributes
        ):
            return
        if tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            self._end_implied(tag)
        parent, is_parent_hidden, is_content = self._open[-1]
        if not (is_hidden or is_parent_hidden):
            self._end_text()
        if LABEL_ATTRIBUTE in attributes:
            is_content = attributes[LABEL_ATTRIBUTE] == "true"
        self._open.append(
            (len(self.nodes), bool(is_hidden or is_parent_hidden), is_content)
        )
        self._open_tags[tag] += 1
        self.nodes.append(Node(tag, parent, *hints))

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1]:
            self._pieces.append(data)
            self._linked += len(data) if self._in_link else 0

    def _end_implied(self, tag: str) -> None:
        while (
            current_tag := self.nodes[self._open[-1][0]].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(current_tag, ()):
            self._pop()

    def _pop(self) -> str:
        index, is_hidden, _ = self._open[-1]
        if not is_hidden:
            self._end_text()
            self._in_link = False
        self._open.pop()
        self._open_tags[self.nodes[index].tag] -= 1
        return self.nodes[index].tag

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent, _, is_content = next(
                entry for entry in reversed(self._open) if not entry[1]
            )
            link_chars = min(self._linked, len(text))
            counts = {"characters": len(text), "linked": link_chars}
            self.nodes.append(
                Node(_TEXT, parent, is_content=is_content, text=text, **counts)
            )
        self._pieces, self._linked = [], 0
