"""Parse a web page into a tree of layout elements, with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT, HEADLINE = "text", "h1"
# Text in elements nested deeper than this is attached to the nearest ancestor within the limit.
_MAX_DEPTH = 100

# HTML elements grouped by their role in text extraction.
_NON_CONTENT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_BREAK_TAGS = {"br", "hr"}
_PARAGRAPH_TAGS = {
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "pre",
    "dt",
    "dd",
    "caption",
    "figcaption",
}
_CONTAINER_TAGS = set(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header li main menu nav ol section summary table td th tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Node:
    """A layout element with ``children``, or a block of ``text``."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    furniture: bool = False

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def blocks(self) -> list[Node]:
        """Return the text blocks in this subtree in document order."""
        return [node for node in self.walk() if node.text]


def parse_page(html: str) -> tuple[Node, str]:
    """Parse possibly malformed HTML into a tree and title, dropping elements marked as boilerplate."""
    builder, title, pos = _TreeBuilder(), "", 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if tag in _BREAK_TAGS:
            builder.end_block()
        elif closing:
            builder.close(tag)
        elif tag in _NON_CONTENT_TAGS:
            end = re.compile(rf"</{tag}\b|\Z", re.I).search(html, pos).start()
            if tag == "title" and not title:
                title = " ".join(unescape(html[pos:end]).split())
            pos = pos if _SELF_CLOSING_PATTERN.search(attributes) else end
        elif tag and tag not in _VOID_TAGS:
            builder.open(tag, attributes.lower())
    builder.add_text(html[pos:])
    builder.end_block()
    _prune(builder.root, sum(len(block.text) for block in builder.root.blocks()))
    return builder.root, title


def _prune(node: Node, page_chars: int) -> None:
    """Drop boilerplate and empty elements, and replace each paragraph with its children."""
    retained = []
    for child in node.children:
        if child.furniture and not _wraps_article(child, page_chars):
            continue
        _prune(child, page_chars)
        if child.tag in _PARAGRAPH_TAGS and not child.text:
            retained.extend(child.children)
        elif child.text or child.children:
            retained.append(child)
    node.children = retained


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether ``node`` wraps the article, as forms and ``has-sidebar`` elements often do."""
    tags = {descendant.tag for descendant in node.walk()}
    body_chars = sum(len(block.text) for block in node.blocks() if block.tag == TEXT)
    can_wrap = node.tag == "form" or node.tag not in _BOILERPLATE_TAGS
    return "main" in tags or (
        can_wrap and HEADLINE in tags and 2 * body_chars > page_chars
    )


class _TreeBuilder:
    """Builds the tree as a browser would, ignoring unmatched end tags and inferring missing ones."""

    def __init__(self) -> None:
        self.root = Node("body")
        # Stack of open elements: (tag, node that receives its text, whether the text is visible).
        self._open: list[tuple[str, Node, bool]] = [("", self.root, True)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw: str) -> None:
        if raw and self._open[-1][2]:
            self._parts.append(unescape(raw))
            self._link_chars += len(self._parts[-1].strip()) if self._n_open["a"] else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._open[-1][1]
            tag = HEADLINE if parent.tag == HEADLINE else TEXT
            names = parent.names if parent.tag in _PARAGRAPH_TAGS else frozenset()
            parent.children.append(
                Node(tag, names, [], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        attr_map = dict(_ATTRIBUTE_PATTERN.findall(attributes))
        labels = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        names = frozenset(re.findall(r"\b[a-z]+\b", labels.replace("_", " ")))
        markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
        is_boilerplate = bool(
            markers - {"header"} if self._n_open["article"] else markers
        )
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
            _, node, is_visible = self._open[-1]
            if len(self._open) < _MAX_DEPTH:
                node.children.append(Node(tag, names, furniture=is_boilerplate))
                node = node.children[-1]
            self._push(tag, node, is_visible and not is_hidden)
        elif _SELF_CLOSING_PATTERN.search(attributes):
            return
        elif is_hidden or is_boilerplate or "href" in attr_map or self._n_open[tag]:
            _, node, is_visible = self._open[-1]
            self._push(tag, node, is_visible and not is_hidden and not is_boilerplate)

    def close(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.end_block()
        while self._n_open[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _push(self, tag: str, node: Node, is_visible: bool) -> None:
        self._open.append((tag, node, is_visible))
        self._n_open[tag] += 1
