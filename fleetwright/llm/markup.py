"""Parse possibly malformed HTML into a well-formed tree of block elements and text nodes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block elements start a new text block. Void elements have no content or end tag.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open blocks implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar sponsor
    sponsored subscribe""".split()
)
# An element with one of these markers is a layout container, not boilerplate, if it contains an h1.
_LAYOUT_CONTAINER_NAMES = frozenset({"form", "sidebar", "ads"})
# Modifier classes such as "has-comments" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|is|no|with|without|tag|category)[-_]\S*")

# Deeper elements are flattened into their ancestor at this depth, preserving their text.
_MAX_DEPTH = 48

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long numeric character references: int() rejects thousands of digits, and eight digits
# already exceed the largest Unicode code point.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class PageNode:
    """A block element with its ``children``, or a single block of ``text``.

    Attributes:
        label: Key used to align pages: the tag and its first class, or ``#text``.
        chrome: The tag or keyword that marks the element as boilerplate, if any.
        holds_article: Whether the element is, or contains, an ``article`` or ``main`` element.
    """

    tag: str
    label: str
    children: list[PageNode] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    chrome: str = ""
    holds_article: bool = False


def parse_page(source: str) -> PageNode:
    """Parse HTML into a tree of blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and hidden inline elements are dropped, and other inline tags are
    unwrapped. Missing end tags are inferred, and unmatched ones are ignored.
    """
    parser = _PageParser()
    tokens = _MARKUP.split(source)
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6))
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.root


class _PageParser:
    """Tree builder that tracks open elements as a stack of (tag, block tag, text target node)."""

    def __init__(self):
        self.root = PageNode("body", "body")
        self.stack: list[tuple[str, str, PageNode | None]] = [("", "", self.root)]
        self.open_tags: Counter[str] = Counter()
        self.texts: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if self.stack[-1][2] is not None:
            if "&" in text:
                text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
            self.texts.append(text)
            if self.open_tags.get("a"):
                self.link_chars += len(text)

    def end_block(self) -> None:
        node = self.stack[-1][2]
        if self.texts and node is not None:
            if text := " ".join("".join(self.texts).split()):
                node.children.append(
                    PageNode(TEXT, TEXT, [], text, min(self.link_chars, len(text)))
                )
            self.texts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._is_ended_by(tag):
                self._pop()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, block_tag, node = self.stack[-1]
        label, chrome = _classify(tag, attributes)
        if tag in _BLOCK_TAGS:
            block_tag = tag
            node = node and self._begin_block(node, PageNode(tag, label, chrome=chrome))
        elif chrome:
            node = None
        self.stack.append((tag, block_tag, node))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif (
            self.stack[-1][0] in _BLOCK_TAGS
            and self.stack[-1][2] is not None
            and tag != "a"
        ):
            return
        while self.open_tags.get(tag) and self._pop() != tag:
            pass

    def _is_ended_by(self, tag: str) -> bool:
        block_tag = self.stack[-1][1]
        return (
            block_tag == "p"
            or block_tag in HEADINGS
            or block_tag in _IMPLICIT_CLOSE_RULES.get(tag, ())
        )

    def _pop(self) -> str:
        if self.stack[-1][0] in _BLOCK_TAGS:
            self.end_block()
        tag = self.stack.pop()[0]
        self.open_tags[tag] -= 1
        return tag

    def _begin_block(self, parent: PageNode, node: PageNode) -> PageNode | None:
        if len(self.stack) > _MAX_DEPTH:
            return None if node.chrome else parent
        if node.chrome == "header" and self.open_tags.get("article"):
            node.chrome = ""
        if node.tag in ("article", "main", "h1"):
            for ancestor in [node, *(entry[2] for entry in self.stack)]:
                ancestor.holds_article |= node.tag != "h1"
                if (
                    node.tag == "main"
                    or node.tag == "h1"
                    and ancestor.chrome in _LAYOUT_CONTAINER_NAMES
                ):
                    ancestor.chrome = ""
        parent.children.append(node)
        return node


def _classify(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's label and its boilerplate marker, which is empty if there is none."""
    chrome = tag if tag in _BOILERPLATE_TAGS else ""
    if not attributes:
        return tag, chrome
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "")
    role = attrs.get("role", "")
    if "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")):
        chrome = "hidden"
    elif not chrome and tag not in HEADINGS:
        words = _NAME_WORD.findall(
            _MODIFIER_CLASS.sub("", f"{classes} {element_id} {role}")
        )
        chrome = min(
            _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words)), default=""
        )
    names = classes.split() or (element_id.split() if tag == "div" else [])
    return (
        ".".join([tag, *["-".join(_NAME_WORD.findall(name)) for name in names[:1]]]),
        chrome,
    )
