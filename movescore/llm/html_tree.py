"""Parse an HTML page into elements with subtree hashes and blocks of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

import xxhash

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre summary td th tr".split()
)
CONTAINER_TAGS = set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html main "
    "menu nav ol section table tbody tfoot thead ul".split()
)
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS

# Elements with optional end tags that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Unterminated markup extends to the end of the page, as in a browser. This also keeps parsing time linear.
MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<code>script|style) (?=[\s/>]) (?![^>]*/>) .*? (?:</(?P=code)(?=[\s/>])[^>]*|\Z)
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)
           | !(?=--) .*? (?:--!?(?=>)|\Z)
           | [!?/][^>]*+
        ) (?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "|".join([*NAMING_ATTRIBUTES, "hidden", "style"]), re.IGNORECASE
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Character references with thousands of digits exceed Python's integer string conversion limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and its subtree statistics. `names` holds the words in its class, id, role and itemprop."""

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    visible: bool = True
    characters: int = 0
    linked_characters: int = 0
    title_characters: int = 0
    has_blocks: bool = False
    digest: int = 0
    content: list[str] = field(default_factory=list, repr=False)

    @property
    def prose(self) -> int:
        """The number of visible characters outside links."""
        return self.characters - self.linked_characters


class Page:
    """A parsed page. `elements` are in document order, so parents come first. Malformed markup is parsed best-effort.

    A subtree's digest covers its tags and visible text, ignoring attributes and the amount of whitespace.
    """

    def __init__(self, html: str):
        root = Element("", None)
        self.elements = [root]
        self._runs: list[tuple[Element, str | None]] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = defaultdict(int)
        self._read(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        while len(self._open) > 1:
            self._end_innermost()

    def subtrees(self) -> set[tuple[int, bool]]:
        """Return `(digest, is_container)` for each block element with visible text."""
        blocks = (
            element
            for element in self.elements
            if element.characters and element.tag in BLOCK_TAGS
        )
        return {(block.digest, block.tag in CONTAINER_TAGS) for block in blocks}

    def text(self, selected_elements: Container[Element]) -> str:
        """Return the text directly inside the selected elements, one line per block, with whitespace normalized."""
        blocks = [[]]
        for element, run in self._runs:
            if run is None:
                blocks.append([])
            elif element in selected_elements:
                blocks[-1].append(run)
        return "\n".join(
            filter(
                None,
                (_normalize_whitespace("".join(block)) for block in blocks if block),
            )
        )

    def _read(self, html: str) -> None:
        offset = 0
        for markup in MARKUP_PATTERN.finditer(html):
            if text := html[offset : markup.start()]:
                self._add_text(text)
            offset = markup.end()
            _, slash, tag, attributes = markup.groups()
            if tag and not slash:
                self._start(tag.lower(), attributes)
            if slash or attributes and _is_self_closing(attributes):
                self._end(tag.lower())
        self._add_text(html[offset:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
            self._runs.append((self._open[-1], None))
        if tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(
            tag, parent, visible=parent.visible and tag not in INVISIBLE_TAGS
        )
        if attributes and RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
            parsed_attrs = {
                name.lower(): unescape(value)
                for name, value in ATTRIBUTE_PATTERN.findall(attributes)
            }
            name_text = " ".join(
                parsed_attrs.get(name, "") for name in NAMING_ATTRIBUTES
            )
            element.names = frozenset(
                map(str.lower, NAME_WORD_PATTERN.findall(name_text))
            )
            if "hidden" in parsed_attrs or HIDDEN_STYLE_PATTERN.search(
                parsed_attrs.get("style", "")
            ):
                element.visible = False
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS or tag in INVISIBLE_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._runs.append((self._open[-1], None))
        if self._open_tags[tag] and (
            tag in BLOCK_TAGS
            or tag in INVISIBLE_TAGS
            or self._open[-1] is not self._open_blocks[-1]
        ):
            while self._end_innermost().tag != tag:
                pass

    def _add_text(self, escaped_text: str) -> None:
        element = self._open[-1]
        if element.visible:
            text = unescape(escaped_text)
            self._runs.append((element, text))
            if normalized := _normalize_whitespace(text):
                element.content.append(normalized)
                element.characters += len(normalized)
                element.linked_characters += (
                    len(normalized) if self._open_tags["a"] else 0
                )

    def _end_innermost(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._open_blocks[-1] is element:
            self._open_blocks.pop()
        if element.characters:
            element.digest = hash_text("\0".join([element.tag, *element.content]))
            if element.tag == "h1":
                element.title_characters = element.characters
            parent = element.parent
            parent.content.append(str(element.digest))
            parent.characters += element.characters
            parent.linked_characters += element.linked_characters
            parent.title_characters += element.title_characters
            parent.has_blocks |= element.has_blocks or element.tag in BLOCK_TAGS
        element.content.clear()
        return element


def hash_text(text: str) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _is_self_closing(attributes: str) -> bool:
    """Check whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and ATTRIBUTE_PATTERN.sub(" ", attributes).endswith(
        "/"
    )


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. Space is the only printable whitespace, so most texts can skip the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
