"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag names grouped by their rendering and closing rules in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas select textarea".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``names`` holds the tokens from its class, id and role attributes."""

    tag: str
    names: list[str]
    parent: "Element | None"
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A leaf text block. ``element`` is the innermost element that contains all of its text."""

    text: str
    link_characters: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections and overlong numeric references, so handle both as browsers do.
    parser.feed(
        OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
            "<![", "<!"
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [Element("", [], None)]
        self._open = Counter()
        self._texts, self._link_characters = [], 0
        self._holder, self._least_depth = None, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._texts.append(" ")
        elif self._breaks_block(tag):
            self.end_block()
            self._close_implied(tag)
        if tag not in VOID_TAGS:
            parent = self._stack[-1]
            element = Element(
                tag, [], parent, parent.hidden or tag in NON_RENDERED_TAGS
            )
            for name, value in attrs:
                if name in ("class", "id", "role"):
                    element.names += map(
                        str.lower, NAME_TOKEN_PATTERN.findall(value or "")
                    )
                elif (
                    name == "hidden"
                    or name == "style"
                    and HIDDEN_STYLE_PATTERN.search(value or "")
                ):
                    element.hidden = True
            self._stack.append(element)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and self._breaks_block(tag):
            self.end_block()
        while self._open[tag]:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            self._least_depth = min(self._least_depth, len(self._stack))
            if self._breaks_block(closed.tag):
                self.end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._stack[-1].hidden:
            return
        self._texts.append(data)
        if data.isspace():
            return
        if self._open["a"]:
            self._link_characters += len(data)
        if self._holder is None:
            self._least_depth = len(self._stack)
        self._holder = self._stack[self._least_depth - 1]

    def end_block(self) -> None:
        if self._holder is not None and (
            text := " ".join("".join(self._texts).split())
        ):
            self.blocks.append(Block(text, self._link_characters, self._holder))
        self._texts, self._link_characters, self._holder = [], 0, None

    def _breaks_block(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in NON_RENDERED_TAGS
            and not self._stack[-1].hidden
        )

    def _close_implied(self, tag: str) -> None:
        """Close elements whose end tags are optional before this block-level tag."""
        for unclosed_tag in (
            ("p", "head") if tag not in ("meta", "link", "base") else ()
        ):
            self.handle_endtag(unclosed_tag)
        while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._stack[-1].tag)
