"""Parse possibly malformed HTML into a tree of blocks whose leaves hold the visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard that are relevant to text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
# Open blocks that each start tag implicitly closes. Any block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(HEADINGS, {"p", *HEADINGS}),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
TEXT_RUN = "#text"

# Some versions of Python's built-in parser fail or take quadratic time on malformed HTML.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+|/\Z)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numbers this large are invalid code points, and thousands of digits exceed Python's int() limit.
_LONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Block:
    """A block element, or a text run between block elements. Only leaf blocks have text."""

    tag: str
    parent: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    inline_tags: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    block_level: int
    is_hidden: bool
    is_link: bool


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


class _TreeBuilder:
    def __init__(self):
        self.blocks = [Block("body", 0)]
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._open = Counter()
        self._run = []
        self._link_chars = 0
        self._inline_tags = 0

    def end_run(self, ends_block: bool = False) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            container_idx = self._stack[-1].block
            if not (ends_block and container_idx == len(self.blocks) - 1):
                self.blocks.append(Block(TEXT_RUN, container_idx))
            block = self.blocks[-1]
            block.text, block.inline_tags = text, self._inline_tags
            block.link_chars = min(self._link_chars, len(text))
        self._run, self._link_chars, self._inline_tags = [], 0, 0

    def _pop(self) -> str:
        if (
            self._stack[-1].block_level == len(self._stack) - 1
            and not self._stack[-1].is_hidden
        ):
            self.end_run(ends_block=True)
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        while self._stack[
            level := self._stack[-1].block_level
        ].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            if self._stack[-1].is_hidden and not self._stack[level].is_hidden:
                break
            while len(self._stack) > level:
                self._pop()
        parent = self._stack[-1]
        block_idx = parent.block
        is_hidden = parent.is_hidden or _is_hidden(attributes)
        if not is_hidden:
            self.end_run()
            names = [
                attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
            ]
            block_idx = len(self.blocks)
            self.blocks.append(Block(tag, parent.block, " ".join(names)))
        self._stack.append(
            _OpenElement(tag, block_idx, len(self._stack), is_hidden, parent.is_link)
        )
        self._open[tag] += 1

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        self._inline_tags += 1
        parent = self._stack[-1]
        is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        # Formatting-only tags are not tracked, so leaving them unclosed is harmless.
        if (
            (is_hidden or tag == "a")
            and tag not in _VOID_TAGS
            and "/" not in attributes
        ):
            is_link = parent.is_link or tag == "a"
            self._stack.append(
                _OpenElement(tag, parent.block, parent.block_level, is_hidden, is_link)
            )
            self._open[tag] += 1

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr") and not self._stack[-1].is_hidden:
            self.end_run()
        elif tag not in ("html", "body"):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.is_hidden:
            self._run.append(unescape(_LONG_REFERENCE.sub("\ufffd", text)))
            self._link_chars += len(text) if element.is_link else 0


def parse_blocks(html: str) -> list[Block]:
    """Parse HTML into blocks in document order, parents before children. Block 0 is the root.

    Character references are decoded and whitespace is collapsed. ``<br>`` ends a text run.
    Scripts, styles, form controls, comments and hidden elements are dropped.
    """
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    for match in _MARKUP.finditer(html):
        builder.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            attributes = _ATTRIBUTE.findall(match["attributes"])
            builder.start(
                match["tag"].lower(),
                {name.lower(): value for name, value in attributes},
            )
    builder.add_text(html[position:])
    builder.end_run(ends_block=True)
    return builder.blocks
