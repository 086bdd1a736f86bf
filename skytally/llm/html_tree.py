"""Lenient, browser-style HTML parsing into a tree of block elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"

# Elements that start a new text block. So do custom elements, whose names contain a hyphen.
BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Void elements and top-level document structure tags.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_BLOCKS = frozenset(BLOCK_TAGS)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?",
    re.DOTALL,
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_ANCHOR_ATTRIBUTES = ("id", "name")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    """Nodes in document order, root first. ``names`` holds each element's classes, #id and role."""

    title: str = ""
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["body"])
    names: list[str] = field(default_factory=lambda: [""])
    texts: list[str] = field(default_factory=lambda: [""])
    link_lengths: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_length: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_lengths.append(link_length)
        return len(self.tags) - 1


def parse_page(html: str) -> Page:
    """Parse any string as an HTML page, in linear time and memory."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None or (tag := tag.lower()) in _SKIPPED_TAGS:
            continue
        if tag in ("br", "hr"):
            builder.end_block()
        elif closing_slash:
            builder.end_tag(tag)
        elif tag not in _RAW_ENDS:
            builder.start_tag(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = _RAW_ENDS[tag].search(html, position)
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(
                    _decode_entities(html[position : end_match.start()]).split()
                )
            position = end_match.end()
    builder.text(html[position:])
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    """An element on the parser stack. ``node`` is the block element that its text belongs to."""

    tag: str
    node: int
    inline_names: str
    is_link: bool
    is_hidden: bool


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [_OpenElement("body", 0, "", False, False)]
        self._places = defaultdict(list)
        self._pieces = []
        self._names = set()
        self._linked = 0

    def text(self, text: str) -> None:
        current = self._open[-1]
        if not current.is_hidden:
            self._pieces.append(text := _decode_entities(text))
            if not text.isspace():
                self._names.add(current.inline_names)
            if current.is_link:
                self._linked += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCKS or "-" in tag
        if not is_block and tag != "a" and attributes.endswith("/"):
            return
        if is_block:
            self.end_block()
            for tag_to_close in _IMPLIED_ENDS.get(tag, ("p",)):
                if self.page.tags[self._open[-1].node] == tag_to_close:
                    self._close(tag_to_close)
        _, node, outer_names, is_link, is_hidden = self._open[-1]
        names, opens_link, hides_content = _read_attributes(tag, attributes)
        if is_block:
            # An enclosing inline element has no node of its own, so the block inherits its names.
            node = self.page.add(node, tag, f"{names} {outer_names}".strip())
        self._places[tag].append(len(self._open))
        is_hidden = is_hidden or hides_content or tag in _NON_TEXT_TAGS
        inline_names = "" if is_block else names or outer_names
        self._open.append(
            _OpenElement(tag, node, inline_names, is_link or opens_link, is_hidden)
        )

    def end_tag(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if tag in _BLOCKS or "-" in tag:
            self.end_block()
        elif (
            stack_indices and self._open[stack_indices[-1]].node != self._open[-1].node
        ):
            # A misnested formatting end tag does not close the current block.
            if tag != "a" and tag not in _NON_TEXT_TAGS:
                return
            self.end_block()
        if stack_indices:
            self._close(tag)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                # A text block entirely within one inline element inherits that element's names.
                names = self._names.pop() if len(self._names) == 1 else ""
                self.page.add(
                    self._open[-1].node, TEXT, names, text, min(self._linked, len(text))
                )
            self._pieces, self._names, self._linked = [], set(), 0

    def _close(self, tag: str) -> None:
        stack_index = self._places[tag][-1]
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()


def _read_attributes(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's ``(names, is_link, is_hidden)``. A bare anchor target is not a link."""
    if not attributes:
        return "", tag == "a", False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if tag in _SUBHEADINGS:
        # A subheading's id is an anchor slug that just repeats the heading text.
        values.pop("id", None)
    elif "id" in values:
        values["id"] = f"#{values['id']}"
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    names = " ".join([values[name] for name in _NAMING_ATTRIBUTES if name in values])
    return (
        names,
        tag == "a"
        and ("href" in values or values.keys().isdisjoint(_ANCHOR_ATTRIBUTES)),
        is_hidden,
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which already exceeds the Unicode range.
    # Python refuses to convert integers with thousands of digits.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
