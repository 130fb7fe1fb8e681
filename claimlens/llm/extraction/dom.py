"""Parse HTML pages into trees of block elements and text runs, stored in flat lists for vectorized operations."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

from claimlens.llm.extraction.names import BOILERPLATE_CUES, read_names

PAGE, TEXT = "#page", "#text"
# Separators between consecutive text runs, in increasing order of precedence.
SEPARATORS = ("", " ", "\n")
NO_GAP, SPACE, LINE_BREAK = range(len(SEPARATORS))

# HTML elements grouped by display type. All others are inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
)
DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# The open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody", "caption"),
    "tfoot": ("td", "th", "tr", "thead", "tbody"),
}
NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Decimal character references beyond the Unicode range, some of which are too long for `int` to parse.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{40,};?")


class Forest:
    """The DOM nodes of a batch of pages in document order. The subtree of `node` is `range(node, ends[node])`.

    Text runs are leaves. For each run, `link_chars` counts characters inside links, `inline_tags` counts inline tags,
    and `gaps` identifies the preceding separator. An inline element gets its own node if its names mark it as
    boilerplate; that node splits the text run without adding a line break.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.roots: list[int] = []
        self.tags: list[str] = []
        self.names: list[str] = []
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        self.inline_tags: list[int] = []
        self.gaps: list[int] = []
        for html in pages:
            self.roots.append(self.add(PAGE, parent=len(self.tags)))
            builder = _TreeBuilder(self)
            builder.feed(
                _OVERLONG_CHARREF_PATTERN.sub(
                    "\ufffd", (html or "").removeprefix("\ufeff")
                )
            )
            builder.close()

    def text_of(self, root: int, keep_mask: Sequence[bool]) -> str:
        """Join the page's text runs selected by `keep_mask`, with one line per block."""
        parts, gap = [], NO_GAP
        for node in range(root, self.ends[root]):
            gap = max(gap, self.gaps[node])
            if keep_mask[node] and self.texts[node]:
                parts += SEPARATORS[gap], self.texts[node]
                gap = NO_GAP
        return "".join(parts[1:])

    def add(
        self,
        tag: str,
        parent: int,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
        inline_tags: int = 0,
        gap: int = NO_GAP,
    ) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.inline_tags.append(inline_tags)
        self.gaps.append(gap)
        return len(self.tags) - 1


class _OpenElement(NamedTuple):
    """A parser stack entry. `node` and `block_depth` locate the nearest enclosing node and block, including itself."""

    tag: str
    node: int
    block_depth: int
    hidden: bool


class _TreeBuilder(HTMLParser):
    """An HTML parser that adds one page to a forest, tolerating missing and unmatched end tags."""

    def __init__(self, forest: Forest):
        super().__init__()
        self._forest = forest
        self._stack = [_OpenElement(PAGE, forest.roots[-1], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._inline_tags = 0
        self._gap = LINE_BREAK

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_run()
            return
        if tag in BLOCK_TAGS:
            while self._block() in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._end_elements(self._stack[-1].block_depth)
        _, node, block_depth, hidden = self._stack[-1]
        hidden = (
            hidden
            or tag in INVISIBLE_TAGS
            or any(_is_hiding_attribute(name, value) for name, value in attrs)
        )
        names = _extract_element_names(tag, attrs)
        starts_line = tag in BLOCK_TAGS or ("-" in tag and not self._is_within_line())
        if starts_line or (names and self._is_inset(names)):
            self._end_run(LINE_BREAK if starts_line else NO_GAP)
            node = self._forest.add(tag, node, names)
        else:
            self._inline_tags += 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                node,
                len(self._stack) if tag in BLOCK_TAGS else block_depth,
                hidden,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            # The end tag of an inline element without a node does not close blocks opened inside it.
            if (
                depths[-1] >= self._stack[-1].block_depth
                or self._has_node(depths[-1])
                or tag in INVISIBLE_TAGS
            ):
                self._end_elements(depths[-1])
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._run.append(data)
            if self._depths["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment at EOF, as browsers do. The base class would emit it as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_elements(1)
        self._end_run()
        self._forest.ends[self._forest.roots[-1]] = len(self._forest.tags)

    def _is_within_line(self) -> bool:
        """Check for an inline context. Custom elements here are assumed inline, as their display depends on CSS."""
        return self._block() in PROSE_TAGS or any(map(str.strip, self._run))

    def _is_inset(self, names: str) -> bool:
        """Check `names` for boilerplate cues, except in code and headings, where names describe syntax or the topic."""
        in_code_or_heading = (
            self._depths["pre"] or self._depths["code"] or self._block() in HEADING_TAGS
        )
        return not in_code_or_heading and bool(
            read_names(names).cues & BOILERPLATE_CUES
        )

    def _block(self) -> str:
        return self._stack[self._stack[-1].block_depth].tag

    def _has_node(self, depth: int) -> bool:
        return self._stack[depth].node != self._stack[depth - 1].node

    def _end_elements(self, depth: int) -> None:
        while len(self._stack) > depth:
            innermost = self._stack[-1]
            if self._has_node(-1):
                self._end_run(LINE_BREAK if innermost.tag in BLOCK_TAGS else NO_GAP)
                self._forest.ends[innermost.node] = len(self._forest.tags)
            self._depths[self._stack.pop().tag].pop()

    def _end_run(self, gap_after: int = LINE_BREAK) -> None:
        if raw_text := "".join(self._run):
            self._gap = max(self._gap, SPACE if raw_text[0].isspace() else NO_GAP)
            if text := " ".join(raw_text.split()):
                link_chars = min(self._link_chars, len(text))
                self._forest.add(
                    TEXT,
                    self._stack[-1].node,
                    "",
                    text,
                    link_chars,
                    self._inline_tags,
                    self._gap,
                )
                self._gap = SPACE if raw_text[-1].isspace() else NO_GAP
        self._run, self._link_chars, self._inline_tags, self._gap = (
            [],
            0,
            0,
            max(self._gap, gap_after),
        )


def _extract_element_names(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """Join any custom tag name and the naming attribute values. Skip heading ids, which only repeat the heading."""
    names = [tag] if "-" in tag else []
    for attribute, value in attrs:
        if (
            value
            and attribute in NAMING_ATTRIBUTES
            and not (attribute == "id" and tag in HEADING_TAGS)
        ):
            names.append(
                value
                if attribute in ("class", "role")
                else f"#{'-'.join(value.split())}"
            )
    return " ".join(names)


def _is_hiding_attribute(attribute: str, value: str | None) -> bool:
    return attribute == "hidden" or (
        attribute == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
    )
