"""Extract visible text from HTML, laid out as in a text-mode browser."""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tapewatch.llm.html_style import StyleSheet
from tapewatch.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    TABLE_FRAME,
    TABLE_PARTS,
    Element,
    parse,
    tag_set,
)

# Default browser styles.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title video"
)
_MARGIN_TAGS = HEADINGS | LISTS | tag_set("blockquote dl figure hr p pre table")
_BLOCK_DISPLAY_TAGS = BLOCKS | TABLE_PARTS | tag_set("option")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_BLOCK_DISPLAYS = tag_set("block flex grid list-item table table-row")
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Limits on the whitespace that layout adds to a page. Text is never truncated.
MAX_NESTING = 16
MAX_COLUMN_WIDTH = 80
MAX_COLUMN_SPAN = 100
COLUMN_GAP = 2

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def with_visible_text(
    pages_df: DataFrame, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's visible text. Does not shuffle.

    Paragraphs are separated by blank lines, list items get markers and indentation, and table cells are
    padded into columns. Scripts, metadata, and content hidden by attributes or the page's CSS are omitted.
    Each row is rendered independently, including duplicates. Null and empty pages produce an empty string;
    malformed, very long or deeply nested pages are rendered in full.
    """

    @arrow_udf("string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render(source or "") for source in html_batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(text, render_batch(make_valid_utf8(html)))


def render(html: str) -> str:
    """Return the visible text of a single HTML page."""
    root, css = parse(
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    page_box, stylesheet = _TextBox(), StyleSheet(css)
    # Use an explicit stack of generators so deeply nested pages don't hit the recursion limit.
    stack = [_lay_out(root, _LayoutContext(page_box), stylesheet)]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_lay_out(*child_args, stylesheet))
        else:
            stack.pop()
    return "\n".join(page_box.lines()).strip("\n")


class _TextBox:
    """A buffer of text lines that collapses adjacent margins into one blank line."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._margin = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.break_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def break_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip()
        if self._margin and line and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._line, self._margin = [], False

    def edge(self, margin: bool) -> None:
        """Mark a block boundary, flushing the current line."""
        if self._line:
            self.break_line()
        self._margin |= margin

    def lines(self) -> list[str]:
        self.edge(margin=False)
        return self._lines


class _TableCell(NamedTuple):
    box: _TextBox
    first: int
    end: int
    align: str


class _TableGrid:
    """A table layout that places each cell in the next column not occupied by an earlier rowspan or colspan."""

    def __init__(self):
        self._rows: list[list[_TableCell]] = [[]]
        self._taken_until: dict[int, int] = {}

    def add_row(self) -> None:
        self._rows.append([])

    def add_cell(self, element: Element, align: str) -> _TextBox:
        row = self._rows[-1]
        start = row[-1].end if row else 0
        while self._taken_until.get(start, 0) > len(self._rows):
            start += 1
        end = start + min(
            max(_get_int_attribute(element, "colspan", 1), 1), MAX_COLUMN_SPAN
        )
        self._taken_until.update(
            dict.fromkeys(
                range(start, end),
                len(self._rows) + _get_int_attribute(element, "rowspan", 1),
            )
        )
        row.append(_TableCell(_TextBox(), start, end, align))
        return row[-1].box

    def lines(self) -> Iterator[str]:
        widths = [0] * len(self._taken_until)
        for cell in sorted(
            (cell for row in self._rows for cell in row),
            key=lambda cell: cell.end - cell.first,
        ):
            if content_width := min(
                max(map(_display_width, cell.box.lines()), default=0), MAX_COLUMN_WIDTH
            ):
                widths[cell.end - 1] += max(
                    0, content_width + COLUMN_GAP - sum(widths[cell.first : cell.end])
                )
        offsets = [0, *accumulate(widths)]
        for row in self._rows:
            line_parts = defaultdict(list)
            line_widths = defaultdict(int)
            for cell in row:
                for line_idx, text in enumerate(cell.box.lines()):
                    free_width = max(
                        0,
                        offsets[cell.end]
                        - offsets[cell.first]
                        - COLUMN_GAP
                        - _display_width(text),
                    )
                    start = offsets[cell.first] + {
                        "right": free_width,
                        "center": free_width // 2,
                    }.get(cell.align, 0)
                    padding = max(
                        start - line_widths[line_idx],
                        COLUMN_GAP if line_widths[line_idx] else 0,
                    )
                    line_parts[line_idx].append(" " * padding + text)
                    line_widths[line_idx] += padding + _display_width(text)
            yield from map("".join, line_parts.values())


class _ListNumbering:
    """Generates the bullet or number markers for a list's items."""

    def __init__(self, element: Element):
        self._ordered = element.tag == "ol"
        self._kind = element.attributes.get("type", "1")
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in element.children
        )
        self._numbers = count(
            _get_int_attribute(element, "start", num_items if self._step < 0 else 1),
            self._step,
        )

    def marker(self, item: Element) -> str:
        if "value" in item.attributes:
            self._numbers = count(
                _get_int_attribute(item, "value", next(self._numbers)), self._step
            )
        numeral = _format_list_number(
            next(self._numbers), item.attributes.get("type", self._kind)
        )
        return f"{numeral}. " if self._ordered else "- "


class _LayoutContext(NamedTuple):
    """Layout state that an element inherits from its ancestors."""

    box: _TextBox
    visible: bool = True
    preformatted: bool = False
    nesting: int = 0
    numbering: _ListNumbering | None = None
    grid: _TableGrid | None = None
    selectors: frozenset[int] = frozenset()


def _lay_out(
    element: Element, context: _LayoutContext, stylesheet: StyleSheet
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Write an element to its box, yielding each child element and its context for the caller to lay out."""
    tag = element.tag
    matched_ids = stylesheet.matches(element, context.selectors)
    style = {"display": _default_display(element)}
    # Ignore styles on <body>: pages that hide it only do so until their scripts have run.
    if tag not in _HIDDEN_TAGS and tag != "body":
        style |= stylesheet.cascade(element, matched_ids)
    if style["display"] == "none":
        return
    is_block = style["display"] in _BLOCK_DISPLAYS
    has_margin = tag in _MARGIN_TAGS and not (tag in LISTS and context.numbering)
    if is_block:
        context.box.edge(has_margin)
    if tag == "br":
        context.box.break_line()
    child_context = _build_child_context(element, style, context)
    if not matched_ids <= child_context.selectors:
        child_context = child_context._replace(
            selectors=child_context.selectors | matched_ids
        )
    is_collapsed = tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, Element):
            if not is_collapsed or child.tag == "summary":
                yield child, child_context
        elif child_context.visible and not is_collapsed:
            child_context.box.write(
                child, child_context.preformatted and tag not in TABLE_FRAME
            )
    if child_context.nesting > context.nesting:
        context.box.edge(has_margin)
        for line in (
            child_context.grid.lines()
            if tag == "table"
            else _indent_lines(element, child_context)
        ):
            context.box.write(f"{line}\n", preformatted=True)
    if is_block:
        context.box.edge(has_margin)


def _build_child_context(
    element: Element, style: dict[str, str], context: _LayoutContext
) -> _LayoutContext:
    """Build the layout context for an element's children. Table content outside any cell renders before the table."""
    tag = element.tag
    can_nest = context.nesting < MAX_NESTING
    if "visibility" in style and style["visibility"] != "inherit":
        context = context._replace(
            visible=style["visibility"] not in ("hidden", "collapse")
        )
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        context = context._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    if tag in LISTS:
        return context._replace(numbering=_ListNumbering(element))
    if tag in ("li", "dd", "blockquote") and can_nest:
        return context._replace(box=_TextBox(), nesting=context.nesting + 1)
    if tag == "table":
        return context._replace(
            grid=_TableGrid() if can_nest else None, nesting=context.nesting + can_nest
        )
    if tag == "tr" and context.grid:
        context.grid.add_row()
    if tag in CELLS and context.grid:
        align = style.get("text-align", element.attributes.get("align", "").lower())
        return context._replace(box=context.grid.add_cell(element, align))
    return context


def _indent_lines(element: Element, context: _LayoutContext) -> Iterator[str]:
    marker = "  "
    if element.tag == "li":
        marker = context.numbering.marker(element) if context.numbering else "- "
    lines = context.box.lines()
    return map(str.__add__, [marker, *repeat(" " * len(marker), len(lines))], lines)


def _default_display(element: Element) -> str:
    tag, attributes = element.tag, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or tag == "dialog"
        and "open" not in attributes
    ):
        return "none"
    return "block" if tag in _BLOCK_DISPLAY_TAGS else "inline"


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters, Roman numerals or (by default) digits, according to the list's ``type``."""
    text = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_idx = divmod(number - 1, 26)
            text = string.ascii_lowercase[letter_idx] + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            repeats, number = divmod(number, value)
            text += symbol * repeats
    return (text.upper() if list_type.isupper() else text) or str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width in terminal columns. Wide East Asian characters count as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )
