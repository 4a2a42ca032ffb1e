"""Render a parsed HTML tree as plain text, preserving block, list and table layout."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

from rookwatch.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    TABLE_PARTS,
    Element,
)

# Limit the padding a page can generate. Text beyond these limits is kept but not aligned.
_MAX_COLUMN_WIDTH = 80
_MAX_INDENT = 40
_MAX_TABLE_DEPTH = 6
_MAX_CELL_SPAN = 1000

_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | frozenset("p pre blockquote figure table dl hr".split())
)
_LINE_BREAK_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
_COLUMN_GAP = 2
# Roman numerals, including subtractive pairs, and the largest number they can represent.
_ROMAN_NUMERALS = {
    "m": 1000,
    "cm": 900,
    "d": 500,
    "cd": 400,
    "c": 100,
    "xc": 90,
    "l": 50,
    "xl": 40,
    "x": 10,
    "ix": 9,
    "v": 5,
    "iv": 4,
    "i": 1,
}
_MAX_ROMAN = 3999
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


class _LineBuffer:
    """Output buffer that defers line breaks and bullets until more text is written."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks, self._owes_space = 1, False
        self.bullet = ""

    def separate(self, min_breaks: int) -> None:
        """Ensure at least `min_breaks` line breaks are pending, like collapsing CSS margins."""
        self._breaks = max(self._breaks, min_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str, flow: "_Flow") -> None:
        if flow.keeps_space:
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                self._put(line, flow.indent)
            return
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        self._put(text.strip(" "), flow.indent)
        self._owes_space |= text.endswith(" ")

    def lines(self) -> list[str]:
        return [
            "".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self._lines
        ]

    def _put(self, text: str, indent: int) -> None:
        if not text:
            return
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks - 1 if self._lines else 0)]
            self._lines.append([self.bullet.ljust(indent)])
        elif self._owes_space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text.replace("\xad", ""))
        self._breaks, self._owes_space, self.bullet = 0, False, ""


@dataclass(frozen=True)
class _Flow:
    """Layout context for an element's content: the output buffer and inherited formatting."""

    canvas: _LineBuffer
    indent: int = 0
    keeps_space: bool = False
    bullets: Callable[[Element], str] | None = None
    tables: int = 0
    rows: list[list["_Cell"]] | None = None


@dataclass
class _Cell:
    element: Element
    lines: list[str]
    first: int = 0
    end: int = 0


def render(body: Element) -> str:
    """Render an element tree as text, using an explicit stack to avoid the recursion limit."""
    buffer = _LineBuffer()
    stack = [_lay_out(body, _Flow(buffer))]
    while stack:
        if (child_and_flow := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(_lay_out(*child_and_flow))
    return "\n".join(buffer.lines()).strip("\n")


def _lay_out(element: Element, parent_flow: _Flow) -> Iterator[tuple[Element, _Flow]]:
    """Render an element, yielding each child element and its flow for the caller to render."""
    tag, buffer = element.tag, parent_flow.canvas
    if tag == "br":
        buffer.break_line()
        return
    margin = _margin(element, parent_flow)
    buffer.separate(margin)
    flow = _derive_child_flow(element, parent_flow)
    for child_index, child in enumerate(element.children):
        if isinstance(child, Element):
            yield child, flow
        else:
            strip_newline = child_index == 0 and tag in PREFORMATTED
            flow.canvas.write(
                child.removeprefix("\n") if strip_newline else child, flow
            )

    if tag in CELLS and parent_flow.rows:
        parent_flow.rows[-1].append(_Cell(element, flow.canvas.lines()))
    elif tag == "table" and flow.rows:
        # The caption and any other content outside the cells are already in the buffer.
        buffer.separate(1)
        buffer.write(
            "\n".join(_render_table_lines(flow.rows)),
            replace(parent_flow, keeps_space=True),
        )
    elif tag == "li":
        buffer.bullet = buffer.bullet[: parent_flow.indent]
    buffer.separate(margin)


def _margin(element: Element, parent_flow: _Flow) -> int:
    """Return the number of line breaks around an element, where 2 produces a blank line."""
    tag = element.tag
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if tag in _BLANK_LINE_TAGS:
        return 1 if parent_flow.bullets or parent_flow.tables else 2
    return int(
        tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
    )


def _derive_child_flow(element: Element, flow: _Flow) -> _Flow:
    tag = element.tag
    white_space = element.style.get("white-space")
    if white_space or tag in PREFORMATTED:
        flow = replace(flow, keeps_space=white_space not in ("normal", "nowrap"))
    if tag == "ol":
        return replace(flow, bullets=_make_list_numberer(element))
    if tag in LISTS:
        return replace(flow, bullets=lambda item: "* ")
    if tag == "li":
        marker = flow.bullets(element) if flow.bullets else "* "
        flow.canvas.bullet = (
            flow.canvas.bullet[: flow.indent].ljust(flow.indent) + marker
        )
        return replace(flow, indent=min(flow.indent + len(marker), _MAX_INDENT))
    if tag in ("blockquote", "dd"):
        return replace(flow, indent=min(flow.indent + 2, _MAX_INDENT))
    if tag == "table":
        rows = [] if flow.tables < _MAX_TABLE_DEPTH else None
        return replace(flow, tables=flow.tables + 1, rows=rows)
    if tag == "tr" and flow.rows is not None:
        flow.rows.append([])
    if tag in CELLS and flow.rows:
        return _Flow(_LineBuffer(), keeps_space=flow.keeps_space, tables=flow.tables)
    return flow


def _make_list_numberer(ordered_list: Element) -> Callable[[Element], str]:
    """Return a stateful function that generates the marker for each item of an ordered list."""
    step = -1 if "reversed" in ordered_list.attributes else 1
    item_count = sum(
        isinstance(child, Element) and child.tag == "li"
        for child in ordered_list.children
    )
    number = (
        _parse_int_attribute(ordered_list, "start", item_count if step < 0 else 1)
        - step
    )

    def next_marker(item: Element) -> str:
        nonlocal number
        number = _parse_int_attribute(item, "value", number + step)
        return (
            f"{_format_list_number(number, ordered_list.attributes.get('type', '1'))}. "
        )

    return next_marker


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals per `list_type`, falling back to decimal."""
    formatted = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            formatted = ascii_lowercase[letter_index] + formatted
    elif list_type in ("i", "I") and 0 < number <= _MAX_ROMAN:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            formatted += numeral * count
    return (formatted.upper() if list_type.isupper() else formatted) or str(number)


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padding each cell to align with its columns."""
    _place_cells(rows)
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    for row in rows:
        lines: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = {}
        for cell in row:
            alignment = cell.element.style.get(
                "text-align"
            ) or cell.element.attributes.get("align")
            left_ratio = {"right": 1, "center": 0.5}.get((alignment or "").lower(), 0)
            for i, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.end]
                    - offsets[cell.first]
                    - _COLUMN_GAP
                    - _display_width(text),
                    0,
                )
                start = max(
                    offsets[cell.first] + int(left_ratio * padding),
                    line_widths.get(i, -_COLUMN_GAP) + _COLUMN_GAP,
                )
                lines[i] += " " * (start - line_widths.get(i, 0)), text
                line_widths[i] = start + _display_width(text)
        yield from ("".join(parts) for parts in lines.values())


def _place_cells(rows: list[list[_Cell]]) -> None:
    """Assign each cell a column range, skipping columns occupied by an earlier rowspan."""
    span_ends: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            colspan = min(
                max(_parse_int_attribute(cell.element, "colspan"), 1), _MAX_CELL_SPAN
            )
            cell.first, cell.end = column, column + colspan
            span_ends[column] = (
                row_index
                + (_parse_int_attribute(cell.element, "rowspan") or len(rows)),
                cell.end,
            )
            column = cell.end


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's smallest start offset that fits the cells ending before it."""
    cells_by_end: dict[int, list[_Cell]] = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    offsets, offset = {0: 0}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            if width := min(
                max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
            ):
                offset = max(offset, offsets[cell.first] + width + _COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _display_width(text: str) -> int:
    """Return the width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    """Parse an attribute's leading integer, or return `default` if there is none."""
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
