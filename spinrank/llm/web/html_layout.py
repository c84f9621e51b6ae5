"""Render an HTML tree as plain text, like a text-mode browser without line wrapping."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from spinrank.llm.web.html_styles import inline_styles
from spinrank.llm.web.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

COLUMN_GAP = 2
# A wider cell overflows and shifts the rest of its own row, instead of padding all other rows.
MAX_COLUMN_WIDTH = 80
MAX_PADDING = 400

# Elements whose content browsers do not render, and block elements that have a vertical margin.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}

_SPACES = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*([-+]?\d{1,9})")


class _RenderContext(NamedTuple):
    """Inherited rendering state. ``numbers`` is the item counter of the enclosing ordered list."""

    visible: bool = True
    verbatim: bool = False
    in_list: bool = False
    numbers: Iterator[int] | None = None


class _TextFlow:
    """Buffer for rendered text. Adjacent margins collapse to the largest one."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def margin(self, n_breaks: int) -> None:
        self._breaks = max(self._breaks, n_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        self.verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def verbatim(self, text: str) -> None:
        if content := text.rstrip("\n"):
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(content)
            self._breaks, self._space = 0, False
        self._breaks += len(text) - len(content)

    def text(self) -> str:
        return "".join(self._parts)


def render(root: Element) -> str:
    inline_styles(root)
    return _render_contents(root, _RenderContext()).replace("\xa0", " ")


def _render_contents(element: Element, context: _RenderContext) -> str:
    flow = _TextFlow()
    _render_nodes(element.children, flow, context)
    return flow.text()


def _parse_inline_style(element: Element) -> dict[str, str]:
    if "style" not in element.attributes:
        return {}
    declarations = (
        decl.partition(":") for decl in element.attributes["style"].lower().split(";")
    )
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _derive_context(element: Element, context: _RenderContext) -> _RenderContext | None:
    """Return the context for an element's children, or None if its subtree is not rendered."""
    tag = element.tag
    attributes = element.attributes
    style = _parse_inline_style(element)
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or style.get("display") == "none"
        or is_closed_dialog
    ):
        return None
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if tag in ("pre", "textarea", "xmp") or style.get("white-space", "").startswith(
        "pre"
    ):
        context = context._replace(verbatim=True)
    if tag in LIST_TAGS:
        item_counter = (
            count(_parse_int_attribute(element, "start")) if tag == "ol" else None
        )
        context = context._replace(in_list=True, numbers=item_counter)
    return context


def _parse_int_attribute(element: Element, attribute: str) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else 1


def _get_margin(element: Element, context: _RenderContext) -> int:
    display = _parse_inline_style(element).get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in _MARGIN_TAGS and not (
        context.in_list and element.tag in LIST_TAGS
    ):
        return 2
    return int(
        element.tag in _LINE_BREAKING_TAGS or display in ("block", "flex", "grid")
    )


def _render_nodes(
    nodes: list[Element | str], flow: _TextFlow, context: _RenderContext
) -> None:
    for node in nodes:
        if isinstance(node, str):
            if context.visible:
                (flow.verbatim if context.verbatim else flow.words)(node)
        elif child_context := _derive_context(node, context):
            margin = _get_margin(node, context)
            flow.margin(margin)
            _render_element(node, flow, child_context, is_block=margin > 0)
            flow.margin(margin)


def _render_element(
    element: Element, flow: _TextFlow, context: _RenderContext, is_block: bool
) -> None:
    tag, children = element.tag, element.children
    if tag == "br":
        flow.line_break()
    elif tag == "table":
        rows = list(_iter_table_rows(element, flow, context))
        flow.margin(1)
        flow.verbatim("\n".join(_align_table_rows(rows)))
    elif tag in ("li", "dd", "blockquote") and is_block:
        marker = (
            f"{next(context.numbers)}. " if tag == "li" and context.numbers else "- "
        )
        if text := _render_contents(element, context):
            indented = re.sub(r"\n(?=.)", "\n" + " " * len(marker), text)
            flow.verbatim((marker if tag == "li" else "  ") + indented)
    elif tag == "details" and "open" not in element.attributes:
        _render_nodes(
            [c for c in children if getattr(c, "tag", "") == "summary"][:1],
            flow,
            context,
        )
    elif tag in ("pre", "textarea") and children and isinstance(children[0], str):
        _render_nodes([children[0].removeprefix("\n"), *children[1:]], flow, context)
    else:
        _render_nodes(children, flow, context)


def _iter_table_rows(
    parent: Element, flow: _TextFlow, context: _RenderContext
) -> Iterator[list[tuple[Element, str]]]:
    """Yield each row's (cell, text) pairs. Captions and non-cell content render above the table."""
    cells = []
    for node in parent.children:
        if isinstance(node, str) or not (
            node.tag in CELL_TAGS | ROW_GROUP_TAGS or node.tag == "tr"
        ):
            _render_nodes([node], flow, context)
        elif child_context := _derive_context(node, context):
            if node.tag in CELL_TAGS:
                cells.append((node, _render_contents(node, child_context)))
            else:
                yield from _iter_table_rows(node, flow, child_context)
    if cells:
        yield cells


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in line if not combining(char)
    )


def _align_table_rows(rows: list[list[tuple[Element, str]]]) -> Iterator[str]:
    """Yield the table's lines, padded so that the cells of each column are left-aligned."""
    grid, widths, span_ends = [], defaultdict(int), {}
    for row_idx, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell, text in cells:
            while span_ends.get(column, (0, 0))[0] > row_idx:
                column = span_ends[column][1]
            lines = text.split("\n")
            next_column = column + max(1, _parse_int_attribute(cell, "colspan"))
            span_ends[column] = (
                row_idx + _parse_int_attribute(cell, "rowspan"),
                next_column,
            )
            width = max(map(_display_width, lines)) if next_column == column + 1 else 0
            padded_width = min(width, MAX_COLUMN_WIDTH) + COLUMN_GAP if width else 0
            widths[column] = max(widths[column], padded_width)
            grid[-1].append((column, lines))
            column = next_column
    columns = sorted(widths)
    offsets = dict(
        zip(columns, accumulate((widths[column] for column in columns), initial=0))
    )
    for cells in grid:
        parts, line_widths = defaultdict(list), {}
        for column, lines in cells:
            for line_idx, line in enumerate(lines):
                if line:
                    gap = min(
                        offsets[column] - line_widths.get(line_idx, 0), MAX_PADDING
                    )
                    padding = max(gap, COLUMN_GAP * (line_idx in line_widths))
                    parts[line_idx].append(" " * padding + line)
                    line_widths[line_idx] = (
                        line_widths.get(line_idx, 0) + padding + _display_width(line)
                    )
        yield from (
            "".join(parts[line_idx]) for line_idx in range(max(parts, default=-1) + 1)
        )
