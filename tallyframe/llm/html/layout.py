"""Render an element tree as plain text."""

import re
from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

from tallyframe.llm.html.tables import Cell, format_table
from tallyframe.llm.html.tree import BLOCK_TAGS, CELL_TAGS, HEADING_TAGS, Element, parse
from tallyframe.llm.html.visibility import Styles, is_rendered, visible_children

_NEW_LINE, _BLANK_LINE = 1, 2

# Browser default styles: blocks with a margin, lists, indented blocks, and elements that preserve whitespace.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure hr listing p pre xmp".split()
)
_LIST_TAGS = frozenset({"ul", "ol", "menu", "dir"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_PREFORMATTED_TAGS = frozenset({"pre", "listing", "textarea", "xmp"})
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option"}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "flow-root", "list-item", "table", "table-row"}
)
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)

# Cap indentation so output size cannot grow quadratically with page size. Deeper content is emitted at this indent.
MAX_INDENT = 40

# Each table copies the lines of its nested tables, so cells beyond this depth are rendered as plain blocks.
MAX_TABLE_NESTING = 10

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def visible_text(html: str) -> str:
    """Return the text a browser would display for ``html``, laid out in lines."""
    body, stylesheet = parse(html)
    buffer = _TextBuffer()
    # Use an explicit stack to avoid recursion: each generator renders one element and yields its children's generators.
    stack = [_render(body, _RenderContext(buffer, Styles(stylesheet), repeat("- ")))]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(child)
    return "\n".join(buffer.finish())


class _TextBuffer:
    """Output line buffer. Line breaks, spaces and list markers are deferred until text follows them."""

    def __init__(self):
        self.indent = 0
        self.marker = ""
        self._lines: list[list[str]] = []
        self._breaks = 0
        self._space = False

    def separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks are pending, so adjacent margins collapse."""
        self._breaks = max(self._breaks, min_breaks)

    def break_line(self) -> None:
        """Add one pending line break."""
        self._breaks += 1

    def flow(self, text: str) -> None:
        """Append text, collapsing each run of whitespace into a single space."""
        if "  " in text or not text.isprintable():
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self._space = text.endswith(" ")

    def put_lines(self, lines: list[str], collapse: bool = False) -> None:
        """Append lines, preserving the line breaks between them."""
        for i, line in enumerate(lines):
            if i:
                self.break_line()
            if line:
                (self.flow if collapse else self.put)(line)

    def put(self, text: str) -> None:
        """Flush any pending line breaks, space or list marker, then append text verbatim."""
        if self._breaks or not self._lines:
            if self._lines:
                self._lines += [[]] * (self._breaks - 1)
            self._lines.append([self.marker.rjust(min(self.indent, MAX_INDENT))])
            self.marker, self._breaks = "", 0
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._space = False

    def finish(self) -> list[str]:
        """Return the buffered lines."""
        return ["".join(parts) for parts in self._lines]


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    canvas: _TextBuffer
    styles: Styles
    markers: Iterator[str]
    in_list: bool = False
    rows: list[list[Cell]] | None = None
    tables: int = 0
    white_space: str = "normal"
    visible: bool = True


def _render(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    style = context.styles.of(element)
    tag = element.tag
    buffer = context.canvas
    if not is_rendered(element, style):
        return
    if style or tag in _PREFORMATTED_TAGS:
        context = _inherit_context(context, tag, style)
    if tag == "br":
        buffer.break_line()
    elif tag == "input":
        if (
            context.visible
            and element.attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
        ):
            buffer.flow(
                f" {element.attributes.get('value') or element.attributes.get('placeholder', '')} "
            )
    elif tag == "table":
        yield from _render_table(element, context)
    elif tag == "tr":
        context.rows.append([])
        yield from _children(element, context)
    elif tag in CELL_TAGS and context.tables <= MAX_TABLE_NESTING:
        yield from _render_cell(element, context)
    elif margin := _margin(tag, style.get("display", ""), context.in_list):
        buffer.separate(margin)
        yield from _render_block(element, context)
        buffer.separate(margin)
    else:
        padding = (
            " "
            if tag in _LINE_BREAK_TAGS
            or tag == "button"
            or style.get("display") == "table-cell"
            else ""
        )
        buffer.flow(padding)
        yield from _children(element, context)
        buffer.flow(padding)


def _children(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    for i, child in enumerate(visible_children(element)):
        if not isinstance(child, str):
            yield _render(child, context)
        elif context.visible and context.white_space.startswith(
            ("pre", "break-spaces")
        ):
            text = (
                child.removeprefix("\n")
                if i == 0 and element.tag in _PREFORMATTED_TAGS
                else child
            )
            context.canvas.put_lines(
                text.split("\n"), collapse=context.white_space == "pre-line"
            )
        elif context.visible:
            context.canvas.flow(child)


def _inherit_context(
    context: _RenderContext, tag: str, style: dict[str, str]
) -> _RenderContext:
    white_space = style.get(
        "white-space", "pre" if tag in _PREFORMATTED_TAGS else context.white_space
    )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), context.visible
    )
    return context._replace(white_space=white_space, visible=visible)


def _margin(tag: str, display: str, in_list: bool) -> int:
    if display.startswith("inline"):
        return 0
    if tag in _PARAGRAPH_TAGS or tag in _LIST_TAGS and not in_list:
        return _BLANK_LINE
    return _NEW_LINE if tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS else 0


def _render_block(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    buffer, prefix = context.canvas, ""
    if element.tag in _LIST_TAGS:
        context = context._replace(
            markers=_iter_list_markers(element, context.styles), in_list=True
        )
    elif element.tag == "li":
        prefix = next(context.markers)
    elif element.tag in _INDENTED_TAGS:
        prefix = "  "
    pending_marker = buffer.marker
    buffer.marker = (pending_marker + prefix)[-MAX_INDENT:]
    buffer.indent += len(prefix)
    yield from _children(element, context)
    buffer.indent -= len(prefix)
    buffer.marker = pending_marker if buffer.marker else ""


def _iter_list_markers(element: Element, styles: Styles) -> Iterator[str]:
    """Yield list markers indefinitely: dashes, or numbers that respect ``start``, ``reversed`` and ``value``."""
    if element.tag != "ol":
        yield from repeat("- ")
    children = (child for child in element.children if not isinstance(child, str))
    items = [
        child
        for child in children
        if child.tag == "li" and is_rendered(child, styles.of(child))
    ]
    step = -1 if "reversed" in element.attributes else 1
    number = _parse_int_attribute(element, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _parse_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step
    yield from (f"{n}. " for n in count(number, step))


def _render_table(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    buffer, rows = context.canvas, []
    buffer.separate(_BLANK_LINE)
    for section in sorted(
        element.children, key=lambda child: {"thead": 0, "tfoot": 2}.get(child.tag, 1)
    ):
        yield _render(section, context._replace(rows=rows, tables=context.tables + 1))
    buffer.put_lines(format_table(rows))
    buffer.separate(_BLANK_LINE)


def _render_cell(element: Element, context: _RenderContext) -> Iterator[Iterator]:
    buffer = _TextBuffer()
    yield from _children(element, context._replace(canvas=buffer, in_list=False))
    spans = _parse_int_attribute(element, "colspan", 1), _parse_int_attribute(
        element, "rowspan", 1
    )
    context.rows[-1].append(
        Cell(buffer.finish(), *spans, element.attributes.get("align", "left").lower())
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
