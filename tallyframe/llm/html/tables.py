"""Format table cells as aligned columns of text."""

import unicodedata
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

GUTTER = 2

# Longer lines are not truncated: they shift the rest of their own row to the right without widening other rows.
MAX_COLUMN_WIDTH = 80

# Cells beyond these limits get no alignment padding, which bounds the whitespace a page can generate.
MAX_TABLE_WIDTH = 400
_MAX_ALIGNED_COLUMNS = 100


class Cell(NamedTuple):
    """A rendered cell with its column span, row span and alignment (``left``, ``center`` or ``right``)."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    align: str = "left"


def format_table(rows: list[list[Cell]]) -> list[str]:
    """Format a table as lines of text, padded with spaces to align the columns."""
    grid = _place_cells(rows)
    widths = [0] * max(
        (column + cell.columns for row in grid for column, cell in row), default=0
    )
    for column, cell in sorted(
        (entry for row in grid for entry in row), key=lambda entry: entry[1].columns
    ):
        required_width = (
            min(max(map(display_width, cell.lines)), MAX_COLUMN_WIDTH) + GUTTER
        )
        last_column = column + cell.columns - 1
        widths[last_column] += max(
            0, required_width - sum(widths[column : last_column + 1])
        )
    column_offsets = [
        min(offset, MAX_TABLE_WIDTH) for offset in accumulate(widths, initial=0)
    ]
    return [line for row in grid if row for line in _format_row(row, column_offsets)]


def display_width(line: str) -> int:
    """Return the monospace display width, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in line
        if not unicodedata.combining(c)
    )


def _place_cells(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Return each row's non-empty cells with their start columns, skipping columns occupied by earlier row spans."""
    next_free_row: dict[int, int] = defaultdict(int)
    grid = []
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while next_free_row[column] > row_index:
                column += 1
            column = min(column, _MAX_ALIGNED_COLUMNS)
            cell = cell._replace(
                columns=min(max(cell.columns, 1), _MAX_ALIGNED_COLUMNS + 1 - column)
            )
            if cell.lines:
                grid[-1].append((column, cell))
            if cell.rows > 1:
                next_free_row.update(
                    dict.fromkeys(
                        range(column, column + cell.columns), row_index + cell.rows
                    )
                )
            column += cell.columns
    return grid


def _format_row(row: list[tuple[int, Cell]], column_offsets: list[int]) -> list[str]:
    height = max(len(cell.lines) for _, cell in row)
    line_parts = [[] for _ in range(height)]
    line_ends = [0] * height
    for column, cell in row:
        available_width = (
            column_offsets[column + cell.columns] - column_offsets[column] - GUTTER
        )
        for i, text in enumerate(cell.lines):
            if text:
                width = display_width(text)
                padding = max(0, available_width - width)
                start = column_offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                start = max(start, line_ends[i] + GUTTER if line_parts[i] else 0)
                line_parts[i] += " " * (start - line_ends[i]), text
                line_ends[i] = start + width
    return ["".join(line) for line in line_parts]
