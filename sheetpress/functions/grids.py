"""Extract grids from a sheet stored as a single row with ``cells`` and ``last_row`` columns.

``cells`` is an unordered array of formatted cells, one per position. ``last_row`` is the highest
row number with a stored cell, blank or not. The *grid* of a range is a dense array of rows, each
spanning all of the range's columns, with nulls for blank cells. Grids are truncated at
``last_row``, so they may be empty.
"""

from __future__ import annotations

from sheetpress.functions.binding import let_sql
from sheetpress.functions.ranges import in_range_sql


def grid_height_sql(bounds: str) -> str:
    """Compute the number of rows in the grid for a cell range."""
    return f"greatest(least({bounds}.max_row, last_row) - {bounds}.min_row + 1, 0)"


def grid_sql(bounds: str, field: str | None = "cell_text") -> str:
    """Build the grid for a range from each cell's ``field``, or from whole cells if it is None."""
    height = grid_height_sql(bounds)
    width = f"({bounds}.max_col - {bounds}.min_col + 1)"
    flat_index = (
        f"(cell.row_no - {bounds}.min_row) * {width} + (cell.col_no - {bounds}.min_col)"
    )
    padded = _pad_with_nulls_sql(
        values=f"chosen.{field}" if field else "chosen",
        places=f"transform(chosen, cell -> {flat_index})",
        all_places=f"sequence(0, {height} * {width})",
    )
    cells_in_range = f"filter(cells, cell -> {in_range_sql('cell', bounds)})"
    return _reshape_sql(let_sql(padded, chosen=cells_in_range), height, width)


def compact_grid_sql(columns: str) -> str:
    """Build a grid of all ``cells`` over a sorted array of column numbers, omitting empty rows."""
    padded = _pad_with_nulls_sql(
        values="cells.cell_text",
        places="transform(cells, cell -> shiftleft(bigint(cell.row_no), 32) + cell.col_no)",
        all_places=f"""flatten(transform(array_distinct(cells.row_no), down ->
            transform({columns}, across -> shiftleft(bigint(down), 32) + across)))""",
    )
    return _reshape_sql(
        padded, "size(array_distinct(cells.row_no))", f"size({columns})"
    )


def starts_page_sql(section: str) -> str:
    """Check whether a layout section starts a new page. One with no rows ignores ``page_break``."""
    return f"({section}.page_break IS TRUE AND {section}.min_row <= last_row)"


def sections_sql(layout: str) -> str:
    """Extract a layout's sections in order, as ``(section_no, title, starts_page, grid)``."""
    sections = f"""transform({layout}, section -> struct(
        section.section_no AS section_no, section.title AS title,
        {starts_page_sql("section")} AS starts_page, {grid_sql("section")} AS grid))"""
    # Bind cells once: Spark inlines single-use columns, which would repeat decoding per section.
    return let_sql(sections, cells="cells")


def _pad_with_nulls_sql(values: str, places: str, all_places: str) -> str:
    """Sort ``values`` by their positions in ``places``, with nulls for the rest of ``all_places``.

    ``array_union`` appends the missing positions, which ``arrays_zip`` then pairs with null. This
    needs only one sort, whereas a map lookup would do a linear scan for every position.
    """
    pairs = f"arrays_zip(array_union({places}, {all_places}), {values})"
    return f"sort_array({pairs}).{values.rpartition('.')[2]}"


def _reshape_sql(values: str, height: str, width: str) -> str:
    rows = f"transform(array_repeat({width}, {height}), (n, down) -> slice(flat, down * n + 1, n))"
    return let_sql(rows, flat=values)
