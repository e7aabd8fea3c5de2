"""Cell ranges as structs with inclusive ``min_row``, ``max_row``, ``min_col`` and ``max_col``.

A *layout* is an array of these structs with added ``section_no``, ``title`` and ``page_break``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetpress.layouts import FALLBACK_LAYOUT, CellRange, Layout

_BOUNDS_SCHEMA = "min_row int, max_row int, min_col int, max_col int"


def layout_column(layout: Layout | None) -> Column:
    """Convert a layout to a literal column, using the fallback layout if it is None."""
    sections = [
        {
            "section_no": n,
            "title": s.title,
            "page_break": s.page_break,
            **asdict(s.bounds),
        }
        for n, s in enumerate(FALLBACK_LAYOUT if layout is None else layout, 1)
    ]
    return _struct_array_literal(
        sections, f"section_no int, title string, page_break boolean, {_BOUNDS_SCHEMA}"
    )


def ranges_column(ranges: Iterable[CellRange]) -> Column:
    """Convert cell ranges to a literal array of range structs."""
    return _struct_array_literal([asdict(bounds) for bounds in ranges], _BOUNDS_SCHEMA)


def bounds_sql(bounds: CellRange) -> str:
    """Convert a cell range to a SQL struct literal."""
    return f"struct({', '.join(f'{value:d} AS {name}' for name, value in asdict(bounds).items())})"


def in_range_sql(cell: str, bounds: str) -> str:
    """Build a SQL predicate that checks whether a cell is within a range."""
    return f"""({cell}.col_no >= {bounds}.min_col AND {cell}.col_no <= {bounds}.max_col
        AND {cell}.row_no >= {bounds}.min_row AND {cell}.row_no <= {bounds}.max_row)"""


def in_any_range_sql(cell: str, ranges: Iterable[CellRange]) -> str:
    """Build a SQL predicate that checks whether a cell is within any of the given ranges."""
    return f"({' OR '.join(in_range_sql(cell, bounds_sql(bounds)) for bounds in ranges) or 'false'})"


def in_any_range(ranges: Iterable[CellRange]) -> Column:
    """Check whether a row's ``row_no`` and ``col_no`` are within any of the given ranges."""
    return F.expr(in_any_range_sql("struct(row_no, col_no)", ranges))


def overlap_sql(left: str, right: str) -> str:
    """Build a SQL predicate that checks whether two ranges overlap."""
    return f"""({left}.min_row <= {right}.max_row AND {right}.min_row <= {left}.max_row
        AND {left}.min_col <= {right}.max_col AND {right}.min_col <= {left}.max_col)"""


def parse_address_sql(address: str) -> str:
    """Parse an address such as ``A1:B2`` into a range struct. Invalid input yields null bounds."""

    def row_number_sql(cell_ref: str) -> str:
        return f"try_cast(regexp_substr({cell_ref}, '[0-9]+') AS int)"

    def column_number_sql(cell_ref: str) -> str:
        return f"""aggregate(split(regexp_substr({cell_ref}, '[A-Z]{{1,3}}'), ''), 0,
            (total, letter) -> total * 26 + ascii(letter) - 64)"""

    start = f"substring_index({address}, ':', 1)"
    end = f"substring_index({address}, ':', -1)"
    return f"""struct({row_number_sql(start)} AS min_row, {row_number_sql(end)} AS max_row,
        {column_number_sql(start)} AS min_col, {column_number_sql(end)} AS max_col)"""


def format_address() -> Column:
    """Format a row's four range bounds in A1 notation, such as ``C8:F50``."""

    def column_letters_sql(col_no: str) -> str:
        return f"""IF({col_no} > 702, chr(65 + ({col_no} - 703) DIV 676 % 26), ''),
            IF({col_no} > 26, chr(65 + ({col_no} - 27) DIV 26 % 26), ''),
            chr(65 + ({col_no} - 1) % 26)"""

    return F.expr(
        f"concat({column_letters_sql('min_col')}, min_row, ':', {column_letters_sql('max_col')}, max_row)"
    )


def _struct_array_literal(structs: list[dict], schema_ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(structs)), f"array<struct<{schema_ddl}>>")
