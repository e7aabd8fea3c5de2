"""Expressions for extracting cell values.

A *cell table* has one row per position, with a ``kind`` and one value column per type. A *formatted
cell* is the compact struct ``(row_no, col_no, kind, cell_text)``. Formatting is lossless, so the
typed value of a formatted cell can be recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetpress.functions.printing import format_value_sql

# Maps each cell kind to the cell table column that holds its value.
VALUE_COLUMNS = {
    "string": "string_value",
    "float": "float_value",
    "datetime": "ts_value",
    "int": "int_value",
    "bool": "bool_value",
    "time": "span_micros",
    "duration": "span_micros",
    "error": "string_value",
}


def has_value() -> Column:
    """Return whether a cell table row is non-blank. An empty string counts as a value."""
    cases = [
        f"WHEN '{kind}' THEN {column} IS NOT NULL"
        for kind, column in VALUE_COLUMNS.items()
    ]
    return F.expr(f"CASE kind {' '.join(cases)} ELSE false END")


def cell_text() -> Column:
    """Return the display text of a cell table row, or null if the cell is blank."""
    cases = [
        f"WHEN '{k}' THEN {format_value_sql(k, column)}"
        for k, column in VALUE_COLUMNS.items()
    ]
    return F.expr(f"CASE kind {' '.join(cases)} END")


def cell_number() -> Column:
    """Return the value of a cell table row as a double, or null if it is not a finite number."""
    return F.expr(
        """CASE WHEN kind = 'int' THEN double(int_value)
                WHEN kind = 'float' AND abs(float_value) < double('inf') THEN float_value END"""
    )


def normalize_label_sql(text: str) -> str:
    """Lowercase a label and trim surrounding spaces and colons. Null becomes an empty string."""
    return f"lower(btrim(coalesce({text}, ''), ' :'))"


def number_sql(cell: str) -> str:
    """Extract a finite number from a formatted cell, else null. String cells are never parsed."""
    return f"""CASE WHEN {cell}.kind IN ('int', 'float')
        AND {cell}.cell_text NOT IN ('nan', 'inf', '-inf') THEN double({cell}.cell_text) END"""


def datetime_sql(cell: str) -> str:
    """Extract the timestamp from a formatted datetime cell, or null for other kinds."""
    return f"CASE {cell}.kind WHEN 'datetime' THEN CAST({cell}.cell_text AS timestamp_ntz) END"


def bool_sql(cell: str) -> str:
    """Extract the value from a formatted boolean cell, or null for other kinds."""
    return f"CASE {cell}.kind WHEN 'bool' THEN {cell}.cell_text = 'True' END"
