"""Operators for fixed cell ranges of a sheet.

``aggregate_sheets`` turns a cell table into one row per sheet with ``cells`` and ``last_row``, the
same structure that ``read_sheet`` returns for files. Functions that take ``sheets`` accept either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.cells import cell_text, has_value
from sheetpress.functions.grids import grid_sql
from sheetpress.functions.ranges import (
    bounds_sql,
    in_any_range,
    in_any_range_sql,
    layout_column,
    overlap_sql,
    parse_address_sql,
)
from sheetpress.layouts import DEFAULT_SHEET, CellRange, Layout

# The columns that identify a sheet in a cell table.
SHEET_KEYS = ["workbook_id", "sheet_name"]


def aggregate_sheets(
    cells: DataFrame, ranges: Sequence[CellRange], sheet: str | None = DEFAULT_SHEET
) -> DataFrame:
    """Collect values within ``ranges`` into one row per sheet named ``sheet`` (any name if None).

    Cells outside the ranges only contribute to ``last_row``, before the shuffle, so row size is
    bounded by the ranges regardless of sheet size.
    """
    if sheet is not None:
        cells = cells.filter(F.col("sheet_name") == sheet)
    cell_struct = F.struct("row_no", "col_no", "kind", cell_text().alias("cell_text"))
    return (
        cells.withColumn(
            "cell", F.when(in_any_range(ranges) & has_value(), cell_struct)
        )
        .groupBy(SHEET_KEYS)
        .agg(F.expr("max(row_no) AS last_row"), F.expr("collect_list(cell) AS cells"))
    )


def aggregate_range_values(
    cells: DataFrame, ranges: Sequence[CellRange], sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Run ``aggregate_sheets`` with range filter pushdown, when the true last row is not needed."""
    return aggregate_sheets(cells.filter(in_any_range(ranges)), ranges, sheet)


def explode_range_positions(
    sheets: DataFrame, key: str, bounds: CellRange
) -> DataFrame:
    """Explode a range into one row per grid position. Blanks have null ``kind`` and empty text."""
    return (
        sheets.selectExpr(
            key, f"posexplode({grid_sql(bounds_sql(bounds), None)}) AS (down, line)"
        )
        .selectExpr(key, "down", "posexplode(line) AS (across, cell)")
        .selectExpr(
            key,
            f"down + {bounds.min_row} AS row_no",
            f"across + {bounds.min_col} AS col_no",
            "cell.kind",
            "coalesce(cell.cell_text, '') AS cell_text",
        )
    )


def extract_section_rows(
    sheets: DataFrame, keys: Sequence[str], layout: Layout | None = None
) -> DataFrame:
    """Return one row per section grid row, with ``section_no``, ``row_no`` and a ``texts`` array
    in which blanks are null. Uses the fallback layout if ``layout`` is None."""
    return (
        sheets.withColumn("section", F.explode(layout_column(layout)))
        .selectExpr(
            *keys, "section", f"posexplode({grid_sql('section')}) AS (down, texts)"
        )
        .selectExpr(
            *keys, "section.section_no", "section.min_row + down AS row_no", "texts"
        )
    )


def count_misleading_cells(
    sheets: DataFrame, key: str, ranges: Sequence[CellRange]
) -> DataFrame:
    """Count content in ``ranges`` that loses information when printed: formulas, formulas with no
    cached result, errors, percent-formatted numbers and merged ranges. Requires sheets read from
    files."""
    conditions = {
        "n_formulas": "cell.has_formula",
        "n_without_result": "cell.has_formula AND cell.kind IS NULL",
        "n_errors": "cell.kind = 'error'",
        "n_percentages": "cell.is_percent",
    }
    in_ranges_sql = in_any_range_sql("cell", ranges)
    overlaps_ranges_sql = " OR ".join(
        overlap_sql("area", bounds_sql(bounds)) for bounds in ranges
    )
    merged_bounds_sql = f"transform(merged, address -> {parse_address_sql('address')})"
    return sheets.selectExpr(
        key,
        *[
            f"size(filter(cells, cell -> {condition} AND {in_ranges_sql})) AS {name}"
            for name, condition in conditions.items()
        ],
        f"size(filter({merged_bounds_sql}, area -> {overlaps_ranges_sql})) AS n_merged",
    )


def build_sheet_inventory(chunks: DataFrame, key: str) -> DataFrame:
    """Aggregate decoded file chunks into one row per sheet with its extent and value count."""
    return chunks.groupBy(key, "sheet_no", "sheet_name", "visibility").agg(
        F.max("last_row").alias("last_row"),
        F.max("last_col").alias("last_col"),
        F.sum("n_values").alias("n_values"),
    )
