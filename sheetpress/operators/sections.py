"""Extract sections from a cell table using per-workbook layouts.

A configured section can span the full height of a sheet, so sheets and sections are both split into
fixed-size row bands and joined on the band. No task needs more than one band of a sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.cells import cell_text, has_value
from sheetpress.functions.grids import grid_height_sql, grid_sql, starts_page_sql
from sheetpress.functions.ranges import in_range_sql
from sheetpress.operators.settings import filter_workbooks_with_sheet, with_layout
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.storage import reliable_checkpoint

_BAND_ROWS = 512
# Sheets are hashed into this many slots to cap the size of the broadcast bounding-box table.
_REACH_SLOTS = 2**20


def extract_section_bands(
    workbooks: DataFrame, cells: DataFrame, jobs: DataFrame, sections: DataFrame
) -> DataFrame:
    """Extract the sections of the job's layout from each workbook that has the job's sheet.

    Returns one row per section band with ``workbook_id``, ``section_no``, ``place`` (0-based index
    in the layout), ``title``, ``starts_page``, ``grid`` (the band's cell texts) and ``rows_before``
    (its row offset in the section). A section with no rows yields one band with an empty grid, and
    an empty layout yields one row of nulls.
    """
    sheets = reliable_checkpoint(
        with_layout(filter_workbooks_with_sheet(workbooks, jobs), sections)
    )
    cells_by_band = _group_values_by_band(cells, sheets)
    # Both uses of the bands need the same columns, so Spark scans and shuffles the cells once.
    last_row = F.expr("max(array_max(cells.row_no)) AS last_row")
    end_row_sql = f"section.min_row + greatest({grid_height_sql('section')} - 1, 0)"
    band_ids_sql = (
        f"sequence(section.min_row DIV {_BAND_ROWS}, ({end_row_sql}) DIV {_BAND_ROWS})"
    )
    band_bounds_sql = f"""struct(
        int(greatest(section.min_row, band * {_BAND_ROWS})) AS min_row,
        int(least(section.max_row, (band + 1) * {_BAND_ROWS} - 1)) AS max_row,
        section.min_col AS min_col, section.max_col AS max_col)"""
    return (
        sheets.join(cells_by_band.groupBy(SHEET_KEYS).agg(last_row), SHEET_KEYS, "left")
        .fillna({"last_row": 0})
        .selectExpr(
            *SHEET_KEYS, "last_row", "posexplode_outer(layout) AS (place, section)"
        )
        .selectExpr("*", f"explode_outer({band_ids_sql}) AS band")
        .join(cells_by_band.hint("merge"), [*SHEET_KEYS, "band"], "left")
        .withColumns(
            {
                "cells": F.expr("coalesce(cells, array())"),
                "part": F.expr(band_bounds_sql),
            }
        )
        .selectExpr(
            "workbook_id",
            "section.section_no",
            "place",
            "section.title",
            f"{starts_page_sql('section')} AS starts_page",
            "part.min_row - section.min_row AS rows_before",
            f"IF(section IS NULL, NULL, {grid_sql('part')}) AS grid",
        )
    )


def explode_section_positions(bands: DataFrame) -> DataFrame:
    """Explode bands into one row per grid position, with 1-based indices within each section."""
    section_cols = ["workbook_id", "section_no", "title", "rows_before"]
    return (
        bands.selectExpr(*section_cols, "posexplode_outer(grid) AS (down, texts)")
        .selectExpr(*section_cols, "down", "posexplode(texts) AS (across, text)")
        .selectExpr(
            "workbook_id",
            "section_no",
            "rows_before + down + 1 AS grid_row",
            "across + 1 AS grid_col",
            "title",
            "coalesce(text, '') AS cell_text",
        )
    )


def assemble_sections(bands: DataFrame) -> DataFrame:
    """Merge bands into one row per workbook and ``section``. Section area bounds the grid size."""
    grid = F.expr("flatten(sort_array(collect_list(struct(rows_before, grid))).grid)")
    section_cols = ["section_no", "title", "starts_page"]
    grouped = bands.filter("section_no IS NOT NULL").groupBy(
        "workbook_id", *section_cols
    )
    return grouped.agg(
        F.struct(*section_cols, grid.alias("grid")).alias("section")
    ).drop(*section_cols)


def assemble_documents(bands: DataFrame) -> DataFrame:
    """Merge bands into one row per workbook with an array of ``sections`` and their full grids.

    Intended for outputs with one value per page. Row size is bounded by the layout's area.
    """
    band_sql = "struct(section_no, rows_before, title, starts_page, grid)"
    workbook_bands = bands.groupBy("workbook_id").agg(
        F.expr(f"sort_array(collect_list({band_sql})) bands")
    )
    return workbook_bands.selectExpr(
        "workbook_id",
        """transform(filter(bands, band -> band.rows_before = 0), head -> struct(
            head.section_no AS section_no, head.title AS title, head.starts_page AS starts_page,
            flatten(filter(bands, band -> band.section_no = head.section_no).grid) AS grid)
        ) AS sections""",
    )


def _group_values_by_band(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Collect the non-empty ``cells`` within the layout's bounding box, per sheet and band, plus a
    sentinel in column 0 of the band's last stored row. Rows below the box go to the last band.

    The boxes are broadcast by hash slot to avoid a shuffle. Sheets that collide in a slot share a
    combined box, which may let extra cells through but never drops required ones.
    """
    slot = F.pmod(F.xxhash64(*SHEET_KEYS), F.lit(_REACH_SLOTS)).alias("slot")
    bounding_box_sql = """struct(
        min(array_min(layout.min_row)) AS min_row, max(array_max(layout.max_row)) AS max_row,
        min(array_min(layout.min_col)) AS min_col, max(array_max(layout.max_col)) AS max_col)"""
    bounding_boxes = sheets.groupBy(slot).agg(F.expr(bounding_box_sql).alias("reach"))
    is_printed = F.expr(in_range_sql("struct(row_no, col_no)", "reach")) & has_value()
    cell_struct = F.struct("row_no", "col_no", cell_text().alias("cell_text"))
    sentinel_sql = (
        "struct(max(row_no) AS row_no, 0 AS col_no, string(NULL) AS cell_text)"
    )
    return (
        cells.select("*", slot)
        .join(F.broadcast(bounding_boxes), "slot")
        .withColumn("cell", F.when(is_printed, cell_struct))
        .groupBy(
            *SHEET_KEYS,
            F.expr(f"nvl(least(row_no, reach.max_row) DIV {_BAND_ROWS}, 0) AS band"),
        )
        .agg(F.expr(f"array_append(collect_list(cell), {sentinel_sql}) AS cells"))
    )
