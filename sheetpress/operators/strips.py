"""Encode which cells of a sheet are non-empty as bitmasks.

A *strip* covers 64 rows of one column, starting at row ``top``, with one bit of ``mask`` per row.
Cells are aggregated into strips before any shuffle, which greatly reduces the rows shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.cells import has_value
from sheetpress.operators.joins import salted_join
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.storage import reliable_checkpoint

STRIP_ROWS = 64


def build_column_strips(cells: DataFrame) -> DataFrame:
    """Group stored cells, including blanks, into strips with ``last_row`` and an occupancy ``mask``."""
    bit_index_sql = f"pmod(row_no, {STRIP_ROWS})"
    return (
        cells.withColumn("filled", has_value())
        .groupBy(*SHEET_KEYS, "col_no", F.expr(f"row_no - {bit_index_sql} AS top"))
        .agg(
            F.expr(f"bit_or(shiftleft(bigint(filled), {bit_index_sql})) AS mask"),
            F.expr("max(row_no) AS last_row"),
        )
    )


def join_column_strips(
    cells: DataFrame, metadata: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Build strips and join sheet or workbook metadata, salting by row range to split tall sheets."""
    return salted_join(
        reliable_checkpoint(build_column_strips(cells)),
        metadata,
        join_keys,
        F.expr("top DIV 4096"),
    )


def mask_below_row_sql(row_no: str) -> str:
    """Build SQL for the strip bitmask of rows after ``row_no``. A null row gives a mask of 0."""
    return f"""CASE WHEN {row_no} < top THEN -1L
        WHEN {row_no} - top < {STRIP_ROWS} THEN shiftleft(-2L, {row_no} - top) ELSE 0L END"""


def mask_within_bounds_sql(bounds: str) -> str:
    """Build SQL for the strip bitmask of positions within ``bounds``."""
    row_mask_sql = f"{mask_below_row_sql(f'{bounds}.min_row - 1')} & ~{mask_below_row_sql(f'{bounds}.max_row')}"
    return f"IF(col_no >= {bounds}.min_col AND col_no <= {bounds}.max_col, {row_mask_sql}, 0L)"


def explode_row_mask(strips: DataFrame, mask_sql: str = "mask") -> DataFrame:
    """Explode each strip into one row per set bit of ``mask_sql``, adding its ``row_no``."""
    exploded = strips.selectExpr(
        "*", f"explode(sequence(top, top + {STRIP_ROWS - 1})) AS row_no"
    )
    return exploded.filter(f"getbit({mask_sql}, row_no - top) = 1")
