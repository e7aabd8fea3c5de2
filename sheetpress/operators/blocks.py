"""Find blocks of adjacent cells (connected components) on sheets of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.operators.components import connected_components, find_component_roots
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.operators.strips import (
    STRIP_ROWS,
    build_column_strips,
    explode_row_mask,
)
from sheetpress.storage import reliable_checkpoint

_TILE_COLS = 64
# Pad a tile's column-major index so that the end of one column is not adjacent to the next.
_STRIDE = 2 * STRIP_ROWS
# (row, column) offsets of the four neighbours that follow a cell in row-major order.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_blocks(cells: DataFrame) -> DataFrame:
    """Return one row per connected component of non-blank cells, including diagonal neighbours.

    Each row has the block's bounds, ``n_cells`` and ``anchor_col``, the first column of its top row.
    Sheets are partitioned into tiles that are labelled independently. Only fragments on a tile
    boundary are then merged, so no task has to hold an entire large sheet.
    """
    fragments = reliable_checkpoint(_find_tile_fragments(cells))
    boundary_fragments = fragments.filter("size(rim) > 0").withColumn(
        "node", F.concat_ws(":", "min_row", "anchor_col", *SHEET_KEYS)
    )
    merged_blocks = (
        boundary_fragments.join(
            connected_components(_find_boundary_edges(boundary_fragments)),
            "node",
            "left",
        )
        .groupBy(*SHEET_KEYS, F.coalesce("component", "node"))
        .agg(*_merged_bounds())
    )
    interior_blocks = fragments.filter("size(rim) = 0").drop("rim")
    return interior_blocks.union(merged_blocks.select(interior_blocks.columns))


def _find_tile_fragments(cells: DataFrame) -> DataFrame:
    """Find the blocks within each tile, listing their cells on the tile boundary in ``rim``."""
    tile_keys = [*SHEET_KEYS, "top", "left"]
    labelled_runs = (
        _runs(cells)
        .withColumn("left", F.expr(f"col_no - pmod(col_no, {_TILE_COLS})"))
        .withColumn("place", F.expr(f"(col_no - left) * {_STRIDE} + (min_row - top)"))
        .groupBy(tile_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, n_cells, min_row, col_no))) AS runs"
            )
        )
        .withColumn("fragment", F.arrow_udf(_label_runs, "array<int>")("runs"))
        .selectExpr(*tile_keys, "inline(arrays_zip(runs, fragment))")
        .selectExpr(
            *tile_keys,
            "fragment",
            "runs.*",
            "runs.min_row + (runs.n_cells - 1) AS max_row",
        )
    )
    boundary_rows_sql = f"""IF(col_no - left IN (0, {_TILE_COLS - 1}), sequence(min_row, max_row),
        array_intersect(array(min_row, max_row), array(top, top + {STRIP_ROWS - 1})))"""
    boundary_cells_sql = (
        f"transform({boundary_rows_sql}, down -> struct(down AS row_no, col_no))"
    )
    return (
        labelled_runs.selectExpr(
            "*", "col_no AS anchor_col", "col_no AS min_col", "col_no AS max_col"
        )
        .groupBy(*tile_keys, "fragment")
        .agg(
            *_merged_bounds(),
            F.expr(f"flatten(collect_list({boundary_cells_sql})) AS rim"),
        )
        .drop("top", "left", "fragment")
    )


def _runs(cells: DataFrame) -> DataFrame:
    """Run-length encode the non-blank cells of each column strip as ``min_row`` and ``n_cells``."""
    run_starts = explode_row_mask(
        build_column_strips(cells), "mask & ~shiftleft(mask, 1)"
    )
    length_sql = (
        "instr(reverse(bin(shiftrightunsigned(mask, row_no - top))) || '0', '0') - 1"
    )
    return run_starts.selectExpr(
        *SHEET_KEYS, "top", "col_no", "row_no AS min_row", f"{length_sql} AS n_cells"
    )


def _merged_bounds() -> list[Column]:
    """Return the aggregates that compute a block's bounds, anchor and cell count from its parts."""
    return [
        F.expr("min(min_row) AS min_row"),
        F.expr("min(struct(min_row, anchor_col)).anchor_col AS anchor_col"),
        F.expr("max(max_row) AS max_row"),
        F.expr("min(min_col) AS min_col"),
        F.expr("max(max_col) AS max_col"),
        F.expr("sum(n_cells) AS n_cells"),
    ]


def _find_boundary_edges(fragments: DataFrame) -> DataFrame:
    boundary_cells = fragments.select(*SHEET_KEYS, "node", F.inline("rim"))
    neighbours_sql = ", ".join(
        f"struct(row_no + {row_offset}L AS row_no, col_no + {col_offset}L AS col_no)"
        for row_offset, col_offset in _FORWARD_NEIGHBOUR_OFFSETS
    )
    neighbours = F.explode(F.expr(f"array({neighbours_sql})")).alias("neighbour")
    candidates = boundary_cells.select(*SHEET_KEYS, "node", neighbours).selectExpr(
        *SHEET_KEYS, "node AS a", "neighbour.*"
    )
    edges = candidates.join(
        boundary_cells.withColumnRenamed("node", "b"), [*SHEET_KEYS, "row_no", "col_no"]
    )
    return edges.select("a", "b").distinct()


def _label_runs(tiles: pa.Array) -> pa.Array:
    """Label each tile's sorted runs with the ``place`` of the first run in their fragment.

    Each run gets an edge to the first adjacent run in the column on either side. For any two
    adjacent runs, one is the other's first match, so no edge is missed.
    """
    runs = tiles.flatten()
    run_counts = tiles.value_lengths().to_numpy()
    positions = runs.field("place").to_numpy()
    starts = (
        np.repeat(np.arange(len(tiles)) * 2 * _TILE_COLS * _STRIDE, run_counts)
        + positions
    )
    ends = starts + runs.field("n_cells").to_numpy()
    edge_sources, edge_targets = [], []
    for offset in (-_STRIDE, _STRIDE):
        candidates = np.minimum(np.searchsorted(ends, starts + offset), len(runs) - 1)
        is_adjacent = (ends[candidates] >= starts + offset) & (
            starts[candidates] <= ends + offset
        )
        edge_sources.append(np.flatnonzero(is_adjacent))
        edge_targets.append(candidates[is_adjacent])
    labels = find_component_roots(
        len(runs), np.concatenate(edge_sources), np.concatenate(edge_targets)
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(run_counts)), positions[labels]
    )
