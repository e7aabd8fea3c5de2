"""Compare each revision of a workbook with the previous revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.cells import cell_text, has_value
from sheetpress.functions.ranges import in_any_range
from sheetpress.layouts import DEFAULT_SHEET, STANDARD_LAYOUT, Layout, get_layout_ranges
from sheetpress.operators.joins import salted_join, bitmap_prefilter
from sheetpress.operators.skew import with_preceding_max
from sheetpress.storage import reliable_checkpoint

# Revisions are compared in column chunks of this many rows.
_CHUNK_ROWS = 256
_CHUNK_KEYS = ["sheet_name", "col_no", "stretch_no"]
_REVISION_PAIR_KEYS = ["workbook_id", "previous_id"]


def get_revision_pairs(workbooks: DataFrame) -> DataFrame:
    """Return ``workbook_id`` and ``previous_id`` for consecutive revisions of each path.

    Revisions are ordered by modification time, then id.
    """
    sort_cols = ["modification_time", "workbook_id"]
    with_previous = with_preceding_max(
        workbooks, "path", sort_cols, F.struct(*sort_cols), "previous"
    )
    pairs = with_previous.selectExpr(
        "workbook_id", "previous.workbook_id AS previous_id"
    )
    return pairs.filter("previous_id IS NOT NULL")


def find_changed_cells(
    workbooks: DataFrame,
    cells: DataFrame,
    sheet: str = DEFAULT_SHEET,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return one row per cell whose kind or text differs between consecutive revisions.

    ``in_layout`` is true if the cell is on ``sheet`` and covered by ``layout``. Workbooks with only
    one revision are prefiltered during the scan. The rest are compared in column chunks, which
    distributes large workbooks across the cluster. Only chunks that differ are exploded into cells.
    """
    pairs = reliable_checkpoint(get_revision_pairs(workbooks))
    sources = pairs.withColumn("source_id", F.explode(F.array(_REVISION_PAIR_KEYS)))
    revised = bitmap_prefilter(
        cells.withColumnRenamed("workbook_id", "source_id"), sources.select("source_id")
    )
    chunks = salted_join(
        reliable_checkpoint(_group_column_chunks(revised)),
        sources,
        ["source_id"],
        "stretch_no",
    )
    values_by_row_sql = """map_zip_with(map_from_entries(older), map_from_entries(newer),
        (row_no, old, new) -> struct(old AS old, new AS new))"""
    change_type_sql = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        chunks.groupBy(*_REVISION_PAIR_KEYS, *_CHUNK_KEYS)
        .agg(
            F.expr(
                "flatten(collect_list(values) FILTER (WHERE source_id = previous_id)) AS older"
            ),
            F.expr(
                "flatten(collect_list(values) FILTER (WHERE source_id = workbook_id)) AS newer"
            ),
        )
        .filter("older != newer")
        .selectExpr(
            *_REVISION_PAIR_KEYS,
            *_CHUNK_KEYS,
            f"explode({values_by_row_sql}) AS (row_no, both)",
        )
        .select("*", "both.*")
        .filter("old IS DISTINCT FROM new")
        .select(
            "workbook_id",
            "sheet_name",
            "row_no",
            "col_no",
            "previous_id",
            F.expr(change_type_sql).alias("change_type"),
            F.col("old.text").alias("old_text"),
            F.col("new.text").alias("new_text"),
            (
                (F.col("sheet_name") == sheet) & in_any_range(get_layout_ranges(layout))
            ).alias("in_layout"),
        )
    )


def _group_column_chunks(cells: DataFrame) -> DataFrame:
    return (
        cells.filter(has_value())
        .withColumns(
            {"stretch_no": F.expr(f"row_no DIV {_CHUNK_ROWS}"), "text": cell_text()}
        )
        .groupBy("source_id", *_CHUNK_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(row_no, struct(kind, text)))) AS values"
            )
        )
    )
