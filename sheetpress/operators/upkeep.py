"""Incrementally update stored results when source files are repaired or modified.

Each job first uses metadata to find the paths that need processing and stages that list. File
contents are read only afterwards, and only those files are decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.functions.paths import is_workbook_file
from sheetpress.functions.ranges import layout_column
from sheetpress.layouts import DEFAULT_SHEET, STANDARD_LAYOUT, Layout
from sheetpress.operators.audits import is_failure, get_latest_path_states
from sheetpress.operators.conversion import Conversion, convert_files, extract_sections
from sheetpress.operators.joins import semi_join
from sheetpress.sinks.current import UpsertTable
from sheetpress.sinks.ledger import Ledger, to_ledger_rows
from sheetpress.sources.tables import SCHEMAS
from sheetpress.sources.workbooks import read_cells
from sheetpress.storage import stage_as_parquet

_CELL_SCHEMA = """path string, row_no int, col_no int, modification_time timestamp_ntz,
    kind string, cell_text string"""


def retry_failures(
    ledger: Ledger, file_batches: Sequence[DataFrame], conversion: Conversion
) -> DataFrame:
    """Retry each path whose latest logged version failed, and append the attempts to the ledger.

    ``file_batches`` is ordered oldest first, and each path is read from the latest batch that
    contains it. Returns the appended rows with each path's ``earlier_failures`` count.
    """
    latest_states = get_latest_path_states(ledger.read())
    failures = stage_as_parquet(
        latest_states.filter(is_failure()).selectExpr(
            "path", "n_failures AS earlier_failures"
        )
    )
    pending_paths = failures.select("path")
    matched_batches = []
    for batch_no, files in enumerate(reversed(file_batches), 1):
        matched_batches.append(semi_join(files, pending_paths))
        if batch_no < len(file_batches):
            pending_paths = stage_as_parquet(
                pending_paths.join(files, "path", "left_anti")
            )
    retry_files = reduce(DataFrame.unionByName, matched_batches).filter(
        is_workbook_file()
    )
    attempts = to_ledger_rows(convert_files(retry_files, conversion))
    appended = ledger.read([ledger.append(attempts)])
    return appended.join(failures, "path").select(*attempts.columns, "earlier_failures")


def refresh_ledger(
    files: DataFrame, location: str, conversion: Conversion
) -> DataFrame:
    """Convert new or strictly newer files and upsert the results into a ledger keyed by path.

    Returns the merged ledger with ``action`` set to ``inserted``, ``updated`` or ``kept``.
    """
    table = UpsertTable(
        files.sparkSession, location, SCHEMAS["conversion_ledger"], ["path"]
    )
    actions = files.select("path", F.lit("inserted").alias("action"))
    if not table.is_new():
        actions = _find_changed_paths(files, table.read())
        files = semi_join(files, actions.select("path"))
    table.upsert(to_ledger_rows(convert_files(files, conversion)))
    merged = table.read()
    annotated = merged.join(actions, "path", "left").fillna({"action": "kept"})
    return annotated.select(*merged.columns, "action")


def refresh_cells(
    files: DataFrame, location: str, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Upsert the values of ``sheet`` from each file into a cell table, and return that table.

    A new or strictly newer file replaces all rows for its path. If the sheet is missing or
    unreadable, the existing rows are left unchanged.
    """
    spark = files.sparkSession
    table = UpsertTable(spark, location, _CELL_SCHEMA, ["path"])
    if not table.is_new():
        changed_paths = _find_changed_paths(files, read_cell_table(spark, location))
        files = semi_join(files, changed_paths.select("path"))
    # A sheet that is now empty yields a tombstone row (null position) that replaces its old cells.
    cells = read_cells(
        files.select("path", "modification_time", "content"), sheet, keep_empty=True
    )
    table.upsert(
        cells.select(
            "path", "row_no", "col_no", "modification_time", "kind", "cell_text"
        )
    )
    return read_cell_table(spark, location)


def read_cell_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the cell table that ``refresh_cells`` maintains at ``location``, excluding tombstones."""
    return (
        UpsertTable(spark, location, _CELL_SCHEMA, ["path"])
        .read()
        .filter("row_no IS NOT NULL")
    )


def compare_rewrites(
    old_files: DataFrame,
    new_files: DataFrame,
    sheet: str = DEFAULT_SHEET,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Classify how the output document changed for each path present in both inputs.

    ``effect`` is ``edited`` or ``unchanged`` if both versions convert, and otherwise ``repaired``,
    ``broken`` or ``still_failing``. Each file is reduced to a hash of its sections before the join.
    """
    common_paths = stage_as_parquet(
        old_files.select("path").join(new_files, "path", "left_semi")
    )

    def compute_digests(files: DataFrame, side: str) -> DataFrame:
        documents = extract_sections(
            semi_join(files, common_paths), layout_column(layout), sheet
        )
        texts_sql = "transform(sections.grid, grid -> transform(flatten(grid), text -> nvl(text, '')))"
        digest_sql = f"sha2(to_json({texts_sql}), 256)"
        return documents.selectExpr(
            "path", f"modification_time {side}_time", f"{digest_sql} {side}"
        )

    effect_sql = """CASE WHEN old = new THEN 'unchanged' WHEN old != new THEN 'edited'
        WHEN new IS NOT NULL THEN 'repaired' WHEN old IS NOT NULL THEN 'broken'
        ELSE 'still_failing' END"""
    joined = compute_digests(old_files, "old").join(
        compute_digests(new_files, "new"), "path"
    )
    return joined.selectExpr("path", "old_time", "new_time", f"{effect_sql} AS effect")


def _find_changed_paths(files: DataFrame, target_df: DataFrame) -> DataFrame:
    latest_mtimes = target_df.groupBy("path").agg(
        F.max("modification_time").alias("known_time")
    )
    return stage_as_parquet(
        files.join(latest_mtimes, "path", "left")
        .filter("known_time IS NULL OR modification_time > known_time")
        .selectExpr("path", "IF(known_time IS NULL, 'inserted', 'updated') AS action")
    )
