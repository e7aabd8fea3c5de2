"""Test that archiving preserves every stored cell and writes each file version exactly once."""

import pytest
from pyspark.sql import functions as F

from sheetpress import storage
from sheetpress.operators import archive
from sheetpress.sources.tables import SCHEMAS, read_table, read_tables
from tests.support.awkward import IN_GAP
from tests.support.tables import assert_rows_equal, collect_tuples
from tests.support.workbooks import (
    make_file_row,
    list_relative_paths,
    make_main_sheet_workbook,
    make_workbook,
)

FIRST_BATCH = [
    make_file_row("a.xlsx", make_main_sheet_workbook(A1=1)),
    make_file_row("bad.xlsx", b"x"),
]
SECOND_BATCH = [
    make_file_row("a.xlsx", make_main_sheet_workbook(A1=2), IN_GAP),
    make_file_row("b.xlsx", make_main_sheet_workbook(A1=3)),
]
ALL_VALUES = [("a.xlsx", 1), ("a.xlsx", 2), ("b.xlsx", 3)]


def archive_batch(spark, rows, archive_dir, partitions=1):
    files_df = spark.createDataFrame(rows, SCHEMAS["landing_files"]).repartition(
        partitions
    )
    archive.archive_files(
        files_df, spark.createDataFrame([], SCHEMAS["job_settings"]), str(archive_dir)
    )


def read_archived_values(spark, archive_dir):
    workbooks_df, cells_df = read_tables(
        spark, str(archive_dir), "opened_workbooks", "sheet_cells"
    )
    return workbooks_df.join(cells_df, "workbook_id", "full").select(
        "path", "int_value"
    )


def test_preserves_blank_cell_positions_and_large_integer_precision(spark, tmp_path):
    digits = "1389194720562973789775"
    rows = f'<row r="2"><c r="C2"/><c><v>{digits}</v></c></row><row r="9"><c r="F9"><f/></c></row>'
    content = make_workbook({"Database": f"<sheetData>{rows}</sheetData>"})
    archive_batch(spark, [make_file_row("a.xlsx", content)], tmp_path)

    cells_df = read_table(spark, str(tmp_path), "sheet_cells")
    assert_rows_equal(
        cells_df.select("row_no", "col_no", "kind", "string_value"),
        [(2, 3, None, None), (2, 4, "string", digits), (9, 6, None, None)],
    )


def test_incremental_loads_are_idempotent_and_ids_are_deterministic(spark, tmp_path):
    archive_batch(spark, FIRST_BATCH, tmp_path / "stepwise")
    archive_batch(spark, SECOND_BATCH, tmp_path / "stepwise")
    paths_before_replay = list_relative_paths(tmp_path / "stepwise")
    archive_batch(spark, FIRST_BATCH + SECOND_BATCH, tmp_path / "stepwise")
    archive_batch(spark, SECOND_BATCH + FIRST_BATCH, tmp_path / "at once", partitions=3)

    assert list_relative_paths(tmp_path / "stepwise") == paths_before_replay
    assert_rows_equal(read_archived_values(spark, tmp_path / "stepwise"), ALL_VALUES)
    for table in ("opened_workbooks", "sheet_cells"):
        assert_rows_equal(
            *[
                collect_tuples(read_table(spark, str(path), table))
                for path in tmp_path.iterdir()
            ]
        )


def test_retry_after_crash_between_commits_does_not_duplicate_cells(
    spark, tmp_path, monkeypatch
):
    def fail_workbooks_commit(session, staging_path, target_path):
        if "opened_workbooks" in target_path:
            raise OSError("made-up crash")
        original_rename(session, staging_path, target_path)

    original_rename = storage.rename
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "rename", fail_workbooks_commit)
        archive_batch(spark, FIRST_BATCH, tmp_path)
    archive_batch(spark, FIRST_BATCH + SECOND_BATCH, tmp_path)

    assert_rows_equal(read_archived_values(spark, tmp_path), ALL_VALUES)


def test_rejects_workbook_id_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "workbook_id", lambda: F.length("path").cast("bigint"))
    archive_batch(spark, FIRST_BATCH, tmp_path)
    with pytest.raises(ValueError, match="a.xlsx and b.xlsx"):
        archive_batch(spark, SECOND_BATCH[1:], tmp_path)

    assert_rows_equal(read_archived_values(spark, tmp_path), ALL_VALUES[:1])
