"""Test that restarted streams produce the same results as a batch query over all rows."""

from random import Random

import pytest

from sheetpress import storage
from sheetpress.plans import sql, streams
from sheetpress.plans.catalog import JOBS
from tests.support.tables import (
    add_rows,
    assert_rows_equal,
    run_sql,
    read_stored_rows,
    collect_tuples,
)
from tests.support.workbooks import SAVED_AT, make_file_row, make_main_sheet_workbook

TABLES = ("file_arrivals", "conversion_ledger")


def append_source_batch(source_dir, data_dir, batch_index):
    """Append one of two random halves of each table, so the second batch has many late rows."""
    for table in TABLES:
        rows = [tuple(row.values()) for row in read_stored_rows(source_dir, table)]
        Random(5).shuffle(rows)
        add_rows(data_dir, table, rows[batch_index::2])


@pytest.mark.parametrize(
    "name",
    [
        "stream_new_versions",
        "stream_arrival_windows",
        "stream_upload_bursts",
        "stream_ledger_state",
        "stream_conversion_progress",
        "stream_failure_alerts",
    ],
)
def test_late_data_updates_stored_result(spark, sample_dir, tmp_path, name):
    for batch_index in range(2):
        append_source_batch(sample_dir, tmp_path, batch_index)
        result_df = JOBS[name](spark, str(tmp_path), f"{tmp_path}/work")
        assert_rows_equal(
            result_df, collect_tuples(run_sql(tmp_path, sql.build_query(name)))
        )


def test_batch_replay_after_upsert_is_idempotent(
    spark, sample_dir, tmp_path, monkeypatch
):
    def rename_then_fail(*args):
        original_rename(*args)
        raise OSError("made-up crash")

    original_rename = storage.rename
    append_source_batch(sample_dir, tmp_path, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "rename", rename_then_fail)
        streams.stream_ledger_state(spark, str(tmp_path), f"{tmp_path}/work")
    append_source_batch(sample_dir, tmp_path, 1)
    state_df = streams.stream_ledger_state(spark, str(tmp_path), f"{tmp_path}/work")

    assert_rows_equal(
        state_df,
        collect_tuples(run_sql(tmp_path, sql.build_query("stream_ledger_state"))),
    )


def test_section_rows_are_appended_once_across_runs(spark, tmp_path):
    for name in ("a", "b"):
        add_rows(
            tmp_path,
            "landing_files",
            [make_file_row(f"{name}.xlsx", make_main_sheet_workbook(B1=name))],
        )
        sections_df = streams.stream_sections(spark, str(tmp_path), f"{tmp_path}/work")

    assert_rows_equal(
        sections_df, [("a.xlsx", 1, 1, "|a", 1), ("b.xlsx", 1, 1, "|b", 1)]
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, tmp_path):
    add_rows(tmp_path, "file_arrivals", [("a.xlsx", "lab", SAVED_AT, 1, SAVED_AT)])
    streams.stream_new_versions(spark, str(tmp_path), f"{tmp_path}/work")
    (tmp_path / "work/checkpoint").rename(tmp_path / "mislaid")

    with pytest.raises(ValueError, match="without its checkpoint"):
        streams.stream_new_versions(spark, str(tmp_path), f"{tmp_path}/work")
