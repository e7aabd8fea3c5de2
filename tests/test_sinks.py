"""Tests for the file sink, the ledger and upsert tables."""

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sheetpress.filesystems import FileStore
from sheetpress.operators import upkeep
from sheetpress.operators.conversion import Conversion, convert_files
from sheetpress.plans.ledger import compact_ledger
from sheetpress.sinks.current import UpsertTable
from sheetpress.sinks.files import build_file_write_step
from sheetpress.sinks.ledger import Ledger, to_ledger_rows
from sheetpress.sources.tables import SCHEMAS
from sheetpress.tasks import run_steps
from tests.support.tables import assert_rows_equal, collect_tuples
from tests.support.workbooks import (
    SAVED_AT,
    list_relative_paths,
    make_files_df,
    make_main_sheet_workbook,
)

SAMPLE_ATTEMPT = ("id", "a.xlsx", SAVED_AT, None, 5)


@pytest.fixture
def attempts(spark):
    return spark.createDataFrame([SAMPLE_ATTEMPT], SCHEMAS["conversion_ledger"])


def test_file_sink_overwrites_existing_files_and_skips_nulls(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(b"old")
    files_df = spark.createDataFrame(
        [("a.gz", b"new"), ("sub/b%20 #.pdf", b""), ("c", None)],
        "name string, data binary",
    )
    result_df = run_steps(
        files_df, build_file_write_step(spark, str(tmp_path), F.col("name"), "data")
    )

    assert_rows_equal(
        result_df, [("a.gz", True), ("sub/b%20 #.pdf", True), ("c", False)]
    )
    assert list_relative_paths(tmp_path) == {"a.gz", "sub/b%20 #.pdf"}
    assert (tmp_path / "a.gz").read_bytes() == b"new"


def test_file_store_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="outside"):
        FileStore(f"file:{tmp_path}/out").write("sub/../../a.pdf", b"x")
    assert not list_relative_paths(tmp_path)


def test_file_store_sets_mtime_or_raises_if_unsupported(tmp_path, monkeypatch):
    store = FileStore(f"file:{tmp_path}")
    store.write("local", b"x", modified_micros=1_500_000)
    # Any file system other than LocalFileSystem can simulate a remote store.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(store, "_locate", lambda name: (remote_fs, f"bucket/{name}"))
    store.write("timeless", b"x")
    with pytest.raises(OSError, match="cannot set the modification time"):
        store.write("timed", b"x", modified_micros=1_500_000)

    assert (tmp_path / "local").stat().st_mtime == 1.5
    assert list_relative_paths(tmp_path) == {"local", "bucket/timeless"}


def test_task_retry_after_pdf_write_creates_no_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    files_df = make_files_df(
        spark, {f"{n}.xlsx": make_main_sheet_workbook(A1=n) for n in range(8)}
    )
    ledger_df = to_ledger_rows(convert_files(files_df, Conversion(f"{tmp_path}/out")))
    ledger = Ledger(spark, f"{tmp_path}/ledger").create()
    ledger.append(ledger_df.mapInArrow(fail_first_attempt, ledger_df.schema))

    assert_rows_equal(
        ledger.read().select("dest_path"),
        [(f"{tmp_path}/out/{n}.pdf",) for n in range(8)],
    )
    assert list_relative_paths(tmp_path / "out") == {f"{n}.pdf" for n in range(8)}


def test_ledger_append_is_idempotent_and_atomic(spark, attempts, tmp_path):
    ledger = Ledger(spark, str(tmp_path)).create()
    ledger.append(attempts, "first")
    ledger.append(attempts, "first")
    failing_df = attempts.withColumn(
        "id", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        ledger.append(attempts.union(failing_df))

    assert_rows_equal(ledger.read(), [SAMPLE_ATTEMPT])


def test_ledger_schema_evolution_is_visible_to_all_readers(spark, attempts, tmp_path):
    ledger = Ledger(spark, str(tmp_path), "widened").create()
    ledger.append(attempts)
    ledger.append(attempts.withColumn("outcome", F.lit("unreadable")))

    expected = [(*SAMPLE_ATTEMPT, None), (*SAMPLE_ATTEMPT, "unreadable")]
    assert_rows_equal(spark.sql("SELECT * FROM widened"), expected)
    assert_rows_equal(Ledger(spark, str(tmp_path), "adopted").create().read(), expected)


def test_ledger_rejects_type_and_location_mismatches(spark, attempts, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/a 1%", "placed").create().create()
    with pytest.raises(ValueError, match="holds length as bigint"):
        ledger.append(attempts.withColumn("length", F.lit("five")))
    with pytest.raises(ValueError, match="lies at"):
        Ledger(spark, f"{tmp_path}/b", "placed").create()


def test_job_rerun_writes_new_output_version(spark, sample_dir, tmp_path):
    first_df, second_df = [
        compact_ledger(spark, sample_dir, str(tmp_path)) for _ in range(2)
    ]

    assert len(list((tmp_path / "compacted_ledger").iterdir())) == 2
    assert_rows_equal(first_df, collect_tuples(second_df))


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_changes=2
    )
    batches = [
        {1: [1, 2], 2: [3], 3: [4]},
        {1: [5]},
        {1: [6, 7], 4: [8]},
        {2: [9]},
        {4: [0]},
    ]
    expected = {}
    assert table.read().isEmpty()
    for batch_id, batch in enumerate(batches):
        batch_df = spark.createDataFrame(
            [(k, v) for k in batch for v in batch[k]], table.schema
        )
        assert table.upsert(batch_df, f"batch-{batch_id}")
        assert not table.upsert(batch_df, "batch-0")
        expected |= batch
        assert_rows_equal(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )


def test_ledger_and_cell_refreshes_are_idempotent(spark, tmp_path):
    files_df = make_files_df(
        spark, {"a.xlsx": make_main_sheet_workbook(A1=1), "bad.xlsx": b"x"}
    )
    first_df = upkeep.refresh_ledger(
        files_df, f"{tmp_path}/ledger", Conversion(f"{tmp_path}/out")
    )
    second_df = upkeep.refresh_ledger(
        files_df, f"{tmp_path}/ledger", Conversion(f"{tmp_path}/unused")
    )
    cells = collect_tuples(upkeep.refresh_cells(files_df, f"{tmp_path}/cells"))

    assert_rows_equal(
        second_df, [(*row[:-1], "kept") for row in collect_tuples(first_df)]
    )
    assert not (tmp_path / "unused").exists()
    assert_rows_equal(upkeep.refresh_cells(files_df, f"{tmp_path}/cells"), cells)
