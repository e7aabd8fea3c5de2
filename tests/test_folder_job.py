"""End-to-end tests for the folder job on a real file system."""

import os
import shutil
from dataclasses import replace
from datetime import datetime
from unittest import mock

import pytest

from sheetpress import storage
from sheetpress.filesystems import FileStore
from sheetpress.operators.conversion import Conversion, ConversionError
from sheetpress.operators.settings import REQUIRED_SETTINGS, resolve_jobs
from sheetpress.plans.ledger import ledger_status
from sheetpress.plans.streams import stream_ledger_state
from sheetpress.sinks.files import restore_files
from sheetpress.sinks.ledger import Ledger
from sheetpress.sources import trees
from sheetpress.sources.folders import WORKBOOK_PATTERN, scan_files, stream_files
from sheetpress.sources.pdfs import check_pdfs
from sheetpress.sources.tables import read_table, stream_table
from sheetpress.streaming.conversion import (
    FolderJob,
    convert_listed,
    convert_notices,
    convert_stream,
    run_folder_job,
    run_tree_job,
)
from tests.support import plain
from tests.support.awkward import IN_GAP
from tests.support.pdf_reader import pdf_text
from tests.support.tables import add_rows, assert_rows_equal, collect_tuples
from tests.support.workbooks import (
    SAVED_AT,
    make_file_row,
    list_relative_paths,
    make_files_df,
    make_main_sheet_workbook,
    write_files,
    make_sheet_data,
    make_workbook,
)

VALID_WORKBOOK = make_main_sheet_workbook(A1="Operator", B1="op-1", C8=2.5)
MISSING_SHEET_WORKBOOK = make_workbook(
    {"Notes": make_sheet_data(A1="aside"), "Archive": make_sheet_data()}
)


@pytest.fixture
def job(tmp_path):
    conversion = Conversion("/out", root=str(tmp_path))
    return FolderJob("/in", conversion, f"{tmp_path}/ledger", f"{tmp_path}/checkpoint")


def expected_ledger_rows(contents, modification_time=SAVED_AT):
    files = [
        make_file_row(f"file:/in/{name}", content, modification_time)
        for name, content in contents.items()
    ]
    return [plain.File(*file).ledger_row for file in files]


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.mark.parametrize("run_job", [run_folder_job, run_tree_job])
def test_logs_all_workbooks_and_converts_valid_ones(spark, job, tmp_path, run_job):
    included_files = {
        "a.b.xlsx": VALID_WORKBOOK,
        "sub [1]/5% #é+.xlsm": VALID_WORKBOOK,
        "c.xls": MISSING_SHEET_WORKBOOK,
    }
    included_files["~$d.xlsx"] = b"x"
    ignored_files = {
        "e.XLSX": VALID_WORKBOOK,
        "f.csv": VALID_WORKBOOK,
        ".g.xlsx": VALID_WORKBOOK,
        "_h/i.xlsx": VALID_WORKBOOK,
        "j.xlsx": b"",
    }
    write_files(tmp_path / "in", included_files | ignored_files, IN_GAP)

    assert_rows_equal(
        run_job(spark, job).read(), expected_ledger_rows(included_files, IN_GAP)
    )
    assert list_relative_paths(tmp_path / "out") == {"a.b.pdf", "5% #é+.pdf"}
    rendered_text = pdf_text((tmp_path / "out/a.b.pdf").read_bytes())
    assert rendered_text == "Run detailsOperatorop-1Measurements2.5"


@pytest.mark.parametrize("run_job", [run_folder_job, run_tree_job])
def test_converts_file_names_with_special_characters(spark, job, tmp_path, run_job):
    stems = [
        "at 12:30",
        "a:b/c",
        "{d,e}",
        "f*?",
        "g\\h",
        "i\nj",
        " k / l ",
        "m=n/o",
        "測定",
        "%2F",
    ]
    contents = {f"{stem}.xlsx": VALID_WORKBOOK for stem in stems}
    write_files(tmp_path / "in", contents)

    assert_rows_equal(run_job(spark, job).read(), expected_ledger_rows(contents))


def test_rerun_processes_only_new_paths_regardless_of_file_age(spark, job, tmp_path):
    old_mtime = datetime(2001, 1, 1)
    write_files(tmp_path / "in", {"a.xlsx": VALID_WORKBOOK})
    run_folder_job(spark, job)
    first_run_mtimes = get_modification_times(tmp_path / "out")

    write_files(
        tmp_path / "in", {"a.xlsx": make_main_sheet_workbook(A1="saved again")}, IN_GAP
    )
    write_files(tmp_path / "in", {"b.xlsx": VALID_WORKBOOK}, old_mtime)
    run_folder_job(spark, job)
    second_run_mtimes = get_modification_times(
        tmp_path / "out"
    ) | get_modification_times(tmp_path / "ledger")
    ledger = run_folder_job(spark, job)

    assert_rows_equal(
        ledger.read(),
        expected_ledger_rows({"a.xlsx": VALID_WORKBOOK})
        + expected_ledger_rows({"b.xlsx": VALID_WORKBOOK}, old_mtime),
    )
    assert first_run_mtimes.items() <= second_run_mtimes.items()
    assert (
        get_modification_times(tmp_path / "out")
        | get_modification_times(tmp_path / "ledger")
        == second_run_mtimes
    )


def test_stores_processed_paths_in_table_instead_of_source_log(spark, job, tmp_path):
    initial_files = {f"{n}.xlsx": VALID_WORKBOOK for n in range(40)}
    new_files = {"sub/late.xlsx": VALID_WORKBOOK}
    for contents in (initial_files, new_files, {}):
        write_files(tmp_path / "in", contents)
        ledger = run_folder_job(spark, job)

    source_logs = (tmp_path / "checkpoint/sources/0").glob("[0-9]*")
    assert [log.read_text().count('"path"') for log in source_logs] == [1, 1]
    paths_df = spark.read.parquet(
        f"{job.checkpoint_folder}/paths", recursiveFileLookup=True
    )
    assert_rows_equal(
        paths_df, [(f"file:/in/{name}",) for name in initial_files | new_files]
    )
    assert_rows_equal(ledger.read(), expected_ledger_rows(initial_files | new_files))


def test_does_not_retry_file_that_was_empty_on_discovery(spark, job, tmp_path):
    job = replace(
        job, source_folder="/in/./", checkpoint_folder=f"{tmp_path}/_state [1] 5%"
    )
    for content in (b"", VALID_WORKBOOK):
        write_files(tmp_path / "in", {"a.xlsx": content, "b.xlsx": VALID_WORKBOOK})
        ledger = run_folder_job(spark, job)

    assert_rows_equal(ledger.read(), expected_ledger_rows({"b.xlsx": VALID_WORKBOOK}))


def test_non_utf8_file_name_does_not_block_other_files(spark, job, tmp_path):
    # Synthetic file name that is not valid UTF-8.
    write_files(
        tmp_path / "in", {os.fsdecode(b"\xff.txt"): b"x", "a.xlsx": VALID_WORKBOOK}
    )

    assert_rows_equal(
        run_folder_job(spark, job).read(),
        expected_ledger_rows({"a.xlsx": VALID_WORKBOOK}),
    )


def test_resumes_from_file_source_checkpoint(spark, job, tmp_path):
    write_files(tmp_path / "in", {"a.xlsx": VALID_WORKBOOK})
    files_df = stream_files(spark, "/in", str(tmp_path), WORKBOOK_PATTERN)
    convert_stream(
        files_df,
        job.conversion,
        Ledger(spark, job.ledger_folder),
        job.checkpoint_folder,
    )
    write_files(tmp_path / "in", {"b.xlsx": VALID_WORKBOOK})

    assert_rows_equal(
        run_folder_job(spark, job).read(),
        expected_ledger_rows({"a.xlsx": VALID_WORKBOOK, "b.xlsx": VALID_WORKBOOK}),
    )


def test_rejects_moved_checkpoint_to_avoid_duplicate_ledger_rows(spark, job, tmp_path):
    write_files(tmp_path / "in", {"a.xlsx": VALID_WORKBOOK})
    run_folder_job(spark, job)
    moved_checkpoint = shutil.copytree(job.checkpoint_folder, f"{tmp_path}/elsewhere")

    with pytest.raises(ValueError, match="was moved"):
        run_folder_job(spark, replace(job, checkpoint_folder=moved_checkpoint))


def test_logs_repaired_file_with_updated_metadata(spark, job, tmp_path):
    write_files(tmp_path / "in", {"a.xlsx": MISSING_SHEET_WORKBOOK})
    job = replace(job, conversion=replace(job.conversion, strict=True))
    with pytest.raises(ConversionError):
        run_folder_job(spark, job)
    write_files(tmp_path / "in", {"a.xlsx": VALID_WORKBOOK}, IN_GAP)

    assert_rows_equal(
        run_folder_job(spark, job).read(),
        expected_ledger_rows({"a.xlsx": VALID_WORKBOOK}, IN_GAP),
    )


@pytest.mark.parametrize("committed", [False, True])
def test_logs_files_exactly_once_despite_crash_around_ledger_commit(
    spark, job, tmp_path, monkeypatch, committed
):
    def crash_in_second_batch(session, pending, target):
        if committed or target.endswith("0"):
            original_rename(session, pending, target)
        if target.endswith("1"):
            raise OSError("made-up crash")

    contents = {f"{n}.xlsx": make_main_sheet_workbook(A1=n) for n in range(5)}
    original_rename = storage.rename
    write_files(tmp_path / "in", contents)
    job = replace(job, files_per_batch=2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "rename", crash_in_second_batch)
        run_folder_job(spark, job)

    assert len(list_relative_paths(tmp_path / "out")) == 4
    assert Ledger(spark, job.ledger_folder).read().count() == (4 if committed else 2)
    assert_rows_equal(run_folder_job(spark, job).read(), expected_ledger_rows(contents))
    assert list_relative_paths(tmp_path / "out") == {f"{n}.pdf" for n in range(5)}


def test_skips_logged_files_after_checkpoint_loss(spark, job, tmp_path):
    initial_files = {"a.xlsx": VALID_WORKBOOK, "bad.xlsx": b"x"}
    new_files = {"b.xlsx": VALID_WORKBOOK}
    write_files(tmp_path / "in", initial_files)
    run_folder_job(spark, job)
    write_files(tmp_path / "in", new_files)
    restarted_job = replace(job, checkpoint_folder=f"{tmp_path}/new", skip_logged=True)

    assert_rows_equal(
        run_folder_job(spark, restarted_job).read(),
        expected_ledger_rows(initial_files | new_files),
    )


def test_live_ledger_supports_batch_and_streaming_parquet_reads(spark, job, tmp_path):
    job = replace(job, ledger_folder=f"{tmp_path}/conversion_ledger.parquet")
    for name, content in {"a.xlsx": VALID_WORKBOOK, "bad.xlsx": b"x"}.items():
        write_files(tmp_path / "in", {name: content})
        run_folder_job(spark, job)
        states_df = stream_ledger_state(spark, str(tmp_path), f"{tmp_path}/state")

    expected = [("file:/in/a.xlsx", "/out/a.pdf"), ("file:/in/bad.xlsx", None)]
    assert_rows_equal(states_df.select("path", "dest_path"), expected)
    assert_rows_equal(
        spark.read.parquet(job.ledger_folder).select("path", "dest_path"), expected
    )
    totals_df = ledger_status(spark, str(tmp_path)).select("status", "n_rows")
    assert_rows_equal(totals_df, [("converted", 1), ("failed", 1)])


def test_check_pdfs_detects_truncated_and_missing_files(spark, job, tmp_path):
    names = ("whole", "cut", "moved")
    write_files(
        tmp_path / "in",
        {f"{name}.xlsx": VALID_WORKBOOK for name in names} | {"bad.xlsx": b"x"},
    )
    ledger_df = run_folder_job(spark, job).read()
    # Simulate a truncated PDF and a missing PDF.
    (tmp_path / "out/cut.pdf").write_bytes(
        (tmp_path / "out/cut.pdf").read_bytes()[:-40]
    )
    (tmp_path / "out/moved.pdf").rename(tmp_path / "elsewhere.pdf")

    checked_df = check_pdfs(ledger_df, str(tmp_path)).select("dest_path", "pdf_found")
    expected = [(f"/out/{name}.pdf", name == "whole") for name in names]
    assert_rows_equal(checked_df, [*expected, (None, False)])


def test_strict_mode_reports_invalid_file_and_resumes_after_removal(
    spark, job, tmp_path
):
    write_files(
        tmp_path / "in",
        {"a.xlsx": VALID_WORKBOOK, 'b "2".xlsx': MISSING_SHEET_WORKBOOK},
    )
    job = replace(job, conversion=replace(job.conversion, strict=True))

    with pytest.raises(ConversionError, match="has: Notes, Archive") as exc_info:
        run_folder_job(spark, job)
    assert (exc_info.value.path, exc_info.value.cause) == (
        'file:/in/b "2".xlsx',
        "missing_sheet",
    )
    assert Ledger(spark, job.ledger_folder).read().isEmpty()

    (tmp_path / 'in/b "2".xlsx').rename(tmp_path / "for repair.xlsx")
    assert_rows_equal(
        run_folder_job(spark, job).read(),
        expected_ledger_rows({"a.xlsx": VALID_WORKBOOK}),
    )


def test_creates_ledger_and_output_folder_for_empty_source(spark, job, tmp_path):
    (tmp_path / "in").mkdir()
    run_folder_job(spark, replace(job, ledger_table="empty_log", log_columns=["error"]))

    columns = ["id", "path", "modification_time", "dest_path", "length", "error"]
    assert spark.table("empty_log").columns == columns
    assert (tmp_path / "out").is_dir()


def test_volume_settings_resolve_to_folders(spark, tmp_path, caplog):
    write_files(
        tmp_path / "Volumes/main/inbox/lab [a]", {"a.xlsx": MISSING_SHEET_WORKBOOK}
    )
    job = FolderJob.between_volumes(
        catalog_name="main",
        source_schema="inbox",
        source_volume="lab [a]",
        dest_schema="docs",
        dest_volume="pdf",
        dest_metadata_table="log",
        worksheet_name="Notes",
        layout=None,
        root=str(tmp_path),
    )
    ledger_df = run_folder_job(spark, job).read()

    expected = (
        "file:/Volumes/main/inbox/lab [a]/a.xlsx",
        "/Volumes/main/docs/pdf/a.pdf",
    )
    assert_rows_equal(ledger_df.select("path", "dest_path"), [expected])
    assert_rows_equal(spark.table("docs.log"), collect_tuples(ledger_df))
    assert "there is no catalog `main`" in caplog.text
    spark.sql("DROP TABLE docs.log")
    assert pdf_text((tmp_path / expected[1][1:]).read_bytes()) == "Sheet extractaside"


def test_between_volumes_matches_resolve_jobs(spark, awkward_dir):
    for row in resolve_jobs(read_table(spark, awkward_dir, "job_settings")).collect():
        settings = {name: row[name] for name in (*REQUIRED_SETTINGS, "dest_subfolder")}
        if row.missing_setting:
            with pytest.raises(ValueError, match=f"settings: {row.missing_setting}"):
                FolderJob.between_volumes(**settings)
        else:
            job = FolderJob.between_volumes(**settings)
            assert job.source_folder == row.source_folder
            assert job.conversion.output_folder == row.output_folder
            assert job.checkpoint_folder == row.checkpoint_folder


def test_rejects_missing_settings_on_construction(job):
    with pytest.raises(ValueError, match="source_folder, checkpoint_folder"):
        replace(job, source_folder="", checkpoint_folder=None)
    with pytest.raises(ValueError, match="sheet"):
        Conversion("/out", sheet="")


def test_distributed_walk_matches_file_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(trees, "_ENTRIES_PER_WALK", 2)
    names = [f"{a}/{b} é%20/{a}{b}.txt" for a in "abc" for b in "xy"] + [
        "top",
        ".git/a",
        "a/_b",
    ]
    write_files(
        tmp_path, {name: name.encode() for name in names} | {"a/empty": b""}, IN_GAP
    )

    walked_df = trees.fetch_contents(trees.walk_files(spark, str(tmp_path)))
    assert_rows_equal(walked_df, collect_tuples(scan_files(spark, str(tmp_path))))


@pytest.mark.parametrize(
    "pattern", ["*", WORKBOOK_PATTERN, "[!a-b]?*.{txt,c{s,z}v}", r"a,\*+.*"]
)
def test_scan_matches_spark_file_source_without_per_file_planning(
    spark, tmp_path, monkeypatch, pattern
):
    names = [
        "a.xlsx",
        "b.XLS",
        "é %20/c\nd.xls",
        "x/y/cd.csv",
        "bd.txt",
        "a,*+.z",
        "a,b.z",
        "axls",
    ]
    names += [".git/a.xls", "x/_b.xls", "_k=1/e.xls", "f.xls._COPYING_"]
    write_files(
        tmp_path, {name: name.encode() for name in names} | {"x/empty.xls": b""}, IN_GAP
    )
    scanned_df = scan_files(spark, str(tmp_path), pattern=pattern)
    monkeypatch.setattr(FileStore, "can_connect", lambda _: False)
    expected = collect_tuples(scan_files(spark, str(tmp_path), pattern=pattern))

    assert expected
    assert_rows_equal(scanned_df, expected)
    assert all(name.endswith(".parquet") for name in scanned_df.inputFiles())


def test_detects_file_system_unsupported_by_arrow(tmp_path):
    assert FileStore(f"file:{tmp_path}").can_connect()
    assert not FileStore("madeup://bucket/in").can_connect()


def test_tree_job_commits_in_batches_and_reprocesses_modified_files(
    spark, job, tmp_path
):
    initial_files = {f"{n}.xlsx": VALID_WORKBOOK for n in range(3)}
    modified_files = {"0.xlsx": make_main_sheet_workbook(A1="saved again")}
    job = replace(job, files_per_batch=2)
    write_files(tmp_path / "in", initial_files)
    assert len(run_tree_job(spark, job).commits()) >= 2
    write_files(tmp_path / "in", modified_files, IN_GAP)

    assert_rows_equal(
        run_tree_job(spark, job).read(),
        expected_ledger_rows(initial_files)
        + expected_ledger_rows(modified_files, IN_GAP),
    )
    assert "saved again" in pdf_text((tmp_path / "out/0.pdf").read_bytes())


def test_arrow_batch_size_is_bounded_regardless_of_partition_size(
    spark, job, tmp_path, monkeypatch
):
    def map_with_size_limit(df, func, schema):
        def check_batch_size(batch):
            if batch.nbytes > 2 * 1024**2:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    contents = {f"{n}.xlsx": b"x" * 200_000 for n in range(80)} | {
        "good.xlsx": VALID_WORKBOOK
    }
    files_df = make_files_df(
        spark, {f"file:/in/{name}": data for name, data in contents.items()}
    )
    original_map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_limit)
    restore_files(files_df, str(tmp_path))

    assert_rows_equal(run_tree_job(spark, job).read(), expected_ledger_rows(contents))


def test_convert_listed_processes_each_version_once(spark, job, tmp_path):
    def publish_and_convert(*versions):
        rows = [
            (f"file:/in/{name}", "lab", mtime, 9, IN_GAP) for name, mtime in versions
        ]
        add_rows(tmp_path, "file_arrivals", rows)
        arrivals_df = stream_table(spark, str(tmp_path), "file_arrivals")
        convert_listed(
            arrivals_df, job.conversion, ledger, job.checkpoint_folder, ["outcome"]
        )

    ledger = Ledger(spark, job.ledger_folder)
    write_files(tmp_path / "in", {"a.xlsx": VALID_WORKBOOK, "b.txt": b"x"})
    publish_and_convert(
        *[(name, SAVED_AT) for name in ("a.xlsx", "a.xlsx", "b.txt", "gone.xls")]
    )
    write_files(tmp_path / "in", {"a.xlsx": make_main_sheet_workbook(A1="saved again")})
    publish_and_convert(("a.xlsx", SAVED_AT), ("a.xlsx", IN_GAP))

    assert_rows_equal(
        ledger.read().select("path", "modification_time", "outcome"),
        [
            ("file:/in/a.xlsx", SAVED_AT, "converted"),
            ("file:/in/a.xlsx", IN_GAP, "converted"),
            ("file:/in/gone.xls", SAVED_AT, "missing_file"),
        ],
    )
    assert "saved again" in pdf_text((tmp_path / "out/a.pdf").read_bytes())


def test_convert_notices_converts_only_notified_version(spark, job, tmp_path):
    def publish_and_convert(*versions):
        rows = [
            (f"file:/in/{name}", "lab", mtime, None, IN_GAP) for name, mtime in versions
        ]
        add_rows(tmp_path, "file_arrivals", rows)
        notifications_df = stream_table(spark, str(tmp_path), "file_arrivals")
        convert_notices(notifications_df, job.conversion, ledger, job.checkpoint_folder)

    ledger = Ledger(spark, job.ledger_folder)
    contents = {
        "a.xlsx": VALID_WORKBOOK,
        "b.xlsx": VALID_WORKBOOK,
        "bad.xlsx": b"x",
        "empty.xlsx": b"",
    }
    write_files(tmp_path / "in", contents | {"_c.xlsx": VALID_WORKBOOK})
    outcomes = {
        ("a.xlsx", SAVED_AT): "converted",
        ("b.xlsx", IN_GAP): "replaced",
        ("bad.xlsx", SAVED_AT): "failed",
        ("empty.xlsx", IN_GAP): "gone",
        ("a.xlsx/below a file.xls", SAVED_AT): "gone",
    }
    publish_and_convert(*list(outcomes)[:2], ("_c.xlsx", SAVED_AT))
    publish_and_convert(*outcomes, *outcomes)

    expected = [
        (f"file:/in/{name}", mtime, outcome)
        for (name, mtime), outcome in outcomes.items()
    ]
    assert_rows_equal(
        ledger.read().select("path", "modification_time", "outcome"), expected
    )
    assert list_relative_paths(tmp_path / "out") == {"a.pdf"}


def test_tree_job_reads_ledger_once_and_resumes_after_crash(
    spark, job, tmp_path, monkeypatch
):
    def crash_in_second_batch(session, pending, target):
        if target.endswith("1"):
            raise OSError("made-up crash")
        original_rename(session, pending, target)

    contents = {f"{n}.xlsx": make_main_sheet_workbook(A1=n) for n in range(7)}
    original_rename = storage.rename
    write_files(tmp_path / "in", contents)
    job = replace(job, files_per_batch=2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storage, "rename", crash_in_second_batch)
        run_tree_job(spark, job)
    with mock.patch.object(
        Ledger, "read", autospec=True, side_effect=Ledger.read
    ) as read_spy:
        ledger = run_tree_job(spark, job)

    assert (read_spy.call_count, len(ledger.commits())) == (1, 4)
    assert_rows_equal(ledger.read(), expected_ledger_rows(contents))


def test_tree_job_uses_provided_listing_instead_of_directory_walk(spark, job, tmp_path):
    write_files(
        tmp_path / "in",
        {"a.xlsx": VALID_WORKBOOK, "unlisted.xlsx": VALID_WORKBOOK, "b.txt": b"x"},
    )
    names = "a.xlsx", "b.txt"
    rows = [
        (f"file:/in/{name}", "lab", SAVED_AT, len(VALID_WORKBOOK), IN_GAP)
        for name in names
    ]
    add_rows(tmp_path, "file_arrivals", rows * 2)
    ledger = run_tree_job(spark, job, read_table(spark, str(tmp_path), "file_arrivals"))

    assert_rows_equal(ledger.read(), expected_ledger_rows({"a.xlsx": VALID_WORKBOOK}))


def test_logs_missing_glyph_count_when_requested(spark, job, tmp_path):
    contents = {
        "units.xlsx": make_main_sheet_workbook(A1="5 μg ≤ 3 Ω"),
        "plain.xlsx": VALID_WORKBOOK,
        "bad.xlsx": b"x",
    }
    write_files(tmp_path / "in", contents)
    ledger = run_folder_job(spark, replace(job, log_columns=["undrawn_chars"]))

    expected = [("/out/units.pdf", 3), ("/out/plain.pdf", 0), (None, None)]
    assert_rows_equal(ledger.read().select("dest_path", "undrawn_chars"), expected)
