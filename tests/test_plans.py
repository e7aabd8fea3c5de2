"""Tests for physical plan properties that affect scalability on large clusters."""

import re
from types import SimpleNamespace

import pytest

from sheetpress import storage
from sheetpress.operators.conversion import (
    Conversion,
    convert_files,
    convert_files_with_added_cells,
    convert_all_visible_sheets,
)
from sheetpress.operators.sections import _group_values_by_band
from sheetpress.operators.settings import with_layout
from sheetpress.plans.catalog import JOBS
from sheetpress.session import session_defaults
from sheetpress.sources import tables
from sheetpress.sources.folders import scan_files
from sheetpress.sources.pdfs import with_pdf_text
from sheetpress.sources.tables import read_table
from sheetpress.sources.workbooks import read_cells
from tests.support.tables import add_rows, assert_rows_equal
from tests.support.workbooks import SAVED_AT, write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "step",
    [
        read_cells,
        lambda files_df: convert_files(
            files_df, Conversion("/out", strict=True), read_back=True
        ),
        lambda files_df: convert_all_visible_sheets(files_df, Conversion("/out")),
        lambda files_df: convert_files_with_added_cells(
            files_df, [], Conversion("/out")
        ),
    ],
)
def test_files_are_decoded_once_and_never_shuffled(spark, sample_dir, plan_of, step):
    plan = plan_of(step(read_table(spark, sample_dir, "landing_files")))

    assert "Exchange" not in plan
    assert plan.count(") MapInArrow") <= 2
    assert plan.count("transform(stored_cells") == 1


def test_cells_are_decoded_before_iterating_over_sections(spark, sample_dir, plan_of):
    files_df = read_table(spark, sample_dir, "landing_files")
    plan = plan_of(convert_files(files_df, Conversion("/out")))

    assert plan.rindex("transform(stored_cells") < plan.index("lambda section#")


@pytest.mark.parametrize(
    "name", ["extract_sections", "section_html", "document_html", "render_pdf"]
)
def test_section_jobs_scan_cells_once(spark, sample_dir, capsys, name):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, sample_dir)
        result_df.toArrow()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]

    assert (
        len(re.findall(r"FileScan parquet \[workbook_id#\w+,sheet_name#", final_plan))
        == 1
    )


def test_large_layout_range_does_not_widen_filter_for_other_workbooks(spark, tmp_path):
    row_keys = [
        (n, name, row)
        for n in (1, 2)
        for name in ("Database", "Notes")
        for row in (1, 900)
    ]
    add_rows(
        tmp_path,
        "sheet_cells",
        [(*key, 1, "int", None, 7, *[None] * 4) for key in row_keys],
    )
    add_rows(tmp_path, "layout_sections", [(9, 1, "Tall", 1, 1_000_000, 1, 99, False)])
    cells_df, sections_df = tables.read_tables(
        spark, str(tmp_path), "sheet_cells", "layout_sections"
    )
    schema = "workbook_id bigint, sheet_name string, layout_id bigint"
    sheets_df = spark.createDataFrame(
        [(1, "Database", None), (2, "Database", 9)], schema
    )

    shuffled_df = _group_values_by_band(
        cells_df, with_layout(sheets_df, sections_df)
    ).selectExpr("*", "inline(cells)")
    assert_rows_equal(
        shuffled_df.filter("cell_text IS NOT NULL").select(
            "workbook_id", "sheet_name", "row_no"
        ),
        [(1, "Database", 1), (2, "Database", 1), (2, "Database", 900)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "extract_sections",
        "layout_coverage",
        "validate_layouts",
        "validate_settings",
        "revision_diff",
    ],
)
def test_range_and_prefix_matches_are_equi_joins_in_the_jvm(
    spark, sample_dir, plan_of, name
):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(JOBS[name](spark, sample_dir))

    assert not re.search("CartesianProduct|NestedLoop|Python|Arrow", plan)


def test_dry_run_does_not_read_file_contents(spark, sample_dir, plan_of, tmp_path):
    write_files(tmp_path, {"a.xlsx": b"x"})
    listing_df = scan_files(spark, str(tmp_path)).drop("content")

    for df in (listing_df, JOBS["plan_conversions"](spark, sample_dir)):
        assert not re.search("ReadSchema:.*content", plan_of(df))
    assert "EvalPython" not in plan_of(listing_df)


def test_pdf_text_is_not_broadcast(spark, plan_of, tmp_path):
    add_rows(
        tmp_path,
        "conversion_ledger",
        [("1", "file:/a.xlsx", SAVED_AT, "/out/a.pdf", 9)],
    )
    ledger_df = read_table(spark, str(tmp_path), "conversion_ledger")

    assert "Broadcast" not in plan_of(with_pdf_text(ledger_df, str(tmp_path)))


def test_sheet_and_range_filters_are_pushed_down(spark, sample_dir, plan_of):
    pushed_filters = re.search(
        "PushedFilters:.*", plan_of(JOBS["info_fields"](spark, sample_dir))
    )[0]

    assert "EqualTo(sheet_name,Database)" in pushed_filters
    assert "LessThanOrEqual(row_no,18)" in pushed_filters


def test_work_folders_are_unique_and_under_shared_folder(spark):
    shared_dir = storage.qualify_path(spark, storage.shared_folder(spark))
    first_dir = storage.work_folder(spark)
    second_dir = storage.work_folder(spark)

    assert first_dir != second_dir
    assert first_dir.startswith(shared_dir + "/")


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
