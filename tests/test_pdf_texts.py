"""Tests for enriching ledger rows with text extracted from the PDFs they reference."""

import pytest

from sheetpress.operators.conversion import Conversion, convert_files
from sheetpress.sources.pdfs import with_pdf_text
from sheetpress.sources.tables import SCHEMAS
from tests.support.tables import assert_rows_equal
from tests.support.workbooks import SAVED_AT, make_files_df, make_main_sheet_workbook


def test_extracts_text_after_last_shuffle(spark, tmp_path, capsys):
    rows = [("1", "file:/a.xlsx", SAVED_AT, "/out/a.pdf", 9)]
    ledger_df = spark.createDataFrame(rows, SCHEMAS["conversion_ledger"])
    with_pdf_text(ledger_df, str(tmp_path)).explain()
    downstream_plan, _ = capsys.readouterr().out.split("MapInArrow")

    assert "Exchange" not in downstream_plan
    assert "Sort" not in downstream_plan


@pytest.mark.parametrize("n_failures", [1, 2])
def test_extracts_text_only_from_valid_pdfs_referenced_by_one_row(
    spark, tmp_path, n_failures
):
    names = ("own", "same id", "no id", "shared", "twice", "cut")
    files_df = make_files_df(
        spark, {f"{name}.xlsx": make_main_sheet_workbook(A1=name) for name in names}
    )
    convert_files(files_df, Conversion("/out", root=str(tmp_path))).count()
    # Simulate a truncated PDF.
    (tmp_path / "out/cut.pdf").write_bytes(
        (tmp_path / "out/cut.pdf").read_bytes()[:-40]
    )
    cases = [
        ("1", "/out/own.pdf", "RundetailsownMeasurementsNodata"),
        ("1", "/out/same id.pdf", "RundetailssameidMeasurementsNodata"),
        (None, "/out/no id.pdf", "RundetailsnoidMeasurementsNodata"),
        ("2", "/out/shared.pdf", None),
        ("3", "/out/shared.pdf", None),
        *[("4", "/out/twice.pdf", None)] * 2,
        ("5", "/out/cut.pdf", None),
        ("6", "/out/gone.pdf", None),
        ("7", "", None),
        *[("8", None, None)] * n_failures,
    ]
    expected = [
        (row_id, "file:/a.xlsx", SAVED_AT, dest_path, None, text)
        for row_id, dest_path, text in cases
    ]
    ledger_df = spark.createDataFrame(
        [row[:-1] for row in expected], SCHEMAS["conversion_ledger"]
    )

    assert_rows_equal(with_pdf_text(ledger_df, str(tmp_path)), expected)
    assert_rows_equal(with_pdf_text(ledger_df.limit(0), str(tmp_path)), [])
