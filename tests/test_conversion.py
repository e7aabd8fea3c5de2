"""Test conversion options on small, hand-built input files."""

import pytest

from sheetpress.operators.conversion import (
    Conversion,
    ConversionError,
    conversion_errors,
    convert_files,
    convert_files_with_added_cells,
    convert_all_visible_sheets,
)
from tests.support.tables import assert_rows_equal
from tests.support.workbooks import (
    list_relative_paths,
    make_files_df,
    make_main_sheet_workbook,
)


def test_keep_folders_avoids_name_collisions_and_output_is_deterministic(
    spark, tmp_path
):
    paths = ["file:/a.xlsx", "file:///sub/a.xlsx", "file:/a.xlsm", "s3://bucket/a.xlsx"]
    files_df = make_files_df(
        spark, dict.fromkeys(paths, make_main_sheet_workbook(A1=1))
    )
    convert_files(files_df, Conversion(str(tmp_path), keep_folders=True)).count()

    output_paths = list_relative_paths(tmp_path)
    assert output_paths == {
        "a.xlsx.pdf",
        "sub/a.xlsx.pdf",
        "a.xlsm.pdf",
        "bucket/a.xlsx.pdf",
    }
    assert len({(tmp_path / path).read_bytes() for path in output_paths}) == 1


def test_keep_folders_name_too_long_fails_only_the_affected_file(spark, tmp_path):
    max_length_name = "é" * 123 + ".xlsx"
    too_long_name = "é" * 124 + ".xls"
    files_df = make_files_df(
        spark,
        dict.fromkeys([max_length_name, too_long_name], make_main_sheet_workbook(A1=1)),
    )
    result_df = convert_files(files_df, Conversion(str(tmp_path), keep_folders=True))

    expected = [
        ("converted", f"{tmp_path}/{max_length_name}.pdf"),
        ("name_too_long", None),
    ]
    assert_rows_equal(result_df.select("outcome", "dest_path"), expected)


def test_every_converter_enforces_or_rejects_strict_mode(spark, tmp_path):
    files_df = make_files_df(spark, {"bad.xlsx": b"x"})
    config = Conversion(str(tmp_path), strict=True)
    for result_df in (
        convert_files(files_df, config),
        convert_files_with_added_cells(files_df, [], config),
    ):
        with pytest.raises(ConversionError, match="bad.xlsx"), conversion_errors():
            result_df.count()
    with pytest.raises(ValueError, match="strictly"):
        convert_all_visible_sheets(files_df, config)
