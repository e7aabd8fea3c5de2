"""Jobs that extract and profile workbook contents from the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetpress.layouts import DATA_RANGE, INFO_RANGE, CellRange
from sheetpress.operators import profiling, records
from sheetpress.operators.revisions import find_changed_cells
from sheetpress.operators.sheets import aggregate_range_values
from sheetpress.sinks.tables import save_table_version
from sheetpress.sources.tables import read_table, read_tables
from sheetpress.storage import work_folder


def info_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract label-value pairs from the info range A1:B18 of every workbook.

    Labels come from column A, lowercased and stripped of surrounding spaces and colons. Values come
    from column B. Rows without a label are dropped.
    """
    return records.extract_labelled_values(
        _read_main_sheets(spark, data_dir, INFO_RANGE), "workbook_id"
    )


def experiment_catalog(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write a typed catalog with one row per path, using the info fields of its latest revision.

    A field is null if its label is missing or its cell has the wrong type. Nulls are never filled
    from older revisions.
    """
    workbooks = read_table(spark, data_dir, "opened_workbooks")
    catalog = records.catalog_experiments(
        workbooks, _read_main_sheets(spark, data_dir, INFO_RANGE)
    )
    return save_table_version(catalog, f"{work_folder(spark, work_dir)}/experiments")


def data_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the data range into header-value records that do not depend on column order.

    Returns one row per value in C9:I50, with the header from row 8 of its column. ``occurrence``
    numbers duplicate headers from left to right.
    """
    return records.extract_values_by_header(
        _read_main_sheets(spark, data_dir, DATA_RANGE), "workbook_id"
    )


def measurement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings of all workbooks by instrument and unit.

    Readings and units are looked up by header, and the instrument by its label in the info range.
    All revisions are included. Numbers stored as text are ignored.
    """
    sheets = _read_main_sheets(spark, data_dir, INFO_RANGE, DATA_RANGE)
    return records.summarise_readings(sheets, "workbook_id")


def header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track template drift by reporting each header row's frequency and first occurrence.

    A header row is the pipe-delimited labels of C8:I8. ``popularity`` ranks the variants by
    workbook count, and ties get the same rank.
    """
    workbooks = read_table(spark, data_dir, "opened_workbooks")
    return records.count_header_rows(
        workbooks, _read_main_sheets(spark, data_dir, records.HEADER_RANGE)
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the cells of consecutive revisions and flag the changes that are visible in a PDF.

    Returns one row per ``added``, ``removed`` or ``changed`` cell on any sheet, with the id of the
    newer revision.
    """
    return find_changed_cells(
        *read_tables(spark, data_dir, "opened_workbooks", "sheet_cells")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column: dominant type, type mix, numeric statistics and longest text.

    Cells from all workbooks, including headers, are grouped by sheet name and column number.
    """
    return profiling.profile_columns(read_table(spark, data_dir, "sheet_cells"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sheet column's cardinality to distinguish categorical from free-form data.

    Values are compared as text. The estimates have a standard error below 1%.
    """
    return profiling.estimate_distinct_values(
        read_table(spark, data_dir, "sheet_cells")
    )


def frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels, headers and units that each account for at least 0.5% of all strings.

    The result serves as a vocabulary for extraction. Counts are approximated with a sketch, so
    labels slightly below the threshold may be included.
    """
    return profiling.find_frequent_labels(read_table(spark, data_dir, "sheet_cells"))


def text_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text that may render incorrectly: markup, unusual characters and long tokens.

    Returns one row per string cell containing ``<``, ``>`` or ``&``, a character outside Latin-1, a
    control character, or more than 80 consecutive non-whitespace characters.
    """
    return profiling.find_problematic_texts(read_table(spark, data_dir, "sheet_cells"))


def _read_main_sheets(
    spark: SparkSession, data_dir: str, *ranges: CellRange
) -> DataFrame:
    return aggregate_range_values(read_table(spark, data_dir, "sheet_cells"), ranges)
