"""Detect how far a workbook's sections have shifted from their usual positions for the job.

A *label* is a lowercased string cell with leading and trailing spaces and colons removed. A
*landmark* is a label and position within a section shared by at least two, and at least a third, of
the job's workbooks. Workbooks without a job are grouped as a single job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.cells import has_value, normalize_label_sql
from sheetpress.functions.ranges import in_range_sql
from sheetpress.operators.joins import lookup_join, salted_join, bitmap_prefilter
from sheetpress.operators.settings import filter_workbooks_with_sheet, with_layout
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.storage import stage_as_parquet

_SECTION_KEY = ["workbook_id", "section_no"]
_ROW_BUCKET = "row_no DIV 4096"


def find_section_shifts(
    workbooks: DataFrame, cells: DataFrame, jobs: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return ``n_landmarks``, ``row_shift``, ``col_shift`` and ``n_gained`` per workbook section.

    Selects the smallest shift that matches at least half the landmarks, breaking ties upwards, then
    leftwards. ``n_gained`` counts the values inside the shifted range but outside the original. The
    shifts and ``n_gained`` are null if no shift qualifies.

    Each label votes for the shifts that would align it with a landmark. Most sections are not
    shifted, so these are resolved first by an exact position match and excluded from the vote.
    """
    sheets = filter_workbooks_with_sheet(workbooks, jobs).selectExpr(
        *SHEET_KEYS, "layout_id", "struct(job_id) AS job"
    )
    sheets = stage_as_parquet(sheets)
    string_cells = cells.filter("kind = 'string'").withColumn(
        "label", F.expr(normalize_label_sql("string_value"))
    )
    string_cells = string_cells.filter("label != ''").select(
        *SHEET_KEYS, "row_no", "col_no", "label"
    )
    labels = stage_as_parquet(
        salted_join(string_cells, sheets, SHEET_KEYS, F.expr(_ROW_BUCKET))
    )
    landmarks = stage_as_parquet(_find_landmarks(labels, sheets, sections))

    sheet_sections = with_layout(sheets, sections).selectExpr(
        *SHEET_KEYS, "job", "explode(layout) AS section"
    )
    sheet_sections = sheet_sections.selectExpr(
        "*", "section.section_no", "struct(job, section.section_no) AS kind"
    )
    landmark_counts = landmarks.selectExpr(
        "struct(job, section_no) AS kind", "n_landmarks"
    ).distinct()
    sheet_sections = lookup_join(sheet_sections, landmark_counts, "kind").fillna(
        {"n_landmarks": 0}
    )

    aligned = stage_as_parquet(
        _find_smallest_shifts(labels, landmarks, "job", "label", "row_no", "col_no")
    )
    unmatched = (
        sheet_sections.filter("n_landmarks > 0")
        .select(_SECTION_KEY)
        .join(aligned, _SECTION_KEY, "left_anti")
    )
    unmatched = stage_as_parquet(unmatched)
    candidates = bitmap_prefilter(labels, unmatched.select("workbook_id"))
    shifted = _find_smallest_shifts(candidates, landmarks, "job", "label").join(
        unmatched, _SECTION_KEY, "left_semi"
    )
    shifted = stage_as_parquet(
        shifted.join(
            sheet_sections.select(*_SECTION_KEY, "sheet_name", "section"), _SECTION_KEY
        )
    )

    shifts = (
        shifted.select(aligned.columns)
        .union(aligned)
        .join(_count_gained_cells(cells, shifted), _SECTION_KEY, "left")
    )
    result = sheet_sections.join(shifts.fillna({"n_gained": 0}), _SECTION_KEY, "left")
    return result.select(
        *_SECTION_KEY, "n_landmarks", "row_shift", "col_shift", "n_gained"
    )


def _find_landmarks(
    labels: DataFrame, sheets: DataFrame, sections: DataFrame
) -> DataFrame:
    """Find each section's landmarks. With at most three per position, its area bounds the count."""
    label_counts = labels.groupBy(
        "job", "layout_id", "label", "row_no", "col_no"
    ).count()
    workbook_counts = sheets.groupBy("job").agg(F.count("*").alias("n_workbooks"))
    frequent = lookup_join(
        label_counts.filter("count >= 2"), workbook_counts, "job"
    ).filter("3 * count >= n_workbooks")
    return (
        with_layout(frequent, sections)
        .withColumn("section", F.explode("layout"))
        .filter(in_range_sql("struct(row_no, col_no)", "section"))
        .select("job", "label", "row_no", "col_no", "section.section_no")
        .withColumn(
            "n_landmarks", F.count("*").over(Window.partitionBy("job", "section_no"))
        )
    )


def _find_smallest_shifts(
    labels: DataFrame, landmarks: DataFrame, *join_keys: str
) -> DataFrame:
    """Find each section's smallest shift that matches at least half its landmarks on ``join_keys``."""
    join_key = F.struct(*join_keys).alias("key")
    expected_position = F.struct("row_no", "col_no").alias("home")
    landmark_lookup = landmarks.select(
        join_key, "section_no", "n_landmarks", expected_position
    )
    shift_cols = [
        F.expr(f"{axis}_no - home.{axis}_no AS {axis}_shift") for axis in ("row", "col")
    ]
    min_shift_sql = "min(struct(bigint(abs(row_shift)) + abs(col_shift), row_shift, col_shift)) AS best"
    return (
        lookup_join(
            labels.select(join_key, "workbook_id", "row_no", "col_no"),
            landmark_lookup,
            "key",
            "inner",
        )
        .groupBy(*_SECTION_KEY, "n_landmarks", *shift_cols)
        .count()
        .filter("2 * count >= n_landmarks")
        .groupBy(_SECTION_KEY)
        .agg(F.expr(min_shift_sql))
        .select(*_SECTION_KEY, "best.row_shift", "best.col_shift")
    )


def _count_gained_cells(cells: DataFrame, shifted: DataFrame) -> DataFrame:
    non_blank = cells.filter(has_value()).select(*SHEET_KEYS, "row_no", "col_no")
    unshifted_position_sql = (
        "struct(bigint(row_no) - row_shift AS row_no, col_no - col_shift AS col_no)"
    )
    return (
        salted_join(
            bitmap_prefilter(non_blank, shifted.select(SHEET_KEYS)),
            shifted,
            SHEET_KEYS,
            F.expr(_ROW_BUCKET),
        )
        .filter(in_range_sql(unshifted_position_sql, "section"))
        .filter(f"NOT {in_range_sql('struct(row_no, col_no)', 'section')}")
        .groupBy(_SECTION_KEY)
        .agg(F.count("*").alias("n_gained"))
    )
