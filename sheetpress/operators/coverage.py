"""Measure how well the configured layouts cover the workbooks, using column strip bitmasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.ranges import overlap_sql
from sheetpress.operators.settings import (
    has_valid_bounds,
    filter_workbooks_with_sheet,
    with_layout,
)
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.operators.strips import (
    mask_below_row_sql,
    mask_within_bounds_sql,
    join_column_strips,
)


def count_covered_values(
    workbooks: DataFrame, cells: DataFrame, jobs: DataFrame, sections: DataFrame
) -> DataFrame:
    """Count the values per workbook that are inside its job's layout, below it, or elsewhere."""
    sheets = filter_workbooks_with_sheet(workbooks, jobs).withColumnRenamed(
        "sheet_name", "job_sheet"
    )
    strips = with_layout(join_column_strips(cells, sheets, ["workbook_id"]), sections)
    column_sections_sql = (
        "filter(layout, part -> col_no >= part.min_col AND col_no <= part.max_col)"
    )
    counts = (
        strips.selectExpr(
            "workbook_id",
            "top",
            "mask",
            "IF(sheet_name = job_sheet, mask, 0) AS own",
            f"aggregate(layout, 0L, (bits, part) -> bits | {mask_within_bounds_sql('part')}) AS covered",
            f"array_min({column_sections_sql}.max_row) AS first_end",
        )
        .withColumn("below", F.expr(mask_below_row_sql("first_end")))
        .groupBy("workbook_id")
        .agg(
            F.expr("sum(bit_count(own)) AS n_values"),
            F.expr("sum(bit_count(own & covered)) AS n_covered"),
            F.expr("sum(bit_count(own & ~covered & below)) AS n_cut_below"),
            F.expr("sum(bit_count(own & ~covered & ~below)) AS n_elsewhere"),
            F.expr("sum(bit_count(mask & ~own)) AS n_other_sheets"),
        )
    )
    return sheets.select("workbook_id").join(counts, "workbook_id", "left").fillna(0)


def check_sections(
    workbooks: DataFrame, cells: DataFrame, jobs: DataFrame, sections: DataFrame
) -> DataFrame:
    """Report any ``problem`` per job and section, and count the workbooks where the section is empty."""
    overlaps = overlap_sql("other", "struct(min_row, max_row, min_col, max_col)")
    problem_sql = f"""CASE
        WHEN min_row IS NULL OR max_row IS NULL OR min_col IS NULL OR max_col IS NULL
            THEN 'missing_bound'
        WHEN NOT usable THEN 'bad_bounds'
        WHEN exists(layout, other -> other.section_no != section_no AND {overlaps}) THEN 'overlap'
    END"""
    sheets = filter_workbooks_with_sheet(workbooks, jobs)
    checked_sections = with_layout(sections, sections).withColumn(
        "usable", has_valid_bounds()
    )
    return (
        jobs.join(checked_sections, "layout_id")
        .join(sheets.groupBy("job_id").count(), "job_id", "left")
        .join(
            _count_used_grids(sheets, cells, sections), ["job_id", "section_no"], "left"
        )
        .fillna({"count": 0, "n_with_rows": 0, "n_with_values": 0})
        .selectExpr(
            "job_id",
            "section_no",
            f"{problem_sql} AS problem",
            "IF(usable, count, NULL) AS n_workbooks",
            "IF(usable, count - n_with_rows, NULL) AS n_no_rows",
            "IF(usable, n_with_rows - n_with_values, NULL) AS n_all_blank",
        )
    )


def _count_used_grids(
    sheets: DataFrame, cells: DataFrame, sections: DataFrame
) -> DataFrame:
    return (
        with_layout(join_column_strips(cells, sheets, SHEET_KEYS), sections)
        .withColumn("section", F.explode("layout"))
        .groupBy("workbook_id", "job_id", "section.section_no")
        .agg(
            F.expr("bool_or(last_row >= section.min_row) AS has_rows"),
            F.expr(
                f"bool_or(mask & {mask_within_bounds_sql('section')} != 0) AS has_values"
            ),
        )
        .groupBy("job_id", "section_no")
        .agg(
            F.count_if("has_rows").alias("n_with_rows"),
            F.count_if("has_values").alias("n_with_values"),
        )
    )
