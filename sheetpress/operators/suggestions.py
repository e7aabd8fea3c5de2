"""Infer layouts from the positions of non-empty cells in each job's workbooks.

Cells are first aggregated into a *usage map*: the number of a job's workbooks with a value at each
position. Sheet size bounds that map, and therefore every window here, regardless of workbook count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.ranges import format_address, in_range_sql, overlap_sql
from sheetpress.operators.joins import lookup_join, bitmap_prefilter
from sheetpress.operators.settings import filter_workbooks_with_sheet
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.operators.strips import join_column_strips, explode_row_mask
from sheetpress.storage import stage_as_parquet

_BOUNDS = ["min_row", "max_row", "min_col", "max_col"]
# Adjacent positions whose usage differs by this factor belong to different tables.
_EDGE_FACTOR = 3
# A job has a template if the positions meeting minimum support hold this fraction of its values.
_TEMPLATE_SHARE = 2 / 3


def propose_layouts(
    workbooks: DataFrame,
    cells: DataFrame,
    jobs: DataFrame,
    max_sections: int = 5,
    min_support: float = 0.05,
    min_share: float = 0.01,
) -> DataFrame:
    """Propose up to ``max_sections`` titled, non-overlapping ranges per job, as section config rows.

    Candidate ranges cover positions populated in at least ``min_support`` of the job's workbooks.
    Those with the most values are kept if they hold at least ``min_share`` of the supported values.
    ``n_values`` counts the values in a range, and ``share`` is their fraction of all values on the
    job's sheets.

    Every job with values gets ranges that cover more than half of them. If the supported positions
    hold too few, for example when one huge workbook dominates, the support threshold is dropped. If
    coverage is still too low, the job falls back to a single bounding range.
    """
    configured_workbooks = lookup_join(
        workbooks, jobs.select("job_id"), "job_id", "inner"
    )
    sheets = filter_workbooks_with_sheet(configured_workbooks, jobs).drop("layout_id")
    usage = stage_as_parquet(
        explode_row_mask(join_column_strips(cells, sheets, SHEET_KEYS))
        .groupBy("job_id", "row_no", "col_no")
        .agg(F.count("*").alias("n"))
    )
    min_counts = sheets.groupBy("job_id").agg(
        (F.count("*") * min_support).alias("n_needed")
    )
    has_template_sql = f"sum(IF(n >= n_needed, n, 0)) >= {_TEMPLATE_SHARE}D * sum(n)"
    thresholds = (
        lookup_join(usage, min_counts, "job_id")
        .groupBy("job_id")
        .agg(F.expr(f"IF({has_template_sql}, max(n_needed), 0) AS n_needed"))
    )
    tables = _merge_runs_into_tables(
        _find_column_runs(lookup_join(usage, stage_as_parquet(thresholds), "job_id"))
    )
    ranges = stage_as_parquet(
        _apply_fallback_range(
            stage_as_parquet(
                _select_non_overlapping_tables(tables, max_sections, min_share)
            ),
            usage,
        )
    )
    return (
        ranges.join(_count_captured_values(usage, ranges), ["job_id", "section_no"])
        .join(
            _most_common_corner_texts(cells, sheets, ranges),
            ["job_id", "section_no"],
            "left",
        )
        .withColumn("cell_range", format_address())
        .selectExpr(
            "job_id",
            "section_no",
            "coalesce(corner_text, 'Range ' || cell_range) AS title",
            "cell_range",
            *_BOUNDS,
            "section_no > 1 AS page_break",
            "n_values",
            "share",
        )
    )


def _find_column_runs(usage: DataFrame) -> DataFrame:
    """Split columns into runs where usage rises sharply, e.g. at a header, ignoring one-row gaps."""
    column_window = Window.partitionBy("job_id", "col_no").orderBy("row_no")
    return (
        usage.filter(f"n * {_EDGE_FACTOR} > n_needed")
        .withColumn(
            "above", F.zeroifnull(F.max("n").over(column_window.rangeBetween(-2, -1)))
        )
        .filter("n >= n_needed")
        .withColumn(
            "run", F.expr(f"count_if(n >= {_EDGE_FACTOR} * above)").over(column_window)
        )
        .groupBy("job_id", "col_no", "run")
        .agg(
            F.min("row_no").alias("min_row"),
            F.max("row_no").alias("max_row"),
            F.min_by("n", "row_no").alias("n_at_top"),
            F.sum("n").alias("n"),
        )
    )


def _merge_runs_into_tables(runs: DataFrame) -> DataFrame:
    """Merge runs in adjacent columns that start in the same row and have similar usage there."""
    row_window = Window.partitionBy("job_id", "min_row").orderBy("col_no")
    same_table_sql = f"""col_no = before.col_no + 1
        AND n_at_top < {_EDGE_FACTOR} * before.n_at_top
        AND before.n_at_top < {_EDGE_FACTOR} * n_at_top"""
    return (
        runs.withColumn(
            "before", F.lag(F.struct("col_no", "n_at_top")).over(row_window)
        )
        .withColumn(
            "table_no", F.expr(f"count_if(NOT ({same_table_sql}))").over(row_window)
        )
        .groupBy("job_id", "min_row", "table_no")
        .agg(
            F.max("max_row").alias("max_row"),
            F.min("col_no").alias("min_col"),
            F.max("col_no").alias("max_col"),
            F.sum("n").alias("n"),
        )
    )


def _select_non_overlapping_tables(
    tables: DataFrame, max_sections: int, min_share: float
) -> DataFrame:
    """Select the top tables by value count and number them in reading order.

    Each table is truncated to end above any higher-ranked table it overlaps. At most
    ``1 / min_share`` tables per job are collected and compared.
    """
    share = F.col("n") / F.sum("n").over(Window.partitionBy("job_id"))
    conflicts_sql = (
        f"filter(slice(fullest, 1, place), fuller -> {overlap_sql('table', 'fuller')})"
    )
    truncated_sql = f"""transform(fullest, (table, place) -> struct(
        table.min_row AS min_row, table.min_col AS min_col, table.max_col AS max_col,
        least(table.max_row, array_min({conflicts_sql}.min_row) - 1) AS max_row))"""
    disjoint_sql = f"filter({truncated_sql}, table -> table.min_row <= table.max_row)"
    selected_sql = f"sort_array(slice({disjoint_sql}, 1, {max_sections:d}))"
    return (
        tables.withColumn("share", share)
        .filter(F.col("share") >= min_share)
        .groupBy("job_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", *_BOUNDS)), asc=False).alias(
                "fullest"
            )
        )
        .selectExpr("job_id", f"posexplode({selected_sql}) AS (place, bounds)")
        .selectExpr("job_id", "place + 1 AS section_no", "bounds.*")
    )


def _apply_fallback_range(ranges: DataFrame, usage: DataFrame) -> DataFrame:
    """Keep a job's ranges if they cover over half its values; otherwise use one bounding range."""
    counts_by_job = _count_captured_values(usage, ranges).groupBy("job_id")
    coverage = counts_by_job.agg(
        F.expr("sum(IF(section_no IS NULL, -n_values, n_values)) AS surplus")
    )
    covered_jobs = coverage.filter("surplus > 0").select("job_id")
    bounding_ranges = usage.groupBy("job_id").agg(
        F.lit(1).alias("section_no"),
        F.min("row_no").alias("min_row"),
        F.max("row_no").alias("max_row"),
        F.min("col_no").alias("min_col"),
        F.max("col_no").alias("max_col"),
    )
    return ranges.join(covered_jobs, "job_id").unionByName(
        bounding_ranges.join(covered_jobs, "job_id", "left_anti")
    )


def _count_captured_values(usage: DataFrame, ranges: DataFrame) -> DataFrame:
    layouts = ranges.groupBy("job_id").agg(
        F.collect_list(F.struct(ranges.columns)).alias("layout")
    )
    matching_section_sql = f"get(filter(layout, part -> {in_range_sql('struct(row_no, col_no)', 'part')}), 0)"
    return (
        lookup_join(usage, layouts, "job_id", "inner")
        .groupBy("job_id", F.expr(f"{matching_section_sql}.section_no AS section_no"))
        .agg(F.sum("n").alias("n_values"))
        .withColumn(
            "share", F.expr("n_values / sum(n_values) OVER (PARTITION BY job_id)")
        )
    )


def _most_common_corner_texts(
    cells: DataFrame, sheets: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the most frequent text in the top-left cell of each range."""
    corners = ranges.selectExpr(
        "job_id", "section_no", "min_row AS row_no", "min_col AS col_no"
    )
    text_cells = (
        bitmap_prefilter(
            cells.filter("kind = 'string'"), corners.select("row_no", "col_no")
        )
        .withColumn("text", F.btrim("string_value", F.lit(" :")))
        .filter("text != ''")
    )
    return (
        lookup_join(sheets, corners, "job_id", "inner")
        .join(text_cells, [*SHEET_KEYS, "row_no", "col_no"])
        .groupBy("job_id", "section_no", "text")
        .count()
        .groupBy("job_id", "section_no")
        .agg(F.max(F.struct("count", "text"))["text"].alias("corner_text"))
    )
