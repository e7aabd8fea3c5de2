"""Jobs that validate the configured layouts against the workbooks and suggest improvements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.operators import coverage, templates
from sheetpress.operators.alignment import find_section_shifts
from sheetpress.operators.blocks import find_blocks
from sheetpress.operators.suggestions import propose_layouts
from sheetpress.sources.tables import read_table, read_tables

_JOB_TABLES = ("opened_workbooks", "sheet_cells", "job_settings")


def validate_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each job's sections for invalid bounds and overlaps, and count empty occurrences.

    ``n_no_rows`` counts the job's workbooks whose sheet ends above the section, and ``n_all_blank``
    those whose sheet reaches the section but has no values in it. Counts are null for invalid bounds.
    """
    return coverage.check_sections(
        *read_tables(spark, data_dir, *_JOB_TABLES, "layout_sections")
    )


def layout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values included in each workbook's PDF, and the omitted values by location.

    ``cut_below`` values are below a section, so extending its range would capture them. Values
    counted as ``elsewhere`` need an additional section.
    """
    tables = read_tables(spark, data_dir, *_JOB_TABLES, "layout_sections")
    return coverage.count_covered_values(*tables)


def realign_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's offset from its expected position, so its range can be realigned.

    The expected position is inferred from labels shared by a third of the job's workbooks. Positive
    offsets mean down and right. ``n_gained`` counts the values that shifting the range would add.
    """
    return find_section_shifts(
        *read_tables(spark, data_dir, *_JOB_TABLES, "layout_sections")
    )


def detect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect contiguous cell blocks on every sheet, for workbooks without a configured layout.

    A block is a connected component of non-empty cells, including diagonal neighbours. Returns one
    row per block, with its bounds and cell count.
    """
    return find_blocks(read_table(spark, data_dir, "sheet_cells"))


def suggest_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a few titled ranges per job that cover most of the values in its workbooks.

    Rows follow the ``layout_sections`` schema, plus the ``share`` of the job's values that each
    range covers. The title is the most frequent text in the range's first cell.
    """
    return propose_layouts(*read_tables(spark, data_dir, *_JOB_TABLES))


def cluster_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workbooks by their non-empty cell positions to find template variants and outliers.

    Only A1:L50 of the main sheet is compared, using at most eight clusters. A large ``distance``
    indicates a workbook that matches none of them.
    """
    return templates.cluster_shapes(read_table(spark, data_dir, "sheet_cells"))


def classify_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled workbooks and predict a layout for every workbook.

    Labelled workbooks whose id is divisible by five are held out to measure accuracy.
    """
    workbooks, cells, labels = read_tables(
        spark, data_dir, "opened_workbooks", "sheet_cells", "layout_labels"
    )
    split_expr = """CASE WHEN known_layout_id IS NULL THEN 'unlabelled'
        WHEN workbook_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_split"""
    workbooks_with_labels = workbooks.join(
        templates.get_unanimous_labels(labels), "workbook_id", "left"
    )
    examples = workbooks_with_labels.selectExpr(
        "workbook_id", split_expr, "known_layout_id"
    )
    return templates.predict_layouts(examples, cells, F.col("data_split") == "train")
