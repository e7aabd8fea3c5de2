"""Jobs that extract and render workbook sections from the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.functions import cells
from sheetpress.layouts import DATA_RANGE, FALLBACK_LAYOUT, get_layout_ranges
from sheetpress.operators import documents, settings, sheets
from sheetpress.operators.sections import (
    extract_section_bands,
    explode_section_positions,
    assemble_documents,
    assemble_sections,
)
from sheetpress.sources.pdfs import letters_and_digits, build_page_text_step
from sheetpress.sources.tables import read_table, read_tables


def check_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that are missing their job's worksheet and list their available sheets.

    Names must match exactly. ``near_match`` identifies a sheet whose name differs only in case or
    surrounding spaces, which is the most common mistake.
    """
    workbooks, jobs = read_tables(spark, data_dir, "opened_workbooks", "job_settings")
    return settings.find_missing_sheets(workbooks, jobs)


def cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every stored cell as it appears in documents; blank cells become empty strings."""
    text = F.coalesce(cells.cell_text(), F.lit("")).alias("cell_text")
    sheet_cells = read_table(spark, data_dir, "sheet_cells")
    return sheet_cells.select("workbook_id", "sheet_name", "row_no", "col_no", text)


def extract_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data range C8:I50 from every main sheet, preserving blank cells.

    Returns one row per cell position, up to row 50 or the end of the sheet, whichever comes first.
    """
    aggregated_sheets = sheets.aggregate_sheets(
        read_table(spark, data_dir, "sheet_cells"), [DATA_RANGE]
    )
    return sheets.explode_range_positions(aggregated_sheets, "workbook_id", DATA_RANGE)


def default_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fallback range A1:E20 of every sheet, regardless of sheet name.

    Returns one row per sheet row, with the text of its first five columns.
    """
    sheet_cells = read_table(spark, data_dir, "sheet_cells")
    aggregated_sheets = sheets.aggregate_sheets(
        sheet_cells, get_layout_ranges(FALLBACK_LAYOUT), sheet=None
    )
    column_exprs = [
        f"coalesce(texts[{i}], '') AS col_{letter}" for i, letter in enumerate("abcde")
    ]
    keys = ["workbook_id", "sheet_name"]
    return sheets.extract_section_rows(aggregated_sheets, keys).selectExpr(
        *keys, "row_no", *column_exprs
    )


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook's sections using its job's layout, with one row per cell position.

    A workbook without a job or layout uses the fallback layout. Sections with invalid bounds are
    logged and skipped. A cell appears in every section that contains it.
    """
    settings.log_invalid_sections(read_table(spark, data_dir, "layout_sections"))
    return explode_section_positions(_read_section_bands(spark, data_dir))


def section_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each section as an HTML heading and a bordered table with equal-width columns.

    Returns one row per workbook and section. A section past the end of its sheet gets a placeholder
    note instead of a table, and never starts a new page.
    """
    return documents.render_html_sections(
        assemble_sections(_read_section_bands(spark, data_dir)), "workbook_id"
    )


def document_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each workbook's sections into one HTML page, in the order of its job's layout.

    Returns one row per workbook that has its job's sheet, even if there is no content to render.
    """
    return documents.render_html_pages(
        assemble_documents(_read_section_bands(spark, data_dir))
    ).select(
        "workbook_id", "n_sections", "n_tables", "n_page_breaks", "html", "visible_text"
    )


def render_pdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each workbook's sections to PDF bytes and report page and character counts.

    ``drawn_chars`` counts the alphanumeric characters read back from the PDF, and ``undrawn_chars``
    the characters missing from its font. ``n_pages`` exceeds ``min_pages`` when a table overflows.
    """
    rendered = documents.render_bands(
        _read_section_bands(spark, data_dir),
        then=[build_page_text_step(keep_bytes=True)],
    )
    drawn_chars = F.length(letters_and_digits()).cast("bigint").alias("drawn_chars")
    return rendered.select(
        "workbook_id", "pdf", "n_pages", "min_pages", drawn_chars, "undrawn_chars"
    )


def _read_section_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("opened_workbooks", "sheet_cells", "job_settings", "layout_sections")
    return extract_section_bands(*read_tables(spark, data_dir, *table_names))
