"""Render extracted sections as HTML and PDF documents.

The PDF renderers accept downstream steps in ``then``, such as writing files. These run in the same
Python worker, which avoids passing the PDF bytes through the JVM between steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.formats.pdf import write_pdf
from sheetpress.functions.grids import compact_grid_sql
from sheetpress.functions.markup import (
    column_width_sql,
    page_html,
    section_html_sql,
    visible_text,
)
from sheetpress.functions.typesetting import block_sql, missing_glyph_count_sql
from sheetpress.session import shuffle_partitions
from sheetpress.sources.workbooks import read_sheet_chunks
from sheetpress.tasks import Step, run_steps

_PDF_SCHEMA = "pdf binary, n_pages int"


def render_html_sections(sections: DataFrame, key: str) -> DataFrame:
    """Return the ``html``, dimensions and visible text of each row's ``section``."""
    return sections.selectExpr(
        key,
        "section.section_no",
        "size(section.grid) AS n_rows",
        f"{column_width_sql('section.grid')} AS col_width",
        "section.starts_page",
        f"{section_html_sql('section')} AS html",
    ).withColumn("visible_text", visible_text())


def render_html_pages(documents: DataFrame) -> DataFrame:
    """Replace ``sections`` with one ``html`` page, its ``visible_text`` and element counts."""
    with_counts = documents.selectExpr(
        "*",
        "array_size(sections) AS n_sections",
        "array_size(filter(sections, part -> size(part.grid) > 0)) AS n_tables",
        "array_size(filter(sections, part -> part.starts_page)) AS n_page_breaks",
        "array_size(flatten(sections.grid)) AS n_table_rows",
        "array_size(flatten(flatten(sections.grid))) AS n_table_cells",
    )
    pages = with_counts.withColumn("html", page_html()).drop("sections")
    return pages.withColumn("visible_text", visible_text())


def render_documents(documents: DataFrame, then: Sequence[Step] = ()) -> DataFrame:
    """Replace each row's ``sections`` with ``pdf`` and ``n_pages``, both null for null sections."""
    block = block_sql("part.title", "part.starts_page", "part.grid")
    typeset = documents.withColumn(
        "sections", F.expr(f"transform(sections, part -> {block})")
    )
    return run_steps(typeset, Step(_assemble_pdf, ["sections"], _PDF_SCHEMA), *then)


def render_bands(bands: DataFrame, then: Sequence[Step] = ()) -> DataFrame:
    """Render one PDF per workbook from its section bands, which are typeset before the shuffle.

    Also returns ``min_pages``, the page count implied by page breaks alone, and ``undrawn_chars``,
    the number of characters missing from the font.
    """
    title = "IF(rows_before = 0, title, NULL)"
    starts_page = "starts_page AND rows_before = 0"
    sort_cols = ["workbook_id", "place", "rows_before"]
    parts = bands.selectExpr(
        *sort_cols,
        f"IF(grid IS NULL, NULL, {block_sql(title, starts_page, 'grid')}) AS block",
        f"IF({starts_page} AND place > 0, 1, 0) AS n_breaks",
        f"{missing_glyph_count_sql(title, 'grid')} AS undrawn_chars",
    )
    n_partitions = shuffle_partitions(bands.sparkSession)
    sorted_parts = parts.repartition(n_partitions, "workbook_id").sortWithinPartitions(
        sort_cols
    )
    assembly_step = _build_pdf_assembly_step(
        {"n_breaks": "int", "undrawn_chars": "bigint"}
    )
    rendered = run_steps(
        sorted_parts.drop("place", "rows_before"), assembly_step, *then
    )
    return rendered.withColumn("min_pages", F.expr("n_breaks + 1")).drop("n_breaks")


def render_visible_sheets(files: DataFrame, then: Sequence[Step] = ()) -> DataFrame:
    """Render all visible sheets in full as one PDF per readable file, keyed by ``path``.

    Each non-empty sheet starts a new page titled with its name; empty rows and columns are dropped.
    Also returns ``n_sections`` and ``n_table_rows``. Files are processed in chunks, with no shuffle.
    """
    should_render = "visibility = 'visible' AND n_values > 0"
    block = block_sql("IF(opens_sheet, sheet_name, NULL)", "opens_sheet", "grid")
    grids = read_sheet_chunks(files.select("path", "content")).selectExpr(
        "path",
        "sheet_name",
        f"{should_render} AND n_values_before = 0 AS opens_sheet",
        f"IF({should_render}, {compact_grid_sql('used_columns')}, NULL) AS grid",
    )
    parts = grids.selectExpr(
        "path",
        f"IF(grid IS NULL, NULL, {block}) AS block",
        "int(opens_sheet) AS n_sections",
        "zeroifnull(array_size(grid)) AS n_table_rows",
    )
    return run_steps(
        parts,
        _build_pdf_assembly_step({"n_sections": "int", "n_table_rows": "bigint"}),
        *then,
    )


def _build_pdf_assembly_step(count_types: Mapping[str, str]) -> Step:
    """Build a step that assembles a run of ``block`` values into one PDF and sums its count columns.

    ``count_types`` maps each count column to its data type. The task streams the blocks and keeps
    only the compressed pages in memory.
    """
    count_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in count_types.items()
    )
    return Step(
        _assemble_pdf_parts,
        ["block", *count_types],
        f"{_PDF_SCHEMA}, {count_schema}",
        per_run=True,
    )


def _assemble_pdf(blocks: list[dict] | None) -> list[tuple]:
    return [(None, None) if blocks is None else write_pdf(blocks)]


def _assemble_pdf_parts(parts: Iterator[Sequence]) -> tuple:
    part_counts = []

    def iter_blocks() -> Iterator[dict]:
        for block, *counts in parts:
            part_counts.append(counts)
            if block:
                yield block

    pdf, n_pages = write_pdf(iter_blocks())
    return pdf, n_pages, *map(sum, zip(*part_counts))
