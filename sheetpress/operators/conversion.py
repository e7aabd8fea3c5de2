"""Convert workbook files to PDFs: decode, extract sections, typeset and write.

There is exactly one result row per file and no shuffle, so the same code supports batch and
streaming queries, and throughput scales with the number of cores.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.grids import sections_sql
from sheetpress.functions.paths import flat_pdf_name, local_path, mirrored_pdf_name
from sheetpress.functions.ranges import in_any_range_sql, layout_column
from sheetpress.functions.typesetting import missing_glyph_count_sql
from sheetpress.layouts import DEFAULT_SHEET, STANDARD_LAYOUT, Layout, get_layout_ranges
from sheetpress.operators.documents import render_documents, render_visible_sheets
from sheetpress.operators.settings import assign_files, with_layout
from sheetpress.sinks.files import build_file_write_step
from sheetpress.sources.pdfs import build_page_text_step
from sheetpress.sources.workbooks import read_sheet

_FAILURE_PREFIX = "cannot convert workbook "
_MAX_NAME_BYTES = 255


@dataclass(frozen=True)
class Conversion:
    """Settings for what to extract from each workbook and where to write its PDF.

    A ``layout`` of None selects the fallback layout. ``keep_folders`` mirrors the source directory
    tree, so files with the same name do not overwrite each other. With ``strict``, a bad file fails
    the job instead of getting a null ``dest_path``. ``root`` is the mount point containing the
    source and output folders; it is not included in logged paths or ids.
    """

    output_folder: str
    sheet: str = DEFAULT_SHEET
    layout: Layout | None = STANDARD_LAYOUT
    keep_folders: bool = False
    strict: bool = False
    root: str = ""

    def __post_init__(self) -> None:
        validate_required_settings(output_folder=self.output_folder, sheet=self.sheet)


class ConversionError(RuntimeError):
    """Raised when a file cannot be converted in strict mode."""

    def __init__(self, path: str, cause: str, error: str) -> None:
        super().__init__(f"{path} ({cause}): {error}")
        self.path, self.cause = path, cause


def validate_required_settings(**settings: str | None) -> None:
    """Raise ``ValueError`` if any settings are null or empty, listing their names."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")


def extract_sections(
    files: DataFrame, layout: Column, sheet: str | Column = DEFAULT_SHEET
) -> DataFrame:
    """Decode each file and add ``sections``, which is null for files with a failure ``cause``."""
    sheets = read_sheet(files, layout, sheet).withColumn("layout", layout)
    sections = F.expr(f"IF(cause IS NULL, {sections_sql('layout')}, NULL)")
    return sheets.withColumn("sections", sections).drop("layout", "last_row", "merged")


def convert_files(
    files: DataFrame,
    conversion: Conversion,
    read_back: bool = False,
    count_undrawn: bool = False,
) -> DataFrame:
    """Convert each file, writing the PDFs when the result is evaluated.

    Replaces ``content`` with ``dest_path``, ``n_pages``, ``sheet_names`` and ``outcome``. Failed
    files have a null ``dest_path``, and a ``cause`` and ``error`` as returned by ``read_sheet``.
    ``read_back`` adds ``pages``, the text extracted from each generated PDF. ``count_undrawn`` adds
    ``undrawn_chars``, the number of characters missing from the font and rendered as placeholders.
    """
    documents = _build_validated_documents(files, conversion).drop("cells")
    if count_undrawn:
        missing_glyphs = missing_glyph_count_sql("part.title", "part.grid")
        total = F.expr(f"aggregate(sections, 0L, (n, part) -> n + {missing_glyphs})")
        documents = documents.withColumn("undrawn_chars", total)
    written = _render_and_write(render_documents, documents, conversion, read_back)
    return written.withColumn("outcome", F.expr("coalesce(cause, 'converted')"))


def convert_all_visible_sheets(
    files: DataFrame, conversion: Conversion, read_back: bool = False
) -> DataFrame:
    """Convert all visible sheets of each readable file, ignoring the configured sheet and layout."""
    if conversion.strict:
        raise ValueError(
            "whole files cannot be converted strictly; unreadable ones are skipped"
        )
    return _render_and_write(render_visible_sheets, files, conversion, read_back)


def convert_files_with_added_cells(
    files: DataFrame,
    old_layout: Layout,
    conversion: Conversion,
    read_back: bool = False,
) -> DataFrame:
    """Convert only the files with values covered by the new layout but not by ``old_layout``.
    Adds the number of such values as ``gained_cells``."""
    added_count_sql = f"""size(filter(cells, cell -> cell.kind IS NOT NULL
        AND {in_any_range_sql("cell", get_layout_ranges(conversion.layout))}
        AND NOT {in_any_range_sql("cell", get_layout_ranges(old_layout))}))"""
    affected = (
        _build_validated_documents(files, conversion).filter("cause IS NULL")
        # Filter with explode: predicate pushdown on the count would decode the cells twice.
        .withColumn(
            "gained_cells",
            F.expr(f"explode(array_remove(array({added_count_sql}), 0))"),
        )
    )
    return _render_and_write(
        render_documents, affected.drop("cells"), conversion, read_back
    )


def convert_for_jobs(
    files: DataFrame, resolved_jobs: DataFrame, sections: DataFrame, root: str = "/"
) -> DataFrame:
    """Run all valid jobs in one pass over the files, each with its own sheet, layout and folder.

    Returns one row per job and assigned file, with ``ledger_table``, ``dest_path``, ``n_sections``
    and ``n_grid_rows``. The last three are null if the file fails to convert.
    """
    jobs = with_layout(
        resolved_jobs.filter("missing_setting IS NULL"), sections
    ).select(
        "job_id",
        "source_folder",
        "output_folder",
        "ledger_table",
        "worksheet_name",
        "layout",
    )
    documents = extract_sections(
        assign_files(files, jobs), F.col("layout"), F.col("worksheet_name")
    )
    with_counts = documents.drop("cells").selectExpr(
        "*",
        "array_size(sections) AS n_sections",
        "bigint(array_size(flatten(sections.grid))) AS n_grid_rows",
    )
    dest_path = F.concat_ws("/", "output_folder", flat_pdf_name())
    writer = build_file_write_step(files.sparkSession, root, dest_path, "pdf")
    written = render_documents(with_counts, then=[writer])
    return written.withColumn("dest_path", F.when(F.col("written"), dest_path)).drop(
        "written"
    )


@contextmanager
def conversion_errors() -> Iterator[None]:
    """Re-raise strict-mode conversion failures within the block as ``ConversionError``."""
    try:
        yield
    except (PySparkException, Py4JError) as exc:
        _, found, payload = str(exc).partition(_FAILURE_PREFIX + "{")
        if not found:
            raise
        details, _ = json.JSONDecoder().raw_decode("{" + payload)
        raise ConversionError(**details) from exc


def _build_validated_documents(files: DataFrame, conversion: Conversion) -> DataFrame:
    documents = extract_sections(
        files, layout_column(conversion.layout), conversion.sheet
    )
    if conversion.keep_folders:
        documents = _mark_long_names_failed(documents)
    if conversion.strict:
        message_sql = f"'{_FAILURE_PREFIX}' || to_json(struct(path, cause, error))"
        # Assert in a filter so that column pruning cannot remove the check.
        documents = documents.filter(
            f"assert_true(cause IS NULL, {message_sql}) IS NULL"
        )
    return documents


def _mark_long_names_failed(documents: DataFrame) -> DataFrame:
    """Mark files as failed if their mirrored PDF name exceeds the file name limit.

    A mirrored name is longer than the source name, and an unwritable name would otherwise fail the
    batch on every retry.
    """
    name_bytes = F.octet_length(F.substring_index(mirrored_pdf_name(), "/", -1))
    failure = {
        "cause": "name_too_long",
        "error": f"the PDF's name exceeds {_MAX_NAME_BYTES} bytes",
    }
    too_long = name_bytes > _MAX_NAME_BYTES
    return documents.withColumns(
        {
            column: F.coalesce(column, F.when(too_long, text))
            for column, text in failure.items()
        }
        | {"sections": F.when(~too_long, F.col("sections"))}
    )


def _render_and_write(
    render: Callable[..., DataFrame],
    df: DataFrame,
    conversion: Conversion,
    read_back: bool,
) -> DataFrame:
    """Render each PDF, write it under a name derived from ``path``, and add ``dest_path``."""
    name = mirrored_pdf_name() if conversion.keep_folders else flat_pdf_name()
    folder = conversion.output_folder.rstrip("/") + "/"
    location = conversion.root + folder
    writer = build_file_write_step(
        df.sparkSession, location, name, "pdf", keep_content=read_back
    )
    written = render(
        df, then=[writer, build_page_text_step()] if read_back else [writer]
    )
    dest_path = F.when(F.col("written"), F.concat(local_path(F.lit(folder)), name))
    return written.withColumn("dest_path", dest_path).drop("written")
