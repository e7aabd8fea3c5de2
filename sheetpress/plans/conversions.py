"""Jobs that convert workbook files to PDFs and log the results.

PDFs are written to ``/out`` under the job's working directory, with ledgers and other tables in
sibling directories. Results never include the working directory. PDFs are written eagerly, before
the job returns, so further actions on its result do not rerun the conversion.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.functions.paths import is_workbook_file
from sheetpress.layouts import STANDARD_LAYOUT, WIDE_LAYOUT
from sheetpress.operators import settings, upkeep
from sheetpress.operators.conversion import (
    Conversion,
    ConversionError,
    convert_files,
    convert_for_jobs,
    convert_files_with_added_cells,
    convert_all_visible_sheets,
)
from sheetpress.operators.listings import plan_outputs
from sheetpress.sinks.ledger import Ledger, append_to_ledgers, to_ledger_rows
from sheetpress.sinks.tables import save_table_version
from sheetpress.sources.pdfs import fetch_pages, letters_and_digits
from sheetpress.sources.tables import (
    read_file_table,
    read_table,
    read_tables,
    stream_table,
    read_workbook_files,
)
from sheetpress.sources.workbooks import read_sheet
from sheetpress.storage import stage_as_parquet, work_folder
from sheetpress.streaming.conversion import convert_stream

log = logging.getLogger(__name__)

OUTPUT_FOLDER = "/out"


def plan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: list each pending workbook's id, its PDF name and how many workbooks share it.

    Only names and sizes are read, so corrupt files are listed too. If ``n_sharing`` exceeds 1,
    those PDFs would overwrite each other; ``convert_keep_folders`` avoids such collisions.
    """
    return plan_outputs(read_table(spark, data_dir, "landing_files"), OUTPUT_FOLDER)


def convert_workbooks(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Convert all pending workbooks in one batch and report each PDF's page count and text.

    Returns one row per file, with nulls on failure. ``pdf_text`` holds the alphanumeric text read
    back from the file's own PDF, to verify that nothing was clipped.
    """
    conversion = _standard_conversion(spark, work_dir)
    converted = convert_files(
        read_workbook_files(spark, data_dir), conversion, read_back=True
    )
    pdf_text = letters_and_digits().alias("pdf_text")
    return stage_as_parquet(converted.select("path", "dest_path", "n_pages", pdf_text))


def convert_keep_folders(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Convert workbooks, preserving the directory structure, and report each written PDF's text.

    ``a/b.xlsx`` becomes ``a/b.xlsx.pdf``, so output paths never collide. Returns one row per
    readable PDF, with its alphanumeric text.
    """
    pdfs = _convert_and_read_back(spark, data_dir, work_dir)
    return pdfs.select("path", "dest_path", letters_and_digits().alias("pdf_text"))


def pdf_page_text(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Convert the workbooks, then read the PDFs back as one row of text per page.

    The page text has one line per heading or table row, with tab-separated cells.
    """
    return (
        _convert_and_read_back(spark, data_dir, work_dir)
        .selectExpr("path", "dest_path", "size(pages) AS n_pages", "posexplode(pages)")
        .selectExpr(
            "path", "dest_path", "pos + 1 AS page_no", "n_pages", "col AS page_text"
        )
    )


def convert_all_sheets(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Render every visible sheet in full, for workbooks that match no layout.

    Produces one row and one PDF per readable file. ``drawn_chars`` counts the alphanumeric
    characters read back from the PDF.
    """
    conversion = _standard_conversion(spark, work_dir)
    converted = convert_all_visible_sheets(
        read_workbook_files(spark, data_dir), conversion, read_back=True
    )
    drawn_chars = F.length(letters_and_digits()).cast("bigint").alias("drawn_chars")
    report = converted.select(
        "path", "dest_path", "n_sections", "n_table_rows", drawn_chars, "n_pages"
    )
    return stage_as_parquet(report)


def convert_by_settings(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run every configured job with its own volume, sheet, layout and ledger.

    Returns one row per valid job and file under its source directory. Invalid jobs and sections are
    logged up front and skipped. Ledgers are stored under ``ledgers``. If ``work_dir`` is set, they
    are persistent and are also registered in the catalog under their configured names.
    """
    work_root = work_folder(spark, work_dir)
    jobs, sections = read_tables(spark, data_dir, "job_settings", "layout_sections")
    resolved_jobs = settings.resolve_jobs(jobs)
    settings.log_invalid_jobs(resolved_jobs)
    settings.log_invalid_sections(sections)

    converted = convert_for_jobs(
        read_workbook_files(spark, data_dir), resolved_jobs, sections, work_root
    )
    report_columns = [
        "job_id",
        "path",
        "ledger_table",
        "dest_path",
        "n_sections",
        "n_grid_rows",
    ]
    outcomes = stage_as_parquet(
        converted.select(*report_columns, "modification_time", "length")
    )
    ledger_locations = append_to_ledgers(
        to_ledger_rows(outcomes, "ledger_table"), "ledger_table", f"{work_root}/ledgers"
    )
    if work_dir:
        for table, location in ledger_locations.items():
            Ledger(spark, location, table).create()
    return outcomes.select(report_columns)


def relayout_backfill(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Backfill only the PDFs that gain content from extending the data range to column I.

    Returns one row per reconverted workbook, with the number of added cells.
    """
    conversion = replace(_standard_conversion(spark, work_dir), layout=WIDE_LAYOUT)
    files = read_workbook_files(spark, data_dir)
    reconverted = convert_files_with_added_cells(
        files, STANDARD_LAYOUT, conversion, read_back=True
    )
    pdf_text = letters_and_digits().alias("pdf_text")
    return stage_as_parquet(
        reconverted.select("path", "dest_path", "gained_cells", pdf_text)
    )


def quarantine_failures(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Convert and log every workbook, and write the failures to a quarantine table for repair.

    ``cause`` is ``legacy_format``, ``unreadable`` or ``missing_sheet``. For ``missing_sheet``,
    ``available_sheets`` lists the sheets that the workbook does contain.
    """
    conversion = _standard_conversion(spark, work_dir)
    outcomes = stage_as_parquet(
        convert_files(read_workbook_files(spark, data_dir), conversion)
    )
    Ledger(spark, f"{conversion.root}/ledger").create().append(to_ledger_rows(outcomes))
    return save_table_version(
        _select_failures(outcomes), f"{conversion.root}/quarantine"
    )


def convert_fail_fast(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Convert in strict mode, quarantine all bad files and rerun; return one report row per run.

    In strict mode a bad workbook fails its whole batch, so the batch commits no ledger rows.
    """
    conversion = replace(_standard_conversion(spark, work_dir), strict=True)
    ledger = Ledger(spark, f"{conversion.root}/ledger")
    single_batch_stream = stream_table(
        spark, data_dir, "landing_files", bytes_per_batch=None
    )
    files = single_batch_stream.filter(is_workbook_file())
    checkpoint = f"{conversion.root}/checkpoint"

    def run_conversion(
        run_no: int, excluded_files: DataFrame | None = None
    ) -> DataFrame:
        error_path = None
        try:
            convert_stream(
                files, conversion, ledger, checkpoint, set_aside=excluded_files
            )
        except ConversionError as error:
            log.warning("run %s failed: %s", run_no, error)
            error_path = error.path
        return ledger.read(ledger.commits()).select(
            F.lit(run_no).alias("run_no"),
            F.lit(error_path is not None).alias("failed"),
            F.lit(error_path).cast("string").alias("error_path"),
            F.count("*").alias("ledger_rows"),
        )

    first_report = run_conversion(1)
    sheets = read_sheet(read_workbook_files(spark, data_dir), [], conversion.sheet)
    quarantined_files = save_table_version(
        _select_failures(sheets), f"{conversion.root}/quarantine"
    )
    return first_report.union(run_conversion(2, excluded_files=quarantined_files))


def evolve_ledger(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Convert ``later_files``, adding ``outcome`` to the ledger schema; return the full ledger.

    ``outcome`` is ``converted`` or the failure cause. Existing rows are not rewritten, so the new
    column is null for them.
    """
    conversion = _standard_conversion(spark, work_dir)
    ledger = _ledger_with_history(spark, data_dir, conversion.root)
    files = stream_table(spark, data_dir, "later_files").filter(is_workbook_file())
    convert_stream(
        files, conversion, ledger, f"{conversion.root}/checkpoint", ["outcome"]
    )
    return ledger.read()


def resume_from_ledger(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Resume without a checkpoint by skipping logged paths; return the new ledger rows.

    A second pass with another fresh checkpoint processes only files that arrived in the meantime.
    """
    conversion = _standard_conversion(spark, work_dir)
    ledger = _ledger_with_history(spark, data_dir, conversion.root)
    existing_commits = ledger.commits()
    files = stream_table(spark, data_dir, "landing_files").filter(is_workbook_file())
    for new_checkpoint in (work_folder(spark), work_folder(spark)):
        convert_stream(files, conversion, ledger, new_checkpoint, skip_logged=True)
    return ledger.read(ledger.commits() - existing_commits)


def retry_failed(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Retry each path whose latest version failed, using the current file at that path.

    ``later_files`` takes precedence over ``landing_files``. Returns the attempts appended to the
    ledger, including any that failed again, each with its path's ``earlier_failures`` count.
    """
    conversion = _standard_conversion(spark, work_dir)
    ledger = _ledger_with_history(spark, data_dir, conversion.root)
    file_tables = [
        read_file_table(spark, data_dir, name)
        for name in ("landing_files", "later_files")
    ]
    return upkeep.retry_failures(ledger, file_tables, conversion)


def refresh_rewritten(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Upsert one current ledger row per path, reconverting modified files.

    A file in ``later_files`` replaces a row only if it is strictly newer, and does so even if its
    conversion fails. ``action`` indicates whether ``later_files`` inserted, updated or kept a row.
    """
    conversion = _standard_conversion(spark, work_dir)
    ledger_location = f"{conversion.root}/current_ledger"
    upkeep.refresh_ledger(
        read_workbook_files(spark, data_dir), ledger_location, conversion
    )
    return upkeep.refresh_ledger(
        read_workbook_files(spark, data_dir, "later_files"), ledger_location, conversion
    )


def _standard_conversion(spark: SparkSession, work_dir: str) -> Conversion:
    return Conversion(OUTPUT_FOLDER, root=work_folder(spark, work_dir))


def _ledger_with_history(spark: SparkSession, data_dir: str, work: str) -> Ledger:
    """Return the working directory's ledger, importing the conversion history on first use."""
    ledger = Ledger(spark, f"{work}/ledger").create()
    ledger.append(read_table(spark, data_dir, "conversion_ledger"), "history")
    return ledger


def _select_failures(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("cause IS NOT NULL").select(
        "path",
        "source_volume",
        "length",
        "cause",
        F.array_join("sheet_names", ", ").alias("available_sheets"),
    )


def _convert_and_read_back(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    conversion = replace(_standard_conversion(spark, work_dir), keep_folders=True)
    converted = convert_files(read_workbook_files(spark, data_dir), conversion)
    output_paths = stage_as_parquet(
        converted.filter("dest_path IS NOT NULL").select("path", "dest_path")
    )
    return fetch_pages(output_paths, conversion.root).filter("pages IS NOT NULL")
