"""Jobs that process tables as streams.

Each job processes all available rows and returns its current result. When rerun with the same
``work_dir``, it resumes from its checkpoint and reads only files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetpress.functions.paths import is_workbook_file
from sheetpress.layouts import EXTENDED_LAYOUT, get_layout_ranges
from sheetpress.operators.sheets import extract_section_rows
from sheetpress.sources.tables import stream_table
from sheetpress.sources.workbooks import read_sheet
from sheetpress.storage import work_folder
from sheetpress.streaming import monitors
from sheetpress.streaming.runner import append_to_table


def stream_sections(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Append the rows of the extended layout's four sections to a table as workbooks arrive.

    Returns one row per section and sheet row, with pipe-delimited cell text.
    """
    files = stream_table(spark, data_dir, "landing_files").filter(is_workbook_file())
    sheets = read_sheet(
        files.select("path", "content"), get_layout_ranges(EXTENDED_LAYOUT)
    )
    section_rows = extract_section_rows(
        sheets.filter("cause IS NULL"), ["path"], EXTENDED_LAYOUT
    ).selectExpr(
        "path",
        "section_no",
        "row_no",
        "array_join(texts, '|', '') AS row_text",
        "size(array_compact(texts)) AS n_values",
    )
    return append_to_table(section_rows, work_folder(spark, work_dir))


def stream_new_versions(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Deduplicate repeated directory listings into a queue with one entry per workbook version.

    A modified file is queued again, which deduplicating by path alone would miss.
    """
    arrivals = stream_table(spark, data_dir, "file_arrivals")
    return monitors.queue_versions(arrivals, work_folder(spark, work_dir))


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Maintain hourly file arrival counts per volume, updating them as late data arrives.

    ``n_backdated`` counts files that were over a week old when listed, which a stream with Spark's
    default ``maxFileAge`` would skip.
    """
    arrivals = stream_table(spark, data_dir, "file_arrivals")
    return monitors.count_hourly_arrivals(arrivals, work_folder(spark, work_dir))


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Sessionize arrivals into upload bursts per volume, to show when a conversion run is due.

    A gap of more than ten minutes ends a burst. A late row may extend a burst or merge two.
    """
    arrivals = stream_table(spark, data_dir, "file_arrivals")
    return monitors.find_bursts(arrivals, work_folder(spark, work_dir))


def stream_ledger_state(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Stream the ledger into a table with the current state of every source path.

    ``dest_path`` comes from the latest version and is null if that version failed. A late-arriving
    older version never overwrites it.
    """
    ledger = stream_table(spark, data_dir, "conversion_ledger")
    return monitors.track_path_states(ledger, work_folder(spark, work_dir))


def stream_conversion_progress(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Match arrivals with ledger rows to count converted, failed and pending workbook versions.

    Counts are grouped by volume and the date each version was first listed.
    """
    arrivals = stream_table(spark, data_dir, "file_arrivals")
    ledger = stream_table(spark, data_dir, "conversion_ledger")
    return monitors.track_progress(arrivals, ledger, work_folder(spark, work_dir))


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Monitor the ledger over sliding windows and flag high failure rates per volume.

    Windows are one day long and slide every six hours. Only windows with a failure are returned.
    ``alert`` is set if there were at least five attempts and more than half of them failed.
    """
    ledger = stream_table(spark, data_dir, "conversion_ledger")
    return monitors.monitor_failures(ledger, work_folder(spark, work_dir))
