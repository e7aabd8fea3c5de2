"""Validate and resolve job settings and layouts stored in configuration tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.paths import has_workbook_extension
from sheetpress.functions.ranges import layout_column
from sheetpress.layouts import DEFAULT_SHEET
from sheetpress.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Settings required to run a job, in validation order.
REQUIRED_SETTINGS = (
    "catalog_name",
    "source_schema",
    "source_volume",
    "dest_schema",
    "dest_volume",
    "dest_metadata_table",
    "worksheet_name",
)
_SECTION_FIELDS = (
    "section_no",
    "title",
    "page_break",
    "min_row",
    "max_row",
    "min_col",
    "max_col",
)


def resolve_jobs(jobs: DataFrame) -> DataFrame:
    """Add each job's first ``missing_setting`` and, for valid jobs, folders and ``ledger_table``."""
    first_missing = F.coalesce(
        *[F.when(_null_if_empty(name).isNull(), name) for name in REQUIRED_SETTINGS]
    )
    root_parts = [F.lit("/Volumes"), "catalog_name"]
    output_folder = F.concat_ws(
        "/", *root_parts, "dest_schema", "dest_volume", _null_if_empty("dest_subfolder")
    )
    locations = {
        "source_folder": F.concat_ws(
            "/", *root_parts, "source_schema", "source_volume"
        ),
        "output_folder": output_folder,
        "checkpoint_folder": F.concat(output_folder, F.lit("/checkpoints")),
        "ledger_table": F.concat_ws(
            ".", "catalog_name", "dest_schema", "dest_metadata_table"
        ),
    }
    is_valid = F.col("missing_setting").isNull()
    return jobs.withColumn("missing_setting", first_missing).withColumns(
        {name: F.when(is_valid, location) for name, location in locations.items()}
    )


def assign_files(files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join each file to every resolved job whose ``source_folder`` contains it.

    The first five path segments identify the volume, so the prefix match can run as an equi-join.
    """
    sources = jobs.withColumn("_prefix", F.expr("'file:' || source_folder || '/'"))
    candidates = lookup_join(
        files.withColumn("_volume", F.substring_index("path", "/", 5)),
        sources.withColumn("_volume", F.substring_index("_prefix", "/", 5)),
        "_volume",
        "inner",
    )
    return candidates.filter("startswith(path, _prefix)").drop("_volume", "_prefix")


def check_jobs(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve each job and count the distinct workbook paths in its source folder."""
    resolved_jobs = resolve_jobs(jobs)
    workbook_paths = listing.filter(has_workbook_extension()).select("path").distinct()
    job_files = assign_files(
        workbook_paths, resolved_jobs.select("job_id", "source_folder")
    )
    n_workbooks = F.when(F.col("missing_setting").isNull(), F.zeroifnull("count"))
    return resolved_jobs.join(
        job_files.groupBy("job_id").count(), "job_id", "left"
    ).select(
        "job_id",
        "missing_setting",
        "source_folder",
        "output_folder",
        "checkpoint_folder",
        "ledger_table",
        n_workbooks.alias("n_workbooks"),
    )


def has_valid_bounds() -> Column:
    """Check that all four section bounds are non-null and satisfy 1 <= min <= max."""
    return F.expr(
        "(min_row BETWEEN 1 AND max_row AND min_col BETWEEN 1 AND max_col) IS TRUE"
    )


def with_layout(df: DataFrame, sections: DataFrame) -> DataFrame:
    """Add ``layout``, the sorted array of valid sections for each row's ``layout_id``.

    A null ID gets the fallback layout, whereas an ID with no valid sections gets an empty layout.
    """
    layouts = (
        sections.filter(has_valid_bounds())
        .groupBy("layout_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_SECTION_FIELDS))).alias("layout"))
    )
    default_layout = F.when(F.col("layout_id").isNull(), layout_column(None)).otherwise(
        layout_column([])
    )
    joined = lookup_join(df, layouts, "layout_id")
    return joined.withColumn("layout", F.coalesce("layout", default_layout))


def with_job_sheet(workbooks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the ``sheet_name`` and ``layout_id`` of each workbook's job, and a ``has_sheet`` flag."""
    job_sheets = jobs.select(
        "job_id", "layout_id", _null_if_empty("worksheet_name").alias("sheet_name")
    )
    return (
        lookup_join(workbooks, job_sheets, "job_id")
        .fillna({"sheet_name": DEFAULT_SHEET})
        .withColumn(
            "has_sheet", F.expr("array_contains(sheet_names, sheet_name) IS TRUE")
        )
    )


def filter_workbooks_with_sheet(workbooks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return workbooks that contain their job's sheet, with ``sheet_name`` and ``layout_id``."""
    matched = with_job_sheet(workbooks, jobs).filter("has_sheet")
    return matched.select("workbook_id", "sheet_name", "job_id", "layout_id")


def find_missing_sheets(workbooks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return workbooks missing their job's sheet, with the available sheets and any near match."""
    near_match_sql = "get(filter(sheet_names, name -> lower(trim(name)) = lower(trim(sheet_name))), 0)"
    return (
        with_job_sheet(workbooks, jobs)
        .filter("NOT has_sheet")
        .select(
            "workbook_id",
            "path",
            F.col("sheet_name").alias("wanted_sheet"),
            F.array_join("sheet_names", ", ").alias("available_sheets"),
            F.expr(near_match_sql).alias("near_match"),
        )
    )


def log_invalid_jobs(resolved_jobs: DataFrame) -> None:
    """Log a warning for each job that is missing a required setting."""
    invalid_jobs = resolved_jobs.filter("missing_setting IS NOT NULL").select(
        "job_id", "missing_setting"
    )
    for job in invalid_jobs.toLocalIterator():
        log.warning("job %s is skipped: %s is not set", *job)


def log_invalid_sections(sections: DataFrame) -> None:
    """Log a warning for each section that is skipped because of invalid bounds."""
    invalid_sections = sections.filter(~has_valid_bounds()).select(
        "section_no", "layout_id", "min_row", "max_row", "min_col", "max_col"
    )
    for section in invalid_sections.toLocalIterator():
        log.warning(
            "section %s of layout %s is left out: rows %s-%s, columns %s-%s", *section
        )


def _null_if_empty(col_name: str) -> Column:
    return F.nullif(col_name, F.lit(""))
