"""Jobs that inventory source directories, validate their files and trace file lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.operators import listings
from sheetpress.operators.settings import check_jobs
from sheetpress.session import session_defaults
from sheetpress.sinks.files import restore_files
from sheetpress.sinks.tables import save_table_version
from sheetpress.sources.folders import scan_files, small_file_settings
from sheetpress.sources.tables import read_file_table, read_table, read_tables
from sheetpress.storage import work_folder


def scan_folder(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Restore the file tables to a directory tree and return its inventory.

    Later files overwrite earlier ones. Returns one row per non-empty, non-hidden file, with the
    modification time, length and MD5 of the file on disk.
    """
    work_root = work_folder(spark, work_dir)
    for table_name in ("landing_files", "later_files"):
        restore_files(
            read_file_table(spark, data_dir, table_name), f"{work_root}/files"
        )
    with session_defaults(spark, small_file_settings(spark)):
        files = scan_files(spark, "/", root=f"{work_root}/files")
        inventory = files.withColumn("content_md5", F.md5("content")).drop("content")
        return save_table_version(inventory, f"{work_root}/inventory")


def validate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job's settings, resolve its directories and ledger, and count its workbooks.

    A job with incomplete settings reports only its first ``missing_setting``.
    """
    return check_jobs(*read_tables(spark, data_dir, "job_settings", "file_arrivals"))


def filter_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listed files as accepted or skipped, and flag likely failures and near matches.

    ``warning`` is ``lock_file`` or ``legacy_format`` for an accepted file that is likely to fail,
    and ``wrong_case`` for a file skipped only because its extension contains uppercase letters.
    """
    return listings.classify_paths(read_table(spark, data_dir, "file_arrivals"))


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate workbook size quantiles per volume, for sizing workers and batches."""
    return listings.estimate_size_quantiles(
        read_table(spark, data_dir, "file_arrivals")
    )


def copy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group copied and renamed workbooks, each of which produces a redundant PDF.

    Two paths are linked if they were ever listed with the same modification time and length, and
    groups are the connected components. Returns one row per path that has a copy, with the
    first-seen path of its group.
    """
    return listings.group_file_copies(read_table(spark, data_dir, "file_arrivals"))
