"""Schemas and readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``.

- ``landing_files``: the source folder, with one row per pending file and its binary content.
- ``later_files``: files that arrive afterwards, replacing any file with the same path.
- ``opened_workbooks`` and ``sheet_cells``: historical workbooks stored as cells, with one row per
  workbook load and one per stored cell, respectively. A path appears once per revision.
- ``job_settings`` and ``layout_sections``: the configured conversion jobs and their titled ranges.
- ``layout_labels``: manually labeled layouts for opened workbooks. Labels may conflict.
- ``file_arrivals``: one row each time a listing of the source folders detected a file.
- ``conversion_ledger``: past conversion attempts; ``dest_path`` is null for failures.
- ``output_listing``: the current contents of the output folders.

All timestamps are UTC and stored without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetpress import storage
from sheetpress.functions.paths import is_workbook_file

_FILE_SCHEMA = """path string, source_volume string, modification_time timestamp_ntz, length bigint,
    content binary"""

SCHEMAS = {
    "landing_files": _FILE_SCHEMA,
    "later_files": _FILE_SCHEMA,
    "opened_workbooks": """workbook_id bigint, job_id bigint, path string,
        modification_time timestamp_ntz, sheet_names array<string>""",
    "sheet_cells": """workbook_id bigint, sheet_name string, row_no int, col_no int, kind string,
        string_value string, int_value bigint, float_value double, bool_value boolean,
        ts_value timestamp_ntz, span_micros bigint""",
    "layout_sections": """layout_id bigint, section_no int, title string, min_row int, max_row int,
        min_col int, max_col int, page_break boolean""",
    "job_settings": """job_id bigint, catalog_name string, source_schema string,
        source_volume string, dest_schema string, dest_volume string, dest_subfolder string,
        dest_metadata_table string, worksheet_name string, layout_id bigint""",
    "layout_labels": "workbook_id bigint, layout_id bigint",
    "file_arrivals": """path string, source_volume string, modification_time timestamp_ntz,
        length bigint, seen_at timestamp_ntz""",
    "conversion_ledger": """id string, path string, modification_time timestamp_ntz,
        dest_path string, length bigint""",
    "output_listing": "path string, modification_time timestamp_ntz, length bigint",
}

# This may be the same ledger that a folder job appends to, which has one subfolder per batch.
_READ_OPTIONS = {"conversion_ledger": {"recursiveFileLookup": True}}

# By default, a stream skips new files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# Process a backlog in batches of this size to limit reprocessing after a failure.
_BYTES_PER_BATCH = 256 * 1024**3
_MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in batch mode, dropping any partition column from ``commit=`` folders."""
    reader = spark.read.schema(SCHEMAS[name]).options(**_READ_OPTIONS.get(name, {}))
    return reader.parquet(f"{data_dir}/{name}.parquet").drop("commit")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int | None = _BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing files and any added later, regardless of their age."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(maxFileAge=MAX_FILE_AGE, **_READ_OPTIONS.get(name, {}))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Use a glob so the table can be a single file; a literal path would have to be a folder.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _repartition_if_small(df, data_dir, name)
        if SCHEMAS[name] == _FILE_SCHEMA
        else df
    )


def read_file_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a file table, partitioned for parallel decoding or writing."""
    return _repartition_if_small(read_table(spark, data_dir, name), data_dir, name)


def read_workbook_files(
    spark: SparkSession, data_dir: str, name: str = "landing_files"
) -> DataFrame:
    """Read a file table, keeping only the workbooks that a folder job would process."""
    return read_file_table(spark, data_dir, name).filter(is_workbook_file())


def _repartition_if_small(files_df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition across all cores if the table is too small for one input split per core, since
    decoding costs far more per byte than scanning. Larger tables are never shuffled."""
    spark = files_df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        storage.size(spark, f"{data_dir}/{name}.parquet") < n_cores * _MIN_SPLIT_BYTES
    )
    return files_df.repartition(n_cores, "path") if is_small else files_df
