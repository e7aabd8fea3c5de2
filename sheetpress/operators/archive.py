"""Ingest workbook files into the ``opened_workbooks`` and ``sheet_cells`` tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress import storage
from sheetpress.functions.paths import file_id
from sheetpress.operators.audits import VERSION_KEY
from sheetpress.operators.joins import anti_join, semi_join, bitmap_prefilter
from sheetpress.operators.settings import assign_files, resolve_jobs
from sheetpress.operators.sheets import SHEET_KEYS
from sheetpress.sinks.tables import commit_once
from sheetpress.sources.tables import read_table
from sheetpress.sources.workbooks import read_sheet_chunks


def archive_files(files: DataFrame, jobs: DataFrame, data_dir: str) -> None:
    """Append new, readable file versions to the workbook and cell tables in ``data_dir``.

    Every stored cell, including blanks, keeps its position and renders as it does from the file. A
    workbook is assigned to the first job whose source folder contains it. Its id is derived from
    its path and modification time, so archives can be merged; an id collision raises ``ValueError``
    before any write.

    Cells are committed before their workbooks. If a run stops between the commits, the next run
    with those files adds only the missing rows. Concurrent writers are not supported.
    """
    spark = files.sparkSession
    workbook_table = f"{data_dir}/opened_workbooks.parquet"
    cell_table = f"{data_dir}/sheet_cells.parquet"
    for table in (workbook_table, cell_table):
        storage.make_folder(spark, table)
    keyed_files = files.select(
        workbook_id().alias("workbook_id"), *VERSION_KEY, "content"
    )
    new_ids = _find_new_workbook_ids(
        keyed_files.drop("content"), read_table(spark, data_dir, "opened_workbooks")
    )
    chunks = storage.stage_as_parquet(
        read_sheet_chunks(semi_join(keyed_files, new_ids), typed=True, blanks=True)
    )
    if chunks.isEmpty():
        return

    cells = _build_cell_table(chunks)
    completed_commits = storage.list_visible_names(spark, workbook_table)
    if partial_commits := set(storage.list_visible_names(spark, cell_table)).difference(
        completed_commits
    ):
        existing_cells = spark.read.parquet(
            *[f"{cell_table}/{commit}" for commit in partial_commits]
        )
        cells = anti_join(cells, existing_cells.select("workbook_id").distinct())
    commit = f"commit=delivery-{uuid.uuid4().hex}"
    commit_once(cells, cell_table, commit)
    commit_once(_build_workbook_table(chunks, jobs), workbook_table, commit)


def workbook_id() -> Column:
    """Derive a 63-bit workbook id from the file id of the row's version."""
    return (
        F.conv(F.left(file_id(), F.lit(16)), 16, -10)
        .cast("bigint")
        .bitwiseAND(2**63 - 1)
    )


def _find_new_workbook_ids(incoming: DataFrame, archived: DataFrame) -> DataFrame:
    existing = bitmap_prefilter(
        archived.select(incoming.columns), incoming.select("workbook_id")
    )
    id_stats = storage.stage_as_parquet(
        incoming.withColumn("is_new", F.lit(True))
        .unionByName(existing.withColumn("is_new", F.lit(False)))
        .groupBy("workbook_id")
        .agg(
            F.min(F.struct(VERSION_KEY)).alias("one"),
            F.max(F.struct(VERSION_KEY)).alias("other"),
            F.count_if("is_new").alias("n_delivered"),
            F.every("is_new").alias("is_new"),
        )
    )
    if collision := id_stats.filter("one != other OR n_delivered > 1").first():
        raise ValueError(
            f"{collision.one.path} and {collision.other.path} would get the same workbook id"
        )
    return id_stats.filter("is_new").select("workbook_id")


def _build_workbook_table(chunks: DataFrame, jobs: DataFrame) -> DataFrame:
    sheet_names_sql = "sort_array(collect_set(struct(sheet_no, sheet_name))).sheet_name AS sheet_names"
    workbooks = chunks.groupBy("workbook_id", *VERSION_KEY).agg(F.expr(sheet_names_sql))
    job_matches = assign_files(
        workbooks, resolve_jobs(jobs).select("job_id", "source_folder")
    )
    job_assignments = job_matches.groupBy("workbook_id").agg(
        F.min("job_id").alias("job_id")
    )
    return workbooks.join(job_assignments, "workbook_id", "left").select(
        "workbook_id", "job_id", *VERSION_KEY, "sheet_names"
    )


def _build_cell_table(chunks: DataFrame) -> DataFrame:
    """Explode sheet chunks into cell rows, storing integers that overflow 64 bits as strings."""
    kind = F.expr("IF(kind = 'int' AND int_value IS NULL, 'string', kind)")
    cells = chunks.selectExpr(*SHEET_KEYS, "inline(cells)").withColumn("kind", kind)
    string_value = F.expr("IF(kind IN ('string', 'error'), cell_text, NULL)")
    return cells.withColumn("cell_text", string_value).withColumnRenamed(
        "cell_text", "string_value"
    )
