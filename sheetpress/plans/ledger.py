"""Jobs that monitor, audit and compact the conversion ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress.operators import audits
from sheetpress.operators.manifests import assign_batches
from sheetpress.operators.sizing import fit_pdf_sizes, predict_pdf_sizes
from sheetpress.sinks.tables import save_table_version
from sheetpress.sources.tables import read_table, read_tables
from sheetpress.storage import reliable_checkpoint, work_folder


def ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, paths, versions and bytes by status (converted or failed).

    A path or version with both outcomes is counted under both.
    """
    return audits.status_totals(read_table(spark, data_dir, "conversion_ledger"))


def ledger_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attempts, failures and bytes by volume and day, with subtotals and a grand total.

    The day is the file's modification date. ``grain`` is ``day``, ``volume`` or ``total``.
    """
    return audits.daily_totals(read_table(spark, data_dir, "conversion_ledger"))


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that violate exactly-once logging: replays, mixed outcomes or incorrect ids.

    A replay is an exact duplicate of another row. Incorrect ids usually come from hashing the
    timestamp in a time zone other than UTC.
    """
    return audits.find_inconsistent_versions(
        read_table(spark, data_dir, "conversion_ledger")
    )


def compact_ledger(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Write a deduplicated copy of the ledger with one row per file version and corrected ids.

    A success takes precedence over a failure. ``n_attempts`` counts the version's original rows.
    """
    compacted = audits.deduplicate_versions(
        read_table(spark, data_dir, "conversion_ledger")
    )
    return save_table_version(
        compacted, f"{work_folder(spark, work_dir)}/compacted_ledger"
    )


def failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each workbook's streaks of failed versions, and when a successful version ended them.

    A version counts as failed if none of its attempts succeeded. ``repaired_at`` is null for an
    ongoing streak.
    """
    return audits.find_failure_streaks(read_table(spark, data_dir, "conversion_ledger"))


def output_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PDFs that were overwritten because several workbooks have the same name.

    Returns one row per PDF with two or more source paths, with the most recently modified source.
    """
    return audits.find_output_collisions(
        read_table(spark, data_dir, "conversion_ledger")
    )


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the output directories to find missing, empty and unlogged PDFs.

    An unlogged PDF, or ``orphan``, results from a batch that fails before committing. Nothing is
    deleted.
    """
    tables = read_tables(spark, data_dir, "conversion_ledger", "output_listing")
    return audits.output_problems(*tables)


def conversion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new, modified or failed workbooks whose latest version has no PDF.

    ``reason`` is ``failed`` if that version was attempted, ``stale`` if only other versions were,
    and ``new`` otherwise. ``waiting_since`` is when the version was first listed.
    """
    tables = read_tables(spark, data_dir, "file_arrivals", "conversion_ledger")
    return audits.find_unconverted_paths(audits.version_progress(*tables))


def conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-volume latency from a workbook's first listing until its PDF is written.

    Only PDFs written from a single version are included, since any other PDF's timestamp may come
    from a later overwrite. The percentiles are exact.
    """
    tables = read_tables(
        spark, data_dir, "file_arrivals", "conversion_ledger", "output_listing"
    )
    return audits.latency_percentiles(*tables)


def ocr_manifest(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Write an OCR manifest that groups completed PDFs into batches of up to 1 MB.

    PDFs are batched oldest first within each output volume. ``source_path`` identifies the source
    workbook, and is null if several workbooks wrote to the same PDF.
    """
    tables = read_tables(spark, data_dir, "conversion_ledger", "output_listing")
    manifest = assign_batches(audits.get_completed_outputs(*tables))
    return save_table_version(manifest, f"{work_folder(spark, work_dir)}/ocr_manifest")


def predict_pdf_size(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01"
) -> DataFrame:
    """Fit a PDF size model on files modified before ``cutoff`` and predict sizes for all files.

    Use this to estimate storage for a backfill. The remaining files are held out as ``test``, so
    their ``predicted_bytes`` can be used to evaluate the model.
    """
    tables = read_tables(spark, data_dir, "conversion_ledger", "output_listing")
    traceable_outputs = audits.get_traceable_outputs(
        *tables, [*audits.VERSION_KEY, "length"]
    )
    outputs = reliable_checkpoint(traceable_outputs.filter("pdf_length > 0"))
    is_training = F.col("modification_time") < F.lit(cutoff).cast("timestamp_ntz")
    return predict_pdf_sizes(
        outputs, fit_pdf_sizes(outputs.filter(is_training))
    ).select(
        "dest_path",
        F.when(is_training, "train").otherwise("test").alias("data_split"),
        F.col("length").alias("source_bytes"),
        F.col("pdf_length").alias("pdf_bytes"),
        "predicted_bytes",
    )
