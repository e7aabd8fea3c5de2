"""Assign generated PDFs to size-limited batches, preserving order without a sequential pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.operators.skew import with_preceding_sum
from sheetpress.storage import reliable_checkpoint

MAX_BATCH_BYTES = 1_000_000


def assign_batches(pdfs: DataFrame, limit: int = MAX_BATCH_BYTES) -> DataFrame:
    """Add ``batch_no``, starting at 1 per ``volume`` and ordered by ``written_at``, ``dest_path``.

    A batch's total ``pdf_bytes`` is at most ``limit``, unless it contains a single PDF. Each
    volume's PDFs are bucketed by cumulative start offset into ranges of ``limit`` bytes, and each
    bucket forms at most two batches. A bucket is split at its midpoint, or before its last PDF if
    that PDF ends more than ``limit`` bytes past the midpoint.
    """
    sort_cols = ["written_at", "dest_path"]
    bucketed = with_preceding_sum(
        pdfs, "volume", sort_cols, F.col("pdf_bytes"), "before"
    ).selectExpr(
        "*", f"before DIV {limit:d} AS stretch", f"before % {limit:d} AS start"
    )
    end_offset = F.col("start") + F.col("pdf_bytes")
    second_half_fits = (
        2 * F.max(end_offset).over(Window.partitionBy("volume", "stretch")) <= 3 * limit
    )
    in_second_batch = (end_offset > limit) | (
        2 * F.col("start") >= limit
    ) & second_half_fits
    batched = reliable_checkpoint(bucketed.withColumn("is_second", in_second_batch))

    batch_keys = ["volume", "stretch", "is_second"]
    batches = with_preceding_sum(
        batched.select(batch_keys).distinct(), "volume", batch_keys[1:], F.lit(1), "n"
    )
    return batched.join(batches, batch_keys).select(
        *pdfs.columns, F.expr("n + 1 AS batch_no")
    )
