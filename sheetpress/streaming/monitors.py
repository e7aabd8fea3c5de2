"""Streaming aggregations over the folder listings and the ledger.

Each function takes a stream and a folder for its checkpoint and table, processes new input, and
returns the current result. There are no watermarks, so late data always counts. Rows are partially
aggregated before the shuffle, and no state is keyed by volume alone, which avoids hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.paths import (
    has_workbook_extension,
    local_path,
    extract_volume,
)
from sheetpress.operators import audits
from sheetpress.streaming.runner import append_to_table, upsert_into_table


def queue_versions(arrivals: DataFrame, folder: str) -> DataFrame:
    """Maintain a deduplicated work queue with one row per workbook version."""
    versions = (
        arrivals.filter(has_workbook_extension())
        .select(audits.VERSION_KEY)
        .dropDuplicates()
    )
    return append_to_table(versions.withColumn("local_path", local_path()), folder)


def count_hourly_arrivals(
    arrivals: DataFrame, folder: str, backdated_days: int = 7
) -> DataFrame:
    """Count files, workbooks, backdated files and bytes per volume and arrival hour."""
    is_backdated = F.expr(
        f"seen_at - modification_time > INTERVAL {backdated_days} DAYS"
    )
    counts = arrivals.groupBy("source_volume", F.window("seen_at", "1 hour")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_workbook_extension()).alias("n_workbooks"),
        F.count_if(is_backdated).alias("n_backdated"),
        F.sum(F.zeroifnull("length")).alias("total_bytes"),
    )
    return upsert_into_table(
        _by_window_start(counts), ["source_volume", "window_start"], folder
    )


def find_bursts(arrivals: DataFrame, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Sessionize each volume's arrivals into bursts, splitting at gaps over ``gap_minutes``.

    The stream aggregates into tumbling windows of ``gap_minutes``, so no window spans two bursts.
    Bursts are built by merging these windows: a late row extends or joins bursts just by updating
    its window, and the sort per volume is bounded by the number of windows.
    """
    window_stats = arrivals.groupBy(
        "source_volume", F.window("seen_at", f"{gap_minutes} minutes")
    ).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("n_rows"),
        F.sum(F.zeroifnull("length")).alias("total_bytes"),
    )
    stored_stats = upsert_into_table(
        _by_window_start(window_stats), ["source_volume", "window_start"], folder
    )
    window_spec = Window.partitionBy("source_volume").orderBy("window_start")
    gap = F.col("first_seen") - F.lag("last_seen").over(window_spec)
    return (
        stored_stats.withColumn(
            "after_gap", gap > F.expr(f"INTERVAL {gap_minutes} MINUTES")
        )
        .withColumn("burst", F.count_if("after_gap").over(window_spec))
        .groupBy("source_volume", "burst")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("burst")
    )


def track_path_states(ledger: DataFrame, folder: str) -> DataFrame:
    """Maintain a table with the latest state of each path in the ledger."""
    return upsert_into_table(audits.get_latest_path_states(ledger), ["path"], folder)


def track_progress(arrivals: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """Count converted, failed and pending versions per volume and first-seen date."""
    versions = audits.version_progress(arrivals, ledger)
    return audits.daily_progress(
        upsert_into_table(versions, audits.VERSION_KEY, folder)
    )


def monitor_failures(
    ledger: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    min_rows: int = 5,
) -> DataFrame:
    """Return each volume's sliding windows that contain a failure, by file modification time.

    ``alert`` is set if a window has at least ``min_rows`` attempts and more than half failed.
    """
    window = F.window("modification_time", window_duration, slide_duration)
    counts = ledger.groupBy(extract_volume().alias("volume"), window).agg(
        F.count("*").alias("n_rows"), F.count_if(audits.is_failure()).alias("n_failed")
    )
    # Counts never decrease, so a stored window always continues to pass this filter.
    failure_windows = _by_window_start(counts).filter("n_failed > 0")
    alerts = failure_windows.withColumn(
        "alert", F.expr(f"n_rows >= {min_rows} AND n_failed * 2 > n_rows")
    )
    return upsert_into_table(alerts, ["volume", "window_start"], folder)


def _by_window_start(counts: DataFrame) -> DataFrame:
    flattened = counts.withColumn("window", F.col("window.start"))
    return flattened.withColumnRenamed("window", "window_start")
