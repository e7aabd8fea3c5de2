"""Audit the ledger and reconcile it against the source and output folder listings.

A *version* is a distinct pair of ``path`` and ``modification_time``. A ledger row with a null
``dest_path`` is a failure. Rows are matched by version and never by id, because the id hash depends
on the time zone. Every table is reduced to one row per join key before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.paths import file_id, has_workbook_extension, extract_volume
from sheetpress.functions.times import seconds_between
from sheetpress.operators.joins import bitmap_prefilter
from sheetpress.operators.skew import exact_percentiles, with_preceding_max
from sheetpress.sinks.ledger import to_ledger_rows

VERSION_KEY = ["path", "modification_time"]


def is_failure() -> Column:
    """Return whether a ledger row records a failed attempt."""
    return F.col("dest_path").isNull()


def status_totals(ledger: DataFrame) -> DataFrame:
    """Return row, path, version and byte totals and the latest modification time per status."""
    status = F.when(is_failure(), "failed").otherwise("converted").alias("status")
    path_stats = ledger.groupBy(status, "path").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("modification_time").alias("n_versions"),
        F.sum("length").alias("total_bytes"),
        F.max("modification_time").alias("last_modified"),
    )
    return path_stats.groupBy("status").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_paths"),
        F.sum("n_versions").alias("n_versions"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Roll up attempts, failures and bytes by volume and day, by volume, and overall."""
    modified_date = F.col("modification_time").cast("date").alias("modified_date")
    daily_stats = ledger.groupBy(extract_volume().alias("volume"), modified_date).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_failure()).alias("n_failed"),
        F.sum("length").alias("total_bytes"),
    )
    totals = daily_stats.rollup("volume", "modified_date").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'volume' ELSE 'total' END grain"
        ),
        *[F.sum(name).alias(name) for name in ("n_rows", "n_failed", "total_bytes")],
    )
    return totals.selectExpr(
        "grain", *daily_stats.columns, "n_failed / n_rows AS failure_rate"
    )


def deduplicate_versions(ledger: DataFrame) -> DataFrame:
    """Deduplicate replays and retries, preferring successful attempts, and recompute the ids."""
    deduplicated = ledger.groupBy(VERSION_KEY).agg(
        F.max("dest_path").alias("dest_path"),
        F.max("length").alias("length"),
        F.count("*").alias("n_attempts"),
    )
    return to_ledger_rows(deduplicated, "n_attempts")


def find_inconsistent_versions(ledger: DataFrame) -> DataFrame:
    """Find versions that are logged more than once or with an incorrect id."""
    n_distinct = F.count_distinct(F.struct("id", "dest_path", "length"))
    version_stats = ledger.groupBy(VERSION_KEY).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - n_distinct).alias("n_replays"),
        (F.bool_or(is_failure()) & F.bool_or(~is_failure())).alias("mixed_outcome"),
        F.count_if(F.col("id") != file_id()).alias("n_wrong_ids"),
    )
    return version_stats.filter("n_rows > 1 OR n_wrong_ids > 0")


def get_latest_path_states(ledger: DataFrame) -> DataFrame:
    """Return each path's current state; ``dest_path`` is null if its latest version never succeeded.

    Also supports streaming input, including out-of-order rows.
    """
    latest = F.max(F.struct("modification_time", "dest_path"))
    return ledger.groupBy("path").agg(
        latest["modification_time"].alias("latest_time"),
        latest["dest_path"].alias("dest_path"),
        F.max(F.when(~is_failure(), F.col("modification_time"))).alias(
            "last_good_time"
        ),
        F.count("*").alias("n_attempts"),
        F.count_if(is_failure()).alias("n_failures"),
    )


def find_failure_streaks(ledger: DataFrame) -> DataFrame:
    """Return one row per streak of failed versions of a path, with the version that ended it."""
    mtime = F.col("modification_time")
    success_time = F.when(F.col("good"), mtime)
    failure_time = F.when(~F.col("good"), mtime)
    candidates = bitmap_prefilter(ledger, ledger.filter(is_failure()).select("path"))
    versions = candidates.groupBy(VERSION_KEY).agg(
        F.bool_or(~is_failure()).alias("good")
    )
    # Group by the preceding success, which a streak shares with the successful version that ends it.
    return (
        with_preceding_max(
            versions, "path", ["modification_time"], success_time, "good_before"
        )
        .groupBy("path", "good_before")
        .agg(
            F.min(failure_time).alias("first_failed"),
            F.max(failure_time).alias("last_failed"),
            F.count(failure_time).alias("n_versions"),
            F.max(success_time).alias("repaired_at"),
        )
        .filter("n_versions > 0")
        .drop("good_before")
    )


def find_output_collisions(ledger: DataFrame) -> DataFrame:
    """Find PDFs written from multiple source paths, with the most recently modified source."""
    latest = F.max(F.struct("modification_time", "path"))
    outputs = (
        ledger.filter(~is_failure())
        .groupBy("dest_path")
        .agg(
            F.count_distinct("path").alias("n_sources"),
            F.count("*").alias("n_writes"),
            latest["path"].alias("newest_path"),
            latest["modification_time"].alias("newest_time"),
        )
    )
    return outputs.filter("n_sources > 1")


def output_problems(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Report logged PDFs that are ``missing`` or ``empty``, and unlogged PDFs as ``orphan``."""
    logged_outputs = ledger.filter(~is_failure()).groupBy("dest_path").count()
    problem_sql = """CASE
        WHEN count IS NULL THEN IF(endswith(dest_path, '.pdf'), 'orphan', NULL)
        WHEN pdf_length IS NULL THEN 'missing'
        WHEN pdf_length = 0 THEN 'empty' END AS problem"""
    return (
        logged_outputs.join(_select_output_files(listing), "dest_path", "full")
        .selectExpr(
            "dest_path",
            problem_sql,
            "coalesce(count, 0) AS n_ledger_rows",
            "pdf_length",
        )
        .filter("problem IS NOT NULL")
    )


def get_traceable_outputs(
    ledger: DataFrame, listing: DataFrame, source_cols: list[str]
) -> DataFrame:
    """Return listed PDFs whose ledger rows all have the same ``source_cols`` values, with those
    columns, ``written_at`` and ``pdf_length``."""
    outputs = (
        ledger.filter(~is_failure())
        .groupBy("dest_path")
        .agg(
            F.min(F.struct(source_cols)).alias("first"),
            F.max(F.struct(source_cols)).alias("last"),
        )
    )
    single_source_outputs = outputs.filter("first = last").select(
        "dest_path", "first.*"
    )
    return single_source_outputs.join(_select_output_files(listing), "dest_path")


def get_completed_outputs(ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """Return logged PDFs that are listed and non-empty. ``source_path`` is null if ambiguous."""
    source_path = F.expr("IF(min(path) = max(path), min(path), NULL) AS source_path")
    outputs = ledger.filter(~is_failure()).groupBy("dest_path").agg(source_path)
    return outputs.join(
        _select_output_files(listing).filter("pdf_length > 0"), "dest_path"
    ).select(
        "dest_path",
        "source_path",
        extract_volume("dest_path").alias("volume"),
        "written_at",
        F.col("pdf_length").alias("pdf_bytes"),
    )


def latency_percentiles(
    arrivals: DataFrame, ledger: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compute exact latency percentiles per volume, in seconds from first listing to PDF write."""
    first_seen = arrivals.groupBy(VERSION_KEY).agg(F.min("seen_at").alias("seen_at"))
    latency_seconds = seconds_between("seen_at", "written_at").cast("double")
    latencies = (
        get_traceable_outputs(ledger, listing, VERSION_KEY)
        .join(first_seen, VERSION_KEY)
        .select(extract_volume().alias("volume"), latency_seconds.alias("seconds"))
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    latency_stats = exact_percentiles(latencies, "volume", "seconds", percentiles)
    return latency_stats.withColumnRenamed("n_values", "n_files")


def version_progress(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``first_seen``, ``logged`` and ``converted`` per workbook version in either input.

    Uses a union and one aggregation instead of a join. With two streams this needs no watermark, so
    events can arrive in either order and arbitrarily late.
    """
    events = arrivals.select(*VERSION_KEY, "seen_at").unionByName(
        ledger.select(*VERSION_KEY, (~is_failure()).alias("succeeded")),
        allowMissingColumns=True,
    )
    return (
        events.filter(has_workbook_extension())
        .groupBy(VERSION_KEY)
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.expr("bool_or(succeeded IS NOT NULL) AS logged"),
            F.expr("bool_or(succeeded IS TRUE) AS converted"),
        )
    )


def daily_progress(versions: DataFrame) -> DataFrame:
    """Count converted, failed and waiting ``version_progress`` rows by volume and day first seen."""
    seen_date = F.col("first_seen").cast("date").alias("seen_date")
    return (
        versions.filter("first_seen IS NOT NULL")
        .groupBy(extract_volume().alias("volume"), seen_date)
        .agg(
            F.expr("count_if(converted) AS n_converted"),
            F.expr("count_if(logged AND NOT converted) AS n_failed"),
            F.expr("count_if(NOT logged) AS n_waiting"),
        )
    )


def find_unconverted_paths(versions: DataFrame) -> DataFrame:
    """Find paths in ``version_progress`` whose latest listed version has no PDF, with the reason."""
    version = F.struct("modification_time", "first_seen", "logged", "converted")
    path_states = versions.groupBy("path").agg(
        F.max(F.when(F.col("first_seen").isNotNull(), version)).alias("newest"),
        F.bool_or("logged").alias("ever_logged"),
    )
    return path_states.filter("NOT newest.converted").selectExpr(
        "path",
        "newest.modification_time",
        "CASE WHEN newest.logged THEN 'failed' WHEN ever_logged THEN 'stale' ELSE 'new' END reason",
        "newest.first_seen AS waiting_since",
    )


def _select_output_files(listing: DataFrame) -> DataFrame:
    return listing.filter(F.col("path").startswith("file:")).select(
        F.substr("path", F.lit(len("file:") + 1)).alias("dest_path"),
        F.col("modification_time").alias("written_at"),
        F.col("length").alias("pdf_length"),
    )
