"""Analyze file listings using metadata only, without opening any files."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.paths import (
    file_id,
    flat_pdf_name,
    has_workbook_extension,
    is_workbook_file,
    local_path,
)
from sheetpress.operators.components import connected_components
from sheetpress.operators.skew import with_group_totals
from sheetpress.storage import reliable_checkpoint

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def classify_paths(listing: DataFrame) -> DataFrame:
    """Return each distinct path with its extension (``ending``), ``accepted`` flag and any ``warning``."""
    name = F.substring_index("path", "/", -1)
    accepted = has_workbook_extension()
    lowercase_suffix = (
        f"translate(right(path, 5), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    warning = (
        F.when(accepted & name.startswith("~$"), "lock_file")
        .when(name.endswith(".xls"), "legacy_format")
        .when(~accepted & has_workbook_extension(lowercase_suffix), "wrong_case")
    )
    return (
        listing.select("path")
        .distinct()
        .select(
            "path",
            F.when(name.contains("."), F.substring_index(name, ".", -1)).alias(
                "ending"
            ),
            accepted.alias("accepted"),
            warning.alias("warning"),
        )
    )


def plan_outputs(files: DataFrame, output_folder: str) -> DataFrame:
    """Return each workbook's id, local path and PDF path, and how many files share that PDF path."""
    planned = files.filter(is_workbook_file()).select(
        "path",
        file_id().alias("id"),
        local_path().alias("local_path"),
        F.concat(F.lit(output_folder.rstrip("/") + "/"), flat_pdf_name()).alias(
            "dest_path"
        ),
    )
    with_counts = with_group_totals(
        planned, ["dest_path"], "path", {"n_sharing": (F.sum, F.lit(1))}
    )
    return with_counts.select(*planned.columns, "n_sharing")


def estimate_size_quantiles(arrivals: DataFrame) -> DataFrame:
    """Return approximate workbook size quantiles per volume, with the exact count and maximum."""
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        arrivals.filter(has_workbook_extension() & F.col("length").isNotNull())
        .groupBy("source_volume")
        .agg(
            F.count("*").alias("n_rows"),
            quantiles[0].alias("p50_bytes"),
            quantiles[1].alias("p90_bytes"),
            quantiles[2].alias("p99_bytes"),
            F.max("length").alias("max_bytes"),
        )
    )


def group_file_copies(arrivals: DataFrame) -> DataFrame:
    """Group the paths of duplicate workbooks, with each group's first-seen path as ``origin_path``.

    A copy keeps its source's modification time and length, which serve as a fingerprint. Each path
    is linked to the smallest path with the same fingerprint, so n copies give n edges, not n squared.
    """
    workbooks = arrivals.filter(has_workbook_extension())
    fingerprint_cols = ["modification_time", "length"]
    fingerprints = workbooks.filter("length > 0").select(
        *fingerprint_cols, F.col("path").alias("a")
    )
    edges = with_group_totals(
        fingerprints, fingerprint_cols, "a", {"b": (F.min, F.col("a"))}
    )
    components = connected_components(edges.select("a", "b").distinct())

    first_seen = workbooks.groupBy("path").agg(F.min("seen_at").alias("first_seen"))
    members = reliable_checkpoint(
        first_seen.join(components.withColumnRenamed("node", "path"), "path")
    )
    aggregations = {
        "origin": (F.min, F.struct("first_seen", "path")),
        "family_size": (F.sum, F.lit(1)),
    }
    return with_group_totals(members, ["component"], "path", aggregations).select(
        "path", F.col("origin.path").alias("origin_path"), "family_size"
    )
