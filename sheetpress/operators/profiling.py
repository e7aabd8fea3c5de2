"""Profile the contents of a collection of sheets, using partial aggregation before each shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.cells import (
    VALUE_COLUMNS,
    cell_number,
    cell_text,
    has_value,
    normalize_label_sql,
)

# A HyperLogLog sketch with 2**15 registers has a standard error of 0.6 percent.
_REGISTER_BITS = 15
# With this many counters, the error in a label's count is under 0.04 percent of the total count.
_LABEL_COUNTERS = 10_000
_SKETCH_GROUPS = 256


def profile_columns(cells: DataFrame) -> DataFrame:
    """Return counts, most common kind, numeric range and maximum text length per sheet name and column."""
    cell_stats = cells.select(
        "workbook_id",
        "sheet_name",
        "col_no",
        F.when(has_value(), F.col("kind")).alias("filled_kind"),
        cell_number().alias("number"),
        F.zeroifnull(F.length(cell_text())).alias("text_length"),
    )
    # Negate the counts so that least() picks the most frequent kind, breaking ties alphabetically.
    kind_counts_sql = ", ".join(
        f"struct(-count_if(filled_kind = '{kind}') AS minus_count, '{kind}' AS kind)"
        for kind in VALUE_COLUMNS
    )
    column_stats = cell_stats.groupBy("sheet_name", "col_no").agg(
        F.count_distinct("workbook_id").alias("n_workbooks"),
        F.count("*").alias("n_stored"),
        F.count("filled_kind").alias("n_filled"),
        F.expr(f"least({kind_counts_sql})").alias("main"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max("text_length").alias("max_text_length"),
    )
    return column_stats.selectExpr(
        "sheet_name",
        "col_no",
        "n_workbooks",
        "n_stored",
        "n_stored - n_filled AS n_blank",
        "IF(n_filled > 0, main.kind, NULL) AS main_kind",
        "n_filled + main.minus_count AS n_other_kind",
        "min_number",
        "max_number",
        "max_text_length",
    )


def estimate_distinct_values(cells: DataFrame) -> DataFrame:
    """Count values and estimate distinct texts and workbooks per sheet name and column."""
    # Hash the text first because the sketch ignores empty strings.
    values = cells.filter(has_value()).withColumn("text_hash", F.xxhash64(cell_text()))
    sketch_cols = {"approx_distinct": "text_hash", "approx_workbooks": "workbook_id"}
    return values.groupBy("sheet_name", "col_no").agg(
        F.count("*").alias("n_values"),
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(column, _REGISTER_BITS)).alias(name)
            for name, column in sketch_cols.items()
        ],
    )


def find_frequent_labels(cells: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return labels whose approximate count is at least ``min_share`` of all labelled string cells.

    Each task builds a fixed-size frequent-items sketch. The sketches are merged in two stages, so
    the long tail of labels that occur only once is never shuffled.
    """
    labels = (
        cells.filter("kind = 'string'")
        .select(F.expr(normalize_label_sql("string_value")).alias("label"))
        .filter("label != ''")
    )
    sketches = labels.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(label, {_LABEL_COUNTERS}) AS sketch"),
        F.count("*").alias("n_labels"),
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_LABEL_COUNTERS}) AS sketch"),
        F.sum("n_labels").alias("n_labels"),
    )
    return (
        merged.selectExpr(
            "n_labels", f"inline(approx_top_k_estimate(sketch, {_LABEL_COUNTERS}))"
        )
        .filter(F.col("count") >= F.col("n_labels") * min_share)
        .selectExpr("item AS label", "count AS approx_count")
    )


def find_problematic_texts(cells: DataFrame, max_token_length: int = 80) -> DataFrame:
    """Return string cells containing markup, non-Latin-1 characters, control characters, or more
    than ``max_token_length`` consecutive non-whitespace characters."""
    # Most strings are safe, so filter them out with one cheap regex before computing the counts.
    safe_pattern = rf"^[ -\xFF&&[^<>&]]{{0,{max_token_length}}}\z"
    candidates = cells.filter("kind = 'string'").filter(
        ~F.col("string_value").rlike(safe_pattern)
    )
    return candidates.selectExpr(
        "workbook_id",
        "sheet_name",
        "row_no",
        "col_no",
        "string_value RLIKE '[<>&]' AS has_markup",
        r"regexp_count(string_value, r'[^\x00-\xFF]') AS n_beyond_latin1",
        r"regexp_count(string_value, r'[\x00-\x1F]') AS n_control",
        r"array_max(transform(split(string_value, r'[ \t\n\r]+'), run -> len(run))) AS longest_run",
    ).filter(
        f"has_markup OR n_beyond_latin1 > 0 OR n_control > 0 OR longest_run > {max_token_length}"
    )
