"""Predict the size of a workbook's PDF from its file size and storage volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.functions.paths import extract_volume
from sheetpress.operators.joins import lookup_join
from sheetpress.storage import stage_as_parquet

# Predictions are clamped between one byte and e**43, just below the maximum file length.
_MAX_LOG_BYTES = 43


def fit_pdf_sizes(training_df: DataFrame) -> DataFrame:
    """Fit a power law to rows of ``path``, ``length`` and a positive ``pdf_length``.

    Returns the model as a staged Parquet table of log-scale moments per volume.
    """
    log_sizes = training_df.select(
        extract_volume().alias("volume"), _log_length(), F.log("pdf_length").alias("y")
    )
    return stage_as_parquet(
        log_sizes.groupBy("volume").agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
    )


def predict_pdf_sizes(files: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_bytes`` from ``path`` and ``length``; null if the training set was empty.

    All volumes share one exponent, and each has its own coefficient. Unseen volumes fall back to
    the global mean.
    """
    global_stats = model.selectExpr(
        """struct(sum(n * mean_x) / sum(n) AS mean_x, sum(n * mean_y) / sum(n) AS mean_y,
                  coalesce(try_divide(sum(sxy), sum(sxx)), 0) AS exponent)"""
    )
    log_bytes_sql = """coalesce(mean_y, overall.mean_y)
        + overall.exponent * (x - coalesce(mean_x, overall.mean_x))"""
    clamped_sql = f"IF(log_bytes < 0, 0, IF(log_bytes > {_MAX_LOG_BYTES}, {_MAX_LOG_BYTES}, log_bytes))"
    return (
        lookup_join(files.withColumn("volume", extract_volume()), model, "volume")
        .select("*", _log_length(), global_stats.scalar().alias("overall"))
        .withColumn("log_bytes", F.expr(log_bytes_sql))
        .select(*files.columns, F.exp(F.expr(clamped_sql)).alias("predicted_bytes"))
    )


def _log_length() -> Column:
    return F.log1p(F.greatest("length", F.lit(0))).alias("x")
