"""Exact per-group aggregations that stay distributed when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sheetpress.storage import reliable_checkpoint

SALT_COLUMN = "_salt"

_NUM_SALT_BUCKETS = 4096


def with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    """Add ``SALT_COLUMN``, using a hash rather than a random value so retries are deterministic."""
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALT_BUCKETS))
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    ``aggregations`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its input.
    Groups are salted by a hash of ``salt_by``, so only partial aggregates are merged in one task.
    """
    salted = with_salt(df, salt_by)
    salted_keys = [*keys, SALT_COLUMN]
    subtotals = salted.groupBy(salted_keys).agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(totals, salted_keys).drop(SALT_COLUMN)


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value`` per key in ``order_by`` order, excluding the current row."""
    return _with_preceding_aggregate(df, key, order_by, value, F.max).select(
        *df.columns, F.greatest("_in_slice", "_carried").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, excluding the current row (0 for the first row)."""
    return _with_preceding_aggregate(df, key, order_by, value, F.sum).select(
        *df.columns,
        (F.zeroifnull("_in_slice") + F.zeroifnull("_carried")).alias(output_col),
    )


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_values`` and each named percentile per key, at rank ceil(n * percent / 100).

    Range bucket counts determine which bucket holds each rank, and only those buckets are sorted.
    """
    value_counts = _with_range_bucket(
        df.groupBy(key, value_col).count(), [key, value_col]
    )
    ranks = {
        name: f"(n_values * {percent:d} + 99) DIV 100"
        for name, percent in percentiles.items()
    }
    target_buckets = (
        value_counts.groupBy(key, "_slice")
        .agg(F.sum("count").alias("in_slice"))
        .withColumn("n_values", F.sum("in_slice").over(Window.partitionBy(key)))
        .withColumn(
            "up_to", F.sum("in_slice").over(Window.partitionBy(key).orderBy("_slice"))
        )
        .withColumn("below", F.expr("up_to - in_slice"))
        .filter(
            " OR ".join(
                f"{rank} BETWEEN below + 1 AND up_to" for rank in ranks.values()
            )
        )
    )
    bucket_window = Window.partitionBy(key, "_slice").orderBy(value_col)
    agg_exprs = [
        f"min({value_col}) FILTER (WHERE last_rank >= {ranks[name]}) AS {name}"
        for name in ranks
    ]
    return (
        value_counts.join(target_buckets, [key, "_slice"])
        .withColumn("last_rank", F.col("below") + F.sum("count").over(bucket_window))
        .groupBy(key, "n_values")
        .agg(*map(F.expr, agg_exprs))
    )


def _with_preceding_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate a key's preceding rows in this bucket (``_in_slice``) and prior ones (``_carried``).

    Each range bucket is sorted separately. Buckets are combined through one partial aggregate per
    key and bucket.
    """
    bucketed = _with_range_bucket(df.withColumn("_value", value), [key, *order_by])
    preceding_buckets = _preceding_frame(Window.partitionBy(key).orderBy("_slice"))
    prefix_aggs = (
        bucketed.groupBy(key, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .select(
            key, "_slice", agg_func("_value").over(preceding_buckets).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    preceding_rows = _preceding_frame(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    # Only a bucket's first key can appear in earlier buckets, so the broadcast has at most one row
    # per bucket.
    joined = bucketed.join(F.broadcast(prefix_aggs), [key, "_slice"], "left")
    return joined.withColumn("_in_slice", agg_func("_value").over(preceding_rows))


def _with_range_bucket(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into roughly equal buckets, numbered by ``_slice``, splitting hot keys.

    Boundaries are sampled, so the result is checkpointed to keep them stable for downstream steps.
    """
    partitioned = df.repartitionByRange(*order_by)
    return reliable_checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
