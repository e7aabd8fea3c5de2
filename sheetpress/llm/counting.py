"""Select a bounded number of the most frequent rows from a counts table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log-scale buckets, 16 per power of two, so there are at most about a thousand.
_FREQUENCY_BUCKET = "int(16 * log2(n))"


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``. Ties are kept or dropped together.

    The cutoff comes from a histogram, so no single task has to merge every partition's top rows.
    """
    histogram = counts.groupBy(F.expr(_FREQUENCY_BUCKET)).count().collect()
    remaining = limit
    for bucket, n_rows in sorted(histogram, reverse=True):
        remaining -= n_rows
        if remaining < 0:
            return counts.filter(f"{_FREQUENCY_BUCKET} > {bucket}")
    return counts
