"""Writers for plain Parquet tables. Existing data is never overwritten or deleted."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sheetpress import storage


def save_table(df: DataFrame, location: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def save_table_version(df: DataFrame, location: str) -> DataFrame:
    """Write a new full snapshot of a table alongside its earlier versions and read it back."""
    return save_table(df, new_version_path(location))


def new_version_path(location: str) -> str:
    """Return a new timestamped subfolder path. The latest version sorts last."""
    return f"{location}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def commit_once(
    df: DataFrame, location: str, commit: str, **options: int | str
) -> bool:
    """Append ``df`` as the subfolder ``commit`` unless it exists. Return whether it was written.

    Rows are written to a hidden staging folder, which is then renamed. The commit is atomic as
    long as renames are atomic, which streaming checkpoints also require.
    """
    spark = df.sparkSession
    target_dir = f"{location}/{commit}"
    if storage.exists(spark, target_dir):
        return False
    staging_dir = f"{location}/_pending-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(staging_dir)
    storage.rename(spark, staging_dir, target_dir)
    return True
