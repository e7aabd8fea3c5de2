"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetpress import storage
from sheetpress.operators.joins import anti_join
from sheetpress.sinks.tables import commit_once

_SNAPSHOT = "snapshot"


class UpsertTable:
    """A table whose upserts replace all rows for matching keys and insert rows for new keys.

    An upsert writes only a delta, so its cost scales with the change rather than the table. Reads
    merge the deltas with the latest snapshot, and ``max_changes`` deltas trigger compaction into a
    new snapshot. Directories older than the latest snapshot are left for a retention policy to
    remove. Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self.max_changes = max_changes

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._versions()

    def upsert(self, df: DataFrame, commit_id: str | None = None) -> bool:
        """Upsert ``df``. Skip the write and return False if ``commit_id`` was already applied."""
        commit_id = commit_id or uuid.uuid4().hex
        if any(version.partition("-")[2] == commit_id for version in self._versions()):
            return False
        self._add(df, commit_id)
        if len(self._live_versions()) > self.max_changes:
            self.compact()
        return True

    def compact(self) -> None:
        """Merge the deltas into a new snapshot so that reads become a plain scan."""
        self._add(self.read(), _SNAPSHOT)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        reader = self.spark.read.schema(self.schema)
        version_dfs = [
            reader.parquet(f"{self.location}/{name}") for name in self._live_versions()
        ]
        if not version_dfs:
            return self.spark.createDataFrame([], self.schema)
        snapshot, *deltas = version_dfs
        if not deltas:
            return snapshot
        updates = deltas[0] if len(deltas) == 1 else self._latest(deltas)
        return updates.unionByName(
            anti_join(snapshot, updates.select(self.keys).distinct())
        )

    def _latest(self, deltas: list[DataFrame]) -> DataFrame:
        versioned_rows = reduce(
            DataFrame.union,
            [df.withColumn("_order", F.lit(i)) for i, df in enumerate(deltas)],
        )
        latest_per_key = versioned_rows.groupBy(self.keys).agg(
            F.max("_order").alias("_order")
        )
        return versioned_rows.join(
            latest_per_key, [*self.keys, "_order"], "left_semi"
        ).select(deltas[0].columns)

    def _add(self, df: DataFrame, commit_id: str) -> None:
        next_version = (
            max((int(name.partition("-")[0]) for name in self._versions()), default=0)
            + 1
        )
        commit_once(df, self.location, f"{next_version:010d}-{commit_id}")

    def _versions(self) -> list[str]:
        return storage.list_visible_names(self.spark, self.location)

    def _live_versions(self) -> list[str]:
        versions = self._versions()
        snapshot_indices = [
            i for i, name in enumerate(versions) if name.partition("-")[2] == _SNAPSHOT
        ]
        return versions[max(snapshot_indices, default=0) :]
