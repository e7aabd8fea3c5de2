"""The ledger: an append-only table with one row per file conversion attempt.

Spark's streaming file sink is unsuitable here: it hides rows written by batch jobs and, under a
new checkpoint, silently skips batch IDs it has already committed. Instead, each append is a
subfolder named after its writer and batch, so streaming and batch jobs can share one ledger.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetpress import storage
from sheetpress.functions.paths import file_id
from sheetpress.sinks.tables import commit_once
from sheetpress.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Hive-style partition names let any Parquet reader discover the subfolders.
_COMMIT_PREFIX = "commit="


def to_ledger_rows(results_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the five ledger columns and any extras. Time and length describe the source file."""
    return results_df.select(
        file_id().alias("id"),
        "path",
        "modification_time",
        "dest_path",
        "length",
        *extra_columns,
    )


def append_to_ledgers(df: DataFrame, column: str, folder: str) -> dict[str, str]:
    """Append each row to the ledger named in ``column`` and return a name-to-location mapping.

    A single partitioned write covers all ledgers, each a subfolder of ``folder``. The append is
    atomic per ledger.
    """
    spark = df.sparkSession
    commit = f"append-{uuid.uuid4().hex}"
    staging_dir = f"{folder}/_pending-{commit}"
    locations = {}
    df.hint("rebalance", column).write.parquet(staging_dir, partitionBy=column)
    for partition_dir in storage.list_visible_names(spark, staging_dir):
        locations[unquote(partition_dir.partition("=")[2])] = location = (
            f"{folder}/{partition_dir}"
        )
        storage.make_folder(spark, location)
        storage.rename(
            spark,
            f"{staging_dir}/{partition_dir}",
            f"{location}/{_COMMIT_PREFIX}{commit}",
        )
    return locations


class Ledger:
    """A Parquet ledger stored at ``location`` and registered in the catalog as ``table``.

    The table name has the form ``[[catalog.]schema.]table``. The schema is created if needed. If
    the catalog is not configured, the session's current catalog is used and a warning is logged.
    """

    def __init__(
        self, spark: SparkSession, location: str, table: str | None = None
    ) -> None:
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.table = (
            table or f"ledger_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )

    def create(self) -> Ledger:
        """Create the table if it is missing, including any rows and columns at the location."""
        self._prepare_schema()
        if self.spark.catalog.tableExists(self.table):
            self._check_location()
            return self
        storage.make_folder(self.spark, self.location)
        schema = StructType.fromDDL(SCHEMAS["conversion_ledger"])
        self.spark.catalog.createTable(
            self.table, self.location, "parquet", schema, recursiveFileLookup="true"
        )
        if storage.list_visible_names(self.spark, self.location):
            reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
            self.widen(reader.parquet(self.location).schema)
        return self

    def widen(self, schema: StructType) -> None:
        """Add any new columns in ``schema`` to the table. They are null for existing rows."""
        existing = {
            field.name.lower(): field for field in self.spark.table(self.table).schema
        }
        for field in schema:
            existing_type = existing.get(
                field.name.lower(), field
            ).dataType.simpleString()
            if existing_type != field.dataType.simpleString():
                raise ValueError(f"the ledger holds {field.name} as {existing_type}")
        new_fields = StructType(
            [field for field in schema if field.name.lower() not in existing]
        )
        if new_fields.fields:
            columns_ddl = new_fields.toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({columns_ddl})", [self.table]
            )

    def append(self, df: DataFrame, commit: str | None = None) -> str:
        """Append ``df`` atomically and return the commit name.

        New columns are added to the table schema. An existing commit is not recomputed, so
        replaying a batch is idempotent.
        """
        commit = commit or f"append-{uuid.uuid4().hex}"
        self.widen(df.schema)
        commit_once(df, self.location, _COMMIT_PREFIX + commit)
        self.spark.catalog.refreshTable(self.table)
        return commit

    def commits(self) -> set[str]:
        """Return the names of all commits."""
        names = storage.list_visible_names(self.spark, self.location)
        return {
            name.removeprefix(_COMMIT_PREFIX)
            for name in names
            if _COMMIT_PREFIX in name
        }

    def read(self, commits: Iterable[str] | None = None) -> DataFrame:
        """Read the current ledger, or only the rows added by the given commits."""
        self.spark.catalog.refreshTable(self.table)
        df = self.spark.table(self.table)
        if commits is None:
            return df
        folders = [f"{self.location}/{_COMMIT_PREFIX}{commit}" for commit in commits]
        return (
            self.spark.read.schema(df.schema).parquet(*folders)
            if folders
            else df.limit(0)
        )

    def _prepare_schema(self) -> None:
        parts = self.table.split(".")
        if len(parts) > 2 and not _has_catalog(self.spark, parts[0].strip("`")):
            catalog, *parts = parts
            self.table = ".".join(parts)
            log.warning(
                "there is no catalog %s, so the ledger is named %s", catalog, self.table
            )
        if len(parts) > 1:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [".".join(parts[:-1])]
            )

    def _check_location(self) -> None:
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?) AS JSON", [self.table]
        )
        table_location = json.loads(details_df.first()[0])["location"]
        if storage.qualify_path(self.spark, table_location) != self.location:
            raise ValueError(
                f"table {self.table} lies at {table_location}, not at {self.location}"
            )


def _has_catalog(spark: SparkSession, name: str) -> bool:
    return name == "spark_catalog" or bool(
        spark.conf.get(f"spark.sql.catalog.{name}", None)
    )
