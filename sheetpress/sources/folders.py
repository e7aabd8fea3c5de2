"""Read a directory tree as a batch or streaming DataFrame with one row per file.

Spark's built-in file source lists and tracks all file names on the driver. Where possible, the
executors list and fetch the files instead; see ``sheetpress.sources.trees``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sheetpress import storage
from sheetpress.filesystems import FileStore
from sheetpress.functions.paths import WORKBOOK_EXTENSIONS, is_hidden, local_path
from sheetpress.functions.times import utc_time
from sheetpress.session import shuffle_partitions
from sheetpress.sinks.tables import commit_once
from sheetpress.sources.tables import MAX_FILE_AGE
from sheetpress.sources.trees import fetch_files, walk_files

WORKBOOK_PATTERN = "*{" + ",".join(WORKBOOK_EXTENSIONS) + "}"

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# By default Hadoop opens a checksum file for each local file, and its name cannot contain a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PATHS_PER_PARTITION = 10_000


def scan_files(
    spark: SparkSession, folder: str, root: str = "", pattern: str = "*"
) -> DataFrame:
    """Return ``path``, ``modification_time``, ``length`` and ``content`` for files under a folder.

    Skips empty files, hidden files and names that do not match ``pattern``. Files are opened only
    if ``content`` is used. ``root`` is the mount point of the tree containing ``folder``. It is
    stripped from the paths, so they and the IDs derived from them are stable if the tree moves.
    """
    if not FileStore(storage.qualify_path(spark, root + folder)).can_connect():
        return _load(spark, spark.read, folder, root, pattern)
    # Unlike a Step, a scalar UDF is pruned from the plan when its output column is unused.
    read_udf = F.udf(
        FileStore(root and storage.qualify_path(spark, root)).read,
        "binary",
        useArrow=False,
    )
    listing_df = _list_matching_files(spark, folder, root, pattern).filter("length > 0")
    repartitioned_df = listing_df.repartition(shuffle_partitions(spark), "path")
    return repartitioned_df.withColumn("content", read_udf(local_path()))


def stream_files(
    spark: SparkSession,
    folder: str,
    root: str = "",
    pattern: str = "*",
    files_per_batch: int | None = None,
    checkpoint: str = "",
) -> DataFrame:
    """Stream the files that ``scan_files`` finds, emitting each new or existing path once.

    If the stream's ``checkpoint`` is given, each call lists the folder on the executors and
    appends new paths to a queue table in the checkpoint. The stream reads from that table, so no
    single node holds all paths. Falls back to Spark's file source, which lists on every batch, if
    there is no checkpoint, that source started the checkpoint, or Arrow cannot access the file
    system.
    """
    if checkpoint and _can_queue(spark, root + folder, checkpoint):
        paths_df = _list_matching_files(spark, folder, root, pattern).select("path")
        return fetch_files(
            _enqueue_and_stream(paths_df, f"{checkpoint}/paths", files_per_batch), root
        )
    # Ignore missing files, or a file deleted after listing would fail its batch on every retry.
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, ignoreMissingFiles=True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(spark, reader, folder, root, pattern)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings for scanning large numbers of small files.

    By default, Spark packs at most 32 files into a task and launches a listing task per file,
    which costs more than converting the file.
    """
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": str(32 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }


def _can_queue(spark: SparkSession, folder: str, checkpoint: str) -> bool:
    if storage.list_visible_names(spark, f"{checkpoint}/sources/0"):
        return storage.exists(spark, f"{checkpoint}/paths")
    return FileStore(storage.qualify_path(spark, folder)).can_connect()


def _enqueue_and_stream(
    paths_df: DataFrame, queue_dir: str, paths_per_batch: int | None
) -> DataFrame:
    """Append new paths to the table at ``queue_dir`` and read that table as a stream."""
    spark = paths_df.sparkSession
    queue_dir = storage.qualify_path(spark, queue_dir)
    storage.make_folder(spark, queue_dir)
    commits = storage.list_visible_names(spark, queue_dir)
    # The stream tracks part files by path, so it would reprocess them if the table were moved.
    location_hash = hashlib.sha256(queue_dir.encode()).hexdigest()[:16]
    if not all(name.startswith(location_hash) for name in commits):
        raise ValueError(
            f"{queue_dir} was moved; start a new checkpoint and skip the logged paths"
        )

    def read_queue(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(paths_df.schema).parquet(
            _escape_glob(queue_dir), recursiveFileLookup=True
        )

    reader, rows_per_file = (
        spark.readStream.option("maxFileAge", MAX_FILE_AGE),
        _PATHS_PER_PARTITION,
    )
    if paths_per_batch:
        n_files = -(-paths_per_batch // _PATHS_PER_PARTITION)
        reader, rows_per_file = (
            reader.option("maxFilesPerTrigger", n_files),
            paths_per_batch // n_files,
        )
    new_df = paths_df
    if commits:
        # Force a sort-merge join: paths compress so well that Spark would broadcast a million rows.
        new_df = storage.stage_as_parquet(
            paths_df.join(read_queue(spark.read).hint("merge"), "path", "left_anti")
        )
    if not new_df.isEmpty():
        commit = f"{location_hash}-{len(commits):08d}"
        commit_once(
            new_df.hint("rebalance"), queue_dir, commit, maxRecordsPerFile=rows_per_file
        )
    return read_queue(reader)


def _list_matching_files(
    spark: SparkSession, folder: str, root: str, pattern: str
) -> DataFrame:
    """List matching files, including empty ones, with the same paths as Spark's file source."""
    if root:
        mount_point = storage.qualify_path(spark, root).rstrip("/")
        folder = storage.qualify_path(spark, root + folder)[len(mount_point) :] or "/"
    files_df = walk_files(spark, folder, root.rstrip("/"), keep_empty=True)
    name = F.substring_index("path", "/", -1)
    return files_df.filter(
        name.rlike(rf"(?s)\A{_glob_to_regex(pattern)}\z") & ~name.endswith("._COPYING_")
    )


def _glob_to_regex(pattern: str) -> str:
    """Convert a file name glob to a regex. Supports ``*``, ``?``, ``[...]`` and ``{a,b}``."""
    wildcards = {"*": ".*", "?": ".", "{": "(?:", "}": ")"}
    parts = []
    depth = 0
    for token in re.findall(r"(?s)\[.+?\]|\\?.", pattern):
        depth += (token == "{") - (token == "}")
        if token.startswith("["):
            parts.append(re.sub(r"^\[!", "[^", token))
        elif token == "," and depth:
            parts.append("|")
        else:
            parts.append(wildcards.get(token, re.escape(token[-1])))
    return "".join(parts)


def _escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    root: str,
    pattern: str,
) -> DataFrame:
    location = storage.qualify_path(spark, root + folder)
    files_df = reader.options(**_NO_CHECKSUM_OPTIONS).load(
        _escape_glob(location),
        "binaryFile",
        _SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    path_sql = "path"
    if root:
        path_sql = f"'file:' || substr(path, {len(storage.qualify_path(spark, root).rstrip('/')) + 1})"
    relative_path_sql = f"substr(path, {len(location) + 1})"
    return files_df.filter(F.expr("length > 0") & ~is_hidden(relative_path_sql)).select(
        F.expr(f"{path_sql} AS path"),
        utc_time("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
