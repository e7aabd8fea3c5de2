"""List and fetch files on the executors, for directory trees too large to list on one node."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpress import storage
from sheetpress.filesystems import FileStore
from sheetpress.functions.paths import local_path
from sheetpress.functions.times import epoch_micros, utc_time
from sheetpress.session import shuffle_partitions
from sheetpress.tasks import Step, run_steps

_ENTRIES_PER_WALK = 10_000
_ENTRY_SCHEMA = "name string, is_folder boolean, millis bigint, length bigint"


def walk_files(
    spark: SparkSession, folder: str, root: str = "", keep_empty: bool = False
) -> DataFrame:
    """List ``path``, ``modification_time`` and ``length`` for the files ``scan_files`` would find.

    Each task traverses a folder breadth-first until it reaches ``_ENTRIES_PER_WALK`` entries.
    Unvisited subfolders are repartitioned across all tasks for the next pass.
    """
    location = storage.qualify_path(spark, root + folder)
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"{location} does not exist")
    walk_step = Step(partial(_walk, FileStore(location)), ["name"], _ENTRY_SCHEMA)
    entry_dfs = []
    pending_df = spark.sql("SELECT '' AS name")
    while not pending_df.isEmpty():
        repartitioned_df = pending_df.repartition(shuffle_partitions(spark), "name")
        entry_dfs.append(
            storage.stage_as_parquet(run_steps(repartitioned_df, walk_step))
        )
        pending_df = entry_dfs[-1].filter("is_folder").select("name")

    base_path = f"file:{folder}" if root else location
    return (
        reduce(DataFrame.union, entry_dfs)
        .filter("NOT is_folder" if keep_empty else "NOT is_folder AND length > 0")
        .select(
            F.concat(F.lit(base_path.rstrip("/")), "name").alias("path"),
            utc_time("timestamp_millis(millis)").alias("modification_time"),
            "length",
        )
    )


def fetch_contents(
    listing: DataFrame, root: str = "", path: str = "path", then: Sequence[Step] = ()
) -> DataFrame:
    """Add the current ``content`` of each ``path`` under ``root``, or null if the file is missing.

    The steps in ``then`` process the content in the same Python worker.
    """
    spark = listing.sparkSession
    read_content = partial(
        _fetch_content, FileStore(root and storage.qualify_path(spark, root))
    )
    step = Step(
        read_content, ["_name"], "content binary", computed={"_name": local_path(path)}
    )
    return run_steps(
        listing.repartition(shuffle_partitions(spark), *listing.columns), step, *then
    )


def fetch_files(listing: DataFrame, root: str = "") -> DataFrame:
    """Return each ``path`` with its current ``modification_time``, ``length`` and ``content``.

    Missing and empty files are skipped.
    """
    spark = listing.sparkSession
    step = Step(
        partial(_fetch_file, FileStore(root and storage.qualify_path(spark, root))),
        ["_name"],
        "millis bigint, length bigint, content binary",
        computed={"_name": local_path()},
    )
    paths_df = listing.select("path").repartition(shuffle_partitions(spark), "path")
    modification_time = utc_time("timestamp_millis(millis)").alias("modification_time")
    return run_steps(paths_df, step).select(
        "path", modification_time, "length", "content"
    )


def fetch_versions(listing: DataFrame, root: str = "") -> DataFrame:
    """Add the ``content`` of each ``path`` that still matches the row's ``modification_time``.

    Other rows get null content and a reason in ``absence``: ``gone`` if the file is missing or
    empty, otherwise ``replaced``.
    """
    spark = listing.sparkSession
    step = Step(
        partial(_fetch_version, FileStore(root and storage.qualify_path(spark, root))),
        ["_name", "_micros"],
        "content binary, absence string",
        computed={"_name": local_path(), "_micros": epoch_micros("modification_time")},
    )
    return run_steps(
        listing.repartition(shuffle_partitions(spark), *listing.columns), step
    )


def _fetch_version(files: FileStore, name: str, micros: int) -> list[tuple]:
    def get_absence_reason() -> str | None:
        file_info = files.info(name)
        if not (file_info.is_file and file_info.size):
            return "gone"
        # Listings have either microsecond precision or, like Spark's, millisecond precision.
        mtimes = file_info.mtime_ns // 1_000, file_info.mtime_ns // 1_000_000 * 1_000
        return None if micros in mtimes else "replaced"

    if reason_before_read := get_absence_reason():
        return [(None, reason_before_read)]
    content = files.read(name)
    reason_after_read = get_absence_reason()
    return [(None if reason_after_read else content, reason_after_read)]


def _fetch_file(files: FileStore, name: str) -> list[tuple]:
    file_info = files.info(name)
    content = files.read(name) if file_info.is_file else None
    return [(file_info.mtime_ns // 1_000_000, len(content), content)] if content else []


def _fetch_content(files: FileStore, name: str | None) -> list[tuple]:
    return [(files.read(name) if name else None,)]


def _walk(files: FileStore, start: str) -> Iterator[tuple]:
    queue, n_seen = deque([start]), 0
    while queue and n_seen < _ENTRIES_PER_WALK:
        folder = queue.popleft()
        for entry in files.entries(folder):
            name = f"{folder}/{entry.base_name}"
            n_seen = n_seen + 1
            if entry.base_name.startswith((".", "_")):
                continue
            if entry.type == FileType.Directory and n_seen < _ENTRIES_PER_WALK:
                queue.append(name)
            elif entry.type == FileType.Directory:
                yield name, True, None, None
            elif entry.is_file:
                yield name, False, entry.mtime_ns // 1_000_000, entry.size
    yield from ((folder, True, None, None) for folder in queue)
