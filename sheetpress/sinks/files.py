"""Write one file per row from the executors, which Spark's built-in sinks do not support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from sheetpress import storage
from sheetpress.filesystems import FileStore
from sheetpress.functions.paths import local_path
from sheetpress.functions.times import epoch_micros
from sheetpress.session import session_defaults
from sheetpress.tasks import DOCUMENT_BATCH_SETTINGS, Step, run_steps


def build_file_write_step(
    spark: SparkSession,
    output_dir: str,
    path_col: Column,
    content_col: str,
    mtime_col: str | None = None,
    keep_content: bool = False,
) -> Step:
    """Build a step that writes each row's ``content_col`` to ``path_col`` under ``output_dir``.

    The step adds a ``written`` column. Files are written lazily, when the result is evaluated, and
    rows with null content write nothing. Writes are atomic and overwrite existing files, so task
    retries are idempotent. If given, ``mtime_col`` sets each file's modification time, and the job
    fails if the file system does not support that.
    """
    file_store = FileStore(storage.qualify_path(spark, output_dir))

    def write_file(
        file_name: str, data: bytes | None, mtime_micros: int | None = None
    ) -> list[tuple]:
        if data is not None:
            file_store.write(file_name, data, mtime_micros)
        return [(data is not None,)]

    mtime_exprs = {"_micros": epoch_micros(mtime_col)} if mtime_col else {}
    return Step(
        write_file,
        ["_name", content_col, *mtime_exprs],
        "written boolean",
        keeps=[content_col] if keep_content else [],
        computed={"_name": path_col, **mtime_exprs},
    )


def restore_files(files: DataFrame, root: str) -> None:
    """Write each row of ``files`` under ``root``, preserving its path and modification time."""
    storage.make_folder(files.sparkSession, root)
    write_step = build_file_write_step(
        files.sparkSession, root, local_path(), "content", "modification_time"
    )
    with session_defaults(files.sparkSession, DOCUMENT_BATCH_SETTINGS):
        run_steps(files, write_step).write.format("noop").mode("append").save()
