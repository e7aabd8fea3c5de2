"""Shared storage utilities: working folders, reliable checkpoints and file system operations.

Data that must survive executor loss is stored under ``spark.checkpoint.dir``. Operations use the
session's Hadoop file systems, so paths resolve the same way as in ``spark.read``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sheetpress.session import is_local, session_defaults

# Clean up shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sheetpress-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, chosen: str = "") -> str:
    """Return a job's working folder: ``chosen`` if given, else a new path in the shared folder."""
    return qualify_path(
        spark, chosen or f"{shared_folder(spark)}/work-{uuid.uuid4().hex}"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and read it back.

    Like ``reliable_checkpoint``, but gives Spark size statistics for join planning. The table is
    written to a new folder, which is deleted when the application exits.
    """
    spark = df.sparkSession
    location = work_folder(df.sparkSession)
    with session_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(location, compression=compression)
    filesystem, hadoop_path = _locate(spark, location)
    filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without URL encoding."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _locate(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding hidden entries that Spark's readers skip."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    filesystem, hadoop_path = _locate(spark, source)
    if not filesystem.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
