"""Streaming jobs that convert incoming workbooks and record each in the ledger exactly once.

Each micro-batch writes its PDFs before committing its ledger rows. The writes are idempotent: after
a failure between the two steps, the restart writes byte-identical PDFs and then commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetpress import storage
from sheetpress.functions.paths import (
    has_workbook_extension,
    is_hidden,
    is_workbook_file,
)
from sheetpress.layouts import DEFAULT_SHEET, STANDARD_LAYOUT, Layout
from sheetpress.operators.audits import VERSION_KEY
from sheetpress.operators.conversion import (
    Conversion,
    conversion_errors,
    convert_files,
    validate_required_settings,
)
from sheetpress.operators.joins import anti_join, semi_join, bitmap_prefilter
from sheetpress.session import session_defaults
from sheetpress.sinks.ledger import Ledger, to_ledger_rows
from sheetpress.sinks.tables import new_version_path
from sheetpress.sources.folders import (
    WORKBOOK_PATTERN,
    small_file_settings,
    stream_files,
)
from sheetpress.sources.tables import MAX_FILE_AGE
from sheetpress.sources.trees import fetch_contents, fetch_versions, walk_files
from sheetpress.streaming.runner import process_available_batches
from sheetpress.tasks import DOCUMENT_BATCH_SETTINGS

# Optional ledger columns, in addition to the five standard ones.
LOG_COLUMNS = {
    "outcome": "string",
    "error": "string",
    "n_pages": "int",
    "undrawn_chars": "bigint",
}

_ROWS_PER_QUEUE_PARTITION = 10_000


@dataclass(frozen=True)
class FolderJob:
    """Configuration for a folder conversion job.

    ``ledger_table`` is the ledger's table name in the catalog, and ``log_columns`` selects which
    ``LOG_COLUMNS`` to add. ``skip_logged`` skips paths already in the ledger, so a job can resume
    after losing its checkpoint. ``source_root`` is the mount point of the source folder and
    defaults to the conversion's root.
    """

    source_folder: str
    conversion: Conversion
    ledger_folder: str
    checkpoint_folder: str
    ledger_table: str | None = None
    files_per_batch: int = 1_000_000
    log_columns: Sequence[str] = ()
    skip_logged: bool = False
    source_root: str = ""

    def __post_init__(self) -> None:
        validate_required_settings(
            source_folder=self.source_folder,
            ledger_folder=self.ledger_folder,
            checkpoint_folder=self.checkpoint_folder,
        )

    @classmethod
    def between_volumes(
        cls,
        *,
        catalog_name: str,
        source_schema: str,
        source_volume: str,
        dest_schema: str,
        dest_volume: str,
        dest_metadata_table: str,
        dest_subfolder: str | None = None,
        worksheet_name: str = DEFAULT_SHEET,
        layout: Layout | None = STANDARD_LAYOUT,
        strict: bool = False,
        root: str = "",
    ) -> FolderJob:
        """Build a job from a row of job settings, for volumes mounted under ``root``.

        The checkpoint is stored in the output folder. The ledger is stored next to the output
        volume and registered as ``<catalog_name>.<dest_schema>.<dest_metadata_table>``.
        """
        validate_required_settings(
            catalog_name=catalog_name,
            source_schema=source_schema,
            source_volume=source_volume,
            dest_schema=dest_schema,
            dest_volume=dest_volume,
            dest_metadata_table=dest_metadata_table,
            worksheet_name=worksheet_name,
        )
        dest_schema_path = f"/Volumes/{catalog_name}/{dest_schema}"
        output_folder = "/".join(
            filter(None, [dest_schema_path, dest_volume, dest_subfolder])
        )
        return cls(
            source_folder=f"/Volumes/{catalog_name}/{source_schema}/{source_volume}",
            conversion=Conversion(
                output_folder, worksheet_name, layout, strict=strict, root=root
            ),
            ledger_folder=f"{root}{dest_schema_path}/{dest_metadata_table}.ledger",
            checkpoint_folder=f"{root}{output_folder}/checkpoints",
            ledger_table=f"`{catalog_name}`.`{dest_schema}`.`{dest_metadata_table}`",
        )


def run_folder_job(spark: SparkSession, job: FolderJob) -> Ledger:
    """Convert the workbooks under the source folder that earlier runs have not processed."""
    ledger = Ledger(spark, job.ledger_folder, job.ledger_table)
    with session_defaults(spark, small_file_settings(spark)):
        root = job.source_root or job.conversion.root
        files = stream_files(
            spark,
            job.source_folder,
            root,
            WORKBOOK_PATTERN,
            job.files_per_batch,
            job.checkpoint_folder,
        )
        convert_stream(
            files,
            job.conversion,
            ledger,
            job.checkpoint_folder,
            job.log_columns,
            job.skip_logged,
        )
    return ledger


def run_tree_job(
    spark: SparkSession, job: FolderJob, listing: DataFrame | None = None
) -> Ledger:
    """Like ``run_folder_job``, but discover file versions with a distributed directory walk.

    Pass a ``listing`` with ``path``, ``modification_time`` and ``length``, such as an object store
    inventory, to skip the walk. This also avoids listing a very large folder in a single task.

    Each run reads the ledger once and queues the unlogged versions in the checkpoint folder. It
    therefore resumes a crashed run's work and, unlike the folder job, picks up modified files.
    """
    ledger = Ledger(spark, job.ledger_folder, job.ledger_table).create()
    root = job.source_root or job.conversion.root
    if listing is None:
        versions = walk_files(spark, job.source_folder, root).filter(
            has_workbook_extension()
        )
    else:
        versions = _versions(listing.filter(is_workbook_file()))
    pending = _filter_unlogged(versions, ledger, VERSION_KEY)
    queue_path = new_version_path(f"{job.checkpoint_folder}/queue")
    rows_per_file = min(job.files_per_batch, _ROWS_PER_QUEUE_PARTITION)
    pending.hint("rebalance").write.option("maxRecordsPerFile", rows_per_file).parquet(
        queue_path
    )
    reader = spark.readStream.option(
        "maxFilesPerTrigger", job.files_per_batch // rows_per_file
    )
    queued = (
        reader.schema(pending.schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(queue_path)
    )
    fetch = partial(fetch_contents, root=root)
    _convert_batches(
        queued, fetch, job.conversion, ledger, f"{queue_path}-progress", job.log_columns
    )
    return ledger


def convert_stream(
    files: DataFrame,
    conversion: Conversion,
    ledger: Ledger,
    checkpoint: str,
    log_columns: Sequence[str] = (),
    skip_logged: bool = False,
    set_aside: DataFrame | None = None,
) -> None:
    """Convert all available workbook files in a stream and record each in the ledger.

    Creates the output folder and the ledger if needed. A strict conversion raises
    ``ConversionError`` on the first invalid file and logs nothing for that batch. Paths in the
    ``set_aside`` quarantine table are skipped, so such a batch can succeed on the next run.
    """

    def get_pending_files(batch: DataFrame) -> DataFrame | None:
        if set_aside is not None:
            batch = anti_join(batch, set_aside.select("path"))
        if not skip_logged:
            return batch
        paths = _filter_unlogged(
            storage.stage_as_parquet(batch.select("path")), ledger, ["path"]
        )
        return None if paths.isEmpty() else semi_join(batch, paths)

    _convert_batches(
        files, get_pending_files, conversion, ledger, checkpoint, log_columns
    )


def convert_listed(
    arrivals: DataFrame,
    conversion: Conversion,
    ledger: Ledger,
    checkpoint: str,
    log_columns: Sequence[str] = (),
) -> None:
    """Convert each distinct workbook version in a stream of folder listings once.

    Versions are deduplicated against the ledger, and only paths are shuffled. The executors then
    read the current contents of each path; a missing file is logged as a failure.
    """

    def get_pending_files(batch: DataFrame) -> DataFrame:
        return fetch_contents(
            _filter_unlogged(_versions(batch), ledger, VERSION_KEY), conversion.root
        )

    workbooks = arrivals.filter(has_workbook_extension())
    _convert_batches(
        workbooks, get_pending_files, conversion, ledger, checkpoint, log_columns
    )


def convert_notices(
    notifications: DataFrame, conversion: Conversion, ledger: Ledger, checkpoint: str
) -> None:
    """Like ``convert_listed``, but convert only the exact version in each file notification.

    Each version is logged once. Its ``outcome`` is ``converted`` or ``failed``, or ``gone`` or
    ``replaced`` if the file has since been removed or overwritten. Hidden paths are skipped.
    """

    def get_pending_files(batch: DataFrame) -> DataFrame:
        return fetch_versions(
            _filter_unlogged(_versions(batch), ledger, VERSION_KEY), conversion.root
        )

    outcome = F.expr("coalesce(absence, IF(cause IS NULL, 'converted', 'failed'))")
    workbooks = notifications.filter(has_workbook_extension() & ~is_hidden())
    _convert_batches(
        workbooks,
        get_pending_files,
        conversion,
        ledger,
        checkpoint,
        ["outcome"],
        outcome,
    )


def _convert_batches(
    stream: DataFrame,
    get_pending_files: Callable[[DataFrame], DataFrame | None],
    conversion: Conversion,
    ledger: Ledger,
    checkpoint: str,
    log_columns: Sequence[str],
    outcome: Column | None = None,
) -> None:
    if unknown_columns := set(log_columns) - set(LOG_COLUMNS):
        raise ValueError(f"cannot log {', '.join(sorted(unknown_columns))}")
    storage.make_folder(stream.sparkSession, conversion.root + conversion.output_folder)
    ledger.create()
    for name in log_columns:
        ledger.widen(StructType.fromDDL(f"{name} {LOG_COLUMNS[name]}"))

    def convert_batch(batch: DataFrame, commit_id: str) -> None:
        if (files := get_pending_files(batch)) is None:
            return
        converted = convert_files(
            files, conversion, count_undrawn="undrawn_chars" in log_columns
        )
        if outcome is not None:
            converted = converted.withColumn("outcome", outcome)
        with conversion_errors():
            ledger.append(to_ledger_rows(converted, *log_columns), commit_id)

    with session_defaults(stream.sparkSession, DOCUMENT_BATCH_SETTINGS):
        process_available_batches(stream, checkpoint, convert_batch)


def _versions(listing: DataFrame) -> DataFrame:
    return listing.groupBy(VERSION_KEY).agg(F.max("length").alias("length"))


def _filter_unlogged(
    listing: DataFrame, ledger: Ledger, join_keys: list[str]
) -> DataFrame:
    """Anti-join the listing against the ledger, which is prefiltered as it may be much larger."""
    logged_keys = bitmap_prefilter(
        ledger.read().select(join_keys), listing.select(join_keys)
    ).distinct()
    return storage.stage_as_parquet(listing.join(logged_keys, join_keys, "left_anti"))
