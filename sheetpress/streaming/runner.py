"""Run streaming queries to completion with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sheetpress import storage
from sheetpress.session import session_defaults, shuffle_partitions
from sheetpress.sinks.current import UpsertTable

# Late data must not be dropped, so state is never evicted. To handle its growth, keep it on disk in
# RocksDB rather than on the heap, checkpoint only each batch's changes, and skip the lookup on
# write that is only needed to count keys.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler(batch, commit_id)`` for each micro-batch and re-raise its exceptions.

    ``commit_id`` is stable across replays of a batch and differs between checkpoints, so a sink can
    use it as an idempotency key for exactly-once writes.
    """
    errors = []

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            if not query_id:
                raise RuntimeError(
                    "batches cannot be named unless Python threads are pinned"
                )
            batch_handler(batch, f"stream-{query_id}-{batch_id:08d}")
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    try:
        _run_to_completion(stream, writer, checkpoint)
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]


def append_to_table(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to ``<folder>/table`` exactly once and return the table's contents."""
    spark = stream.sparkSession
    table_path = f"{folder}/table"
    checkpoint = _resolve_checkpoint(stream, folder, f"{table_path}/_spark_metadata")
    _run_to_completion(
        stream,
        stream.writeStream.format("parquet").option("path", table_path),
        checkpoint,
    )
    return spark.read.schema(stream.schema).parquet(table_path)


def upsert_into_table(
    aggregates: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert a streaming aggregation into ``<folder>/table`` and return the table's contents.

    Each batch upserts only the groups that it changed.
    """
    table = UpsertTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, keys
    )

    def upsert_batch(updates: DataFrame, commit_id: str) -> None:
        if not table.upsert(updates, commit_id):
            # A replayed batch is already in the table, but must still run to commit its state.
            updates.write.format("noop").mode("append").save()

    process_available_batches(
        aggregates,
        _resolve_checkpoint(aggregates, folder, table.location),
        upsert_batch,
        "update",
    )
    return table.read()


def _resolve_checkpoint(stream: DataFrame, folder: str, commits_path: str) -> str:
    """Return the checkpoint path, raising if the table has commits but no checkpoint.

    Continuing without the checkpoint would silently drop or miscount rows.
    """
    spark = stream.sparkSession
    checkpoint = f"{folder}/checkpoint"
    if not storage.exists(spark, checkpoint) and storage.list_visible_names(
        spark, commits_path
    ):
        raise ValueError(
            f"{folder} holds a table without its checkpoint; start in a new folder"
        )
    return checkpoint


def _run_to_completion(
    stream: DataFrame, writer: DataStreamWriter, checkpoint: str
) -> None:
    spark = stream.sparkSession
    shuffle_settings = {"spark.sql.shuffle.partitions": str(shuffle_partitions(spark))}
    with session_defaults(spark, _STATE_SETTINGS | shuffle_settings):
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
