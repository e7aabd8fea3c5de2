"""Tests that task retries and lost shuffle output do not change results."""

import pytest
from pyspark import TaskContext

from sheetpress.filesystems import FileStore
from sheetpress.llm import queries
from sheetpress.session import session_defaults
from tests.support.tables import assert_rows_equal, collect_tuples


@pytest.mark.parametrize(
    "job",
    [
        queries.deduplicated_lines,
        queries.stored_token_ids,
        queries.language_model_scores,
        queries.near_duplicate_groups,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, sample_dir)
        expected = collect_tuples(result_df)
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    assert_rows_equal(result_df, expected)


def test_task_retry_after_shard_write_creates_no_duplicates(
    spark, sample_dir, monkeypatch
):
    def write_then_fail_once(store, *args):
        original_write(store, *args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    expected = collect_tuples(queries.stored_token_ids(spark, sample_dir))
    original_write = FileStore.write
    monkeypatch.setattr(FileStore, "write", write_then_fail_once)
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)
