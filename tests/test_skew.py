"""Test that the data skew and large-join helpers match standard windows and joins."""

import pytest
from pyspark.sql import functions as F

from sheetpress.operators import joins, skew
from sheetpress.session import session_defaults
from tests.support.tables import assert_rows_equal, collect_tuples


@pytest.fixture(autouse=True)
def several_slices(spark):
    """Disable AQE coalescing so that keys in this small dataset can span multiple partitions."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows (half have key 0) with duplicate values and times around the Unix epoch."""
    return spark.range(6000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 97) AS key",
        "(xxhash64(id) % 900) * IF(id % 3 = 0, 1e-3, 7D) AS value",
        "timestampadd(MINUTE, xxhash64(id, 1) % 400, TIMESTAMP_NTZ '1970-01-01') AS time",
    )


def test_group_totals(rows):
    aggregations = {"n": (F.sum, F.lit(1)), "least": (F.min, F.col("value"))}
    expected_df = rows.selectExpr(
        "id", "count(*) OVER (PARTITION BY key)", "min(value) OVER (PARTITION BY key)"
    )
    actual_df = skew.with_group_totals(rows, ["key"], "id", aggregations)
    assert_rows_equal(actual_df.select("id", "n", "least"), collect_tuples(expected_df))


def test_preceding_max(rows):
    window_spec = "PARTITION BY key ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    actual_df = skew.with_preceding_max(
        rows, "key", ["time", "id"], F.col("value"), "before"
    )
    assert_rows_equal(
        actual_df,
        collect_tuples(rows.selectExpr("*", f"max(value) OVER ({window_spec})")),
    )


def test_exact_percentiles(rows):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    groups = collect_tuples(
        rows.groupBy("key").agg(F.sort_array(F.collect_list("value")))
    )
    expected = [
        (
            key,
            len(values),
            *[values[-(-len(values) * p // 100) - 1] for p in percentiles.values()],
        )
        for key, values in groups
    ]
    assert_rows_equal(
        skew.exact_percentiles(rows, "key", "value", percentiles), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, rows, how):
    right_df = spark.range(60).selectExpr("id DIV 2 AS key", "id AS extra")
    actual_df = joins.salted_join(rows, right_df, ["key"], "id", how).select(
        "id", "extra"
    )
    assert_rows_equal(
        actual_df, collect_tuples(rows.join(right_df, "key", how).select("id", "extra"))
    )


@pytest.mark.parametrize("max_rows, broadcast", [(60, True), (59, False)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, rows, monkeypatch, capsys, max_rows, broadcast
):
    monkeypatch.setattr(joins, "_MAX_LOOKUP_ROWS", max_rows)
    lookup_df = spark.range(60).selectExpr("id AS key", "-id AS extra")
    joined_df = joins.lookup_join(rows, lookup_df, "key").select("id", "extra")
    joined_df.explain(extended=True)

    assert ("strategy=broadcast" in capsys.readouterr().out) == broadcast
    assert_rows_equal(
        joined_df,
        collect_tuples(rows.join(lookup_df, "key", "left").select("id", "extra")),
    )


@pytest.mark.parametrize(
    ("bitmap_words", "lookup_rows"), [(1, 9), (2**21, 9), (2**21, 9000)]
)
def test_semi_and_anti_joins_are_exact_regardless_of_bitmap_prefilter(
    spark, rows, monkeypatch, bitmap_words, lookup_rows
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", bitmap_words)
    monkeypatch.setattr(joins, "_MAX_LOOKUP_ROWS", lookup_rows)
    keys_df = spark.range(0, 9000, 7).selectExpr("nullif(id, 7) AS id")

    assert_rows_equal(
        joins.semi_join(rows, keys_df),
        collect_tuples(rows.join(keys_df, "id", "left_semi")),
    )
    assert_rows_equal(
        joins.anti_join(rows, keys_df),
        collect_tuples(rows.join(keys_df, "id", "left_anti")),
    )


def test_bitmap_prefilter_has_few_false_positives(spark, rows):
    assert 100 <= joins.bitmap_prefilter(rows, spark.range(100)).count() <= 102
