"""Test that each job with a reference SQL query returns the same schema and rows as the query."""

from importlib import resources

import pytest

from sheetpress.plans import sql
from sheetpress.plans.catalog import JOBS
from tests.support.tables import assert_rows_equal, run_sql, collect_tuples

SQL_JOB_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in resources.files(sql).iterdir()
    if entry.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, sql.build_query(name))

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))
