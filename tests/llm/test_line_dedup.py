"""Tests that line deduplication removes repeated windows and keeps the first occurrence."""

import random

import pytest

from sheetpress.llm import queries, statements
from sheetpress.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import LONG_TEXTS, ODD_TEXTS, make_documents_df
from tests.support.tables import assert_rows_equal, run_sql, collect_tuples


def reference_dedup(texts, window_size):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(
                line.strip(" \t\r") for line in lines[start : start + window_size]
            )
            if any(window) and window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, deduped_text, len(lines), len(removed)


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "own\na\nb\nc\nd\nx\ny\nz\nmid\n a\nb\r\nc"),
        (4, "a\nb"),
    ]
    spans = [{"first_line": 1, "last_line": 7}, {"first_line": 9, "last_line": 11}]
    expected = [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\nz", 3, 0, []),
        (3, "own\nmid", 12, 10, spans),
        (4, "a\nb", 2, 0, []),
    ]
    assert_rows_equal(remove_repeated_lines(make_documents_df(spark, rows)), expected)


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(spark, width):
    rng = random.Random(2)
    lines = ["", " ", "a", "b ", "ab", "c", "d", "e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)]
    texts += [f"own {i}\nthe\nsame\nfooter" for i in range(300)]
    texts += [
        *ODD_TEXTS,
        *LONG_TEXTS,
        "\n".join(str(i % 30_000) for i in range(50_000)),
    ]

    result_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), width
    ).drop("removed")
    assert_rows_equal(result_df, reference_dedup(texts, width))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = "a\nb\nc"
    docs_df = make_documents_df(
        spark, [(None, text), (5, text), (5, text), (6, text), (6, text)]
    )
    result_df = remove_repeated_lines(docs_df, keep=docs_df.columns).select(
        "doc_id", "text", "document"
    )
    expected = [(None, ""), (5, text), (5, text), (6, ""), (6, "")]
    assert_rows_equal(result_df, [(*row, "extra") for row in expected])


def test_texts_with_same_id_keep_one_copy_of_shared_passage(spark):
    docs_df = make_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    assert_rows_equal(remove_repeated_lines(docs_df).select("n_removed"), [(0,), (3,)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_lines(make_documents_df(spark, [])), [])


def test_job_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()

    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    assert_rows_equal(
        result_df, collect_tuples(run_sql(sample_dir, statements.DEDUPLICATED_LINES))
    )
