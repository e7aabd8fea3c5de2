"""Test candidate filtering and bit-parallel matching against dynamic-programming edit distance."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheetpress.llm import queries
from sheetpress.llm.decontamination import (
    find_closest_passage,
    find_leaks,
    flag_leaks,
    drop_contaminated_docs,
)
from tests.llm.corpus import (
    LONG_TEXTS,
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_words,
)
from tests.support.tables import assert_rows_equal, read_stored_rows

# Synthetic item, not taken from a real benchmark.
QUESTION = "Which river flows through the größte city of the old kingdom, and why?"


def reference_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for position, symbol in enumerate(text):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], position))
    return best


def reference_match(pattern, text):
    distance, last = reference_distance(pattern, text)
    starts = range(last, -1, -1)
    first = next(
        i
        for i in starts
        if reference_distance(pattern, text[i : last + 1])[0] == distance
    )
    return distance, first, last


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_bytes"), [(0.25, 10**6), (0.1, 400), (0, 10**6)]
)
def test_finds_all_passages_within_max_edit_distance(spark, error_rate, block_bytes):
    rng = random.Random(4)
    items = [random_words(rng, rng.randrange(5, 30), 6) for _ in range(12)]
    texts = [
        random_words(rng, rng.randrange(15), 6)
        + apply_random_edits(rng, rng.choice(items), rng.randrange(5))
        + random_words(rng, rng.randrange(15), 6)
        for _ in range(150)
    ]
    expected = [
        (doc_id, item_id, *reference_match(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if reference_distance(item, text)[0] <= int(len(item) * error_rate)
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))

    leaks = find_leaks(docs, benchmark, error_rate, block_bytes=block_bytes)
    assert len(expected) > 20
    assert_rows_equal(leaks.drop("row_key"), expected)


def test_handles_edge_case_rows_and_normalizes_text(spark):
    contaminated = [
        (100, QUESTION.upper().replace(" ", " — ")),
        (101, LONG_TEXTS[1] + QUESTION),
        (102, "「北京是哪个国家的首都吗」他问"),
        (None, QUESTION),
        (103, QUESTION * 2),
        (103, QUESTION * 2),
    ]
    clean = [
        *enumerate(ODD_TEXTS + LONG_TEXTS),
        (None, "clean"),
        (103, "clean"),
        (104, "yes"),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "北京是哪个国家的首都"),
        (2, None),
        (3, "yes"),
    ]
    docs = make_documents_df(spark, contaminated + clean)
    leaks = find_leaks(docs, make_benchmark_df(spark, items))

    expected_flags = [(i, True, 1) for i, _ in contaminated] + [
        (i, False, 0) for i, _ in clean
    ]
    assert_rows_equal(flag_leaks(docs, leaks).drop("matches"), expected_flags)
    assert_rows_equal(
        leaks.filter("doc_id = 103").select("distance", "last_word"), [(0, 12)] * 2
    )
    assert drop_contaminated_docs(docs, leaks).columns == docs.columns
    assert_rows_equal(
        drop_contaminated_docs(docs, leaks).select("doc_id", "text"), clean
    )


def test_empty_input_returns_no_leaks(spark):
    single_row, no_rows = [(1, QUESTION)], []
    assert_rows_equal(
        find_leaks(
            make_documents_df(spark, single_row), make_benchmark_df(spark, no_rows)
        ),
        [],
    )
    assert_rows_equal(
        find_leaks(
            make_documents_df(spark, no_rows), make_benchmark_df(spark, single_row)
        ),
        [],
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [normalize_text(item) for item in read_stored_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    contaminated_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_dir))

    assert actual.keys() == texts.keys() and len(contaminated_ids) > 10
    assert {i for i, row in actual.items() if row["contaminated"]} == contaminated_ids
