"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sheetpress.llm import jaccard, queries, shingles, statements
from sheetpress.llm.count_tree import CountTree, count_vectors
from sheetpress.llm.jaccard import (
    jaccard_components,
    jaccard_pairs,
    deduplicate_by_component,
)
from sheetpress.operators import joins
from tests.llm.corpus import (
    LONG_TEXTS,
    ODD_TEXTS,
    make_documents_df,
    apply_random_edits,
    lower_words,
    random_words,
)
from tests.support.tables import assert_rows_equal, run_sql, collect_tuples


def reference_shingle_sets(texts, width):
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lower_words, texts)
    ]


def reference_pairs(sets, threshold_pct):
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            union_size := len(set_a) + len(set_b) - overlap
        ):
            yield b, a, overlap / union_size


def reference_components(texts, width, threshold_pct):
    sets = reference_shingle_sets(texts, width)
    labels = np.arange(len(texts))
    for a, b, _ in reference_pairs(sets, threshold_pct):
        labels[labels == max(labels[[a, b]])] = min(labels[[a, b]])
    return list(zip(range(len(sets)), map(len, sets), labels.tolist()))


def make_near_duplicate_texts(rng):
    """Generate near-duplicate texts in random order.

    Includes clusters near the similarity threshold, a chain of overlapping windows, texts that
    share a passage, and texts with a two-word vocabulary.
    """
    texts = []
    for n_copies in (2, 3, 8, 30, 150):
        base = random_words(rng, rng.randrange(60, 200))
        texts += [
            apply_random_edits(rng, base, rng.randrange(6)) for _ in range(n_copies)
        ]
    source_words = random_words(rng, 600)
    passage = random_words(rng, 90)
    texts += [source_words[start : start + 100] for start in rng.sample(range(500), 90)]
    texts += [passage + random_words(rng, rng.randrange(7, 25)) for _ in range(80)]
    texts += [random_words(rng, rng.randrange(1, 60), 2) for _ in range(100)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


def test_count_tree_finds_all_similar_sets_and_prunes_most_others():
    rng = np.random.default_rng(12)
    bases = [
        rng.integers(2**63, size=n, dtype=np.uint64) for n in rng.integers(20, 200, 40)
    ]
    token_arrays = [
        base[rng.random(len(base)) < 0.9] for base in bases for _ in range(10)
    ]
    vectors = count_vectors(token_arrays)
    token_sets = [set(tokens.tolist()) for tokens in token_arrays]
    tree = CountTree(vectors)

    for vector, query in zip(vectors, token_sets):
        candidates = set(tree.search(vector, Fraction(4, 5)).tolist())
        similar = {
            i
            for i, other in enumerate(token_sets)
            if 5 * len(query & other) >= 4 * len(query | other)
        }
        assert similar <= candidates and len(candidates) <= 10


@pytest.mark.parametrize(
    ("width", "percent", "docs_per_slice"),
    [(4, 85, 96), (5, 80, 7), (2, 50, 20), (3, 100, 96)],
)
def test_components_match_brute_force(spark, width, percent, docs_per_slice):
    texts = make_near_duplicate_texts(random.Random(width)) + ODD_TEXTS
    docs = make_documents_df(spark, enumerate(texts))
    actual = jaccard_components(docs, width, percent / 100, docs_per_slice)
    assert_rows_equal(actual, reference_components(texts, width, percent))


def test_components_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MAX_BROADCAST_MEMBERS", 0)
    monkeypatch.setattr(joins, "_MAX_LOOKUP_ROWS", 0)
    monkeypatch.setattr(shingles, "MAX_COMMON_SHINGLES", 200)
    texts = make_near_duplicate_texts(random.Random(19))
    actual = jaccard_components(
        make_documents_df(spark, enumerate(texts)), docs_per_slice=20
    )
    assert_rows_equal(actual, reference_components(texts, 5, 80))


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_texts(random.Random(18)) + ODD_TEXTS
    sets = reference_shingle_sets(texts, 5)
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    expected = [
        (a, b, similarity)
        for a, b, similarity in reference_pairs(sets, 80)
        if canonical_ids[b] == b and canonical_ids[a] in (a, b)
    ]
    assert_rows_equal(
        jaccard_pairs(make_documents_df(spark, enumerate(texts)), docs_per_slice=20),
        expected,
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(23)]
    long_doc = [f"v{i}" for i in range(200_000)]
    other_words = [f"u{i}" for i in range(24)]
    texts = [
        words,
        words[:20],
        other_words,
        other_words[:20],
        long_doc,
        long_doc[:170_003],
        long_doc[:100_000],
    ]
    texts = list(map(" ".join, texts)) + LONG_TEXTS
    actual = jaccard_components(make_documents_df(spark, enumerate(texts)), 4, 0.85)
    assert_rows_equal(actual.drop("n_shingles"), enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8]))


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "A  B"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
    ]
    rows += [(4, "own"), (4, "own"), (5, "two"), (5, "one"), (6, None), (7, None)]
    docs = make_documents_df(spark, rows)
    components = jaccard_components(docs)

    component_ids = [None, None, 1, 1, 1, 1, 4, 4, 5, 5, 6, 7]
    assert_rows_equal(
        components.drop("n_shingles"),
        [(row[0], i) for row, i in zip(rows, component_ids)],
    )
    deduplicated = deduplicate_by_component(docs, components)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [*rows[:3], (4, "own"), *rows[-3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(jaccard_components(make_documents_df(spark, [])), [])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = collect_tuples(run_sql(sample_dir, statements.NEAR_DUPLICATE_GROUPS))
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
