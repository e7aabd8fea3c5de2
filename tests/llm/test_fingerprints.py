"""Test prefix hashes and fingerprints against direct string comparison."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from sheetpress.llm.fingerprints import (
    BASES,
    PRIMES,
    PrefixHashes,
    extend_matches,
    fingerprint_spans,
    fingerprint_texts,
)
from tests.llm.corpus import LONG_TEXTS, ODD_TEXTS, collect_by_id, make_documents_df
from tests.support.tables import assert_rows_equal


def reference_fingerprint(text):
    fields = [len(text)]
    for base, prime in zip(BASES, PRIMES):
        hash_value = 0
        for character in reversed(text):
            hash_value = (hash_value * base + ord(character)) % prime
        fields.append(hash_value)
    return "".join(f"{field:08x}" for field in fields)


def test_fingerprints_match_reference_polynomial_hash(spark):
    rows = [*enumerate(ODD_TEXTS + LONG_TEXTS), (None, "no id"), (4, "a")]
    expected = [
        (i, len(text or ""), reference_fingerprint(text or "")) for i, text in rows
    ]
    assert_rows_equal(fingerprint_texts(make_documents_df(spark, rows)), expected)


def test_span_hash_comparison_matches_string_comparison():
    rng = random.Random(1)
    text = "".join(rng.choices("a😀", [30, 1], k=40_000))
    hashes = PrefixHashes(pa.array([text]))
    starts_a, starts_b = (
        np.array([rng.randrange(39_000) for _ in range(2_000)]) for _ in range(2)
    )
    lengths = np.array([rng.randrange(40) for _ in range(2_000)])

    is_equal = [
        text[a : a + n] == text[b : b + n]
        for a, b, n in zip(starts_a, starts_b, lengths)
    ]
    prefix_lengths = [
        len(commonprefix([text[a : a + 999], text[b : b + 999]]))
        for a, b in zip(starts_a, starts_b)
    ]
    assert hashes.spans_equal(starts_a, starts_b, lengths).tolist() == is_equal
    assert (
        hashes.common_extension(starts_a, starts_b, np.full(2_000, 999)).tolist()
        == prefix_lengths
    )
    assert 0.2 < np.mean(is_equal) < 0.8


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    long_text = "é" * 70_000
    cases = [
        ("abcdef", "abXYef", 2, 2, 4 / 6),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        ("abc", "xyz", 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
        ("text", None, 0, 0, 0.0),
        ("a", "a\x00", 1, 0, 0.5),
        (
            long_text + "1" + long_text,
            long_text + "2" + long_text,
            70_000,
            70_000,
            140_000 / 140_001,
        ),
    ]
    rows = [(i, *case[:2]) for i, case in enumerate(cases)]
    pairs = spark.createDataFrame(rows, "doc_id bigint, text string, old string")
    actual = collect_by_id(fingerprint_texts(pairs, ["old"]))

    for i, (text, old_text, *expected) in enumerate(cases):
        row = actual[i]
        assert [row["old_prefix"], row["old_suffix"], row["near_old"]] == expected
        assert (row["fingerprint"] == row["old_fingerprint"]) == (
            (text or "") == (old_text or "")
        )


def test_span_fingerprint_matches_substring_fingerprint(spark):
    spans = [(0, 0), (0, 1), (2, 5), (6, 4), (40_000, 30_000)]
    invalid_spans = [(-1, 1), (0, -1), (None, 1), (2**62, 2**62), None]
    texts = ODD_TEXTS + LONG_TEXTS
    rows = [(i, text, spans + invalid_spans) for i, text in enumerate(texts)] + [
        (-1, "a", None)
    ]
    schema = (
        "doc_id bigint, text string, spans array<struct<start bigint, length bigint>>"
    )
    docs = spark.createDataFrame(rows, schema)
    actual = collect_by_id(fingerprint_spans(docs))

    for i, text in enumerate(text or "" for text in texts):
        expected = [
            reference_fingerprint(text[a : a + n]) if a + n <= len(text) else None
            for a, n in spans
        ]
        assert actual[i]["span_fingerprints"] == expected + [None] * len(invalid_spans)
    assert_rows_equal(fingerprint_spans(docs.filter("doc_id = -1")), [(-1, [])])
    assert_rows_equal(fingerprint_spans(docs.limit(0)), [])


def test_extends_seeds_to_maximal_matches_in_both_directions(spark):
    def reference_match(text, old_text, a, b):
        if a > len(text) or b > len(old_text):
            return None
        left_length = len(commonprefix([text[:a][::-1], old_text[:b][::-1]]))
        length = left_length + len(commonprefix([text[a:], old_text[b:]]))
        return {
            "start": a - left_length,
            "other_start": b - left_length,
            "length": length,
        }

    rng = random.Random(20)
    texts = ODD_TEXTS + ["".join(rng.choices("a😀", [9, 1], k=30)) for _ in range(30)]
    pairs = [*zip(texts, texts[1:]), LONG_TEXTS[:1] * 2]
    seeds = [
        (0, 0),
        (30, 30),
        *((rng.randrange(31), rng.randrange(31)) for _ in range(20)),
    ]
    docs = spark.createDataFrame(
        [(i, *pair, [*seeds, None, (-1, 0)]) for i, pair in enumerate(pairs)],
        "doc_id bigint, text string, old string, seeds array<struct<start int, other_start int>>",
    )
    actual = collect_by_id(extend_matches(docs, "old"))

    for i, (text, old_text) in enumerate(pairs):
        expected = [
            reference_match(text or "", old_text or "", *seed) for seed in seeds
        ]
        assert actual[i]["matches"] == [*expected, None, None]
    docs_without_seeds = spark.createDataFrame([(1, "a", "a", None)], docs.schema)
    assert_rows_equal(extend_matches(docs_without_seeds, "text"), [(1, [])])


def test_keeps_passthrough_columns_unless_replaced_by_output(spark):
    docs = make_documents_df(spark, [(1, "ab")]).withColumnRenamed("score", "N_Chars")
    actual = fingerprint_texts(docs, keep=["a.b", "text_0", "N_Chars", "text"])

    assert actual.columns == ["a.b", "text_0", "text", "n_chars", "fingerprint"]
    assert_rows_equal(
        actual, [("extra", "extra", "ab", 2, reference_fingerprint("ab"))]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(fingerprint_texts(make_documents_df(spark, [])), [])
