"""Test the language tagger's gradients, bidirectional context and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetpress.llm import queries
from sheetpress.llm.language_id import (
    LanguageTagger,
    split_byte_windows,
    identify_languages,
    detect_language_spans,
    train_tagger,
)
from tests.llm.corpus import ODD_TEXTS, collect_by_id, make_documents_df
from tests.support.tables import assert_rows_equal, read_stored_rows

# Two synthetic languages that use the same letters in a different order.
WORDS = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}


def make_sentence(lang, n_words, seed=0):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, make_sentence(lang, 40, i), lang) for i, lang in enumerate([*WORDS] * 30)
    ]
    rows += [(100, None, "up"), (101, "123 !", "digits"), (None, "zzz", None), rows[0]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled, max_windows=500, steps=100)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(13)
    network = LanguageTagger(["a", "b", "c"], 4, rng)
    texts = ["some text", "ünd mehr davon"]
    labels = np.array([2, 0])
    windows = split_byte_windows(pa.array(texts))[0].T

    def compute_loss():
        true_label_probs = network.label_positions(windows)[labels, :, [0, 1]].astype(
            float
        )
        return -np.log(true_label_probs[windows.T < 256]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        step = 3e-3 * np.sign(gradient) * rng.random(weights.shape)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        loss_minus = compute_loss()
        weights += step
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=0.01
        )


def test_position_labels_use_bidirectional_context(tagger):
    windows, _ = split_byte_windows(
        pa.array([make_sentence("up", 16) + " " + make_sentence("down", 16) + " "])
    )
    labels = tagger.label_positions(windows.T).argmax(axis=0).T

    assert tagger.languages == ["down", "up"]
    assert labels.tolist() == [[1] * 64, [0] * 64]


def test_prediction_uses_entire_text(spark, tagger):
    text = make_sentence("up", 100_000) + " " + make_sentence("down", 300_000)
    (row,) = identify_languages(make_documents_df(spark, [(1, text)]), tagger).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.03))


def test_splits_mixed_text_at_language_boundaries(spark, tagger):
    segments = [("up", 200), ("down", 2), ("up", 98), ("down", 150), ("up", 100)]
    text = " ".join(make_sentence(*segment) for segment in segments)
    (row,) = detect_language_spans(
        make_documents_df(spark, [(1, text)]), tagger
    ).collect()

    assert [span.lang_pred for span in row.stretches] == ["up", "down", "up"]
    assert [span.start for span in row.stretches] == pytest.approx(
        [0, 1_200, 1_800], abs=64
    )
    assert all(span.score > 0.9 for span in row.stretches)


def test_spans_fully_cover_texts_containing_letters(spark, tagger):
    rows = [
        *enumerate([*ODD_TEXTS, "é😀abc " * 20_000 + "cba " * 99]),
        (None, "abc"),
        (4, "a"),
    ]
    docs = make_documents_df(spark, rows)
    actual = detect_language_spans(docs, tagger, keep=docs.columns).collect()

    assert len(actual) == len(rows)
    for row in actual:
        text = row.text if any(map(str.isalpha, row.text or "")) else ""
        assert (
            "".join(text[span.start :][: span.length] for span in row.stretches) == text
        )
        assert sum(span.length for span in row.stretches) == len(text)
    untrained_tagger = LanguageTagger([], 4, np.random.default_rng(0))
    assert_rows_equal(
        detect_language_spans(make_documents_df(spark, [(1, "abc")]), untrained_tagger),
        [(1, [])],
    )
    assert_rows_equal(
        detect_language_spans(make_documents_df(spark, [(1, None)]), tagger), [(1, [])]
    )


def test_texts_without_letters_are_undetermined(spark, tagger):
    rows = [*enumerate(ODD_TEXTS), (None, "abc"), (4, "a")]
    docs = make_documents_df(spark, rows)
    actual = identify_languages(docs, tagger, keep=docs.columns).collect()

    assert len(actual) == len(rows)
    for row in actual:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in WORDS and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_training_does_not_depend_on_partitioning(labelled, tagger):
    retrained_tagger = train_tagger(labelled.repartition(7), max_windows=500, steps=100)
    assert all(map(np.array_equal, retrained_tagger.weights, tagger.weights))


def test_ties_resolve_to_first_language():
    uniform_tagger = LanguageTagger(["de", "en"], 4, np.random.default_rng(0))
    uniform_tagger.output[:] = 0
    assert [list(column) for column in uniform_tagger.identify(pa.array(["a"]))] == [
        ["de"],
        [0.5],
    ]


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs = make_documents_df(spark, [(1, "text")]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    assert_rows_equal(identify_languages(docs, train_tagger(docs)), [(1, *expected)])
    assert_rows_equal(
        identify_languages(docs.limit(0), train_tagger(docs.limit(0))), []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    actual = collect_by_id(queries.predicted_languages(spark, sample_dir))
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out_ids = {i for i in true_labels if zlib.crc32(str(i).encode()) % 4 == 2}

    assert actual.keys() == true_labels.keys()
    assert {i for i, row in actual.items() if row["held_out"]} == held_out_ids
    assert (
        np.mean([actual[i]["lang_pred"] == true_labels[i] for i in held_out_ids]) > 0.98
    )
