"""Tests that the label model recovers labeller accuracies and the scorer matches human labels."""

import numpy as np
import pytest

from sheetpress.llm import queries
from sheetpress.llm.labellers import ABSTAIN
from sheetpress.llm.quality import LabelModel, score_quality, train_quality_model
from tests.llm.corpus import LONG_TEXTS, ODD_TEXTS, collect_by_id, make_documents_df
from tests.support.tables import assert_rows_equal, read_stored_rows

PROSE = """The samples were taken in the morning, and each of them was weighed twice. It is clear
from the table that the second balance drifts with the temperature of the room. We will repeat this
run on a cooler day, as the first results are too close to call."""


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_quality_model(
        queries.read_documents(spark, sample_dir).filter("doc_id % 2 = 0")
    )


def test_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(11)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55, 0.5])
    y_true = rng.random((50_000, 1)) < 0.7
    votes = np.where(rng.random((50_000, 6)) < accuracies, y_true, ~y_true).astype(
        np.uint8
    )
    votes[rng.random(votes.shape) < 0.25] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.shares == pytest.approx([0.3, 0.7], abs=0.02)
    is_correct = (label_model.posterior(votes) > 0.5) == y_true[:, 0]
    assert is_correct.mean() > (majority_vote == y_true[:, 0]).mean() + 0.03


def test_held_out_predictions_match_human_labels(spark, sample_dir, model):
    held_out_df = queries.read_documents(spark, sample_dir).filter("doc_id % 2 = 1")
    actual = collect_by_id(score_quality(held_out_df, model))
    labels = [
        row for row in read_stored_rows(sample_dir, "labels") if row["doc_id"] in actual
    ]

    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        predictions = [
            actual[row["doc_id"]]["is_good"]
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(np.array(predictions) == quality) >= min_recall


def test_rejects_low_quality_text_at_any_position_with_reasons(spark, model):
    # The corrupted texts are synthetic test data.
    corrupted_texts = [
        PROSE.upper().replace(" ", "!! "),
        PROSE.replace(" ", " | "),
        PROSE + " buy" * 5_000,
    ]
    actual = collect_by_id(
        score_quality(
            make_documents_df(spark, enumerate([PROSE, *corrupted_texts])), model
        )
    )

    assert [actual[i]["is_good"] for i in range(4)] == [True, False, False, False]
    assert actual[0]["objections"] == []
    assert (
        "capitals" in actual[1]["objections"] and "stutter" in actual[3]["objections"]
    )


def test_flags_abusive_language(spark, model):
    # The insult is synthetic test data.
    docs_df = make_documents_df(
        spark, [(1, f"{PROSE} Only a stupid idiot would doubt it.")]
    )
    assert collect_by_id(score_quality(docs_df, model))[1]["objections"] == ["insults"]


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(ODD_TEXTS + LONG_TEXTS), (None, PROSE), (50, PROSE), (50, PROSE)]
    docs_df = make_documents_df(spark, rows)
    actual = score_quality(
        docs_df, train_quality_model(docs_df), keep=docs_df.columns
    ).collect()

    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if row.text == PROSE}) == 1
    blank_rows = [row for row in actual if not (row.text or "").strip()]
    assert [(row.score, row.is_good) for row in blank_rows] == [(0, False)] * 4


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert_rows_equal(score_quality(docs_df, train_quality_model(docs_df)), [])


def test_job_scores_every_document(spark, sample_dir):
    actual = collect_by_id(queries.quality_scores(spark, sample_dir))
    labels = read_stored_rows(sample_dir, "labels")

    assert len(actual) == len(read_stored_rows(sample_dir, "documents"))
    assert (
        np.mean([actual[row["doc_id"]]["keep"] == row["quality"] for row in labels])
        > 0.95
    )
