"""Score document quality using weak supervision, with no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each
function's reliability from the vote patterns (Dawid and Skene, 1979), giving every document a
probability of being good. These soft labels train a logistic regression over hashed features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetpress.llm.batches import map_texts, ragged_bytes, slice_batches, sanitize_text
from sheetpress.llm.labellers import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    N_FEATURES,
    TextFeatures,
)
from sheetpress.llm.training import train_and_average
from sheetpress.tasks import Batches

_MAX_ITERATIONS, _TOLERANCE = 200, 1e-7
# Vote pseudocounts (bad, good, abstain) for bad and good texts. They keep the classes identifiable
# when a corpus contains only one of them, and are negligible in a large corpus.
_PRIOR_VOTES = np.array([[2.0, 0.5, 1.5], [0.1, 2.0, 1.9]])
_STEPS_PER_SLICE, _RATE, _MOMENTUM = 25, 2.0, 0.9


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities (``rates``) by (class, labeller, vote)."""

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns and their counts.

        Texts with at least two bad votes are initialised as bad.
        """
        one_hot_votes = np.eye(3)[patterns]
        p_good = ((patterns == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(_MAX_ITERATIONS):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.tensordot(class_counts, one_hot_votes, 1) + _PRIOR_VOTES[:, None]
            )
            priors = (class_counts.sum(axis=1) + 1) / (counts.sum() + 2)
            model = cls(priors, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        log_ratios = np.log(self.rates[GOOD] / self.rates[BAD])
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        return _sigmoid(total_log_ratio + np.log(self.shares[GOOD] / self.shares[BAD]))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.shares[:, None, None] * self.rates[:, :, [BAD, GOOD]]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))


@dataclass(frozen=True)
class QualityModel:
    """The label model and the classifier ``weights`` (one per hashed feature, then the bias)."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(docs: DataFrame) -> QualityModel:
    """Fit the label model, then the classifier, on the full text of every document with words.

    Only vote pattern counts are collected, at most 3**n rows for n labelling functions. Each
    partition trains the classifier by gradient descent and the results are averaged, so the
    weights vary slightly with the partitioning. Duplicate rows are each counted.
    """

    def compute_votes(texts: pa.Array) -> list:
        text_features = TextFeatures(texts)
        return [[row.tobytes() for row in text_features.votes()], text_features.n_words]

    votes_df = map_texts(docs, compute_votes, "votes binary, n_words bigint", keep=[])
    counts = (
        votes_df.filter("n_words > 0")
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    patterns = ragged_bytes(counts["votes"].combine_chunks())[0].reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(patterns, counts["count"].to_numpy())

    def train_partition(weights: np.ndarray, batches: Batches) -> int:
        n_texts = 0
        for batch in slice_batches(batches, "text"):
            text_features = TextFeatures(batch["text"])
            _run_gradient_descent(
                weights, text_features, label_model.posterior(text_features.votes())
            )
            n_texts += np.count_nonzero(text_features.n_words)
        return n_texts

    texts_df = docs.select(sanitize_text().alias("text"))
    return QualityModel(
        label_model,
        train_and_average(texts_df, np.zeros(N_FEATURES + 1), train_partition),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score the quality of each document.

    Returns the ``keep`` columns, the classifier's ``score`` from 0 to 1, ``is_good`` (the score is
    at least ``min_score``), the label model's ``posterior`` and ``objections`` (the labelling
    functions that voted bad).

    Null texts and texts without words score 0. Rows are scored independently on their full text,
    so duplicate rows get identical results. Does not shuffle.
    """

    def score_batch(texts: pa.Array) -> list:
        text_features = TextFeatures(texts)
        votes = text_features.votes()
        has_words = text_features.n_words > 0
        score = (
            _predict(model.weights, text_features.features(), len(texts)) * has_words
        )
        objections = [list(compress(LABELLING_FUNCTIONS, row)) for row in votes == BAD]
        return [
            score,
            score >= min_score,
            model.labels.posterior(votes) * has_words,
            objections,
        ]

    added_schema = (
        "score double, is_good boolean, posterior double, objections array<string>"
    )
    return map_texts(docs, score_batch, added_schema, keep)


def _run_gradient_descent(
    weights: np.ndarray, text_features: TextFeatures, targets: np.ndarray
) -> None:
    """Minimise cross-entropy on one slice in place, using gradient descent with momentum."""
    rows, columns, values = features = text_features.features()
    velocity = np.zeros_like(weights)
    for _ in range(_STEPS_PER_SLICE):
        errors = _predict(weights, features, len(targets)) - targets
        errors *= (text_features.n_words > 0) * _RATE / len(targets)
        velocity *= _MOMENTUM
        velocity[:-1] += np.bincount(columns, errors[rows] * values, N_FEATURES)
        velocity[-1] += errors.sum()
        weights -= velocity


def _predict(weights: np.ndarray, features: tuple, n_texts: int) -> np.ndarray:
    rows, columns, values = features
    return _sigmoid(np.bincount(rows, weights[columns] * values, n_texts) + weights[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
