"""Tests for language model normalization, context learning and token counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sheetpress.llm import queries
from sheetpress.llm.batches import lengths_to_offsets
from sheetpress.llm.language_model import score_documents, train_language_model
from sheetpress.llm.word_network import CLASS_SIZE, END_UNIT, N_UNITS, WordNetwork
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_words,
    random_words,
)
from tests.support.tables import assert_rows_equal, read_stored_rows

END_TOKEN = None


@pytest.fixture
def network():
    rng = np.random.default_rng(5)
    n_weights = len(WordNetwork.from_masses(np.ones(N_UNITS), 4, rng).weights)
    return WordNetwork(rng.normal(0, 0.5, n_weights), 4)


def reference_log10(network, units):
    """Compute the log10 likelihood with the standard GRU equations, one unit at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(network.hidden), 0.0
    for prev_unit, unit in zip([END_UNIT, *units], units):
        inputs = network.layer.inputs[:, prev_unit]
        recurrent = state @ network.layer.recurrent
        reset, update = 1 / (1 + np.exp(-2 * (inputs[:2] + recurrent[:2])))
        state = update * state + (1 - update) * np.tanh(
            inputs[2] + reset * recurrent[2]
        )
        class_id, member_index = divmod(unit, CLASS_SIZE)
        total += log_softmax(network.class_output @ state + network.class_bias[:, 0])[
            class_id
        ]
        unit_logits = (
            network.unit_output[class_id] @ state + network.unit_bias[class_id, :, 0]
        )
        total += log_softmax(unit_logits)[member_index]
    return total / math.log(10)


def reference_unigram_scores(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), END_TOKEN]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lower_words(text), END_TOKEN]]
        base_score = math.fsum(math.log10((n + 1) / total) for n in token_counts)
        yield doc_id, len(token_counts), np.count_nonzero(
            token_counts
        ).item(), counts.total(), base_score


def test_packed_and_windowed_scoring_matches_per_document_reference(network):
    rng = np.random.default_rng(6)
    sequences = [
        [*rng.integers(1, N_UNITS, n), END_UNIT]
        for n in (0, 3, 9_000, 40, 0, 5_000, 4_500)
    ]
    actual = network.log10_likelihoods(
        np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log10(network, seq) for seq in sequences], rel=1e-6
    )


def test_backpropagation_matches_finite_differences(network):
    streams = [[[5, 700, END_UNIT], [5, END_UNIT]], [[1_500, 5, 5, 49, END_UNIT]]]
    targets = np.array([np.concatenate(stream) for stream in streams]).T
    gradient, _ = network.gradient(np.roll(targets, 1, axis=0), targets, None)

    def loss(weights):
        perturbed = WordNetwork(weights, network.hidden)
        return (
            -sum(
                reference_log10(perturbed, seq) for stream in streams for seq in stream
            )
            * math.log(10)
            / 10
        )

    for step in np.random.default_rng(7).normal(0, 1e-6, (5, len(gradient))):
        central_diff = (loss(network.weights + step) - loss(network.weights - step)) / 2
        assert gradient @ step == pytest.approx(central_diff, rel=1e-5)


def test_head_and_tail_token_counts_are_exact(spark):
    rng = random.Random(8)
    texts = [
        " ".join(random_words(rng, 30, 2 ** rng.randrange(12))) for _ in range(200)
    ]
    texts = ODD_TEXTS + texts + ["x" * 100_000, "long text " * 15_000]
    rows = [*enumerate(texts), (None, "w1 unseen"), (4, "a")]
    model = train_language_model(make_documents_df(spark, rows[:150]), head_tokens=40)
    scored_df = score_documents(make_documents_df(spark, rows), model)

    assert 10 < len(model.head.tokens) <= 41 < model.n_distinct
    assert_rows_equal(
        scored_df.drop("score"), reference_unigram_scores(texts[:150], rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    # Each unit's mass equals the sum over its words, plus one unseen word if the unit is shared.
    assert model.head.masses.sum() == model.n_tokens + model.n_distinct + 251


def test_hidden_state_captures_context_beyond_previous_word(spark):
    rng = random.Random(9)
    texts = [f"open{i} a b c close{i}" for i in rng.choices(range(2), k=40_000)]
    model = train_language_model(
        make_documents_df(spark, enumerate(texts * 4), partitions=1)
    )
    eval_texts = ["open0 a b c close0", "open0 a b c close1"]
    actual = collect_by_id(
        score_documents(make_documents_df(spark, enumerate(eval_texts)), model)
    )

    assert actual[0]["score"] > actual[1]["score"] + 0.5
    assert actual[0]["base_score"] < actual[0]["score"] <= math.log10(0.55)


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    rows = [(1, "never seen"), (2, None)]

    assert_rows_equal(score_documents(make_documents_df(spark, []), model), [])
    assert_rows_equal(
        score_documents(make_documents_df(spark, rows), model).drop("score"),
        reference_unigram_scores([], rows),
    )


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    held_out_ids = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 7 == 2}
    scored_df = queries.language_model_scores(spark, sample_dir)
    held_out_rows = list(collect_by_id(scored_df.filter("held_out")).values())

    train_texts = [text for i, text in rows if i not in held_out_ids]
    assert_rows_equal(
        scored_df.drop("held_out", "score"), reference_unigram_scores(train_texts, rows)
    )
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert np.mean([row["score"] > row["base_score"] for row in held_out_rows]) > 0.95
