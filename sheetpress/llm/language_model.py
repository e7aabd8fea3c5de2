"""Score whole documents with a GRU language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The network
predicts word classes (*units*): the most frequent tokens each have a dedicated unit, and all other
words are bucketed into shared units by their first two bytes. Within a unit, word probabilities use
add-one smoothing, with one pseudocount reserved for unseen words. The vocabulary is therefore open
and grows with the corpus.

Counts are stored in a table keyed by 64-bit token hash. A bounded set of the most frequent tokens
(the head) is broadcast, which keeps hot keys out of the join that looks up the rest (the tail).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.llm.batches import (
    get_passthrough_columns,
    map_texts,
    named,
    lengths_to_offsets,
    ragged_bytes,
    reduce_rows,
    slice_batches,
    sanitize_text,
)
from sheetpress.llm.counting import select_most_frequent
from sheetpress.llm.training import Adam, excerpt, deterministic_rand, train_and_average
from sheetpress.llm.word_network import END_UNIT, N_UNITS, WordNetwork
from sheetpress.llm.words import WHITE_SPACE, find_sorted, split_words
from sheetpress.storage import stage_as_parquet
from sheetpress.tasks import Batches

MAX_VOCAB_SIZE = 2**18

_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_END_TOKEN = 0
_N_GROUPS = 251
_N_DEDICATED_UNITS = N_UNITS - _N_GROUPS
_BATCH_BYTES = 2**24

_WARM_UP_EXCERPTS, _WARM_UP_CHARS = 4_000, 1_000
_WARM_UP_STEPS = 300
_WARM_UP_PASSES = 2
_WARM_UP_LANES = 64
_WARM_UP_RATE = 0.01
_LANES, _RATE = 256, 0.003


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``tokens``, sorted by hash, with their ``counts`` and ``units``.

    A unit's mass is the sum of the add-one smoothed counts of its words, including tail words.
    """

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    masses: np.ndarray

    def read(self, texts: pa.Array) -> pa.Table:
        """Encode each text as its ``units`` and their summed ``log_mass``, the ``log_count`` and
        ``n_known`` totals for its head tokens, and its remaining tokens in ``tail``."""
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.Table.from_batches(
            self._read_slice(batch["text"]) for batch in batches
        )

    def _read_slice(self, texts: pa.Array) -> pa.RecordBatch:
        tokens, groups, index, offsets = _tokenise(texts)
        pos = find_sorted(self.tokens, tokens)
        in_head = pos < len(self.tokens)
        units = np.where(
            in_head, self.units.take(pos, mode="clip"), _N_DEDICATED_UNITS + groups
        )
        counts = self.counts.take(pos, mode="clip") * in_head
        in_tail = ~in_head[index]
        tail_offsets = lengths_to_offsets(reduce_rows(in_tail, offsets))
        return pa.record_batch(
            {
                "units": pa.ListArray.from_arrays(
                    offsets, units.astype(np.int16)[index]
                ),
                "log_mass": reduce_rows(np.log10(self.masses[units])[index], offsets),
                "log_count": reduce_rows(np.log10(counts + 1)[index], offsets),
                "n_known": reduce_rows((counts > 0)[index], offsets),
                "tail": pa.ListArray.from_arrays(tail_offsets, tokens[index[in_tail]]),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Token ``counts`` (``token``, ``n``), corpus totals, head vocabulary and network weights."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: Vocabulary
    weights: np.ndarray
    hidden: int


def train_language_model(
    docs: DataFrame, hidden: int = 16, head_tokens: int = MAX_VOCAB_SIZE, seed: int = 0
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network on the full corpus.

    Each partition runs truncated backpropagation on its own documents, and the weights are then
    averaged. Averaging is only valid when the networks' hidden representations are aligned, so all
    partitions start from one short warm-up on a few thousand excerpts. Unlike the counts, the
    weights vary slightly with partitioning. Null texts are treated as empty, and rows are not
    deduplicated.
    """
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    counts_df = stage_as_parquet(
        texts_df.select("text")
        .mapInArrow(_count_tokens, "token bigint, group smallint, n bigint")
        .groupBy("token")
        .agg(F.min("group").alias("group"), F.sum("n").alias("n"))
    )
    totals = counts_df.groupBy("group").agg(F.sum("n"), F.count("*")).collect()
    vocab = _build_vocabulary(counts_df, totals, head_tokens)
    network = WordNetwork.from_masses(vocab.masses, hidden, np.random.default_rng(seed))
    _warm_up(network, texts_df, vocab)

    def train_partition(weights: np.ndarray, batches: Batches) -> int:
        local_network = WordNetwork(weights, hidden)
        optimiser = Adam([weights])
        n_units = 0
        for batch in slice_batches(batches, "text", limit=_BATCH_BYTES):
            units = pc.list_flatten(vocab.read(batch["text"])["units"]).to_numpy()
            for gradient in local_network.window_gradients(units, _LANES):
                optimiser.step([gradient], _RATE)
            n_units += len(units)
        return n_units

    weights = train_and_average(
        texts_df.select("text"), network.weights, train_partition
    )
    n_tokens = sum(row[1] for row in totals)
    n_distinct = sum(row[2] for row in totals)
    return LanguageModel(counts_df, n_tokens, n_distinct, vocab, weights, hidden)


def score_documents(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row, returning the ``keep`` columns, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is its
    log10 probability under a unigram model with add-one smoothing. A null or empty text is scored
    as a single end token. Duplicate rows and ids are scored separately. A model trained on an empty
    corpus gives base scores of 0.
    """
    vocab = model.head
    weights = model.weights
    hidden = model.hidden

    def score_batch(texts: pa.Array) -> list:
        batch = vocab.read(texts).combine_chunks().to_batches()[0]
        units = batch["units"].values.to_numpy()
        offsets = batch["units"].offsets.to_numpy()
        unit_log_probs = WordNetwork(weights, hidden).log10_likelihoods(units, offsets)
        per_mass = unit_log_probs - batch["log_mass"].to_numpy()
        return [
            np.diff(offsets),
            batch["n_known"],
            batch["log_count"],
            per_mass,
            batch["tail"],
        ]

    aliases = {
        f"kept_{i}": name
        for i, name in enumerate(get_passthrough_columns(keep, _RESULT_COLUMNS))
    }
    texts_df = docs.select(
        "text", *[named(name).alias(alias) for alias, name in aliases.items()]
    )
    schema = "n_tokens bigint, n_known bigint, log_count double, per_mass double, tail array<bigint>"
    scored_df = map_texts(
        texts_df, score_batch, schema, list(aliases), limit=_BATCH_BYTES
    )
    staged_df = stage_as_parquet(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    tail_stats_df = (
        staged_df.selectExpr("row", "explode(tail) AS token")
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS tail_known"),
            F.expr("sum(log10(n + 1)) AS tail_log_count"),
        )
    )
    log_count = F.expr("log_count + nvl(tail_log_count, 0)")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return staged_df.join(tail_stats_df, "row", "left").select(
        *[F.col(alias).alias(name) for alias, name in aliases.items()],
        "n_tokens",
        F.expr("n_known + nvl(tail_known, 0) AS n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        (log_count - F.col("n_tokens") * log_total).alias("base_score"),
        (log_count + F.col("per_mass")).alias("score"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct token hashes, their prefix groups, indices into both and per-text offsets."""
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    data, bounds = ragged_bytes(words.distinct)
    first = data[bounds[:-1]]
    second = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
    groups = np.append((first.astype(np.int32) * 31 + second) % _N_GROUPS, 0).astype(
        np.int16
    )
    tokens = np.append(words.distinct_hashes().view(np.int64), _END_TOKEN)
    index = np.insert(words.index, words.offsets[1:], len(words.distinct))
    return tokens, groups, index, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        tables = []
        for chunk in slice_batches([batch], "text"):
            tokens, groups, index, _ = _tokenise(chunk["text"])
            tables.append(
                pa.table({"token": tokens, "group": groups, "n": np.bincount(index)})
            )
        by_token = pa.concat_tables(tables).group_by(
            ["token", "group"], use_threads=False
        )
        yield from by_token.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _build_vocabulary(
    counts_df: DataFrame, totals: Sequence[tuple], limit: int
) -> Vocabulary:
    """Build the head vocabulary from token counts and per-group ``totals``.

    Dedicated unit ids are assigned by rank: the end token first, then words by descending count.
    """
    is_end = F.col("token") == _END_TOKEN
    n_end_tokens = counts_df.filter(is_end).agg(F.sum("n")).first()[0] or 0
    top_words = select_most_frequent(counts_df.filter(~is_end), limit).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("token", "ascending")])
    tokens, groups, counts = (
        np.append(end_value, top_words[name].to_numpy())
        for name, end_value in (
            ("token", _END_TOKEN),
            ("group", 0),
            ("n", n_end_tokens),
        )
    )
    rank = np.arange(len(tokens))
    is_dedicated = rank < _N_DEDICATED_UNITS

    masses = np.zeros(N_UNITS, np.int64)
    masses[rank[is_dedicated]] = counts[is_dedicated] + 1
    masses[_N_DEDICATED_UNITS:] = 1
    for group, n_tokens, n_distinct in totals:
        masses[_N_DEDICATED_UNITS + group] += n_tokens + n_distinct
    double_counted = is_dedicated & (counts > 0)
    np.subtract.at(
        masses, _N_DEDICATED_UNITS + groups[double_counted], counts[double_counted] + 1
    )
    units = np.where(is_dedicated, rank, _N_DEDICATED_UNITS + groups)
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], counts[order], units[order], masses)


def _warm_up(network: WordNetwork, texts_df: DataFrame, vocab: Vocabulary) -> None:
    n_documents = max(int(vocab.masses[END_UNIT]) - 1, 1)
    sample = (
        texts_df.filter(
            deterministic_rand("doc_id", "text") < _WARM_UP_EXCERPTS / n_documents
        )
        .select(
            excerpt(F.col("text"), _WARM_UP_CHARS, deterministic_rand("doc_id")).alias(
                "text"
            )
        )
        .orderBy(F.xxhash64("text"))
        .limit(_WARM_UP_EXCERPTS)
        .toArrow()
    )
    if not len(sample):
        return
    units = pc.list_flatten(
        vocab.read(sample["text"].combine_chunks())["units"]
    ).to_numpy()
    epochs = map(
        network.window_gradients, repeat(units, _WARM_UP_PASSES), repeat(_WARM_UP_LANES)
    )
    optimiser = Adam([network.weights])
    for gradient in islice(chain.from_iterable(epochs), _WARM_UP_STEPS):
        optimiser.step([gradient], _WARM_UP_RATE)
