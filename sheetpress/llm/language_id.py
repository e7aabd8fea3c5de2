"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which are processed in both directions. The forward and
backward hidden states give per-byte language probabilities, which are averaged over the document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.llm.batches import (
    map_texts,
    lengths_to_offsets,
    ragged_bytes,
    offsets_to_row_indices,
    reduce_rows,
    sanitize_text,
)
from sheetpress.llm.gru import Gru
from sheetpress.llm.training import Adam, excerpt, deterministic_rand, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1_000

_LETTER = r"\p{L}"
_PAD_ID = 256
_TRAIN_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 1_024
_LEARNING_RATE = 0.03


class LanguageTagger:
    """A classifier with one GRU layer per direction and a softmax over ``languages``."""

    def __init__(
        self, languages: Sequence[str], hidden: int, rng: np.random.Generator
    ) -> None:
        self.languages = list(languages)
        shapes = (3, _PAD_ID + 1, hidden), (3, hidden, hidden)
        self.forward, self.backward = (
            Gru(*(np.empty(shape, np.float32) for shape in shapes)) for _ in range(2)
        )
        self.forward.randomise(rng)
        self.backward.randomise(rng)
        self.output = rng.normal(0, 0.1, (2, len(languages), hidden)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable arrays, in the same order as ``gradients``."""
        layers = self.forward, self.backward
        gru_weights = [
            array for layer in layers for array in (layer.inputs, layer.recurrent)
        ]
        return [*gru_weights, self.output, self.bias]

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte language probabilities with shape (languages, bytes, windows).

        ``windows`` has shape (bytes, windows).
        """
        return self._read(windows)[0].reshape(-1, *windows.shape)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, using each window's label for all of its bytes."""
        tapes = [], []
        d_logits, states = self._read(windows, *tapes)
        d_logits[np.tile(labels, len(windows)), np.arange(windows.size)] -= 1
        is_text = windows.ravel() != _PAD_ID
        d_logits *= is_text / is_text.sum()
        d_forward, d_backward = (d_logits.T @ self.output).reshape(
            2, *windows.shape, -1
        )
        return [
            *self.forward.gradients(windows, tapes[0], d_forward),
            *self.backward.gradients(windows[::-1], tapes[1], d_backward[::-1]),
            np.stack([d_logits @ layer_states for layer_states in states]),
            d_logits.sum(axis=1, keepdims=True),
        ]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean probability over all bytes."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, offsets = split_byte_windows(texts)
        pooled = reduce_rows(self._window_sums(windows), offsets)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[pooled.argmax(axis=1)]
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9)
        return np.where(has_letter, predictions, UNDETERMINED), scores * has_letter

    def stretches(self, texts: pa.Array) -> pa.Array:
        """Return each text's single-language spans as (start, length, language, score) structs."""
        if not self.languages:
            return pa.array([[]] * len(texts))
        masked_texts = pc.if_else(pc.match_substring_regex(texts, _LETTER), texts, "")
        windows, offsets = split_byte_windows(masked_texts)
        prob_sums = self._window_sums(windows)
        row_indices = offsets_to_row_indices(offsets)
        has_previous = np.diff(row_indices, prepend=-1) == 0
        smoothed = prob_sums.copy()
        smoothed[1:] += prob_sums[:-1] * has_previous[1:, None]
        smoothed[:-1] += prob_sums[1:] * has_previous[1:, None]
        lang_ids = smoothed.argmax(axis=1)

        starts = np.flatnonzero(~has_previous | (np.diff(lang_ids, prepend=-1) != 0))
        bounds = np.append(starts, len(windows))
        pooled = reduce_rows(prob_sums, bounds)
        is_char_start = (windows & 0xC0 != 0x80) & (windows != _PAD_ID)
        char_offsets = lengths_to_offsets(is_char_start.sum(axis=1))
        fields = {
            "start": char_offsets[starts] - char_offsets[offsets[row_indices[starts]]],
            "length": np.diff(char_offsets[bounds]),
            "lang_pred": pa.array(self.languages).take(lang_ids[starts]),
            "score": pooled[np.arange(len(starts)), lang_ids[starts]]
            / pooled.sum(axis=1),
        }
        spans = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)

    def _window_sums(self, windows: np.ndarray) -> np.ndarray:
        """Sum the per-byte probabilities in each window, giving shape (windows, languages)."""
        sums = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            byte_ids = np.ascontiguousarray(windows[batch].T)
            sums[batch] = (
                (self.label_positions(byte_ids) * (byte_ids != _PAD_ID)).sum(axis=1).T
            )
        return sums

    def _read(
        self,
        windows: np.ndarray,
        tape: list | None = None,
        backward_tape: list | None = None,
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        forward = self.forward.run(windows, tape=tape)
        backward = self.backward.run(windows[::-1], tape=backward_tape)[::-1]
        states = [
            layer_states.reshape(windows.size, -1)
            for layer_states in (forward, backward)
        ]
        logits = self.output[0] @ states[0].T + self.output[1] @ states[1].T + self.bias
        return softmax(logits), states


def train_tagger(
    labelled_df: DataFrame,
    max_windows: int = 32_768,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns using backpropagation through time.

    Samples at most ``max_windows`` windows at random offsets, roughly balanced across languages.
    Sampling is hash-based, so the model does not depend on partitioning. Unlabelled rows and
    windows without letters are skipped; if none remain, the tagger has no languages. Increase
    ``hidden`` and ``steps`` for more than a handful of languages.
    """
    sample = _sample_windows(labelled_df, max_windows)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    tagger = LanguageTagger(languages, hidden, rng)
    if len(languages) > 1:
        windows, _ = split_byte_windows(sample["window"].combine_chunks())
        optimiser = Adam(tagger.weights)
        for step in range(steps):
            batch_indices = rng.integers(len(windows), size=_TRAIN_BATCH_SIZE)
            gradients = tagger.gradients(
                windows[batch_indices].T, labels[batch_indices]
            )
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return tagger


def identify_languages(
    docs: DataFrame, tagger: LanguageTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred`` and its probability ``score`` for each row.

    The prediction uses only the text, which is never truncated. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the tagger has no languages. Ties are
    broken by language name. Duplicate rows are preserved, and empty input gives empty output.
    """
    return map_texts(docs, tagger.identify, "lang_pred string, score double", keep)


def detect_language_spans(
    docs: DataFrame, tagger: LanguageTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``stretches``, an array of language spans, for each row.

    Each span has a zero-based ``start`` and a ``length`` in code points, ``lang_pred`` and
    ``score``. Together the spans cover the whole text. Each window is smoothed with its two
    neighbours, so one or two foreign words do not start a new span, and boundaries are accurate to
    about one window.

    Texts that ``identify_languages`` leaves undetermined have no spans. Ties and duplicate rows
    are handled as in that function.
    """
    schema = "stretches array<struct<start bigint, length bigint, lang_pred string, score double>>"
    return map_texts(docs, lambda texts: [tagger.stretches(texts)], schema, keep)


def split_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size byte windows and per-text offsets, padding each text's last window."""
    data, bounds = ragged_bytes(texts)
    offsets = lengths_to_offsets(-(-np.diff(bounds) // WINDOW_BYTES))
    byte_ids = np.full(offsets[-1] * WINDOW_BYTES, _PAD_ID, np.int16)
    for start, end, target in zip(bounds, bounds[1:], offsets * WINDOW_BYTES):
        byte_ids[target : target + end - start] = data[start:end]
    return byte_ids.reshape(-1, WINDOW_BYTES), offsets


def _sample_windows(labelled_df: DataFrame, max_windows: int) -> pa.Table:
    df = labelled_df.select("doc_id", "lang", sanitize_text().alias("text"))
    counts = (
        df.filter("lang IS NOT NULL").groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    if not counts:
        return pa.table({"lang": pa.array([], pa.string())})
    rates = F.create_map(
        *[
            F.lit(item)
            for lang, n in counts
            for item in (lang, max_windows / len(counts) / n)
        ]
    )
    n_draws = (
        F.try_element_at(rates, "lang") + deterministic_rand("doc_id", "text")
    ).cast("int")
    sampled_windows = F.transform(
        F.sequence(F.lit(1), "n_draws"),
        lambda i: excerpt(
            F.col("bytes"),
            WINDOW_BYTES,
            deterministic_rand("doc_id", F.length("bytes"), i),
        ),
    )
    return (
        df.withColumns({"n_draws": n_draws, "bytes": F.col("text").cast("binary")})
        .filter("n_draws > 0")
        .select("lang", F.explode(sampled_windows).alias("window"))
        .filter(F.col("window").cast("string").rlike(_LETTER))
        .orderBy(F.xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )
