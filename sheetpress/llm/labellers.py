"""Heuristic labelling functions that vote good, bad or abstain, and hashed text features."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetpress.llm.batches import ragged_bytes, offsets_to_row_indices, reduce_rows
from sheetpress.llm.words import WHITE_SPACE, mix_hashes, split_words

BAD, GOOD, ABSTAIN = range(3)
N_FEATURES = 2**16

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by this are from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au pas avec
    el y los del se las por con no una su para es al lo
""".split()

# Common English insults.
INSULTS = "clown disgusting idiot imbecile loser moron pathetic scum stupid trash worthless".split()

_LOWER, _UPPER, _DIGIT, _SPACE = b"aA0 "


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad if its metric is outside ``tolerable``, and good if it is within ``ideal``."""

    tolerable: tuple[float, float]
    ideal: tuple[float, float] = (math.inf, math.inf)

    def vote(self, metric: np.ndarray) -> np.ndarray:
        """Return one vote per text."""
        is_bad = (metric < self.tolerable[0]) | (metric > self.tolerable[1])
        is_good = (metric >= self.ideal[0]) & (metric <= self.ideal[1])
        return np.select([is_bad, is_good], [BAD, GOOD], ABSTAIN)


# Labelling functions keyed by metric name. They overlap on purpose: the label model estimates
# each one's accuracy from their agreements and disagreements.
LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction((0, 0.09), (0, 0.05)),
    "letters": LabellingFunction((0.7, 1)),
    "capitals": LabellingFunction((0, 0.12)),
    "function_words": LabellingFunction((0.08, 0.7), (0.15, 0.6)),
    "plain_words": LabellingFunction((0.5, 1), (0.6, 1)),
    "sentence_ends": LabellingFunction((0.01, 0.4), (0.03, 0.25)),
    "distinct_words": LabellingFunction((0.6, 1), (0.8, 1)),
    "commonest_word": LabellingFunction((0, 0.2)),
    "stutter": LabellingFunction((0, 0.15)),
    "length": LabellingFunction((5, math.inf)),
    "insults": LabellingFunction((0, 1)),
}


class TextFeatures:
    """Computes labelling function metrics and scorer features for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = words = split_words(texts, WHITE_SPACE)
        self.n_words = np.diff(words.offsets)
        self._rows = offsets_to_row_indices(words.offsets)
        char_classes, offsets = _to_char_classes(words.distinct)
        self._initial = char_classes[offsets[:-1]]
        self._final = char_classes[offsets[1:] - 1]
        self._follows = np.diff(self._rows, prepend=-1) == 0
        self._is_echo = self._follows & (np.diff(words.index, prepend=-1) == 0)

    def votes(self) -> np.ndarray:
        """Return the vote matrix with shape (texts, labelling functions)."""
        metrics = self._byte_measures() | self._word_measures()
        votes = [
            labeller.vote(metrics[name])
            for name, labeller in LABELLING_FUNCTIONS.items()
        ]
        return np.column_stack(votes).astype(np.uint8)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return square-rooted relative frequencies as a sparse COO matrix (rows, columns, values).

        Each word is hashed once by its text and once by its shape: its first and last character
        classes, the previous word's last character class, and whether it repeats the previous word.
        """
        index = self._words.index
        final = self._final[index]
        shape_parts = [
            self._initial[index],
            final,
            np.roll(final, 1) * self._follows,
            self._is_echo,
        ]
        word_shapes = (
            np.column_stack(shape_parts).view(np.uint32).ravel().astype(np.uint64)
        )
        hashes = np.concatenate([self._words.hashes(), mix_hashes(word_shapes)])
        columns = (hashes & np.uint64(N_FEATURES - 1)).astype(np.int64)
        flat_idx, counts = np.unique(
            np.tile(self._rows, 2) * N_FEATURES + columns, return_counts=True
        )
        rows, columns = np.divmod(flat_idx, N_FEATURES)
        return rows, columns, np.sqrt(counts / self.n_words[rows])

    def _byte_measures(self) -> dict[str, np.ndarray]:
        classes, offsets = _to_char_classes(self._texts)
        lower, upper, digits, spaces = (
            reduce_rows(classes == kind, offsets)
            for kind in (_LOWER, _UPPER, _DIGIT, _SPACE)
        )
        n_bytes = np.maximum(np.diff(offsets), 1)
        return {
            "symbols": 1 - (lower + upper + digits + spaces) / n_bytes,
            "letters": (lower + upper) / n_bytes,
            "capitals": upper / np.maximum(lower + upper, 1),
        }

    def _word_measures(self) -> dict[str, np.ndarray]:
        words = self._words
        n_words = np.maximum(self.n_words, 1)
        normalised = pc.ascii_rtrim(
            pc.ascii_lower(words.distinct.cast(pa.string())), ".,"
        )

        def count(vocab_mask: np.ndarray) -> np.ndarray:
            return reduce_rows(vocab_mask[words.index], words.offsets)

        def is_in(word_list: list[str]) -> np.ndarray:
            return pc.is_in(normalised, pa.array(word_list)).to_numpy(
                zero_copy_only=False
            )

        row_word_keys, term_counts = np.unique(
            self._rows << 32 | words.index, return_counts=True
        )
        row_offsets = np.searchsorted(
            row_word_keys >> 32, np.arange(len(words.offsets))
        )
        return {
            "function_words": count(is_in(FUNCTION_WORDS)) / n_words,
            "plain_words": count((self._initial == _LOWER) & (self._final == _LOWER))
            / n_words,
            "sentence_ends": count(np.isin(self._final, list(b".!?"))) / n_words,
            # Vocabulary grows as a power of length (Heaps' law), so the exponent suits any length.
            "distinct_words": np.log1p(np.diff(row_offsets)) / np.log1p(n_words),
            "commonest_word": reduce_rows(term_counts - 1, row_offsets, np.maximum)
            / n_words,
            "stutter": reduce_rows(self._is_echo, words.offsets) / n_words,
            "length": self.n_words,
            "insults": count(is_in(INSULTS)),
        }


def _to_char_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of each byte, and the offsets of the texts.

    Each ASCII symbol is its own class. Non-ASCII bytes count as lowercase.
    """
    table = bytearray(range(128)) + bytes([_LOWER]) * 128
    char_sets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    )
    for kind, characters in zip((_LOWER, _UPPER, _DIGIT, _SPACE), char_sets):
        for byte in characters.encode():
            table[byte] = kind
    data, offsets = ragged_bytes(texts)
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets
