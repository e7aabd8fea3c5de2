"""Split batches of text into words so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from sheetpress.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    ragged_bytes,
    release_freed_memory,
    slice_batches,
    take_rows,
)

# Two alternative sets of word separator bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Larger slices give ``encode_by_words`` more repeated words to deduplicate.
ENCODING_SLICE_BYTES = 2**25

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: a ragged array (``index``, ``offsets``) indexing ``distinct``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return self.distinct_hashes()[self.index]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into words, defined as maximal runs of bytes not in ``separators``."""
    data, text_offsets = ragged_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    mid_word = np.zeros(len(raw) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    encoded = to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that combined hashes are order-sensitive."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each n-gram of ``ngram_size`` values, indexed by start position."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        combined = mix_hashes(combined) + hashes[offset : offset + n_ngrams]
    return combined


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or ``len(sorted_values)`` if absent."""
    indices = np.searchsorted(sorted_values, queries)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != queries] = len(
            sorted_values
        )
    return indices


def encode_by_words(
    texts: pa.Array,
    can_split: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more texts as a ragged array of token ids, encoding each distinct word once.

    ``can_split`` returns, for each byte boundary, whether the tokenizer treats its two sides
    independently; it may look two bytes ahead. ``encode`` maps the words between those boundaries
    to a ragged array of ids.
    """
    chunks, word_offsets_by_chunk = _split_and_index_words(texts, can_split)
    release_freed_memory()
    encoded = encode(chunks[0].dictionary)
    release_freed_memory()
    ids, lengths = [], []
    for chunk, word_offsets in zip(chunks, word_offsets_by_chunk, strict=True):
        chunk_ids, token_offsets = take_rows(*encoded, chunk.indices.to_numpy())
        ids.append(chunk_ids)
        lengths.append(np.diff(token_offsets[word_offsets]))
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _split_and_index_words(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> tuple[list[pa.DictionaryArray], list[np.ndarray]]:
    """Return each chunk's words, encoded with a shared dictionary, and its texts' word offsets."""
    chunks, word_offsets_by_chunk = [], []
    for batch in slice_batches([pa.record_batch({"text": texts})], "text"):
        data, text_offsets = ragged_bytes(batch["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split(data)
        # Never split before a text's last byte: the lookahead may have read into the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks.append(to_binary_array(data, boundaries).dictionary_encode())
        word_offsets_by_chunk.append(np.searchsorted(boundaries, text_offsets))
    return pa.chunked_array(chunks).unify_dictionaries().chunks, word_offsets_by_chunk
