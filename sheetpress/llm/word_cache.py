"""Cache the token ids of words so that a worker does not re-encode them for each slice."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetpress.llm.batches import lengths_to_offsets, take_rows

# Exponential decay applied to the usage counts once per slice.
_DECAY_FACTOR = 0.9
_BYTES_PER_ENTRY = 16


class WordCache:
    """A cache around ``encode``, which maps distinct words to a ragged array of token ids.

    Retains the most frequently and recently used words, up to ``max_bytes``. Results match
    ``encode`` regardless of the cache contents, so losing a worker only affects performance.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        max_bytes: int = 2**25,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)
        self._encoded = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache_indices = self._entries(words)
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))

        (old_ids, old_offsets), (ids, offsets) = self._encoded, self._encode(new_words)
        encoded = np.append(old_ids, ids), np.append(
            old_offsets, offsets[1:] + len(old_ids)
        )
        usage_counts = np.pad(self._uses * _DECAY_FACTOR, (0, len(new_words)))
        usage_counts[cache_indices] += 1
        self._keep_most_used(
            pa.concat_arrays([self._words, new_words]), usage_counts, encoded
        )
        return take_rows(*encoded, cache_indices)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, or -1 for a cache miss."""
        # Arrow hashes the second array. Hashing all cached words would take more memory than the cache.
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        return cache_indices

    def _keep_most_used(
        self, words: pa.Array, usage_counts: np.ndarray, encoded: tuple
    ) -> None:
        ids, offsets = encoded
        sizes = pc.binary_length(words).to_numpy() + np.diff(offsets) * ids.itemsize
        sizes += _BYTES_PER_ENTRY
        if sizes.sum() > self._max_bytes:
            order = np.argsort(-usage_counts / sizes)
            keep_mask = np.empty(len(words), bool)
            lengths = np.diff(offsets)
            keep_mask[order] = np.cumsum(sizes[order]) <= self._max_bytes
            words = words.filter(keep_mask)
            usage_counts = usage_counts[keep_mask]
            encoded = ids[np.repeat(keep_mask, lengths)], lengths_to_offsets(
                lengths[keep_mask]
            )
        self._words, self._uses, self._encoded = words, usage_counts, encoded
