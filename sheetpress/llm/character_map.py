"""Apply SentencePiece normalization rules, such as NFKC, as a byte-level transducer.

The model stores the rules in a double-array trie (Aoe, 1989), where the transition from a state on
a byte is in slot ``state ^ byte``. A final state points to the replacement to emit before restarting
at the root. The longest match wins at each position, and unmatched bytes are copied unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheetpress.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    ragged_bytes,
    slice_batches,
)

# Bit fields of a 32-bit trie slot, as defined by the model format.
_LABEL = 0x8000_00FF
_IS_FINAL = 0x100
_IS_FAR = 0x200
_VALUE = 0x7FFF_FFFF
_STEP_SHIFT, _FAR_SHIFT = 10, 8


class CharacterMap:
    """Normalization rules parsed from ``table``: trie size, trie, NUL-terminated replacements."""

    def __init__(self, table: bytes) -> None:
        trie_size = int.from_bytes(table[:4], "little")
        if not 0 < trie_size < len(table) - 4 or trie_size % 4:
            raise ValueError("the model maps characters by a damaged table")
        self._slots = slots = np.frombuffer(table, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        offsets = slots >> _STEP_SHIFT << np.where(slots & _IS_FAR, _FAR_SHIFT, 0)
        self._targets = np.arange(len(slots)) ^ offsets
        self._replacements = table[4 + trie_size :]

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to each text from left to right. Requires at least one text."""
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [self._rewrite_slice(batch["text"]) for batch in batches]
        )

    def _rewrite_slice(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged_bytes(texts)
        match_lengths, replacement_offsets = self._longest_rules(data, offsets)
        raw = data.tobytes()
        chunks = []
        length_deltas = np.zeros(len(data), np.int32)
        cursor = 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= cursor:
                offset = replacement_offsets[start]
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                chunks += raw[cursor:start], replacement
                length_deltas[start], cursor = (
                    len(replacement) - match_lengths[start],
                    start + match_lengths[start],
                )
        rewritten = np.frombuffer(b"".join([*chunks, raw[cursor:]]), np.uint8)
        return to_binary_array(
            rewritten, offsets + lengths_to_offsets(length_deltas)[offsets]
        ).cast(pa.string())

    def _longest_rules(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length and replacement offset of the longest match starting at each byte.

        Trie traversal is vectorized over all start positions; most terminate immediately.
        """
        match_lengths, replacement_offsets = matches = np.zeros(
            (2, len(data)), np.int32
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(data))
        states = np.full(len(data), self._targets[0])
        depth = 0
        while len(starts):
            symbols = data[starts + depth]
            arcs = states ^ symbols
            has_arc = self._slots[arcs] & _LABEL == symbols
            starts = starts[has_arc]
            arcs = arcs[has_arc]
            depth = depth + 1
            states = self._targets[arcs]
            is_final = self._slots[arcs] & _IS_FINAL != 0
            match_lengths[starts[is_final]] = depth
            replacement_offsets[starts[is_final]] = (
                self._slots[states[is_final]] & _VALUE
            )
            is_active = ~is_boundary[starts + depth]
            starts = starts[is_active]
            states = states[is_active]
        return matches
