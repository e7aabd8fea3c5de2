"""Length-limited canonical Huffman codes, packed in independently decodable blocks."""

from __future__ import annotations

import numpy as np

# A code plus a bit offset of up to seven must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24

_BLOCKS_PER_BATCH = 128


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_bits``, or 0 for an unused id.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, lower
    ids get the longer codes. If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < len(leaves))
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._shares = 1 << (self._width - lengths[self._in_order].astype(np.int64))
        table_offsets = (np.cumsum(self._shares) - self._shares).astype(np.uint64)
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._in_order] = table_offsets << np.uint64(
            64 - self._width
        )

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Return the packed codes (MSB first) and the starting bit offset of each block."""
        words = np.zeros(len(ids) * self._width // 32 + 2, np.uint32)
        block_offsets = [np.zeros(0, np.uint64)]
        n_bits = 0
        for offset in range(0, len(ids), block_tokens * _BLOCKS_PER_BATCH):
            batch = ids[offset : offset + block_tokens * _BLOCKS_PER_BATCH].astype(
                np.intp
            )
            lengths = self.lengths[batch]
            if not lengths.all():
                raise ValueError("an id has no code")
            ends = np.cumsum(lengths, dtype=np.uint64) + np.uint64(n_bits)
            starts = ends - lengths
            word_idx = starts >> np.uint64(5)
            run_starts = np.flatnonzero(np.append(True, word_idx[1:] != word_idx[:-1]))
            # A code spans at most two consecutive 32-bit words.
            shifted = self._left_aligned[batch] >> (starts & np.uint64(31))
            word_pairs = np.bitwise_or.reduceat(shifted, run_starts)
            targets = word_idx[run_starts]
            words[targets] |= (word_pairs >> np.uint64(32)).astype(np.uint32)
            words[targets + np.uint64(1)] |= word_pairs.astype(np.uint32)
            block_offsets.append(starts[::block_tokens].copy())
            n_bits = int(ends[-1])
        return words[: -(-n_bits // 32)].astype(">u4").tobytes(), np.concatenate(
            block_offsets
        )

    def decode(
        self, packed: bytes, block_offsets: np.ndarray, block_tokens: int
    ) -> np.ndarray:
        """Decode any selection of blocks, given by bit offset, into ids (blocks, ``block_tokens``).

        Decoding is vectorised across blocks, with one table lookup per id. Values after the last
        id of a partial block are undefined.
        """
        entries = (self._in_order << 8 | self.lengths[self._in_order]).astype(np.uint32)
        table = np.repeat(entries, self._shares)
        sliding_view = np.ndarray(
            len(packed) + 1, ">u4", bytes(packed) + bytes(4), strides=1
        )
        windows = sliding_view.astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        ids = np.empty((block_tokens, len(block_offsets)), np.uint32)
        for step_entries in ids:
            bits = windows.take(positions >> 3, mode="clip") << (positions & 7).astype(
                np.uint32
            )
            table.take(bits >> (32 - self._width), mode="clip", out=step_entries)
            positions += step_entries & 0xFF
        ids >>= 8
        return ids.T
