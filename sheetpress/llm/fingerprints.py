"""Fingerprint texts with prefix polynomial hashes (Karp and Rabin, 1987).

For each of three primes, entry i of a prefix array is the sum of the first i code points, each
multiplied by a power of a base. The difference of two entries gives the hash of the span between
them, so any two spans can be compared in constant time, and a binary search finds their longest
common extension.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.llm.batches import (
    map_texts,
    named,
    lengths_to_offsets,
    ragged_bytes,
    offsets_to_row_indices,
)

# The three largest primes below 2^32, so products of residues fit in 64 bits, and a base for each.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_STRIDE = 2**14


def fingerprint_texts(
    docs: DataFrame, compare_cols: Sequence[str] = (), keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, ``n_chars`` (code points) and text ``fingerprint`` of each row.

    Each text column ``c`` in ``compare_cols`` adds ``c_fingerprint``, ``c_prefix`` (the common
    prefix length), ``c_suffix`` (the common suffix length, excluding the prefix) and ``near_c``
    (the fraction of the longer text covered by the prefix and suffix, from 0 to 1).

    A fingerprint consists of the length and the three hashes of the full text, so it depends only
    on the content. Null is treated as an empty text, and two empty texts have similarity 1. Rows
    are processed independently, without deduplication or a shuffle.
    """
    output_fields = ["n_chars bigint, fingerprint string"] + [
        f"{c}_fingerprint string, {c}_prefix bigint, {c}_suffix bigint, near_{c} double"
        for c in compare_cols
    ]

    def process_batch(*columns: pa.Array) -> list:
        hashes = PrefixHashes(pa.concat_arrays(columns))
        text_idx, *compare_indices = np.arange(len(hashes.lengths)).reshape(
            len(columns), -1
        )
        results = [hashes.lengths[text_idx], hashes.fingerprints(text_idx)]
        for other_idx in compare_indices:
            prefix, suffix = hashes.common_ends(text_idx, other_idx)
            max_length = np.maximum(hashes.lengths[text_idx], hashes.lengths[other_idx])
            similarity = np.where(
                max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
            )
            results += [hashes.fingerprints(other_idx), prefix, suffix, similarity]
        return results

    return map_texts(
        docs,
        process_batch,
        ", ".join(output_fields),
        keep,
        ["text", *compare_cols],
        limit=2**21,
    )


def fingerprint_spans(
    docs: DataFrame, spans_col: str = "spans", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``span_fingerprints``, one per span in ``spans_col``.

    A span is a struct of ``start`` (0-based) and ``length`` in code points, and is hashed in
    constant time. Its fingerprint equals that of the same content as a standalone text, so grouping
    or joining on fingerprints finds duplicate spans across documents without shuffling any text.

    A null or out-of-bounds span yields null. A null text or list is treated as empty, and
    duplicate rows are preserved.
    """

    def process_batch(texts: pa.Array, *fields: pa.Array) -> list:
        hashes = PrefixHashes(texts)
        (starts, lengths), offsets = _fields_to_numpy(fields)
        rows = offsets_to_row_indices(offsets)
        valid = (
            (starts >= 0) & (lengths >= 0) & (lengths <= hashes.lengths[rows] - starts)
        )
        fingerprints = hashes.span_fingerprints(
            hashes.offsets[rows] + starts * valid, lengths * valid
        )
        return [
            pa.ListArray.from_arrays(
                offsets, pa.array(fingerprints, pa.string(), mask=~valid)
            )
        ]

    fields = _extract_field_arrays(spans_col, "start", "length")
    return map_texts(
        docs, process_batch, "span_fingerprints array<string>", keep, arguments=fields
    )


def extend_matches(
    docs: DataFrame,
    other_col: str,
    seeds_col: str = "seeds",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``matches``, the longest common span around each seed.

    A seed is a struct of two positions: ``start`` in ``text`` and ``other_start`` in the text
    column ``other_col``, which may also be ``text``. Its match holds both positions, extended
    backwards while the texts agree, and a ``length``, which is 0 if the texts differ on both sides
    of the seed.

    A null or out-of-bounds seed yields null. A null text or list is treated as empty, and
    duplicate rows are preserved.
    """

    def process_batch(
        texts: pa.Array, other_texts: pa.Array, *fields: pa.Array
    ) -> list:
        hashes = PrefixHashes(pa.concat_arrays([texts, other_texts]))
        starts, offsets = _fields_to_numpy(fields)
        text_idx = offsets_to_row_indices(offsets) + np.array([[0], [len(texts)]])
        valid = ((starts >= 0) & (starts <= hashes.lengths[text_idx])).all(axis=0)
        starts *= valid
        abs_starts = hashes.offsets[text_idx] + starts
        remaining = hashes.lengths[text_idx] - starts
        n_before = hashes.common_extension(
            *abs_starts, starts.min(axis=0), backwards=True
        )
        length = n_before + hashes.common_extension(*abs_starts, remaining.min(axis=0))
        matches = pa.StructArray.from_arrays(
            [*(starts - n_before), length],
            ["start", "other_start", "length"],
            mask=pa.array(~valid),
        )
        return [pa.ListArray.from_arrays(offsets, matches)]

    output_fields = (
        "matches array<struct<start bigint, other_start bigint, length bigint>>"
    )
    fields = _extract_field_arrays(seeds_col, "start", "other_start")
    return map_texts(
        docs, process_batch, output_fields, keep, ["text", other_col], arguments=fields
    )


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. Text i starts at ``offsets[i]``.

    All methods are vectorised: they take arrays with one element per query.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        joined = ragged_bytes(texts)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        inverses = [pow(base, -1, prime) for base, prime in zip(BASES, PRIMES)]
        powers = _PowerTable(BASES, len(code_points))
        self._inverse_powers = _PowerTable(inverses, len(code_points))
        self._prefixes = np.zeros((len(PRIMES), len(code_points) + 1), np.uint32)
        for sums, prime, fine, coarse in zip(
            self._prefixes, PRIMES, powers.fine, powers.coarse
        ):
            for start, scale in zip(range(0, len(code_points), _STRIDE), coarse):
                chunk = code_points[start : start + _STRIDE]
                chunk_sums = _fast_mod(
                    np.cumsum(_fast_mod(chunk * fine[: len(chunk)], prime)), prime
                )
                sums[start + 1 :][: len(chunk)] = _fast_mod(
                    chunk_sums * scale + sums[start], prime
                )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes with shape (primes, spans)."""
        sums = (
            self._prefixes[:, starts + lengths] + _MODULI - self._prefixes[:, starts]
        ) % _MODULI
        return sums * self._inverse_powers.at(starts) % _MODULI

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether the spans starting at ``left`` and ``right`` have equal hashes."""
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=0)

    def common_extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the match length in code points after or before two positions, up to ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if backwards else 0
            equal = self.spans_equal(left - shift, right - shift, middle)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def common_ends(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-overlapping common prefix and suffix lengths for pairs of text indices."""
        min_length = np.minimum(self.lengths[left], self.lengths[right])
        prefix = self.common_extension(
            self.offsets[left], self.offsets[right], min_length
        )
        ends = self.offsets[left + 1], self.offsets[right + 1]
        return prefix, self.common_extension(*ends, min_length - prefix, backwards=True)

    def fingerprints(self, text_idx: np.ndarray) -> list[str]:
        """Return the fingerprints of the full texts at the given indices."""
        return self.span_fingerprints(self.offsets[text_idx], self.lengths[text_idx])

    def span_fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Encode each span's length followed by its hashes as 32 hex digits."""
        hashes = self.span_hashes(starts, lengths)
        fields = np.vstack([lengths.astype(np.uint64), hashes]).astype(">u4")
        return [column.tobytes().hex() for column in fields.T]


class _PowerTable:
    """Modular powers of one base per prime, factored into ``fine`` and ``coarse`` lookup tables."""

    def __init__(self, bases: Sequence[int], max_exponent: int) -> None:
        coarse_bases = [pow(base, _STRIDE, prime) for base, prime in zip(bases, PRIMES)]
        self.fine = _build_power_table(bases, _STRIDE)
        self.coarse = _build_power_table(coarse_bases, max_exponent // _STRIDE + 1)

    def at(self, exponents: np.ndarray) -> np.ndarray:
        return (
            self.coarse[:, exponents // _STRIDE]
            * self.fine[:, exponents % _STRIDE]
            % _MODULI
        )


def _extract_field_arrays(array_col: str, *names: str) -> list[Column]:
    """Split an array-of-structs column into one bigint array per field."""
    return [
        F.coalesce(named(array_col)[name].cast("array<bigint>"), F.array())
        for name in names
    ]


def _fields_to_numpy(fields: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten equal-length lists to values (fields, structs) and offsets, filling nulls with -1."""
    values = np.stack([field.flatten().fill_null(-1).to_numpy() for field in fields])
    return values, lengths_to_offsets(pc.list_value_length(fields[0]).to_numpy())


def _build_power_table(bases: Sequence[int], length: int) -> np.ndarray:
    table = np.ones_like(_MODULI)
    factor = np.array(bases, np.uint64)[:, None]
    while table.shape[1] < length:
        table = np.hstack([table, table * factor % _MODULI])
        factor = factor * factor % _MODULI
    return table


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` via division by a constant, several times faster in NumPy."""
    return values - values // np.uint64(prime) * np.uint64(prime)
