"""Detect benchmark contamination in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 segments. Any passage within k edits must contain
one segment unchanged, so exact segment matches identify all candidate positions. Myers'
bit-parallel algorithm then computes the actual edit distance for each candidate.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.llm.batches import map_texts, sanitize_text
from sheetpress.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    split_words,
)
from sheetpress.operators.joins import anti_join
from sheetpress.storage import stage_as_parquet

BLOCK_BYTES = 4 * 2**20

_MATCH_SCHEMA = (
    "struct<item_id bigint, distance int, first_word bigint, last_word bigint>"
)
_ROW_KEY = "xxhash64(bigint(doc_id), text) AS row_key"
_FILTER_MASK = np.uint64(2**22 - 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the minimum edit ``distance``, the 0-based
    ``first_word`` and ``last_word`` of the best passage, and ``row_key``, a hash of the document's
    ID and text. Ties are broken by earliest end position, then by shortest passage.
    Distance counts word insertions, deletions and substitutions, and is limited to ``error_rate``
    times the item's word count, rounded down. Case, punctuation and whitespace are ignored.

    Items with fewer than ``min_words`` words, including null ones, are treated as common phrases
    and never match. Null or empty documents never match either. Null and duplicate IDs are passed
    through unchanged. The benchmark is broadcast in blocks of about ``block_bytes``, and each block
    is matched against the full text of every document.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must lie in [0, 1)")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    keyed_docs = docs.selectExpr("doc_id", "text", _ROW_KEY)
    leaks = None
    for block in range(n_blocks):
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).toArrow()
        block_leaks = _search_index(
            keyed_docs, SegmentIndex(block_items, error_rate, min_words)
        )
        leaks = block_leaks if leaks is None else leaks.unionByName(block_leaks)
    return leaks


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and sorted ``matches`` per ``docs`` row."""
    match = F.struct("item_id", "distance", "first_word", "last_word")
    matches = leaks.groupBy("row_key").agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )
    joined = docs.selectExpr("doc_id", _ROW_KEY).join(matches, "row_key", "left")
    return joined.selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(array_size(matches), 0) AS n_items",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents containing a benchmark item, keeping all columns. Few rows are shuffled."""
    keyed_docs = docs.selectExpr("struct(*) AS document", _ROW_KEY)
    return anti_join(keyed_docs, leaks.select("row_key")).select("document.*")


class SegmentIndex:
    """An inverted index of the segments in a block of benchmark items, keyed by n-gram hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int) -> None:
        words = _split_normalized_words(items["text"].combine_chunks())
        hashes = words.hashes()
        self._ids = items["item_id"].to_pylist()
        self._patterns = [hashes[start:end] for start, end in pairwise(words.offsets)]
        self._budgets = [int(len(pattern) * error_rate) for pattern in self._patterns]

        segments_by_length = defaultdict(list)
        for item_idx, (pattern, max_edits) in enumerate(
            zip(self._patterns, self._budgets)
        ):
            if len(pattern) >= max(min_words, 1):
                boundaries = (
                    len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
                )
                for start, end in pairwise(boundaries):
                    segments_by_length[end - start].append((item_idx, start))
        self._lengths = sorted(segments_by_length)
        self._pieces: dict[int, list[tuple[int, int]]] = {}
        for length, segments in segments_by_length.items():
            ngram_hashes = hash_ngrams(hashes, length)
            for item_idx, start in segments:
                key = int(ngram_hashes[words.offsets[item_idx] + start])
                self._pieces.setdefault(key, []).append((item_idx, start))
        self._may_be_piece = np.zeros(int(_FILTER_MASK) + 1, bool)
        self._may_be_piece[np.array(list(self._pieces), np.uint64) & _FILTER_MASK] = (
            True
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as ``(item_id, distance, first_word, last_word)`` tuples."""
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for row, hits in groupby(
            sorted(self._hits(hashes, words.offsets)), itemgetter(0)
        ):
            starts_by_item = defaultdict(set)
            for _, position, key in hits:
                for item_idx, segment_start in self._pieces[key]:
                    starts_by_item[item_idx].add(position - segment_start)
            doc_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            for item_idx, starts in starts_by_item.items():
                distance, last_word = min(
                    self._verified(item_idx, sorted(starts), doc_hashes)
                )
                if distance <= self._budgets[item_idx]:
                    first_word = self._first_word(item_idx, doc_hashes[: last_word + 1])
                    matches[row].append(
                        (self._ids[item_idx], distance, first_word, last_word)
                    )
        return matches

    def _hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, word position and hash of each n-gram that matches a segment."""
        for length in self._lengths:
            ngram_hashes = hash_ngrams(hashes, length)
            positions = np.flatnonzero(self._may_be_piece[ngram_hashes & _FILTER_MASK])
            rows = np.searchsorted(offsets, positions, "right") - 1
            hits = zip(
                rows.tolist(),
                (positions - offsets[rows]).tolist(),
                ngram_hashes[positions].tolist(),
            )
            yield from (hit for hit in hits if hit[2] in self._pieces)

    def _verified(
        self, item_idx: int, starts: list[int], doc_hashes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best match in each window around ``starts``, merging overlapping windows."""
        pattern = self._patterns[item_idx].tolist()
        max_edits = self._budgets[item_idx]
        windows = []
        for start in starts:
            window_start = max(start - max_edits, 0)
            window_end = start + len(pattern) + max_edits
            if windows and window_start <= windows[-1][1]:
                window_start = windows.pop()[0]
            windows.append((window_start, window_end))
        for window_start, window_end in windows:
            distance, match_end = find_closest_passage(
                pattern, doc_hashes[window_start:window_end].tolist()
            )
            yield distance, window_start + match_end

    def _first_word(self, item_idx: int, doc_hashes: np.ndarray) -> int:
        """Find the start of the best match ending at the last word, by matching in reverse."""
        reversed_pattern = self._patterns[item_idx][::-1].tolist()
        reversed_suffix = doc_hashes[::-1][
            : len(reversed_pattern) + self._budgets[item_idx]
        ].tolist()
        return (
            len(doc_hashes)
            - 1
            - find_closest_passage(reversed_pattern, reversed_suffix)[1]
        )


def find_closest_passage(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end index of the first best match of ``pattern`` in ``text``.

    Uses Myers' algorithm (1999), which encodes a column of the edit distance matrix as two bit
    vectors marking the rows with positive and negative vertical deltas.
    """
    symbol_masks = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, -1
    for position, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        if distance < best[0]:
            best = distance, position
    return best


def _search_index(keyed_docs: DataFrame, index: SegmentIndex) -> DataFrame:
    result_ddl = f"matches array<{_MATCH_SCHEMA}>"
    doc_matches = map_texts(
        keyed_docs,
        lambda texts: [index.search(texts)],
        result_ddl,
        ["doc_id", "row_key"],
    )
    return stage_as_parquet(
        doc_matches.selectExpr("doc_id", "inline(matches)", "row_key")
    )


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into case-folded alphanumeric words.

    In scripts written without spaces, each character is a separate token.
    """
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    cleaned = pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pM\pN]", " ")
    unspaced_script_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    return split_words(
        pc.replace_substring_regex(cleaned, unspaced_script_pattern, r" \0 "),
        NOT_ALPHANUMERIC,
    )
