"""Detect licence names and notices in documents.

All patterns are indexed in one word-level generalised suffix automaton. Streaming a text through it
gives the longest match ending at each word. Sufficiently long matches that occur in the same order
in the text and in a notice are chained together, so notices are detected despite minor edits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sheetpress.llm.batches import map_texts
from sheetpress.llm.licence_texts import LICENCE_NAMES, LICENCE_NOTICES
from sheetpress.llm.suffix_automaton import SuffixAutomaton
from sheetpress.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

_FINDINGS_SCHEMA = """n_words bigint,
    mentions array<struct<label string, first_word bigint>>,
    notices array<struct<label string, first_word bigint, last_word bigint, coverage double,
                         covered array<struct<first_word int, last_word int>>>>"""


class _MatchChain(NamedTuple):
    """A node in a linked list of matches against one notice.

    This match has ``length`` words and ends at ``last`` in the text and ``last_in_notice`` in the
    notice. ``before`` is the previous node. The whole chain starts at ``first`` in the text and
    covers ``n_covered`` words.
    """

    n_covered: int
    first: int
    last: int
    last_in_notice: int
    length: int
    before: _MatchChain | None


class LicenceScanner:
    """A suffix automaton matcher for licence ``names`` and ``notices``, both (label, text) pairs.

    A match counts towards a notice if it has at least ``min_run`` words or is the entire notice.
    Matches are chained across gaps of up to ``max_gap`` words, and a chain must cover at least
    ``min_coverage`` of the notice.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENCE_NAMES,
        notices: Sequence[tuple[str, str]] = LICENCE_NOTICES,
        min_run: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.6,
    ) -> None:
        self._labels, texts = zip(*names, *notices)
        words = _words(pa.array(texts))
        patterns = [
            words.index[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        if not all(patterns):
            raise ValueError("every name and notice needs at least one word")
        self._vocabulary = words.distinct
        self._sizes = list(map(len, patterns))
        self._automaton = SuffixAutomaton(patterns)
        self._n_names = len(names)
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._needed = [
            size if pattern_id < len(names) else min(size, min_run)
            for pattern_id, size in enumerate(self._sizes)
        ]

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, licence mentions and notices for each text."""
        words = _words(texts)
        vocab_ids = (
            pc.index_in(words.distinct, self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids, findings = vocab_ids[words.index], []
        for start, end in pairwise(words.offsets):
            # Skip out-of-vocabulary words: a gap in positions also resets the automaton to its root.
            positions = np.flatnonzero(word_ids[start:end] >= 0)
            matches = self._long_runs(
                zip(positions.tolist(), word_ids[start + positions].tolist())
            )
            findings.append(
                (self._mentions(matches), self._notices(matches, end - start))
            )
        return [np.diff(words.offsets), *zip(*findings)]

    def _long_runs(self, symbols: Iterable[tuple[int, int]]) -> dict[int, list[tuple]]:
        """Return maximal matches per pattern as (last text index, last pattern index, length)."""
        min_length, by_start = min(self._needed), {}
        for pos, state, match_length in self._automaton.matching_statistics(symbols):
            if match_length < min_length:
                continue
            seen = set()
            for suffix, length in self._automaton.suffixes(state, match_length):
                if length < min_length:
                    break
                for pattern_id, last in set(self._automaton.ends[suffix]) - seen:
                    seen.add((pattern_id, last))
                    if length >= self._needed[pattern_id]:
                        by_start[pattern_id, pos - length, last - length] = (
                            pos,
                            last,
                            length,
                        )
        matches = defaultdict(list)
        for (pattern_id, _, _), match in by_start.items():
            matches[pattern_id].append(match)
        return matches

    def _mentions(self, matches: dict[int, list[tuple]]) -> list[tuple]:
        occurrences = sorted(
            (last - length + 1, self._labels[pattern_id])
            for pattern_id, pattern_matches in matches.items()
            if pattern_id < self._n_names
            for last, _, length in pattern_matches
        )
        return [(label, first) for first, label in occurrences]

    def _notices(self, matches: dict[int, list[tuple]], n_words: int) -> list[tuple]:
        """Return the notices whose match chains meet the coverage threshold.

        Related licences share most of their text, so overlapping chains are resolved by most
        matched words, then highest coverage, then pattern order.
        """
        candidates = [
            (chain, coverage, pattern_id)
            for pattern_id, pattern_matches in sorted(matches.items())
            if pattern_id >= self._n_names
            for chain in self._chains(pattern_matches)
            if (coverage := chain.n_covered / self._sizes[pattern_id])
            >= self._min_coverage
        ]
        candidates.sort(key=lambda candidate: (-candidate[0].n_covered, -candidate[1]))
        notices, is_assigned = [], np.zeros(n_words, bool)
        for chain, coverage, pattern_id in candidates:
            if not (span_mask := is_assigned[chain.first : chain.last + 1]).any():
                span_mask[:] = True
                spans = sorted(_covered_spans(chain))
                notices.append(
                    (self._labels[pattern_id], chain.first, chain.last, coverage, spans)
                )
        return sorted(notices, key=lambda notice: notice[1])

    def _chains(self, matches: list[tuple]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match of a single notice."""
        chains: list[_MatchChain] = []
        for last, last_in_notice, length in sorted(matches):
            best = _MatchChain(
                length, last - length + 1, last, last_in_notice, length, None
            )
            for prev in reversed(chains):
                deltas = last - prev.last, last_in_notice - prev.last_in_notice
                if deltas[0] - length > self._max_gap:
                    break
                n_new = min(length, *deltas)
                n_covered = prev.n_covered + n_new
                if (
                    n_new > 0
                    and deltas[1] - length <= self._max_gap
                    and n_covered > best.n_covered
                ):
                    best = _MatchChain(
                        n_covered, prev.first, last, last_in_notice, n_new, prev
                    )
            chains.append(best)
        return chains


def scan_licences(
    docs: DataFrame,
    scanner: LicenceScanner | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``mentions`` and ``notices`` for each row.

    Findings are ordered by position in the text. A mention is a contiguous match of a licence name.
    Each notice has its span in the text, its ``coverage`` from 0 to 1, and the matched spans of the
    reference notice in ``covered``. Words are sequences of ASCII alphanumeric or non-ASCII
    characters, indexed from 0. Matching is case-insensitive for ASCII letters only.

    Texts are scanned in full, without a shuffle. Null and empty texts have no words or findings,
    and duplicate rows are preserved.
    """
    return map_texts(docs, (scanner or LicenceScanner()).scan, _FINDINGS_SCHEMA, keep)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _covered_spans(chain: _MatchChain | None) -> Iterator[tuple[int, int]]:
    while chain:
        yield chain.last_in_notice - chain.length + 1, chain.last_in_notice
        chain = chain.before
