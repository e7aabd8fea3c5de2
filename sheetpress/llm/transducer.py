"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are lazily composed with the input:

- the *normaliser* escapes spaces and adds the dummy prefix, after any ``CharacterMap`` is applied;
- the *lexicon* is a trie of the pieces. At the end of a piece, an arc returns to the root and emits
  its id, weighted by its negated score. Out-of-vocabulary characters take a byte fallback arc;
- for BPE models, the *merge filter* tracks the previous piece and assigns infinite weight to any
  piece that cannot follow it in a BPE encoding.

Weights use the tropical semiring: they add along a path, and the minimum total is selected. Without
the filter this is unigram encoding. A sequence is a valid BPE encoding if and only if each adjacent
pair is, so with the filter the only finite-weight path is the BPE encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from sheetpress.llm.piece_model import NORMAL, SPACE_MARK, PieceModel

# This byte never occurs in valid UTF-8, so it is safe as a start-of-text sentinel.
TEXT_START = b"\xff"

_START_SYMBOL = TEXT_START.decode(errors="surrogateescape")
_AT_START, _IN_WORD, _IN_GAP = range(3)
_WILDCARD = _PIECE_END = None
_NO_PIECE = -1
_FALLBACK_PENALTY = 10.0
_MAX_CACHED_PAIRS = 500_000
_LONGEST_SHARED_PREFIX = 32

# A path is (weight, last piece, ids emitted by its last arc, backpointer to the previous path).
_EMPTY_PATH = (0.0, _NO_PIECE, (), None)


class Transducer:
    """The compiled normaliser, lexicon and optional merge filter for a model."""

    def __init__(self, model: PieceModel) -> None:
        piece_ids = [i for i, kind in enumerate(model.kinds) if kind == NORMAL]
        self._normaliser = _build_normaliser_arcs(model)
        self._root: dict = {}
        for piece_id in piece_ids:
            node = self._root
            for symbol in model.spellings[piece_id]:
                node = node.setdefault(symbol, {})
            node[_PIECE_END] = piece_id, -model.scores[piece_id]
        self._byte_ids = model.byte_ids()
        self._fallback_weight = _FALLBACK_PENALTY - min(
            model.scores[i] for i in piece_ids
        )
        self._filter = _MergeFilter(model, piece_ids) if model.is_bpe else None

    def shortest_paths(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Yield the token ids along the shortest path for each word.

        The first word of a text must begin with ``TEXT_START``. Consecutive words reuse the
        composed states of their common prefix, so sorted input is fastest.
        """
        prefix_states = [(_IN_WORD, _EMPTY_PATH, [])]
        prev_word = ""
        for word in (raw.decode(errors="surrogateescape") for raw in words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del prefix_states[prefix_len + 1 :]
            state, best_path, active = prefix_states[-1]
            for character in word[prefix_len:]:
                arcs = self._normaliser[state]
                state, output, copy_input = arcs.get(character) or arcs[_WILDCARD]
                for symbol in output + character if copy_input else output:
                    best_path, active = self._advance(best_path, active, symbol)
                if len(prefix_states) <= _LONGEST_SHARED_PREFIX:
                    prefix_states.append((state, best_path, active))
            prev_word = word[:_LONGEST_SHARED_PREFIX]
            yield _backtrack_ids(best_path)

    def _advance(
        self, best_path: tuple, active: list, symbol: str
    ) -> tuple[tuple, list]:
        """Consume a normalised symbol and return the best path to the root and the active states.

        Keeping one path to the root is enough, since the filter allows only one per position.
        """
        merge_filter = self._filter
        min_weight = math.inf
        next_best = None
        next_active = []
        for node, path in (*active, (self._root, best_path)):
            if (node := node.get(symbol)) is None:
                continue
            next_active.append((node, path))
            if _PIECE_END in node:
                piece_id, weight = node[_PIECE_END]
                weight += path[0]
                if weight < min_weight and (
                    merge_filter is None or merge_filter[path[1], piece_id]
                ):
                    min_weight = weight
                    next_best = (weight, piece_id, (piece_id,), path)
        # The root is visited last, so this checks whether the symbol itself is out of vocabulary.
        if node is None or _PIECE_END not in node:
            if (weight := best_path[0] + self._fallback_weight) < min_weight:
                next_best = (
                    weight,
                    _NO_PIECE,
                    [self._byte_ids[b] for b in symbol.encode()],
                    best_path,
                )
        return next_best, next_active


class _MergeFilter(dict):
    """A lazily populated cache of whether two pieces can be adjacent in a BPE encoding."""

    def __init__(self, model: PieceModel, piece_ids: list[int]) -> None:
        self._spellings = model.spellings
        self._scores = {model.spellings[i]: model.scores[i] for i in piece_ids}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        expected = [
            self._spellings[piece_id] for piece_id in pair if piece_id != _NO_PIECE
        ]
        symbols = list("".join(expected))
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (max_score := max(scores)) == -math.inf:
                break
            index = scores.index(max_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self[pair] = symbols == expected
        return self[pair]


def _build_normaliser_arcs(model: PieceModel) -> dict[int, dict]:
    """Map each state and input character to (next state, output, whether to append the input)."""
    prefix = SPACE_MARK if model.dummy_prefix else ""
    pending_marks = {_AT_START: prefix, _IN_WORD: "", _IN_GAP: SPACE_MARK}
    arcs = {}
    for state, marks in pending_marks.items():
        if model.squeeze_spaces:
            space_arc = _AT_START if state == _AT_START else _IN_GAP, "", False
        else:
            space_arc = _IN_WORD, marks + SPACE_MARK, False
        arcs[state] = {
            _START_SYMBOL: (_AT_START, "", False),
            " ": space_arc,
            _WILDCARD: (_IN_WORD, marks, True),
        }
    return arcs


def _backtrack_ids(path: tuple | None) -> list[int]:
    reversed_ids = []
    while path:
        _, _, ids, path = path
        reversed_ids += ids[::-1]
    return reversed_ids[::-1]
