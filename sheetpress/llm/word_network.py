"""The language model's recurrent network, which predicts the next unit from a fixed vocabulary.

It uses a class-factored softmax (Goodman, 2001): first predict the class, then the unit within that
class. A prediction thus costs ``N_CLASSES + CLASS_SIZE`` outputs rather than their product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from sheetpress.llm.batches import lengths_to_offsets, reduce_rows
from sheetpress.llm.gru import Gru
from sheetpress.llm.training import softmax

N_CLASSES, CLASS_SIZE = 32, 48
N_UNITS = N_CLASSES * CLASS_SIZE

# End-of-document marker. As an input, it starts the next document and resets the hidden state.
END_UNIT = 0

TRUNCATION_STEPS = 24

_SCORING_LANES, _SCORING_TOKENS = 256, 8_192
_MIN_PROBABILITY = 1e-30


class WordNetwork:
    """A GRU language model whose parameters are named views into a flat ``weights`` vector."""

    def __init__(self, weights: np.ndarray, hidden_size: int) -> None:
        self.weights, self.hidden = weights, hidden_size
        shapes = _weight_shapes(hidden_size)
        params = np.split(
            weights, lengths_to_offsets([math.prod(shape) for shape in shapes])[1:-1]
        )
        input_weights, recurrent_weights, *output_params = map(
            np.reshape, params, shapes
        )
        self.layer = Gru(input_weights, recurrent_weights, restart=END_UNIT)
        self.class_output, self.class_bias, self.unit_output, self.unit_bias = (
            output_params
        )

    @classmethod
    def from_masses(
        cls, priors: np.ndarray, hidden_size: int, rng: np.random.Generator
    ) -> WordNetwork:
        """Create an untrained network that predicts units in proportion to ``priors``."""
        network = cls(
            np.zeros(sum(map(math.prod, _weight_shapes(hidden_size))), np.float32),
            hidden_size,
        )
        network.layer.randomise(rng)
        priors_by_class = np.maximum(priors, 1e-6).reshape(network.unit_bias.shape)
        network.class_bias[:] = np.log(
            priors_by_class.sum(axis=1) / priors_by_class.sum()
        )
        network.unit_bias[:] = np.log(
            priors_by_class / priors_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def window_gradients(self, units: np.ndarray, n_lanes: int) -> Iterator[np.ndarray]:
        """Yield one gradient per window using truncated backpropagation through time.

        The units are split into parallel sequences (lanes). The hidden state carries over between
        windows, but gradients do not. The caller updates ``weights`` between windows.
        """
        n_lanes = min(n_lanes, math.ceil(len(units) / TRUNCATION_STEPS))
        stream = np.resize(units, n_lanes * math.ceil(len(units) / n_lanes))
        inputs, targets = (
            seq.reshape(n_lanes, -1).T for seq in (np.roll(stream, 1), stream)
        )
        state = None
        for start in range(0, len(inputs), TRUNCATION_STEPS):
            window = slice(start, start + TRUNCATION_STEPS)
            gradient, state = self.gradient(inputs[window], targets[window], state)
            yield gradient

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean cross-entropy and the final hidden state."""
        tape = []
        states = self.layer.run(inputs, state, tape)
        d_states, d_outputs = _Prediction(self, states, targets).gradients()
        grads = [
            *self.layer.gradients(inputs, tape, d_states.reshape(states.shape)),
            *d_outputs,
        ]
        return np.concatenate([grad.ravel() for grad in grads]), states[-1]

    def log10_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each document in a ragged array.

        Every document must end with ``END_UNIT``. Each is assigned to a single lane, so its hidden
        state carries across all of its windows.
        """
        lanes, start_steps, n_steps = _pack_lanes(np.diff(offsets))
        spans = list(zip(lanes, start_steps, offsets, offsets[1:]))
        packed = np.full((n_steps + 1, lanes.max() + 1), END_UNIT, units.dtype)
        for lane, step, start, end in spans:
            packed[step + 1 : step + 1 + end - start, lane] = units[start:end]
        inputs, targets = packed[:-1], packed[1:]

        scores = np.empty(targets.shape, np.float32)
        state = None
        stride = max(_SCORING_TOKENS // packed.shape[1], 1)
        for window in (
            slice(step, step + stride) for step in range(0, n_steps, stride)
        ):
            states = self.layer.run(inputs[window], state)
            log_probs = _Prediction(self, states, targets[window]).log10_probabilities()
            scores[window], state = log_probs.reshape(len(states), -1), states[-1]
        doc_scores = [
            scores[step : step + end - start, lane] for lane, step, start, end in spans
        ]
        return reduce_rows(np.concatenate(doc_scores, dtype=np.float64), offsets)


class _Prediction:
    """The factored softmax for a window. Tokens are sorted by class, for one matmul per class."""

    def __init__(
        self, network: WordNetwork, states: np.ndarray, targets: np.ndarray
    ) -> None:
        classes, members = np.divmod(targets.ravel(), CLASS_SIZE)
        self._network = network
        self._order = np.argsort(classes.astype(np.uint8), kind="stable")
        self._states = states.reshape(targets.size, -1).take(self._order, axis=0)
        token_indices = np.arange(targets.size)
        self._true_class = classes[self._order], token_indices
        self._true_member = members[self._order], token_indices
        class_offsets = lengths_to_offsets(
            np.bincount(classes, minlength=N_CLASSES)
        ).tolist()
        self._runs = list(map(slice, class_offsets, class_offsets[1:]))

        logits = network.class_output @ self._states.T
        logits += network.class_bias
        self._of_class = softmax(logits)
        logits = np.empty((CLASS_SIZE, targets.size), states.dtype)
        for span, weights, bias in zip(
            self._runs, network.unit_output, network.unit_bias
        ):
            np.add(weights @ self._states[span].T, bias, out=logits[:, span])
        self._of_member = softmax(logits)

    def log10_probabilities(self) -> np.ndarray:
        target_probs = (
            self._of_class[self._true_class] * self._of_member[self._true_member]
        )
        return self._unsorted(np.log10(np.maximum(target_probs, _MIN_PROBABILITY)))

    def gradients(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the hidden state and output layer gradients. Overwrites the softmax outputs."""
        network = self._network
        n_tokens = len(self._order)
        class_errors = self._of_class
        member_errors = self._of_member
        class_errors[self._true_class] -= 1
        member_errors[self._true_member] -= 1
        d_states = class_errors.T @ network.class_output
        for span, weights in zip(self._runs, network.unit_output):
            d_states[span] += member_errors[:, span].T @ weights
        d_outputs = [
            class_errors @ self._states,
            class_errors.sum(axis=1),
            np.stack(
                [member_errors[:, span] @ self._states[span] for span in self._runs]
            ),
            np.stack([member_errors[:, span].sum(axis=1) for span in self._runs]),
        ]
        return self._unsorted(d_states / n_tokens), [
            grad / n_tokens for grad in d_outputs
        ]

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)


def _weight_shapes(hidden_size: int) -> list[tuple[int, ...]]:
    return [
        (3, N_UNITS, hidden_size),
        (3, hidden_size, hidden_size),
        (N_CLASSES, hidden_size),
        (N_CLASSES, 1),
        (N_CLASSES, CLASS_SIZE, hidden_size),
        (N_CLASSES, CLASS_SIZE, 1),
    ]


def _pack_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Greedily assign documents, longest first, to the least-loaded lane.

    Returns each document's lane and start step, and the length of the longest lane.
    """
    n_lanes = min(math.ceil(lengths.sum() / lengths.max()), _SCORING_LANES)
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    lanes = np.empty_like(lengths)
    start_steps = np.empty_like(lengths)
    for doc_index in np.argsort(-lengths, kind="stable"):
        start_steps[doc_index], lanes[doc_index] = start_step, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (start_step + int(lengths[doc_index]), lane))
    return lanes, start_steps, max(lane_heap)[0]
