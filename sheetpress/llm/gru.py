"""A gated recurrent unit (GRU) layer (Cho et al., 2014) that processes batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Gru:
    """GRU layer with weights ``inputs`` (3, symbols, hidden) and ``recurrent`` (3, hidden, hidden).

    The first axis indexes the reset gate, the update gate and the candidate state. A sequence's
    hidden state is zeroed just before each ``restart`` symbol is processed.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    restart: int | None = None

    def randomise(self, rng: np.random.Generator) -> None:
        """Initialise the weights randomly, biasing the update gate towards the previous state."""
        self.inputs[:] = rng.normal(0, 0.3, self.inputs.shape)
        self.inputs[1] += 0.75
        self.recurrent[:] = rng.normal(
            0, 0.5 / self.inputs.shape[2] ** 0.5, self.recurrent.shape
        )

    def run(
        self,
        symbols: np.ndarray,
        state: np.ndarray | None = None,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return the hidden states (steps, batch, hidden) after each of ``symbols`` (steps, batch).

        Pass ``state`` to continue from a previous window. ``tape`` records the activations that
        ``gradients`` needs for the backward pass.
        """
        states = np.empty((*symbols.shape, self.inputs.shape[2]), self.inputs.dtype)
        if state is None:
            state = np.zeros_like(states[0])
        for step_symbols, next_state in zip(symbols, states):
            if self.restart is not None:
                state = state.copy()
                state[step_symbols == self.restart] = 0
            activations = self.inputs.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = activations[:2], activations[2]
            gates += hidden_proj[:2]
            # (1 + tanh x) / 2 equals sigmoid(2x) and cannot overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if tape is not None:
                tape.append((state, activations, hidden_proj[2]))
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[1]
            next_state += candidate
            state = next_state
        return states

    def gradients(
        self, symbols: np.ndarray, tape: list, d_states: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through one window and return the ``inputs`` and ``recurrent`` gradients."""
        _, n_symbols, hidden_size = self.inputs.shape
        d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
        d_hidden_proj = np.empty_like(d_input_proj[:, 0])
        d_recurrent = np.zeros_like(self.recurrent)
        d_prev_state = 0
        recurrent_t = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        for step in reversed(range(len(symbols))):
            prev_state, (reset, update, candidate), hidden_proj = tape[step]
            d_next_state = d_states[step] + d_prev_state
            d_candidate = d_next_state * (1 - update)
            d_input_proj[2, step] = d_preactivation = d_candidate * (
                1 - candidate * candidate
            )
            d_hidden_proj[2] = d_preactivation * reset
            d_hidden_proj[1] = 2 * d_candidate * update * (prev_state - candidate)
            d_hidden_proj[0] = 2 * d_hidden_proj[2] * hidden_proj * (1 - reset)
            d_input_proj[:2, step] = d_hidden_proj[:2]
            d_recurrent += prev_state.T @ d_hidden_proj
            d_prev_state = d_next_state * update + (d_hidden_proj @ recurrent_t).sum(
                axis=0
            )
            if self.restart is not None:
                d_prev_state[symbols[step] == self.restart] = 0

        flat_idx = (
            symbols.reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        d_inputs = np.zeros((3, n_symbols * hidden_size), d_states.dtype)
        for d_weights, d_proj in zip(d_inputs, d_input_proj):
            np.add.at(d_weights, flat_idx, d_proj.ravel())
        return [d_inputs.reshape(self.inputs.shape), d_recurrent]
