"""A bidirectional gated recurrent unit (GRU) network that labels every byte, trained by
backpropagation through time.

Windows are processed in batches: `symbols` has shape (position, window), and short windows are
right-padded with `PADDING`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cardloom.llm.ragged import run_starts

PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
# Position order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))
# Saturates the update gate so that padding leaves the hidden state unchanged.
_GATE_SATURATION = 100.0


class _Step(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


class ByteTagger(NamedTuple):
    """GRU weights. The first axis of every array except `bias` is the direction."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(
        cls, num_labels: int, units: int, rng: np.random.Generator
    ) -> "ByteTagger":
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, units))
        inputs[:, UPDATE] += np.linspace(
            -1, 3, units
        )  # Cover both short and long time scales.
        inputs[:, UPDATE, PADDING] = _GATE_SATURATION
        recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
        weights = (
            inputs,
            recurrent,
            rng.normal(0, 0.1, (2, num_labels, units)),
            np.zeros(num_labels),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (label, position, window); padded positions are 0."""
        states = [
            np.stack(
                [step.state for step in self._read(direction, symbols[order])][order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._label(states, symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> "ByteTagger":
        """Compute mean cross-entropy gradients, using each window's label at every position."""
        passes = [
            list(self._read(d, symbols[order])) for d, order in enumerate(_DIRECTIONS)
        ]
        states = [
            np.stack([s.state for s in p[order]])
            for p, order in zip(passes, _DIRECTIONS)
        ]
        d_logits = self._label(states, symbols)
        is_text = symbols != PADDING
        d_logits -= (np.arange(len(self.bias))[:, None, None] == labels) & is_text
        d_logits /= is_text.sum()

        grads = ByteTagger(*map(np.zeros_like, self))
        grads.bias[:] = d_logits.sum(axis=(1, 2))
        for direction, order in enumerate(_DIRECTIONS):
            grads.outputs[direction] = np.tensordot(d_logits, states[direction], 2)
            d_states = np.tensordot(d_logits, self.outputs[direction], (0, 0))[order]
            self._propagate_back(
                direction, symbols[order], passes[direction], d_states, grads
            )
        return grads

    def _read(self, direction: int, symbols: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        prev_state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for step_symbols in symbols:
            gates = inputs.take(step_symbols, axis=1)
            hidden_proj = prev_state @ recurrent
            sigmoid_gates = gates[:CANDIDATE]
            candidate = gates[CANDIDATE]
            sigmoid_gates += hidden_proj[:CANDIDATE]
            _apply_sigmoid(sigmoid_gates)
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[UPDATE]
            state += candidate
            yield _Step(state, prev_state, gates, hidden_proj[CANDIDATE])
            prev_state = state

    def _label(self, states: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        forward, backward = (state.reshape(symbols.size, -1).T for state in states)
        scores = (
            self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias[:, None]
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols.ravel() != PADDING) / scores.sum(axis=0)
        return scores.reshape(-1, *symbols.shape)

    def _propagate_back(
        self,
        direction: int,
        symbols: np.ndarray,
        steps: list[_Step],
        d_states: np.ndarray,
        grads: "ByteTagger",
    ) -> None:
        """Backpropagate the hidden state gradients through time, accumulating into `grads`."""
        transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_inputs = np.empty((3, *d_states.shape), d_states.dtype)
        d_prev_state = 0
        for t in reversed(range(len(steps))):
            _, prev_state, (update, reset, candidate), hidden_proj = steps[t]
            d_state = d_states[t] + d_prev_state
            d_gates = d_inputs[:, t]
            d_candidate = d_state * (1 - update)
            d_gates[UPDATE] = d_candidate * update * (prev_state - candidate)
            d_gates[CANDIDATE] = d_candidate * (1 - candidate**2)
            d_proj = d_gates.copy()
            d_proj[CANDIDATE] *= reset
            d_proj[RESET] = d_gates[RESET] = (
                d_proj[CANDIDATE] * hidden_proj * (1 - reset)
            )
            grads.recurrent[direction] += prev_state.T @ d_proj
            d_prev_state = d_state * update + (d_proj @ transposed).sum(axis=0)

        order = np.argsort(symbols, axis=None, kind="stable")
        sorted_ids = symbols.ravel()[order]
        starts = run_starts(sorted_ids)
        by_symbol = d_inputs.reshape(3, symbols.size, -1).take(order, axis=1)
        grads.inputs[direction][:, sorted_ids[starts]] = np.add.reduceat(
            by_symbol, starts, axis=1
        )


def _apply_sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def train_tagger(
    symbols: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 64,
    lr: float = 0.06,
    seed: int = 0,
) -> ByteTagger:
    """Train a tagger on labelled windows with Adam, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    sample_probs = 1 / (counts[labels] * len(counts))
    tagger = ByteTagger.random(len(counts), units, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weight) for weight in tagger] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.choice(len(labels), batch_size, p=sample_probs)
        grads = tagger.gradients(
            symbols.take(batch_indices, axis=1), labels[batch_indices]
        )
        clip_factor = 1 / max(1, np.sqrt(sum((grad**2).sum() for grad in grads)))
        step_size = (
            lr
            * min(1, 2 * (1 - step / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, exp_avg, exp_avg_sq in zip(
            tagger, grads, exp_avgs, exp_avg_sqs
        ):
            grad *= clip_factor
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
    return tagger
