"""A small NumPy GRU language model over token ids, with a class-factored softmax.

The cell follows Cho et al., 2014. The output layer follows Mikolov et al., 2011: tokens are grouped into frequency
classes, and P(token) = P(class) * P(token | class). ``EOS_TOKEN_ID`` ends a document and resets the hidden state
when used as an input. Arrays have shape (steps, features, batch), with one sequence per batch element.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

EOS_TOKEN_ID = 0

_BATCH_LANES = 512
_MIN_UPDATES = 128
_SCORED_AT_ONCE = 16_384
# Logits up to this magnitude can be exponentiated and summed without overflowing float32.
_SAFE_LOGIT = 70


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_token: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class GatedNetwork:
    """A GRU initialized to the unigram model of ``token_counts``. ``parameters`` holds all trainable weights."""

    def __init__(
        self, token_counts: np.ndarray, hidden: int, classes: int, seed: int = 0
    ):
        self.hidden = hidden
        frequency_order = np.argsort(-token_counts, kind="stable")
        self.rank = np.argsort(frequency_order)
        smoothed_counts = token_counts[frequency_order] + 0.1
        # Binning by sqrt(count) gives frequent tokens small classes without making the last class too large.
        cumulative_sqrt = np.cumsum(np.sqrt(smoothed_counts)) - np.sqrt(smoothed_counts)
        bins = (classes * cumulative_sqrt / np.sqrt(smoothed_counts).sum()).astype(int)
        _, class_starts, class_of_rank = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self.class_bounds = [*class_starts.tolist(), len(smoothed_counts)]
        self.token_class = class_of_rank[self.rank].astype(np.uint16)
        self.shapes = [
            (len(smoothed_counts), hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
            (3 * hidden, hidden),
            (len(class_starts), hidden + 1),
            (len(smoothed_counts), hidden + 1),
        ]
        self.parameters = np.zeros(
            sum(rows * columns for rows, columns in self.shapes), np.float32
        )

        weights = self.unpack(self.parameters)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that the units start with different memory timescales.
        weights.gate_bias[:hidden, 0] = np.linspace(-2, 3, hidden)
        class_counts = np.add.reduceat(smoothed_counts, class_starts)
        weights.to_class[:, -1] = np.log(class_counts / smoothed_counts.sum())
        weights.to_token[:, -1] = np.log(smoothed_counts / class_counts[class_of_rank])

    def unpack(self, vector: np.ndarray) -> Weights:
        parts = np.split(
            vector, np.cumsum([rows * columns for rows, columns in self.shapes[:-1]])
        )
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self.shapes, strict=True)
            )
        )

    def log_likelihoods(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document ``tokens[bounds[i]:bounds[i + 1]]``.

        Each document is one sequence in a batch, with its hidden state carried across windows. Sequences are sorted
        by length, so the batch shrinks from the end as they finish and the remaining ones get longer windows.
        """
        lengths = np.diff(bounds)
        totals = np.zeros(len(bounds) - 1)
        for batch in np.split(
            np.argsort(-lengths, kind="stable"),
            range(_BATCH_LANES, len(lengths), _BATCH_LANES),
        ):
            totals[batch] = self._score_lanes(tokens, bounds[batch], lengths[batch])
        return totals

    def _score_lanes(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        weights = self.unpack(self.parameters)
        state = np.zeros((self.hidden, len(lengths)), self.parameters.dtype)
        totals, offset = np.zeros(len(lengths)), 0
        while n_active := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset, min(offset + max(_SCORED_AT_ONCE // n_active, 1), lengths[0])
            )[:, None]
            positions = starts[:n_active] + np.minimum(steps, lengths[:n_active] - 1)
            # A document's first input is the previous document's EOS. For the first, index -1 wraps to the final EOS.
            states = [
                step.after
                for step in self._run(
                    weights, tokens[positions - 1], state[:, :n_active]
                )
            ]
            valid = np.flatnonzero(steps < lengths[:n_active])
            log_probs, _ = self._predict(
                weights,
                _build_output_features(states)[valid],
                tokens[positions.ravel()[valid]],
            )
            totals[:n_active] += np.bincount(valid % n_active, log_probs, n_active)
            state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean loss, truncated at the window start, and the final hidden state."""
        weights = self.unpack(self.parameters)
        flat_grad = np.zeros_like(self.parameters)
        hidden = self.hidden
        grads = self.unpack(flat_grad)
        steps = list(self._run(weights, inputs, state))
        _, d_outputs = self._predict(
            weights,
            _build_output_features([step.after for step in steps]),
            targets.ravel(),
            grads,
        )
        d_states = d_outputs.reshape(*inputs.shape, hidden).transpose(0, 2, 1)

        d_embeddings = np.empty((hidden, *inputs.shape), flat_grad.dtype)
        d_recurrent = np.zeros_like(state)
        for t, step in reversed(list(enumerate(steps))):
            d_state = d_recurrent + d_states[t]
            update = step.gates[:hidden]
            reset = step.gates[hidden:]
            d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
            d_preact = np.vstack(
                [
                    d_state * (step.before - step.candidate),
                    d_candidate * step.recalled,
                    d_candidate,
                ]
            )
            d_preact[: 2 * hidden] *= step.gates * (1 - step.gates)
            grads.from_input[:] += d_preact @ weights.embedding.take(inputs[t], axis=0)
            grads.gate_bias[:, 0] += d_preact.sum(axis=1)
            d_embeddings[:, t] = weights.from_input.T @ d_preact
            d_preact[2 * hidden :] *= reset
            grads.from_state[:] += d_preact @ step.before.T
            d_recurrent = (d_state * update + weights.from_state.T @ d_preact) * (
                inputs[t] != EOS_TOKEN_ID
            )
        token_ids = inputs.ravel().astype(np.intp)
        for feature, values in enumerate(d_embeddings):
            grads.embedding[:, feature] = np.bincount(
                token_ids, values.ravel(), len(self.rank)
            )
        return flat_grad / targets.size, steps[-1].after

    def _run(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> Iterator[_Step]:
        hidden = self.hidden
        embedded = weights.embedding.take(inputs, axis=0)
        bias = np.repeat(weights.gate_bias, inputs.shape[1], axis=1)
        for embedding, state_mask in zip(
            embedded, (inputs != EOS_TOKEN_ID).astype(embedded.dtype), strict=True
        ):
            prev_state = state * state_mask
            input_proj = weights.from_input @ embedding.T
            state_proj = weights.from_state @ prev_state
            input_proj += bias
            gates = input_proj[: 2 * hidden]
            candidate = input_proj[2 * hidden :]
            gates += state_proj[: 2 * hidden]
            _sigmoid_in_place(gates)
            candidate += gates[hidden:] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[:hidden] * (prev_state - candidate)
            yield _Step(prev_state, gates, state_proj[2 * hidden :], candidate, state)

    def _predict(
        self,
        weights: Weights,
        outputs: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``grads`` is given, the hidden state gradients.

        The output layer gradients are written to ``grads`` in place.
        """
        order = np.argsort(self.token_class[targets], kind="stable")
        outputs, classes, ranks = (
            outputs.take(order, 0),
            self.token_class[targets[order]],
            self.rank[targets[order]],
        )
        log_probs = np.zeros(len(order), outputs.dtype)
        d_outputs = np.zeros((len(order), self.hidden), outputs.dtype)
        # Hidden states are in [-1, 1], so each logit is bounded by the L1 norm of its weights.
        may_overflow = (
            max(np.abs(layer).sum(axis=1).max() for layer in weights[-2:]) > _SAFE_LOGIT
        )

        def apply_softmax(
            layer: str, units: slice, rows: slice, labels: np.ndarray
        ) -> None:
            matrix = getattr(weights, layer)[units]
            target_idx = labels * len(labels) + np.arange(len(labels))
            scores = matrix @ outputs[rows].T
            if may_overflow:
                scores -= scores.max(axis=0)
            target_logits = scores.take(target_idx)
            sum_exp = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] += target_logits - np.log(sum_exp)
            if grads:
                scores.ravel()[target_idx] -= sum_exp
                getattr(grads, layer)[units] = scores @ (
                    outputs[rows] / sum_exp[:, None]
                )
                d_outputs[rows] += scores.T @ matrix[:, :-1] / sum_exp[:, None]

        apply_softmax("to_class", slice(None), slice(None), classes.astype(np.intp))
        row_bounds = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        for (start, end), rows in zip(
            pairwise(self.class_bounds), pairwise(row_bounds), strict=True
        ):
            if end - start > 1 and rows[0] < rows[1]:
                apply_softmax(
                    "to_token",
                    slice(start, end),
                    slice(*rows),
                    ranks[slice(*rows)] - start,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_outputs.take(inverse_order, 0) if grads else None
        )


class Trainer:
    """Trains a network in place using truncated backpropagation through time and Adam."""

    def __init__(self, network: GatedNetwork, learning_rate: float, window: int):
        self.network = network
        self.learning_rate = learning_rate
        self.window = window
        self.mean, self.square = np.zeros((2, len(network.parameters)), np.float32)
        self.updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch on concatenated documents split into parallel sequences. The last one wraps around."""
        batch_size = int(
            np.clip(len(tokens) // (self.window * _MIN_UPDATES), 1, _BATCH_LANES)
        )
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            chunk = slice(start, start + self.window)
            gradient, state = self.network.gradient(
                inputs[chunk], targets[chunk], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        gradient /= max(1.0, np.linalg.norm(gradient))
        # Keep the moments of unused weights from decaying into denormal numbers, which are very slow.
        gradient += 1e-15
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.learning_rate
            * (1 - 0.99**self.updates) ** 0.5
            / (1 - 0.9**self.updates)
        )
        self.network.parameters -= step_size * self.mean / (np.sqrt(self.square) + 1e-4)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _build_output_features(states: list[np.ndarray]) -> np.ndarray:
    """Stack hidden states into one row per step and sequence, with a trailing 1 for the bias."""
    hidden, batch_size = states[0].shape
    outputs = np.ones((len(states), batch_size, hidden + 1), states[0].dtype)
    outputs[:, :, :hidden] = np.array(states).transpose(0, 2, 1)
    return outputs.reshape(-1, hidden + 1)
