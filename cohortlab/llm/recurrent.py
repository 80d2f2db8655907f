"""One unrolled window of a GRU (Cho et al., 2014) with a class-factored softmax.

A batch of symbol sequences is processed in parallel. Arrays have shape (step, unit, batch), which
keeps each gate's values contiguous. A symbol's probability is P(class) * P(symbol | class), so a
step costs about 2 * sqrt(V) instead of V for a vocabulary of size V.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from cohortlab.llm.descent import Tensors, sigmoid

END = 0
PADDING = -1


def init_weights(
    frequencies: np.ndarray,
    class_offsets: np.ndarray,
    embedding_dim: int,
    units: int,
    seed: int,
) -> Tensors:
    """Initialise weights so that each symbol's probability approximates its relative frequency.

    The last column of ``input``, ``classes`` and ``symbols`` is a bias.
    """
    rng = np.random.default_rng(seed)
    class_frequencies = np.add.reduceat(frequencies, class_offsets[:-1])

    def init_output_layer(priors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [rng.normal(0, 0.01, (len(priors), units)), np.log(priors)]
        )

    # Initialise the update gates with time constants of one to fifty steps.
    gate_bias = np.concatenate(
        [np.zeros(units), np.linspace(-2, 4, units), np.zeros(units)]
    )
    input_weights = rng.normal(0, embedding_dim**-0.5, (3 * units, embedding_dim))
    return {
        "embedding": rng.normal(0, 0.1, (len(frequencies), embedding_dim)),
        "input": np.column_stack([input_weights, gate_bias]),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (3 * units, units)),
        "classes": init_output_layer(class_frequencies / frequencies.sum()),
        "symbols": init_output_layer(
            frequencies / np.repeat(class_frequencies, np.diff(class_offsets))
        ),
    }


class UnrolledStates:
    """Hidden states of a forward pass over ``inputs``. Each ``END`` resets its sequence's state."""

    def __init__(self, weights: Tensors, inputs: np.ndarray, state: np.ndarray) -> None:
        self.weights = weights
        self.inputs = np.maximum(inputs, END)
        self.carries = (self.inputs != END).astype(state.dtype)
        self.embedded = _append_bias(weights["embedding"].take(self.inputs, axis=0))
        input_projs = weights["input"] @ self.embedded.mT
        units = len(state)
        self.steps = []
        self.states = np.empty((len(inputs), *state.shape), state.dtype)
        for input_proj, carry_mask, out in zip(
            input_projs, self.carries, self.states, strict=True
        ):
            prev_state = state * carry_mask
            hidden_proj = weights["recurrent"] @ prev_state
            gates = sigmoid(input_proj[: 2 * units] + hidden_proj[: 2 * units])
            candidate = np.tanh(
                input_proj[2 * units :] + gates[:units] * hidden_proj[2 * units :]
            )
            state = np.add(candidate, gates[units:] * (prev_state - candidate), out=out)
            self.steps.append((prev_state, hidden_proj[2 * units :], gates, candidate))

    def gradients(self, d_states: np.ndarray) -> Tensors:
        """Compute weight gradients by backpropagation through time, truncated to this window."""
        n_steps, units, batch_size = self.states.shape
        d_input_projs = np.empty((n_steps, 3 * units, batch_size), d_states.dtype)
        d_recurrent = np.zeros_like(self.weights["recurrent"])
        d_next = 0
        for step in reversed(range(n_steps)):
            prev_state, hidden_proj, gates, candidate = self.steps[step]
            d_state = d_states[step] + d_next
            d_input_proj = d_input_projs[step]
            d_direct = d_state * gates[units:]
            np.multiply(
                d_state - d_direct,
                1 - candidate * candidate,
                out=d_input_proj[2 * units :],
            )
            np.multiply(
                d_state, prev_state - candidate, out=d_input_proj[units : 2 * units]
            )
            np.multiply(
                d_input_proj[2 * units :], hidden_proj, out=d_input_proj[:units]
            )
            d_input_proj[: 2 * units] *= gates * (1 - gates)
            d_hidden_proj = d_input_proj.copy()
            d_hidden_proj[2 * units :] *= gates[:units]
            d_recurrent += d_hidden_proj @ prev_state.T
            d_next = (
                d_direct + self.weights["recurrent"].T @ d_hidden_proj
            ) * self.carries[step]

        d_embedded = (self.weights["input"][:, :-1].T @ d_input_projs).swapaxes(0, 1)
        input_ids = self.inputs.ravel().astype(np.intp)
        n_symbols = len(self.weights["embedding"])
        d_embedding = [
            np.bincount(input_ids, d_unit.ravel(), n_symbols) for d_unit in d_embedded
        ]
        return {
            "embedding": np.array(d_embedding, d_states.dtype).T,
            "input": (d_input_projs @ self.embedded).sum(axis=0),
            "recurrent": d_recurrent,
        }


class Predictions:
    """Natural ``log_probabilities`` of the ``targets`` given the hidden states; 0 for padding."""

    def __init__(
        self,
        weights: Tensors,
        class_offsets: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self.weights, self.shape = weights, targets.shape
        n_classes = len(class_offsets) - 1
        # Padding (index -1) maps to an extra class that sorts last and is then sliced off.
        symbol_to_class = np.arange(n_classes + 1, dtype=np.int16).repeat(
            [*np.diff(class_offsets), 1]
        )
        classes = symbol_to_class.take(targets.ravel())
        order = np.argsort(classes, kind="stable")
        row_offsets = np.searchsorted(classes[order], np.arange(n_classes + 1))
        self.order = order[: row_offsets[-1]]
        self.features = (
            _append_bias(states.mT).reshape(targets.size, -1).take(self.order, axis=0)
        )
        classes = classes[self.order].astype(np.intp)
        index_in_class = targets.ravel()[self.order] - class_offsets[classes]

        self.softmaxes = []
        sorted_log_probs = self._softmax("classes", slice(None), slice(None), classes)
        for symbol_range, row_range in zip(
            pairwise(class_offsets.tolist()), pairwise(row_offsets.tolist())
        ):
            if symbol_range[1] - symbol_range[0] > 1 and row_range[1] > row_range[0]:
                rows = slice(*row_range)
                sorted_log_probs[rows] += self._softmax(
                    "symbols", slice(*symbol_range), rows, index_in_class[rows]
                )
        self.log_probabilities = np.zeros(targets.shape, states.dtype)
        self.log_probabilities.put(self.order, sorted_log_probs)

    def gradients(self) -> tuple[Tensors, np.ndarray]:
        """Return output layer and hidden state gradients of the summed negative log-likelihood."""
        d_layers = {
            name: np.zeros_like(self.weights[name]) for name in ("classes", "symbols")
        }
        d_features = np.zeros_like(self.features)
        for layer, outputs, rows, scores, normalisers, target_indices in self.softmaxes:
            scores *= 1 / normalisers
            scores.reshape(-1)[target_indices] -= 1
            np.matmul(scores, self.features[rows], out=d_layers[layer][outputs])
            d_features[rows] += scores.T @ self.weights[layer][outputs]
        d_states = np.zeros((*self.shape, d_features.shape[1]), d_features.dtype)
        d_states.reshape(-1, d_features.shape[1])[self.order] = d_features
        return d_layers, d_states.mT[:, :-1]

    def _softmax(
        self, layer: str, outputs: slice, rows: slice, targets: np.ndarray
    ) -> np.ndarray:
        logits = self.weights[layer][outputs] @ self.features[rows].T
        logits -= np.maximum.reduce(logits)
        target_indices = targets * len(targets) + np.arange(len(targets))
        target_logits = logits.take(target_indices)
        scores = np.exp(logits, out=logits)
        normalisers = np.add.reduce(scores)
        self.softmaxes.append(
            (layer, outputs, rows, scores, normalisers, target_indices)
        )
        return target_logits - np.log(normalisers)


def _append_bias(values: np.ndarray) -> np.ndarray:
    """Append a constant feature of ones for the bias term."""
    extended = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    extended[..., :-1] = values
    return extended
