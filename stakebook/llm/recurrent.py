"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

Each word's input is its embedding (falling back to its stem's) concatenated with its mean character trigram embedding.
Arrays are laid out as (step, feature, window), so that every operation is vectorized across windows.
"""

from __future__ import annotations

import io
import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakebook.llm.lexicon import lookup_entries
from stakebook.llm.ragged import get_utf8_buffers, lengths_to_segment_ids
from stakebook.llm.training import Weights, random_weights, sigmoid

WORD_FEATURES = 8
CHARACTER_FEATURES = 7
INPUT_SIZE = WORD_FEATURES + CHARACTER_FEATURES + 1
HIDDEN_SIZE = 12
TRIGRAM_BITS = 12

# Marks steps past the end of a text. As an index it selects the embedding table's last column, reserved for padding.
PADDING = -1

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class WordEncoding(NamedTuple):
    """Encoded network input: a vocabulary id per word and a hashed trigram centered on each byte."""

    word_ids: np.ndarray
    trigrams: np.ndarray
    offsets: np.ndarray


def _gru_forward(
    inputs: np.ndarray, w_input: np.ndarray, w_state: np.ndarray, cache: list | None
) -> np.ndarray:
    states = np.empty((len(inputs), HIDDEN_SIZE, inputs.shape[2]), inputs.dtype)
    state = np.zeros_like(states[0])
    for step, features in enumerate(inputs):
        x_proj = w_input @ features
        h_proj = w_state @ state
        gates = sigmoid(x_proj[:-HIDDEN_SIZE] + h_proj[:-HIDDEN_SIZE])
        update = gates[:HIDDEN_SIZE]
        reset = gates[HIDDEN_SIZE:]
        candidate = np.tanh(x_proj[-HIDDEN_SIZE:] + reset * h_proj[-HIDDEN_SIZE:])
        if cache is not None:
            cache.append(
                (features, state, update, reset, candidate, h_proj[-HIDDEN_SIZE:])
            )
        states[step] = state = state + update * (candidate - state)
    return states


def _gru_backward(
    d_states: np.ndarray, w_input: np.ndarray, w_state: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients of the inputs and both weight matrices."""
    d_inputs = []
    d_w_input = 0
    d_w_state = 0
    d_state = 0
    for d_output, (features, state, update, reset, candidate, h_proj) in zip(
        d_states[::-1], cache[::-1], strict=True
    ):
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_gates = [
            d_state * (candidate - state) * update * (1 - update),
            d_candidate * h_proj * reset * (1 - reset),
        ]
        d_x_proj = np.concatenate([*d_gates, d_candidate])
        d_h_proj = np.concatenate([*d_gates, d_candidate * reset])
        d_inputs.append(w_input.T @ d_x_proj)
        d_w_input = d_w_input + d_x_proj @ features.T
        d_w_state = d_w_state + d_h_proj @ state.T
        d_state = d_state * (1 - update) + w_state.T @ d_h_proj
    return np.stack(d_inputs[::-1]), d_w_input, d_w_state


class AttentiveGru:
    """An attention GRU over ``vocabulary``. ``word_priors`` initializes the first feature of each word's embedding."""

    def __init__(
        self, vocabulary: pa.Array, word_priors: np.ndarray, rng: np.random.Generator
    ):
        self.vocabulary = vocabulary
        self.weights: Weights = {
            "words": random_weights(rng, 0.02, WORD_FEATURES, len(vocabulary) + 1),
            "trigrams": random_weights(
                rng, 0.02, CHARACTER_FEATURES, 1 << TRIGRAM_BITS
            ),
            "attention": random_weights(rng, 0.1, 2 * HIDDEN_SIZE),
            "output": random_weights(rng, 0.1, 2 * HIDDEN_SIZE),
            "bias": np.zeros(1, np.float32),
        }
        self.weights["words"][0, :-1] = word_priors
        for name in _DIRECTIONS:
            self.weights[f"{name}_input"] = random_weights(
                rng, 0.25, 3 * HIDDEN_SIZE, INPUT_SIZE
            )
            self.weights[f"{name}_state"] = random_weights(
                rng, 0.15, 3 * HIDDEN_SIZE, HIDDEN_SIZE
            )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            vocabulary=json.dumps(self.vocabulary.to_pylist()).encode(),
            **self.weights,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> AttentiveGru:
        network = cls.__new__(cls)
        arrays = dict(np.load(io.BytesIO(data)))
        network.vocabulary = pa.array(
            json.loads(arrays.pop("vocabulary").item()), pa.large_string()
        )
        network.weights = arrays
        return network

    def spell(self, words: pa.Array) -> WordEncoding:
        data, offsets = get_utf8_buffers(words)
        prev_bytes = np.roll(data, 1).astype(np.uint32)
        next_bytes = np.roll(data, -1).astype(np.uint32)
        prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
        trigrams = (prev_bytes << 16 | next_bytes << 8 | data) * np.uint32(
            0x9E3779B1
        ) >> (32 - TRIGRAM_BITS)
        return WordEncoding(
            lookup_entries(words, self.vocabulary), trigrams.astype(np.intp), offsets
        )

    def embed(self, encoding: WordEncoding) -> np.ndarray:
        """Build the embedding table: a column per word plus one for padding. The last feature is a constant 1."""
        table = np.zeros(
            (INPUT_SIZE, len(encoding.word_ids) + 1), self.weights["words"].dtype
        )
        table[:WORD_FEATURES, :-1] = self.weights["words"][:, encoding.word_ids]
        for row, feature in zip(table[WORD_FEATURES:], self.weights["trigrams"]):
            row[:-1] = np.add.reduceat(
                feature[encoding.trigrams], encoding.offsets[:-1]
            ) / np.diff(encoding.offsets)
        table[-1] = 1
        return table

    def _pool(
        self, table: np.ndarray, windows: np.ndarray, caches: dict
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = table.take(windows, axis=1).transpose(1, 0, 2)
        weights = self.weights
        states_by_direction = [
            _gru_forward(
                inputs[order],
                weights[f"{name}_input"],
                weights[f"{name}_state"],
                caches.get(name),
            )[order]
            for name, order in _DIRECTIONS.items()
        ]
        states = np.concatenate(states_by_direction, axis=1)
        scores = np.where(windows == PADDING, -np.inf, weights["attention"] @ states)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return states, attention, np.einsum("sw,sfw->fw", attention, states)

    def logits(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return one logit per window.

        ``windows`` holds a column index into ``table`` for each (step, window). Every window needs at least one word.
        """
        return (
            self.weights["output"] @ self._pool(table, windows, {})[2]
            + self.weights["bias"]
        )

    def gradients(
        self, encoding: WordEncoding, windows: np.ndarray, targets: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the windows."""
        weights = self.weights
        table = self.embed(encoding)
        caches = {name: [] for name in _DIRECTIONS}
        states, attention, pooled = self._pool(table, windows, caches)
        d_logits = (
            sigmoid(weights["output"] @ pooled + weights["bias"]) - targets
        ) / len(targets)
        d_scores = attention * d_logits * (weights["output"] @ (states - pooled))
        d_states = weights["output"][:, None] * (attention * d_logits)[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]
        grads = {
            "bias": d_logits.sum(keepdims=True),
            "output": pooled @ d_logits,
            "attention": np.einsum("sw,sfw->f", d_scores, states),
        }
        d_inputs = 0
        for (name, order), d_direction_states in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
        ):
            d_direction_inputs, grads[f"{name}_input"], grads[f"{name}_state"] = (
                _gru_backward(
                    d_direction_states[order],
                    weights[f"{name}_input"],
                    weights[f"{name}_state"],
                    caches[name],
                )
            )
            d_inputs = d_inputs + d_direction_inputs[order]

        def scatter_add(
            rows: np.ndarray, indices: np.ndarray, width: int
        ) -> np.ndarray:
            return np.stack(
                [np.bincount(indices, row.ravel(), width) for row in rows]
            ).astype(table.dtype)

        d_table = scatter_add(
            d_inputs.transpose(1, 0, 2)[:-1],
            windows.ravel() % table.shape[1],
            table.shape[1],
        )[:, :-1]
        lengths = np.diff(encoding.offsets)
        d_trigrams = (d_table[WORD_FEATURES:] / lengths)[
            :, lengths_to_segment_ids(lengths)
        ]
        grads["words"] = scatter_add(
            d_table[:WORD_FEATURES], encoding.word_ids, len(self.vocabulary) + 1
        )
        grads["trigrams"] = scatter_add(
            d_trigrams, encoding.trigrams, 1 << TRIGRAM_BITS
        )
        return grads
