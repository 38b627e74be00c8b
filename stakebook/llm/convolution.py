"""A character-level CNN that classifies whether a string is a secret, given the string and its context.

The inputs are fixed-width *frames*: the preceding text, a chunk of the string, and the following text. A long string
spans multiple frames, and its score is the maximum over them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stakebook.llm.training import Adam, Weights, random_weights, sigmoid

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 40, 8
FEATURES, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 24

_FRAME_SLICES = [
    slice(0, BEFORE_CHARS),
    slice(BEFORE_CHARS, BEFORE_CHARS + VALUE_CHARS),
    slice(BEFORE_CHARS + VALUE_CHARS, None),
]
_FRAME_BATCH_SIZE = 512


class Finding(NamedTuple):
    before: str
    value: str
    after: str

    def frames(self) -> Iterator[bytes]:
        """Yield zero-padded ASCII frames. The last is aligned to the value's end, so it may overlap the previous one."""
        before = self.before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        after = self.after[:AFTER_CHARS]
        last_start = max(len(self.value) - VALUE_CHARS, 0)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            chunk = self.value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
            yield (before + chunk + after.ljust(AFTER_CHARS, "\0")).encode(
                "ascii", "replace"
            )


def _enumerate_frames(findings: Iterable[Finding]) -> Iterator[tuple[int, bytes]]:
    return (
        (index, frame)
        for index, finding in enumerate(findings)
        for frame in finding.frames()
    )


def _frames_to_arrays(
    numbered: Iterable[tuple[int, bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    finding_indices, frames = zip(*numbered)
    return np.array(finding_indices), np.frombuffer(b"".join(frames), np.uint8).reshape(
        len(frames), -1
    )


class CharacterCnn:
    """A CNN with an embedding, a convolution, mean pooling over each of three frame segments, and one hidden layer."""

    def __init__(self, rng: np.random.Generator):
        char_classes = str.islower, str.isupper, str.isdigit, str.isspace
        self.weights: Weights = {
            "characters": random_weights(rng, 0.5, 128, FEATURES),
            "filters": random_weights(rng, 0.2, KERNEL * FEATURES, FILTERS),
            "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": random_weights(rng, 0.15, len(_FRAME_SLICES) * FILTERS, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, np.float32),
            "output": random_weights(rng, 0.2, HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }
        self.weights["characters"][:, : len(char_classes)] = [
            [check(chr(code)) for check in char_classes] for code in range(128)
        ]

    def _layers(self, frames: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        patches = sliding_window_view(
            np.pad(frames, [(0, 0), (KERNEL // 2, KERNEL // 2)]), KERNEL, axis=1
        )
        inputs = weights["characters"].take(patches, axis=0).reshape(frames.size, -1)
        conv_out = np.maximum(
            inputs @ weights["filters"] + weights["filter_bias"], 0
        ).reshape(*frames.shape, FILTERS)
        pool_weights = np.zeros(
            (len(frames), len(_FRAME_SLICES), frames.shape[1]), conv_out.dtype
        )
        for index, segment in enumerate(_FRAME_SLICES):
            pool_weights[:, index, segment] = frames[:, segment] > 0
        pool_weights /= np.maximum(pool_weights.sum(axis=2, keepdims=True), 1)
        pooled = (pool_weights @ conv_out).reshape(len(frames), -1)
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        return (
            patches,
            inputs,
            conv_out,
            pool_weights,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["output_bias"],
        )

    def frame_logits(self, frames: np.ndarray) -> np.ndarray:
        return self._layers(frames)[-1]

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        logits = np.full(len(findings), -np.inf)
        for finding_indices, frames in map(
            _frames_to_arrays, batched(_enumerate_frames(findings), _FRAME_BATCH_SIZE)
        ):
            np.maximum.at(logits, finding_indices, self.frame_logits(frames))
        return logits

    def gradients(self, frames: np.ndarray, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the frames."""
        weights = self.weights
        patches, inputs, conv_out, pool_weights, pooled, hidden, logits = self._layers(
            frames
        )
        d_logits = (sigmoid(logits) - targets) / len(targets)
        d_hidden = np.outer(d_logits, weights["output"]) * (1 - hidden * hidden)
        d_pooled = (d_hidden @ weights["hidden"].T).reshape(
            len(frames), len(_FRAME_SLICES), FILTERS
        )
        d_conv = (pool_weights.transpose(0, 2, 1) @ d_pooled * (conv_out > 0)).reshape(
            -1, FILTERS
        )
        d_inputs = (d_conv @ weights["filters"].T).reshape(-1, FEATURES)
        codes = patches.astype(np.intp).ravel()
        return {
            "characters": np.stack(
                [np.bincount(codes, grad, 128) for grad in d_inputs.T], axis=1
            ).astype(conv_out.dtype),
            "filters": inputs.T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden,
            "output_bias": d_logits.sum(keepdims=True),
        }

    @classmethod
    def fit(
        cls, findings: Sequence[Finding], is_secret: np.ndarray, steps: int, seed: int
    ) -> CharacterCnn:
        rng = np.random.default_rng(seed)
        model, (finding_indices, frames) = cls(rng), _frames_to_arrays(
            _enumerate_frames(findings)
        )
        optimizer = Adam(model.weights, dict.fromkeys(model.weights, 0.02), decay=0.02)
        for step in range(steps):
            batch = rng.integers(len(frames), size=64)
            optimizer.step(
                model.gradients(frames[batch], is_secret[finding_indices[batch]]),
                slowdown=1 - step / steps,
            )
        return model
