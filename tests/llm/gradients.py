"""Check backpropagation gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from stakebook.llm.training import Weights


def assert_gradients(
    weights: Weights,
    logits_fn: Callable[[], np.ndarray],
    gradients_fn: Callable[[], Weights],
    targets: np.ndarray,
) -> None:
    def compute_loss() -> float:
        return np.mean(np.logaddexp(0, logits_fn()) - targets * logits_fn())

    rng = np.random.default_rng(0)
    weights.update(
        {
            name: weight + 0.3 * rng.standard_normal(weight.shape)
            for name, weight in weights.items()
        }
    )
    gradients = gradients_fn()
    assert gradients.keys() == weights.keys()
    for name, weight in weights.items():
        perturbation = 1e-8 * rng.standard_normal(weight.shape)
        base_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3, abs=1e-14
        ), name
        weight -= perturbation
