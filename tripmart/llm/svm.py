"""A linear support vector machine trained by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MAX_EPOCHS = 60
TOLERANCE = 0.05


def fit_linear_svm(
    samples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise half their squared norm plus ``cost`` times hinge loss.

    Each sample is a sparse vector of unique feature indices and their values; ``labels`` are 1 or
    -1. Dual coordinate descent (Hsieh et al., 2008) optimises one dual variable at a time within
    ``[0, cost]``, until all projected gradients are below the tolerance or ``MAX_EPOCHS`` is reached.
    """
    weights, bias = np.zeros(n_features), 0.0
    alphas = [0.0] * len(samples)
    hessian_diag = [float(values @ values) + 1 for _, values in samples]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(samples)).tolist():
            (indices, values), label, old_alpha = samples[i], int(labels[i]), alphas[i]
            gradient = label * (float(weights[indices] @ values) + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[i], 0.0), cost)
            if new_alpha != old_alpha:
                max_gradient = max(max_gradient, abs(gradient))
                alphas[i] = new_alpha
                weights[indices] += (new_alpha - old_alpha) * label * values
                bias += (new_alpha - old_alpha) * label
        if max_gradient < TOLERANCE:
            break
    return weights, bias
