"""Small helpers that the text classifiers share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text turned into number tables at once.
GROUP_BYTES = 1 << 20


def text_groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``GROUP_BYTES``; null counts as empty."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights, cost = np.zeros(inputs.shape[1]), penalty * np.diag(np.r_[np.ones(inputs.shape[1] - 1), 1e-3])
    for _ in range(30):
        chance = logistic(inputs @ weights)
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + cost
        weights -= np.linalg.solve(curvature, inputs.T @ (chance - labels) + cost @ weights)
    return weights
