"""k-means in numpy, for samples that fit one process."""

from __future__ import annotations

import numpy as np


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)[None], 0)


def means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of k-means; fewer where there are fewer different points."""
    centres = np.unique(x[np.random.default_rng(3).permutation(len(x))[:k]], axis=0)
    for _ in range(rounds):
        nearest = squared(x, centres).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, x)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres
