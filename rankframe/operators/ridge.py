"""Linear models with an exact minimum: least squares and logistic, both with a squared penalty.

Both minimise the mean loss over all rows plus ``penalty`` times the sum of all squared weights, the
bias among them. Newton's method needs one pass over the rows per step: every task reduces its rows to a
square matrix as wide as the features, and the matrices are added row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankframe.operators.features import vector_sum

LOSSES = ("squares", "logistic")
#: How far a weight may be from the minimum.
PRECISION = 1e-8


def loss_sums(rows: DataFrame, weights: np.ndarray, loss: str) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Number of rows and the sums of loss, gradient and curvature at ``weights``."""
    width = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows 0 to width - 1 hold the curvature, the next one the gradient, the last one loss and count.
        total = np.zeros((width + 2, width))
        for batch in batches:
            y = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(y)), values.reshape(len(y), width - 1)])
            margin = x @ weights
            if loss == "squares":
                value, slope, curve = (margin - y) ** 2, 2 * (margin - y), np.full(len(y), 2.0)
            else:
                chance = np.exp(-np.logaddexp(0, -margin))
                value, slope, curve = np.logaddexp(0, margin) - y * margin, chance - y, chance * (1 - chance)
            total[:width] += x.T @ (x * curve[:, None])
            total[width] += slope @ x
            total[width + 1, :2] += value.sum(), len(y)
        yield pa.record_batch([pa.array(range(width + 2), pa.int32()), pa.array(total.tolist())],
                              names=["part", "features"])

    parts = rows.select("features", "target").mapInArrow(add_up, "part int, features array<double>")
    sums = np.array([r["sum"] for r in vector_sum(parts, by=["part"]).orderBy("part").collect()])
    if not len(sums):
        return 0.0, 0.0, np.zeros(width), np.zeros((width, width))
    return sums[-1, 1], sums[-1, 0], sums[width], sums[:width]


def minimise(objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], width: int, penalty: float,
             most_steps: int = 100) -> np.ndarray:
    """The minimum of a convex ``objective`` (its value, gradient and curvature) by Newton's method.

    It holds ``penalty`` times the squared weights, which bounds the distance to the minimum by the gradient.
    """
    weights = np.zeros(width)
    value, gradient, curvature = objective(weights)
    for _ in range(most_steps):
        if np.linalg.norm(gradient) <= 2 * penalty * PRECISION:
            return weights
        step = np.linalg.solve(curvature, gradient)
        share = 1.0
        while True:
            following = weights - share * step
            found = objective(following)
            # Near the minimum the loss no longer changes within its rounding; the gradient still falls.
            if found[0] <= value or np.linalg.norm(found[1]) < np.linalg.norm(gradient) or share < 1e-6:
                break
            share /= 2
        weights, (value, gradient, curvature) = following, found
    raise ValueError(f"no minimum within {most_steps} steps")


def fit_ridge(rows: DataFrame, width: int, loss: str, penalty: float = 1e-3) -> list[float]:
    """Weights, bias first, that minimise the mean ``loss`` plus ``penalty`` times the squared weights.

    ``rows`` has ``features`` (``width`` values) and ``target`` (0 or 1 for the logistic loss). No weight is
    further than ``PRECISION`` from the minimum: the penalty bounds that distance by the gradient. Without
    rows all weights are 0.
    """
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {LOSSES}, not {loss!r}")
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")

    def objective(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n, value, gradient, curvature = loss_sums(rows, at, loss)
        n = max(n, 1.0)
        return (value / n + penalty * at @ at, gradient / n + 2 * penalty * at,
                curvature / n + 2 * penalty * np.eye(width + 1))

    return minimise(objective, width + 1, penalty).tolist()
