"""Support-vector regression with a Gaussian kernel, approximated for scale.

The kernel exp(-gamma |x - y|^2) is replaced by random Fourier features
(Rahimi and Recht, 2007): z(x) = sqrt(2/D) cos(W x + b) with W drawn from
N(0, 2 gamma) and b from U(0, 2 pi), so a linear model on z approximates the
kernel machine.

The model minimizes |w|^2 / 2 + c * sum of max(0, |error| - epsilon).  The corners of
this loss are rounded over a width that shrinks from level to level; on each level
Newton steps find the minimum.  Every step needs only sums over the rows, which
tasks add up as arrays.  The last width is so small that rounding changes the
minimum by at most a set share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import quoted
from tessera.operators.regression import ConvergenceError
from tessera.sources.tables import stored

# Step lengths tried along each Newton direction.
_LENGTHS = 0.5 ** np.arange(12)
MAX_STEPS = 200


class FourierSVR:
    """A fitted approximate kernel SVR."""

    def __init__(self, features, w, b, coef, intercept):
        self.features, self.w, self.b = features, w, b
        self.coef, self.intercept = coef, intercept

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """``df`` with its predictions; null where a feature is null."""
        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            rows = np.array(x.tolist(), dtype=float).reshape(len(x), -1)
            return pd.Series(self.encode(rows) @ np.r_[self.coef, self.intercept]) if len(x) else pd.Series([], dtype=float)

        return df.withColumn(name, predict(F.array(*[quoted(f).cast("double") for f in self.features])))

    def encode(self, x: np.ndarray) -> np.ndarray:
        """The random features of each row, and a last column of ones for the intercept."""
        z = math.sqrt(2.0 / len(self.b)) * np.cos(x @ self.w.T + self.b)
        return np.column_stack([z, np.ones(len(x))])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(part.as_buffer()) for batch in batches for part in batch["sums"])
    if not np.isscalar(total):
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})


def _sums(data: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(x, y)`` over blocks of rows, added up by tasks before it reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_pydict({"sums": [of(x, batch["y"].to_numpy()).tobytes()]})

    parts = data.mapInArrow(run, "sums binary").mapInArrow(_add_up, "sums binary")
    few = math.isqrt(len(data.inputFiles())) + 1
    return sum(np.frombuffer(r.sums) for r in parts.repartition(few).mapInArrow(_add_up, "sums binary").collect())


def _loss(error: np.ndarray, epsilon: float, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The epsilon-insensitive loss with corners rounded over ``width``, its slope and its curvature."""
    beyond = np.abs(error) - epsilon
    bent = (beyond > 0) & (beyond < width)
    loss = np.where(bent, beyond ** 2 / (2 * width), np.where(beyond > 0, beyond - width / 2, 0.0))
    return loss, np.sign(error) * np.clip(beyond / width, 0, 1), bent / width


def fit_svr_rff(df: DataFrame, features: list[str], label: str, gamma: float, c: float = 1.0,
                epsilon: float = 0.1, components: int = 200, seed: int = 42, tolerance: float = 1e-3) -> FourierSVR:
    """Fit the regression; its objective is at most about ``tolerance`` (a share) above the least possible.

    Raises ``ConvergenceError`` if Newton's steps don't reach the minimum."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(features)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    model = FourierSVR(features, w, b, np.zeros(components), 0.0)
    data = stored(df.select(F.array(*[quoted(f).cast("double") for f in features]).alias("x"), quoted(label).cast("double").alias("y")), "svr-rows")
    n, mean, spread = data.agg(F.count("*"), F.avg("y"), F.stddev_pop("y")).first()
    if not n:
        raise ValueError("no rows to fit")
    weights = np.r_[np.zeros(components), mean]
    penalty = np.r_[np.ones(components), 0.0]
    width, steps = max(spread, epsilon, 1e-9), 0
    while True:
        def slopes(x, y, weights=weights, width=width):
            z = model.encode(x)
            loss, slope, curve = _loss(y - z @ weights, epsilon, width)
            return np.concatenate([[loss.sum()], -slope @ z, ((z * curve[:, None]).T @ z).ravel()])

        found = _sums(data, slopes)
        objective = c * found[0] + penalty @ weights ** 2 / 2
        gradient = c * found[1:components + 2] + penalty * weights
        # The small addition keeps the intercept solvable when no row lies on a rounded corner.
        curvature = c * found[components + 2:].reshape(components + 1, -1) + np.diag(np.maximum(penalty, 1e-6 * c * n / width))
        direction = -np.linalg.solve(curvature, gradient)
        if -gradient @ direction <= tolerance / 10 * objective:
            if c * n * width / 2 <= tolerance * objective or objective == 0:
                break
            width /= 8
            continue
        if (steps := steps + 1) > MAX_STEPS:
            raise ConvergenceError(f"support-vector regression did not converge in {MAX_STEPS} steps")

        def along(x, y, weights=weights, direction=direction, width=width):
            z = model.encode(x)
            errors = (y - z @ weights)[:, None] - (z @ direction)[:, None] * _LENGTHS
            return _loss(errors, epsilon, width)[0].sum(axis=0)

        tried = weights + _LENGTHS[:, None] * direction
        weights = tried[np.argmin(c * _sums(data, along) + tried ** 2 @ penalty / 2)]
    model.coef, model.intercept = weights[:-1], float(weights[-1])
    return model
