"""Linear models from sufficient statistics, and regression metrics.

Least squares, ridge and lasso need only the feature means, the centred
cross-product (Gram) matrix and the centred feature-target products.  Those
are summed up in one pass over the table, grouped by fold when cross-validating.  The p-by-p system is model-sized and
solved in the driver, as MLlib's normal-equation solver does.  Lasso uses
coordinate descent on the Gram matrix (covariance updates), which yields exact
zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import MACHINE_EPSILON, quoted


class ConvergenceError(RuntimeError):
    """A fit did not reach its minimum."""


@dataclass
class Moments:
    """Sufficient statistics of a linear fit over n rows."""
    n: float
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray      # population covariance of the features
    cov_xy: np.ndarray      # population covariance of features and target
    var_y: float

    @staticmethod
    def combine(parts: list["Moments"]) -> "Moments":
        """Pool moments of disjoint row sets (parallel-axis rule)."""
        n = sum(p.n for p in parts)
        mx = sum(p.n * p.mean_x for p in parts) / n
        my = sum(p.n * p.mean_y for p in parts) / n
        cxx = sum(p.n * (p.cov_xx + np.outer(p.mean_x - mx, p.mean_x - mx)) for p in parts) / n
        cxy = sum(p.n * (p.cov_xy + (p.mean_x - mx) * (p.mean_y - my)) for p in parts) / n
        vy = sum(p.n * (p.var_y + (p.mean_y - my) ** 2) for p in parts) / n
        return Moments(n, mx, my, cxx, cxy, vy)


def moments(df: DataFrame, features: list[str], label: str) -> Moments:
    """Moments over rows of ``df`` (the caller removes incomplete rows)."""
    found = grouped_moments(df.withColumn("__all", F.lit(0)), features, label, "__all")
    if not found:
        raise ValueError("no rows to fit")
    return found[0]


def grouped_moments(df: DataFrame, features: list[str], label: str, group: str) -> dict:
    """Moments per value of ``group`` from one pass.  Each task sums up its rows in arrays."""
    names = [f"__m{i}" for i in range(len(features) + 1)]
    values = df.select(quoted(group).alias("group"), *[quoted(c).cast("double").alias(n) for c, n in zip([*features, label], names)])

    def summary(table: pa.Table) -> Moments:
        v = np.stack([table[c].to_numpy() for c in names])
        mean = v.mean(axis=1)
        off = v - mean[:, None]
        cov = off @ off.T / len(table)
        return Moments(float(len(table)), mean[:-1], mean[-1], cov[:-1, :-1], cov[:-1, -1], cov[-1, -1])

    def add_up(batches):
        found = {}
        for table in (pa.Table.from_batches([b]) for b in batches if len(b)):
            for key in table["group"].unique().to_pylist():
                own = table.filter(pc.equal(table["group"], key) if key is not None else pc.is_null(table["group"]))
                found[key] = Moments.combine([*([found[key]] if key in found else []), summary(own)])
        for key, m in found.items():
            yield pa.RecordBatch.from_pydict({"group": pa.array([key], table["group"].type), "n": [m.n], "mean": [[*m.mean_x, m.mean_y]],
                                              "cov": [[*m.cov_xx.ravel(), *m.cov_xy, m.var_y]]})

    parts, p = {}, len(features)
    for r in values.mapInArrow(add_up, f"group {values.schema['group'].dataType.simpleString()}, n double, mean array<double>, cov array<double>").collect():
        mean, cov = np.array(r["mean"]), np.array(r["cov"])
        parts.setdefault(r["group"], []).append(Moments(r["n"], mean[:p], mean[p], cov[:p * p].reshape(p, p), cov[p * p:-1], cov[-1]))
    return {key: Moments.combine(found) for key, found in parts.items()}


@dataclass
class LinearFit:
    features: list[str]
    weights: np.ndarray
    intercept: float

    def predict(self) -> Column:
        """The fitted value as a column expression (null when a feature is)."""
        out = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            out = out + F.lit(float(w)) * quoted(f).cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        return [(f, float(w)) for f, w in zip(self.features, self.weights)] + [("intercept", float(self.intercept))]


def ridge_from_moments(m: Moments, features: list[str], alpha: float) -> LinearFit:
    """Minimize RSS + alpha * |w|^2 with an unpenalized intercept (alpha 0 is OLS)."""
    a = m.n * m.cov_xx + alpha * np.eye(len(features))
    b = m.n * m.cov_xy
    if alpha == 0:
        w = np.linalg.lstsq(a, b, rcond=None)[0]
    else:
        w = np.linalg.solve(a, b)
    return LinearFit(features, w, m.mean_y - float(w @ m.mean_x))


def lasso_from_moments(m: Moments, features: list[str], alpha: float, tol: float = 1e-13,
                       max_sweeps: int = 100000) -> LinearFit:
    """Minimize RSS / (2n) + alpha * |w|_1 with an unpenalized intercept, by
    cyclic coordinate descent on the covariance matrix.  Raises ``ConvergenceError``
    if the weights are no minimum after ``max_sweeps``."""
    g, c = m.cov_xx, m.cov_xy
    p = len(features)
    w = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(g[j, j]))
            w[j] = new
        if biggest <= tol * (1.0 + np.sqrt(max(m.var_y, 0.0))):
            break
    else:
        # At the minimum no feature's slope exceeds the penalty.
        excess = (np.abs(c - g @ w) - alpha) / np.sqrt(np.maximum(np.diag(g), 1e-300))
        if excess[np.diag(g) > 0].max(initial=0.0) > 1e-6 * (1.0 + np.sqrt(max(m.var_y, 0.0))):
            raise ConvergenceError(f"lasso did not converge in {max_sweeps} sweeps")
    return LinearFit(features, w, m.mean_y - float(w @ m.mean_x))


def lasso_objective(m: Moments, fit: LinearFit, alpha: float) -> float:
    w = fit.weights
    rss_n = m.var_y - 2 * w @ m.cov_xy + w @ m.cov_xx @ w
    return 0.5 * rss_n + alpha * np.abs(w).sum()


def heldout_mse(m: Moments, fit: LinearFit) -> float:
    """Mean squared error of ``fit`` on the rows summarized by ``m``."""
    w = fit.weights
    bias = m.mean_y - fit.intercept - w @ m.mean_x
    return float(m.var_y - 2 * w @ m.cov_xy + w @ m.cov_xx @ w + bias * bias)


def metric_aggs(y: Column, p: Column) -> list[Column]:
    """mae, mse, rmse, mape (a fraction; denominator at least machine epsilon)
    and r2 = 1 - mse / population variance of y (1 for an exact fit of a
    constant target, else 0), as aggregate columns."""
    err = y - p
    mse = F.avg(err * err)
    var = F.var_pop(y)
    r2 = F.when(var > 0, 1 - mse / var).when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return [F.avg(F.abs(err)).alias("mae"), mse.alias("mse"), F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(MACHINE_EPSILON))).alias("mape"), r2.alias("r2")]


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row of the five error metrics of ``predicted`` against ``actual``."""
    return df.agg(*metric_aggs(quoted(actual).cast("double"), quoted(predicted).cast("double")))


def polynomial_fits(df: DataFrame, x: str, y: str, max_degree: int) -> list[LinearFit]:
    """Least-squares polynomials of degree 1..max_degree in ``x``.

    ``x`` is centred and scaled first so the power terms stay well
    conditioned; every fit is expressed in the scaled variable ``__u``."""
    stats = df.agg(F.avg(quoted(x)).alias("m"), F.stddev_pop(quoted(x)).alias("s")).first()
    mean, sd = float(stats["m"]), float(stats["s"] or 1.0) or 1.0
    u = (quoted(x).cast("double") - F.lit(mean)) / F.lit(sd)
    powered = df.select(*[F.pow(u, F.lit(float(d))).alias(f"__u{d}") for d in range(1, max_degree + 1)],
                        quoted(y).cast("double").alias("__y"))
    m = moments(powered, [f"__u{d}" for d in range(1, max_degree + 1)], "__y")
    fits = []
    for d in range(1, max_degree + 1):
        sub = Moments(m.n, m.mean_x[:d], m.mean_y, m.cov_xx[:d, :d], m.cov_xy[:d], m.var_y)
        fit = ridge_from_moments(sub, [f"__u{k}" for k in range(1, d + 1)], 0.0)
        fits.append(fit)
    for fit in fits:
        fit.scale = (mean, sd)
    return fits


def polynomial_value(fit: LinearFit, x: Column) -> Column:
    """Evaluate a fit from :func:`polynomial_fits` at column ``x``."""
    mean, sd = fit.scale
    u = (x.cast("double") - F.lit(mean)) / F.lit(sd)
    out = F.lit(float(fit.intercept))
    for d, w in enumerate(fit.weights, start=1):
        out = out + F.lit(float(w)) * F.pow(u, F.lit(float(d)))
    return out
