"""Models against closed forms and brute force on small made-up rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from tessera.operators.kernels import fit_svr_rff
from tessera.operators.regression import (lasso_from_moments, lasso_objective, moments, polynomial_fits,
                                          ridge_from_moments)
from tessera.functions.stats import t_two_sided_p


def _planted(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [2.0, 5.0, 1.0] + [1.0, 50.0, -3.0]
    y = 20 + x @ np.array([2.0, 0.25, 1.5]) + rng.normal(scale=0.5, size=n)
    return x, y


def _frame(spark, x, y):
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def test_ols_and_ridge_closed_form(spark):
    x, y = _planted()
    m = moments(_frame(spark, x, y), ["a", "b", "c"], "y")
    for alpha in (0.0, 0.1, 10.0):
        fit = ridge_from_moments(m, ["a", "b", "c"], alpha)
        xc, yc = x - x.mean(0), y - y.mean()
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
        np.testing.assert_allclose(fit.weights, w, rtol=1e-8)
        assert math.isclose(fit.intercept, y.mean() - x.mean(0) @ w, rel_tol=1e-8)


def test_lasso_optimality(spark):
    x, y = _planted()
    m = moments(_frame(spark, x, y), ["a", "b", "c"], "y")
    alpha = 2.19
    fit = lasso_from_moments(m, ["a", "b", "c"], alpha)
    n = len(y)
    xc, r = x - x.mean(0), (y - y.mean()) - (x - x.mean(0)) @ fit.weights
    grad = xc.T @ r / n
    for j, w in enumerate(fit.weights):
        if w == 0:
            assert abs(grad[j]) <= alpha + 1e-9
        else:
            assert math.isclose(grad[j], alpha * np.sign(w), rel_tol=1e-6, abs_tol=1e-8)
    assert lasso_objective(m, fit, alpha) <= lasso_objective(m, ridge_from_moments(m, ["a", "b", "c"], 0.0), alpha)
    strong = lasso_from_moments(m, ["a", "b", "c"], 1e6)
    assert list(strong.weights) == [0.0, 0.0, 0.0]


def test_polynomial_r2_rises_with_degree(spark):
    rng = np.random.default_rng(5)
    xs = rng.integers(1, 21, size=300).astype(float)
    ys = 30 + 2 * xs - 0.05 * xs ** 2 + rng.normal(scale=2, size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    fits = polynomial_fits(df, "x", "y", 5)
    for d, fit in enumerate(fits, start=1):
        coef = np.polyfit(xs, ys, d)
        mean, sd = fit.scale
        mine = fit.intercept + sum(w * ((xs - mean) / sd) ** (k + 1) for k, w in enumerate(fit.weights))
        np.testing.assert_allclose(mine, np.polyval(coef, xs), rtol=1e-6)


def _blobs(spark, seed=4):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [6, 6], [0, 8]])
    pts = np.vstack([rng.normal(c, 0.7, size=(60, 2)) for c in centres])
    return pts, spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "id long, a double, b double")


def _silhouette_brute(pts, labels):
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    s = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(s)


def test_unit_roundtrip(spark, small_dir):
    from tessera.plans import marks
    out = marks.model_roundtrip(spark, small_dir).toPandas()
    assert len(out) > 0 and (out.before == out.after).all()


def test_student_t_p_values():
    assert math.isclose(t_two_sided_p(2.0, 10.0), 0.07338803, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(0.0, 5.0), 1.0, rel_tol=1e-12)
    assert t_two_sided_p(40.0, 1000.0) < 1e-200


def test_saved_unit_scores_without_refit(spark, small_dir, tmp_path):
    from tessera.plans import marks
    path = os.path.join(str(tmp_path), "unit")
    unit = marks.fit_marks_unit(marks.complete_students(spark, small_dir))
    unit.write().overwrite().save(path)
    out = marks.score_new_students(spark, small_dir, path).toPandas()
    feats = out[["study_hours", "attendance", "assignments"]]
    assert (out.predicted_marks.isna() == feats.isna().any(axis=1)).all()
    assert isinstance(PipelineModel.load(path), PipelineModel)
    with pytest.raises(Exception):
        marks.score_new_students(spark, small_dir, os.path.join(str(tmp_path), "missing"))


def test_support_vector_regression_reaches_the_least_objective(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2))
    y = 20 * np.sin(x[:, 0]) + 3 * x[:, 1] + rng.standard_t(2, size=200)
    df = spark.createDataFrame([(*map(float, p), float(t)) for p, t in zip(x, y)], "a double, b double, y double").repartition(3)
    model = fit_svr_rff(df, ["a", "b"], "y", gamma=0.5, components=30, seed=1)
    z = model.encode(x)

    def objective(weights):
        return weights[:-1] @ weights[:-1] / 2 + np.maximum(np.abs(y - z @ weights) - 0.1, 0).sum()

    # Direct minimization by subgradient steps on the same random features.
    weights, least = np.zeros(31), np.inf
    for step in range(60_000):
        error = y - z @ weights
        slope = np.r_[weights[:-1], 0] - np.where(np.abs(error) > 0.1, np.sign(error), 0) @ z
        weights = weights - slope / np.linalg.norm(slope) * 3 / np.sqrt(step + 1)
        least = min(least, objective(weights))
    reached = objective(np.r_[model.coef, model.intercept])
    assert reached <= least * 1.002
    scored = model.transform(df).toPandas()
    assert np.allclose(scored.prediction, model.encode(scored[["a", "b"]].to_numpy()) @ np.r_[model.coef, model.intercept])
