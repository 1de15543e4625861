"""Jobs whose result SQL cannot state, checked against brute force, error
bounds or their laws."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tessera.operators.regression import Moments, heldout_mse, moments, ridge_from_moments
from tessera.plans import marks, offers


def test_approx_distinct_and_percentiles_within_bounds(spark, mid_dir):
    exact = {r.column_name: r.n_distinct for r in offers.offers_distinct_counts(spark, mid_dir).collect()}
    approx = {r.column_name: r.n_distinct_approx for r in offers.offers_approx_distinct_counts(spark, mid_dir).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n
    raw = offers.offers(spark, mid_dir, nan_as_null=True).where(
        F.col("product_type").isNotNull() & F.col("offer_premium_amount").isNotNull()).toPandas()
    for r in offers.premium_approx_percentiles(spark, mid_dir).collect():
        vals = np.sort(raw[raw.product_type == r.product_type].offer_premium_amount.values)
        m = len(vals)
        ranks = np.nonzero(vals == r.value)[0]
        assert len(ranks) and min(abs(ranks - r.p * (m - 1))) <= 0.001 * m + 1


def test_svr_beats_the_mean(spark, mid_dir):
    out = marks.marks_svr_holdout(spark, mid_dir).toPandas()
    rows, _ = marks.holdout_rows(spark, mid_dir, 42)
    train_mean = rows.where(F.col("split") == "train").agg(F.avg("marks")).first()[0]
    assert len(out) == 30
    assert (out.actual - out.predicted).abs().mean() < (out.actual - train_mean).abs().mean()


def test_pooled_moments_equal_direct(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 3)), float(a), float(b)) for a, b in rng.normal(size=(90, 2))]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    whole = moments(df, ["x"], "y")
    parts = [moments(df.where(F.col("g") == g), ["x"], "y") for g in range(3)]
    pooled = Moments.combine(parts)
    assert math.isclose(pooled.cov_xy[0], whole.cov_xy[0], rel_tol=1e-9)
    fit = ridge_from_moments(whole, ["x"], 0.0)
    p = df.toPandas()
    assert math.isclose(heldout_mse(whole, fit), ((p.y - fit.intercept - fit.weights[0] * p.x) ** 2).mean(), rel_tol=1e-9)


def test_approximate_neighbours_keep_short_lists(spark, small_dir):
    """One cell for all rows gives the exact search's marks, from candidates cut to k before they are listed."""
    wide = marks.marks_knn_approx(spark, small_dir, cell=1000.0)
    exact = marks.marks_knn_approx(spark, small_dir, cell=1e-6)
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, exact.collect()))
    assert "WindowGroupLimit" in wide._jdf.queryExecution().optimizedPlan().toString()
