"""Distribution tables against NumPy on made-up values with ties and gaps."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import distributions as dist
from tessera.operators.distributions import column_quantiles, exact_quantiles
from tessera.operators.imputation import knn_impute


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(9)
    v = np.round(rng.gamma(2.0, 10.0, size=500), 1)
    rows = [(i, float(x) if i % 17 else None, "ab"[i % 2]) for i, x in enumerate(v)]
    rows.append((1000, float("nan"), "a"))
    return spark.createDataFrame(rows, "id long, v double, g string")


def _clean(values):
    p = values.toPandas()
    return p[p.v.notna()]


def test_equal_bins_left_and_right(values):
    p = _clean(values).v.values
    left = dist.equal_bins(values, "v", 30, "left").orderBy("bin").toPandas()
    assert left["count"].sum() == len(p) and len(left) == 30
    for _, r in left.iterrows():
        inside = (p >= r.lower) & ((p < r.upper) | ((r.bin == 30) & (p <= r.upper)))
        assert inside.sum() == r["count"]
    right = dist.equal_bins(values, "v", 10, "right").orderBy("bin").toPandas()
    for _, r in right.iterrows():
        inside = ((p > r.lower) | ((r.bin == 1) & (p >= r.lower))) & (p <= r.upper)
        assert inside.sum() == r["count"]


def test_constant_column_single_bin(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    out = dist.equal_bins(df, "v", 10).collect()
    assert len(out) == 1 and out[0]["count"] == 2


def test_kde_matches_numpy(values):
    p = _clean(values).v.values
    got = dist.kde_grid(values, "v", 200, 3.0).orderBy("i").toPandas()
    n, s = len(p), p.std(ddof=1)
    h = s * n ** -0.2
    xs = np.linspace(p.min() - 3 * h, p.max() + 3 * h, 200)
    dens = np.exp(-(xs[:, None] - p[None]) ** 2 / (2 * h * h)).sum(1) / (n * h * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(got.x.values, xs, rtol=1e-9)
    np.testing.assert_allclose(got.density.values, dens, rtol=1e-9)
    assert abs((got.density * (xs[1] - xs[0])).sum() - 1) < 0.02


def test_letter_values_and_box_stats(values):
    p = _clean(values)
    lv = dist.letter_values(values, "v", "g").toPandas()
    box = dist.box_stats(values, "v", "g").toPandas().set_index("g")
    for g, part in p.groupby("g"):
        x = np.sort(part.v.values)
        depth = max(1, int(math.floor(math.log2(len(x)))) - 3)
        rows = lv[lv.g == g].sort_values("level")
        assert list(rows.level) == list(range(1, depth + 1))
        for _, r in rows.iterrows():
            assert math.isclose(r.lower, np.quantile(x, r.p_low), rel_tol=1e-12)
            assert math.isclose(r.upper, np.quantile(x, r.p_high), rel_tol=1e-12)
        q1, q3 = np.quantile(x, [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        b = box.loc[g]
        assert b.whisker_low == x[x >= lo].min() and b.whisker_high == x[x <= hi].max()
        assert b.n_outliers == ((x < lo) | (x > hi)).sum()


def test_ecdf_and_pair_grid(values, spark):
    p = _clean(values).v.values
    e = dist.ecdf(values, "v").orderBy("v").toPandas()
    assert (np.diff(e.share.values) > 0).all() and math.isclose(e.share.values[-1], 1.0)
    for _, r in e.sample(20, random_state=1).iterrows():
        assert math.isclose(r.share, (p <= r.v).mean())
    rows = [(float(i % 7), float(i % 5) if i % 3 else None) for i in range(200)]
    grid = dist.pair_grid(spark.createDataFrame(rows, "a double, b double"), ["a", "b"], 10).toPandas()
    assert grid[(grid.column_a == "a") & (grid.column_b == "a")]["count"].sum() == 200
    both = sum(1 for a, b in rows if b is not None)
    assert grid[(grid.column_a == "a") & (grid.column_b == "b")]["count"].sum() == both


def test_knn_impute_small(spark):
    # Made-up figures: two gaps, one row that shares no column with any donor.
    rows = [(1, 1.0, 10.0, None), (2, 2.0, 20.0, 5.0), (3, 9.0, 90.0, 7.0), (4, 1.5, 14.0, 9.0),
            (5, None, None, 3.0), (6, None, 30.0, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    out = knn_impute(df, "id", ["a", "b", "c"], k=2).toPandas().set_index("id")
    # Row 1 misses c: distance to 4 = sqrt(3/2*(0.25+16)), to 2 = sqrt(3/2*(1+100)); mean of 9 and 5.
    assert out.loc[1, "c"] == 7.0
    # Row 5 has only c: nearest by c are 2 (5) and 1? (no c) -> donors with a: 2 (|3-5|), 3 (|3-7|).
    assert out.loc[5, "a"] == (2.0 + 9.0) / 2
    assert not out.isna().any().any()


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_exact_quantiles_equal_numpy(spark, ranges):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = np.random.default_rng(5)
        groups = {"hot": rng.normal(size=3000).round(1), "one": np.array([4.5]), "two": np.array([-1.0, 7.0]), "same": np.full(90, 3.0),
                  "wild": np.array([-np.inf, 0, 1e308, np.inf, np.inf])}
        df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
        probs = [0.0, 0.1, 0.25, 0.5, 2 / 3, 0.999, 1.0]
        found = {(r.g, r.p): r.v for r in exact_quantiles(df, "v", probs, "g").collect()}
        assert len(found) == len(groups) * len(probs)
        for g, values in groups.items():
            if g != "wild":
                assert [found[g, p] for p in probs] == pytest.approx(np.quantile(values, probs))
        assert found["wild", 0.5] == 1e308 and found["wild", 1.0] == np.inf
        assert column_quantiles(df.where("g = 'two'").withColumn("w", F.lit(float("nan"))), ["v", "w"], [0.5]) == {"v": [3.0], "w": [None]}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_knn_impute_equals_trying_all_donors(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (400, 3)).astype(float)   # small whole numbers give many equal distances
    x[rng.random(x.shape) < 0.3] = np.nan
    rows = [(i, *(None if np.isnan(v) else float(v) for v in r)) for i, r in enumerate(x)]
    found = knn_impute(spark.createDataFrame(rows, "id long, a double, b double, c double"), "id", ["a", "b", "c"], 2, block=32).toPandas()
    for r in found.itertuples(index=False):
        both = ~np.isnan(x) & ~np.isnan(x[r.id])
        with np.errstate(divide="ignore", invalid="ignore"):
            distance = np.sqrt(3 / both.sum(axis=1) * np.where(both, (x - x[r.id]) ** 2, 0).sum(axis=1))
        for c, value in enumerate(r[1:]):
            if np.isnan(x[r.id, c]):
                donors = [i for i in np.lexsort((np.arange(400), distance)) if both[i].any() and not np.isnan(x[i, c])][:2]
                assert value == pytest.approx(x[donors, c].mean() if donors else np.nanmean(x[:, c]))
            else:
                assert value == x[r.id, c]
