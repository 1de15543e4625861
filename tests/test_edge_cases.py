"""Degenerate inputs and failure paths, on small made-up tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import distributions as dist
from tessera.operators import profiling as prof
from tessera.operators.features import one_hot_long, standard_scale
from tessera.operators.ordering import ordered_fill, with_position
from tessera.sources.tables import MissingColumnsError, require_columns


def test_require_columns_names_every_missing_one(spark):
    df = spark.createDataFrame([(1, 2.0)], "a long, b double")
    with pytest.raises(MissingColumnsError, match="c, d"):
        require_columns(df, ["a", "c", "d"], "upload")


def test_empty_and_constant_columns(spark):
    empty = spark.createDataFrame([(None,), (None,)], "v double")
    assert dist.equal_bins(empty, "v", 10).count() == 0
    assert dist.kde_grid(empty, "v", 5).where(F.col("density").isNotNull()).count() == 0
    const = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "v double")
    assert dist.kde_grid(const, "v", 5).where(F.col("density").isNotNull()).count() == 0
    scaled = standard_scale(const, ["v"]).collect()
    assert all(r.v == 0.0 for r in scaled)
    tiles = {r.metric: r.value for r in dist.summary_tiles(empty, "v").collect()}
    assert tiles["count"] == 2 and tiles["mean"] is None and tiles["std"] is None


def test_correlation_of_constant_and_sparse_columns(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): (r.n, r.r) for r in prof.correlation_long(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None)
    assert got[("a", "c")] == (1, None)
    assert got[("a", "a")] == (3, 1.0) and got[("b", "b")] == (3, None)


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "y")], "v double, s string")
    prof_rows = {r.column_name: r for r in prof.column_profile(df).collect()}
    assert prof_rows["v"].missing == 2 and prof_rows["s"].missing == 1
    totals = prof.null_totals(df).first()
    assert totals.missing_cells == 3 and totals.columns_with_missing == 2


def test_one_hot_null_category_is_all_zero(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id long, occ string")
    out = one_hot_long(df, "id", "occ").toPandas()
    sums = out.groupby("id").indicator.sum().to_dict()
    assert sums == {1: 1, 2: 0, 3: 1}


def test_single_row_and_all_null_orders(spark):
    one = spark.createDataFrame([(7, None)], "k long, v double")
    assert with_position(one, ["k"]).first().position == 0
    filled = ordered_fill(one, ["k"], ["v"], "linear").first()
    assert filled.v is None or math.isnan(filled.v)


def test_correlation_does_not_multiply_the_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3)) + [1e6, 0, 5]
    x[:, 2] += x[:, 1]
    x[rng.random(x.shape) < 0.1] = np.nan
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"])).withColumn("d", F.lit(0.1)).repartition(5)
    found = prof.correlation_long(df, ["a", "b", "c", "d"])
    got = {(r.column_a, r.column_b): r.r for r in found.collect()}
    expected = pd.DataFrame(x, columns=["a", "b", "c"]).corr()
    assert len(got) == 16 and got["d", "d"] is None and got["a", "d"] is None
    for a in "abc":
        for b in "abc":
            assert abs(got[a, b] - expected.loc[a, b]) < 1e-9
    # Only the few pairs of names are exploded, after the rows are summed up.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate") and plan.count("Generate") == 1
