"""Distributed ordering helpers against pandas on made-up rows with gaps and
ties, at several bucket counts (the result must not depend on partitioning)."""

import random

import numpy as np
import pandas as pd
import pytest

from tessera.operators.features import label_codes
from tessera.operators.ordering import (contiguous_folds, from_first_known, in_order, ordered_fill, sample_n, seeded_split, systematic_sample,
                                        with_position)
from tessera.operators.profiling import value_counts


def _rows(n=300, seed=1):
    rnd = random.Random(seed)
    rows = [(i * 7 + 3, None if rnd.random() < 0.35 else float(rnd.randint(-50, 50)), i % 4) for i in range(n)]
    rows[0] = (rows[0][0], None, 0)  # a leading gap
    rows[-1] = (rows[-1][0], None, 1)  # a trailing gap
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_position_is_dense_in_key_order(spark, buckets):
    df = spark.createDataFrame(_rows(), "k long, v double, g int")
    got = with_position(df, ["k"], n_buckets=buckets).toPandas().sort_values("k")
    assert list(got["position"]) == list(range(len(got)))


def test_position_with_tied_leading_key(spark):
    rows = [(i // 10, i) for i in range(100)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = with_position(df, ["a", "b"], n_buckets=4).toPandas().sort_values(["a", "b"])
    assert list(got["position"]) == list(range(100))


@pytest.mark.parametrize("method", ["forward", "backward", "linear"])
@pytest.mark.parametrize("buckets", [1, 5])
def test_global_fill_matches_pandas(spark, method, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v double, g int")
    got = ordered_fill(df, ["k"], ["v"], method, n_buckets=buckets).toPandas().sort_values("k")
    ref = pd.DataFrame(rows, columns=["k", "v", "g"]).sort_values("k")
    exp = {"forward": ref.v.ffill(), "backward": ref.v.bfill(),
           "linear": ref.v.interpolate(limit_direction="forward")}[method]
    np.testing.assert_allclose(got.v.fillna(-999).values, exp.fillna(-999).values)


@pytest.mark.parametrize("method", ["forward", "backward", "linear"])
def test_grouped_fill_never_crosses_groups(spark, method):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v double, g int")
    got = ordered_fill(df, ["k"], ["v"], method, partition_by=["g"]).toPandas().sort_values(["g", "k"])
    ref = pd.DataFrame(rows, columns=["k", "v", "g"]).sort_values(["g", "k"])
    parts = []
    for _, part in ref.groupby("g"):
        parts.append({"forward": part.v.ffill(), "backward": part.v.bfill(),
                      "linear": part.v.interpolate(limit_direction="forward")}[method])
    exp = pd.concat(parts)
    np.testing.assert_allclose(got.v.fillna(-999).values, exp.fillna(-999).values)


def test_folds_contiguous_and_balanced(spark):
    df = spark.createDataFrame([(i,) for i in range(17)], "k long")
    got = contiguous_folds(df, ["k"], 5).toPandas().sort_values("k")
    assert list(got.groupby("fold").size()) == [4, 4, 3, 3, 3]
    assert list(got["fold"]) == sorted(got["fold"])


def test_seeded_split_exact_and_stable(spark):
    rows = [(i * 13,) for i in range(101)]
    one = seeded_split(spark.createDataFrame(rows, "k long").repartition(1), "k", 0.2, 30).toPandas()
    many = seeded_split(spark.createDataFrame(rows[::-1], "k long").repartition(7), "k", 0.2, 30).toPandas()
    assert (one.split == "test").sum() == 21
    assert set(one[one.split == "test"].k) == set(many[many.split == "test"].k)
    other = seeded_split(spark.createDataFrame(rows, "k long"), "k", 0.2, 31).toPandas()
    assert set(other[other.split == "test"].k) != set(one[one.split == "test"].k)
    counted = seeded_split(spark.createDataFrame(rows, "k long"), "k", 30, 30).toPandas()
    assert (counted.split == "test").sum() == 30


def test_sample_n_and_systematic(spark):
    df = spark.createDataFrame([(i,) for i in range(2500)], "k long")
    s = sample_n(df, "k", 100, 7).toPandas()
    assert len(s) == 100 and s.k.is_unique
    assert len(sample_n(df.limit(40), "k", 100, 7).collect()) == 40
    sys = systematic_sample(df, ["k"], 1000).toPandas().sort_values("k")
    assert list(sys.k) == [0, 1000, 2000]


def test_position_on_text_key(spark):
    words = ["b", "ab", "a", "", "zz", "Z", " a", "abé", "abc", "a b"] * 7
    rows = [(w, i) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "w string, i long")
    got = with_position(df, ["w", "i"], n_buckets=4).toPandas()
    expected = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert [(r.w, r.i) for r in got.sort_values("position").itertuples()] == expected


def test_hot_leading_value_is_split_by_second_key(spark):
    # A third of the rows share one leading value; the second key orders them.
    rows = [(5 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long")
    sizes = [r["count"] for r in in_order(df, ["a", "b"], 8).groupBy("__bucket").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 3000 / 8
    got = with_position(df, ["a", "b"], n_buckets=8).toPandas().sort_values(["a", "b"])
    assert list(got["position"]) == list(range(3000))


def test_many_ranges_and_null_keys(spark):
    """The plan stays the same however many ranges there are, and rows with null keys are divided too."""
    rows = [(None if i % 2 else i, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = with_position(df, ["a", "b"], n_buckets=700).orderBy("position").collect()
    assert [r.position for r in got] == list(range(2000))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_codes_and_ranks_follow_value_order(spark):
    rows = [(f"AP0123{i % 50:04d}", "x" if i % 3 else None) for i in range(400)] + [(None, "é")]
    df = spark.createDataFrame(rows, "a string, b string")
    codes = {(r.column_name, r.value): r.code for r in label_codes(df, ["a", "b"]).collect()}
    assert codes == {("b", "x"): 0, ("b", "é"): 1} | {("a", v): i for i, v in enumerate(sorted({a for a, _ in rows if a}))}
    ranked = value_counts(df, "b").orderBy("rank").collect()
    assert [(r.b, r.n, r["rank"]) for r in ranked] == [("x", 266, 1), ("é", 1, 2)] and ranked[0].share == 266 / 267


def test_first_row_of_each_key_and_a_method_per_column(spark):
    """Copies are dropped in their range, and all columns are filled in one pass."""
    rows = [(i, None if i % 3 else float(i), None if i % 4 else i) for i in range(1, 40)]
    ordered = in_order(spark.createDataFrame(rows * 2, "k bigint, a double, b bigint"), ["k"], 4, once=True)
    found = ordered_fill(ordered, ["k"], ["a", "b"], {"a": "linear", "b": "forward"}).orderBy("k").collect()
    assert [r.k for r in found] == list(range(1, 40))
    assert [r.a for r in found] == [None] * 2 + [float(i) for i in range(3, 40)]
    assert [r.b for r in found] == [i // 4 * 4 or None for i in range(1, 40)]
    after = ordered.where(from_first_known(ordered, "b"))
    assert sorted(r.k for r in after.collect()) == list(range(4, 40))
    assert after.where(from_first_known(after.where("a < 0"), "a")).isEmpty()
