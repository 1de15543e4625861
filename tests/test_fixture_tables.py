"""Small made-up tables with hand-worked expected values for the repair,
metric, join and window operators."""

import math

from tessera.operators.features import one_hot_long
from tessera.operators.imputation import fill_constant, fill_mean, fill_median, fill_min_of, fill_mode
from tessera.operators.ordering import ordered_fill
from tessera.operators.profiling import correlated_pairs
from tessera.operators.regression import regression_metrics
from tessera.operators.relational import concat_rows, extremes, join_with_suffixes, rows_at_max, top_n


def _holes(spark):
    """Readings of two gauges with gaps."""
    rows = [(0, 7.0, None), (1, 3.0, 8.0), (2, None, 2.0), (3, 13.0, None), (4, 9.0, 6.0), (5, 8.0, 4.0)]
    return spark.createDataFrame(rows, "id long, A double, B double")


def _cells(df):
    p = df.toPandas().sort_values("id").set_index("id")
    return p.loc[2, "A"], p.loc[0, "B"], p.loc[3, "B"]


def test_fill_statistics(spark):
    h = _holes(spark)
    assert _cells(fill_mean(h, ["A", "B"])) == (8.0, 5.0, 5.0)
    assert _cells(fill_median(h, ["A", "B"])) == (8.0, 5.0, 5.0)
    assert _cells(fill_mode(h, ["A", "B"])) == (3.0, 2.0, 2.0)
    assert _cells(fill_min_of(h, ["A", "B"], "A")) == (3.0, 3.0, 3.0)
    assert _cells(fill_constant(h, {"A": -1.0, "B": 0.5})) == (-1.0, 0.5, 0.5)


def test_ordered_fills(spark):
    h = _holes(spark)
    f = _cells(ordered_fill(h, ["id"], ["A", "B"], "forward"))
    assert f[0] == 3.0 and math.isnan(f[1]) and f[2] == 2.0
    assert _cells(ordered_fill(h, ["id"], ["A", "B"], "backward")) == (13.0, 8.0, 6.0)
    lin = _cells(ordered_fill(h, ["id"], ["A", "B"], "linear"))
    assert lin[0] == 8.0 and math.isnan(lin[1]) and lin[2] == 4.0


def test_scored_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 19.0), (40.0, 44.0), (50.0, 47.0)], "actual double, predicted double")
    m = regression_metrics(df, "actual", "predicted").first()
    assert math.isclose(m["mae"], 2.5)
    assert math.isclose(m["mse"], 7.5)
    assert math.isclose(m["rmse"], 7.5 ** 0.5)
    assert math.isclose(m["mape"], (0.2 + 0.05 + 0.1 + 0.06) / 4)
    assert math.isclose(m["r2"], 1 - 30 / 1000)


def test_constant_target_r2(spark):
    exact = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    off = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "y double, p double")
    assert regression_metrics(exact, "y", "p").first()["r2"] == 1.0
    assert regression_metrics(off, "y", "p").first()["r2"] == 0.0


def test_joins_and_pages(spark):
    boats = spark.createDataFrame([("Heron", "north", 12), ("Gull", "south", 7), ("Tern", "west", 30)], "boat string, pier string, crates long")
    visits = spark.createDataFrame([("Heron", "north", 5), ("Plover", "south", 21), ("Stilt", "west", 18), ("Knot", "south", 21)],
                                   "boat string, pier string, crates long")
    assert join_with_suffixes(boats, visits, ["boat"]).count() == 1
    by_pier = join_with_suffixes(boats, visits, ["pier"])
    assert by_pier.count() == 4 and {"boat_x", "boat_y", "crates_x"} <= set(by_pier.columns)
    assert join_with_suffixes(boats, visits, ["boat"], "left").count() == 3
    assert sorted(r.boat for r in rows_at_max(visits, "crates").collect()) == ["Knot", "Plover"]
    assert [r.boat for r in top_n(visits, ["crates"], 2).orderBy("rank").collect()] == ["Heron", "Stilt"]
    ends = extremes(boats, "crates", ["boat"], 1).collect()
    assert {(r.side, r.boat) for r in ends} == {("top", "Tern"), ("bottom", "Gull")}


def test_concat_keeps_the_order_of_each_batch(spark):
    first = spark.createDataFrame([("d", 4), ("a", 1), ("c", 3)], "label string, size long")
    second = spark.createDataFrame([(9, "b"), (8, "a")], "size long, label string")
    out = concat_rows([first, second.drop("size")], ["label"]).toPandas().sort_values("position")
    assert list(out.position) == list(range(5))
    assert list(out.label) == ["a", "c", "d", "a", "b"] and list(out.source) == [0, 0, 0, 1, 1]
    assert out["size"].isna().sum() == 2


def test_more_categories_than_columns_could_hold(spark):
    rows = spark.range(1200).selectExpr("id", "cast(id as string) as code")
    found = one_hot_long(rows, "id", "code").groupBy("id").agg({"indicator": "sum", "*": "count"}).toPandas()
    assert len(found) == 1200 and (found["sum(indicator)"] == 1).all() and (found["count(1)"] == 1200).all()


def test_given_columns_replace_the_correlation_threshold(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 1.0), (3.0, 5.9, 4.0), (4.0, 8.2, 2.0)], "a double, b double, c double")
    pairs = lambda **k: {(r.feature_a, r.feature_b, r.dropped) for r in correlated_pairs(df, ["a", "b", "c"], **k).collect()}
    assert pairs() == {("a", "b", "b")}
    assert pairs(given=["a"]) == {("a", "b", "a"), ("a", "c", "a")}
