"""Jobs over student marks: reproducible splits, polynomial and regularized
fits, nearest-neighbour prediction and its tuning, regression trees and
forests, and saved scaler-and-model units.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import neighbours as nn
from tessera.operators import trees
from tessera.operators.features import scaling_stats, standard_scale
from tessera.operators.imputation import drop_incomplete, fill_min_of
from tessera.operators.ordering import contiguous_folds, seeded_split
from tessera.operators.regression import (lasso_from_moments, moments, polynomial_fits, polynomial_value,
                                          regression_metrics, ridge_from_moments)
from tessera.plans.common import distinct_table, materialize, output_folder
from tessera.sources.text import write_csv

MARKS = "student_marks"
FEATURES = ["study_hours", "attendance", "assignments"]
TARGET = "marks"
KEY = "student_id"


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_table(spark, data_dir, MARKS)


def complete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct students with all three features and marks (filtered before
    de-duplication, so the predicate reaches the scan)."""
    present = None
    for c in FEATURES + [TARGET]:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    return distinct_table(spark, data_dir, MARKS, where=present)


def split_marks_train_test(spark: SparkSession, data_dir: str, test_size=0.2, seed: int = 30) -> DataFrame:
    """Seeded train/test tag per distinct student, exact test size."""
    return seeded_split(students(spark, data_dir).select(KEY), KEY, test_size, seed)


def marks_fill_min(spark: SparkSession, data_dir: str, source: str = "study_hours") -> DataFrame:
    """Every missing student figure replaced by the minimum of ``source``."""
    cols = FEATURES + [TARGET]
    return fill_min_of(students(spark, data_dir).select(KEY, *cols), cols, source)


# ----- polynomial degree ---------------------------------------------------------

def _poly_rows(spark, data_dir):
    return drop_incomplete(students(spark, data_dir), ["study_hours", TARGET]).select("study_hours", TARGET)


def polynomial_degrees(spark: SparkSession, data_dir: str, max_degree: int = 5):
    rows = materialize(_poly_rows(spark, data_dir))
    fits = polynomial_fits(rows, "study_hours", TARGET, max_degree)
    exprs = [regression_metrics(rows.withColumn("__p", polynomial_value(f, F.col("study_hours"))),
                                TARGET, "__p").select(F.lit(d).alias("degree"), "r2")
             for d, f in enumerate(fits, start=1)]
    out = exprs[0]
    for e in exprs[1:]:
        out = out.unionByName(e)
    scores = {r["degree"]: r["r2"] for r in out.collect()}
    best = max(round(v, 9) for v in scores.values())
    chosen = min(d for d, v in scores.items() if round(v, 9) == best)
    return rows, fits, scores, chosen


def marks_polynomial_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """r2 of polynomial fits of marks on study hours, degrees 1..5, and the
    first degree reaching the best fit."""
    _, _, scores, chosen = polynomial_degrees(spark, data_dir)
    return spark.createDataFrame([(d, float(scores[d]), d == chosen) for d in sorted(scores)],
                                 "degree int, r2 double, chosen boolean")


def marks_fitted_curve(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Predicted marks of the chosen polynomial at evenly spaced study hours."""
    rows, fits, _, chosen = polynomial_degrees(spark, data_dir)
    lo, hi = rows.agg(F.min("study_hours"), F.max("study_hours")).first()
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("i"))
    grid = grid.withColumn("x", F.lit(float(lo)) + F.col("i") * F.lit(float(step)))
    return grid.withColumn("predicted", polynomial_value(fits[chosen - 1], F.col("x")))


def marks_regularized_coefficients(spark: SparkSession, data_dir: str, ridge_alpha: float = 0.1,
                                   lasso_alpha: float = 2.19) -> DataFrame:
    """Ridge and lasso weights for marks on the three unscaled features."""
    m = moments(complete_students(spark, data_dir), FEATURES, TARGET)
    rows = [("ridge", t, v) for t, v in ridge_from_moments(m, FEATURES, ridge_alpha).terms()]
    rows += [("lasso", t, v) for t, v in lasso_from_moments(m, FEATURES, lasso_alpha).terms()]
    return spark.createDataFrame(rows, "model string, term string, value double")


# ----- nearest neighbours --------------------------------------------------------

def knn_split(spark: SparkSession, data_dir: str, seed: int = 30, test_size=0.2):
    """Complete students split 80/20 (seeded), standardized with train statistics."""
    rows = seeded_split(complete_students(spark, data_dir), KEY, test_size, seed)
    rows = materialize(rows)
    train = rows.where(F.col("split") == "train")
    stats = scaling_stats(train, FEATURES)
    scaled = rows.withColumns({f"__z_{c}": (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])
                               for c in FEATURES})
    return materialize(scaled), [f"__z_{c}" for c in FEATURES]


def knn_test_neighbours(spark: SparkSession, data_dir: str, k: int):
    rows, z = knn_split(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    found = nn.nearest(train, test, KEY, z, TARGET, k)
    keyed = test.withColumn("__x", F.array(*[F.col(c) for c in z]))
    return keyed.join(found.withColumnRenamed("x", "__x"), "__x", "left")


def marks_knn_job(spark: SparkSession, data_dir: str, k: int = 2, out_dir: str | None = None) -> DataFrame:
    """Test marks predicted from the two nearest training students, exported
    as a header-first actual-versus-predicted file."""
    scored = knn_test_neighbours(spark, data_dir, k)
    out = materialize(scored.select(KEY, *FEATURES, F.col(TARGET).cast("double").alias("actual"),
                                    nn.mean_of_first(F.col("neighbours"), k).alias("predicted")))
    path = os.path.join(output_folder(spark, "marks_knn_job", out_dir), "actual_vs_predicted")
    write_csv(out.orderBy(KEY), path)
    return out


def marks_knn_k_sweep(spark: SparkSession, data_dir: str, k_max: int = 12) -> DataFrame:
    """Holdout mae and rmse of neighbour prediction for k = 1..k_max, from one
    search for the k_max nearest."""
    scored = knn_test_neighbours(spark, data_dir, k_max)
    per = scored.select(F.col(TARGET).cast("double").alias("y"), "neighbours",
                        F.explode(F.sequence(F.lit(1), F.lit(k_max))).alias("k"))
    per = per.withColumn("p", nn.mean_of_first(F.col("neighbours"), F.col("k")))
    err = F.col("y") - F.col("p")
    return per.groupBy("k").agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))


def marks_knn_grid_search(spark: SparkSession, data_dir: str, ks=range(2, 16), folds: int = 3) -> DataFrame:
    """Mean held-out r2 over contiguous folds for each neighbour count."""
    rows = complete_students(spark, data_dir)
    rows = standard_scale(rows.withColumns({f"__z_{c}": F.col(c).cast("double") for c in FEATURES}),
                          [f"__z_{c}" for c in FEATURES])
    z = [f"__z_{c}" for c in FEATURES]
    rows = materialize(contiguous_folds(rows, [KEY], folds))
    k_max = max(ks)
    k_list = F.array(*[F.lit(int(k)) for k in ks])
    parts = []
    for f in range(folds):
        held = rows.where(F.col("fold") == f)
        found = nn.nearest(rows.where(F.col("fold") != f), held, KEY, z, TARGET, k_max)
        keyed = held.withColumn("__x", F.array(*[F.col(c) for c in z])) \
            .join(found.withColumnRenamed("x", "__x"), "__x", "left")
        per = keyed.select(F.col(TARGET).cast("double").alias("y"), "neighbours", F.explode(k_list).alias("k"))
        per = per.withColumn("p", nn.mean_of_first(F.col("neighbours"), F.col("k")))
        err = F.col("y") - F.col("p")
        parts.append(per.groupBy("k").agg(
            (1 - F.sum(err * err) / (F.var_pop("y") * F.count(F.lit(1)))).alias("r2")).withColumn("fold", F.lit(f)))
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    scores = {r["k"]: r["m"] for r in allf.groupBy("k").agg(F.avg("r2").alias("m")).collect()}
    best = min(scores, key=lambda k: (-scores[k], k))
    return spark.createDataFrame([(int(k), float(scores[k]), k == best) for k in sorted(scores)],
                                 "k int, mean_r2 double, best boolean")


def marks_knn_approx(spark: SparkSession, data_dir: str, k: int = 5, cell: float = 0.5) -> DataFrame:
    """Approximate 5-nearest-neighbour marks for every unlabelled student.

    Candidates are the training rows in the query's grid cell and the
    neighbouring cells (an equi-join on cell ids, so the work per query is
    bounded by the local density); a query with fewer than k candidates falls
    back to the exact search."""
    labelled = complete_students(spark, data_dir)
    stats = scaling_stats(labelled, FEATURES)
    z = [f"__z_{c}" for c in FEATURES]

    def scale(df):
        return df.withColumns({f"__z_{c}": (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])
                               for c in FEATURES})

    train = materialize(scale(labelled))
    query = drop_incomplete(students(spark, data_dir).where(F.col(TARGET).isNull()), FEATURES)
    query = materialize(scale(query))
    # Rows with equal features share their neighbours: both sides are searched by distinct vectors.
    def cell_of(x):
        return F.transform(x, lambda v: F.floor(v / F.lit(cell)).cast("int"))

    entries = nn.collapse_training(train, KEY, z, TARGET, k).withColumn("cell", cell_of("x"))
    query = query.withColumn("__x", F.array(*z))
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    off = F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])).alias("off")
    qcell = query.select("__x").distinct().select("__x", cell_of("__x").alias("home"), off)
    qcell = qcell.select("__x", F.zip_with("home", "off", lambda a, b: a + b).alias("cell"))
    dist = F.sqrt(sum((F.col("__x")[i] - F.col("x")[i]) ** 2 for i in range(len(z))))
    cand = qcell.join(entries, "cell").select("__x", dist.alias("dist"), "key", "y",
                                              F.pmod(F.xxhash64("key"), F.lit(nn.KEY_SALT)).alias("part"))
    # Each part of a vector's candidates keeps its k nearest, so the lists below stay short in dense cells.
    rank = F.row_number().over(Window.partitionBy("__x", "part").orderBy("dist", "key"))
    firsts = cand.withColumn("rank", rank).where(F.col("rank") <= k)
    best = firsts.groupBy("__x").agg(F.slice(F.array_sort(F.collect_list(F.struct("dist", "key", "y"))), 1, k).alias("neighbours"))
    enough = best.where(F.size("neighbours") >= k)
    approx = query.join(enough, "__x").select(KEY, nn.mean_of_first(F.col("neighbours"), k).alias("predicted"))
    short = query.join(enough.select("__x"), "__x", "left_anti").drop("__x")
    exact = nn.knn_predict(train, short, KEY, z, TARGET, k).select(KEY, "predicted")
    return approx.unionByName(exact)


# ----- trees and forests ---------------------------------------------------------

def holdout_rows(spark: SparkSession, data_dir: str, seed: int, test_rows: int = 30, scale: bool = True):
    rows = materialize(seeded_split(complete_students(spark, data_dir), KEY, int(test_rows), seed))
    feats = FEATURES
    if scale:
        stats = scaling_stats(rows.where(F.col("split") == "train"), FEATURES)
        rows = rows.withColumns({f"__z_{c}": (F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])
                                 for c in FEATURES})
        feats = [f"__z_{c}" for c in FEATURES]
    return materialize(rows), feats


def marks_tree_depth_sweep(spark: SparkSession, data_dir: str, depths=range(1, 22), min_split: int = 20,
                           seed: int = 50) -> DataFrame:
    """Holdout mae and rmse of regression trees of depth 1..21 that split only
    nodes of at least ``min_split`` rows; one deep fit, cut per depth."""
    rows, feats = holdout_rows(spark, data_dir, seed)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    nodes = trees.node_table(spark, trees.fit_tree(train, feats, TARGET, max(depths), seed))
    depths = list(depths)
    scored = trees.cut_predictions(test.select(TARGET, *feats), nodes, feats, [(d, min_split) for d in depths])
    per = scored.select(F.col(TARGET).cast("double").alias("y"),
                        F.posexplode("cut_predictions").alias("j", "p"))
    err = F.col("y") - F.col("p")
    out = per.groupBy("j").agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    depth_of = F.element_at(F.array(*[F.lit(int(d)) for d in depths]), F.col("j") + 1)
    return out.select(depth_of.alias("max_depth"), "mae", "rmse")


def marks_tree_grid_search(spark: SparkSession, data_dir: str, depths=range(2, 11), splits=(10, 60),
                           folds: int = 5) -> DataFrame:
    """Cross-validated (depth, split size) of a marks tree by negative MSE,
    with one depth-10 fit per fold cut to every candidate."""
    rows = complete_students(spark, data_dir)
    rows = standard_scale(rows.withColumns({f"__z_{c}": F.col(c).cast("double") for c in FEATURES}),
                          [f"__z_{c}" for c in FEATURES])
    feats = [f"__z_{c}" for c in FEATURES]
    rows = materialize(contiguous_folds(rows, [KEY], folds))
    grid = [(d, s) for d in depths for s in splits]
    totals = [0.0] * len(grid)
    for f in range(folds):
        nodes = trees.node_table(spark, trees.fit_tree(rows.where(F.col("fold") != f), feats, TARGET,
                                                       max(depths), 42))
        held = rows.where(F.col("fold") == f).select(TARGET, *feats)
        scored = trees.cut_predictions(held, nodes, feats, grid)
        per = scored.select(F.col(TARGET).cast("double").alias("y"), F.posexplode("cut_predictions").alias("j", "p"))
        for r in per.groupBy("j").agg(F.avg((F.col("y") - F.col("p")) ** 2).alias("mse")).collect():
            totals[r["j"]] += r["mse"]
    scores = [-t / folds for t in totals]
    best = max(range(len(grid)), key=lambda i: (scores[i], -i))
    return spark.createDataFrame([(d, s, float(scores[i]), i == best) for i, (d, s) in enumerate(grid)],
                                 "max_depth int, min_samples_split int, mean_neg_mse double, best boolean")


def marks_tree_nodes(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Node table of a depth-10 regression tree on standardized features."""
    rows = complete_students(spark, data_dir)
    rows = standard_scale(rows, FEATURES)
    model = trees.fit_tree(rows, FEATURES, TARGET, depth, 42)
    return trees.nodes_frame(spark, trees.node_table(spark, model), FEATURES)


def _forest_holdout(spark, data_dir, n_trees, depth):
    rows, feats = holdout_rows(spark, data_dir, 42, scale=False)
    model = trees.fit_forest(rows.where(F.col("split") == "train"), feats, TARGET, n_trees, depth, 42)
    scored = trees.predict_with(model, rows.where(F.col("split") == "test"), feats, "__p")
    return regression_metrics(scored, TARGET, "__p")


def marks_random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of a 37-tree, depth-10 random forest (seed 42)."""
    return _forest_holdout(spark, data_dir, 37, 10)


def marks_bagging_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of ten bagged full-depth regression trees."""
    return _forest_holdout(spark, data_dir, 10, trees.MAX_DEPTH)


def marks_svr_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian-kernel support-vector regression of marks (kernel approximated
    by random Fourier features) on a 30-row seeded holdout."""
    from tessera.operators.kernels import fit_svr_rff
    rows, feats = holdout_rows(spark, data_dir, 42)
    train = rows.where(F.col("split") == "train")
    var_all = train.select(F.explode(F.array(*[F.col(c) for c in feats])).alias("v")).agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(feats) * (var_all or 1.0))
    model = fit_svr_rff(train, feats, TARGET, gamma=gamma, c=1.0, epsilon=0.1, seed=42)
    test = rows.where(F.col("split") == "test")
    return model.transform(test).select(KEY, F.col(TARGET).cast("double").alias("actual"),
                                        F.col("prediction").alias("predicted"))


# ----- saved units ----------------------------------------------------------------

def fit_marks_unit(train: DataFrame, trees_n: int = 37, depth: int = 10, seed: int = 42) -> PipelineModel:
    """A standardizer and random forest for marks, fitted as one pipeline."""
    data = train.withColumns({c: F.col(c).cast("double") for c in FEATURES}) \
        .withColumn("__label", F.col(TARGET).cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="__raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="__raw_features", outputCol="__features", withMean=True, withStd=True),
        RandomForestRegressor(featuresCol="__features", labelCol="__label", predictionCol="prediction",
                              numTrees=trees_n, maxDepth=depth, seed=seed, featureSubsetStrategy="all",
                              maxBins=trees.DEFAULT_BINS),
    ])
    return pipe.fit(data)


def score_unit(unit: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Score rows with a saved unit; null when any feature is missing."""
    complete = None
    for c in FEATURES:
        ok = F.col(c).isNotNull()
        complete = ok if complete is None else complete & ok
    data = df.withColumns({f"__in_{c}": F.col(c).cast("double") for c in FEATURES})
    renamed = data
    for c in FEATURES:
        renamed = renamed.withColumnRenamed(c, f"__orig_{c}").withColumnRenamed(f"__in_{c}", c)
    scored = unit.transform(renamed)
    for c in FEATURES:
        scored = scored.drop(c).withColumnRenamed(f"__orig_{c}", c)
    return scored.withColumn(name, F.when(complete, F.col("prediction"))) \
        .drop("prediction", "__raw_features", "__features")


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of a fitted unit before saving and after loading it back."""
    unit = fit_marks_unit(complete_students(spark, data_dir))
    path = os.path.join(output_folder(spark, "model_roundtrip", out_dir), "marks_unit")
    unit.write().save(path)
    loaded = PipelineModel.load(path)
    rows = drop_incomplete(students(spark, data_dir), FEATURES).select(KEY, *FEATURES)
    before = score_unit(unit, rows, "before").select(KEY, "before")
    after = score_unit(loaded, rows, "after").select(KEY, "after")
    return before.join(after, KEY)


def score_new_students(spark: SparkSession, data_dir: str, unit_path: str | None = None) -> DataFrame:
    """Marks predicted by a saved unit for every student lacking marks.

    Without ``unit_path`` a unit is first fitted on the complete students and
    saved, then loaded back, so scoring always goes through storage."""
    if unit_path is None:
        unit_path = os.path.join(output_folder(spark, "score_new_students"), "marks_unit")
        fit_marks_unit(complete_students(spark, data_dir)).write().save(unit_path)
    unit = PipelineModel.load(unit_path)
    pending = distinct_table(spark, data_dir, MARKS, where=F.col(TARGET).isNull()).select(KEY, *FEATURES)
    return score_unit(unit, pending, "predicted_marks").select(KEY, *FEATURES, "predicted_marks")



def read_marks_text(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Student marks from header-first comma-separated text with the declared
    schema; lines that do not fit are written to ``quarantine_path`` with
    their raw text instead of being returned."""
    from tessera.sources.tables import MARKS_SCHEMA
    from tessera.sources.text import read_csv_checked
    good, bad = read_csv_checked(spark, path, MARKS_SCHEMA)
    if quarantine_path:
        bad.write.mode("errorifexists").parquet(quarantine_path)
    return good


def marks_forest_grid_search(spark: SparkSession, data_dir: str, max_trees: int = 199, depths=range(2, 11),
                             folds: int = 5, seed: int = 42, parallelism: int = 1) -> DataFrame:
    """Mean held-out r2 over contiguous folds of every (tree count, depth)
    forest, tree counts 1..199 and depths 2..10.

    Every split considers all features and the bootstrap draws do not depend
    on depth, so the depth-d forest is the deepest forest cut at depth d and
    the n-tree forest is its first n trees: one fit per fold scores the grid."""
    from concurrent.futures import ThreadPoolExecutor
    rows = materialize(contiguous_folds(complete_students(spark, data_dir), [KEY], folds))
    depths = list(depths)

    def fold_scores(f):
        model = trees.fit_forest(rows.where(F.col("fold") != f), FEATURES, TARGET, max_trees, max(depths), seed)
        forest = trees.forest_nodes(spark, model)
        errs = trees.forest_prefix_errors(rows.where(F.col("fold") == f), forest, FEATURES, TARGET, depths)
        tss = F.col("sum_y2") - F.col("sum_y") * F.col("sum_y") / F.col("count")
        r2 = F.when(tss > 0, 1 - F.col("sse") / tss).when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
        return {(r["n_trees"], r["max_depth"]): r["r2"] for r in errs.select("n_trees", "max_depth", r2.alias("r2")).collect()}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        per_fold = list(pool.map(fold_scores, range(folds)))
    grid = [(n, d) for n in range(1, max_trees + 1) for d in depths]
    scores = {g: sum(p[g] for p in per_fold) / folds for g in grid}
    best = max(range(len(grid)), key=lambda i: (scores[grid[i]], -i))
    return spark.createDataFrame([(n, d, float(scores[(n, d)]), i == best) for i, (n, d) in enumerate(grid)],
                                 "n_trees int, max_depth int, mean_r2 double, best boolean")
