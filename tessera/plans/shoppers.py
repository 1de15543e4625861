"""Jobs over shopper profiles: encoding and scaling, distribution tables,
segmentation with k-means and the measures used to choose a segment count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering as clu
from tessera.operators import distributions as dist
from tessera.operators import profiling as prof
from tessera.operators.features import label_codes, label_encode, one_hot, one_hot_long, standard_scale
from tessera.operators.imputation import drop_incomplete, fill_constant
from tessera.plans.common import materialize, raw
from tessera.sources.tables import SCHEMAS

SHOPPERS = "shoppers"

# Demographic text columns encoded as integer codes.
DEMOGRAPHICS = ["gender", "city", "membership", "occupation"]

# Shopper figures scaled or imputed together.
FIGURES = ["age", "income", "budget", "spending_score", "savings"]

# Figures whose within-group spread is measured against membership tier.
TIER_FIGURES = ["age", "income", "spending_score", "savings"]

# Numeric features of the demographic segmentation, after the four codes.
SEGMENT_FIGURES = ["age", "income", "spending_score", "savings"]

# Budget segmentation inputs before the occupation indicators.
BUDGET_FIGURES = ["income", "budget", "rented_house", "insurance"]

SWEEP_KS = list(range(2, 11))


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shopper rows (whole-row repeats once), NaN as null."""
    from tessera.functions.columns import nan_to_null
    return nan_to_null(raw(spark, data_dir, SHOPPERS).distinct())


def dedup_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each repeated shopper row, all columns unchanged."""
    return raw(spark, data_dir, SHOPPERS).distinct()


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and whether any row repeats, per raw table."""
    parts = [prof.duplicate_summary(raw(spark, data_dir, name), name) for name in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_encode_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code tables of the demographic columns, in binary value order."""
    return label_codes(raw(spark, data_dir, SHOPPERS), DEMOGRAPHICS)


def one_hot_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form occupation indicators for every shopper and category."""
    return one_hot_long(shoppers(spark, data_dir), "customer_id", "occupation")


def standard_scale_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper figures centred and scaled by population mean and deviation."""
    df = shoppers(spark, data_dir).select("customer_id", *FIGURES)
    return standard_scale(df, FIGURES)


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age on a 200-point grid."""
    return dist.kde_grid(raw(spark, data_dir, SHOPPERS), "age", 200, 3.0)


def spending_violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of spending score per membership tier on a 100-point grid
    reaching two bandwidths past the data."""
    return dist.grouped_kde(raw(spark, data_dir, SHOPPERS), "spending_score", "membership", 100, 2.0)


def income_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical cumulative distribution of income over distinct shoppers."""
    return dist.ecdf(shoppers(spark, data_dir), "income")


def shopper_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten joint bin counts of income, budget and savings."""
    return dist.pair_grid(raw(spark, data_dir, SHOPPERS), ["income", "budget", "savings"], 10)


def age_spending_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicity of each (age, spending score) point per gender."""
    return dist.point_counts(raw(spark, data_dir, SHOPPERS), "age", "spending_score", "gender")


# ----- tier spread and silhouettes ---------------------------------------------

def tier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shoppers with all tier figures, standardized, with a tier code."""
    df = drop_incomplete(shoppers(spark, data_dir), TIER_FIGURES)
    df = standard_scale(df.select("customer_id", "membership", *TIER_FIGURES), TIER_FIGURES)
    codes = label_codes(df, ["membership"]).select(F.col("value").alias("membership"),
                                                   F.col("code").alias("tier"))
    return materialize(df.join(codes, "membership", "left")
                       .withColumn("tier", F.coalesce("tier", F.lit(-1))))


def cluster_inertia_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-tier sum of squares of standardized figures, plus the total."""
    return clu.within_ss(tier_rows(spark, data_dir), TIER_FIGURES, "membership")


def _tier_silhouette(spark, data_dir, anchors_m: int | None):
    rows = tier_rows(spark, data_dir)
    anchors = None if anchors_m is None else clu.hash_anchors(rows, "customer_id", anchors_m)
    scores = clu.silhouette_rows(rows, "customer_id", TIER_FIGURES, ["tier"], anchors)
    return rows, scores


def silhouette_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of shoppers grouped by tier: per tier and overall."""
    rows, scores = _tier_silhouette(spark, data_dir, None)
    named = scores.join(rows.select("customer_id", "membership"), "customer_id")
    per = named.groupBy("membership").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                          F.avg("score").alias("silhouette"))
    overall = named.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("score").alias("silhouette")) \
        .select(F.lit(None).cast("string").alias("membership"), "n", "silhouette")
    return per.unionByName(overall)


def silhouette_sampled(spark: SparkSession, data_dir: str, m: int = 10000) -> DataFrame:
    """Silhouette estimated from ``m`` seeded-hash anchor rows scored against all rows."""
    _, scores = _tier_silhouette(spark, data_dir, m)
    return scores.agg(F.count(F.lit(1)).cast("bigint").alias("anchors"), F.avg("score").alias("silhouette"))


# ----- segmentation -------------------------------------------------------------

def segment_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete distinct shoppers with label codes and the eight standardized features."""
    df = drop_incomplete(shoppers(spark, data_dir), DEMOGRAPHICS + SEGMENT_FIGURES)
    df = label_encode(df, DEMOGRAPHICS)
    features = [f"le_{c}" for c in DEMOGRAPHICS] + SEGMENT_FIGURES
    scaled = standard_scale(df.withColumns({f"__z_{c}": F.col(c).cast("double") for c in features}),
                            [f"__z_{c}" for c in features])
    return materialize(scaled), [f"__z_{c}" for c in features]


def segment_shoppers(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 50) -> DataFrame:
    """Four shopper segments on label-encoded demographics and spending figures."""
    rows, features = segment_features(spark, data_dir)
    out = clu.kmeans(rows, features, k, seed)
    return out.select("customer_id", *[F.col(f"le_{c}").cast("int") for c in DEMOGRAPHICS],
                      F.col("cluster").cast("int"))


def describe_segments(rows: DataFrame, texts: list[str], figures: list[str], segment: str = "cluster") -> DataFrame:
    """Per segment and feature: the segment's size, its mean, the mean over all rows, and
    for each of ``texts`` (whose codes are averaged) the segment's most frequent text.

    Ties go to the first text in binary order.  Texts are counted per value before they are ranked."""
    codes = {**{c: f"le_{c}" for c in texts}, **{c: c for c in figures}}
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(code).cast("double").alias("number"),
                               (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text")) for c, code in codes.items()])
    long = rows.select(segment, F.explode(cells).alias("cell")).select(segment, "cell.*")
    # Of a figure every value counts under one null text.
    counts = long.groupBy(segment, "feature", "text").agg(F.count("*").alias("n"), F.sum("number").alias("total"))
    overall = counts.groupBy("feature").agg((F.sum("total") / F.sum("n")).alias("overall_mean"))
    return counts.groupBy(segment, "feature").agg(
        F.sum("n").alias("n_customers"), (F.sum("total") / F.sum("n")).alias("mean"),
        F.min_by("text", F.struct(-F.col("n"), F.col("text"))).alias("top_value")) \
        .join(overall, "feature").select(segment, "feature", "n_customers", "mean", "overall_mean", "top_value")


def shopper_segment_profile(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 50) -> DataFrame:
    """What sets each shopper segment apart: its size, averages and most common categories beside the whole."""
    rows, features = segment_features(spark, data_dir)
    return describe_segments(clu.kmeans(rows, features, k, seed), DEMOGRAPHICS, SEGMENT_FIGURES)


def k_sweep(rows: DataFrame, key: str, features: list[str], ks: list[int], seed: int,
            parallelism: int = 4) -> DataFrame:
    """wcss and exact silhouette of a seeded k-means for each k in ``ks``; the
    fits run concurrently and the silhouettes of all k share one blocked
    distance pass."""
    from concurrent.futures import ThreadPoolExecutor
    base = rows.select(key, *features)

    def fit(k):
        return materialize(clu.kmeans(base, features, k, seed, name=f"__k{k}").select(key, f"__k{k}"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(fit, ks))
    labelled = base
    names = []
    for k, f in zip(ks, fitted):
        labelled = labelled.join(f, key)
        names.append(f"__k{k}")
    labelled = materialize(labelled)
    wcss = [clu.within_ss(labelled, features, n).where(F.col(n).isNull())
            .select(F.lit(k).alias("k"), "wcss") for k, n in zip(ks, names)]
    wc = wcss[0]
    for w in wcss[1:]:
        wc = wc.unionByName(w)
    scores = clu.silhouette_rows(labelled, key, features, names)
    sil = scores.groupBy("labeling").agg(F.avg("score").alias("silhouette"))
    ks_df = rows.sparkSession.createDataFrame([(i, k) for i, k in enumerate(ks)], "labeling int, k int")
    return ks_df.join(sil, "labeling").join(wc, "k").select(F.col("k").cast("int"), "wcss", "silhouette")


def shoppers_k_sweep(spark: SparkSession, data_dir: str, seed: int = 50) -> DataFrame:
    """Elbow and silhouette curve over segment counts 2..10 for shoppers."""
    rows, features = segment_features(spark, data_dir)
    return k_sweep(rows, "customer_id", features, SWEEP_KS, seed)


def segment_budgets(spark: SparkSession, data_dir: str, k: int = 2, seed: int = 50) -> DataFrame:
    """Two segments of reachable shoppers by income, budget, housing, insurance
    and one-hot occupation (unscaled); cluster 0 is the larger."""
    df = raw(spark, data_dir, SHOPPERS).where(F.col("phn_no").isNotNull())
    df = fill_constant(df, {"mail": "unknown"}).distinct()
    from tessera.functions.columns import nan_to_null
    df = drop_incomplete(nan_to_null(df), BUDGET_FIGURES + ["occupation"])
    df = one_hot(df, "occupation")
    indicators = [c for c in df.columns if c.startswith("occupation_")]
    feats = BUDGET_FIGURES + indicators
    df = materialize(df.withColumns({c: F.col(c).cast("double") for c in indicators}))
    return clu.kmeans(df, feats, k, seed, largest_first=True).select("customer_id", "mail", "cluster")


def shoppers_knn_impute(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Missing shopper figures filled with the mean of the two most similar
    shoppers that have the value (null-aware distance on unscaled figures)."""
    from tessera.operators.imputation import knn_impute
    df = shoppers(spark, data_dir).select("customer_id", *FIGURES)
    return knn_impute(df, "customer_id", FIGURES, k)
