"""How likely pending offers are to be issued, learned from all offers already decided."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import standard_scale
from tessera.plans.common import materialize
from tessera.plans.offers import offers, partners

FIGURES = ["offer_coverage_amount", "offer_premium_amount", "offered_nap", "age_at_app_received"]
CATEGORIES = ["product_type", "pmnt_freq_desc", "offer_billing_method", "channel"]
ISSUED, PENDING = "Issued", "Pending"
NOT_ISSUED = ["Declined", "Not Taken", "Withdrawn"]
MAX_STEPS = 1000


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided and pending offers with ``target`` (1: issued, null: pending), clean figures and categories."""
    status = F.col("offer_stat_desc")
    rows = offers(spark, data_dir).select("offer_id", "partner_id", "offer_stat_desc", *FIGURES, *CATEGORIES[:-1]) \
        .where(status.isin(ISSUED, PENDING, *NOT_ISSUED)) \
        .join(partners(spark, data_dir).select("partner_id", "channel"), "partner_id", "left")
    # A missing category is a value of its own, which no text equals.
    known = {c: F.coalesce(F.concat(F.lit("="), c), F.lit("missing")) for c in CATEGORIES}
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for c in FIGURES}
    return rows.withColumns({**known, **finite, "target": F.when(status != PENDING, (status == ISSUED).cast("double"))})


def issue_probabilities(rows: DataFrame) -> DataFrame:
    """``issue_probability`` of each pending row of ``rows``, by logistic regression on the decided ones.

    The fit minimizes the summed log loss plus half the sum of squared weights.  If all
    decided offers ended alike, that is the answer; without decided offers it is null."""
    rows = materialize(rows)
    decided = rows.where(F.col("target").isNotNull())
    figures = decided.agg(F.count("*").alias("n"), F.avg("target").alias("share"), *[F.avg(c).alias(c) for c in FIGURES]).first()
    pending = rows.where(F.col("target").isNull())
    if figures.share in (None, 0.0, 1.0):
        return pending.select("offer_id", F.lit(figures.share).cast("double").alias("issue_probability"), F.lit(figures.n).cast("bigint").alias("n_train"))
    filled = {c: F.coalesce(c, F.lit(figures[c]), F.lit(0.0)) for c in FIGURES}
    decided, pending = decided.withColumns(filled), pending.withColumns(filled)
    stats = {c: decided.agg(F.avg(c), F.stddev_pop(c)).first() for c in FIGURES}
    stats = {c: (mean, spread or 1.0) for c, (mean, spread) in stats.items()}
    codes, flags = [f"__code_{c}" for c in CATEGORIES], [f"__flag_{c}" for c in CATEGORIES]
    fit = Pipeline(stages=[
        # Values met only in pending offers get an indicator that training leaves at weight 0.
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=FIGURES + flags, outputCol="__features"),
        LogisticRegression(featuresCol="__features", labelCol="target", regParam=1.0 / figures.n, standardization=False, tol=1e-10,
                           maxIter=MAX_STEPS, probabilityCol="__probability"),
    ]).fit(standard_scale(decided, FIGURES, stats))
    if fit.stages[-1].summary.totalIterations >= MAX_STEPS:
        raise RuntimeError(f"logistic regression did not converge in {MAX_STEPS} steps")
    return fit.transform(standard_scale(pending, FIGURES, stats)).select(
        "offer_id", vector_to_array("__probability")[1].alias("issue_probability"), F.lit(figures.n).cast("bigint").alias("n_train"))


def pending_offer_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each pending offer is to be issued, so that the desk knows which ones to chase."""
    return issue_probabilities(offer_features(spark, data_dir))
