"""Jobs over house listings: the price-on-area line, its error metrics, and
prices for listings that lack one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.regression import moments, regression_metrics, ridge_from_moments
from tessera.plans.common import distinct_table

HOUSES = "house_listings"


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings with both area and price (filtered before de-duplication)."""
    present = None
    for c in ("area_sqft", "price_lakhs"):
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        present = ok if present is None else present & ok
    return distinct_table(spark, data_dir, HOUSES, nan_as_null=True, where=present)


def fit_price_line(spark: SparkSession, data_dir: str):
    """Least squares of price on area over distinct priced listings."""
    rows = priced_listings(spark, data_dir)
    m = moments(rows, ["area_sqft"], "price_lakhs")
    if m.n < 2 or m.cov_xx[0, 0] <= 0:
        raise ValueError("the price line needs at least two listings with different areas")
    return rows, m, ridge_from_moments(m, ["area_sqft"], 0.0)


def house_price_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, slope, intercept and r2 of the price-on-area line."""
    rows, m, fit = fit_price_line(spark, data_dir)
    scored = rows.withColumn("__p", fit.predict())
    r2 = regression_metrics(scored, "price_lakhs", "__p").select("r2")
    return r2.select(F.lit(int(m.n)).cast("bigint").alias("n"), F.lit(float(fit.weights[0])).alias("slope"),
                     F.lit(float(fit.intercept)).alias("intercept"), "r2")


def house_price_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """mae, mse, rmse, mape and r2 of the line on the listings it was fitted to."""
    rows, _, fit = fit_price_line(spark, data_dir)
    return regression_metrics(rows.withColumn("__p", fit.predict()), "price_lakhs", "__p")


def predict_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted prices for distinct listings without one."""
    _, _, fit = fit_price_line(spark, data_dir)
    lacking = F.col("price_lakhs").isNull() | F.isnan("price_lakhs")
    missing = distinct_table(spark, data_dir, HOUSES, nan_as_null=True, where=lacking)
    if missing.limit(1).count() == 0:
        raise ValueError("no listing lacks a price")
    return missing.select("listing_id", "area_sqft", "listed_on", fit.predict().alias("predicted_price_lakhs"))
