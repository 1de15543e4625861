"""What to make of a refinance forecast: how well it would have done in past years, how
wide it may miss, how it compares with last year and with other mortgage rates, and
whether its inputs have drifted away from those it was trained on.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.distributions import exact_quantiles
from tessera.operators.ordering import with_position
from tessera.operators.regression import metric_aggs
from tessera.plans.common import materialize, output_folder
from tessera.plans.forecast import TARGET, fit_forecast_unit, labelled_rows, save_forecast, score_with_unit, weekly_input
from tessera.plans.weekly import KEY, MODEL_FEATURES, weekly
from tessera.sources.text import write_csv

RATE_CHANGES = [-1.0, -0.5, 0.0, 0.5, 1.0]


def tested_years(rows: DataFrame, seed: int = 42, latest_only: bool = False, parallelism: int = 2) -> DataFrame:
    """Each labelled row of a year that has earlier years, predicted by a forest trained on
    those earlier years alone: the row with ``test_year``, ``n_train`` and ``predicted``.

    ``parallelism`` forests are trained at a time; the driver holds their nodes."""
    dated = materialize(rows.withColumn("test_year", F.year("week_date")))
    sizes = {r.test_year: r["count"] for r in dated.groupBy("test_year").count().collect()}

    def test(year: int) -> DataFrame:
        unit = fit_forecast_unit(dated.where(F.col("test_year") < year), seed)
        earlier = sum(n for y, n in sizes.items() if y < year)
        return score_with_unit(unit, dated.where(F.col("test_year") == year), "predicted").withColumn("n_train", F.lit(earlier).cast("bigint"))

    none = dated.where(F.lit(False)).withColumns({"predicted": F.lit(0.0), "n_train": F.lit(0).cast("bigint")})
    years = sorted(sizes)[1:]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return reduce(DataFrame.unionByName, pool.map(test, years[-1:] if latest_only else years), none)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five error metrics per market and past year, each year forecast from earlier years only."""
    tested = tested_years(labelled_rows(weekly_input(spark, data_dir)))
    return tested.groupBy("market_id", "test_year", "n_train") \
        .agg(F.count("*").alias("n_scored"), *metric_aggs(F.col(TARGET), F.col("predicted"))) \
        .select("market_id", "test_year", "n_train", "n_scored", "mae", "mse", "rmse", "mape", "r2")


def forecast_ranges(spark: SparkSession, data_dir: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Every forecast with a range as wide as the market's misses in the last tested year."""
    predictions = save_forecast(spark, data_dir, output_folder(spark, "forecast_ranges")).predictions
    tested = tested_years(labelled_rows(weekly_input(spark, data_dir)), latest_only=True)
    errors = materialize(tested.select("market_id", (F.col(TARGET) - F.col("predicted")).alias("error")))
    at = lambda p: F.max(F.when(F.col("p") == p, F.col("error")))
    reach = exact_quantiles(errors, "error", [low, high], "market_id").groupBy("market_id").agg(at(low).alias("low"), at(high).alias("high"))
    counted = errors.groupBy("market_id").agg(F.count("*").alias("n_errors")).join(reach, "market_id")
    return predictions.join(counted, "market_id", "left").select(
        *KEY, "predicted_refinance", (F.col("predicted_refinance") + F.col("low")).alias("lower"),
        (F.col("predicted_refinance") + F.col("high")).alias("upper"), F.coalesce("n_errors", F.lit(0)).alias("n_errors"))


def open_weeks(rows: DataFrame) -> DataFrame:
    """Rows without refinance after their market's last known refinance.  A market has one row a week."""
    known = F.max(F.when(F.col(TARGET).isNotNull(), F.col("week_date"))).over(Window.partitionBy("market_id"))
    return rows.withColumn("__known", known).where(F.col(TARGET).isNull() & (F.col("__known").isNull() | (F.col("week_date") > F.col("__known")))) \
        .drop("__known")


def market_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: the mean forecast of its open weeks beside the same weeks a year earlier."""
    predictions = save_forecast(spark, data_dir, output_folder(spark, "market_outlook")).predictions
    rows = weekly(spark, data_dir).select(*KEY, TARGET)
    last_year = rows.where(F.col(TARGET).isNotNull()).select("market_id", F.date_add("week_date", 52 * 7).alias("week_date"), F.col(TARGET).alias("last_year"))
    found = open_weeks(rows).join(predictions.select(*KEY, "predicted_refinance"), KEY, "left").join(last_year, KEY, "left") \
        .groupBy("market_id").agg(F.min("week_date").alias("first_week"), F.max("week_date").alias("last_week"), F.count("*").alias("n_open"),
                                  F.count("predicted_refinance").alias("n_forecast"), F.avg("predicted_refinance").alias("forecast_mean"),
                                  F.avg("last_year").alias("last_year_mean"))
    return found.withColumn("change", F.when(F.col("last_year_mean") != 0, F.col("forecast_mean") / F.col("last_year_mean") - 1))


def forecast_rate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: the mean forecast of its open weeks if mortgage rates turn out lower or higher."""
    unit = save_forecast(spark, data_dir, output_folder(spark, "forecast_rate_scenarios")).unit
    rows = open_weeks(weekly(spark, data_dir)).dropna(subset=MODEL_FEATURES)
    changed = rows.withColumn("rate_change", F.explode(F.lit(RATE_CHANGES))).withColumn("mortgage_rate", F.col("mortgage_rate") + F.col("rate_change"))
    found = score_with_unit(unit, changed).groupBy("market_id", "rate_change") \
        .agg(F.count("*").alias("n_weeks"), F.avg("predicted_refinance").alias("forecast_mean"))
    assumed = F.max(F.when(F.col("rate_change") == 0, F.col("forecast_mean"))).over(Window.partitionBy("market_id"))
    return found.withColumn("__assumed", assumed) \
        .withColumn("change", F.when(F.col("__assumed") != 0, F.col("forecast_mean") / F.col("__assumed") - 1)).drop("__assumed")


def forecast_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: how far the weeks to be forecast stray from those trained on.

    A forest repeats its outermost answers beyond the range it was trained on."""
    df = weekly_input(spark, data_dir)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in MODEL_FEATURES])).alias("cell")
    trained = labelled_rows(df).select(cells).select("cell.*").groupBy("feature").agg(
        F.min("v").alias("train_min"), F.max("v").alias("train_max"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread"))
    # Features are few, so the training figures are sent to the values.
    features = spark.createDataFrame([(c,) for c in MODEL_FEATURES], "feature string").join(trained, "feature", "left")
    values = df.where(F.col(TARGET).isNull()).select(cells).select("cell.*").where(F.col("v").isNotNull()).join(F.broadcast(features), "feature")
    found = values.groupBy("feature").agg(F.count("*").alias("n"), F.count_if(F.col("v") < F.col("train_min")).alias("below"),
                                          F.count_if(F.col("v") > F.col("train_max")).alias("above"), F.avg("v").alias("pending_mean"))
    known = F.col("train_min").isNotNull()
    return features.join(found, "feature", "left").select(
        "feature", "train_min", "train_max", F.coalesce("n", F.lit(0)).alias("n_forecast"),
        F.when(known, F.coalesce("below", F.lit(0))).alias("n_below"), F.when(known, F.coalesce("above", F.lit(0))).alias("n_above"),
        F.when(F.col("spread") != 0, (F.col("pending_mean") - F.col("mean")) / F.col("spread")).alias("mean_shift"))


def sorted_table(predictions: DataFrame, path: str, by: str = "predicted_refinance", descending: bool = False) -> DataFrame:
    """Number all ``predictions`` by one column, nulls last, and write them in that order as text to ``path``.

    Each part file has a header and holds the rows that follow those of the file before it."""
    order = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    placed = materialize(with_position(predictions, [order, "week_date", "market_id"]))
    write_csv(placed.orderBy("position").drop("position"), path)
    return placed.select("position", *predictions.columns)


def forecast_table_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, by: str = "predicted_refinance",
                          descending: bool = False) -> DataFrame:
    """The report's table of all saved forecasts, sorted, with its export under ``table``."""
    folder = output_folder(spark, "forecast_table_export", out_dir)
    predictions = save_forecast(spark, data_dir, os.path.join(folder, "forecast")).predictions
    return sorted_table(predictions, os.path.join(folder, "table"), by, descending)
