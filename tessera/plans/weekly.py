"""Jobs over the weekly refinance series: per-market windows and gap repair,
correlation, and the report tables of the forecast page.

Rows of one market are ordered by ``week_date``.  A market holds one row per
week of a fixed date range, so per-market windows have bounded partitions
however many markets the table grows to.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import fixed2
from tessera.functions.stats import student_t_two_sided
from tessera.operators import distributions as dist
from tessera.operators import profiling as prof
from tessera.operators.imputation import fill_median
from tessera.operators.ordering import ordered_fill, with_position
from tessera.operators.relational import extremes
from tessera.plans.common import distinct_table, output_folder, raw
from tessera.sources.tables import INDICATORS, WEEKLY_SCHEMA
from tessera.sources.text import read_csv, write_csv

WEEKLY = "weekly_refinance"
KEY = ["market_id", "week_date"]

# Calendar labels, target and indicators: every numeric weekly column.
NUMERIC_WEEKLY = ["week_no", "month_no", "year_no", "refinance"] + INDICATORS

# Candidate model features before redundancy pruning, in order.
CANDIDATE_FEATURES = ["week_no", "month_no", "year_no"] + INDICATORS

# Calendar labels dropped as redundant: the week number moves with the month,
# and the year with the slow indicators.
REDUNDANT_LABELS = ["week_no", "year_no"]

# Features of the forecast: the month label and the ten indicators.
MODEL_FEATURES = [c for c in CANDIDATE_FEATURES if c not in REDUNDANT_LABELS]


def weekly(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Distinct market-weeks with NaN read as null (rows filtered by ``where`` first)."""
    return distinct_table(spark, data_dir, WEEKLY, nan_as_null=True, where=where)


def has_refinance():
    """Rows with a refinance figure (NaN counts as missing)."""
    return F.col("refinance").isNotNull() & ~F.isnan("refinance")


def _fill(spark, data_dir, method) -> DataFrame:
    df = weekly(spark, data_dir).select(*KEY, *INDICATORS)
    return ordered_fill(df, ["week_date"], INDICATORS, method, partition_by=["market_id"])


def weekly_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's last known indicator value carried into later missing weeks."""
    return _fill(spark, data_dir, "forward")


def weekly_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing indicator values taken from the next later week of the market."""
    return _fill(spark, data_dir, "backward")


def weekly_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing indicator values on the straight line between neighbouring rows
    of the market (linear in row position, not in date)."""
    return _fill(spark, data_dir, "linear")


def weekly_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing indicator values replaced by the indicator's median over the table."""
    return fill_median(weekly(spark, data_dir).select(*KEY, *INDICATORS), INDICATORS)


def weekly_rolling_mean(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Trailing mean of refinance over a market's row and the ``width - 1`` rows
    before it, null unless all ``width`` rows exist and have a value."""
    df = weekly(spark, data_dir).select(*KEY, "refinance")
    w = Window.partitionBy("market_id").orderBy("week_date").rowsBetween(1 - width, 0)
    full = (F.count(F.lit(1)).over(w) == width) & (F.count("refinance").over(w) == width)
    return df.select(*KEY, F.when(full, F.avg("refinance").over(w)).alias("rolling_mean"))


def weekly_expanding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running refinance total per market in week order, skipping gaps."""
    df = weekly(spark, data_dir).select(*KEY, "refinance")
    w = Window.partitionBy("market_id").orderBy("week_date").rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*KEY, F.sum("refinance").over(w).alias("running_sum"))


def weekly_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete correlation of every numeric weekly column, long form."""
    return prof.correlation_long(weekly(spark, data_dir), NUMERIC_WEEKLY)


def drop_correlated_features(spark: SparkSession, data_dir: str, threshold: float = 0.9,
                             given: list[str] | None = None) -> DataFrame:
    """Feature pairs correlated above ``threshold`` and the later column to drop
    (or, with ``given``, the listed columns' pairs)."""
    return prof.correlated_pairs(weekly(spark, data_dir), CANDIDATE_FEATURES, threshold, given)


def refinance_rate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson test of mortgage rate against refinance over all markets:
    n, r, t and the two-sided p-value of Student's t with n - 2 degrees."""
    df = weekly(spark, data_dir)
    n, r = prof.pearson(F.col("mortgage_rate"), F.col("refinance"))
    s = df.agg(n.cast("bigint").alias("n"), r.alias("r"))
    t = F.when((F.col("n") >= 3) & (F.abs("r") < 1),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    p = F.when((F.col("n") >= 3) & (F.abs("r") == 1), F.lit(0.0)) \
        .when(F.col("n") >= 3, student_t_two_sided(t, (F.col("n") - 2).cast("double")))
    return s.select("n", "r", t.alias("t"), p.alias("p"))


def refinance_summary_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (nulls included), mean, spread, extremes and quartiles of refinance."""
    return dist.summary_tiles(raw(spark, data_dir, WEEKLY), "refinance")


def refinance_top_bottom(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest and n lowest refinance weeks, ties by earlier week then market."""
    df = weekly(spark, data_dir, has_refinance()).select(*KEY, "refinance")
    return extremes(df, "refinance", ["week_date", "market_id"], n) \
        .select("side", "rank", "market_id", "week_date", "refinance")


def refinance_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refinance counts in ten equal right-closed ranges between min and max."""
    return dist.equal_bins(raw(spark, data_dir, WEEKLY), "refinance", 10, "right")


def automatic_bins(df: DataFrame, column: str) -> int:
    """A bin count for the finite values of ``column``: the larger of Sturges' and the
    Freedman-Diaconis rule, which suits skewed values; 1 for an empty column."""
    m, low, high = df.agg(F.count(column), F.min(column), F.max(column)).first()
    if not m:
        return 1
    q1, q3 = dist.column_quantiles(df, [column], [0.25, 0.75])[column]
    by_spread = (high - low) * m ** (1 / 3) / (2 * (q3 - q1)) if q3 > q1 else 0
    return math.ceil(max(math.log2(m) + 1, by_spread))


def refinance_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Refinance counts in the report's ``bins`` equal bins, and in automatically chosen ones."""
    rows = raw(spark, data_dir, WEEKLY).select("refinance").where(F.abs("refinance") < float("inf"))
    choices = {"report": bins, "auto": automatic_bins(rows, "refinance")}
    parts = [dist.equal_bins(rows, "refinance", k).select(F.lit(name).alias("binning"), "bin", "lower", "upper", "count") for name, k in choices.items()]
    return parts[0].unionByName(parts[1])


def refinance_formatted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refinance weeks sorted by value (largest first), shown to two decimals."""
    df = weekly(spark, data_dir, has_refinance()).select(*KEY, "refinance")
    # Descending value order is ascending order of the negated value.
    ranked = with_position(df.withColumn("__neg", -F.col("refinance")), ["__neg", "week_date", "market_id"])
    return ranked.select("position", *KEY, fixed2("refinance").alias("refinance_text"))


def weekly_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly series as header-first comma-separated text sorted by
    market and week, and return the file read back with the declared types."""
    path = os.path.join(output_folder(spark, "weekly_csv_export", out_dir), "weekly_csv")
    df = raw(spark, data_dir, WEEKLY)
    write_csv(df.orderBy(*KEY), path)
    return read_csv(spark, path, WEEKLY_SCHEMA)


def weekly_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: weeks expected on the common weekly calendar (every seventh
    day from the first to the last week in the table), weeks present, weeks
    missing, re-delivered copies and weeks without a refinance figure.

    The calendar has one row per week of the table's span, so it stays small
    however many markets there are; the per-market counts are one grouped
    aggregate over the raw rows."""
    df = raw(spark, data_dir, WEEKLY)
    span = df.agg(F.min("week_date").alias("lo"), F.max("week_date").alias("hi"))
    expected = span.select(F.size(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("n"))
    per = df.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("week_date").alias("n_weeks_present"))
    distinct_weeks = weekly(spark, data_dir).groupBy("market_id").agg(
        F.count_if(F.col("refinance").isNull()).alias("n_missing_refinance"))
    n_expected = expected.first()["n"]
    return per.join(distinct_weeks, "market_id").select(
        "market_id", F.lit(n_expected).cast("bigint").alias("n_weeks_expected"),
        F.col("n_weeks_present").cast("bigint"),
        (F.lit(n_expected) - F.col("n_weeks_present")).cast("bigint").alias("n_weeks_missing"),
        (F.col("n_rows") - F.col("n_weeks_present")).cast("bigint").alias("n_repeated_rows"),
        F.col("n_missing_refinance").cast("bigint"))
