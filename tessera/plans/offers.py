"""Jobs over the quoted policy offers table: profiles, distributions, partner
joins, pages and samples, date validation and the segmentation clean-up.

Every job takes ``(spark, data_dir)`` and reads ``policy_offers`` (and
``partners`` where named) from ``data_dir``.  Re-delivered copies share an
``offer_id``; jobs that count offers keep one row per ``offer_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import clean_double, strict_date, strict_midnight
from tessera.operators import distributions as dist
from tessera.operators import profiling as prof
from tessera.operators.imputation import fill_constant, fill_from_column, fill_mode
from tessera.operators.ordering import ORDER_COLUMNS, from_first_known, in_order, ordered_fill, sample_n, systematic_sample, with_position
from tessera.operators.relational import align_tables, concat_rows, head_tail, join_dimension, rows_at_max, top_n
from tessera.plans.common import COPY_KEYS, distinct_table, materialize, output_folder, raw

OFFERS = "policy_offers"

# The five floating offer figures profiled by the numeric summary.
OFFER_FIGURES = ["offer_coverage_amount", "offer_premium_amount", "offered_nap", "issued_nap",
                 "age_at_app_received"]

# Category columns filled with their most frequent value.
OFFER_CATEGORIES = ["offer_stat_desc", "offer_billing_method", "pmnt_freq_desc", "current_bill_method",
                    "product_type", "partner_marker"]

# Date text columns that are validated and parsed.
OFFER_DATE_TEXT = ["effective_date", "paid_to_date"]

# Fill values of the cleaning job for the payment frequency and product type.
DEFAULT_PAYMENT_FREQUENCY = "Monthly"
DEFAULT_PRODUCT_TYPE = "SI Whole Life"

# The fourteen segmentation columns kept by the cleaning job, after offer_id.
CLEAN_COLUMNS = ["offer_id", "quote_year", "offer_coverage_amount", "offer_stat_desc", "offer_premium_amount",
                 "offer_billing_method", "pmnt_freq_desc", "effective_year", "paid_to_year", "offered_nap",
                 "issued_nap", "current_bill_method", "product_type", "age_at_app_received",
                 "partner_marker"]


def offers(spark: SparkSession, data_dir: str, nan_as_null: bool = False) -> DataFrame:
    return distinct_table(spark, data_dir, OFFERS, nan_as_null)


# ----- profiles ---------------------------------------------------------------

def offers_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled and missing count per column of the raw table."""
    return prof.column_profile(raw(spark, data_dir, OFFERS))


def offers_null_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells overall and columns with any gap, over the raw table."""
    return prof.null_totals(raw(spark, data_dir, OFFERS))


def offers_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, spread, extremes and quartiles of the offer figures."""
    return prof.describe_numeric(raw(spark, data_dir, OFFERS), OFFER_FIGURES)


def offers_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, top value and its frequency of every text column."""
    return prof.describe_text(raw(spark, data_dir, OFFERS))


def offers_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column."""
    return prof.distinct_counts(raw(spark, data_dir, OFFERS))


def offers_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct values per column (1.5% standard error, exact when small)."""
    return prof.approx_distinct_counts(raw(spark, data_dir, OFFERS))


def partner_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each partner marker as keyed."""
    return prof.value_counts(raw(spark, data_dir, OFFERS), "partner_marker")


def partner_offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selling partner: offers, issued premiums (count and sum), lowest monthly premium.

    A grouped aggregate with map-side combining, so the dominant partner's
    rows are summed inside each task before one row per partner is shuffled."""
    df = offers(spark, data_dir, nan_as_null=True)
    return df.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count("issued_nap").alias("n_issued"),
        F.coalesce(F.sum("issued_nap"), F.lit(0.0)).alias("issued_nap_sum"),
        F.min("offer_premium_amount").alias("min_premium"))


def offers_by_quote_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers and issued offers per quote month (yy-MM of generation time)."""
    df = offers(spark, data_dir, nan_as_null=True)
    return df.groupBy(F.date_format("quote_generated_at", "yy-MM").alias("quote_month")).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("offer_stat_desc") == "Issued").alias("n_issued"),
        F.coalesce(F.sum("issued_nap"), F.lit(0.0)).alias("issued_nap_sum"))


def coverage_premium_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of sum assured and monthly premium per product type, plus overall."""
    df = offers(spark, data_dir, nan_as_null=True)
    n, r = prof.pearson(F.col("offer_coverage_amount"), F.col("offer_premium_amount"))
    per = df.where(F.col("product_type").isNotNull()).groupBy("product_type") \
        .agg(n.cast("bigint").alias("n"), r.alias("r"))
    overall = df.agg(n.cast("bigint").alias("n"), r.alias("r")) \
        .select(F.lit(None).cast("string").alias("product_type"), "n", "r")
    return per.unionByName(overall)


# ----- distributions ----------------------------------------------------------

def premium_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of monthly premium over the raw table."""
    return dist.equal_bins(raw(spark, data_dir, OFFERS), "offer_premium_amount", 30, "left")


def premium_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated premium percentiles per product type."""
    return dist.grouped_percentiles(offers(spark, data_dir), "offer_premium_amount", "product_type",
                                    PREMIUM_PROBS)


def premium_approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate premium percentiles per product type (rank error ~1/10000),
    each an actual premium of the group."""
    return dist.grouped_percentiles(offers(spark, data_dir), "offer_premium_amount", "product_type",
                                    PREMIUM_PROBS, approx=True, accuracy=10000)


# Percentiles reported for monthly premium.
PREMIUM_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def premium_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of monthly premium per product type."""
    return dist.box_stats(offers(spark, data_dir), "offer_premium_amount", "product_type")


def nap_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-value summary of annual premium offered per offer status."""
    return dist.letter_values(offers(spark, data_dir), "offered_nap", "offer_stat_desc")


# ----- pages, ends and samples ------------------------------------------------

def offers_at_max_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer tied at the largest sum assured."""
    df = offers(spark, data_dir, nan_as_null=True)
    return rows_at_max(df, "offer_coverage_amount").select("offer_id", "partner_id", "offer_coverage_amount")


def offers_top_coverage_page(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n offers with the largest sum assured, ranked, ties by offer_id."""
    present = F.col("offer_coverage_amount").isNotNull() & ~F.isnan("offer_coverage_amount")
    df = distinct_table(spark, data_dir, OFFERS, nan_as_null=True, where=present)
    page = top_n(df, [F.col("offer_coverage_amount").desc(), F.col("offer_id").asc()], n)
    return page.select("rank", "offer_id", "partner_id", "offer_coverage_amount", "offer_premium_amount")


def offers_head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first and last n offers by offer number."""
    df = offers(spark, data_dir).select("offer_id", "application_nr", "partner_id", "quote_generated_at")
    return head_tail(df, "offer_id", n).select("side", "rank", "offer_id", "application_nr", "partner_id",
                                                 "quote_generated_at")


def offers_sample_n(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly n offers without replacement, chosen by a seeded hash of offer_id."""
    df = offers(spark, data_dir)
    return sample_n(df, "offer_id", n, seed).select("offer_id", "partner_id", "offer_premium_amount")


def offers_systematic_sample(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Every k-th offer in offer-number order, from the first."""
    df = offers(spark, data_dir, nan_as_null=True).select("offer_id", "offer_premium_amount")
    return systematic_sample(df, ["offer_id"], k).select("position", "offer_id", "offer_premium_amount")


def offers_row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based arrival position of every distinct offer."""
    df = offers(spark, data_dir).select("offer_id", "ingested_at")
    return with_position(df, ["ingested_at", "offer_id"]).select("offer_id", "position")


def append_offer_batches(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Stack ``batch`` under ``existing`` by column name and renumber every row
    by (source, offer_id, rest of the row)."""
    rest = [c for c in existing.columns if c != "offer_id"]
    stacked = concat_rows([existing, batch], ["offer_id"] + rest)
    return stacked.select("position", "source", "offer_id", "partner_id", "offer_premium_amount")


# ----- partner joins ----------------------------------------------------------

def partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "partners")


def offers_with_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers joined to partner master data; unknown partners drop out.

    The master table has one row per partner; after a size check it is
    broadcast, so the dominant partner's offers never meet in one task."""
    df = offers(spark, data_dir).select("offer_id", "partner_id", "partner_marker")
    master = partners(spark, data_dir).select("partner_id", "partner_name", "channel", "region")
    return join_dimension(df, master, "partner_id", "inner") \
        .select("offer_id", "partner_id", "partner_marker", "partner_name", "channel", "region")


def offers_issue_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued share and premium sums per partner channel and two-digit quote year.

    Offers are first summed per partner and year, so only those sums meet the
    master table.  Offers of unknown partners are left out."""
    issued = (F.col("offer_stat_desc") == "Issued").cast("int")
    sums = offers(spark, data_dir).groupBy("partner_id", F.date_format("quote_generated_at", "yy").alias("quote_year")).agg(
        F.count(F.lit(1)).alias("n_offers"), F.sum(F.coalesce(issued, F.lit(0))).alias("n_issued"),
        *[F.sum(clean_double(c)).alias(c) for c in ("offered_nap", "issued_nap")])
    joined = sums.join(partners(spark, data_dir).select("partner_id", "channel"), "partner_id")
    return joined.groupBy("channel", "quote_year").agg(F.sum("n_offers").alias("n_offers"), F.sum("n_issued").alias("n_issued"),
                                                       *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum") for c in ("offered_nap", "issued_nap")]) \
        .select("channel", "quote_year", "n_offers", "n_issued", (F.col("n_issued") / F.col("n_offers")).alias("issued_share"),
                "offered_nap_sum", "issued_nap_sum")


def offers_left_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer with its partner's data where known, flagging unknown partners."""
    df = offers(spark, data_dir).select("offer_id", "partner_id")
    master = partners(spark, data_dir).select("partner_id", "partner_name", "channel", "region",
                                              F.lit(True).alias("__known"))
    return join_dimension(df, master, "partner_id", "left").select(
        "offer_id", "partner_id", "partner_name", "channel", "region",
        F.coalesce("__known", F.lit(False)).alias("known_partner"))


# ----- repair -----------------------------------------------------------------

def offers_fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offer categories take each column's most frequent value."""
    df = offers(spark, data_dir).select("offer_id", *OFFER_CATEGORIES)
    return fill_mode(df, OFFER_CATEGORIES)


def invalid_dates(df: DataFrame) -> DataFrame:
    """(offer_id, column_name, raw_text) for each non-null date text that is
    not an exact ``yyyy-MM-dd`` calendar date."""
    parts = [df.where(F.col(c).isNotNull() & strict_date(c).isNull())
             .select("offer_id", F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
             for c in OFFER_DATE_TEXT]
    return parts[0].unionByName(parts[1])


def offer_date_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every invalid offer date text to a quarantine table and return it."""
    path = os.path.join(output_folder(spark, "offer_date_quarantine", out_dir), "quarantine")
    invalid_dates(offers(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def clean_offer_rows(df: DataFrame) -> DataFrame:
    """The segmentation clean-up, in order, over distinct offers that ``in_order`` has put in order.

    Drops offers without an application, fills payment frequency, parses and
    interpolates each date (dropping what stays empty), falls back from
    issued to offered premium, carries the billing method forward, fills the
    product type and the mean age, and derives two-digit year labels.
    A date stays empty only before its first known value, so dropping such rows takes
    off the start of the table and leaves the distances between the other rows.  All
    gaps can therefore be filled in one pass over the ordered rows.
    """
    needed = {*CLEAN_COLUMNS, "quote_generated_at"} & set(df.columns)
    dates = [f"__{c}" for c in OFFER_DATE_TEXT]
    df = df.where(F.col("application_nr").isNotNull()) \
        .select(*sorted(needed), *ORDER_COLUMNS, *[strict_midnight(c).alias(f"__{c}") for c in OFFER_DATE_TEXT])
    for c in dates:
        before, kept = df, from_first_known(df, c)
        df = df.where(kept)
    age = clean_double("age_at_app_received")
    mean_age = df.agg(F.avg(age)).first()[0]
    # The second date's drop comes last: the rows it takes off still have first dates for the fill.
    df = before.withColumns({"__kept": kept, "current_bill_method": F.when(kept, F.col("current_bill_method"))})
    df = ordered_fill(df, ["offer_id"], [*dates, "current_bill_method"], {**dict.fromkeys(dates, "linear"), "current_bill_method": "forward"}) \
        .where("__kept")
    df = fill_constant(df, {"pmnt_freq_desc": DEFAULT_PAYMENT_FREQUENCY, "product_type": DEFAULT_PRODUCT_TYPE})
    df = fill_from_column(df, "issued_nap", "offered_nap")
    df = df.withColumn("age_at_app_received", F.coalesce(age, F.lit(mean_age).cast("double")))
    df = df.withColumns({
        "quote_year": F.date_format("quote_generated_at", "yy"),
        "effective_year": F.date_format("__effective_date", "yy"),
        "paid_to_year": F.date_format("__paid_to_date", "yy"),
    })
    return df.select(*CLEAN_COLUMNS)


def clean_offers_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the cleaning job and write its outputs under ``out_dir``:
    ``quarantine`` (invalid date text), ``nulls_before`` / ``nulls_after``
    (column profiles) and ``cleaned`` (the result, which is returned)."""
    ordered = in_order(raw(spark, data_dir, OFFERS), COPY_KEYS[OFFERS], once=True)
    source = ordered.drop(*ORDER_COLUMNS)
    invalid_dates(source).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    prof.column_profile(source).write.mode("errorifexists").parquet(os.path.join(out_dir, "nulls_before"))
    cleaned_path = os.path.join(out_dir, "cleaned")
    clean_offer_rows(ordered).write.mode("errorifexists").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    prof.column_profile(cleaned).write.mode("errorifexists").parquet(os.path.join(out_dir, "nulls_after"))
    return cleaned


def clean_offers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The offer-cleaning job; returns the cleaned table as written."""
    return clean_offers_job(spark, data_dir, output_folder(spark, "clean_offers", out_dir))


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` partitioned by ``partition_by``
    and read it back with the original column order.  Replacing is the point
    of this writer: rerunning it leaves exactly the new rows at ``path``."""
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    # The declared schema keeps partition values as written ("09" stays text).
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*[back[c].cast(df.schema[c].dataType).alias(c) for c in df.columns])


def offers_partitioned_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned offers written as a table partitioned by quote year, read back."""
    folder = output_folder(spark, "offers_partitioned_write", out_dir)
    cleaned = clean_offers_job(spark, data_dir, os.path.join(folder, "job"))
    return write_partitioned(cleaned, os.path.join(folder, "offers_by_quote_year"), "quote_year")


# ----- segmentation -------------------------------------------------------------

# Text columns of the cleaned offers turned into label codes before clustering.
SEGMENT_TEXT = ["quote_year", "offer_stat_desc", "offer_billing_method", "pmnt_freq_desc", "current_bill_method",
                "product_type", "partner_marker"]
SEGMENT_YEARS = ["effective_year", "paid_to_year"]


def segment_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    """Cleaned offers without gaps, label-encoded and standardized (fourteen features)."""
    from tessera.functions.columns import nan_to_null
    from tessera.operators.features import label_encode, standard_scale
    from tessera.operators.imputation import drop_incomplete
    cleaned = clean_offers_job(spark, data_dir, output_folder(spark, "segment_offers", out_dir))
    rows = drop_incomplete(nan_to_null(cleaned), [c for c in CLEAN_COLUMNS if c != "offer_id"])
    rows = label_encode(rows, SEGMENT_TEXT)
    features = [c for c in CLEAN_COLUMNS if c != "offer_id"]
    numeric = {c: (F.col(f"le_{c}") if c in SEGMENT_TEXT else F.col(c)).cast("double") for c in features}
    rows = rows.select("offer_id", *[numeric[c].alias(f"__z_{c}") for c in features])
    z = [f"__z_{c}" for c in features]
    return materialize(standard_scale(rows, z)), z


def segment_offers(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 50) -> DataFrame:
    """Three offer segments on label-encoded, standardized cleaned features."""
    from tessera.operators.clustering import kmeans
    rows, z = segment_rows(spark, data_dir)
    return kmeans(rows, z, k, seed).select("offer_id", "cluster")


def offers_k_sweep(spark: SparkSession, data_dir: str, seed: int = 50) -> DataFrame:
    """Elbow and silhouette curve of the offer segmentation for k = 2..10."""
    from tessera.plans.shoppers import SWEEP_KS, k_sweep
    rows, z = segment_rows(spark, data_dir)
    return k_sweep(rows, "offer_id", z, SWEEP_KS, seed)


# ----- sales and policies ---------------------------------------------------------

def partner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner master data beside sales figures: shows partners that never sold, and
    sellers that master data lacks.  Sales are summed per partner before they are aligned."""
    nap = clean_double("offered_nap")
    sales = offers(spark, data_dir).groupBy("partner_id").agg(
        F.count("*").alias("n_offers"), F.coalesce(F.sum(nap), F.lit(0.0)).alias("offered_nap_sum"),
        F.max("quote_generated_at").alias("last_quote_at"))
    master = partners(spark, data_dir).select("partner_id", "partner_name", "channel", "region", "is_active")
    return align_tables(master, sales, ["partner_id"], ("in_partners", "in_offers")) \
        .select("partner_id", "partner_name", "channel", "region", "is_active", "n_offers", "offered_nap_sum", "last_quote_at",
                "in_partners", "in_offers")


def application_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: its quotes, the change of premium from first to last quote, and whether it was issued.

    First and last quote come from one aggregate, whatever order the offers arrived in."""
    rows = distinct_table(spark, data_dir, OFFERS, where=F.col("application_nr").isNotNull())
    quote = F.struct("quote_generated_at", "offer_id", "offered_nap", "offer_stat_desc")
    found = rows.groupBy("application_nr").agg(
        F.count("*").alias("n_offers"), F.min(quote).alias("first"), F.max(quote).alias("last"),
        F.coalesce(F.max(F.col("offer_stat_desc") == "Issued"), F.lit(False)).alias("ever_issued"))
    return found.select("application_nr", "n_offers", F.col("first.offer_id").alias("first_offer_id"), F.col("last.offer_id").alias("last_offer_id"),
                        F.col("last.offer_stat_desc").alias("last_status"), "ever_issued",
                        (clean_double("last.offered_nap") - clean_double("first.offered_nap")).alias("nap_change"))


def premium_in_force(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Issued policies and their annual premium in force on the first day of each month, per product type.

    Issued offers without two valid dates can't be placed in time; they are written to
    ``left_out`` under ``out_dir``.  Policies with the same months are added up first, so
    the months are listed per span, not per policy."""
    issued = distinct_table(spark, data_dir, OFFERS, where=F.col("offer_stat_desc") == "Issued") \
        .select("offer_id", "application_nr", *OFFER_DATE_TEXT, F.coalesce("product_type", F.lit(DEFAULT_PRODUCT_TYPE)).alias("product_type"),
                F.coalesce(clean_double("issued_nap"), clean_double("offered_nap"), F.lit(0.0)).alias("nap"),
                *[strict_date(c).alias(f"__{c}") for c in OFFER_DATE_TEXT])
    dated = F.col("__effective_date").isNotNull() & F.col("__paid_to_date").isNotNull()
    folder = output_folder(spark, "premium_in_force", out_dir)
    issued.where(~dated).select("offer_id", "application_nr", *OFFER_DATE_TEXT).write.mode("errorifexists").parquet(os.path.join(folder, "left_out"))
    # The first month start on or after the first day, and the last one before the end.
    first = F.trunc(F.date_add(F.last_day(F.date_sub("__effective_date", 1)), 1), "month")
    last = F.trunc(F.date_sub("__paid_to_date", 1), "month")
    spans = issued.where(dated).groupBy("product_type", first.alias("first"), last.alias("last")) \
        .agg(F.count("*").alias("n"), F.sum("nap").alias("nap")).where("first <= last")
    return spans.select("product_type", "n", "nap", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start")) \
        .groupBy("month_start", "product_type").agg(F.sum("n").alias("n_policies"), F.sum("nap").alias("annual_premium"))


# ----- data-quality checks ------------------------------------------------------

def offers_channel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known partner: distinct offers, offers without a keyed partner
    marker, and offers whose marker (trimmed, case-folded) names a different
    channel than the partner master data.

    The hand-keyed marker is the cleaning job's segmentation input; this
    report shows how far it can be trusted before it is used.  The small
    master table is sent to every task, and the per-partner counts are
    partial aggregates, so the dominant partner never gathers in one task."""
    df = offers(spark, data_dir).select("offer_id", "partner_id", "partner_marker")
    master = partners(spark, data_dir).select("partner_id", "channel")
    joined = join_dimension(df, master, "partner_id", "inner")
    marker = F.lower(F.trim(F.col("partner_marker")))
    return joined.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("partner_marker").isNull()).alias("n_marker_missing"),
        F.count_if(marker != F.lower(F.col("channel"))).alias("n_mismatch"),
        F.first("channel").alias("channel"))\
        .select("partner_id", "channel", "n_offers", "n_marker_missing", "n_mismatch",
                (F.col("n_mismatch") / F.col("n_offers")).alias("mismatch_share"))
