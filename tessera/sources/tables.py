"""Table scans with declared schemas and required-column checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import run_folder

OFFERS_SCHEMA = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("application_nr", T.StringType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("partner_marker", T.StringType()),
    T.StructField("quote_generated_at", T.TimestampNTZType()),
    T.StructField("effective_date", T.StringType()),
    T.StructField("paid_to_date", T.StringType()),
    T.StructField("offer_coverage_amount", T.DoubleType()),
    T.StructField("offer_premium_amount", T.DoubleType()),
    T.StructField("offered_nap", T.DoubleType()),
    T.StructField("issued_nap", T.DoubleType()),
    T.StructField("age_at_app_received", T.DoubleType()),
    T.StructField("offer_stat_desc", T.StringType()),
    T.StructField("offer_billing_method", T.StringType()),
    T.StructField("pmnt_freq_desc", T.StringType()),
    T.StructField("current_bill_method", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("agent_comment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PARTNERS_SCHEMA = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("partner_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("onboarded_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

SHOPPERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("phn_no", "mail", "gender", "city", "membership", "occupation")]
    + [T.StructField(c, T.DoubleType()) for c in
       ("age", "income", "budget", "spending_score", "savings", "rented_house", "insurance")]
)

# The ten weekly economic indicators, in table order.
INDICATORS = [
    "mortgage_rate", "inflation", "housing_price_index", "treasury_yield",
    "unemployment_rate", "gdp", "business_confidence_index",
    "consumer_confidence_index", "initial_unemployment_claim", "disposable_income",
]

WEEKLY_SCHEMA = T.StructType(
    [T.StructField("market_id", T.LongType()), T.StructField("week_date", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in ("week_no", "month_no", "year_no")]
    + [T.StructField("refinance", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in INDICATORS]
)

MARKS_SCHEMA = T.StructType(
    [T.StructField("student_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ("study_hours", "attendance", "assignments", "marks")]
)

HOUSES_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("area_sqft", T.DoubleType()),
    T.StructField("price_lakhs", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
])

SCHEMAS = {
    "policy_offers": OFFERS_SCHEMA,
    "partners": PARTNERS_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "weekly_refinance": WEEKLY_SCHEMA,
    "student_marks": MARKS_SCHEMA,
    "house_listings": HOUSES_SCHEMA,
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail, naming every absent column, unless ``df`` has all of ``required``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    With ``declared`` the known schema is enforced: missing columns fail the
    read by name, and columns come back in the declared order and types.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if declared and schema is not None:
        require_columns(df, schema.names, name)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that the whole cluster shares, and read it back.

    Later steps read only the columns they need, know the table's true size, and
    start from these files if an executor is lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
