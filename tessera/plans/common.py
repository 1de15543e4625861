"""Shared pieces of the jobs: table loading with the tables' own repeat rules,
lineage cuts and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.columns import nan_to_null
from tessera.operators.relational import once_per_key
from tessera.session import checkpoint_dir, run_folder
from tessera.sources.tables import read_table

# Columns whose equal values mark re-delivered copies of the same row.
COPY_KEYS = {
    "policy_offers": ["offer_id"],
    "shoppers": ["customer_id"],
    "weekly_refinance": ["market_id", "week_date"],
    "student_marks": ["student_id"],
    "house_listings": ["listing_id"],
    "partners": ["partner_id"],
}


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, with its declared schema."""
    return read_table(spark, data_dir, name)


def distinct_table(spark: SparkSession, data_dir: str, name: str, nan_as_null: bool = False,
                   where=None) -> DataFrame:
    """The table with re-delivered copies counted once (optionally NaN as null).

    ``where`` filters rows before the copies are removed: copies are equal in
    every column, so the result is the same, while the predicate reaches the
    Parquet scan and only matching rows enter the deduplication shuffle."""
    df = read_table(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    df = once_per_key(df, COPY_KEYS[name])
    return nan_to_null(df) if nan_as_null else df


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the session's shared checkpoint dir."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return out_dir or run_folder(spark, name)
