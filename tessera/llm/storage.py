"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    This cuts the lineage at files that outlive any executor, so a lost
    executor costs only its running tasks.  The shuffle files behind the
    written table are released as soon as the write has ended.

    Readers decode up to 4096 rows of a row group at once.  ``group_bytes`` limits
    the groups of tables whose rows are large.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.option("compression", "zstd")
        (writer.option("parquet.block.size", group_bytes) if group_bytes else writer).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
