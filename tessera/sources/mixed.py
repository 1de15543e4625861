"""A folder of deliveries in several file formats, read as one typed table."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import nan_to_null
from tessera.sources.tables import require_columns

FORMATS = ("csv", "json", "parquet")


class UnknownFormatError(ValueError):
    """A delivered file has an extension that no reader belongs to."""


def files_by_format(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The data files of ``folder`` by extension, in any case.  Fails, naming the file, on any other extension."""
    table = spark.read.format("binaryFile").load(folder)
    extension = lambda path: os.path.splitext(path)[1].lower().lstrip(".")
    if unknown := [path for path in table.inputFiles() if extension(path) not in FORMATS]:
        raise UnknownFormatError(f"no reader for the format of {', '.join(sorted(unknown))}")
    found = defaultdict(list)
    # Only paths are selected, so no file is opened; files without content are left out.
    for row in table.select("path").orderBy("path").collect():
        found[extension(row.path)].append(row.path)
    return found


def _read_csv(spark: SparkSession, paths: list[str], schema: T.StructType) -> list[DataFrame]:
    """Comma-separated files, one table for each order of columns in their headers."""
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header")).collect()
    by_header = defaultdict(list)
    for row in headers:
        by_header[row.header].append(row.file_path)
    tables = []
    for header, same in by_header.items():
        names = [name.strip().strip('"') for name in header.split(",")]
        text = T.StructType([T.StructField(name, T.StringType()) for name in names])
        table = require_columns(spark.read.csv(same, schema=text, header=True, nullValue=""), schema.names, same[0])
        tables.append(table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return tables


def load_mixed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows of the files in ``folder`` with the columns and types of ``schema``, and their ``source_format``.

    Columns are matched by name.  Empty fields, absent JSON keys and NaN become null,
    and text that doesn't fit its column's type fails the read.  Repeated rows stay."""
    files = files_by_format(spark, folder)
    tables = [t.withColumn("source_format", F.lit("csv")) for t in (_read_csv(spark, files["csv"], schema) if files["csv"] else [])]
    for kind in ("json", "parquet"):
        if files[kind]:
            options = {"mode": "FAILFAST"} if kind == "json" else {}
            tables.append(spark.read.format(kind).options(**options).schema(schema).load(files[kind]).withColumn("source_format", F.lit(kind)))
    if not tables:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_format", T.StringType())]))
    return nan_to_null(reduce(DataFrame.unionByName, tables))
