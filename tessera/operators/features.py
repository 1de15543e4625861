"""Feature preparation: label codes, one-hot indicators, standard scaling,
polynomial terms and assembled vectors.

Fitted state (code tables, means and deviations) is small and computed by one
aggregate; applying it is a projection or a join against a small code table.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import clean_double, quoted
from tessera.operators.ordering import with_position


def label_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Code table (column_name, value, code): distinct non-null values of each
    column numbered 0..m-1 in binary (code point) order."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value"))
                      for c in columns])
    values = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull()).distinct()
    numbered = with_position(values, ["column_name", "value"], "place")
    firsts = numbered.groupBy("column_name").agg(F.min("place").alias("first"))   # one row per column
    return numbered.join(F.broadcast(firsts), "column_name").select("column_name", "value", (F.col("place") - F.col("first")).cast("int").alias("code"))


def label_encode(df: DataFrame, columns: list[str], prefix: str = "le_") -> DataFrame:
    """Append ``<prefix><column>`` integer codes for each of ``columns``.

    The code table holds one row per distinct value, so it is joined by
    Spark's own size-checked strategy (broadcast when small)."""
    codes = label_codes(df, columns)
    out = df
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{prefix}{c}"))
        out = out.join(table, quoted(c).cast("string") == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
    return out


def category_table(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-null values ``v`` of ``column`` as text."""
    return df.where(quoted(column).isNotNull()).select(quoted(column).cast("string").alias("v")).distinct()


def categories(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of ``column``, for encodings with a column per value."""
    return [r["v"] for r in category_table(df, column).orderBy("v").collect()]


def one_hot(df: DataFrame, column: str, cats: list[str] | None = None) -> DataFrame:
    """Append a 0/1 column ``<column>_<value>`` per category, none dropped; a
    null gives 0 everywhere."""
    cats = categories(df, column) if cats is None else cats
    return df.withColumns({f"{column}_{v}": F.coalesce((quoted(column) == F.lit(v)).cast("int"), F.lit(0))
                           for v in cats})


def one_hot_long(df: DataFrame, key: str, column: str) -> DataFrame:
    """One-hot indicators in long form: (key, column_name, indicator).

    The result has a row for every row and category, so it is their product
    with the category table, however many categories there are."""
    values = df.select(quoted(key), quoted(column).cast("string").alias("__own"))
    return values.crossJoin(category_table(df, column)).select(
        quoted(key), F.concat(F.lit(f"{column}_"), "v").alias("column_name"),
        F.coalesce((F.col("__own") == F.col("v")).cast("int"), F.lit(0)).alias("indicator"))


def scaling_stats(df: DataFrame, columns: list[str]) -> dict:
    """Population mean and standard deviation per column (zero becomes 1)."""
    row = df.agg(*[x for c in columns for x in (
        F.avg(clean_double(quoted(c))).alias(f"m_{c}"),
        F.stddev_pop(clean_double(quoted(c))).alias(f"s_{c}"))]).first()
    out = {}
    for c in columns:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], s if s else 1.0)
    return out


def standard_scale(df: DataFrame, columns: list[str], stats: dict | None = None) -> DataFrame:
    """``(x - mean) / std`` per column with population statistics, fitted on
    ``df`` unless ``stats`` from another table are given; nulls stay null."""
    stats = stats or scaling_stats(df, columns)
    return df.withColumns({c: ((clean_double(quoted(c)).cast("double") - F.lit(stats[c][0]))
                               / F.lit(stats[c][1])) for c in columns})


def polynomial_terms(df: DataFrame, column: str, degree: int, prefix: str = "x") -> DataFrame:
    """Powers x^1..x^degree of ``column`` as ``<prefix>1``..``<prefix><degree>``."""
    x = quoted(column).cast("double")
    return df.withColumns({f"{prefix}{d}": F.pow(x, F.lit(float(d))) for d in range(1, degree + 1)})


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    """Features as one vector column; rows with a missing feature are kept and
    given a null vector rather than failing."""
    casted = df.withColumns({f"__f_{c}": clean_double(quoted(c)).cast("double") for c in features})
    va = VectorAssembler(inputCols=[f"__f_{c}" for c in features], outputCol=output, handleInvalid="keep")
    complete = None
    for c in features:
        ok = F.col(f"__f_{c}").isNotNull()
        complete = ok if complete is None else complete & ok
    out = va.transform(casted)
    out = out.withColumn(output, F.when(complete, F.col(output)))
    return out.drop(*[f"__f_{c}" for c in features])
