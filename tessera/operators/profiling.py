"""Table profiling: shape, missing values, summaries, distinct counts, correlation.

Each profile is one aggregate pass whose result is unpivoted into one row per
column, so the work is a scan plus a partial aggregation however wide the
table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import clean_double, is_missing, quoted, string_columns
from tessera.operators.distributions import column_quantiles
from tessera.operators.ordering import with_position


def _floating(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, non-missing count, missing count
    and whether anything is missing.  NaN counts as missing."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        present = ~is_missing(quoted(f.name), f.dataType)
        aggs.append(F.count_if(present).alias(f"__c{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"__c{i}").alias("non_null"))
               for i, f in enumerate(fields)]
    return (counts.select(F.col("__rows"), F.explode(F.array(*entries)).alias("e"))
            .select(F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
                    F.col("e.non_null").cast("bigint").alias("non_null"),
                    (F.col("__rows") - F.col("e.non_null")).cast("bigint").alias("missing"))
            .withColumn("any_missing", F.col("missing") > 0))


def null_totals(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells overall, columns with any gap."""
    prof = column_profile(df)
    n_cols = len(df.columns)
    return prof.agg(
        F.coalesce(F.max(F.col("non_null") + F.col("missing")), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("any_missing")).cast("int").alias("columns_with_missing"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column,
    over non-null values (NaN counts as null)."""
    aggs = []
    for i, c in enumerate(columns):
        v = clean_double(quoted(c)).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                     F.col(f"lo{i}").alias("min"),
                     *[F.lit(q).cast("double").alias(name) for name, q in zip(("q25", "q50", "q75"), quartiles[c])],
                     F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(columns)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _stack(df: DataFrame, columns: list[str], value_type: str = "string") -> DataFrame:
    """Long form (column_name, value) of the given columns, one row per cell."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast(value_type).alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value")


def describe_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, distinct count, most frequent value (smallest on ties) and its
    frequency per text column.  Values compare as stored."""
    columns = columns or string_columns(df)
    counts = (_stack(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    # The top value is the one with the largest count, smallest value on ties:
    # min_by over (-count, value) keeps this a partial aggregate.
    per_col = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top", "freq")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (NaN is not a value)."""
    columns = columns or df.columns
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count_distinct(clean_double(quoted(c)) if _floating(dtypes[c]) else quoted(c)).alias(f"d{i}")
            for i, c in enumerate(columns)]
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("n_distinct"))
            for i, c in enumerate(columns)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.015,
                           exact_below: int = 100) -> DataFrame:
    """Distinct counts per column from HyperLogLog++ sketches (relative
    standard deviation ``rsd``).  Columns whose estimate is small are recounted
    exactly; their values are few, so the exact pass has a bounded state."""
    columns = columns or df.columns
    dtypes = {f.name: f.dataType for f in df.schema.fields}

    def value(c):
        return clean_double(quoted(c)) if _floating(dtypes[c]) else quoted(c)

    est = df.agg(*[F.approx_count_distinct(value(c), rsd).alias(f"d{i}")
                   for i, c in enumerate(columns)]).first()
    result = {c: int(est[f"d{i}"]) for i, c in enumerate(columns)}
    small = [c for c in columns if result[c] < exact_below * 2]
    if small:
        exact = df.agg(*[F.count_distinct(value(c)).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            if exact[f"e{i}"] < exact_below:
                result[c] = int(exact[f"e{i}"])
    return df.sparkSession.createDataFrame([(c, result[c]) for c in columns],
                                           "column_name string, n_distinct_approx bigint")


def value_counts(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Frequency of each non-null value, its share of non-null values, and a
    rank by count descending then value."""
    name = name or column
    counts = df.where(quoted(column).isNotNull()).groupBy(quoted(column).alias(name)) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    ranked = with_position(counts, [F.col("n").desc(), quoted(name)], "rank")
    total = ranked.agg(F.sum("n")).first()[0]
    return ranked.select(quoted(name), "n", (F.col("n") / F.lit(total)).alias("share"), (F.col("rank") + 1).cast("int").alias("rank"))


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows and whether any row repeats (nulls equal, NaN equal)."""
    # Grouping by every column compares nulls and NaN as equal; one pass gives
    # both counts, and partial aggregation collapses repeats before the shuffle.
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.count(F.lit(1)).cast("bigint").alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
        (F.col("n_rows") > F.col("n_distinct")).alias("has_duplicates"))


def pearson(a: Column, b: Column) -> tuple[Column, Column]:
    """Aggregates (pair count, Pearson r) over rows where both are present.
    r is null when fewer than two pairs or either side is constant."""
    n = F.regr_count(b, a)
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    # Guard explicitly: 0/0 is NaN, and Spark orders NaN above every number,
    # so clamping it would turn it into 1.
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))))
    return n, r


def _pair_moments(batches):
    """Per pair of columns: rows with both, means, centred sums and ranges over all ``batches``."""
    import numpy as np
    import pyarrow as pa

    total = None
    for batch in filter(len, batches):
        values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        present = ~np.isnan(values)
        parts = []
        with np.errstate(invalid="ignore", over="ignore"):
            for i, x in enumerate(values):
                both = present[i] & present[i:]
                n = both.sum(axis=1)
                sides = [np.broadcast_to(x, both.shape), values[i:]]
                means = [np.where(both, v, 0.0).sum(axis=1) / np.maximum(n, 1) for v in sides]
                dx, dy = (np.where(both, v - m[:, None], 0.0) for v, m in zip(sides, means))
                ranges = [end for v in sides for end in (np.where(both, v, np.inf).min(axis=1), np.where(both, v, -np.inf).max(axis=1))]
                parts.append(np.stack([n, *means, (dx * dx).sum(axis=1), (dy * dy).sum(axis=1), (dx * dy).sum(axis=1), *ranges]))
            found = np.concatenate(parts, axis=1)
            if total is None:
                total = found
                continue
            n = total[0] + found[0]
            share = found[0] / np.maximum(n, 1)
            dx, dy = found[1] - total[1], found[2] - total[2]
            weight = total[0] * share
            total = np.stack([n, total[1] + dx * share, total[2] + dy * share, total[3] + found[3] + dx * dx * weight,
                              total[4] + found[4] + dy * dy * weight, total[5] + found[5] + dx * dy * weight,
                              *(pick(total[i], found[i]) for i, pick in zip(range(6, 10), (np.minimum, np.maximum) * 2))])
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1], dtype=np.int32)), *map(pa.array, total)],
                                         names=["pair", "n", "mx", "my", "sxx", "syy", "sxy", "x0", "x1", "y0", "y1"])


def correlation_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete correlation of every ordered pair of ``columns``, diagonal
    included, in long form (column_a, column_b, n, r).

    Each task sums up all pairs of its rows in arrays and returns one row per
    pair, so the shuffle is tiny whatever the row count."""
    names = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    values = df.select(*[clean_double(quoted(c)).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    parts = values.mapInArrow(_pair_moments, "pair int, n double, mx double, my double, sxx double, syy double, sxy double, "
                                             "x0 double, x1 double, y0 double, y1 double")
    whole = Window.partitionBy("pair")
    mean = lambda m: F.sum(F.col("n") * F.col(m)).over(whole) / F.greatest(F.sum("n").over(whole), F.lit(1.0))
    off = parts.withColumns({"dx": F.col("mx") - mean("mx"), "dy": F.col("my") - mean("my")})
    moved = lambda s, d, e: F.sum(F.col(s) + F.col("n") * F.col(d) * F.col(e)).alias(s)
    pairs = off.groupBy("pair").agg(F.sum("n").alias("n"), moved("sxx", "dx", "dx"), moved("syy", "dy", "dy"), moved("sxy", "dx", "dy"),
                                    ((F.max("x1") > F.min("x0")) & (F.max("y1") > F.min("y0"))).alias("varies"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    known = (F.col("n") >= 2) & F.col("varies") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    sides = F.array(*[F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b")) for a, b in dict.fromkeys([p, p[::-1]])])
                      for p in names])
    return pairs.select(F.explode(sides[F.col("pair")]).alias("of"), F.col("n").cast("bigint").alias("n"), F.when(known, r).alias("r")) \
        .select("of.*", "n", F.when(F.col("r").isNotNull() & (F.col("of.column_a") == F.col("of.column_b")), F.lit(1.0)).otherwise(F.col("r")).alias("r"))


def correlated_pairs(df: DataFrame, columns: list[str], threshold: float = 0.9,
                     given: list[str] | None = None) -> DataFrame:
    """Pairs (a before b) with |r| above ``threshold``; the later column is
    marked to drop.  A list ``given`` replaces the threshold: all pairs that hold
    one of its columns, which is the one to drop (the later one if both are)."""
    long = correlation_long(df, columns)
    order = {c: i for i, c in enumerate(columns)}
    pos_a = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(order[c]))]),
                         F.col("column_a"))
    pos_b = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(order[c]))]),
                         F.col("column_b"))
    pairs = long.where(pos_a < pos_b)
    dropped = F.col("column_b")
    if given is not None:
        listed_a, listed_b = (F.col(c).isin(list(given)) for c in ("column_a", "column_b"))
        chosen = pairs.where(listed_a | listed_b)
        dropped = F.when(listed_b, dropped).otherwise(F.col("column_a"))
    else:
        chosen = pairs.where(F.abs("r") > threshold)
    return chosen.select(F.col("column_a").alias("feature_a"), F.col("column_b").alias("feature_b"),
                         "r", dropped.alias("dropped"))
