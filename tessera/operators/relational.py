"""Relational operators: deduplication, joins, top-n pages, ends of a table,
ties at the maximum, and stacking batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import col, quoted
from tessera.operators.ordering import with_position


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each whole row; nulls equal nulls and NaN equals NaN."""
    return df.distinct()


def once_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    Hashing only the key is cheaper than comparing whole rows and gives the
    same result when repeats are exact copies."""
    return df.dropDuplicates(keys)


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``on``; other clashing names get ``suffixes``."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [quoted(c).alias(c + suffixes[0]) if c in clash else quoted(c) for c in left.columns]
    rsel = [quoted(c).alias(c + suffixes[1]) if c in clash else quoted(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), on, how)


def align_tables(left: DataFrame, right: DataFrame, on: list[str], flags: tuple[str, str],
                 suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Two tables side by side: one row per match, and one per row that only one side has.

    The other side's columns are then null, and ``flags`` names a boolean column for
    each side that tells whether it has the row.  Null keys match nothing."""
    marked = [t.withColumn(flag, F.lit(True)) for t, flag in zip((left, right), flags)]
    joined = join_with_suffixes(*marked, on, "full_outer", suffixes)
    return joined.withColumns({flag: F.coalesce(quoted(flag), F.lit(False)) for flag in flags})


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """All rows tied at the greatest non-null value of ``column``; none when all null."""
    top = df.agg(F.max(col(column)).alias("__m"))
    return df.join(F.broadcast(top), col(column) == F.col("__m"), "left_semi")


def top_n(df: DataFrame, order_by: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with rank 1..n.

    The sort-and-limit is planned as a bounded top-n per partition, so only
    ``n`` rows per task move; the rank window then runs over at most ``n`` rows.
    """
    keys = [col(c) for c in order_by]
    page = df.orderBy(*keys).limit(int(n))
    return page.withColumn(rank, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def head_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """``n`` rows with the smallest and ``n`` with the largest ``key``, tagged
    head/tail, ranked ascending in ``key`` on both sides."""
    head = top_n(df, [F.col(key).asc()], n, "rank").withColumn("side", F.lit("head"))
    tail_rows = df.orderBy(F.col(key).desc()).limit(int(n))
    tail = tail_rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col(key).asc())).cast("int")) \
        .withColumn("side", F.lit("tail"))
    return head.unionByName(tail)


def extremes(df: DataFrame, value: str, tiebreak: list, n: int = 10,
             sides: tuple[str, str] = ("top", "bottom")) -> DataFrame:
    """The ``n`` largest and ``n`` smallest rows by ``value``, rank 1..n from
    the extreme inward, ties broken by ``tiebreak``."""
    ties = [col(c) for c in tiebreak]
    top = top_n(df, [F.col(value).desc()] + ties, n).withColumn("side", F.lit(sides[0]))
    bottom = top_n(df, [F.col(value).asc()] + ties, n).withColumn("side", F.lit(sides[1]))
    return top.unionByName(bottom)


def concat_rows(frames: list[DataFrame], order_by: list[str], source: str = "source",
                position: str = "position") -> DataFrame:
    """Stack tables by column name (missing columns become null), tag each row
    with its input number and renumber all rows 0..n-1 by input, then
    ``order_by``.

    Each input is numbered on its own (its order key spreads it over many
    buckets) and shifted by the row count of the inputs before it, so no
    input ever sits in a single bucket."""
    types = {}
    for frame in frames:
        for f in frame.schema.fields:
            types.setdefault(f.name, f.dataType)
    out = None
    offset = 0
    for i, frame in enumerate(frames):
        missing = {c: F.lit(None).cast(t) for c, t in types.items() if c not in frame.columns}
        t = frame.withColumns(missing).select(*[quoted(c) for c in types]).withColumn(source, F.lit(i).cast("int"))
        numbered = with_position(t, list(order_by), position)
        numbered = numbered.withColumn(position, F.col(position) + F.lit(offset))
        offset += frame.count()
        out = numbered if out is None else out.unionByName(numbered, allowMissingColumns=True)
    return out


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension table.

    Spark decides by the dimension's size in bytes: a small one is sent to every task,
    so a hot key costs nothing extra; a large one takes a shuffle join, where adaptive
    execution splits skewed partitions."""
    return fact.join(dim, on, how)
