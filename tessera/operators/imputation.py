"""Missing-value repair: constants, column statistics, another column, and the
ordered fills in :mod:`tessera.operators.ordering`.

Statistics (mean, median, mode, minimum) are computed in one aggregate pass
and applied as literals with ``coalesce``, so filling is a narrow projection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import NUMERIC_TYPES, clean_double, col, quoted
from tessera.operators.distributions import column_quantiles
from tessera.session import checkpoint_dir

# Rows that a task goes through to find donors.
SHARE_ROWS = 2_000_000
MIN_TASKS, MAX_TASKS = 64, 1000


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Per-column literal for nulls."""
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Fall back to another column of the same row."""
    return df.withColumn(target, F.coalesce(quoted(target), quoted(source).cast(df.schema[target].dataType)))


def _fill_with(df: DataFrame, stats: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(clean_double(quoted(c)) if v is not None else quoted(c),
                                         F.lit(v)).cast(df.schema[c].dataType)
                           for c, v in stats.items()})


def fill_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls (and NaN) take the column mean over present values."""
    row = df.agg(*[F.avg(clean_double(quoted(c))).alias(c) for c in columns]).first()
    return _fill_with(df, {c: row[c] for c in columns})


def fill_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls (and NaN) take the column median, interpolated for even counts."""
    return _fill_with(df, {c: median for c, (median,) in column_quantiles(df, columns, [0.5]).items()})


def column_modes(df: DataFrame, columns: list[str]) -> dict:
    """Most frequent non-null value per column, smallest on ties (numbers by value).

    Counted per (column, value) with a partial aggregate, then reduced with
    ``min_by`` over (-count, value), so no task sees a whole column."""
    def number(c: str):
        return quoted(c).cast("double") if isinstance(df.schema[c].dataType, NUMERIC_TYPES) else F.lit(None).cast("double")

    pairs = F.array(*[F.struct(F.lit(c).alias("k"), quoted(c).cast("string").alias("v"), number(c).alias("x")) for c in columns])
    counts = df.select(F.explode(pairs).alias("p")).where(F.col("p.v").isNotNull()) \
        .groupBy("p.k", "p.v", "p.x").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min_by("v", F.struct(-F.col("n"), F.col("x"), F.col("v"))).alias("mode"))
    found = {r["k"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fill_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls take the column's most frequent value (one mode per column)."""
    modes = column_modes(df, columns)
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(modes[c]).cast(df.schema[c].dataType))
                           for c in columns})


def fill_min_of(df: DataFrame, columns: list[str], source: str) -> DataFrame:
    """Every null in ``columns`` takes the minimum of column ``source``."""
    m = df.agg(F.min(clean_double(col(source)) if df.schema[source].dataType.typeName() in
                     ("double", "float") else col(source))).first()[0]
    if m is None:
        return df
    return df.withColumns({c: F.coalesce(quoted(c), F.lit(m).cast(df.schema[c].dataType)) for c in columns})


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``columns`` (all columns by default); NaN counts as missing."""
    columns = columns or df.columns
    cond = None
    for c in columns:
        dt = df.schema[c].dataType.typeName()
        ok = quoted(c).isNotNull() & (~F.isnan(quoted(c)) if dt in ("double", "float") else F.lit(True))
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def _nearest_donors(p: int, k: int):
    """The k nearest donors of each gap among the blocks that a task goes through."""

    def candidates(rx, rk, dx, dk, limit):
        """Donors that may be among the nearest: places of recipient, column and donor, and the distance."""
        has, d_has = ~np.isnan(rx), ~np.isnan(dx)
        x, d = np.where(has, rx, 0.0), np.where(d_has, dx, 0.0)
        left, right = np.c_[x * x, -2 * x, has], np.c_[d_has, d, d * d]
        slack = 1e-12 * p * ((x * x).sum(axis=1) + (d * d).sum(axis=1).max())
        patterns, pattern = np.unique(has, axis=0, return_inverse=True)
        for known, c in ((i, c) for i in range(len(patterns)) for c in np.flatnonzero(~patterns[i])):
            shared = (d_has & patterns[known]).sum(axis=1)
            donors, members = np.flatnonzero(d_has[:, c] & (shared > 0)), np.flatnonzero(pattern.ravel() == known)
            scaled = (right[donors] * (p / shared[donors])[:, None]).T
            twins = np.flatnonzero(np.isin(dk[donors], rk[members]))
            for at in range(0, len(members) if len(donors) else 0, 64):   # small enough for a processor's cache
                own = members[at:at + 64]
                # One product sums up the squared differences over shared columns, but for rounding.
                near = left[own] @ scaled
                near[:, twins] = np.where(rk[own, None] == dk[donors[twins]], np.inf, near[:, twins])
                most = limit[own, c] ** 2 * (1 + 1e-9) + slack[own]
                if k < len(donors) and np.isinf(most).any():
                    most = np.minimum(most, np.partition(near, k - 1, axis=1)[:, k - 1] + 2 * slack[own])
                i, j = np.nonzero(near <= most[:, None])
                i, j = own[i], donors[j]
                i, j = i[rk[i] != dk[j]], j[rk[i] != dk[j]]
                squares = np.where(has[i] & d_has[j], (d[j] - x[i]) ** 2, 0.0).sum(axis=1)
                yield i * p + c, np.sqrt(p / shared[j] * squares), dk[j], dx[j, c]

    def run(batches):
        best = {}
        for batch in batches:
            for row in range(len(batch)):
                rk, dk = (batch[c][row].values.to_numpy() for c in ("r_k", "d_k"))
                rx, dx = (batch[c][row].values.flatten().to_numpy(zero_copy_only=False).reshape(-1, p) for c in ("r_x", "d_x"))
                block = batch["rblk"][row].as_py()
                keys, gap, dist, donor, value = best.get(block, (rk, *(np.zeros(0, t) for t in (int, float, int, float))))
                limit = np.full(rx.size, np.inf)
                full = np.flatnonzero(np.bincount(gap, minlength=rx.size) == k)
                limit[full] = dist[np.searchsorted(gap, full, side="right") - 1]
                parts = [(gap, dist, donor, value), *candidates(rx, rk, dx, dk, limit.reshape(rx.shape))]
                gap, dist, donor, value = map(np.concatenate, zip(*parts))
                order = np.lexsort((donor, dist, gap))
                order = order[np.arange(len(order)) - np.searchsorted(gap[order], gap[order]) < k]
                best[block] = (keys, *(v[order] for v in (gap, dist, donor, value)))
        for keys, gap, dist, donor, value in best.values():
            yield pa.RecordBatch.from_pydict({"key": keys[gap // p], "col": (gap % p).astype(np.int32), "dist": dist, "donor": donor, "value": value})

    return run


def knn_impute(df: DataFrame, key: str, columns: list[str], k: int = 2, block: int = 1024) -> DataFrame:
    """Fill each missing value of ``columns`` with the mean of that column over
    the k nearest donors: other rows that have it, at distance
    sqrt(p / s * sum of squared differences over the s columns both rows
    have) (undefined when s = 0), ties to the lower key.  Rows without a donor
    take the column mean.  Distances always use the original values.

    Rows with gaps meet all rows in bounded blocks inside the tasks; only k donors
    per gap leave a task, and a merge per gap keeps the overall k best.  The work
    grows with (rows with gaps) x (rows)."""
    checkpoint_dir(df.sparkSession)
    x = F.array(*[clean_double(quoted(c)).cast("double") for c in columns])
    rows = df.select(quoted(key).cast("bigint").alias("__k"), x.alias("__x"))
    missing_any = None
    for i in range(len(columns)):
        m = F.col("__x")[i].isNull()
        missing_any = m if missing_any is None else missing_any | m
    recipients = rows.where(missing_any)
    n_r, n_d = recipients.count(), rows.count()
    filled = df
    means = df.agg(*[F.avg(clean_double(quoted(c))).alias(c) for c in columns]).first()
    if n_r:
        def blocks(side: DataFrame, name: str, seed: int, n: int, size: int, tasks: int) -> DataFrame:
            return side.groupBy(F.pmod(F.xxhash64(F.lit(seed), "__k"), F.lit(-(-n // size))).alias(f"{name}blk")) \
                .agg(F.collect_list("__k").alias(f"{name}_k"), F.collect_list("__x").alias(f"{name}_x")).repartition(tasks, f"{name}blk").checkpoint()

        r_tasks = min(MAX_TASKS, -(-n_r // block))
        shares = max(n_d // SHARE_ROWS + 1, MIN_TASKS // r_tasks)
        pairs = blocks(recipients, "r", 42, n_r, block, r_tasks).hint("shuffle_replicate_nl") \
            .crossJoin(blocks(rows, "d", 5, n_d, 4 * block, shares).drop("dblk"))
        cands = pairs.mapInArrow(_nearest_donors(len(columns), k), "key bigint, col int, dist double, donor bigint, value double")
        best = cands.groupBy("key", "col").agg(
            F.slice(F.array_sort(F.collect_list(F.struct("dist", "donor", "value"))), 1, k).alias("n"))
        best = best.select("key", "col", (F.aggregate("n", F.lit(0.0), lambda a, e: a + e["value"])
                                          / F.size("n")).alias("fill"))
        wide = best.groupBy("key").pivot("col", list(range(len(columns)))).agg(F.first("fill"))
        wide = wide.select(F.col("key").alias("__fk"),
                           *[F.col(str(i)).alias(f"__fill_{i}") for i in range(len(columns))])
        filled = df.join(wide, quoted(key).cast("bigint") == F.col("__fk"), "left")
        filled = filled.withColumns({
            c: F.coalesce(clean_double(quoted(c)), F.col(f"__fill_{i}"), F.lit(means[c]).cast("double"))
            for i, c in enumerate(columns)}).drop("__fk", *[f"__fill_{i}" for i in range(len(columns))])
    else:
        filled = df.withColumns({c: clean_double(quoted(c)) for c in columns})
    return filled
