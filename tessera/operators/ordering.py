"""Order-dependent operators that stay distributed.

A window with ``orderBy`` but no ``partitionBy`` moves a whole table into one
task.  The helpers here instead let Spark's range partitioner deal the rows out
in order.  Each range is windowed on its own, and a one-row-per-range summary
(row count, last and first known values) is prefix-summed over the ranges and
broadcast back.  The summary has exactly one row per range, so its size is
bounded by the number of partitions, not by the data.

All order keys take part in the partitioning, so a leading value that holds many
rows is divided by the later keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import col, micros_to_ntz, ntz_micros, seeded_hash
from tessera.sources.tables import stored

_B = "__bucket"
_PLACE = "__place"
# What ``in_order`` adds to a table.
ORDER_COLUMNS = [_B, _PLACE]


def in_order(df: DataFrame, order_by: list, n_buckets: int | None = None, once: bool = False) -> DataFrame:
    """``df`` dealt out by ``order_by``, nulls first: ``__bucket`` numbers the ranges
    in order, and ``__place`` rises with the order inside each.

    The rows are written once, because the partitioner samples anew for every
    plan and would draw other boundaries.  Rows equal in all keys share a range, so
    with ``once`` one row per key (a list of column names) is kept without another shuffle.
    """
    keys = [col(c) for c in order_by]
    dealt = df.repartitionByRange(n_buckets, *keys) if n_buckets else df.repartitionByRange(*keys)
    dealt = dealt.dropDuplicates(order_by) if once else dealt
    # This id holds the partition above its 33 lower bits, and the row's place in them.
    numbered = dealt.sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id())
    return stored(numbered.withColumns({_B: F.shiftright(_PLACE, 33), _PLACE: F.col(_PLACE).bitwiseAND((1 << 33) - 1)}), "in-order")


def from_first_known(ordered: DataFrame, column: str) -> Column:
    """The condition that a row of a table from ``in_order`` is at or after the first that has ``column``."""
    first = ordered.where(F.col(column).isNotNull()).agg(F.min(F.struct(_B, _PLACE)).alias("at")).first().at
    return F.lit(False) if first is None else (F.col(_B) > first[0]) | ((F.col(_B) == first[0]) & (F.col(_PLACE) >= first[1]))


def _bucket_offsets(bucketed: DataFrame, aggs: list[Column]) -> DataFrame:
    """One row per bucket with its row count, the given aggregates, and the
    number of rows in all earlier buckets."""
    summary = bucketed.groupBy(_B).agg(F.count(F.lit(1)).alias("__n"), *aggs)
    earlier = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))


def with_position(df: DataFrame, order_by: list, name: str = "position",
                  partition_by: list | None = None, n_buckets: int | None = None) -> DataFrame:
    """Add a dense 0-based position in ``order_by`` order.

    With ``partition_by`` positions restart per group (an ordinary window,
    for bounded groups).  Without it the position runs over the whole table,
    computed bucket by bucket.
    """
    keys = [col(c) for c in order_by]
    if partition_by:
        w = Window.partitionBy(*[col(c) for c in partition_by]).orderBy(*keys)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    ordered = in_order(df, order_by, n_buckets)
    offsets = _bucket_offsets(ordered, []).select(_B, "__offset")
    return ordered.join(F.broadcast(offsets), _B).withColumn(name, F.col("__offset") + F.col(_PLACE)).drop(_B, _PLACE, "__offset")


def ordered_fill(df: DataFrame, order_by: list, columns: list[str], method: str | dict[str, str] = "forward",
                 partition_by: list | None = None, n_buckets: int | None = None) -> DataFrame:
    """Fill nulls in ``columns`` along ``order_by``.

    ``forward``: the last earlier value (leading gaps stay null).
    ``backward``: the next later value (trailing gaps stay null).
    ``linear``: straight line in row position between the neighbouring known
    values; leading gaps stay null, trailing gaps take the last value.
    Columns may each have a method of their own, by name; all are filled in one pass.

    With ``partition_by`` values never cross groups.  Without it the order
    runs over the whole table: each range fills locally and takes what it
    lacks from a broadcast summary of the other ranges.  A table that comes
    from ``in_order`` keeps that order and its two columns.
    """
    methods = method if isinstance(method, dict) else dict.fromkeys(columns, method)
    if unknown := {methods[c] for c in columns} - {"forward", "backward", "linear"}:
        raise ValueError(f"unknown fill method {unknown.pop()!r}")
    keys = [col(c) for c in order_by]
    if partition_by:
        groups = [col(c) for c in partition_by]
        w = Window.partitionBy(*groups).orderBy(*keys)
        data = df.withColumn("__pos", F.row_number().over(w))
        wp = w.rowsBetween(Window.unboundedPreceding, 0)
        wn = _reversed(groups, keys)
        return _fill_columns(data, methods, columns, wp, wn, carry=None).drop("__pos")

    bucketed = df if _PLACE in df.columns else in_order(df, order_by, n_buckets)
    keys = [F.col(_PLACE)]
    w = Window.partitionBy(_B).orderBy(*keys)
    aggs = []
    for c in columns:
        known = F.col(c).isNotNull()
        aggs.append(F.max_by(F.col(c), F.when(known, F.col("__lpos"))).alias(f"__last_v_{c}"))
        aggs.append(F.max(F.when(known, F.col("__lpos"))).alias(f"__last_p_{c}"))
        aggs.append(F.min_by(F.col(c), F.when(known, F.col("__lpos"))).alias(f"__first_v_{c}"))
        aggs.append(F.min(F.when(known, F.col("__lpos"))).alias(f"__first_p_{c}"))
    local = bucketed.withColumn("__lpos", F.row_number().over(w) - 1)
    summary = _bucket_offsets(local, aggs)
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(_B).rowsBetween(1, Window.unboundedFollowing)
    carries = [_B, "__offset"]
    for c in columns:
        gp_last = F.col(f"__last_p_{c}") + F.col("__offset")
        gp_first = F.col(f"__first_p_{c}") + F.col("__offset")
        carries += [
            F.last(F.col(f"__last_v_{c}"), True).over(before).alias(f"__cprev_v_{c}"),
            F.last(gp_last, True).over(before).alias(f"__cprev_p_{c}"),
            F.first(F.col(f"__first_v_{c}"), True).over(after).alias(f"__cnext_v_{c}"),
            F.first(gp_first, True).over(after).alias(f"__cnext_p_{c}"),
        ]
    carry = summary.select(*carries)
    data = local.join(F.broadcast(carry), _B).withColumn("__pos", F.col("__offset") + F.col("__lpos"))
    wp = w.rowsBetween(Window.unboundedPreceding, 0)
    wn = _reversed([F.col(_B)], keys)
    out = _fill_columns(data, methods, columns, wp, wn, carry=True)
    own = set(carry.columns) | {"__lpos", "__pos", _PLACE}
    return out.drop(*[c for c in out.columns if c in own and c not in df.columns])


def _reversed(groups, keys):
    """Frame from the last row back to the current one, in reversed order.

    Spark grows an (unbounded preceding, current row) frame incrementally, but
    re-aggregates a (current row, unbounded following) frame for every row;
    reversing the order turns "first later value" into the cheap frame."""
    rev = [k.desc_nulls_last() for k in keys]
    return Window.partitionBy(*groups).orderBy(*rev).rowsBetween(Window.unboundedPreceding, 0)


def _fill_columns(data: DataFrame, methods, columns, wp, wn, carry) -> DataFrame:
    exprs = {}
    for c in columns:
        v = F.col(c)
        known_pos = F.when(v.isNotNull(), F.col("__pos"))
        prev_v = F.last(v, True).over(wp)
        prev_p = F.last(known_pos, True).over(wp)
        next_v = F.last(v, True).over(wn)
        next_p = F.last(known_pos, True).over(wn)
        if carry:
            prev_v = F.coalesce(prev_v, F.col(f"__cprev_v_{c}"))
            prev_p = F.coalesce(prev_p, F.col(f"__cprev_p_{c}"))
            next_v = F.coalesce(next_v, F.col(f"__cnext_v_{c}"))
            next_p = F.coalesce(next_p, F.col(f"__cnext_p_{c}"))
        if methods[c] == "forward":
            filled = F.coalesce(v, prev_v)
        elif methods[c] == "backward":
            filled = F.coalesce(v, next_v)
        else:
            filled = _interpolate(v, prev_v, prev_p, next_v, next_p, data.schema[c].dataType)
        exprs[c] = filled.cast(data.schema[c].dataType)
    return data.withColumns(exprs)


def _interpolate(v, prev_v, prev_p, next_v, next_p, dtype) -> Column:
    is_time = isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    if isinstance(dtype, T.TimestampNTZType):
        def num(x):
            return ntz_micros(x)
    elif is_time:
        def num(x):
            return F.unix_micros(x)
    else:
        def num(x):
            return x.cast("double")
    frac = (F.col("__pos") - prev_p).cast("double") / (next_p - prev_p).cast("double")
    line = num(prev_v) + (num(next_v) - num(prev_v)) * frac
    if isinstance(dtype, T.TimestampNTZType):
        line = micros_to_ntz(F.round(line).cast("bigint"))
    elif is_time:
        line = F.timestamp_micros(F.round(line).cast("bigint"))
    inner = F.when(next_v.isNull(), prev_v).otherwise(line.cast(dtype) if not is_time else line)
    return F.when(v.isNotNull(), v).when(prev_v.isNull(), F.lit(None).cast(dtype)).otherwise(inner)


def contiguous_folds(df: DataFrame, order_by: list, k: int, name: str = "fold") -> DataFrame:
    """Assign rows, in ``order_by`` order, to ``k`` contiguous folds whose sizes
    differ by at most one, earlier folds larger."""
    positioned = with_position(df, order_by, "__fpos")
    n = positioned.count()
    q, r = divmod(n, k)
    big = r * (q + 1)
    p = F.col("__fpos")
    fold = F.when(p < F.lit(big), F.floor(p / F.lit(q + 1))) \
        .otherwise(F.lit(r) + F.floor((p - F.lit(big)) / F.lit(max(q, 1))))
    return positioned.withColumn(name, fold.cast("int")).drop("__fpos")


def test_count(n: int, test_size) -> int:
    """Rows in the test side: a float is a fraction rounded up, an int a row count."""
    if isinstance(test_size, float):
        return min(n, int(math.ceil(test_size * n - 1e-9)))
    return min(int(test_size), n)


def seeded_split(df: DataFrame, key: str, test_size=0.2, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Tag rows ``train``/``test`` with an exact test size.

    Rows are ranked by a seeded hash of ``key`` (ties by ``key``), so the
    assignment depends only on the seed and the key values, never on
    partitioning or file order.
    """
    ranked = with_position(df.withColumn("__h", seeded_hash(seed, key)), ["__h", key], "__rank")
    n = ranked.count()
    n_test = test_count(n, test_size)
    return ranked.withColumn(name, F.when(F.col("__rank") < F.lit(n_test), F.lit("test"))
                             .otherwise(F.lit("train"))).drop("__h", "__rank")


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded
    hash of ``key``; planned as a bounded top-n."""
    return df.orderBy(seeded_hash(seed, key), col(key)).limit(int(n))


def systematic_sample(df: DataFrame, order_by: list, k: int, name: str = "position") -> DataFrame:
    """Every ``k``-th row in ``order_by`` order, starting at position 0."""
    return with_position(df, order_by, name).where(F.col(name) % F.lit(int(k)) == 0)
