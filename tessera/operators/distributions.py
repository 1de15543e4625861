"""Distribution tables: the numbers behind histograms, densities, box plots and
scatter plots.

The value range of a column is a one-row aggregate read back as literals, so
the binning expressions are constants inside generated code.  Densities sum
Gaussian kernels per grid point after collapsing repeated values, which keeps
the work linear in the number of distinct values times the grid size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import clean_double, col, quoted
from tessera.operators.ordering import in_order
from tessera.sources.tables import stored


def _values(df: DataFrame, column: str, groups: list[str] | None = None) -> DataFrame:
    v = clean_double(col(column)).cast("double")
    cols = [col(g) for g in (groups or [])] + [v.alias("v")]
    return df.select(*cols).where(F.col("v").isNotNull())


def equal_bins(df: DataFrame, column: str, bins: int = 10, closed: str = "left") -> DataFrame:
    """Counts in ``bins`` equal-width ranges between the least and greatest value.

    ``closed='left'``: lower <= v < upper, the last bin also holding the max
    (histogram).  ``closed='right'``: lower < v <= upper, the first bin also
    holding the min (value ranges).  Empty bins appear with 0.  A constant
    column gives one bin holding every value; no values give no rows.
    """
    vals = _values(df, column)
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"),
            F.col("count").cast("bigint"))
    w = (hi - lo) / bins
    v = F.col("v")

    def lower(b):
        return F.lit(lo) + (b - 1) * F.lit(w)

    def upper(b):
        return F.when(b == bins, F.lit(hi)).otherwise(F.lit(lo) + b * F.lit(w))

    if closed == "left":
        guess = F.least(F.floor((v - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
        # Nudge the floating-point guess so the bin obeys lower <= v < upper exactly.
        b = F.when((guess > 1) & (v < lower(guess)), guess - 1) \
            .when((guess < bins) & (v >= upper(guess)), guess + 1).otherwise(guess)
    else:
        guess = F.greatest(F.ceil((v - F.lit(lo)) / F.lit(w)), F.lit(1)).cast("int")
        guess = F.least(guess, F.lit(bins))
        b = F.when((guess > 1) & (v <= lower(guess)), guess - 1) \
            .when((guess < bins) & (v > upper(guess)), guess + 1).otherwise(guess)
    counts = vals.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", lower(F.col("bin")).alias("lower"), upper(F.col("bin")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def kde_grid(df: DataFrame, column: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on an even
    grid from ``min - cut*h`` to ``max + cut*h``; null density when n < 2 or s = 0."""
    vals = _values(df, column)
    n, s, lo, hi = vals.agg(F.count("v"), F.stddev_samp("v"), F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    if not n or n < 2 or not s:
        base = float(lo) if lo is not None else None
        return spark.range(points).select(F.col("id").cast("int").alias("i"),
                                          F.lit(base).cast("double").alias("x"),
                                          F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    start, stop = lo - cut * h, hi + cut * h
    step = (stop - start) / (points - 1)
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    dens = _kernel_sum(weighted, [], start, step, points, h, n)
    return dens


def _kernel_sum(weighted: DataFrame, groups: list[str], start, step, points, h, n) -> DataFrame:
    """Sum Gaussian kernels of (value v, multiplicity c) rows at each grid point."""
    gs = [F.col(g) for g in groups]
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    spread = weighted.select(*gs, "v", "c", i)
    x = F.col("start") + F.col("i") * F.col("step") if isinstance(start, str) else \
        F.lit(start) + F.col("i") * F.lit(step)
    hh = F.col("h") if isinstance(h, str) else F.lit(h)
    nn = F.col("n") if isinstance(n, str) else F.lit(n)
    if isinstance(start, str):
        spread = weighted.select(*gs, "v", "c", "start", "step", "h", "n", i)
    contrib = F.col("c") * F.exp(-F.pow(x - F.col("v"), 2) / (2 * hh * hh))
    keys = gs + [F.col("i").cast("int").alias("i")]
    summed = spread.groupBy(*keys).agg(
        F.sum(contrib).alias("k"), F.first(x).alias("x"), F.first(hh).alias("hb"), F.first(nn).alias("nb"))
    return summed.select(*groups, "i", "x",
                         (F.col("k") / (F.col("nb") * F.col("hb") * F.lit(math.sqrt(2 * math.pi))))
                         .alias("density"))


def grouped_kde(df: DataFrame, column: str, group: str, points: int = 100, cut: float = 2.0) -> DataFrame:
    """Per group kernel density (violin shapes); groups with n < 2 or s = 0 have no rows."""
    vals = _values(df, column, [group])
    stats = vals.groupBy(group).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                                    F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.select(group, "n", h.alias("h"), "lo", "hi") \
        .select(group, "n", "h", (F.col("lo") - cut * F.col("h")).alias("start"),
                ((F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / (points - 1)).alias("step"))
    weighted = vals.groupBy(group, "v").agg(F.count(F.lit(1)).alias("c")) \
        .join(stats, [group], "inner")
    return _kernel_sum(weighted, [group], "start", "step", points, "h", "n")


def ecdf(df: DataFrame, column: str) -> DataFrame:
    """Share of values at or below each distinct value.

    The running count over sorted distinct values is computed bucket by bucket
    and offset by a broadcast per-bucket total, so no task holds every value.
    """
    vals = _values(df, column)
    b = in_order(vals.groupBy("v").agg(F.count(F.lit(1)).alias("n_at")), ["v"]).withColumnRenamed("__bucket", "__b")
    totals = b.groupBy("__b").agg(F.sum("n_at").alias("t"))
    earlier = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("__b", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("off"),
                           F.sum("t").over(Window.partitionBy()).alias("n"))
    w = Window.partitionBy("__b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    run = b.withColumn("run", F.sum("n_at").over(w)).join(F.broadcast(totals), "__b")
    return run.select(F.col("v").alias(column), F.col("n_at").cast("bigint"),
                      ((F.col("off") + F.col("run")) / F.col("n")).alias("share"))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], group: str) -> DataFrame:
    """Quantiles of ``value`` per group, interpolated linearly between ranks: (group, p, value).

    Distinct values with their counts are dealt out in order.  Running totals over
    the ranges tell which of them hold a wanted rank, and only these are read
    again, so no task sees all values of a group.  Neither column may hold nulls.
    """
    counts = in_order(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n")), [group, value])
    within = Window.partitionBy(group)
    ranges = counts.groupBy("__bucket", group).agg(F.sum("__n").alias("__rows")) \
        .withColumn("__end", F.sum("__rows").over(within.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__total", F.sum("__rows").over(within)) \
        .withColumn("__at", F.explode(F.transform(F.lit([float(p) for p in probs]), lambda p: F.struct(
            p.alias("p"), (p * (F.col("__total") - 1)).alias("place"))))) \
        .withColumn("__rank", F.explode(F.array_distinct(F.array(F.floor("__at.place"), F.ceil("__at.place"))))) \
        .withColumn("__start", F.col("__end") - F.col("__rows"))
    wanted = stored(ranges.where("__rank >= __start and __rank < __end")
                    .select("__bucket", group, "__at", (F.col("__rank") - F.col("__start")).alias("__rank")), "wanted-ranks")
    running = Window.partitionBy("__bucket", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    found = counts.join(wanted.select("__bucket", group).distinct(), ["__bucket", group], "left_semi") \
        .withColumn("__last", F.sum("__n").over(running)) \
        .join(wanted, ["__bucket", group]).where("__rank < __last and __rank >= __last - __n")
    low, high = F.min(value), F.max(value)
    part = F.col("__at.place") - F.floor("__at.place")
    return found.groupBy(group, "__at").agg(low.alias("__low"), high.alias("__high")).select(
        group, F.col("__at.p").alias("p"),
        F.when(F.col("__low") == F.col("__high"), F.col("__low")).otherwise(F.col("__low") * (1 - part) + F.col("__high") * part).alias(value))


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of whole columns, null and NaN left out; None for a column without values."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), clean_double(quoted(c)).cast("double").alias("v")) for c in columns])
    values = df.select(F.explode(cells).alias("cell")).select("cell.*").where(F.col("v").isNotNull())
    found = {(r["column"], r["p"]): r["v"] for r in exact_quantiles(values, "v", probs, "column").collect()}
    return {c: [found.get((c, float(p))) for p in probs] for c in columns}


def _quartiles(vals: DataFrame, group: str) -> DataFrame:
    """One row per group: q1, median and q3 of ``v``."""
    at = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return exact_quantiles(vals, "v", list(at.values()), group).groupBy(group) \
        .agg(*[F.max(F.when(F.col("p") == p, F.col("v"))).alias(name) for name, p in at.items()])


def box_stats(df: DataFrame, column: str, group: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier
    count per group (null group forms no group).

    The quartiles are stored, so Spark knows their size and sends the few rows to
    the values instead of gathering a group's values in one task."""
    vals = _values(df, column, [group]).where(F.col(group).isNotNull())
    box = stored(_quartiles(vals, group), "quartiles")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("v").between(F.col("q1") - reach, F.col("q3") + reach)
    return vals.join(box, group).groupBy(group, "q1", "median", "q3").agg(
        F.count("v").alias("n"), F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"), F.count_if(~inside).alias("n_outliers")) \
        .select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def letter_values(df: DataFrame, column: str, group: str) -> DataFrame:
    """Nested quantile pairs at 1/4, 1/8, ... per group, to depth
    ``max(1, floor(log2 n) - 3)``, interpolated linearly."""
    vals = _values(df, column, [group]).where(F.col(group).isNotNull())
    max_n = vals.groupBy(group).count().agg(F.max("count")).first()[0]
    if not max_n:
        return df.sparkSession.createDataFrame(
            [], f"{group} string, level int, p_low double, p_high double, lower double, upper double")
    k_max = max(1, int(math.floor(math.log2(max_n))) - 3)
    probs = []
    for level in range(1, k_max + 1):
        p = 2.0 ** -(level + 1)
        probs += [p, 1 - p]
    depth = F.greatest(F.lit(1), F.floor(F.log2(F.count("v").cast("double"))) - 3)
    depths = stored(vals.groupBy(group).agg(depth.cast("int").alias("depth")), "depths")
    level = F.round(-F.log2(F.least("p", 1 - F.col("p")))).cast("int") - 1
    return exact_quantiles(vals, "v", probs, group).withColumn("level", level).join(depths, group).where("level <= depth") \
        .groupBy(group, "level").agg(F.min("p").alias("p_low"), F.max("p").alias("p_high"), F.min_by("v", "p").alias("lower"),
                                     F.max_by("v", "p").alias("upper"))


def grouped_percentiles(df: DataFrame, column: str, group: str, probs: list[float],
                        approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Percentiles per group (null group forms no group): exact with linear
    interpolation at p(m-1), or approximate with rank error about 1/accuracy."""
    vals = _values(df, column, [group]).where(F.col(group).isNotNull())
    if not approx:
        return exact_quantiles(vals, "v", probs, group).withColumnRenamed("v", "value")
    q = vals.groupBy(group).agg(F.percentile_approx("v", probs, accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(group, F.posexplode(ps).alias("idx", "p"), "q") \
        .select(group, "p", F.element_at("q", F.col("idx") + 1).alias("value"))


def pair_grid(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Ten-by-ten bin counts for each pair (a before or equal to b) of
    ``columns``; the diagonal holds each column's histogram."""
    vals = df.select(*[clean_double(col(c)).cast("double").alias(c) for c in columns])
    stats = vals.agg(*[x for c in columns for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    bin_of = {}
    for c in columns:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None:
            bin_of[c] = F.lit(None).cast("int")
        elif lo == hi:
            bin_of[c] = F.when(F.col(c).isNotNull(), F.lit(1))
        else:
            w = (hi - lo) / bins
            guess = F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
            low = F.lit(lo) + (guess - 1) * F.lit(w)
            up = F.lit(lo) + guess * F.lit(w)
            bin_of[c] = F.when(F.col(c).isNull(), None).when((guess > 1) & (F.col(c) < low), guess - 1) \
                .when((guess < bins) & (F.col(c) >= up), guess + 1).otherwise(guess)
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  bin_of[a].alias("bin_a"), bin_of[b].alias("bin_b")))
    exploded = vals.select(F.explode(F.array(*pairs)).alias("p")).select("p.*") \
        .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return exploded.groupBy("column_a", "column_b", "bin_a", "bin_b") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def point_counts(df: DataFrame, x: str, y: str, group: str) -> DataFrame:
    """Multiplicity of each (group, x, y) point; rows missing x or y are left out."""
    vals = df.select(col(group).alias(group), clean_double(col(x)).alias(x), clean_double(col(y)).alias(y)) \
        .where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return vals.groupBy(group, x, y).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def summary_tiles(df: DataFrame, column: str) -> DataFrame:
    """Report tiles: row count (nulls included), mean, sample std, min,
    quartiles and max over non-null values, one metric per row."""
    v = clean_double(col(column)).cast("double")
    s = df.agg(F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
               F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = [F.lit(q) for q in column_quantiles(df.select(v.alias("v")), ["v"], [0.25, 0.5, 0.75])["v"]]
    metrics = [("count", F.col("count")), ("mean", F.col("mean")), ("std", F.col("std")), ("min", F.col("min")),
               *zip(("q25", "median", "q75"), quartiles), ("max", F.col("max"))]
    rows = [F.struct(F.lit(m).alias("metric"), e.cast("double").alias("value")) for m, e in metrics]
    return s.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
