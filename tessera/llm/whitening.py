"""Whiten embeddings: centred, uncorrelated components of unit variance.

Identical vectors are grouped first, so each distinct vector is measured and
whitened once, however many rows hold it; rows then look up their vector's result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.vector_search import integer_vector

ROWS = 8192
_SAFE = 1 << 62
_LARGEST_DECIMAL = 10 ** 38
_SUMS = "dim int, total binary"


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of at most ``ROWS`` vectors of one length, with their ``x`` as a matrix."""
    for batch in batches:
        lengths = batch["x"].value_lengths().to_numpy(zero_copy_only=False)
        for dim in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == dim)
            for at in range(0, len(same), ROWS):
                part = batch.take(pa.array(same[at:at + ROWS]))
                yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), dim)


def _exact_dot(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers of any size; ``other`` is a matrix or one vector."""
    largest = [max(map(abs, (int(m.min(initial=0)), int(m.max(initial=0))))) for m in (vectors, other)]
    if largest[0] * largest[1] * max(1, vectors.shape[1]) >= _SAFE:
        vectors, other = vectors.astype(object), other.astype(object)
    else:
        vectors, other = vectors.astype(np.int64), other.astype(np.int64)
    return (vectors * other).sum(axis=1)


def _cross_products(means: dict[int, np.ndarray]):
    """Per task and vector length: the weighted products of all pairs of centred dimensions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for part, x in _vectors(batches):
            centred = x - means[x.shape[1]]
            weighted = centred * part["weight"].to_numpy(zero_copy_only=False)[:, None]
            totals[x.shape[1]] = totals.get(x.shape[1], 0) + weighted.T @ centred
        yield _sum_rows(totals)

    return run


def _sum_rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                      names=["dim", "total"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for dim, total in zip(batch["dim"].to_pylist(), batch["total"]):
            totals[dim] = totals.get(dim, 0) + np.frombuffer(total.as_buffer(), np.float64)
    yield _sum_rows(totals)


class Axes:
    """The leading components of vectors of one length, from their covariance."""

    def __init__(self, n: int, sums: list[int], covariance: np.ndarray, components: int):
        self.n, self.sums = n, np.array(sums, object)
        self.mean = np.array([s / n for s in sums])
        variances, vectors = np.linalg.eigh(covariance)
        leading = np.argsort(-variances, kind="stable")[:components]
        trace = float(np.trace(covariance))
        # Rounding leaves a little variance in directions that have none.
        varied = variances[leading] > max(trace, 0) * len(sums) * np.finfo(float).eps
        self.explained = [float(v) / trace if trace > 0 else None for v in variances[leading].clip(0)]
        self.projection = vectors[:, leading] / np.where(varied, np.sqrt(variances[leading].clip(0)), np.nan)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sum)^2, without rounding; None from 38 digits on."""
        own = int((self.sums ** 2).sum()) if len(self.sums) else 0
        found = [self.n * self.n * int(xx) - 2 * self.n * int(xs) + own
                 for xx, xs in zip(_exact_dot(x, x), _exact_dot(x, self.sums))]
        return [d if d < _LARGEST_DECIMAL else None for d in found]


def _whiten(axes: dict[int, Axes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _vectors(batches):
            found = axes[x.shape[1]]
            whitened = found.whiten(x)
            flat = pa.array(whitened.ravel(), pa.float64(), from_pandas=True)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part["key"], pa.array(np.full(len(x), x.shape[1], np.int32)), part["weight"],
                 pa.array(found.deviations(x), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, flat)],
                names=["key", "dim", "weight", "deviation", "whitened"])

    return run


def _vector_key() -> Column:
    """128 bits that stand for a vector in joins, an eighth of a short vector's size."""
    return F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b"))


def _fit(distinct: DataFrame, components: int) -> dict[int, Axes]:
    """One ``Axes`` per vector length.  The driver gets sums and one small matrix per length."""
    totals = distinct.groupBy(F.size("x").alias("dim")).agg(F.sum("weight").alias("n")).collect()
    sums = {r.dim: [0] * r.dim for r in totals}
    by_place = distinct.select(F.size("x").alias("dim"), "weight", F.posexplode("x").alias("place", "value")) \
        .groupBy("dim", "place").agg(F.sum(F.col("value").cast("decimal(20,0)") * F.col("weight")).alias("total"))
    for row in by_place.collect():
        sums[row.dim][row.place] = int(row.total)
    n = {r.dim: r.n for r in totals}
    partial = distinct.mapInArrow(_cross_products({dim: np.array([s / n[dim] for s in sums[dim]]) for dim in n}), _SUMS)
    few = isqrt(len(distinct.inputFiles())) + 1
    matrices: dict[int, np.ndarray] = {}
    for row in partial.repartition(few).mapInArrow(_add_up, _SUMS).collect():
        matrices[row.dim] = matrices.get(row.dim, 0) + np.frombuffer(row.total, np.float64)
    return {dim: Axes(n[dim], sums[dim], matrices[dim].reshape(dim, dim) / n[dim], components) for dim in n}


def _identity_errors(whitened: DataFrame, axes: dict[int, Axes]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, per vector length."""
    most = max((a.projection.shape[1] for a in axes.values()), default=0)
    part = [F.get("whitened", F.lit(i)) for i in range(most)]
    weight = F.col("weight")
    means = whitened.groupBy("dim").agg(F.sum("weight").alias("n"), *[(F.sum(p * weight) / F.sum("weight")).alias(f"mean{i}")
                                                                      for i, p in enumerate(part)]).collect()
    errors = {}
    for mean in means:
        centred = [p - F.lit(mean[f"mean{i}"]) for i, p in enumerate(part)]
        sums = [F.max(F.lit(0.0))] + [F.abs(F.sum(centred[i] * centred[j] * weight) / mean.n - int(i == j))
                                      for i in range(most) for j in range(i + 1)]
        errors[mean.dim] = max(e for e in whitened.where(F.col("dim") == mean.dim).agg(*sums).first() if e is not None)
    return errors


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4,
           scale: int = 256, count_copies: bool = False) -> DataFrame:
    """Project every vector on the leading components of all vectors, each with variance 1.

    Vectors are first rounded down to steps of 1/``scale``; x is the vector in such
    steps.  The covariance counts every distinct x once, or with ``count_copies`` as
    often as rows hold it.  Returns one row per row whose vector has only finite
    components: the id, ``n`` (vectors counted), ``deviation`` (the exact sum over the
    dimensions of (n * x - sum of all x)^2; null if it has over 38 digits), ``whitened``
    and ``explained`` (arrays by falling variance; the share of all variance) and
    ``identity_error`` (largest difference between the covariance of ``whitened`` and
    the identity).

    Rows with a null vector, or with null, NaN or infinite components, are left out.
    Repeated rows, null and repeated ids keep their rows.  Vectors of different length
    are whitened apart.  Where the vectors don't vary, ``whitened`` is null; a vector
    without components gets empty arrays.  An empty table gives an empty result.
    """
    rows = table.select(F.col(id_column).alias("id"), integer_vector(vector_column, scale).alias("x")).where("x is not null") \
        .withColumn("key", _vector_key())
    weight = F.count("*") if count_copies else F.lit(1).cast("bigint")
    distinct = saved(rows.groupBy("key", "x").agg(weight.alias("weight")), "distinct-vectors")
    axes = _fit(distinct, components)
    whitened = saved(distinct.mapInArrow(_whiten(axes), "key struct<a:bigint,b:bigint>, dim int, weight bigint, "
                                         "deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    errors = _identity_errors(whitened, axes)
    fitted = table.sparkSession.createDataFrame(
        [(dim, a.n, a.explained, errors[dim]) for dim, a in axes.items()],
        "dim int, n bigint, explained array<double>, identity_error double")
    found = whitened.join(F.broadcast(fitted), "dim").drop("dim", "weight")
    return rows.select("id", "key").join(found, "key") \
        .select(F.col("id").alias(id_column), "n", "deviation", "whitened", "explained", "identity_error")
