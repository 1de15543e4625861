"""Exact k best inner products by vector-approximation blocks.

Vectors are stored in blocks.  Beside its exact components a block holds one byte
per component, the cell it lies in.  The cells bound every inner product from both
sides; exact vectors are then read from the best upper bound down, until the k-th
best result exceeds all bounds left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

CELLS = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 512
_SAFE = 1 << 53
_BLOCK = "dim int, ids binary, low binary, step binary, cells binary, exact binary"
_QUERIES = "dim int, query_ids binary, queries binary"


def integer_vector(vector, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as bigint; null unless all are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of at most ``rows`` vectors of the same length."""
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
        for dim in np.unique(lengths).tolist():
            part = batch.take(pa.array(np.flatnonzero(lengths == dim)))
            ids, flat = part.column(0).to_numpy(zero_copy_only=False), part.column(1).flatten().to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), rows):
                count = min(rows, len(ids) - at)
                yield ids[at:at + count], flat[at * dim:(at + count) * dim].reshape(count, dim)


def _approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, exact in _matrices(batches, BLOCK_ROWS):
        low = exact.min(axis=0).astype(np.float64)
        step = np.maximum((exact.max(axis=0) - low) / (CELLS - 1), 1e-300)
        cells = np.floor((exact - low) / step).clip(0, CELLS - 1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([exact.shape[1]], pa.int32())] + [pa.array([a.tobytes()]) for a in (ids, low, step, cells, exact)],
            names=["dim", "ids", "low", "step", "cells", "exact"])


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, queries in _matrices(batches, QUERY_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array([queries.shape[1]], pa.int32()), pa.array([ids.tobytes()]),
                                          pa.array([queries.tobytes()])], names=["dim", "query_ids", "queries"])


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit integer."""
    if not vectors.size:
        return np.zeros(len(vectors), np.int64)
    if float(np.abs(vectors.astype(np.float64)).max()) * float(np.abs(query.astype(np.float64)).sum()) < _SAFE:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.array([min(max(x, limits.min), limits.max) for x in vectors.astype(object) @ query.astype(object)], np.int64)


def best_in_block(ids: np.ndarray, exact: np.ndarray, base: np.ndarray, below: float, above: float,
                  query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of a block for one query, ties to the smaller id.

    A vector's product lies between its ``base`` plus ``below`` and plus ``above``."""
    order = np.flatnonzero(ids != query_id)
    if len(order) > k:
        sure = np.partition(base[order], len(order) - k)[len(order) - k] + below
        order = order[base[order] + above >= sure]
    order = order[np.argsort(-base[order])]
    scores, found, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 2 * k
    while at < len(order) and (len(scores) < k or base[order[at]] + above >= scores[-1]):
        read = order[at:at + step]
        scores, found = np.concatenate([scores, _products(exact[read], query)]), np.concatenate([found, ids[read]])
        best = np.lexsort((found, -scores))[:k]
        scores, found, at, step = scores[best], found[best], at + step, 2 * step
    return scores, found


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dim = batch["dim"][i].as_py()
                read = lambda name, kind: np.frombuffer(batch[name][i].as_buffer(), kind)
                ids, query_ids = read("ids", np.int64), read("query_ids", np.int64)
                exact, queries = read("exact", np.int64).reshape(len(ids), dim), read("queries", np.int64).reshape(len(query_ids), dim)
                low, step = read("low", np.float64), read("step", np.float64)
                cells = read("cells", np.uint8).reshape(len(ids), dim).astype(np.float64)
                weights = queries.astype(np.float64) * step
                bases = weights @ cells.T + (queries @ low)[:, None]
                # Room for rounding in the bounds, which are sums of doubles.
                slack = 1 + 1e-9 * (np.abs(weights).sum(axis=1) * CELLS + np.abs(queries) @ np.abs(low))
                below, above = np.minimum(weights, 0).sum(axis=1) - slack, np.maximum(weights, 0).sum(axis=1) + slack
                found = [best_in_block(ids, exact, bases[q], below[q], above[q], query_ids[q], queries[q], k)
                         for q in range(len(query_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, [len(s) for s, _ in found])), pa.array(np.concatenate([v for _, v in found])),
                     pa.array(np.concatenate([s for s, _ in found]))], names=["query_id", "vec_id", "score"])

    return run


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query.

    Both inputs have an id and an array of bigint as their first two columns.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and vectors with the query's own id are left out.  Rows with a null
    id or vector take no part, and only vectors of equal length are compared.
    Repeated rows of ``vectors`` are ranked one by one; of queries with the same
    id the least vector counts.
    """
    def clean(df: DataFrame) -> DataFrame:
        pair = df.select(F.col(df.columns[0]).cast("bigint").alias("id"), F.col(df.columns[1]).alias("vector"))
        return pair.where("id is not null and vector is not null")

    blocks = saved(clean(vectors).mapInArrow(_approximate, _BLOCK), "vector-blocks")
    shards = max(1, min(blocks.count(), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    once = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    packed = once.repartition(max(1, once.count() // (4 * QUERY_ROWS))).mapInArrow(_pack_queries, _QUERIES)
    placed = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    stored = blocks.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int"))
    found = stored.join(placed, ["dim", "shard"]).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
