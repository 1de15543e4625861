"""Score texts with an n-gram model smoothed by deleted interpolation.

A word's probability after a history mixes the maximum-likelihood estimate with the
probability after the history without its first word, and so on down to a uniform
share for unknown words.  So the probabilities of all words add up to 1 after any
history.  The weights depend on how often a history was seen.  They are learned by
expectation-maximisation on training documents whose counts are deleted first.

Counts of all n-grams of a large corpus fit no machine, and a row per word would
drown the shuffle.  So documents are packed into blocks; each block asks for its
distinct n-grams, in sorted arrays, and gets the corpus-wide counts back in the same
order.  It asks for longer n-grams last, and only for those whose parts occur in
other blocks too: no other block can hold the rest, whose counts it knows itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.words import mix, word_keys

# Text of a block, and of the documents whose n-grams one task counts, in bytes.
BLOCK_BYTES = 8 << 20
COUNTED_BYTES = 16 << 20
LEAST_BUCKETS = 32
# One in so many training documents has its counts deleted to learn the weights.
DELETED = 10
# The EM statistics group estimates that are equal within 1 / STEPS of their logarithm.
STEPS = 20
_END = np.uint64(0xA076_1D64_78BD_642F)
_PRIME = np.uint64(0x9E37_79B9_7F4A_7C15)


class Tokens(NamedTuple):
    """The words of a block with an end after each document."""
    row: np.ndarray              # document of each token
    first: np.ndarray            # place of each document's first token
    levels: list[np.ndarray]     # keys of the n-gram that ends at each token, for n = 1, 2, ...


def tokens_of(texts: pa.ChunkedArray, order: int) -> Tokens:
    rows, keys, before = [], [], 0
    for chunk in texts.chunks:
        for words in word_keys(chunk):
            n = words.last_row - words.first_row
            stops = np.searchsorted(words.row, np.arange(n), "right")
            rows.append(np.insert(words.row, stops, np.arange(n)) + before + words.first_row)
            keys.append(np.insert(words.key, stops, _END))
        before += len(chunk)
    row, words = (np.concatenate(rows), np.concatenate(keys)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    first = np.searchsorted(row, np.arange(before))
    levels = [words]
    for _ in range(order - 1):
        history = np.roll(levels[-1], 1)
        history[first] = _END
        levels.append(mix(history * _PRIME + words))
    return Tokens(row, first, levels)


def _slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The part of sorted ``keys`` that belongs to each bucket, where there is any."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield int(bucket[start]), slice(start, stop)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (id, body, train, deleted) rows into blocks of one kind each, compressed."""
    held: dict[bool, list[pa.RecordBatch]] = {False: [], True: []}
    size, made = {False: 0, True: 0}, 0
    first_block = TaskContext.get().partitionId() << 32

    def block(deleted: bool) -> pa.RecordBatch:
        nonlocal made
        docs = pa.Table.from_batches(held[deleted])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(docs)
        made += 1
        held[deleted], size[deleted] = [], 0
        return pa.record_batch([pa.array([first_block + made]), pa.array([deleted]), pa.array([docs["train"].to_numpy().sum()], pa.int64()),
                                pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "deleted", "training", "docs"])

    for batch in batches:
        for deleted in (False, True):
            rows = batch.filter(pc.equal(batch.column(3), deleted)).select([0, 1, 2])
            ends = np.cumsum(pc.binary_length(rows.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < rows.num_rows:
                before = ends[first - 1] if first else 0
                last = min(rows.num_rows, int(np.searchsorted(ends, before + BLOCK_BYTES - size[deleted])) + 1)
                held[deleted].append(rows.slice(first, last - first))
                size[deleted] += int(ends[last - 1] - before)
                first = last
                if size[deleted] >= BLOCK_BYTES:
                    yield block(deleted)
    for deleted in (False, True):
        if held[deleted]:
            yield block(deleted)


def _unpacked(block: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(block["docs"][0].as_buffer()).read_all()


def _small(values: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs, which the first byte tells."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _counts(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"u{np.frombuffer(data, np.uint8, 1)[0]}", offset=1).astype(np.int64)


def _before(values: np.ndarray, first: np.ndarray, at_start) -> np.ndarray:
    """For each token the value of the token before it, or ``at_start``."""
    out = np.roll(values, 1)
    out[first] = at_start
    return out


class Level(NamedTuple):
    """The distinct n-grams of one length in a block."""
    keys: np.ndarray      # sorted
    which: np.ndarray     # the n-gram that ends at each token
    own: np.ndarray       # its count in the block's training documents
    asked: np.ndarray     # whether other blocks may hold it


def _level(tokens: Tokens, n: int, train: np.ndarray, shared: np.ndarray | None) -> Level:
    """``shared`` tells for each token whether the shorter n-gram there is in other blocks."""
    keys, example, which = np.unique(tokens.levels[n], return_index=True, return_inverse=True)
    may = np.ones(len(keys), bool) if shared is None else (shared & _before(shared, tokens.first, True))[example]
    return Level(keys, which, np.bincount(which, train, len(keys)).astype(np.int64), may)


def _answered(tokens: Tokens, train: np.ndarray, answers: pa.Table | None, levels: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Corpus-wide and deleted counts at each token, and whether its n-gram is in other blocks, by level.

    Deleted counts are right in blocks of deleted documents only."""
    if not levels:
        return
    order = np.lexsort((answers["bucket"].to_numpy(), answers["level"].to_numpy()))
    level = answers["level"].to_numpy()[order]
    shared = None
    for n in range(levels):
        found = _level(tokens, n, train, shared)
        rows = order[level == n].tolist()
        total, deleted, others = found.own.copy(), found.own.copy(), np.zeros(len(found.keys), bool)
        if rows:
            for name, values in (("train", total), ("deleted", deleted), ("shared", others)):
                if answers[name][rows[0]].is_valid:
                    values[found.asked] = np.concatenate([_counts(answers[name][i]) for i in rows])
        shared = others[found.which]
        yield total[found.which], deleted[found.which], shared


_ASKED = "bucket int, block bigint, deleted boolean, keys binary, train binary"
_ANSWERED = "block bigint, level int, bucket int, train binary, deleted binary, shared binary, totals array<bigint>"


def _ask(n: int, buckets: int):
    """Ask for the n-grams of ``n + 1`` words that other blocks may hold."""
    def run(block: pa.Table, answers: pa.Table | None) -> pa.Table:
        docs = _unpacked(block)
        tokens = tokens_of(docs["body"], n + 1)
        train = docs["train"].to_numpy().astype(np.float64)[tokens.row]
        shared = None
        for _, _, shared in _answered(tokens, train, answers, n):
            pass
        found = _level(tokens, n, train, shared)
        keys, own = found.keys[found.asked], found.own[found.asked]
        out = [(bucket, block["block"][0].as_py(), block["deleted"][0].as_py(), keys[part].tobytes(), _small(own[part]))
               for bucket, part in _slices(keys, buckets)]
        kinds = {"bucket": pa.int32(), "block": pa.int64(), "deleted": pa.bool_(), "keys": pa.binary(), "train": pa.binary()}
        return pa.table([pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))

    return run


def _ask_for_words(buckets: int):
    """Ask for all words, which needs no answers yet."""
    ask = _ask(0, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from ask(pa.Table.from_batches([batch.slice(row, 1)]), None).to_batches()

    return run


def _answer(n: int):
    """Corpus-wide counts for every n-gram that the blocks asked for, in their order.

    Only blocks of deleted documents learn how many of each n-gram are deleted.  ``totals``, in each bucket's first row, are its n-grams and their count, before and after deletion."""
    def run(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in asked["keys"]]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        sizes = [len(k) for k in keys]
        own = np.concatenate([_counts(c) for c in asked["train"]]).astype(np.float64)
        train = np.bincount(which, own, len(distinct)).astype(np.int64)
        deleted = np.bincount(which, own * np.repeat(asked["deleted"].to_numpy(), sizes), len(distinct)).astype(np.int64)
        shared = np.bincount(which, minlength=len(distinct)) > 1
        parts = np.split(which, np.cumsum(sizes)[:-1])
        kept = train - deleted
        totals = [[int((train > 0).sum()), int(train.sum()), int((kept > 0).sum()), int(kept.sum())]] + [None] * (len(keys) - 1)
        apart = asked["deleted"].to_pylist()
        packed = [pa.array([_small(train[part]) for part in parts], pa.binary()),
                  pa.array([_small(deleted[part]) if own else None for part, own in zip(parts, apart)], pa.binary()),
                  pa.array([_small(shared[part].astype(np.int64)) for part in parts], pa.binary())]
        return pa.table([asked["block"], pa.array([n] * len(keys), pa.int32()), asked["bucket"], *packed, pa.array(totals, pa.list_(pa.int64()))],
                        names=["block", "level", "bucket", "train", "deleted", "shared", "totals"])

    return run


class Corpus(NamedTuple):
    types: int
    tokens: int
    documents: int

    @property
    def uniform(self) -> float:
        """The share of each known word, and of all unknown ones together."""
        return 1 / (self.types + 1)


def estimates(counts: list[np.ndarray], first: np.ndarray, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
    """Per token and level, shortest history first: the frequency bucket of the
    history (0: never seen) and the maximum-likelihood estimate."""
    seen = [np.full(len(counts[0]), corpus.tokens)] + [_before(count, first, corpus.documents) for count in counts[:-1]]
    return (np.stack([np.frexp(s.astype(np.float64))[1] for s in seen], axis=1),
            np.stack([count / np.maximum(s, 1) for count, s in zip(counts, seen)], axis=1))


def mixed(bucket: np.ndarray, shares: np.ndarray, weights: np.ndarray, uniform: float) -> np.ndarray:
    """Probability of each token: from the uniform share up, each level takes its weight."""
    found = np.full(len(shares), uniform)
    for level in range(shares.shape[1]):
        weight = weights[level][bucket[:, level]]
        found = weight * shares[:, level] + (1 - weight) * found
    return found


def _statistics(order: int, corpus: Corpus):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _unpacked(block)
        tokens = tokens_of(docs["body"], order)
        found = _answered(tokens, np.ones(len(tokens.row)), answers, order)
        bucket, shares = estimates([total - deleted for total, deleted, _ in found], tokens.first, corpus)
        steps = np.where(shares > 0, np.rint(np.log(np.maximum(shares, 1e-300)) * STEPS), 1).astype(np.int32)
        rows = pd.DataFrame(np.column_stack([bucket, steps])).value_counts(sort=False)
        values = rows.index.to_frame().to_numpy(np.int32)
        return pa.table({"bucket": pa.array(values[:, :order].tolist(), pa.list_(pa.int32())),
                         "step": pa.array(values[:, order:].tolist(), pa.list_(pa.int32())), "n": pa.array(rows.to_numpy(), pa.int64())})

    return run


def best_weights(bucket: np.ndarray, ratio: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Weight of an estimate in each bucket by expectation-maximisation, where ``ratio``
    is the estimate over the probability that it is mixed with."""
    weights = np.full(65, 0.5)
    total = np.bincount(bucket, count, 65)
    while True:
        part = weights[bucket] * ratio
        taken = np.bincount(bucket, count * part / (part + 1 - weights[bucket]), 65)
        # A small constant keeps every word possible where a bucket has little to learn from.
        better = (taken + 0.01) / (total + 0.02)
        if np.abs(better - weights).max() < 1e-6:
            better[0] = 0   # histories never seen have no estimate
            return better
        weights = better


def learn_weights(statistics: DataFrame, order: int, uniform: float) -> np.ndarray:
    """Weights by level and bucket, shortest history first.

    Each level needs only the ratios between its estimates and the level below, by
    bucket: a table whose size does not grow with the corpus."""
    weights = []
    rows = statistics.withColumn("below", F.lit(uniform))
    for level in range(order):
        bucket, step = F.col("bucket")[level], F.col("step")[level]
        estimate = F.when(step > 0, 0.0).otherwise(F.exp(step / STEPS))
        ratios = rows.select(bucket.alias("b"), F.when(step <= 0, F.round(F.log(estimate / F.col("below")) * STEPS)).alias("ratio"), "n") \
            .groupBy("b", "ratio").agg(F.sum("n").alias("n")).toPandas()
        ratio = np.exp(ratios["ratio"].to_numpy(np.float64) / STEPS)
        weights.append(best_weights(ratios["b"].to_numpy(np.int64), np.nan_to_num(ratio), ratios["n"].to_numpy(np.float64)))
        weight = F.array(*map(F.lit, weights[-1].tolist()))[bucket]
        rows = rows.withColumn("below", weight * estimate + (1 - weight) * F.col("below"))
    return np.array(weights)


def _score(order: int, corpus: Corpus, weights: np.ndarray):
    names = ["id", "n_tokens", "n_known", "base_score", "score"]

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _unpacked(block)
        tokens = tokens_of(docs["body"], order)
        counts = [total for total, _, _ in _answered(tokens, docs["train"].to_numpy().astype(np.float64)[tokens.row], answers, order)]
        base = np.log10((counts[0] + 0.5) / (corpus.tokens + 0.5 * (corpus.types + 1)))
        score = np.log10(mixed(*estimates(counts, tokens.first, corpus), weights, corpus.uniform))
        per_row = lambda values: np.bincount(tokens.row, values, docs.num_rows)
        return pa.table([docs["id"], pa.array(per_row(None).astype(np.int64)), pa.array(per_row(counts[0] > 0).astype(np.int64)),
                         pa.array(per_row(base)), pa.array(per_row(score))], names=names)

    return run


def score_texts(docs: DataFrame, is_training, id_column: str = "doc_id", text_column: str = "text", order: int = 3) -> DataFrame:
    """Log10 probabilities of whole texts under a model of the rows where ``is_training`` holds.

    A word's history is the ``order - 1`` words before it.

    Words are parted by white space and A-Z is lower-cased; an end follows each text.
    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens found in
    training), ``train_tokens``, ``base_score`` (single words with half a count added)
    and ``score``.  A null text is an empty one, which has only its end.  Without
    training rows every word is unknown.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"), F.coalesce(is_training, F.lit(False)).alias("train"))
    deleted = F.col("train") & (F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(DELETED)) == 0)
    blocks = saved(rows.withColumn("deleted", deleted).mapInArrow(_packed, "block bigint, deleted boolean, training bigint, docs binary"), "text-blocks")
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // COUNTED_BYTES)
    documents = blocks.agg(F.sum("training"), F.sum(F.when(F.col("deleted"), 0).otherwise(F.col("training")))).first()
    asked = blocks.mapInArrow(_ask_for_words(buckets), _ASKED)
    words = saved(asked.groupBy("bucket").applyInArrow(_answer(0), _ANSWERED), "ngram-counts")
    totals = words.agg(*[F.sum(F.col("totals")[i]) for i in range(4)]).first()
    corpus, kept = (Corpus(totals[i] or 0, totals[i + 1] or 0, documents[i // 2] or 0) for i in (0, 2))
    answers = words.drop("totals")
    for n in range(1, order):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_ask(n, buckets), _ASKED)
        found = saved(asked.groupBy("bucket").applyInArrow(_answer(n), _ANSWERED), "ngram-counts")
        answers = answers.unionByName(found.drop("totals"))
    learning = blocks.where("deleted")
    statistics = saved(learning.groupBy("block").cogroup(answers.where("deleted is not null").groupBy("block"))
                       .applyInArrow(_statistics(order, kept), "bucket array<int>, step array<int>, n bigint")
                       .groupBy("bucket", "step").agg(F.sum("n").alias("n")), "ngram-estimates")
    weights = learn_weights(statistics, order, kept.uniform)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInArrow(_score(order, corpus, weights), f"id {docs.schema[id_column].dataType.simpleString()}, "
                      "n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(corpus.tokens).cast("bigint").alias("train_tokens"),
                         "base_score", "score")
