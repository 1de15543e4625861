"""Find benchmark passages inside documents.

Every document window as long as a benchmark item gets a SimHash of its word
shingles; a document shorter than the item is one window.  Fingerprints are cut
into eight blocks of eight bits: two of them within ``RADIUS`` bits agree in some
block up to ``RADIUS // 8`` bits, so looking up each block's close values finds
every item within the radius.  The exact similarity of the two bags of shingles
then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved
from tessera.llm.words import ASCII_MARKS, shingle_keys, word_keys

RADIUS = 23
BLOCKS = 8
# Benchmark text held by a task at a time; a larger benchmark takes more passes.
PASS_BYTES = 16 << 20


def _votes(keys: np.ndarray) -> np.ndarray:
    """Running sums of each of the 64 bits' votes (+1 set, -1 not) over ``keys``."""
    bits = np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.zeros((len(keys) + 1, 64), np.int32)
    np.cumsum(2 * bits.astype(np.int8) - 1, axis=0, dtype=np.int32, out=votes[1:])
    return votes


def _prints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total weight of two bags of shingles, a shingle weighing its count."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    shared = (left & right).total()
    return shared / (len(a) + len(b) - shared)


class ItemIndex:
    """Items of one length, looked up by the blocks of a fingerprint."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.shingles = [keys for _, keys in items]
        self.prints = np.concatenate([_prints(_votes(keys)[-1:]) for keys in self.shingles])
        blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        values = np.arange(256, dtype=np.uint8)
        self.starts, self.found = [], []
        for b in range(BLOCKS):
            near = np.bitwise_count(values[:, None] ^ blocks[None, :, b]) <= RADIUS // BLOCKS
            self.starts.append(np.concatenate([[0], np.cumsum(near.sum(axis=1))]))
            self.found.append(np.nonzero(near)[1])

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) positions whose fingerprints are within the radius."""
        pairs = []
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        for b in range(BLOCKS):
            first, last = self.starts[b][blocks[:, b]], self.starts[b][blocks[:, b].astype(int) + 1]
            count = last - first
            window = np.repeat(np.arange(len(prints)), count)
            place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            item = self.found[b][place]
            near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[near] * len(self.ids) + item[near])
        pairs = np.unique(np.concatenate(pairs))
        return pairs // len(self.ids), pairs % len(self.ids)


class Benchmark:
    """All items of a pass, by shingle size and length in words."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        by_size: dict[int, dict[int, list]] = {}
        texts = pa.array([t for _, t in items], pa.string())
        for words in word_keys(texts, ASCII_MARKS):
            for row, keys in enumerate(np.split(words.key, np.searchsorted(words.row, np.arange(1, words.last_row - words.first_row)))):
                if len(keys):
                    size = min(shingle_words, len(keys))
                    by_size.setdefault(size, {}).setdefault(len(keys), []) \
                        .append((items[words.first_row + row][0], shingle_keys(keys, size)))
        self.known = {size: np.unique(np.concatenate([k for found in lengths.values() for _, k in found]))
                      for size, lengths in by_size.items()}
        self.indexes = {size: {n: ItemIndex(found) for n, found in lengths.items()} for size, lengths in by_size.items()}

    def matches(self, row: np.ndarray, keys: np.ndarray, similarity: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item id, similarity, first word, words) of every window that matches an item."""
        for size, indexes in self.indexes.items():
            shingles, known = shingle_keys(keys, size), self.known[size]
            if not len(shingles):
                continue
            hit = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles
            hit &= row[:len(shingles)] == row[size - 1:]
            hits = np.flatnonzero(hit)
            if not len(hits):
                continue
            # A window without a shingle of any item has similarity 0: only the
            # surroundings of such shingles are fingerprinted.
            reach = max(indexes)
            cover = np.zeros(len(shingles) + 1, np.int64)
            np.add.at(cover, np.maximum(hits - reach, 0), 1)
            np.add.at(cover, np.minimum(hits + reach, len(shingles)), -1)
            near = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            votes = _votes(shingles[near])
            counts = np.concatenate([[0], np.cumsum(hit[near])])
            rows = np.unique(row[hits])
            begins = np.searchsorted(row, rows)
            lengths = np.searchsorted(row, rows, "right") - begins
            begins = np.searchsorted(near, begins)
            for length, index in indexes.items():
                n = length - size + 1
                at = np.arange(max(0, len(near) - n + 1))
                last = near[at] + length - 1
                whole = (near[at + n - 1] - near[at] == n - 1) & (row[near[at]] == row[np.minimum(last, len(row) - 1)])
                at = at[whole & (counts[at + n] > counts[at])]
                # Documents shorter than the item, as far as they can be similar enough.
                short = (lengths < length) & (lengths - size + 1 >= similarity * n - 1e-9)
                sizes = np.concatenate([np.full(len(at), n), lengths[short] - size + 1])
                at = np.concatenate([at, begins[short]])
                if not len(at):
                    continue
                window, item = index.candidates(_prints(votes[at + sizes] - votes[at]))
                # Shared shingles bound the similarity from above.
                shared = counts[at[window] + sizes[window]] - counts[at[window]]
                hopeful = shared >= similarity * (sizes[window] + n - shared) - 1e-9
                for w, m, i in zip(at[window[hopeful]].tolist(), sizes[window[hopeful]].tolist(), item[hopeful].tolist()):
                    found = bag_similarity(shingles[near[w]:near[w] + m], index.shingles[i])
                    if found >= similarity:
                        yield int(row[near[w]]), index.ids[i], found, int(near[w]), m + size - 1


def _scan(docs: DataFrame, items: list[tuple[int, str]], shingle_words: int, similarity: float) -> DataFrame:
    benchmark = Benchmark(items, shingle_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_keys(batch.column(1), ASCII_MARKS):
                begins = np.searchsorted(words.row, np.arange(words.last_row - words.first_row))
                best: dict[tuple[int, int], tuple] = {}
                for row, item, found, word, length in benchmark.matches(words.row, words.key, similarity):
                    entry = (-found, word - int(begins[row]), length)
                    best[row, item] = min(best.get((row, item), entry), entry)
                rows = sorted(best)
                if rows:
                    ids = batch.column(0).take(pa.array([words.first_row + r for r, _ in rows]))
                    yield pa.RecordBatch.from_arrays([
                        ids, pa.array([i for _, i in rows], pa.int64()), pa.array([-best[r][0] for r in rows], pa.float64()),
                        pa.array([best[r][1] for r in rows], pa.int64()), pa.array([best[r][2] for r in rows], pa.int32())],
                        names=["id", "item_id", "similarity", "first_word", "n_words"])

    schema = f"id {docs.schema[0].dataType.simpleString()}, item_id bigint, similarity double, first_word bigint, n_words int"
    return docs.mapInArrow(scan, schema)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          item_column: str = "item_id", item_text: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, with the
    best window's ``similarity``, ``first_word`` and ``n_words``.

    Words are runs of letters and digits, with A-Z lower-cased, so punctuation
    does not hide a passage.  A document with fewer words than an item is compared
    as a whole.  Items shorter than a shingle match as a whole.
    Null and word-less texts match nothing, repeated rows each report their
    matches, and an empty table on either side gives an empty result.
    """
    texts = docs.select(F.col(id_column), F.col(text_column))
    items = benchmark.where(F.col(item_text).isNotNull()) \
        .select(F.col(item_column).cast("bigint").alias("item"), F.col(item_text).alias("passage")).distinct()
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("passage"), F.lit(passes)) == n).collect()
        scanned = _scan(texts, [tuple(r) for r in part], shingle_words, similarity)
        found = scanned if found is None else found.unionByName(scanned)
    return found.withColumnRenamed("id", id_column)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    Documents are recognized by id; a null id stands for all rows with a null id."""
    found = contaminated_passages(docs, benchmark, id_column, text_column, **options)
    # Written apart, the list's true size tells Spark whether texts have to move to be joined with it.
    leaked = saved(found.select(F.col(id_column).alias("__leaked")).distinct(), "leaked")
    return docs.join(leaked, docs[id_column].eqNullSafe(leaked["__leaked"]), "left_anti")
