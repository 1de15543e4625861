"""Write token ids of documents as Huffman-coded blocks, and read them back.

A token folder holds two Parquet tables.  ``code`` has the code length of each
id; the codes follow from the lengths (canonical Huffman).  ``blocks`` has one row
per run of neighbouring documents:

- ``part``, ``block``: order of the blocks; documents ascend by id
- ``first_token``: ids in all blocks before this one
- ``doc_ids``, ``doc_tokens``: the documents and how many ids each has
- ``bits``: the ids, coded, in big-endian 32-bit words
- ``checkpoints``: bit offset of every 256th id, where decoding can start

A block is decoded without any other, so readers can take any subset.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import huffman
from tessera.llm.storage import saved
from tessera.llm.words import word_keys

BLOCK_TOKENS = 1 << 20
# Bytes of documents in a partition: what one task orders and encodes.
PART_BYTES = 24 << 20
# Words whose ids a worker remembers; then it starts afresh.
REMEMBERED_WORDS = 1_500_000
LEARNED_WORDS = 256
_PROBE = "It's  A\n\nbc-12 é's\t. x, Yes; no: why?\nok! end."
# Marks that a word may end with; they are then words of their own.
FINAL_MARKS = b".,;:!?"


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words with a space after each, and where each one stops."""
    length = end - start + 1
    stops = np.cumsum(length)
    place = np.arange(stops[-1]) + np.repeat(start - (stops - length), length)
    spelled = data[np.minimum(place, len(data) - 1)]
    spelled[stops - 1] = ord(" ")
    return spelled, stops


_LETTER = np.array([chr(c).isalpha() or c > 127 for c in range(256)])


class WordEncoder:
    """Token ids of texts, remembering the ids of words.

    That is exact for tokenizers that drop white space and never join what it
    parts, nor a letter and a final mark.  Other tokenizers encode whole texts."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        whole = self.tokenizer.encode(_PROBE, add_special_tokens=False).ids
        words = re.sub(f"(?<=[A-Za-z])([{FINAL_MARKS.decode()}])(?=\\s|$)", r" \1", _PROBE).split()
        self.by_word = whole == [i for ids in self._ids(words) for i in ids]
        letters = " ".join(ascii_uppercase)
        self.fold_case = self._ids([letters]) == self._ids([letters.lower()])
        # Added tokens are found before letters lose their case, so words with their text share no ids.
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = f"(?i){'|'.join(added)}" if added else None
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted keys, and where each one's ids lie in ``ids``."""
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, text: str, letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of ``text``, which single spaces part, and the number of ids of each.

        Words of letters are encoded as one text, whose word numbers tell them apart.  Without
        other white space no word is empty to the tokenizer, so equal counts mean equal words."""
        words = text.split(" ")
        count = len(words)
        if letters and text.split() == words:
            found = self.tokenizer.encode(text, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=count)
            if len(sizes) == count and sizes.all():
                return np.array(found.ids, np.uint32), sizes
        each = self._ids(words)
        return np.fromiter(chain.from_iterable(each), np.uint32), np.array([len(ids) for ids in each], np.int64)

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode the words at ``start`` to ``end`` of ``data`` and remember them by their sorted ``keys``."""
        begin, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int32)
        spelled, stops = _joined(data, start, end)
        spelled[stops - 1] = ord("a")
        letters = np.logical_and.reduceat(_LETTER[spelled], np.append(0, stops[:-1]))
        order = np.argsort(~letters, kind="stable")
        spelled, stops = _joined(data, start[order], end[order])
        bounds = np.append(0, stops)
        plain = int(letters.sum())
        for first, last in ((0, plain), (plain, len(keys))):
            for at in range(first, last, LEARNED_WORDS):
                to = min(at + LEARNED_WORDS, last)
                ids, sizes = self._word_ids(spelled[bounds[at]:bounds[to] - 1].tobytes().decode(), last == plain)
                while self.used + len(ids) > len(self.ids):
                    self.ids = np.resize(self.ids, 2 * len(self.ids))
                self.ids[self.used:self.used + len(ids)] = ids
                begin[order[at:to]], size[order[at:to]] = self.used + np.cumsum(sizes) - sizes, sizes
                self.used += len(ids)
        place = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = (np.insert(old, place, new) for old, new in
                                            ((self.keys, keys), (self.begin, begin), (self.size, size)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids of some rows in one array, number of ids of each of them)."""
        at = 0
        if self.by_word and self.added:
            holds = pc.fill_null(pc.match_substring_regex(texts, self.added), False)
            for row in np.flatnonzero(holds.to_numpy(zero_copy_only=False)).tolist():
                for first, ids, counts in self._encode(texts.slice(at, row - at)):
                    yield at + first, ids, counts
                ids = np.array(self._ids([texts[row].as_py()])[0], np.uint32)
                yield row, ids, np.array([len(ids)], np.int64)
                at = row + 1
        for first, ids, counts in self._encode(texts.slice(at)):
            yield at + first, ids, counts

    def _encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if not self.by_word:
            for first in range(0, len(texts), 64):
                found = self._ids([t or "" for t in texts.slice(first, 64).to_pylist()])
                yield first, np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(i) for i in found], np.int64)
            return
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for words in word_keys(texts, fold_case=self.fold_case, chunk_bytes=1 << 19, final_marks=FINAL_MARKS):
            keys, example, which = np.unique(words.key, return_index=True, return_inverse=True)
            if len(self.keys) > REMEMBERED_WORDS:
                self._forget()
            near = np.searchsorted(self.keys, keys)
            new = np.append(self.keys, np.uint64(0))[near] != keys if len(self.keys) else np.ones(len(keys), bool)
            new |= near == len(self.keys)
            if new.any():
                at = example[new]
                row = offsets[words.first_row + words.row[at]]
                self._learn(keys[new], data, row + words.start[at], row + words.end[at])
            place = np.searchsorted(self.keys, keys)[which]
            size = self.size[place].astype(np.int64)
            shift = self.begin[place] - (np.cumsum(size) - size)
            ids = self.ids[np.arange(int(size.sum())) + np.repeat(shift, size)]
            yield words.first_row, ids, np.bincount(words.row, size, words.last_row - words.first_row).astype(np.int64)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for the tokenizer at ``path``, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


_RAW = "part int, block int, first_in_part bigint, doc_ids array<bigint>, doc_tokens array<bigint>, id_bytes int, ids binary"


def _raw_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of neighbouring documents with plain ids, of 16 bits if all of a block's ids fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        block, before, docs_in, counts_in, ids_in = 0, 0, [], [], []

        def flush() -> pa.RecordBatch:
            doc_ids, ids = pa.concat_arrays(docs_in), np.concatenate(ids_in)
            ids = ids.astype(np.uint16 if ids.max() < 1 << 16 else np.uint32)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_in_part": before, "doc_ids": doc_ids.to_pylist(),
                "doc_tokens": np.concatenate(counts_in).tolist(), "id_bytes": ids.itemsize, "ids": ids.tobytes()}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_in_part", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("id_bytes", pa.int32()), ("ids", pa.binary())])
        held = 0
        for batch in batches:
            for first, ids, counts in encoder.encode(batch.column(1)):
                docs_in.append(batch.column(0).slice(first, len(counts)))
                ids_in.append(_with_end(ids, counts, end_id))
                counts_in.append(counts + 1)
                held += len(ids_in[-1])
                if held >= BLOCK_TOKENS:
                    yield flush()
                    block, before, held, docs_in, counts_in, ids_in = block + 1, before + held, 0, [], [], []
        if held:
            yield flush()

    return docs.mapInArrow(run, _RAW)


def _id_counts(raw: DataFrame) -> np.ndarray:
    """How often each id occurs; as long as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for width, ids in zip(batch["id_bytes"].to_pylist(), batch["ids"]):
                found = np.bincount(np.frombuffer(ids.as_buffer(), f"u{width}"))
                small, large = sorted((total, found), key=len)
                total = large.copy()
                total[:len(small)] += small
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = raw.select("id_bytes", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(int)] = rows["n"].to_numpy(np.int64)
    return counts


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each, and write them to the new folder ``path``.

    Null and empty texts have only the end id.  Repeated rows are each written.
    Rows with a null id come first.  An empty table gives a folder without blocks."""
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("body"))
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    ordered = texts.repartitionByRange(int(size // PART_BYTES) + 1, "id").sortWithinPartitions("id", "body")
    raw = saved(_raw_blocks(ordered, tokenizer_path, end_id), "token-ids")
    counts = _id_counts(raw)
    lengths = huffman.code_lengths(counts, max(16, len(counts).bit_length() + 2))
    code = huffman.codes(lengths)
    sizes = raw.groupBy("part").agg(F.sum(F.octet_length("ids") / F.col("id_bytes")).cast("bigint").alias("n")).orderBy("part").collect()
    starts = dict(zip((r["part"] for r in sizes), np.concatenate([[0], np.cumsum([r["n"] for r in sizes])]).tolist()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                bits, checkpoints = huffman.encode(np.frombuffer(row["ids"][0].as_buffer(), f"u{row['id_bytes'][0]}"), lengths, code)
                first = starts[row["part"][0].as_py()] + row["first_in_part"][0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [row["part"], row["block"], pa.array([first]), row["doc_ids"], row["doc_tokens"], pa.array([bits]),
                     pa.array([checkpoints.tolist()], pa.list_(pa.int64()))],
                    names=["part", "block", "first_token", "doc_ids", "doc_tokens", "bits", "checkpoints"])

    spark = docs.sparkSession
    raw.mapInArrow(pack, "part int, block int, first_token bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
                         "bits binary, checkpoints array<bigint>").write.parquet(f"{path}/blocks")
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths.tolist()) if n], "id int, length int") \
        .coalesce(1).write.parquet(f"{path}/code")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it) and
    ``tokens`` (its ids as little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.uint8)
    for r in code:
        lengths[r["id"]] = r["length"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                counts = np.array(batch["doc_tokens"][i].as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = huffman.decode(batch["bits"][i].as_buffer(), np.array(batch["checkpoints"][i].as_py()), int(ends[-1]), table)
                offsets = pa.array((4 * np.concatenate([[0], ends])).astype(np.int32))
                tokens = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(ends - counts + batch["first_token"][i].as_py()), tokens],
                    names=["doc_id", "start", "tokens"])

    return spark.read.parquet(f"{path}/blocks").select("first_token", "doc_ids", "doc_tokens", "bits", "checkpoints") \
        .mapInArrow(unpack, "doc_id bigint, start bigint, tokens binary")
