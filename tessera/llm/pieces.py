"""Encode texts to SentencePiece ids and back.

The model's merges never cross the start of a word, so a text's ids are those of
its marked words.  Distinct words are sorted, which lays out their trie in
depth-first order, and the forward pass over a word starts where it leaves the
word before.

In a byte-pair model the best segmentation is not the greatest sum of piece
scores but the one that the merges leave.  A path through the lattice stands
exactly if the merges leave each of its neighbouring pieces apart; so the forward
value of a prefix is the one last piece for which all transitions stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tessera.llm.words import span_keys

MARK = "▁"
# Words whose ids a worker remembers; then it starts afresh.
REMEMBERED_WORDS = 1_500_000
TEXT_BYTES = 1 << 20
_NO_PIECE = -1
_NEVER = float("-inf")


class _Ending(dict):
    """Where a text ends: ``text`` is its longest end that begins a piece.

    Maps the next character to the next such place and the pieces that end
    there, as (length, id), longest first.  Filled as characters are met."""

    def __init__(self, text: str, model: PieceModel):
        self.text, self.model = text, model

    def __missing__(self, char: str) -> tuple[_Ending, list[tuple[int, int]]]:
        text, model = self.text + char, self.model
        while text and text not in model.beginnings:
            text = text[1:]
        place = model.endings.setdefault(text, _Ending(text, model))
        ends = [(len(text) - i, model.ids[text[i:]]) for i in range(len(text)) if text[i:] in model.ids]
        self[char] = place, ends
        return place, ends


class PieceModel:
    """Pieces of a SentencePiece byte-pair model with whole words' encodings."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        if any(re.search(f"[^{MARK}]{MARK}|\n", name) for name in self.ids):
            raise ValueError("pieces that cross the start of a word are not supported")
        self.names = names
        self.merge_score = {name: self.library.get_score(i) for name, i in self.ids.items()}
        self.beginnings = {name[:end] for name in self.ids for end in range(1, len(name) + 1)}
        self.endings: dict[str, _Ending] = {}
        self.byte_ids = {int(name[1:-1], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        values = {i: b for b, i in self.byte_ids.items()}
        self.spelled = [bytes([values[i]]) if i in values else b"" if self.library.is_control(i)
                        else " ⁇ ".encode() if self.library.is_unknown(i) else name.replace(MARK, " ").encode()
                        for i, name in enumerate(names)]
        self.spellings = pa.array(self.spelled, pa.binary())
        # Whether texts reach the model as they are, but for a space before them.
        spec = ModelProto.FromString(self.library.serialized_model_proto()).normalizer_spec
        self.as_is = not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Known words: their sorted keys, and where each one's ids lie in ``known_ids``."""
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.known_ids = np.zeros(0, np.int32)

    def _merge(self, text: str) -> list[str]:
        """Segment a short text by the merges themselves: best score first, then leftmost."""
        parts, score = list(text), self.merge_score.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != _NEVER:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], _NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], _NEVER)
        return parts

    def _stands(self, left: int, right: int) -> bool:
        """Whether the merges leave ``right`` whole after ``left`` (or at the start)."""
        pieces = [self.names[i] for i in (left, right) if i != _NO_PIECE]
        self.apart[left, right] = found = self._merge("".join(pieces)) == pieces
        return found

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of distinct marked words, sharing the forward pass over common prefixes."""
        apart, before, encoded = self.apart, "", {}
        places = [self.endings.setdefault("", _Ending("", self))]
        last, cut = [_NO_PIECE], [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], cut[shared + 1:], places[shared + 1:]
            place = places[-1]
            for end, char in enumerate(word[shared:], shared + 1):
                place, ends = place[char]
                for size, piece in ends:
                    begin = end - size
                    stands = apart.get((last[begin], piece))
                    if stands or stands is None and self._stands(last[begin], piece):
                        break
                else:
                    piece, begin = _NO_PIECE, end - 1
                last.append(piece)
                cut.append(begin)
                places.append(place)
            found, end = [], len(word)
            while end:
                piece, begin = last[end], cut[end]
                if piece == _NO_PIECE:
                    found += self._spell(word[begin:end])
                else:
                    found.append(piece)
                end = begin
            encoded[word] = found[::-1]
            before = word
        return encoded

    def _spell(self, char: str) -> list[int]:
        """Ids of a character without a piece, in reverse: its bytes, or the unknown piece."""
        if not self.byte_ids:
            return [self.library.unk_id()]
        return [self.byte_ids[b] for b in reversed(char.encode("utf-8", "replace"))]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Remember the ids of ``words`` by their sorted ``keys``."""
        encoded = self.encode_words(words)
        lists = [encoded[word] for word in words]
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        begin = len(self.known_ids) + np.cumsum(size) - size
        self.known_ids = np.concatenate([self.known_ids, np.fromiter(chain.from_iterable(lists), np.int32, int(size.sum()))])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.begin, self.size = (np.insert(old, place, new) for old, new in
                                            ((self.keys, keys), (self.begin, begin), (self.size, size)))

    def _ids_of(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words between ``bounds``, and the number of ids of each."""
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        keys, example, which = np.unique(span_keys(data, bounds), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], [data[bounds[i]:bounds[i + 1]].tobytes().decode().replace(" ", MARK)
                                    for i in example[new].tolist()])
        place = np.searchsorted(self.keys, keys)[which]
        size = self.size[place].astype(np.int64)
        ends = np.cumsum(size)
        return self.known_ids[np.arange(ends[-1]) + np.repeat(self.begin[place] - (ends - size), size)], size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the number of ids of each text.

        A word begins at a run of spaces, at a line break and after it."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.as_is:
            space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        else:
            texts = pa.array([self.library.normalize(t) if t else "" for t in texts.to_pylist()], pa.large_string())
        texts = pc.replace_substring(texts, MARK, " ")
        rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[rows[0]:rows[-1]]
        rows = rows - rows[0]
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space, line = data == ord(" "), data == ord("\n")
        begins = space | line
        begins[1:] &= ~(space[1:] & space[:-1])
        begins[1:] |= line[:-1]
        begins[rows[:-1][rows[:-1] < len(data)]] = True
        bounds = np.append(np.flatnonzero(begins), len(data))
        found, sizes, first = [], [], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + TEXT_BYTES, "right")) - 1)
            ids, size = self._ids_of(data, bounds[first:last + 1])
            found.append(ids)
            sizes.append(size)
            first = last
        before = np.append(0, np.cumsum(np.concatenate(sizes)))
        return np.concatenate(found), np.diff(before[np.searchsorted(bounds, rows)])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts before it."""
        first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
        spelled = self.spellings.take(lists.values.slice(first, last - first))
        offsets = pc.subtract(lists.offsets, first)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, spelled), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are no character
            texts = pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())
        texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
        return pc.if_else(lists.is_valid(), texts, None)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once per process."""
    return PieceModel(path)


def _parts(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows whose sizes add up to about ``most``."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total >= most:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(sizes):
        yield first, len(sizes)


def _with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema if f.name != name] + [T.StructField(name, kind)])


def _extended(batch: pa.RecordBatch, first: int, last: int, name: str, column: pa.Array) -> pa.RecordBatch:
    part = batch.slice(first, last - first)
    kept = [i for i, other in enumerate(part.schema.names) if other != name]
    return pa.RecordBatch.from_arrays([part.column(i) for i in kept] + [column],
                                      names=[part.schema.names[i] for i in kept] + [name])


def encode(docs: DataFrame, model_path: str, text_column: str = "text", to: str = "piece_ids") -> DataFrame:
    """Add ``to``, the ids of each whole text, equal to the library's own encoding.

    Null and empty texts have an empty list; an existing column ``to`` is replaced.
    ``model_path`` must exist on every machine."""
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            texts = batch.column(at)
            for first, last in _parts(pc.binary_length(texts).fill_null(0).to_pylist(), TEXT_BYTES):
                ids, counts = model.encode(texts.slice(first, last - first))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield _extended(batch, first, last, to, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))

    return docs.mapInArrow(run, _with(docs.schema, to, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model_path: str, ids_column: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """Add ``to``, the text that each list of ids stands for; null lists give null."""
    at = encoded.columns.index(ids_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            lists = batch.column(at)
            for first, last in _parts(lists.value_lengths().fill_null(0).to_pylist(), TEXT_BYTES):
                yield _extended(batch, first, last, to, model.decode(lists.slice(first, last - first)))

    return encoded.mapInArrow(run, _with(encoded.schema, to, T.StringType()))
