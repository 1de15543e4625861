"""Format conversations for training, with shared beginnings stored once.

Conversations that begin with the same turns form a tree.  Sorted by their turns,
they come in depth-first order, so one pass writes every shared turn once per
record.  Position ids and attention spans let each conversation be learned as if
it stood alone: a token attends to the spans of its turn and to the turn's own
tokens before it.

A turn reads ``<|turn|>role<|says|>text<|end|>``.  In roles and texts a backslash
goes into every control string, such as ``<\\|end|>`` or ``[\\INST]``; reading takes
it out again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|says|>", "<|end|>")
# What may follow the first character of a control string of this or another common template.
_REST = r"(?=\\*(?:\|\w+\|>|/?s>|/?INST\]))"
_CONTROL = re.compile(r"([<\[])" + _REST)
_ESCAPED = re.compile(r"([<\[])\\" + _REST)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.DOTALL)
# How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer library fails on runs of about a million spaces, so longer texts are cut, at a space if there is one.
PIECE_CHARS = 100_000
RECORDS_PER_BATCH = 64
# Characters that are read back before they leave the task.
CHARS_PER_BATCH = 4_000_000

SPAN = "struct<start:int,end:int>"
RECORD = ("tokens array<int>, positions array<int>, loss array<boolean>, "
          f"turns array<struct<start:int,end:int,parent:int,attends:array<{SPAN}>>>")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"{MARKS[0]}{escape(role)}{MARKS[1]}{escape(text)}{MARKS[2]}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@cache
def turn_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Byte-level vocabulary from a rank file, with one more id for each mark."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("turns", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={mark: max(ranks.values()) + 1 + i for i, mark in enumerate(MARKS)})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text of any length; marks in it are ordinary text."""
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    while at < len(text):
        end = at + PIECE_CHARS
        end = max(text.rfind(" ", at, end), 0) if end < len(text) else len(text)
        end = end if end > at else at + PIECE_CHARS
        ids += encoding.encode_ordinary(text[at:end])
        at = end
    return ids


class Turn(NamedTuple):
    """A turn on the path to the current conversation."""
    said: tuple[str, str]       # role and text
    tokens: list[int]
    loss: list[bool]
    place: int                  # in the record's list of turns
    position: int               # of the first token, counted from the conversation's start


class Record:
    """Turns of conversations that are packed into one training sequence."""

    def __init__(self):
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []

    def add_turn(self, turn: Turn, parent: Turn | None) -> None:
        start = len(self.tokens)
        spans: list[dict] = []
        if parent:
            above = self.turns[parent.place]
            spans = [*above["attends"], {"start": above["start"], "end": above["end"]}]
            if len(spans) > 1 and spans[-2]["end"] == spans[-1]["start"]:
                spans[-2:] = [{"start": spans[-2]["start"], "end": spans[-1]["end"]}]
        self.tokens += turn.tokens
        self.positions += range(turn.position, turn.position + len(turn.tokens))
        self.loss += turn.loss
        self.turns.append({"start": start, "end": len(self.tokens), "parent": parent.place if parent else -1, "attends": spans})


def pack(conversations: Iterator[tuple[Any, list[tuple[str, str]]]], encoding: tiktoken.Encoding, learned_role: str,
         max_tokens: int) -> Iterator[Record]:
    """Records of at most ``max_tokens`` tokens from conversations (id, turns) sorted by their turns.

    A full record is closed, and the next one repeats the turns that its first
    conversation shares with the last.  A conversation that is longer than a
    record has a record of its own."""
    starts, says, ends = (encoding.encode_single_token(mark) for mark in MARKS)
    record, path = Record(), []
    for key, turns in conversations:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared].said == turns[shared]:
            shared += 1
        del path[shared:]
        for role, text in turns[shared:]:
            head, body = [starts, *encode_text(encoding, escape(role)), says], encode_text(encoding, escape(text))
            place = len(record.turns) + len(path) - shared
            position = path[-1].position + len(path[-1].tokens) if path else 0
            path.append(Turn((role, text), [*head, *body, ends],
                             [False] * len(head) + [role == learned_role] * len(body) + [False], place, position))
        added = sum(len(turn.tokens) for turn in path[shared:])
        if record.conversations and (len(record.tokens) + added > max_tokens or len(record.conversations) >= max_tokens):
            yield record
            record, shared = Record(), 0
            path = [turn._replace(place=i) for i, turn in enumerate(path)]
        for i in range(shared, len(path)):
            record.add_turn(path[i], path[i - 1] if i else None)
        record.conversations.append({"id": key, "turn": path[-1].place if path else -1})
    if record.conversations:
        yield record


def _pack_rows(vocabulary: str, learned_role: str, max_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: dict[str, pa.DataType] = {}

        def conversations():
            for batch in batches:
                kinds["id"] = batch.schema.field("id").type
                for key, turns in zip(batch["id"].to_pylist(), batch["turns"]):
                    yield key, [(turn["role"], turn["text"]) for turn in turns.as_py()]

        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", pa.list_(span))])

        def rows(records: list[Record]) -> pa.RecordBatch:
            place = pa.struct([("id", kinds["id"]), ("turn", pa.int32())])
            return pa.RecordBatch.from_arrays(
                [pa.array([getattr(r, name) for r in records], pa.list_(kind)) for name, kind in (
                    ("tokens", pa.int32()), ("positions", pa.int32()), ("loss", pa.bool_()), ("turns", turn), ("conversations", place))],
                names=["tokens", "positions", "loss", "turns", "conversations"])

        held: list[Record] = []
        for record in pack(conversations(), turn_encoding(vocabulary), learned_role, max_tokens):
            held.append(record)
            if len(held) == RECORDS_PER_BATCH:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    return run


def format_conversations(turns: DataFrame, vocabulary: str, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text", learned_role: str = "assistant", max_tokens: int = 8192) -> DataFrame:
    """Pack conversations, one row per turn, into training records of at most ``max_tokens`` tokens.

    ``vocabulary`` is a file of byte-level token ranks.  Returns per record: ``tokens``,
    ``positions`` and ``loss`` (true for the texts of ``learned_role``) for every token;
    ``turns`` with their token span, parent turn (-1: none) and the earlier spans they
    attend to; and ``conversations``, each with its last turn.

    Turns go by ``turn_column``, null last, then by role and text.  Null roles and texts
    are empty, and repeated rows are turns of their own.  Rows with a null id form one
    conversation.  Equal conversations share all their turns.  A conversation longer
    than ``max_tokens`` is kept whole in a record of its own; it has to fit into a task's
    memory.  An empty table gives an empty result.
    """
    said = F.struct(F.col(turn_column).isNull().alias("last"), F.col(turn_column).alias("turn"),
                    F.coalesce(F.col(role_column), F.lit("")).alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns")) \
        .select("id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    # Equal beginnings have equal first hashes, so this order is depth-first.  The id divides even equal conversations.
    path = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = path.repartitionByRange("path", "id").sortWithinPartitions("path", "id").select("id", "turns")
    kind = whole.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_pack_rows(vocabulary, learned_role, max_tokens), f"{RECORD}, conversations array<struct<id:{kind},turn:int>>")


def unpack(tokens: np.ndarray, loss: np.ndarray, turns: list[dict], conversations: list[dict],
           encoding: tiktoken.Encoding) -> Iterator[tuple[Any, str, str]]:
    """Id, formatted text and learned text of each conversation of a record."""
    texts = []
    for turn in turns:
        own, learned = (part[turn["start"]:turn["end"]] for part in (tokens, loss))
        texts.append((encoding.decode(own.tolist()), unescape(encoding.decode(own[learned].tolist()))))
    for conversation in conversations:
        path, place = [], conversation["turn"]
        while place >= 0:
            path.append(texts[place])
            place = turns[place]["parent"]
        yield conversation["id"], "".join(text for text, _ in reversed(path)), "".join(learned for _, learned in reversed(path))


def read_conversations(records: DataFrame, vocabulary: str, id_column: str = "conv_id") -> DataFrame:
    """The conversations in ``records`` as ``format_conversations`` returns them.

    Returns one row per conversation: its id, ``turns`` (roles and texts), ``formatted``
    (the text of all its tokens) and ``learned`` (the text under the loss mask).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = turn_encoding(vocabulary)
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

        def rows(found: list[tuple[Any, str, str]], kind: pa.DataType) -> pa.RecordBatch:
            turns = [[{"role": role, "text": text} for role, text in parse_turns(formatted)] for _, formatted, _ in found]
            return pa.RecordBatch.from_arrays(
                [pa.array([key for key, *_ in found], kind), pa.array(turns, turn), pa.array([f for _, f, _ in found], pa.string()),
                 pa.array([learned for *_, learned in found], pa.string())], names=[id_column, "turns", "formatted", "learned"])

        for batch in batches:
            kind = batch.schema.field("conversations").type.value_type.field("id").type
            # Thousands of long conversations may share one record's turns.
            held, chars = [], 0
            for i in range(batch.num_rows):
                tokens, loss = (batch[name][i].values.to_numpy(zero_copy_only=False) for name in ("tokens", "loss"))
                for found in unpack(tokens, loss, batch["turns"][i].as_py(), batch["conversations"][i].as_py(), encoding):
                    held.append(found)
                    chars += len(found[1])
                    if chars >= CHARS_PER_BATCH:
                        yield rows(held, kind)
                        held, chars = [], 0
            if held:
                yield rows(held, kind)

    kind = records.schema["conversations"].dataType.elementType["id"].dataType.simpleString()
    return records.select("tokens", "loss", "turns", "conversations").mapInArrow(run, f"`{id_column}` {kind}, turns array<struct<role:string,text:string>>, formatted string, learned string")
