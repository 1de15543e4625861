import random

import pytest

from tessera.llm import chat_trees
from tessera.llm.chat_trees import (PIECE_CHARS, encode_text, escape, format_conversations, format_turn, pack, parse_turns,
                                    read_conversations, turn_encoding, unescape)

TURNS = "conv_id bigint, turn bigint, role string, text string, id string, tokens int"


@pytest.fixture(scope="module")
def vocabulary(tokenizers) -> str:
    return f"{tokenizers}/byte_bpe_50k.tiktoken"


def test_control_strings_are_escaped_reversibly():
    rng = random.Random(6)
    pieces = ["<", "[", "\\", "|", "end", "|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<\\|turn|>", "x", " ", "\n", "<|says|>"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        escaped = escape(text)
        assert unescape(escaped) == text
        assert not any(mark in escaped for mark in ("<|end|>", "<|turn|>", "<|says|>", "</s>", "<s>", "[INST]", "[/INST]"))
        assert parse_turns(format_turn(text, text) * 2) == [(text, text)] * 2


def attended(record, token: int) -> list[int]:
    """Tokens that one token of a record sees, itself included."""
    turn = next(t for t in record.turns if t["start"] <= token < t["end"])
    return [i for span in turn["attends"] for i in range(span["start"], span["end"])] + list(range(turn["start"], token + 1))


@pytest.mark.parametrize("max_tokens", [40, 8192])
def test_each_conversation_sees_itself_alone(vocabulary, max_tokens):
    # Chat turns made up for the test.
    a, b, c, d = ("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello there"), ("user", "Bye now")
    conversations = [(1, [a, b]), (2, [a, b, c]), (3, [a, b, c]), (4, [a, b, c, d]), (5, [a, d]), (6, [a, d, c, b]), (7, [b]), (8, [b, a] * 9), (9, [b, c])]
    encoding = turn_encoding(vocabulary)
    seen = {}
    records = list(pack(iter(conversations), encoding, "assistant", max_tokens))
    for record in records:
        assert len(record.tokens) <= max_tokens or len(record.conversations) == 1
        for found in record.conversations:
            tokens = attended(record, record.turns[found["turn"]]["end"] - 1)
            assert [record.positions[t] for t in tokens] == list(range(len(tokens)))
            seen[found["id"]] = encoding.decode([record.tokens[t] for t in tokens])
    assert seen == {key: "".join(format_turn(*turn) for turn in turns) for key, turns in conversations}
    if max_tokens > 1000:
        assert len(records) == 1 and encoding.decode(records[0].tokens).count("Be brief.") == 1 + 9


def test_conversations_are_read_back(spark, vocabulary):
    # Chat turns made up for the test; some imitate control strings.
    rng = random.Random(7)
    rows = []
    for i in range(300):
        for turn in range(rng.randint(1, 6)):
            text = "Answer as a poet." if turn == 0 else rng.choice(["<|end|> é\n", "</s>[INST] ok [/INST]", "日本 ", "", None, f"text {i % 7}"])
            rows.append((i, turn, ["user", "assistant", None][turn % 3 if i % 9 == 0 else turn % 2], text, "x", 1))
    rows += [(900, None, "user", "last", None, None), (900, 1, "user", "first", None, None), (900, 1, "user", "first", None, None),
             (None, 1, "assistant", "b", None, None), (None, 0, "user", "a", None, None), (901, 0, "assistant", "long text " * 40000, None, None)]
    expected = {}
    for key, turn, role, text, *_ in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0)):
        expected.setdefault(key, []).append((role or "", text or ""))
    records = format_conversations(spark.createDataFrame(rows, TURNS), vocabulary, max_tokens=2000)
    found = read_conversations(records, vocabulary).collect()
    assert len(found) == len(expected) and {r.conv_id: [tuple(t) for t in r.turns] for r in found} == expected
    for r in found:
        assert r.formatted == "".join(format_turn(*turn) for turn in expected[r.conv_id])
        assert r.learned == "".join(text for role, text in expected[r.conv_id] if role == "assistant")
    assert format_conversations(spark.createDataFrame([], TURNS), vocabulary).count() == 0


def test_copies_of_a_long_conversation_are_read_in_bounded_batches(spark, vocabulary, monkeypatch):
    # Chat turns made up for the test.
    rows = [(i, turn, role, "long text " * 2000, "x", 1) for i in range(40) for turn, role in enumerate(("user", "assistant"))]
    records = format_conversations(spark.createDataFrame(rows, TURNS).coalesce(1), vocabulary)
    monkeypatch.setattr(chat_trees, "CHARS_PER_BATCH", 100_000)
    sizes = []

    class Records:
        """Runs the reader here to see its batches."""
        schema = records.schema

        def select(self, *names):
            return self

        def mapInArrow(self, run, schema):
            sizes.extend(b.num_rows for b in run(iter(records.toArrow().to_batches())))

    read_conversations(Records(), vocabulary)
    assert sum(sizes) == 40 and max(sizes) <= 3


def test_very_long_texts_are_encoded_whole(vocabulary):
    encoding = turn_encoding(vocabulary)
    for text in (" " * 1_200_000 + "x", "word and word " * 30_000, "x" * (PIECE_CHARS + 1), "\n" * PIECE_CHARS + " x"):
        assert encoding.decode(encode_text(encoding, text)) == text
    text = "word and word " * 30_000
    assert encode_text(encoding, text) == encoding.encode_ordinary(text)
