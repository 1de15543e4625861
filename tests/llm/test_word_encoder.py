"""Ids found word by word equal those of the tokenizer over whole texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.token_files import WordEncoder

# Made-up pieces that meet in odd ways: case, final marks, apostrophes, digits, other scripts, white space.
PIECES = ["The", "the", "THE", "\u0130", "\u00df", "\u00e9", "e\u0301", "\u65e5\u672c", "\u2014", "12", "3a", "'s", "'S", "'", ".", ",",
          "!?", "...", ";", "-", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u0301", "\x00", "\x1c", "\x85"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizers):
    path = f"{tokenizers}/{request.param}"
    return WordEncoder(path), Tokenizer.from_file(path)


def ids_by_text(encoder, texts):
    found = []
    for _, ids, counts in encoder.encode(pa.array(texts, pa.string())):
        for n in counts:
            found.append(ids[:n].tolist())
            ids = ids[n:]
    return found


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=8))
def test_ids_equal_the_tokenizers(encoders, texts):
    encoder, tokenizer = encoders
    assert ids_by_text(encoder, texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_null_empty_and_repeated_texts(encoders):
    encoder, tokenizer = encoders
    texts = [None, "", "End. end, END; end", "End. end, END; end", " ", "a." * 3000]
    assert ids_by_text(encoder, texts) == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_of_wide_spaces_do_not_shift_their_neighbours(encoders):
    encoder, tokenizer = encoders
    texts = ["\u2003 \u65e5\u2014\u672c one", "\u2003", "\u65e5\u2014\u672c"]
    assert ids_by_text(encoder, texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
