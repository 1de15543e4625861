"""The ready-made corpus jobs on the smallest tables, against plain Python over the same rows."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.simhash import fingerprint
from tessera.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return {r.doc_id: r.text or "" for r in read_table(spark, small_dir, "documents").collect()}


def test_fingerprints_are_hexadecimal_and_groups_have_their_least_id(spark, small_dir, docs):
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, small_dir).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{fingerprint(t) % 2 ** 64:016x}" for i, t in docs.items()}
    assert all(r.component_id <= i and found[r.component_id].component_id == r.component_id for i, r in found.items())


def test_token_files_hold_every_id(spark, small_dir, docs, tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    start = 0
    found = {r.doc_id: r for r in queries.document_token_files(spark, small_dir).collect()}
    for doc_id in sorted(docs):
        ids = [*tokenizer.encode(docs[doc_id], add_special_tokens=False).ids, 1]
        r = found.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found


def test_every_hundredth_embedding_is_searched(spark, small_dir):
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 1024).astype(int) for r in read_table(spark, small_dir, "embeddings").collect()}
    expected = {(q, rank, i, s) for q in vectors if q % 100 == 0 for rank, (s, i) in enumerate(
        sorted(((int(v @ vectors[q]), i) for i, v in vectors.items() if i != q), key=lambda found: (-found[0], found[1]))[:10], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_embeddings(spark, small_dir).collect()} == expected


def test_held_out_documents_are_every_fifth_by_checksum(spark, small_dir, docs):
    found = queries.document_languages(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}


def test_page_texts_are_counted_in_characters(spark, small_dir):
    found = queries.page_main_texts(spark, small_dir).collect()
    assert len(found) == read_table(spark, small_dir, "pages").count() and all(r.n_chars == len(r.text) for r in found)


def test_whitened_embeddings_have_a_row_for_each_component(spark, small_dir):
    found = queries.whitened_embeddings(spark, small_dir).collect()
    ids = [r.vec_id for r in read_table(spark, small_dir, "embeddings").collect()]
    assert sorted((r.vec_id, r.component) for r in found) == sorted((i, c) for i in ids for c in (1, 2, 3, 4))
    assert np.array([r.whitened for r in found if r.component == 1]).var() == pytest.approx(1) and found[0].identity_error < 1e-6


def test_formatted_conversations_are_digested(spark, small_dir):
    turns = read_table(spark, small_dir, "conversations")
    whole = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        whole.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    for r in queries.formatted_conversations(turns).collect():
        own = whole.pop(r.conv_id)
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned)) and r.formatted_chars > sum(len(t) for _, t in own)
        assert r.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert not whole
