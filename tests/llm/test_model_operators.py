import gzip
import math
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import html_extraction, huffman, interpolated_lm, token_files, vector_search, warc
from tessera.llm.html_blocks import leaf_blocks

DOCS = "doc_id bigint, text string, lang string, id string"
WORDS = "the of and to in that was he it his is with for".split()


@pytest.mark.parametrize("symbols, longest", [(1, 16), (2, 16), (40, 6), (3000, 12)])
def test_huffman_round_trip(symbols, longest):
    rng = np.random.default_rng(symbols)
    counts = (1e6 / np.arange(1, symbols + 1) ** 1.5).astype(np.int64) + 1
    lengths = huffman.code_lengths(counts, longest)
    assert lengths.max() <= longest and (2.0 ** -lengths.astype(float)).sum() <= 1
    for size in (1, 255, 256, 257, 5000):
        ids = rng.integers(0, symbols, size).astype(np.uint32)
        bits, checkpoints = huffman.encode(ids, lengths, huffman.codes(lengths))
        assert (huffman.decode(bits, checkpoints, size, huffman.decoding_table(lengths)) == ids).all()


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, tokenizers, tmp_path, file):
    texts = ["It's  a TEST\n\nof 12 words!", None, "", "日本 İstanbul é", "word " * 30000, "<|endoftext|> made up"]
    docs = spark.createDataFrame([(9 - i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    path = f"{tmp_path}/tokens"
    token_files.write_tokens(docs, path, f"{tokenizers}/{file}", end_id=1)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    library = Tokenizer.from_file(f"{tokenizers}/{file}")
    want = {9 - i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    start = 0
    assert [r.doc_id for r in rows] == sorted(want)
    for r in rows:
        assert np.frombuffer(r.tokens, "<u4").tolist() == want[r.doc_id] and r.start == start
        start += len(want[r.doc_id])
    token_files.write_tokens(docs.where(F.lit(False)), f"{tmp_path}/none", f"{tokenizers}/{file}", end_id=1)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_scores_follow_the_counts(spark):
    rng = random.Random(6)
    texts = [" ".join(w for _ in range(rng.randint(0, 30)) for w in rng.choice([("of", "the"), ("to", "be"), (rng.choice(WORDS),)])) for _ in range(300)]
    texts += [None, "", "Unseen wordy words", "of the " * 20000]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in interpolated_lm.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = [(t or "").lower().split() + [""] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 4 != 1 for w in ws)
    total, types = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words)) and rows[i].score < 0
    held_out = [r for i, r in rows.items() if i % 4 == 1 and i < 300]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert interpolated_lm.score_texts(docs.where(F.lit(False)), F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in interpolated_lm.score_texts(docs.limit(3), F.lit(False)).collect())


def test_scores_use_two_words_of_history(spark):
    texts = ["north wind cold", "south wind warm"] * 200 + ["north wind warm", "south wind cold"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in interpolated_lm.score_texts(docs, F.col("doc_id") < 400).collect()}
    assert score[0] > score[400] + 0.5 and score[1] > score[401] + 0.5


def test_scores_equal_a_plain_model_whose_probabilities_add_up_to_one(spark, monkeypatch):
    """The mixture over dictionaries of counts, with the same weights."""
    weights = np.repeat([[0.9], [0.6], [0.3]], 65, axis=1)
    weights[:, 0] = 0
    monkeypatch.setattr(interpolated_lm, "learn_weights", lambda *_: weights)
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 9))) for _ in range(200)] + ["a zz b c", "zz", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: r.score for r in interpolated_lm.score_texts(docs, F.col("doc_id") < 150).collect()}
    tokens = [["<", "<", *(t or "").split(), ">"] for t in texts]
    grams = Counter(tuple(ws[i - n:i + 1]) for ws in tokens[:150] for i in range(2, len(ws)) for n in range(3))
    seen = Counter()
    for gram, n in grams.items():
        seen[gram[:-1]] += n
    known = [g[0] for g in grams if len(g) == 1]

    def probability(word, before):
        p = 1 / (len(known) + 1)
        for n in range(3):
            past = tuple(before[len(before) - n:])
            if seen[past]:
                p = weights[n][1] * grams[(*past, word)] / seen[past] + (1 - weights[n][1]) * p
        return p

    for i, ws in enumerate(tokens):
        assert math.isclose(found[i], sum(math.log10(probability(ws[j], ws[:j])) for j in range(2, len(ws))), rel_tol=1e-9)
    for before in (["a", "b"], ["zz", "a"], ["a", "zz"], ["<", "<"], ["<", "zz"]):
        assert math.isclose(sum(probability(word, before) for word in [*known, "unknown"]), 1)


def test_mixture_weights_reach_the_greatest_likelihood():
    bucket, ratio, count = np.array([4, 4, 7, 7]), np.array([5.0, 0.0, 0.2, 2.0]), np.array([600.0, 400.0, 900.0, 100.0])
    weights = interpolated_lm.best_weights(bucket, ratio, count)
    for b in (4, 7):
        tried = np.linspace(0.0001, 0.9999, 9999)[:, None]
        likelihood = (count * np.log(tried * ratio + 1 - tried))[:, bucket == b].sum(axis=1)
        assert abs(weights[b] - tried[likelihood.argmax()][0]) < 1e-3
    assert weights[0] == 0


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-900, 900, (400, 12))
    vectors[50:150] = vectors[7]      # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (None, vectors[0].tolist()), (401, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = vector_search.top_products(frame.where("vec_id % 100 = 0"), frame, 10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 400, 100):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert [tuple(r) for r in found] == want
    assert vector_search.top_products(frame, frame.where("vec_id < 0"), 3).count() == 0


def test_vectors_become_integers_or_null(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(vector_search.integer_vector("v").alias("v")).collect()
    assert [r.v for r in found] == [[512, -1], None, None, None, None]


def test_blocks_of_broken_markup():
    page = "<p>a &amp; <b>b<br>c<p>d<script>x<p>y</script><!-- no --> e<ul><li>f<li><a href='>'>g</a></ul> 1 < 2 <div"
    assert [b.text for b in leaf_blocks(page)] == ["a & b c", "d e", "f", "g", "1 < 2 <div"]
    assert leaf_blocks(None) == [] and leaf_blocks("<br>") == []


def test_article_text_of_unseen_pages(spark):
    field, rng = html_extraction.default_field(), random.Random(77)
    right = total = 0
    for _ in range(150):
        page = html_extraction.labelled_page(rng)
        found = html_extraction.label_blocks(field, [b for b, _ in page])
        right, total = right + sum(f == y for f, (_, y) in zip(found, page)), total + len(page)
    assert right / total > 0.97
    page = ("<title>no</title><nav><a>menu</a></nav><article><h1>A  title</h1><p>First &eacute;<p>Second\nline</article>"
            "<div class='comments'><p>Nice one!</p></div><footer>(c) me</footer>")
    frame = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id int, html string")
    assert [r.t for r in frame.orderBy("page_id").select(html_extraction.main_text("html").alias("t")).collect()] \
        == ["A title\nFirst é\nSecond line", "", ""]


def response(payload: bytes, http: str = "", kind: str = "response") -> bytes:
    """A made-up archived response."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n{http}\r\n".encode() + payload
    return warc.record_bytes([("WARC-Type", kind), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a.example/"),
                              ("WARC-Date", "2024-01-01T00:00:00Z"), ("WARC-Payload-Digest", warc.digest(payload))], body)


def test_derived_records_refer_to_their_source(spark):
    page = "<title>t</title><p>caf\xe9</p><p>two</p>".encode("latin-1")
    chunked = b"%x\r\n%s\r\n0\r\n\r\n" % (len(page), page)
    records = [response(page), response(gzip.compress(page), "Content-Encoding: gzip\r\n"), response(chunked, "Transfer-Encoding: chunked\r\n"),
               response(b"\x00", "").replace(b"text/html", b"image/png"), None, b"junk", response(page, kind="request"), response(zlib.compress(page)[:4], "Content-Encoding: deflate\r\n")]
    frame = spark.createDataFrame(list(enumerate(records)), "page_id bigint, record binary")
    rows = warc.derivatives(frame, "page_id").collect()
    assert {r.page_id: r.text for r in rows if r.warc_type == "conversion"} == dict.fromkeys(range(3), "café\ntwo")
    assert sorted(r.page_id for r in rows if r.warc_type == "metadata") == [0, 1, 2, 3, 7]
    assert sorted(r.page_id for r in rows if r.problem) == [4, 5, 6]
    made = [r for r in rows if r.record and r.page_id == 0]
    for r in made:
        head, _, rest = r.record.decode().partition("\r\n\r\n")
        headers = warc.parse_headers(head.split("\r\n")[1:])
        assert warc.field(headers, "WARC-Refers-To") == r.refers_to == "<urn:uuid:1>" and uuid.UUID(r.record_id[10:-1])
        content = rest.encode()[:int(warc.field(headers, "Content-Length"))]
        assert warc.digest(content) == warc.field(headers, "WARC-Block-Digest")
    about = next(r.record.decode() for r in made if r.warc_type == "metadata")
    assert "payload-digest-agrees: true" in about and f"source-WARC-Payload-Digest: {warc.digest(page)}" in about
    assert next(r.record_id for r in made if r.warc_type == "conversion") in about
    assert warc.derivatives(frame.where(F.lit(False)), "page_id").count() == 0


@pytest.mark.parametrize("packing, pack", [("br", lambda data: b"\x8b" + data), ("gzip, br", gzip.compress), ("deflate, gzip", lambda data: gzip.compress(zlib.compress(data)))])
def test_only_known_content_encodings_are_converted(packing, pack):
    made = warc.Response([], "HTTP/1.1 200 OK", [("Content-Type", "text/html"), ("Content-Encoding", packing)], pack(b"<p>text</p>"))
    assert warc.payload_text(made) == ("text" if packing == "deflate, gzip" else None)


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{menu}<article>{text}</article>{rest}</body>",
    "<body>{menu}<div class='content-with-sidebar'><article>{text}</article></div>{rest}</body>",
    "<body><form action='/'>{menu}<article>{text}</article>{rest}</form></body>",
    "<body>{menu}<article class='post share-enabled comments-open'>{text}</article>{rest}</body>",
    "<body>{menu}<article><header><h1>A headline of some words</h1></header>{text}</article>{rest}</body>",
])
def test_names_around_an_article_do_not_hide_it(page):
    text = "".join(f"<p>This is sentence number {i} of an article, made up for the test.</p>" for i in range(4))
    blocks = html_extraction.leaf_blocks(page.format(
        menu="<nav><a href='/'>Home</a></nav>", text=text, rest="<div class='comments'><p>Nice one!</p></div><footer>(c) me</footer>"))
    kept = [b.text for b, label in zip(blocks, html_extraction.label_blocks(html_extraction.default_field(), blocks)) if label]
    assert kept == [b.text for b in blocks if "article" in [tag for tag, _ in b.path]]
