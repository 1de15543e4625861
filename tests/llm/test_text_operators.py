import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, license_scan, pieces
from tessera.llm.words import ASCII_SPACE, word_keys

DOCS = "doc_id bigint, text string, lang string, id string"
LETTERS = {"en": "etaoinshr", "fr": "esaitnrul", "xx": "zqjxkvbwy"}


def made_up(rng: random.Random, words: int, letters: str = "etaoinshrdlu") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


def test_word_keys_match_split_words():
    texts = ["The cat", None, "", "  sat\ton\nThe mat ", "é x" * 3, "x" * 3000, "cat"]
    for size in (1, 10, 1 << 20):
        seen = {}
        got = [[] for _ in texts]
        for part in word_keys(pa.array(texts), ASCII_SPACE, size):
            for row, start, end, key in zip(part.row, part.start, part.end, part.key):
                word = texts[part.first_row + row].encode()[start:end].lower()
                got[part.first_row + row].append(word)
                assert seen.setdefault(int(key), word) == word
        assert got == [(t or "").encode().lower().split() for t in texts]
        assert len(seen) == len(set(seen.values()))


def test_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(1)
    items = [made_up(rng, n) for n in (15, 30, 55, 55, 3)]
    cut = " ".join(items[3].split()[3:])   # still over 0.8 of the shingles
    texts = [f"{made_up(rng, 40)}\n{items[0].upper()}! {made_up(rng, 9)}", items[1].replace(" ", ", "), f"{made_up(rng, 9)} {cut} {made_up(rng, 9)}",
             made_up(rng, 300), " ".join(items[2].split()[:20]), None, "", f"{made_up(rng, 5)} {items[4]} {made_up(rng, 5)}"]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated_passages(docs, bench).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 3), (7, 4)}
    assert found[0, 0].similarity == 1 and found[0, 0].first_word == 40 and 0.8 <= found[2, 3].similarity < 1
    kept = decontamination.without_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.contaminated_passages(docs, bench.where("item_id < 0")).count() == 0
    assert decontamination.contaminated_passages(docs.where("doc_id < 0"), bench).count() == 0


def test_documents_shorter_than_the_passage_are_found(spark):
    rng = random.Random(5)
    item = made_up(rng, 50).split()
    texts = [" ".join(item[:-1]), " ".join(item[4:-4]), " ".join(item[:35]), made_up(rng, 49), made_up(rng, 200)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    found = {r.doc_id: (r.item_id, round(r.similarity, 9), r.first_word, r.n_words)
             for r in decontamination.contaminated_passages(docs, bench).collect()}
    assert found == {0: (7, round(45 / 46, 9), 0, 49), 1: (7, round(38 / 46, 9), 0, 42)}
    assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, bench).collect()) == [2, 3, 4]


def test_close_passages_are_within_the_fingerprint_radius():
    """Windows just above the similarity bound are found by their fingerprints."""
    rng = random.Random(2)
    missed = 0
    for n in range(200):
        item = made_up(rng, rng.randint(40, 60)).split()
        changed = [made_up(rng, 2), *item[2:-2], made_up(rng, 2)]
        benchmark = decontamination.Benchmark([(n, " ".join(item))], 5)
        part = next(word_keys(pa.array([" ".join(changed)]), ASCII_SPACE))
        missed += not list(benchmark.matches(part.row, part.key, 0.8))
    assert missed == 0


def test_language_is_learned_and_odd_texts_are_undetermined(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, rng.randint(4, 90), LETTERS[lang]), lang, "") for i, lang in enumerate(["en", "fr", "xx"] * 100)]
    docs = spark.createDataFrame(rows, DOCS)
    net, languages = language_id.fit(docs.where("doc_id % 5 > 0"))
    tested = docs.where("doc_id % 5 = 0").select("lang", language_id.language_column(net, languages, "text").alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in tested) >= 0.9 * len(tested) and all(0 <= r.found.score <= 1 for r in tested)
    odd = spark.createDataFrame([(1, None, None, ""), (2, "", "en", ""), (3, "12 !?", "en", ""), (4, "est " * 40000, None, "")], DOCS)
    assert [r.found.lang == "und" for r in odd.orderBy("doc_id").select(language_id.language_column(net, languages, "text").alias("found")).collect()] \
        == [True, True, True, False]
    assert [r.doc_id for r in language_id.with_known_language(odd).collect()] == [4]
    assert language_id.with_known_language(odd.where(F.lit(False))).count() == 0


def test_pieces_equal_the_library_and_decode_back(spark, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    texts = ["", None, "  two  spaces\n\nand\ttabs ", "日本語 ☃ ÀÉ", "<s> is text </s>", "a" * 5000, "It's the thing... " * 50, "the the them theme"]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    rows = pieces.decode(pieces.encode(docs, model), model).orderBy("doc_id").collect()
    library = pieces.piece_model(model).library
    assert [r.piece_ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert pieces.encode(docs.where(F.lit(False)), model).count() == 0


def test_word_starts_are_those_of_the_library(tokenizers):
    """Random strings of spaces, marks, line breaks and characters without a piece."""
    rng = random.Random(1)
    model = pieces.PieceModel(f"{tokenizers}/piece_bpe_32k.model")
    parts = ["a", "b", "the", " ", "  ", "\n", "▁", "é", "語", "😀", "\t", "23", ".", "\r", "ing", "\x01"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, counts = model.encode(pa.array(texts))
    found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
    assert found.to_pylist() == [model.library.encode(t) for t in texts]
    assert model.decode(found).to_pylist() == [t.replace("▁", " ") for t in texts]
    broken = pa.array([None, [model.byte_ids[0xE8]], []], pa.list_(pa.int32()))
    assert model.decode(broken).to_pylist() == [None, "\ufffd", ""]


def test_license_notices_with_spans(spark):
    full = license_scan.NOTICES[4][1]
    changed = full.replace("free of charge", "at no charge").lower()
    texts = ["Intro. Released under the MIT License. End", changed, "Licensed under CC BY-NC 4.0", "the license of the poet", None, "",
             "Ünder: Licensed\nunder the Apache License,  Version 2.0", "made up text " * 5000 + "All rights reserved."]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in license_scan.license_notices(docs).collect()}
    assert {i: r.license for i, r in found.items()} == {0: "MIT", 1: "MIT", 2: "CC-BY-NC-4.0", 6: "Apache-2.0", 7: "all-rights-reserved"}
    assert texts[0][found[0].first_char:found[0].end_char] == "Released under the MIT License"
    assert texts[6][found[6].first_char:found[6].end_char] == "Licensed\nunder the Apache License,  Version 2.0"
    assert 0.8 <= found[1].coverage < 1


def test_a_notice_needs_enough_words():
    with pytest.raises(ValueError):
        license_scan.NoticeIndex([("short", "two words")])


def licenses(spark, texts: list[str]) -> list[list[str]]:
    found = license_scan.license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    return [[r.license for r in sorted(found, key=lambda r: r.first_char) if r.doc_id == i] for i in range(len(texts))]


def test_similar_licenses_keep_their_names(spark):
    gnu = "it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    headers = [("GPL-2.0", gnu.format("General Public License", "2")), ("GPL-3.0", gnu.format("General Public License", "3")),
               ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")), ("LGPL-3.0", gnu.format("Lesser General Public License", "3")),
               ("AGPL-3.0", gnu.format("Affero General Public License", "3"))]
    texts = [(name, f"This program is free software; you can redistribute it and/or modify {text}") for name, text in headers]
    texts += [(name, text) for name, text in license_scan.NOTICES]
    assert licenses(spark, [text for _, text in texts]) == [[name] for name, _ in texts]
    assert licenses(spark, ["Licensed under the Artistic License", "Licensed under the Apache License, Version 1.0"]) == [[], []]


def test_short_notices_may_have_a_changed_or_added_word(spark):
    texts = ["Released under an MIT License", "Licensed under a CC BY 4.0 license", "Licensed under the terms of Apache License, Version 2.0"]
    assert licenses(spark, texts) == [["MIT"], ["CC-BY-4.0"], ["Apache-2.0"]]


def test_long_notices_may_have_changes_all_over(spark):
    words = license_scan.NOTICES[4][1].split()
    words[4::6] = ["changed"] * len(words[4::6])
    assert licenses(spark, [" ".join(words)]) == [["MIT"]]


def test_notices_that_follow_each_other_are_all_found(spark):
    texts = ["Released under the MIT License. " * 3, "All rights reserved. " * 4,
             "Released under an MIT License. Released under the MIT License.", "Released under the old License. Released under an MIT License."]
    assert licenses(spark, texts) == [["MIT"] * 3, ["all-rights-reserved"] * 4, ["MIT"] * 2, ["MIT"]]
