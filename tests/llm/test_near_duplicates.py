import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessera.llm import simhash
from tessera.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, fp string, id string"


def plain_fingerprint(text: str | None) -> int:
    """The definition, bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    return [find(i) for i in range(len(prints))]


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \n", "One", "Two WORDS", "three little words", "É à ü " * 5, "a b c d e f g h " * 9000]:
        assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_links_join_what_pairs_join(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(60)} | {centre}
    for _ in range(150):
        prints.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fp bigint")
    for distance in (0, 1, 2, 3):
        found = {r.node: r.root for r in connected_components(simhash.fingerprint_links(frame, distance)).collect()}
        want = components(prints, distance)
        groups = {}
        for p, w in zip(signed, want):
            groups.setdefault(w, set()).add(found.get(p, p))
        assert all(len(g) == 1 for g in groups.values())
        assert len(set().union(*groups.values())) == len(groups)


def test_components_across_tasks(spark, monkeypatch):
    """A long chain and a wide star, contracted a few links at a time."""
    monkeypatch.setattr("tessera.llm.components.LINKS_PER_TASK", 40)
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(200, 300)] + [(7, 7), (3, 2)]
    frame = spark.createDataFrame(links, "node bigint, other bigint").repartition(7)
    found = {r.node: r.root for r in connected_components(frame).collect()}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys([*range(200, 300), 500], 200)}


def test_groups_with_odd_rows(spark):
    rows = [(5, "the same text here", "x", "y"), (3, "The SAME text\nhere", None, None), (3, "The SAME text\nhere", None, None),
            (None, "the same text here", None, None), (9, None, None, None), (8, " ", None, None), (7, "quite another text", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_texts_stay_in_place(spark):
    """The list of chosen rows is short enough to be sent to the texts."""
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a text of"), F.xxhash64("id")).alias("text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    try:
        kept = simhash.keep_one_of_each_group(docs.unionByName(docs), max_distance=0)
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == list(range(30_000))
