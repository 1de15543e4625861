import random
import re
from collections import Counter

import pyarrow as pa

from tessera.llm import source_divergence
from tessera.llm.source_divergence import text_terms

DOCS = "doc_id bigint, text string, lang string, source string, term string, share int"


def expected(rows: list[tuple], top: int) -> set[tuple]:
    """Every value straight from the definition, term by term."""
    docs = [(lang or "", source or "", [re.sub("[A-Z]+", lambda m: m[0].lower(), t)
                                        for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for _, text, lang, source, *_ in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        held = Counter(t for l, _, terms in docs if l == lang for t in set(terms))
        kept = {t for t, n in held.items() if n >= 3}
        groups = {source: Counter() for l, source, _ in docs if l == lang}
        for l, source, terms in docs:
            if l == lang:
                groups[source].update(t for t in terms if t in kept)
        whole = sum(groups.values(), Counter())
        share = lambda counts, t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts.values()) + len(kept))
        gap = lambda p, q: (p - q) ** 2 // q
        for source, counts in groups.items():
            pairs = [(-sum(gap(share(counts, t), share(other, t)) for t in kept), item.encode()) for item, other in groups.items() if item != source]
            terms = [(-gap(share(counts, t), share(whole, t)), t.encode()) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return result


def made_up_rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefé日", k=rng.randint(1, 3))) for _ in range(40)]
    rows = []
    for i in range(120):
        own = words[:10 + 10 * (i % 4)]
        rows.append((i, " ".join(rng.choices(own, k=rng.randint(0, 30))).title() + "3x_y", "en" if i % 3 else "fr", f"s{i % 4}", "t", 1))
    rows += [(200 + i, rows[1][1], "en", f"s{i % 5}", None, None) for i in range(40)]       # copies in several sources
    rows += [(300, None, None, None, None, None), (301, "", "en", "empty", None, None), (302, "a b", "xx", "", None, None), (303, "12 !", "xx", "z", None, None)]
    return rows + [rows[5]] * 2


def test_matches_the_definition(spark):
    rows = made_up_rows()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, DOCS), top_terms=12).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 12)
    assert all(r.value == 0 for r in found if r.lang == "xx") and any(r.lang == "xx" for r in found)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_sums_are_passed_on_in_parts(monkeypatch):
    rows = {"lang": ["en"] * 3, "text": ["a b", "a", "a a"], "sources": [[{"source": "s", "copies": 2}]] * 3}
    monkeypatch.setattr(source_divergence, "TERMS_HELD", 0)
    parts = [part.to_pylist() for part in source_divergence._count_terms(iter([pa.RecordBatch.from_pydict(rows)]))]
    assert [[(r["term"], r["n"], r["docs"]) for r in part] for part in parts] == [[("a", 2, 2), ("b", 2, 2)], [("a", 2, 2)], [("a", 4, 2)]]


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Ab c,É\x00d " * 3000
    whole = text_terms(text.encode())
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 10)
    assert text_terms(text.encode()) == whole == {b"ab": 3000, b"c": 3000, "É".encode(): 3000, b"d": 3000}
    assert text_terms(b"") == text_terms(b" 1 ") == {}
