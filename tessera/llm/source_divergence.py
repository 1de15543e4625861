"""How far the vocabularies of a language's sources lie from each other.

Identical texts are collapsed first: each is split into terms once, and its counts
are weighted by how often every source holds it.  Sources are then compared only in
the terms they have; the terms that both lack add one common value each.
All figures are whole numbers, so results don't depend on the order of work.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved

SHARE_UNITS = 1_000_000_000
# Sums of sources' terms that a task holds before it passes them on.
TERMS_HELD = 1_000_000
PIECE_BYTES = 1 << 20
# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z lose their case.
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def text_terms(text: bytes) -> Counter[bytes]:
    """The terms of a UTF-8 text with their counts."""
    found: Counter[bytes] = Counter()
    plain, at = text.translate(_PLAIN), 0
    while at < len(plain):
        end = plain.find(b" ", at + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        found.update(plain[at:end].split(b" "))
        at = end
    found.pop(b"", None)
    return found


def _count_rows(totals: dict[tuple[str, str], dict[bytes, list[int]]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in totals.items():
        counts, docs = zip(*terms.values())
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
             pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(docs, pa.int64())],
            names=["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per source, added up within the task."""
    totals: dict[tuple[str, str], dict[bytes, list[int]]] = defaultdict(dict)
    held = 0
    for batch in batches:
        for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"], batch["sources"].to_pylist()):
            if not (terms := text_terms(text.as_buffer().to_pybytes())):
                continue
            for place in sources:
                total, copies = totals[lang, place["source"]], place["copies"]
                held -= len(total)
                for term, n in terms.items():
                    if known := total.get(term):
                        known[0] += n * copies
                        known[1] += copies
                    else:
                        total[term] = [n * copies, copies]
                held += len(total)
            if held > TERMS_HELD:
                yield from _count_rows(totals)
                totals.clear()
                held = 0
    yield from _count_rows(totals)


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents per lang, source and term of ``docs`` (lang, source, text, none null)."""
    keyed = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    holders = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")) \
        .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(holders, ["lang", "digest"]).select("lang", "text", "sources").mapInArrow(_count_terms, _COUNTS) \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count, total) -> Column:
    """A term's smoothed share of ``total``, in billionths, from 1 up."""
    units = (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)") + 1
    return F.call_function("div", units * SHARE_UNITS, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def _gap(share, other) -> Column:
    """Squared difference of two shares, in relation to the second."""
    difference = F.col(share) - F.col(other)
    return F.call_function("div", difference * difference, F.col(other))


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed gaps of every two sources of a language over all its kept terms.

    ``absent`` is a source's share of a term that it lacks.  At first every term
    counts as lacking in the other source; terms that both have are then corrected.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), F.col("present").alias("other_present"))
    pairs = groups.join(other, "lang").where("source <> item")
    neither = pairs.select("lang", "source", "item", ((F.col("vocabulary") - F.col("present") - F.col("other_present"))
                                                      * _gap("absent", "other_absent")).alias("value"))
    levels = terms.groupBy("lang", "source", "share").agg(F.count("*").alias("times"))
    levels = levels.join(other, "lang").where("source <> item")
    own = levels.select("lang", "source", "item", (F.col("times") * _gap("share", "other_absent")).alias("value"))
    others = levels.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                           (F.col("times") * _gap("other_absent", "share")).alias("value"))
    right = terms.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("other_share"), F.col("absent").alias("other_absent"))
    shared = terms.join(right, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_gap("share", "other_share") - _gap("share", "other_absent") - _gap("absent", "other_share") + _gap("absent", "other_absent")).alias("value"),
        F.sum(_gap("other_share", "share") - _gap("other_share", "absent") - _gap("other_absent", "share") + _gap("other_absent", "absent")).alias("back"))
    back = shared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    return reduce(DataFrame.unionByName, [neither, own, others, shared.drop("back"), back]) \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source of a language with the other sources and with the whole language.

    A language keeps the terms that at least ``min_documents`` of its documents have.
    Each source gives each of them a share smoothed by one occurrence.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has every other source as item, with the gap summed over all kept
    terms; part ``term`` has the ``top_terms`` terms that the source uses most beyond
    their share in the language.  Greater values rank first, then lesser items.

    Null texts, languages and sources count as empty.  Repeated rows count each time.
    Texts of any length are counted whole.  A source without terms still has its pairs;
    a language with one source has none.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    counts = saved(term_counts(docs), "term-counts")
    kept = saved(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                 .where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    present = saved(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left") \
        .join(present.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("present")), ["lang", "source"], "left") \
        .fillna(0).withColumn("absent", _share(F.lit(0), F.col("total") + F.col("vocabulary")))
    groups = saved(groups, "source-totals")
    terms = present.join(groups, ["lang", "source"]) \
        .select("lang", "source", "term", "absent", _share("n", F.col("total") + F.col("vocabulary")).alias("share"),
                _share("lang_n", F.col("lang_total") + F.col("vocabulary")).alias("lang_share"))
    terms = saved(terms, "term-shares")
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_values(terms, groups).withColumn("rank", F.row_number().over(place))
    tops = terms.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), _gap("share", "lang_share").alias("value")) \
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(tops.withColumn("part", F.lit("term")).select(columns))
