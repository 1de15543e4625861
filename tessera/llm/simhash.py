"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``max_distance`` bits, cut into ``max_distance // 2 + 1``
segments, have a segment in which they differ by at most one bit.  So each
segment is indexed once for every bit left out of it, an equality join on these
variants finds all candidates, and the full distance decides.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import saved

# Variants shared by more fingerprints than this are resolved through common
# centres instead of pairs; both ways find the same components.
PAIRED_GROUP = 16
HASH_SEED = 42
# Fingerprints that one task turns into variants, 64 of each.
PRINTS_PER_TASK = 50_000
BATCH = 1 << 16


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of one text; 0 for null and for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    set_bits = np.zeros(64, np.int64)
    while hashes := list(map(xxhash.xxh64_intdigest, islice(shingles, BATCH), repeat(HASH_SEED))):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text, shingle_words: int = 3) -> Column:
    """SimHash of a text column over its lower-cased (A-Z) words' shingles."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def segment_masks(max_distance: int) -> list[int]:
    """For each of the 64 bits: the mask of its segment without that bit."""
    segments = max_distance // 2 + 1
    bounds = [64 * s // segments for s in range(segments + 1)]
    return [_signed(((1 << high) - (1 << low)) & ~(1 << bit))
            for low, high in zip(bounds, bounds[1:]) for bit in range(low, high)]


def _close(a, b, max_distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance


def _links_by_centre(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that join up all of ``prints`` within ``max_distance``, without pairs.

    Two fingerprints are within distance d exactly when some 64-bit value lies
    within ceil(d/2) bits of one and floor(d/2) of the other.  Each value's
    fingerprints are linked to the least of those on the nearer side, so a group
    of n near copies gives a multiple of n links, not n squared.
    """
    near = max_distance // 2
    flips = [_signed(sum(1 << b for b in bits)) for size in range(max_distance - near + 1)
             for bits in combinations(range(64), size)]
    centres = prints.select("fp", F.posexplode(F.array(*map(F.lit, flips))).alias("at", "flip")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip").cast("bigint")).alias("centre"),
                (F.bit_count("flip") <= near).alias("near"))
    anchors = centres.groupBy("centre").agg(F.count("*").alias("n"), F.min(F.when(F.col("near"), F.col("fp"))).alias("other")) \
        .where("n > 1 and other is not null").select((F.col("centre") + F.lit(0)).alias("centre"), "other")
    return centres.join(anchors, "centre").where("fp <> other").select(F.col("fp").alias("node"), "other").distinct()


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (node, other) whose components are those of all pairs of the distinct
    fingerprints ``fp`` within ``max_distance`` bits."""
    masks = F.array(*map(F.lit, segment_masks(max_distance)))
    variants = prints.select("fp", F.posexplode(masks).alias("bit", "mask")) \
        .select("fp", "bit", F.col("fp").bitwiseAND(F.col("mask").cast("bigint")).alias("rest"))
    shared = saved(variants.groupBy("bit", "rest").agg(F.count("*").alias("n"), F.min("fp").alias("node"),
                                                       F.max("fp").alias("other")).where("n > 1"), "variants")
    # Written apart, this part's true size tells Spark how to join it.
    crowds = saved(shared.where("n > 2").select("bit", "rest", "n"), "crowds")
    members = saved(variants.join(crowds, ["bit", "rest"]), "members")
    small = members.where(F.col("n") <= PAIRED_GROUP)
    pairs = small.select("bit", "rest", F.col("fp").alias("node")) \
        .join(small.select("bit", "rest", F.col("fp").alias("other")), ["bit", "rest"]).where("node > other")
    crowded = members.where(F.col("n") > PAIRED_GROUP).select("fp").distinct()
    return shared.where("n = 2").select("node", "other").unionByName(pairs.select("node", "other")) \
        .where(_close("node", "other", max_distance)).unionByName(_links_by_centre(crowded, max_distance))


def _with_group(prints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the least fingerprint of its group, to distinct fingerprints ``fp``."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3 bits")
    parts = max(prints.sparkSession.sparkContext.defaultParallelism, prints.count() // PRINTS_PER_TASK)
    roots = connected_components(fingerprint_links(prints.select("fp").repartition(parts), max_distance))
    return prints.join(roots, prints["fp"] == roots["node"], "left").drop("node").withColumn("group", F.coalesce("root", "fp")).drop("root")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (signed 64 bits),
    ``group`` (the least fingerprint of its group) and ``component_id`` (the
    least id of its group).  Null, empty and word-less texts have fingerprint 0
    and are linked like any other.  Repeated rows each keep their row.  A null id
    takes part but is never a component's id, unless the group has no other.
    An empty table gives an empty result.
    """
    hashed = saved(docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fp")),
                   "fingerprints")
    prints = hashed.groupBy("fp").agg(F.min("id").alias("first_id"))
    grouped = saved(_with_group(prints, max_distance), "groups")
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = saved(grouped.join(firsts.withColumn("group", F.col("group") + F.lit(0)), "group"), "labels")
    return hashed.join(labels, "fp").select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "group", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the
    one with the least id.  All columns stay as they are.

    Rows are numbered as they are written with their fingerprints, so groups are
    found from narrow columns, and a row is chosen even among equal ones.  The chosen
    rows are marked by one bit each: that list stays small enough to be sent to the
    texts, which then don't move."""
    marked = saved(docs.withColumns({"__print": fingerprint_column(F.col(text_column), shingle_words),
                                     "__row": F.monotonically_increasing_id()}), "marked")
    first = F.struct(F.col(id_column).isNull().alias("nameless"), F.col(id_column).alias("id"), F.col("__row").alias("row"))
    prints = marked.groupBy(F.col("__print").alias("fp")).agg(F.min(first).alias("first"))
    chosen = _with_group(prints, max_distance).groupBy("group").agg(F.min("first").alias("first")).select("first.row")
    # Written apart, the list's true size tells Spark whether texts have to move to be joined with it.
    kept = saved(chosen.groupBy(F.bitmap_bucket_number("row").alias("__bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("__bits")), "kept")
    place = F.bitmap_bit_position("__row")
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return marked.withColumn("__bucket", F.bitmap_bucket_number("__row")).join(kept, "__bucket") \
        .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)
