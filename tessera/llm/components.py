"""Connected components of a link table, by contraction within tasks and between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved

# Links that one task contracts together.
LINKS_PER_TASK = 500_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by one from each node to the least node it reaches here."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        top = node
        while (above := root.get(top, top)) != top:
            top = above
        while node != top:
            root[node], node = top, root.get(node, node)
        return top

    for batch in batches:
        for a, b in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    nodes = [node for node in root if find(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([find(n) for n in nodes], pa.int64())],
                                     names=["node", "other"])


def _nearest_root(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) ``root``: the least of the node and its neighbours.

    The least neighbour is found by a map-side combined aggregate.  It is joined
    back on a computed key, which gives that side an exchange of its own: then
    adaptive execution can split a node with very many neighbours.
    """
    least = links.groupBy("node").agg(F.min("other").alias("root")) \
        .select((F.col("node") + F.lit(0)).alias("node"), F.least("node", "root").alias("root"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _nearest_root(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them."""
    rooted = _nearest_root(links)
    return rooted.select(F.col("other").alias("node"), F.col("root").alias("other")) \
        .unionByName(rooted.select("node", F.col("root").alias("other"))).where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (two bigint columns ``node``, ``other``).

    Returns ``node`` and ``root``, the least node of its component, for every
    node that has a link to another; both orders of a link and repeated links
    are the same link.  Every round contracts the links within each task, then
    joins tasks' results by alternating stars, until the links stop changing.
    Links that fit one task need no such join.  An empty table gives an empty result.
    """
    current = saved(links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                        F.least("node", "other").alias("other")).distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        tasks = state[0] // LINKS_PER_TASK + 1
        current = saved(current.coalesce(tasks).mapInArrow(_contract, "node bigint, other bigint"), "links")
        if tasks == 1:
            break
        current = saved(_small_star(_large_star(current)), "links")
    return current.select("node", F.col("other").alias("root")) \
        .unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
