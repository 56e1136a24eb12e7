"""Connected components of a link table, by union inside partitions and alternating star contractions between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import saved
from gridloom.llm.words import prepare

#: Links that a task unites at once.  If no more are left in all, one task finishes the work.
LINKS_AT_ONCE = 1_000_000


def united(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that the links name, in order, and the smallest node it reaches."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])  # larger roots hang below smaller ones
        while (up := root[root])[root != up].size:
            root = up
    return nodes, nodes[root]


def _unite(most: int, roots: bool):
    """Links to stars around the smallest nodes, ``most`` links at a time; with ``roots``, every root is linked to itself too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars(held: list) -> pa.RecordBatch:
            node, root = united(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
            kept = slice(None) if roots else node != root
            return pa.record_batch([pa.array(node[kept]), pa.array(root[kept])], names=["a", "b"])

        held, n = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            n += batch.num_rows
            if n >= most and not roots:
                yield stars(held)
                held, n = [], 0
        if held:
            yield stars(held)

    return run


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _round(links: DataFrame) -> DataFrame:
    """Every node linked to the smallest neighbour of its neighbours.

    Neighbours are never gathered, only their minimum is, so a node with very many links costs no memory.
    """
    spread = lambda e: e.where("a != b").distinct()
    # Larger neighbours of a node move to the smallest node around it.
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = spread(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
    # A node and its smaller neighbours move to the smallest of them.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return spread(large.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*"))


def components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(node, root) of every node that the links (a, b) name; root is the smallest node it reaches.

    Nodes are whole numbers.  Every partition first turns its links into stars,
    so that no more than a link per node is left of it.  While more than
    ``at_once`` links remain, rounds over the whole cluster follow.
    """
    prepare(links.sparkSession)
    kind = "a bigint, b bigint"
    links = saved(links.where("a != b").select("a", "b").mapInArrow(_unite(at_once, False), kind))
    before = _state(links)
    while before[0] > at_once:
        links = saved(_round(links))
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = after
    return links.coalesce(1).mapInArrow(_unite(at_once, True), kind).toDF("node", "root")
