"""Connected components of links between long ids, by repeated stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.texts import RoundTables

# A task links so many nodes in memory before it passes on what it knows.
NODES = 1_000_000


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer links (a, b) that connect the same nodes: each node with the smallest one that its task knows."""
    up: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := up.setdefault(node, node)) != node:
            up[node] = node = up[above]
        return node

    def links() -> pa.RecordBatch:
        pairs = [(node, top(node)) for node in list(up)]
        a, b = zip(*(p for p in pairs if p[0] != p[1])) if any(x != y for x, y in pairs) else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((top(a), top(b)))
            up[high] = low
        if len(up) > NODES:
            yield links()
            up.clear()
    yield links()


def _digest(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame, tables: RoundTables, at_once: int = NODES // 2) -> DataFrame:
    """(node, root) for every node of the links (a, b), root being the smallest node it is connected with.

    The result reads the last table named "links"; the next call with the same
    ``tables`` replaces it.

    Each task first reduces its own links to stars. If at most ``at_once`` links
    are left, one task joins them all in memory. Otherwise two steps alternate
    until nothing changes: link each node's larger neighbours, then its smaller
    ones, to the smallest node it knows. Every step aggregates before it joins,
    so a node with many links is no one task's burden.
    """
    edges = tables.stored(links.select("a", "b").hint("rebalance").mapInArrow(_stars, "a long, b long"), "links")
    few = edges.count() <= at_once
    if few:
        edges = tables.stored(edges.coalesce(1).mapInArrow(_stars, "a long, b long"), "links")
    before = None if few else _digest(edges)
    while not few:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smallest, "a")
        edges = tables.stored(joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                           .alias("e")).select("e.*").where("a <> b").distinct(), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
