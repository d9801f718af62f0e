"""Exact Jaccard similarity join of texts' word shingles, in the Jaccard metric space.

Whole texts make poor pivots: nearly all pairs of texts are at distance 1. So
the first pivots are single shingles, rarest first, and a text falls into the
region of its rarest one. A text within the allowed distance may have lost a
quarter of its shingles, so each text is also copied into the regions of the
next ones, as many as that distance can remove. Similar texts then share a
region. Inside a region the pivots are texts: all others are compared with
them, what they link is one component and needs no further comparison, and the
rest goes on to the next pivots until nothing is left to compare. First, each
text meets only the pivot of its most crowded region. Pivots are the texts that,
for their size, share their regions with the most others, such as the original of many edited
copies, so one comparison each links most of a large group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradelens.llm.components import connected_components
from tradelens.llm.shingles import shingle_sets
from tradelens.llm.texts import RoundTables, map_texts, read_documents, slices, stored

PERCENT = 75
# Shingles are counted in so many classes of hashes, to put frequent ones last. Classes are summed in blocks.
CLASS_BITS = 22
BLOCK_BITS = 16
CLASS_SHIFT = np.uint64(64 - CLASS_BITS)
BUCKETS = 1 << 22
# Names a row for looking up its text; unlike doc_id never null.
ROW = "_row"


def _node(shingles: np.ndarray) -> int:
    """Identity of a set of shingles, as a signed 64-bit number."""
    return (xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63) if len(shingles) else 0


def _sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each part by their low bits, up to 255; there are four to eight shingles a part."""
    parts = 1 << max(4, (len(shingles) // 4).bit_length() - 1)
    return np.minimum(np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts), 255).astype(np.uint8).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of how many shingles only one of two sets has; the finer sketch is folded to the other's parts."""
    parts = min(len(a), len(b))
    counts = [np.frombuffer(x, np.uint8).reshape(-1, parts).sum(axis=0, dtype=np.int64) for x in (a, b)]
    return int(np.abs(counts[0] - counts[1]).sum())


def _near_by_sketch(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets can be similar.

    The numbers of shingles in the parts differ in sum by no more than the sets
    themselves do, and that is limited for similar sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):  # sketches of long texts take kilobytes
                batch = whole.slice(first, 1000)
                n, *sketches = (batch.column(i).to_pylist() for i in (2, 3, 4))
                near = [(100 + PERCENT) * _least_difference(a, b) <= (100 - PERCENT) * size for size, a, b in zip(n, *sketches)]
                yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "n", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long")


def _summed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up packed counts of the same block, and gives each class its frequency's rank: 8 steps for each doubling."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
            own = sums.setdefault(block, np.zeros(1 << BLOCK_BITS, np.int64))
            own += np.frombuffer(zlib.decompress(counts), np.uint8)
    ranks = [zlib.compress(np.minimum(8 * np.log2(x + 1), 255).astype(np.uint8).tobytes(), 1) for x in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], names=["block", "counts"])


def shingle_nodes(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Each row's doc_id, ROW, n_shingles, node (equal sets share one) and sketch, and the rank of each class of shingles by frequency.

    A task counts a class up to 255 times; classes beyond that are frequent anyway.
    """
    names = ["doc_id", ROW, "n_shingles", "node", "sketch", "block", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CLASS_BITS, np.uint32)
        for batch in batches:
            sizes, nodes, sketches, texts = [], [], [], batch.column(2).to_pylist()
            for start, end in slices(texts):
                sets = shingle_sets(texts[start:end])
                classes, times = np.unique(np.concatenate(sets) >> CLASS_SHIFT, return_counts=True)
                counts[classes.astype(np.int64)] += times.astype(np.uint32)
                sizes += map(len, sets)
                nodes += map(_node, sets)
                sketches += map(_sketch, sets)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(sketches, pa.binary()), pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names=names)
        blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, 1 << BLOCK_BITS)
        seen = np.flatnonzero(blocks.any(axis=1))
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(seen), pa.binary()), pa.array(seen.astype(np.int32)),
                                          pa.array([zlib.compress(blocks[i].tobytes(), 1) for i in seen], pa.binary())], names=names)

    rows = stored(documents.select(F.col("doc_id").cast("long"), ROW, "text")
                  .mapInArrow(run, f"doc_id long, {ROW} long, n_shingles long, node long, sketch binary, block int, counts binary"), "nodes")
    ranks = np.zeros((1 << CLASS_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    # One row for each block, whatever the number of texts.
    for block, packed in (rows.where("block IS NOT NULL").select("block", "counts").repartition("block")
                          .mapInArrow(_summed_blocks, "block int, counts binary").collect()):
        ranks[block] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return rows.where("block IS NULL").drop("block", "counts"), ranks.ravel()


def rarest_first(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The shingles renamed by the same rule everywhere, so that their order is by frequency; the rank takes the place of 8 bits."""
    return np.sort(ranks[(shingles >> CLASS_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(56) | shingles & np.uint64(2 ** 56 - 1))


def _prefixes(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """(node, n, shingles): each set's size and as many of its rarest shingles as decide its regions.

    A task gives each set once, so copies of one text do not crowd its regions.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)  # one byte per class

    def make():
        passed: set[int] = set()

        def prefixes(texts: list) -> dict:
            sets = {node: s for s in shingle_sets(texts) if (node := _node(s)) not in passed}
            passed.update(sets)
            first = [rarest_first(s, shared.value)[:len(s) - -(-PERCENT * len(s) // 100) + 1 if len(s) else 0] for s in sets.values()]
            return {"node": np.array(list(sets), np.int64), "n": np.array([len(s) for s in sets.values()], np.int64), "shingles": _lists(first)}
        return prefixes

    return map_texts(documents, make, "node long, n long, shingles array<long>", ())


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))


def _sets_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """(node, shingles) of the documents whose ROW is among the chosen, once for each.

    A bitmap of fixed size passes over most of the others before anything is
    shuffled; the join then settles it.
    """
    bucket = F.pmod(F.xxhash64(ROW), F.lit(BUCKETS))
    wanted = np.zeros((BUCKETS >> 15, 1 << 12), np.uint8)
    # Built-in bitmaps hold 32,768 numbers each and count from 1.
    for part, bits in (chosen.groupBy(F.bitmap_bucket_number(bucket + 1).alias("part"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bucket + 1))).collect()):
        wanted[part - 1] = np.frombuffer(bits, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, passed = np.unpackbits(shared.value, bitorder="little").astype(bool), set()
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            rows = batch.column(0).to_pylist()
            batch = batch.filter(pa.array([not (row in passed or passed.add(row)) for row in rows], pa.bool_()))
            texts = batch.column(1).to_pylist()
            for start, end in slices(texts):
                sets = shingle_sets(texts[start:end])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array([_node(s) for s in sets], pa.int64()),
                                                  _lists(sets)], names=[ROW, "node", "shingles"])

    sets = documents.select(ROW, "text", bucket.alias("bucket")).mapInArrow(run, f"{ROW} long, node long, shingles array<long>")
    return sets.join(chosen, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def similar_links(documents: DataFrame, nodes: DataFrame, ranks: np.ndarray, pivots: int = 1, growth: int = 16) -> DataFrame:
    """(node, root) of all texts with a link between different sets of shingles."""
    spark = documents.sparkSession
    tables = RoundTables(spark)
    order = Window.partitionBy("region").orderBy(F.desc("crowd"), "node")
    by_size = Window.partitionBy("region").orderBy("n", "node")
    placed = (_prefixes(documents, ranks).select("node", "n", F.posexplode("shingles").alias("place", "region"))
              .withColumn("same", F.lag("node").over(by_size)).where("same IS NULL OR same <> node"))
    # Similar sets have similar sizes, so a set needs a comparison only if the next smaller or larger one is near in size.
    members = (placed.withColumns({"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size)})
               .where(f"100 * before >= {PERCENT} * n OR 100 * n >= {PERCENT} * after").select("region", "node", "n", "place", F.col("node").alias("root")))
    firsts = nodes.groupBy("node").agg(F.min(ROW).alias(ROW), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))

    def linked(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
        """The roots after comparing the pairs (a, b)."""
        of = [firsts.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
        pairs = tables.stored(_near_by_sketch(pairs.join(of[0], "a").join(of[1], "b").withColumn("n", F.col("n_a") + F.col("n_b"))), "pairs")
        if roots is not None and pairs.isEmpty():
            return roots
        named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        chosen = tables.stored(firsts.join(named, "node", "left_semi").select(ROW), "chosen")
        sets = tables.stored(_sets_of(documents, chosen), "sets")
        left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
        shared = F.size(F.array_intersect("of_a", "of_b"))
        found = (pairs.join(left, "a").join(right, "b")
                 .where(100 * shared >= PERCENT * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))
        return connected_components(found if roots is None else roots.toDF("a", "b").union(found), tables)

    def unsettled(left: DataFrame, roots: DataFrame) -> DataFrame:
        """The members with their new roots. Where all are in one component, nothing is left to compare."""
        left = (left.select("region", "node", "n", "place", "crowd").join(roots, "node", "left")
                .select("region", "node", "n", "place", "crowd", F.coalesce("root", "node").alias("root")))
        mixed = left.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
        return left.join(mixed.select("region"), "region", "left_semi")

    near = 100 * F.least("n", "n_b") >= PERCENT * F.greatest("n", "n_b")
    # Where a region's shingle is the rarest that two sets share, they share at most those from its place on. A similar
    # pair passes this test in that region, so it may be left out of all regions where it fails.
    enough = (100 + PERCENT) * F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) >= PERCENT * (F.col("n") + F.col("n_b"))
    pair = [F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")]
    members = tables.stored(members.withColumn("size", F.count("*").over(Window.partitionBy("region"))), "members")
    members = tables.stored(members.join(members.groupBy("node").agg((F.sum("size") / F.max("n")).alias("crowd")), "node"), "members")
    centres = members.groupBy("region").agg(F.max(F.struct("crowd", "node", "n")).alias("pivot"))
    crowded = members.groupBy("node", "n").agg(F.max(F.struct("size", "region")).alias("most")).select("node", "n", F.col("most.region").alias("region"))
    crowded = crowded.join(centres, "region").select("node", "n", F.col("pivot.node").alias("node_b"), F.col("pivot.n").alias("n_b"))
    roots = linked(crowded.where("node <> node_b").where(near).select(*pair).distinct(), None)
    members = unsettled(members, roots)
    while not (members := tables.stored(members.withColumn("nth", F.row_number().over(order)), "members")).isEmpty():
        centre = members.where(F.col("nth") <= pivots).select("region", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "place", "root")))
        roots = linked(members.join(centre, "region").where("root <> root_b").where(near & enough).select(*pair).distinct(), roots)
        members = unsettled(members.where(F.col("nth") > pivots), roots)
        pivots *= growth
    return roots


def _rooted(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all rows, and those with words with the root of their component."""
    nodes, ranks = shingle_nodes(documents)
    filled = nodes.where("n_shingles > 0")
    roots = similar_links(documents, filled, ranks)
    return nodes, filled.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def jaccard_components(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two texts are linked if they share at least 75 % of all their distinct
    five-word shingles; ``component_id`` is the smallest doc_id that links
    reach. Texts without words are linked with nothing. Rows with equal texts
    are linked; a null text is empty. Other columns are ignored.
    """
    nodes, rooted = _rooted(documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias(ROW)))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rooted.join(smallest, "root").select("doc_id", "n_shingles", "component_id")
            .union(nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def one_of_each_component(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with exactly one row of each component: one with the smallest doc_id.

    Rows are told apart by a number of their own, so doc_ids may repeat or be
    null; null counts as the largest. Texts without words all stay.
    """
    rows = stored(documents.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    _, rooted = _rooted(rows)
    first = (rooted.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"), F.count("*").alias("rows"))
             .where("rows > 1").select("root", F.col(f"first.{ROW}").alias("kept")))
    later = rooted.join(first, "root").where(F.col(ROW) != F.col("kept")).select(ROW)
    return rows.join(later, ROW, "left_anti").drop(ROW)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's component of similar documents."""
    return jaccard_components(read_documents(spark, sf_dir))
