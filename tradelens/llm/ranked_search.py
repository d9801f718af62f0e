"""Ranked search for the best documents of many queries, with blocks of similar documents.

Every task indexes its own documents, a segment at a time, so postings are
never shuffled. In a segment each term's posting list is cut into blocks of
similar documents. A block keeps the largest contribution of each term, and
these sum to a bound that no document of the block exceeds. A block is skipped
only if its bound is below the score that a query's results already reach, so
the results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.decontamination import item_blocks
from tradelens.llm.texts import read_documents, stored

# Terms are runs of digits, ASCII letters (in lower case) and all bytes of other characters.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# A segment's table of contributions, documents by terms, has at most so many cells.
CELLS = 4_000_000
BLOCK = 16


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


class Queries:
    """The terms of a bounded number of items, ranked from the rarest to the most frequent.

    ``held`` counts the documents that hold each of ``terms``, by its place there.
    """

    def __init__(self, items: list[tuple], terms: list[bytes], held: dict[int, int], documents: int):
        weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
        ranked = sorted(held, key=lambda t: (-weights[t], t))
        self.weights = np.array([weights[t] for t in ranked], np.int64)
        self.rank = np.zeros(len(terms), np.int64)
        self.rank[ranked] = np.arange(len(ranked))
        number = {terms[t]: i for i, t in enumerate(ranked)}
        self.ids = [item_id for item_id, _ in items]
        self.terms = [np.array(sorted({number[t] for t in terms_of(text.encode()) if t in number}), np.int64) for _, text in items]
        # For each term, itself and the later ones that some item holds with it.
        beside: list[set] = [set() for _ in ranked]
        for own in self.terms:
            for place, term in enumerate(own.tolist()):
                beside[term].update(own[place:].tolist())
        self.beside = [np.array(sorted(x), np.int64) for x in beside]


class Blocks:
    """One term's posting list as blocks of similar documents, each with the largest contribution of every term beside it."""

    def __init__(self, table: np.ndarray, term: int, beside: np.ndarray):
        documents = np.flatnonzero(table[:, term])
        rows = table[np.ix_(documents, beside)]
        # Each document joins the most similar of a few evenly picked ones.
        shape = rows.astype(np.float32)
        shape /= np.linalg.norm(shape, axis=1, keepdims=True)
        centre = np.argmax(shape @ shape[::BLOCK].T, axis=1)
        order = np.argsort(centre, kind="stable")
        starts = np.flatnonzero(np.diff(centre[order], prepend=-1))
        self.parts = np.split(documents[order], starts[1:])
        self.largest = np.maximum.reduceat(rows[order], starts)
        self.beside = beside

    def within(self, terms: np.ndarray, least: int) -> list[np.ndarray]:
        """The blocks whose documents could score ``least`` on these terms, best bounds first."""
        bounds = self.largest[:, np.searchsorted(self.beside, terms)].sum(axis=1)
        return [self.parts[i] for i in np.argsort(-bounds, kind="stable") if bounds[i] >= least]


class Segment:
    """Some documents' contributions to the scores, and the blocks of the terms that a search needed."""

    def __init__(self, doc_ids: list, table: np.ndarray, queries: Queries):
        self.doc_ids, self.table, self.queries = doc_ids, table, queries
        self.blocks: dict[int, Blocks] = {}

    @cached_property
    def largest(self) -> np.ndarray:
        return self.table.max(axis=0)

    def search(self, terms: np.ndarray, best: list[tuple], top: int) -> list[tuple]:
        """The ``top`` highest of ``best`` and of this segment's documents, as (-score, whether doc_id is null, doc_id)."""
        terms = terms[self.largest[terms] > 0]
        # What documents without the terms before can still score.
        rest = np.cumsum(self.largest[terms][::-1])[::-1]
        seen = np.zeros(len(self.doc_ids), bool)
        for place, term in enumerate(terms.tolist()):
            least = -best[-1][0] if len(best) == top else 1
            if rest[place] < least:
                break
            if term not in self.blocks:
                self.blocks[term] = Blocks(self.table, term, self.queries.beside[term])
            for block in self.blocks[term].within(terms[place:], least):
                new = block[~seen[block]]
                seen[new] = True
                scores = self.table[np.ix_(new, terms)].sum(axis=1)
                reached = np.flatnonzero(scores >= least)
                if len(reached):
                    best = sorted([*best, *((-int(scores[i]), self.doc_ids[new[i]] is None, self.doc_ids[new[i]] or 0) for i in reached)])[:top]
                    least = -best[-1][0] if len(best) == top else 1
        return best


def _term_counts(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """For each document with a term: doc_id, its number of terms with repeats, and the numbers and counts of the given ones."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)  # the terms of a bounded number of items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(shared.value)}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms_of(text.as_py())
                if found:
                    known, counts = np.unique(np.fromiter((number[t] for t in found if t in number), np.int32), return_counts=True)
                    rows.append((doc_id, len(found), known, counts))
            ids, sizes, known, counts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(known, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "size", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, size long, terms array<int>, counts array<long>")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 10, block_items: int = 500) -> DataFrame:
    """(item_id, rank, doc_id, score) of each item's ``top`` documents with a score above 0.

    A document scores for each distinct term of an item: more for rare terms and
    repeats, less in long documents; a document's whole text counts. Equal scores
    rank by doc_id, null last. Null and empty texts and items match nothing. Rows
    with the same item_id are one item with all their terms; repeated documents
    each count and rank. All documents are read once for each block of items.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_type}, doc_id long, score long"
    # Rows of one item stay together when the items are dealt into blocks.
    whole = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))

    def search_for(block: list[tuple]) -> DataFrame:
        terms = list({t: None for _, text in block for t in terms_of(text.encode())})
        counted = stored(_term_counts(documents, terms), "term-counts")
        total, length = counted.agg(F.count("*"), F.sum("size")).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        queries = documents.sparkSession.sparkContext.broadcast(Queries(block, terms, held, total))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted: Queries = queries.value
            best: list[list[tuple]] = [[] for _ in wanted.ids]
            rows_each = max(1, CELLS // max(1, len(wanted.weights)))
            for batch in batches:
                for first in range(0, batch.num_rows, rows_each):
                    rows = batch.slice(first, rows_each)
                    table = _contributions(rows, wanted, total, length)
                    segment = Segment(rows.column(0).to_pylist(), table, wanted)
                    best = [segment.search(terms, found, top) for terms, found in zip(wanted.terms, best)]
            found = [(item_id, None if unnamed else doc_id, -score) for item_id, rows in zip(wanted.ids, best) for score, unnamed, doc_id in rows]
            ids, doc_ids, scores = zip(*found) if found else ((), (), ())
            kind = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                                             names=["item_id", "doc_id", "score"])

        return counted.mapInArrow(run, schema)

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = reduce(DataFrame.union, (search_for(block.value) for block in item_blocks(whole, block_items)))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _contributions(rows: pa.RecordBatch, queries: Queries, documents: int, length: int) -> np.ndarray:
    """What each term adds to each document's score, in exact integers."""
    sizes, terms, counts = (rows.column(i) for i in (1, 2, 3))
    damped = np.array([10 + 90 * n * documents // length for n in sizes.to_pylist()], np.int64)
    owner = np.repeat(np.arange(rows.num_rows), np.diff(terms.offsets.to_numpy()))
    known, times = queries.rank[terms.flatten().to_numpy()], counts.flatten().to_numpy()
    table = np.zeros((rows.num_rows, len(queries.weights)), np.int64)
    table[owner, known] = queries.weights[known] * (1_000_000_000 * times // (1000 * times + 8 * damped[owner]))
    return table


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best documents of every benchmark item."""
    return search_documents(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"))
