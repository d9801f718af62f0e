"""Benchmark decontamination: find passages of benchmark items in documents.

Every window of a document that is as long as an item, or the whole document if
it is shorter, gets a SimHash fingerprint. An index of fingerprint blocks finds all items within a Hamming
radius, and the exact similarity of the shingles, each weighted by how often it
occurs, decides.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.shingles import WORDS, hash_runs, hash_words
from tradelens.llm.texts import filter_texts, read_documents, slices

PERCENT = 75
# Fingerprints of texts at that similarity differ in about 11 of 64 bits, with a deviation of 3.
RADIUS = 25
BITS = 64
SIGNS = string.punctuation.encode()


def word_values(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's words as hashes, without case and signs; words of signs only are left out."""
    values, starts = hash_words([(t or "").lower().encode("utf-8", "surrogatepass").translate(None, SIGNS) for t in texts])
    return np.split(values, starts[1:-1])


def simhash(shingles: np.ndarray) -> int:
    """64 bits, each the majority of the shingles' hashes at that place."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).tobytes(), "big")


class HammingIndex:
    """Finds every stored fingerprint within RADIUS bits.

    Fingerprints are cut into RADIUS // 2 + 1 blocks. Two within the radius
    differ by at most one bit in some block, and each is stored under all block
    values at most one bit away.
    """

    def __init__(self) -> None:
        edges = np.linspace(0, BITS, RADIUS // 2 + 2).astype(int).tolist()
        self.blocks = [(low, high - low) for low, high in zip(edges, edges[1:])]
        self.tables: list[dict[int, set[int]]] = [defaultdict(set) for _ in self.blocks]
        self.prints: list[int] = []

    def add(self, fingerprint: int) -> None:
        for (low, width), table in zip(self.blocks, self.tables):
            value = fingerprint >> low & (1 << width) - 1
            for near in (value, *(value ^ 1 << bit for bit in range(width))):
                table[near].add(len(self.prints))
        self.prints.append(fingerprint)

    def within(self, fingerprint: int) -> list[int]:
        near = set().union(*(table.get(fingerprint >> low & (1 << width) - 1, ())
                             for (low, width), table in zip(self.blocks, self.tables)))
        return sorted(i for i in near if (self.prints[i] ^ fingerprint).bit_count() <= RADIUS)


class Items:
    """Benchmark items by their number of words, each length with an index of its own."""

    def __init__(self, items: list[tuple]):
        self.by_length: dict[int, tuple[HammingIndex, list]] = defaultdict(lambda: (HammingIndex(), []))
        shingles = [np.zeros(0, np.uint64)]
        for (item_id, _), values in zip(items, word_values([text for _, text in items])):
            if len(values):
                shingles.append(hash_runs(values, min(WORDS, len(values))))
                index, known = self.by_length[len(values)]
                index.add(simhash(shingles[-1]))
                known.append((item_id, Counter(shingles[-1].tolist())))
        self.shingles = np.unique(np.concatenate(shingles))

    def _known(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), bool)
        return self.shingles[np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)] == shingles

    def search(self, values: np.ndarray) -> dict:
        """For each item found: its best similarity and the place of that window's first word."""
        best: dict = {}
        shingles = hash_runs(values, min(WORDS, max(1, len(values))))
        shared = np.concatenate([[0], np.cumsum(self._known(shingles))])
        if not shared[-1]:
            return best
        for length, (index, known) in self.by_length.items():
            size = max(1, length - WORDS + 1)
            # A text shorter than the item is one window.
            own = min(size, len(shingles))
            if 100 * own < PERCENT * size or length < WORDS and length != len(values):
                continue
            # A window and an item this similar share at least so many shingles.
            least = PERCENT * (own + size) / (100 + PERCENT)
            for start in np.flatnonzero(shared[own:] - shared[:-own] >= least - 1e-9).tolist():
                window = shingles[start:start + own]
                for item_id, weights in (known[i] for i in index.within(simhash(window))):
                    both = (Counter(window.tolist()) & weights).total()
                    similarity = both / (own + size - both)
                    if 100 * both >= PERCENT * (own + size - both) and similarity > best.get(item_id, (0,))[0]:
                        best[item_id] = similarity, start
        return best


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every item that a document holds a passage of.

    A passage is a window of as many words as the item, or the whole of a shorter
    text, whose five-word shingles have a weighted similarity of at least 75 %
    with the item's. Case, signs and
    words of signs only do not count; ``first_word`` counts the other words from 0.
    An item of fewer than five words is found only where it is the whole text.
    Null and empty texts and items match nothing; repeated items and documents
    give a row each time. All documents are read once for each block of items.
    """
    item_type = pa.string() if benchmark.schema["item_id"].dataType.typeName() == "string" else pa.int64()
    fields = ", ".join(f"{name} {frame.schema[name].dataType.simpleString()}"
                       for frame, name in ((documents, "doc_id"), (benchmark, "item_id")))

    def search_for(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value)
            for batch in batches:
                texts = batch.column(1).to_pylist()
                rows = [(start + i, item, *found) for start, end in slices(texts)
                        for i, values in enumerate(word_values(texts[start:end])) for item, found in items.search(values).items()]
                at, item_ids, similarity, first = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(item_ids, item_type),
                     pa.array(similarity, pa.float64()), pa.array(first, pa.int64())],
                    names=["doc_id", "item_id", "similarity", "first_word"])

        return documents.select("doc_id", "text").mapInArrow(run, f"{fields}, similarity double, first_word long")

    return reduce(DataFrame.union, map(search_for, item_blocks(benchmark, block_items)))


def item_blocks(benchmark: DataFrame, block_items: int) -> Iterator[Broadcast]:
    """The items in broadcast blocks of bounded size; one empty block if there are none."""
    rows = (tuple(r) for r in benchmark.select("item_id", "text").toLocalIterator())
    context = benchmark.sparkSession.sparkContext
    yield context.broadcast(list(islice(rows, block_items)))
    while block := list(islice(rows, block_items)):
        yield context.broadcast(block)


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, block_items: int = 20_000) -> DataFrame:
    """The documents, all columns, that hold no passage of the benchmark."""
    def without(frame: DataFrame, shared: Broadcast) -> DataFrame:
        def make():
            items = Items(shared.value)
            return lambda texts: [not items.search(values) for values in word_values(texts)]
        return filter_texts(frame, make)

    return reduce(without, item_blocks(benchmark, block_items), documents)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_benchmark_passages(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "benchmark"))
