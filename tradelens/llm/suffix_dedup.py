"""Removal of repeated passages with suffix arrays.

A byte is removed if a passage of LENGTH bytes that covers it also starts
earlier in the corpus. Sorting all suffixes of a corpus in one place does not
scale, so passages are first dealt to shards: each holds an anchor, the
GRAM-byte string with the smallest hash in it, and equal passages have equal
anchors. Only anchors that occur twice matter, and of places with equal
surroundings only the first. Every shard sorts the suffixes of what is left,
and a group of passages too large for one suffix array is cut into several,
merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tradelens.llm.texts import checkpointed, map_texts, read_documents

LENGTH = 100
GRAM = 20
# Anchors are chosen among so many neighbouring starts.
CHOICES = LENGTH - GRAM + 1
FACTOR = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
# Bytes of passages sorted in one suffix array.
ARRAY_BYTES = 3_000_000
# Stands for a null doc_id.
NO_ID = -2 ** 63


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts that share an anchor: first start, last start and the anchor's hash."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        # Joins each string with the one that ends it at the new length; they may overlap.
        step = min(size, GRAM - size)
        grams = grams[:-step] * np.uint64(pow(FACTOR, size, 2 ** 64)) + grams[step:]
        size += step
    grams = (grams ^ (grams >> np.uint64(31))) * MIX
    grams ^= grams >> np.uint64(29)
    least = _slide(grams, CHOICES, np.minimum)
    edge = np.zeros(CHOICES - 1, np.uint64)
    places = np.flatnonzero(grams == _slide(np.concatenate([edge, least, edge]), CHOICES, np.maximum))
    hashes = grams[places]
    # A passage's anchor is the first place from its start on that has the least hash.
    which = np.searchsorted(places, np.arange(len(least)))
    wrong = np.flatnonzero(hashes[which] != least)
    while len(wrong):
        which[wrong] += 1
        wrong = wrong[hashes[which[wrong]] != least[wrong]]
    low = np.flatnonzero(np.concatenate([[True], which[1:] != which[:-1]]))
    return low, np.append(low[1:], len(least)) - 1, hashes[which[low]]


def passage_classes(data: np.ndarray) -> np.ndarray:
    """For each start, a number that equal LENGTH-byte strings share, by refining a suffix array.

    Starts with the first eight bytes' order. Each step doubles the sorted
    length by the ranks found so far, and only re-sorts suffixes that still tie.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.ndarray((n,), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    rank = np.zeros(n + LENGTH, np.int64)
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(first, n))
    rank[order] = np.repeat(first, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    depth = 8
    while depth < LENGTH and len(tied):
        step = min(depth, LENGTH - depth)
        key = rank[tied] * (n + 1) + rank[tied + step]
        sort = np.argsort(key, kind="stable")
        tied, key = tied[sort], key[sort]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(first, len(key)))
        # A suffix's new rank is its group's old rank plus the smaller suffixes of that group.
        old = rank[tied]
        start_of_old = np.searchsorted(old, old[first])
        rank[tied] = np.repeat(old[first] + first - start_of_old, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth += step
    return rank[:n]


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """(anchor, around, doc_id, low, high): every text's runs of starts, with a hash of the bytes their passages cover.

    Of equal surroundings in one batch only the first can be the first of all.
    The others have a null ``around`` and a number of their own for an anchor,
    so that a very common line is not gathered in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                low, high, hashes = anchors(np.frombuffer(data, np.uint8))
                around = [xxh3_64_intdigest(data[a:b]) for a, b in zip(low.tolist(), (high + LENGTH).tolist())]
                parts.append((hashes.view(np.int64), np.array(around, np.uint64).view(np.int64), np.full(len(low), doc_id), low, high))
            if not parts:
                continue
            anchor, around, doc, low, high = map(np.concatenate, zip(*parts))
            order = np.lexsort((low, doc, around, anchor))
            anchor, around, doc, low, high = (c[order] for c in (anchor, around, doc, low, high))
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])])
            head = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = (doc != doc[head]) | (low != low[head])
            anchor = np.where(later, anchor ^ (doc * 1_000_003 + low) * 0x9E3779B97F4A7C1, anchor)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(around, mask=later), *map(pa.array, (doc, low, high))],
                                             names=["anchor", "around", "doc_id", "low", "high"])

    return texts.select("doc_id", "text").mapInArrow(run, "anchor long, around long, doc_id long, low long, high long")


def _surroundings(texts: DataFrame) -> DataFrame:
    """(anchor, doc_id, start, passages): the bytes that the passages of each listed run cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, runs in zip(*(batch.column(i) for i in range(3))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                runs = runs.values
                anchor, low, high = (runs.field(i) for i in range(3))
                passages = [data[a:b + LENGTH] for a, b in zip(low.to_pylist(), high.to_pylist())]
                yield pa.RecordBatch.from_arrays([anchor, pa.repeat(doc_id, len(low)), low, pa.array(passages, pa.binary())],
                                                 names=["anchor", "doc_id", "start", "passages"])

    return texts.select("doc_id", "text", "runs").mapInArrow(run, "anchor long, doc_id long, start long, passages binary")


def _repeats(rows: list[tuple], seen: np.ndarray) -> tuple[list[tuple], np.ndarray]:
    """(doc_id, first start, last start) of passages found before, in these rows or among the ``seen`` hashes, and all hashes now.

    Rows are (anchor, doc_id, start, bytes), earlier places first for each anchor.
    """
    lengths = np.array([len(r[3]) for r in rows])
    offsets = np.cumsum(lengths) - lengths
    data = b"".join(r[3] for r in rows)
    classes = passage_classes(np.frombuffer(data, np.uint8))
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[owner] + within
    _, first, which = np.unique(classes[at], return_index=True, return_inverse=True)
    docs, starts = np.array([r[1] for r in rows])[owner], np.array([r[2] for r in rows])[owner] + within
    again = (docs != docs[first][which]) | (starts != starts[first][which])
    if seen is not None:
        hashes = np.array([xxh3_64_intdigest(data[i:i + LENGTH]) for i in at[first].tolist()], np.uint64)
        if len(seen):
            again |= (seen[np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)] == hashes)[which]
        seen = np.union1d(seen, hashes)
    begins = np.flatnonzero(again & ~(np.concatenate([[False], again[:-1]]) & (within > 0)))
    ends = np.flatnonzero(again & ~(np.concatenate([again[1:], [False]]) & (np.append(within[1:], 0) > 0)))
    return list(zip(docs[begins].tolist(), starts[begins].tolist(), starts[ends].tolist())), seen


def _repeated_starts(surroundings: DataFrame) -> DataFrame:
    """(doc_id, low, high): runs of starts whose passage also starts earlier."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["doc_id", "low", "high"])

        rows: list[tuple] = []
        size, seen, of = 0, None, None
        for row in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            if size >= ARRAY_BYTES and (rows[-1][0] != row[0] or rows[0][0] == row[0]):
                # One anchor's passages that fill an array alone are merged with the next by their hashes.
                more = rows[0][0] == row[0]
                found, seen = _repeats(rows, seen if of == rows[0][0] else np.zeros(0, np.uint64) if more else None)
                of = row[0] if more else None
                yield result(found)
                rows, size = [], 0
            elif size >= ARRAY_BYTES:
                # The last anchor goes on: sort what is before it.
                cut = next(i for i in range(len(rows) - 1, -1, -1) if rows[i][0] != row[0]) + 1
                yield result(_repeats(rows[:cut], seen if of == rows[0][0] else None)[0])
                rows, of = rows[cut:], None
                size = sum(len(r[3]) for r in rows)
            rows.append(row)
            size += len(row[3])
        if rows:
            yield result(_repeats(rows, seen if of == rows[0][0] else None)[0])

    return surroundings.mapInArrow(run, "doc_id long, low long, high long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A text is its UTF-8 bytes, a null one none; passages never cross documents,
    and earlier means a smaller doc_id, or the same and an earlier start. All
    passages are judged on the texts as given. Later copies of a text of LENGTH
    bytes or more lose everything. Rows with the same doc_id and text count as
    one document; different texts must not share a doc_id. A null doc_id comes
    before all others. Other columns are ignored.
    """
    documents = (documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                                  F.coalesce("text", F.lit("")).alias("text"))
                 .withColumn("node", F.xxhash64("text")))
    nodes = checkpointed(documents.select("doc_id", "node").distinct())
    firsts = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))

    once = documents.join(firsts.withColumnRenamed("first_id", "doc_id"), ["doc_id", "node"], "left_semi")

    # Where all bytes around an anchor are equal, all passages but the first place's are repeats.
    order = Window.partitionBy("anchor").orderBy("around", "doc_id", "low")
    before, after = F.lag(F.struct("around", "doc_id", "low")).over(order), F.lead("doc_id").over(order)
    runs = checkpointed(_anchor_rows(once).withColumn("before", before)
                        .where("before IS NULL OR before.doc_id <> doc_id OR before.low <> low")
                        .withColumn("after", after).where("around IS NULL OR before IS NOT NULL OR after IS NOT NULL")
                        .select("anchor", "around", "doc_id", "low", "high",
                                F.expr("around IS NULL OR coalesce(before.around = around, false)").alias("again")))
    different = Window.partitionBy("anchor").orderBy("around")
    compared = (runs.where("NOT again").withColumns({"before": F.lag("around").over(different), "after": F.lead("around").over(different)})
                .where("before IS NOT NULL OR after IS NOT NULL")
                .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs")))
    # The same exchange of all texts serves this join and the last one.
    compared = compared.join(firsts.withColumnRenamed("first_id", "doc_id"), "doc_id")
    around = _surroundings(documents.join(compared, ["doc_id", "node"]).dropDuplicates(["doc_id", "node"]))
    spans = (_repeated_starts(around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start"))
             .union(runs.where("again").select("doc_id", "low", "high"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    known = (nodes.join(firsts, "node").select("doc_id", "node", (F.col("doc_id") == F.col("first_id")).alias("is_first"))
             .join(spans, "doc_id", "left"))
    return (documents.join(known, ["doc_id", "node"]).select("doc_id", "text", "is_first", "runs")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the passages that start in the runs; a later copy of a long enough text is one passage."""
    for batch in batches:
        rows = []
        for text, is_first, runs in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            data = text.encode("utf-8", "surrogatepass")
            spans: list[list[int]] = [[0, len(data)]] if not is_first and len(data) >= LENGTH else []
            for low, high in sorted((r["low"], r["high"]) for r in (runs or [] if is_first else [])):
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], high + LENGTH)
                else:
                    spans.append([low, high + LENGTH])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans), kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)), pa.array([r[3] for r in rows], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, as a digest."""
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
