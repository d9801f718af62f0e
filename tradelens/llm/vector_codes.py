"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers, so sums and distances are exact and the codes do not
depend on how rows are spread over tasks. The search for the nearest entry
follows LAESA: the distances from every part to a few fixed pivots are
computed once and stored. By the triangle inequality, the difference between
a part's and an entry's distance to the same pivot is at most their own
distance. These bounds order the entries and rule most of them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import read_documents, stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
PIVOTS = 4
# Larger integer components could overflow a vector's squared distance.
LARGEST = 1 << 27
# Pivot distances are stored as 32-bit floats; bounds are lowered by more than their rounding.
SLACK = 1e-6


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """The rows whose vector is not null and holds finite components only."""
    return embeddings.where("embedding IS NOT NULL AND "
                            "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")


def integer_parts(vectors: list, parts: int = PARTS) -> np.ndarray:
    """floor(4096 x) of every component, by (vector, part, place in the part)."""
    values = np.floor(SCALE * np.array(vectors, np.float64))
    if values.ndim != 2 or values.shape[1] % parts:
        raise ValueError(f"vectors must be equally long, in a multiple of {parts}")
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE} in size")
    return values.astype(np.int64).reshape(len(values), parts, -1)


def first_codebooks(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The parts of the vectors with the smallest vec_ids, by (part, entry, place); fewer entries if there are fewer vectors."""
    first = embeddings.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    return integer_parts([r[0] for r in first], parts).swapaxes(0, 1) if first else np.zeros((parts, 0, 0), np.int64)


def choose_pivots(codebooks: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Far-apart entries of each codebook, by (part, pivot, place): each next one is farthest from those before it."""
    chosen = []
    for entries in codebooks:
        picks = [0]
        while len(picks) < min(pivots, len(entries)):
            picks.append(int(np.argmax(np.min([((entries - entries[p]) ** 2).sum(axis=1) for p in picks], axis=0))))
        chosen.append(entries[picks])
    return np.array(chosen)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2, dtype=np.float64))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, ties to the lower number, and their exact squared distance.

    Entries are tried in the order of their lower bounds, until a bound exceeds the best distance found.
    """
    of_entries = _distances(entries, pivots)
    bounds = np.zeros((len(points), len(entries)))
    for mine, theirs in zip(to_pivots.T, of_entries.T):
        apart = np.abs(mine[:, None] - theirs) - SLACK * (mine[:, None] + theirs)
        np.maximum(bounds, apart, out=bounds)
    order = np.argsort(bounds, axis=1, kind="stable")
    bounds = np.take_along_axis(bounds, order, axis=1) ** 2
    nearest = order[:, 0].copy()
    least = ((points - entries[nearest]) ** 2).sum(axis=1)
    rows = np.arange(len(points))
    for rank in range(1, len(entries)):
        rows = rows[bounds[rows, rank] <= least[rows]]
        if not len(rows):
            break
        tried = order[rows, rank]
        distance = ((points[rows] - entries[tried]) ** 2).sum(axis=1)
        better = (distance < least[rows]) | (distance == least[rows]) & (tried < nearest[rows])
        nearest[rows[better]], least[rows[better]] = tried[better], distance[better]
    return nearest, least


def with_pivot_distances(embeddings: DataFrame, pivots: np.ndarray, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns, the integer components and each part's distances to its pivots, both packed."""
    source = embeddings.select(*keep, F.col("embedding").cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = integer_parts(batch.column(len(keep)).to_pylist(), len(pivots))
            near = np.stack([_distances(points[:, i], p) for i, p in enumerate(pivots)], axis=1)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (points.astype(np.int32), near.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *packed], names=[*keep, "parts", "to_pivots"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:len(keep)])
    return source.mapInArrow(run, f"{kept}, parts binary, to_pivots binary")


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position of the batch's last two columns: the parts, their nearest entries and squared distances."""
    def unpacked(column: pa.Array, kind: type, shape: tuple) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(shape)

    points = unpacked(batch.column(batch.num_columns - 2), np.int32, (batch.num_rows, len(codebooks), -1)).astype(np.int64)
    near = unpacked(batch.column(batch.num_columns - 1), np.float32, (batch.num_rows, *pivots.shape[:2])).astype(np.float64)
    for i, entries in enumerate(codebooks):
        yield points[:, i], *nearest_entries(points[:, i], near[:, i], entries, pivots[i])


def _refined(prepared: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the floored mean of the parts nearest to it; unused ones stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                for own, (points, nearest, _) in zip(sums, _assigned(batch, codebooks, pivots)):
                    np.add.at(own, nearest, np.column_stack([points, np.ones(len(points), np.int64)]))
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])

    # One row for each component and count, whatever the number of vectors.
    rows = prepared.select("parts", "to_pivots").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for place, total in rows:
        sums.flat[place] = total
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def learn_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                keep: tuple[str, ...] = ("vec_id",)) -> tuple[DataFrame, np.ndarray]:
    """The ``keep`` columns, ``codes`` (an entry number for each part) and squared ``error`` of every vector; and the codebooks.

    ``embeddings`` has vec_id and embedding. Rows whose vector is null or holds a
    null or non-finite component are left out. The codebooks start from the vectors
    with the smallest vec_ids, a null one counting as the largest, and are refined over
    all vectors in each round. Repeated rows each count. An empty table gives no row and empty codebooks.
    Vectors that differ in length, or components from 32,768 on, raise an error.
    """
    vectors = finite_vectors(embeddings)
    codebooks = first_codebooks(vectors, parts, entries)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in embeddings.select(*keep).schema)
    schema = f"{kept}, codes array<int>, error long"
    if not codebooks.size:
        return embeddings.sparkSession.createDataFrame([], schema), codebooks
    pivots = choose_pivots(codebooks)
    prepared = stored(with_pivot_distances(vectors, pivots, keep), "vector-parts")
    for _ in range(rounds):
        codebooks = _refined(prepared, codebooks, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, nearest, distances = zip(*_assigned(batch, codebooks, pivots))
                codes = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(nearest, axis=1).astype(np.int32).ravel()), parts)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], codes.cast(pa.list_(pa.int32())), pa.array(sum(distances))],
                                                 names=[*keep, "codes", "error"])

    return prepared.mapInArrow(run, schema), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as comma-joined decimal text."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored vector's code as text, its error, and the error of all vectors with its label."""
    coded, codebooks = learn_codes(read_documents(spark, sf_dir, "embeddings"), keep=("vec_id", "label"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
