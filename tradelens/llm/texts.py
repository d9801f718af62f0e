"""Shared helpers: Python functions over whole texts in bounded slices, and cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradelens.session import checkpoint_root, new_scratch_path

# Characters handled at once; one longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def map_texts(documents: DataFrame, make: Callable[[], Callable[[list], dict]], added: str,
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row, plus columns computed from its text.

    ``make`` runs once per task and returns a function from a list of texts
    (None for null) to a dictionary of equally long arrays, one for each
    column of the ``added`` schema text. Slices bound the memory a task needs.
    """
    source = documents.select(*keep, text)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:len(keep)]), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for start, end in slices(texts):
                columns = work(texts[start:end])
                arrays = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
                yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *columns])

    return source.mapInArrow(run, schema)


def slices(texts: list) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) ranges of about SLICE_CHARS characters each."""
    start = 0
    total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= SLICE_CHARS:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def filter_texts(documents: DataFrame, make: Callable[[], Callable[[list], np.ndarray]], text: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text a function picks.

    ``make`` runs once per task and returns a function from a list of texts to
    a list of booleans.
    """
    place = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick = make()
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for start, end in slices(texts):
                yield batch.slice(start, end - start).filter(pa.array(pick(texts[start:end]), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


class Numbered(dict):
    """Numbers distinct keys in order of first use: ``numbered[key]``."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def numbered_words(split_texts: list[list]) -> tuple[list, np.ndarray, np.ndarray]:
    """The distinct words, each text's words as numbers, and where each text starts (one end more)."""
    numbers = Numbered()
    get = numbers.__getitem__
    starts = np.fromiter(accumulate(map(len, split_texts), initial=0), np.int64, len(split_texts) + 1)
    ids = np.fromiter((get(w) for words in split_texts for w in words), np.int32, starts[-1])
    return list(numbers), ids, starts


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, stored in the cluster's shared checkpoint folder so that lost executors cost no rerun."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written as Parquet to the cluster's shared folder and read again.

    Unlike a checkpoint, the table has a known size, so Spark can broadcast a
    small one instead of shuffling both sides of a join.
    """
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class RoundTables:
    """Stored tables of a computation in rounds: a new table takes the place of the last one of its name.

    Nothing may read the last one any more once the new one is written.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def stored(self, frame: DataFrame, label: str) -> DataFrame:
        path = new_scratch_path(self.spark, label)
        frame.write.parquet(path)
        last = self.paths.get(label)
        self.paths[label] = path
        if last:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(frame.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A stored table of texts."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
