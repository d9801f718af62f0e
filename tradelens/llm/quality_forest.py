"""Quality rules: fixed checks on a text's statistics, then an isolation forest over them.

Trees of random splits count all well-formed texts that are labelled good. A text that
few splits set apart is unlike them; the labels also set how unlike is too much.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.shingles import hash_runs, hash_words
from tradelens.llm.texts import map_texts, read_documents, stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UPPER = string.ascii_uppercase.encode()
ASCII_LETTERS = string.ascii_letters.encode()
BEYOND_ASCII = bytes(range(128, 256))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# The threshold of anomaly is found to this fineness.
STEPS = 100_000
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_distinct")


def repeated_words(words: np.ndarray) -> int:
    """How many words, given as hashes, lie in a window of WINDOW words that the text holds twice or more."""
    windows = hash_runs(words, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str, data: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The STATISTICS of one text, given also as UTF-8 and as the hashes of its words."""
    chars = len(text) - (len(data) - len(data.translate(None, WHITE_SPACE)))
    lines = [line for line in data.split(b"\n") if not line.isspace() and line]
    plain = data.translate(None, ASCII_LETTERS)
    upper = len(data) - len(data.translate(None, UPPER))
    # Characters beyond ASCII count as letters here.
    return (len(words), chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), upper, chars - len(plain.translate(None, WHITE_SPACE + BEYOND_ASCII)), len(np.unique(words)))


def with_statistics(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the STATISTICS of every whole text (all 0 for null)."""
    def make():
        def measure(texts: list) -> dict:
            texts = [t or "" for t in texts]
            data = [t.encode("utf-8", "surrogatepass") for t in texts]
            words, starts = hash_words(data)
            rows = np.array([text_statistics(*x) for x in zip(texts, data, np.split(words, starts[1:-1]))], np.int64)
            return {name: np.ascontiguousarray(rows[:, i]) for i, name in enumerate(STATISTICS)}
        return measure

    return map_texts(documents, make, ", ".join(f"{s} long" for s in STATISTICS), keep)


def features(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Rates that do not depend on a text's length."""
    s = {k: np.asarray(v, float) for k, v in columns.items()}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.stack([s["word_chars"] / words, np.log1p(100 * s["n_symbols"] / chars), s["n_dup_lines"] / np.maximum(s["n_lines"], 1),
                     s["n_repeat_words"] / words, s["n_upper"] / chars, s["n_letters"] / chars, s["n_distinct"] / words ** 0.9], axis=1)


class IsolationForest:
    """Trees of random splits that count all rows; ``score`` is near 1 for rows that few splits set apart.

    The splits do not depend on single rows, only on their range. So the rows of
    each leaf can be counted in many tasks: ``leaves``, then ``count``.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, trees: int = 200, depth: int = 8, seed: int = 3):
        random = np.random.default_rng(seed)
        self.depth = depth
        self.column = random.integers(len(low), size=(trees, 2 ** depth))
        self.split = np.zeros((trees, 2 ** depth))
        every, margin = np.arange(trees), (high - low) + 1e-3
        # Splits fall in a box wider than the data, so that rows outside it are set apart early.
        below, above = np.zeros((2, trees, 2 ** (depth + 1), len(low)))
        below[:, 1], above[:, 1] = low - margin * random.random((trees, len(low))), high + margin * random.random((trees, len(low)))
        for node in range(1, 2 ** depth):
            column = self.column[:, node]
            split = self.split[:, node] = random.uniform(below[every, node, column], above[every, node, column])
            for child in (2 * node, 2 * node + 1):
                below[:, child], above[:, child] = below[:, node], above[:, node]
            above[every, 2 * node, column] = below[every, 2 * node + 1, column] = split

    @staticmethod
    def _average(n: np.ndarray) -> np.ndarray:
        """Mean path length in a random tree of n rows."""
        many = np.maximum(n, 3)
        return np.where(n < 2, 0.0, np.where(n == 2, 1.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many))

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the number of the leaf that each row falls in."""
        every = np.arange(len(rows))
        for column, split in zip(self.column, self.split):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[every, column[node]] >= split[node])
            yield node - 2 ** self.depth

    def count(self, counts: np.ndarray) -> None:
        """Take the number of rows in each leaf (trees x leaves). A path ends where a row is alone."""
        levels = [counts]
        while levels[-1].shape[1] > 1:
            levels.append(levels[-1][:, ::2] + levels[-1][:, 1::2])
        length, alone = np.zeros((len(counts), 1)), levels[-1] < 2
        for depth, inside in enumerate(levels[-2::-1], 1):
            length, alone = np.repeat(length, 2, axis=1), np.repeat(alone, 2, axis=1)
            length = np.where(alone, length, depth + self._average(inside))
            alone |= inside < 2
        self.length = length
        self.usual = float(self._average(counts[0].sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for length, leaf in zip(self.length, self.leaves(rows)):
            total += length[leaf]
        return 2 ** (-total / len(self.length) / max(self.usual, 1e-9))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield features({s: batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS})


def grow_forest(good: DataFrame) -> IsolationForest | None:
    """A forest that counts every row of ``good`` (the STATISTICS of texts), or None without rows."""
    n_features = features({s: np.zeros(0) for s in STATISTICS}).shape[1]

    def ranges(batches):
        for rows in _feature_batches(batches):
            if len(rows):
                yield pa.RecordBatch.from_pydict({"feature": np.arange(n_features), "low": rows.min(axis=0), "high": rows.max(axis=0)})

    found = (good.mapInArrow(ranges, "feature long, low double, high double").groupBy("feature")
             .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("feature").toPandas())  # one row for each feature
    if not len(found):
        return None
    forest = IsolationForest(found["low"].to_numpy(), found["high"].to_numpy())
    shape = len(forest.split), 2 ** forest.depth

    def tally(batches):
        counts = np.zeros(shape, np.int64)
        for rows in _feature_batches(batches):
            for tree, leaf in enumerate(forest.leaves(rows)):
                counts[tree] += np.bincount(leaf, minlength=shape[1])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"leaf": used, "n": counts.ravel()[used]})

    filled = good.mapInArrow(tally, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()  # a row for each leaf at most
    counts = np.zeros(shape, np.int64)
    counts.ravel()[filled["leaf"].to_numpy()] = filled["n"].to_numpy()
    forest.count(counts)
    return forest


def with_anomaly(measured: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """All columns, and the forest's score of the STATISTICS among them (0 without a forest)."""
    shared = measured.sparkSession.sparkContext.broadcast(forest)  # a fixed number of trees and nodes

    def score(batches):
        for batch in batches:
            rows = next(_feature_batches([batch]))
            anomaly = shared.value.score(rows) if shared.value else np.zeros(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly)], names=[*batch.schema.names, "anomaly"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measured.schema)
    return measured.mapInArrow(score, f"{schema}, anomaly double")


def learn_quality(documents: DataFrame, labels: DataFrame, max_lost: float = 0.005) -> tuple[IsolationForest | None, float]:
    """A forest that counts all good texts, and the score from which a text is rejected.

    ``labels`` holds doc_id and quality, 1 for good. All labelled texts that
    pass the fixed rules count. The threshold, a multiple of 1 / STEPS, is the lowest that loses at
    most ``max_lost`` of the good ones. Without good labelled texts there is no forest.
    """
    # Statistics, not texts, meet the labels.
    good = stored(with_statistics(documents).where(~base_failed())
                  .join(labels.where("quality = 1").select("doc_id"), "doc_id").select(*STATISTICS), "good-texts")
    forest = grow_forest(good)
    if forest is None:
        return None, 1.0
    steps = (with_anomaly(good, forest).groupBy(F.floor(F.col("anomaly") * STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("step")).toPandas())  # STEPS rows at most
    lost = steps["n"].cumsum()
    return forest, float(steps["step"][lost > max_lost * lost.iloc[-1]].iloc[0] + 1) / STEPS


def base_failed():
    """The fixed rules: too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_quality(documents: DataFrame, forest: IsolationForest | None, threshold: float,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, STATISTICS, base_failed, anomaly (0 to 1) and kept.

    A text is kept if it passes the fixed rules and its anomaly is below the
    threshold. Null and empty texts have no words, so they fail.
    """
    return (with_anomaly(with_statistics(documents, keep), forest).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold)))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every document, calibrated on the stored labels."""
    documents = read_documents(spark, sf_dir)
    forest, threshold = learn_quality(documents, read_documents(spark, sf_dir, "labels"))
    return judge_quality(documents, forest, threshold).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
