"""Text quality from learned embeddings of hashed words and character n-grams.

Every word and every character n-gram of a text picks a vector from a table by
its hash. So does the distance from each word back to the same word, which
shows repetition in any language. The text's mean vector goes through a softmax
output. Vectors and output are learned together by stochastic gradient descent
on labelled texts.
After the mean the output is linear, so a fitted model folds into one number
for each table row, and scoring a text means averaging numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import map_texts, read_documents, slices, stored

BUCKETS = 1 << 18
WIDTH = 8
# Lengths of character n-grams; a space before and after a word counts as a character.
NGRAMS = (3, 4)
SPACE = np.uint32(32)
SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# A character's place in a word counts by a power of this odd number.
PLACE = 0xD6E8FEB86659FD93


def _buckets(hashes: np.ndarray, seed: np.uint64) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * seed
    return ((mixed ^ (mixed >> np.uint64(29))) * SEEDS[0] >> np.uint64(46)).astype(np.int64)


def _steps_back(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many words ago each word last stood in its text, as a power of two rounded down, plus 1; 0 if never."""
    order = np.lexsort((words, owner))
    same = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    steps = np.zeros(len(words), np.uint64)
    steps[order[1:][same]] = np.log2(np.diff(order)[same]).astype(np.uint64) + np.uint64(1)
    return steps


def text_features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every word, step back and n-gram of the texts, and the number of the text it is from.

    Words stand between white space, of which kind and how much does not count.
    """
    points = np.frombuffer("".join(f" {t or ''} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 2 for t in texts])
    space = (points == SPACE) | (points >= 9) & (points <= 13)
    values = (np.where(space, SPACE, points).astype(np.uint64) + np.uint64(1)) * SEEDS[1]
    values ^= values >> np.uint64(31)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    powers = np.cumprod(np.full(int((ends - starts).max()), PLACE, np.uint64))
    inside = np.flatnonzero(~space)
    place = inside - np.repeat(starts, ends - starts)
    firsts = np.cumsum(ends - starts) - (ends - starts)
    words = np.add.reduceat(values[inside] * powers[place], firsts)
    rows = [_buckets(words, SEEDS[2]), _buckets(_steps_back(words, owner[starts]), SEEDS[1])]
    owners = [owner[starts], owner[starts]]
    for size in NGRAMS:
        n = len(points) - size + 1
        whole = np.flatnonzero(~np.logical_or.reduce([space[i:i + n] for i in range(1, size - 1)]))
        total = sum(values[whole + i] * powers_of for i, powers_of in enumerate(SEEDS[0] ** np.arange(1, size + 1, dtype=np.uint64)))
        rows.append(_buckets(total, SEEDS[1] + np.uint64(2 * size)))
        owners.append(owner[whole])
    return np.concatenate(rows), np.concatenate(owners)


def counted_features(texts: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text: its distinct table rows, and the share of all its features that each has."""
    rows, owners = text_features(texts)
    keys, counts = np.unique(owners * BUCKETS + rows, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
    return [((keys[a:b] % BUCKETS).astype(np.int32), (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)) for a, b in zip(bounds[:-1], bounds[1:])]


def fit_embeddings(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, epochs: int = 5, rate: float = 2.0) -> tuple[np.ndarray, float]:
    """Learn vectors and output by gradient descent, a text at a time in random order.

    Returns the weight of each table row and the bias, in log odds of a good text.
    """
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output = np.zeros((2, WIDTH))
    bias = np.log([np.mean(good == 0), np.mean(good == 1)])
    target = np.eye(2)[good]
    steps = epochs * len(texts)
    for step, i in enumerate(np.concatenate([random.permutation(len(texts)) for _ in range(epochs)])):
        rows, shares = texts[i]
        mean = shares @ vectors[rows]
        odds = output @ mean + bias
        likely = np.exp(odds - odds.max())
        error = rate * (1 - step / steps) * (target[i] - likely / likely.sum())
        vectors[rows] += np.outer(shares, error @ output)
        output += np.outer(error, mean)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def learn_quality(documents: DataFrame, labels: DataFrame, max_texts: int = 10_000) -> tuple[np.ndarray, float]:
    """Fit on texts and their labels (doc_id, quality): a weight for each table row, and the bias.

    At most ``max_texts`` labels are used, picked by a hash; each counts with its whole text. One task
    fits the model, so the texts' features never reach the driver. With labels of one kind only, or
    none, every text gets the same score.
    """
    sample = stored(labels.where("quality IN (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(max_texts), "labels")
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_texts ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, good = [], []
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for start, end in slices(rows):
                features += counted_features(rows[start:end])
            good += batch.column(1).to_pylist()
        if len(set(good)) < 2:
            weights, bias = np.zeros(BUCKETS), 5.0 if 1 in good else -5.0 if good else 0.0
        else:
            weights, bias = fit_embeddings(features, np.array(good))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary()), pa.array([bias])], names=["weights", "bias"])

    # Sorted, so that the model does not depend on the order of rows.
    one_task = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text", "quality").select("text", "quality")
    fitted = one_task.mapInArrow(run, "weights binary, bias double").first()
    if fitted is None:  # without rows there is no task
        return np.zeros(BUCKETS), 0.0
    return np.frombuffer(fitted["weights"], np.float32).astype(np.float64), fitted["bias"]


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float], keep: tuple[str, ...] = ("doc_id",), least: float = 0.3) -> DataFrame:
    """The ``keep`` columns, score (0 to 1, higher for better texts) and predicted (1 from ``least`` on).

    Null and empty texts have no feature; they get the share of good texts among the labels.
    """
    weights, bias = model
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # one number for each table row

    def odds(texts: list) -> dict:
        rows, owners = text_features(texts)
        counts = np.bincount(owners, minlength=len(texts))
        return {"odds": np.bincount(owners, shared.value[rows], len(texts)) / np.maximum(counts, 1) + bias}

    return (map_texts(documents, lambda: odds, "odds double", keep).withColumn("score", 1 / (1 + F.exp(-F.col("odds")))).drop("odds")
            .withColumn("predicted", (F.col("score") >= least).cast("int")))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = read_documents(spark, sf_dir).withColumn("held_out", _held_out())
    labels = read_documents(spark, sf_dir, "labels").where(~_held_out())
    return score_quality(documents, learn_quality(documents, labels), ("doc_id", "held_out"))
