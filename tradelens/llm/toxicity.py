"""Toxicity scores from a support vector machine on a gap-tolerant string kernel.

The kernel of two words sums over the four-letter subsequences they share,
each weighted down by the letters it spans, so an insult with letters or signs
put in still resembles the plain one. The machine is fitted on Nystroem
features (kernel values with landmark words, whitened). Its decision is linear
in the subsequences, so it folds into one weight for each of them.
"""

from __future__ import annotations

import math
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import checkpointed, filter_texts, map_texts, numbered_words, read_documents

# A subsequence spans at most so many letters; each letter spanned multiplies its weight by DECAY.
SPAN = 8
DECAY = 0.9
LETTER_BITS = 5
CODES_EACH = 1 << LETTER_BITS
CODES = CODES_EACH ** 4
# Stands before each word.
START = 0
# Letters spelled out one by one ("a b c d") are read as one word.
SPELLED = re.compile(r"(?<!\S)\S(?:[^\S\n]+\S){3,}(?!\S)")
# Digits and signs read as the letters they resemble.
LOOKALIKES = dict(zip("013457@", "oieasta"))


def _letter_codes() -> np.ndarray:
    """Code of each character below 0x250: a-z are 1-26, other letters share 27-30, a word's start is 31, the rest is 0 (skipped)."""
    codes = np.zeros(0x250, np.uint8)
    for point in range(len(codes)):
        letter = LOOKALIKES.get(chr(point), chr(point).lower())
        if letter.isalpha():
            codes[point] = ord(letter) - 96 if "a" <= letter <= "z" else 27 + point % 4
    codes[START] = CODES_EACH - 1
    return codes


def words_of(text: str | None) -> list[str]:
    """A text's lower-case words; letters spelled out one by one are joined."""
    text = (text or "").lower()
    return SPELLED.sub(lambda m: "".join(m[0].split()), text).split()


def subsequences(words: list[str]):
    """Yields, for each gap pattern: word numbers, subsequence codes and the pattern's weight.

    Each word begins with a mark that counts as a letter, so stems at its start stand out.
    """
    points = np.frombuffer(("\n".join([*words, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(points == 10)
    points = np.insert(points, np.append(0, ends + 1)[:-1], START)
    table = _letter_codes()
    codes = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], 27 + points % 4).astype(np.int64)
    owner = np.cumsum(points == 10) - (points == 10)
    letters = codes > 0
    codes, owner = codes[letters], owner[letters]
    n = len(codes)
    for last in range(3, min(SPAN, n)):
        starts = np.flatnonzero(owner[:n - last] == owner[last:])
        ends = codes[starts] << 3 * LETTER_BITS | codes[starts + last]
        for a, b in combinations(range(1, last), 2):
            yield owner[starts], ends | codes[starts + a] << 2 * LETTER_BITS | codes[starts + b] << LETTER_BITS, DECAY ** (last + 1)


def word_scores(words: list[str], weights: np.ndarray, block: int = 20_000) -> np.ndarray:
    """The sum of each word's subsequence weights; so many words at once bound the memory."""
    scores = np.zeros(len(words))
    for first in range(0, len(words), block):
        own = scores[first:first + block]
        for owner, codes, weight in subsequences(words[first:first + block]):
            own += np.bincount(owner, weights[codes], len(own)) * weight
    return scores


def kernel_weights(toxic: list[str], clean: list[str], landmarks: int = 256, penalty: float = 10.0) -> tuple[np.ndarray, float]:
    """Fit the machine on words; returns a weight for each subsequence code, and the bias."""
    words = [*toxic, *clean]
    marks = [*range(min(len(toxic), landmarks // 2)), *range(len(toxic), min(len(words), len(toxic) + landmarks // 2))]
    found = list(subsequences([words[i] for i in marks]))
    used = np.unique(np.concatenate([codes for _, codes, _ in found]))
    place = np.full(CODES, -1)
    place[used] = np.arange(len(used))
    spectra = np.zeros((len(marks), len(used)), np.float32)
    for owner, codes, weight in found:
        np.add.at(spectra, (owner, place[codes]), np.float32(weight))
    kernel = np.zeros((len(words), len(marks)), np.float32)
    for first in range(0, len(words), 500):
        for owner, codes, weight in subsequences(words[first:first + 500]):
            shared = place[codes] >= 0
            np.add.at(kernel, first + owner[shared], spectra[:, place[codes[shared]]].T * np.float32(weight))
    kernel = kernel.astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values.max(initial=1e-6)
    whiten = vectors[:, good] / np.sqrt(values[good])
    x = np.hstack([kernel @ whiten, np.ones((len(words), 1))])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = penalty * len(words) / 2 / np.where(y > 0, len(toxic), len(clean))
    solution = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        active = y * (x @ solution) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(a.T @ x[active] + np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, solution):
            break
        solution = new
    weights = np.zeros(CODES)
    own = np.zeros(len(used))
    for factor, spectrum in zip(whiten @ solution[:-1], spectra):  # one by one, without a copy of all in double precision
        own += factor * spectrum
    weights[used] = own
    return weights, float(solution[-1])


def _fit_words(batches, some: int):
    """Yields the weights fitted on batches of (word, toxic), and the bias under code CODES; nothing if all are toxic or none is."""
    toxic, clean = [], []
    for batch in batches:
        for word, is_toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (toxic if is_toxic else clean).append(word)
    if not toxic or not clean:
        return
    nearest = np.argsort(-word_scores(clean, kernel_weights(toxic, clean[:some])[0]), kind="stable")[:3000]
    weights, bias = kernel_weights(toxic, list(dict.fromkeys([*(clean[i] for i in nearest), *clean[:some]])))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"code": np.append(used, CODES), "weight": np.append(weights[used], bias)})


def fitted_weights(words: DataFrame, some: int) -> tuple[np.ndarray, float] | None:
    """Fit the machine on words (word, toxic), in their order, in one task; None if all are toxic or none is.

    ``words`` must be bounded and in one partition. The first ``some`` clean words
    teach a first fit, and a second one also the clean words that it finds most like an insult.
    """
    found = words.select("word", "toxic").mapInArrow(lambda batches: _fit_words(batches, some), "code long, weight double").toArrow()  # CODES + 1 rows at most
    if not len(found):
        return None
    weights = np.zeros(CODES + 1)
    weights[found["code"].to_numpy()] = found["weight"].to_numpy()
    return weights[:CODES], float(weights[CODES])


def strongest_words(texts: list, weights: np.ndarray) -> np.ndarray:
    """The highest word score of each text, at least that of an empty word."""
    words, ids, starts = numbered_words([[*words_of(t), ""] for t in texts])
    return np.maximum.reduceat(word_scores(words, weights)[ids], starts[:-1])


def _strongest_word(texts: DataFrame, weights: np.ndarray, keep: tuple[str, ...]) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(weights)  # one number per subsequence code
    return map_texts(texts, lambda: lambda rows: {"strongest": strongest_words(rows, shared.value)}, "strongest double", keep)


def _logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of ``toxic`` by value, slightly drawn to slope 1."""
    x = np.stack([values, np.ones(len(values))], axis=1)
    weight = np.ones(len(toxic))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 0.1 * (fit - [1.0, 0.0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0]), float(fit[1])


def _log_ratio(count: str, share: float) -> Column:
    """A count of the word's texts times the log of how often it exceeds the expected share; 0 for no text."""
    return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / ((F.col("t") + F.col("c")) * share))).otherwise(0.0)


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_texts: int = 20_000,
                   max_words: int = 200_000, max_insults: int = 500) -> tuple[np.ndarray, float, float]:
    """Fit on texts and their labels (doc_id, toxic): subsequence weights, and slope and offset of the probability.

    At most ``max_texts`` labels are used, picked by a hash; repeated texts count
    once. Words of four letters or more that are in more toxic texts than chance
    explains teach insults, at most ``max_insults`` of them, the surest first. Against them stand
    words of the clean texts, about ``max_words`` at most, picked by a hash: a part of
    them, then also those that a first fit finds most like an insult. Without
    such words every text gets the same score, the share of toxic rows.
    """
    sample = checkpointed(labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
                          .orderBy(F.xxhash64("doc_id")).limit(max_texts))
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_texts ids
    # Hashes, not texts, are shuffled to find the repeated ones.
    once = checkpointed(texts.groupBy(F.xxhash64("text").alias("hash"), "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"))
    different = documents.select("doc_id", "text").join(F.broadcast(once), "doc_id")  # at most max_texts ids
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}@]+"))).alias("word")
    n_clean, n_toxic = different.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not n_clean or not n_toxic:
        return np.zeros(CODES), 0.0, 5.0 if n_toxic else -5.0
    words = (different.select("toxic", word).where("length(word) >= 4").groupBy("word")
             .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")))
    # Log likelihood ratio of the word's own toxic share against that of all texts.
    scored = checkpointed(words.withColumn("excess", _log_ratio("t", n_toxic / (n_clean + n_toxic)) + _log_ratio("c", n_clean / (n_clean + n_toxic))))
    n_words = scored.count()
    chance = math.log(n_words + 1) + 1  # of so many harmless words, hardly one gets there
    toxic = (scored.where((F.col("t") >= 2) & (F.col("excess") >= chance) & (F.col("t") > 4 * F.col("c")))
             .orderBy(F.desc("excess"), "word").limit(max_insults).select("word", F.lit(True).alias("toxic"), (-F.col("excess")).alias("surest"), F.lit(0).cast("long").alias("hash")))
    clean = (scored.where("c > 0").where(F.pmod(F.xxhash64("word"), F.lit(max(n_words, 1))) < max_words)
             .select("word", F.lit(False).alias("toxic"), F.lit(0.0).alias("surest"), F.xxhash64("word").alias("hash")))
    # About max_words + max_insults words at most.
    fitted = fitted_weights(toxic.union(clean).repartition(1).sortWithinPartitions("toxic", "surest", "hash", "word"), max_words // 20)
    if fitted is None:
        return np.zeros(CODES), 0.0, float(np.log(n_toxic / n_clean))
    weights, bias = fitted
    known = _strongest_word(texts, weights, ("toxic",)).toPandas()
    slope, offset = _logistic(known["strongest"].to_numpy() + bias, known["toxic"].to_numpy() == 1)
    return weights, slope, offset + slope * bias


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, float, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, score (0 to 1) and predicted (1 from 0.5 on).

    A text is as toxic as its strongest word. Null and empty texts hold no
    word; they get the score of a text whose words resemble no insult.
    """
    weights, slope, offset = model
    score = 1 / (1 + F.exp(-(F.col("strongest") * slope + offset)))
    return (_strongest_word(documents, weights, keep).withColumn("score", score).drop("strongest")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(documents: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """The documents, all columns, that are not predicted toxic."""
    weights, slope, offset = model
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # one number per subsequence code
    return filter_texts(documents, lambda: lambda texts: strongest_words(texts, shared.value) * slope + offset < 0)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_from_labels(spark: SparkSession, sf_dir: str) -> tuple[np.ndarray, float, float]:
    """The model of the stored labels, without those held out to measure it."""
    return learn_toxicity(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "labels").where(~_held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = read_documents(spark, sf_dir).withColumn("held_out", _held_out())
    return score_toxicity(documents, learn_from_labels(spark, sf_dir), ("doc_id", "held_out"))
