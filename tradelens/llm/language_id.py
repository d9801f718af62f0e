"""Language identification by unigram pieces, summed over every segmentation of a word.

The pieces are those of a public tokenizer. Each language gets a probability
for every piece; a forward pass adds up all ways to split a word into pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import map_texts, numbered_words, read_documents, slices

LETTERS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Longer words are read in blocks of this many letters.
BLOCK = 32
LONGEST_PIECE = 16
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Distinct words held before their piece counts are worked out.
WORDS_HELD = 200_000
# Likelihoods below this are added up as logarithms, since they or their parts may be too small for a float.
TINY = 1e-280


def read_pieces(folder: str | None = None, file: str = "piece_bpe_32k.model") -> list[str]:
    """The tokenizer's pieces, lower-cased, without its special and byte tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({p.lower() for p in map(model.id_to_piece, ids) if len(p) <= LONGEST_PIECE})


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, each marked as a word start; long ones in blocks."""
    words = LETTERS.findall((text or "").lower())
    # The pattern also takes signs such as ½ and ①, which are numbers to Unicode but no digits.
    words = [w for w in (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words) if w]
    if any(len(w) >= BLOCK for w in words):
        return [block for w in words for block in re.findall(f"(?s).{{1,{BLOCK}}}", WORD_START + w)]
    return [WORD_START + w for w in words]


class Pieces:
    """Finds which parts of words are pieces; the last number stands for any other single letter."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.count = len(pieces) + 1

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * int(HASH_FACTOR) + ord(letter)) % 2 ** 64
        return value

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, list]]:
        """For the words of each length: their numbers, the length, and (start, end, piece numbers or -1)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            which = np.flatnonzero(lengths == length)
            columns = letters[starts[which, None] + np.arange(length)].T.astype(np.uint64)
            edges = []
            for start in range(length):
                value = np.zeros(len(which), np.uint64)
                for end in range(start + 1, min(length, start + LONGEST_PIECE) + 1):
                    value = value * HASH_FACTOR + columns[end - 1]
                    at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                    piece = np.where(self.hashes[at] == value, self.order[at], self.count - 1 if end == start + 1 else -1)
                    edges.append((start, end, piece))
            yield which, int(length), edges

    def expected_counts(self, words: Counter) -> np.ndarray:
        """How often each piece is expected in the words, all pieces being equally likely beforehand."""
        counts = np.zeros(self.count)
        times = np.fromiter(words.values(), float, len(words))
        each = np.append(np.full(self.count, 1 / self.count), 0.0)
        for which, length, edges in self.lattices(list(words)):
            before, after = np.zeros((length + 1, len(which))), np.zeros((length + 1, len(which)))
            before[0] = after[length] = 1
            for start, end, piece in edges:
                before[end] += before[start] * each[piece]
            for start, end, piece in reversed(edges):
                after[start] += after[end] * each[piece]
            scale = times[which] / before[length]
            for start, end, piece in edges:
                found = piece >= 0
                share = (before[start] * after[end] * scale)[found] / self.count
                counts += np.bincount(piece[found], share, self.count)
        return counts

    def log_likelihoods(self, words: list[str], probabilities: np.ndarray) -> np.ndarray:
        """log P(word) for each word and language, over all segmentations."""
        result = np.zeros((len(words), probabilities.shape[1]))
        each = np.vstack([probabilities, np.zeros(probabilities.shape[1])])
        for which, length, edges in self.lattices(words):
            before = np.zeros((length + 1, len(which), each.shape[1]))
            before[0] = 1
            for start, end, piece in edges:
                found = np.flatnonzero(piece >= 0)
                before[end, found] += before[start, found] * each[piece[found]]
            tiny = np.flatnonzero((before[length] < TINY).any(axis=1))
            result[which] = np.log(np.maximum(before[length], TINY))
            if len(tiny):
                result[which[tiny]] = self._summed_logs(length, [(start, end, piece[tiny]) for start, end, piece in edges], len(tiny), probabilities)
        return result

    @staticmethod
    def _summed_logs(length: int, edges: list, words: int, probabilities: np.ndarray) -> np.ndarray:
        """The same forward pass in logarithms: slower, but no word is too unlikely for it."""
        each = np.log(probabilities)
        before = np.full((length + 1, words, each.shape[1]), -np.inf)
        before[0] = 0
        for start, end, piece in edges:
            found = np.flatnonzero(piece >= 0)
            before[end, found] = np.logaddexp(before[end, found], before[start, found] + each[piece[found]])
        return before[length]


def learn_pieces(labelled: DataFrame, pieces: list[str], smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages in order, and each one's piece probabilities (a row per piece), from every row's text and lang.

    Rows with a null lang teach nothing. The result has a column per language,
    whatever the number of documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Pieces(pieces)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(finder.count))
        held: dict[str, Counter] = defaultdict(Counter)

        def count_held() -> None:
            for lang, words in held.items():
                totals[lang] += finder.expected_counts(words)
            held.clear()

        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for start, end in slices(texts):
                for lang, text in zip(langs[start:end], texts[start:end]):
                    held[lang].update(words_of(text))
                if sum(map(len, held.values())) > WORDS_HELD:
                    count_held()
        count_held()
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                             names=["lang", "piece", "times"])

    counted = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
               .mapInArrow(run, "lang string, piece long, times double")
               .groupBy("lang", "piece").agg(F.sum("times").alias("times")).toPandas())
    langs = sorted(counted["lang"].unique())
    counts = np.full((len(pieces) + 1, len(langs)), smoothing)
    counts[counted["piece"], counted["lang"].map({x: i for i, x in enumerate(langs)})] += counted["times"]
    return langs, counts / counts.sum(axis=0)


def identify_languages(documents: DataFrame, langs: list[str], probabilities: np.ndarray, pieces: list[str],
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, lang_pred and score (the predicted language's probability, all equally likely before).

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if no language was learned. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast((langs, probabilities, pieces))  # sized by the vocabulary

    def make():
        langs, probabilities, pieces = shared.value
        finder = Pieces(pieces)

        def predict(texts: list) -> dict:
            words, ids, starts = numbered_words([words_of(t) if langs else [] for t in texts])
            known = starts[1:] > starts[:-1]
            total = np.zeros((len(texts), max(1, len(langs))))
            if words:
                total[known] = np.add.reduceat(finder.log_likelihoods(words, probabilities)[ids], starts[:-1][known], axis=0)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return {"lang_pred": pa.array([langs[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                    "score": np.where(known, score, 0.0)}
        return predict

    return map_texts(documents, make, "lang_pred string, score double", keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them by a hash of their id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_documents(spark, sf_dir).withColumn("held_out", F.coalesce(part == 2, F.lit(False)))
    pieces = read_pieces()
    langs, probabilities = learn_pieces(documents.where("NOT held_out"), pieces)
    return (identify_languages(documents, langs, probabilities, pieces, ("doc_id", "held_out")))
