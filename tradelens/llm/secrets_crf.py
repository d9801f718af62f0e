"""Secret scans: fixed patterns, then a linear-chain conditional random field for secrets they miss.

The field tags words as secret begin, inside or outside. Only words of 8 or
more characters with a digit, or after a word like "password", can be secret,
so a text is tagged in the runs of such words, each between two words that are
outside; that is the same as tagging whole lines. The words that the patterns
find teach it, also in disguises that no pattern matches, so that it learns
more than the patterns know.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import map_texts, read_documents

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_ASSIGNED = 12

LONG_WORD = re.compile(r"\S{8,}")
DIGIT = re.compile(r"[0-9]")
# The part of a word that can be a secret, without quotes and marks around it.
BODY = re.compile(r"[A-Za-z0-9+/_.=~-]+")
CHANGES = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
CREDENTIAL = re.compile(r"(?i)pass|pwd|secret|token|key|auth|cred|bearer")
# A credential word, and in group 1 what leads from it to its value: a sign or a space. Where nothing does, the word is passed
# over whole, and no repeat is tried twice, so the time grows with the length of the text alone.
VALUE = re.compile(r"""(?i:pass|pwd|secret|token|key|auth|cred|bearer)\w*+"""
                   r"""(["']?(?:[ \t]*+[:=]|[ \t]++(?:is[ \t])?+)[ \t]*+["']?(?=\S{8}))?""", re.ASCII)
CASE_CHANGES = re.compile(r"(?<=[a-z])[A-Z]")
PLAIN_WORD = re.compile(r"(?<!\S)[A-Za-z]?[a-z]{7,}(?!\S)")
# Disguises of a found secret: the same pattern of signs in other letters.
MIXED, LETTERS, LOWER = (str.maketrans("0123456789abcdef", to) for to in ("k7Gx2Qm9ZrT4wHv5", "kRgxTQmwZrbHvYnJ", "krgxtqmwzpbhvynj"))
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find, in order."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidate_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words on a line that can be secret, as (start, end) of each."""
    runs: list[list[tuple[int, int]]] = []
    values = [m.end() for m in VALUE.finditer(text) if m[1] is not None]
    if values or DIGIT.search(text):
        for match in LONG_WORD.finditer(text):
            if DIGIT.search(match[0]) or values and bisect_left(values, match.start()) < bisect_left(values, match.end()):
                between = text[runs[-1][-1][1]:match.start()] if runs and match.start() - runs[-1][-1][1] < 9 else "\n"
                if between.isspace() and "\n" not in between:
                    runs[-1].append(match.span())
                else:
                    runs.append([match.span()])
    return runs


def word_features(text: str, start: int, end: int, in_file: tuple[float, ...]) -> list[float]:
    """Shape of a word, its neighbours and its file, as numbers from 0 to 1."""
    word = text[start:end]
    body = max(BODY.findall(word), key=len, default="")
    n = max(1, len(body))
    digits, changes = len(DIGIT.findall(body)), len(CHANGES.findall(body))
    before = text[max(0, start - 40):start].rpartition("\n")[2]
    after = text[end:end + 20].partition("\n")[0].split()
    last = before.split()[-1:] or [""]
    lower, upper = body != body.upper(), body != body.lower()
    return [1.0, *(float(n >= size) for size in (12, 16, 20, 28, 36, 60)), digits / n, float(digits == n), changes / n,
            float(changes >= 3), float(lower), float(upper), float(lower and upper), len(set(body)) / n,
            float(HEX.fullmatch(body.lower()) is not None), float("." in body), float("-" in body or "_" in body),
            float("@" in word or "://" in word), float(word[0] in "\"'("), n / len(word),
            float(last[0][-1:] in ("=", ":")), float(bool(CREDENTIAL.search(before))), float(bool(CREDENTIAL.search(word[:end - start - n]))),
            float(not after), float(bool(after) and after[0][0].isalpha()), *in_file]


def file_features(text: str) -> tuple[float, ...]:
    """Whether the file reads like settings or code: the share of lines with an assignment, and braces."""
    lines = text.count("\n") + 1
    return min(1.0, (text.count("=") + text.count(": ")) / lines), float("{" in text and "}" in text)


class SecretTagger:
    """The field: weights of features by tag, and of tags by the tag before."""

    def __init__(self, width: int):
        self.emit, self.move = np.zeros((width, 3)), np.zeros((3, 3))
        self.allowed = np.zeros((3, 3))
        self.allowed[OUTSIDE, INSIDE] = -np.inf  # a secret starts with its beginning

    def fit(self, runs: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Raise the likelihood of the tags of (features, tags) runs by Adam steps."""
        longest = max(len(tags) for _, tags in runs)
        x = np.zeros((len(runs), longest, len(self.emit)))
        y, real = np.zeros((len(runs), longest), np.int64), np.zeros((len(runs), longest), bool)
        for i, (features, tags) in enumerate(runs):
            x[i, :len(tags)], y[i, :len(tags)], real[i, :len(tags)] = features, tags, True
        seen = np.eye(3)[y] * real[..., None]
        previous = np.concatenate([np.eye(3)[np.zeros((len(runs), 1), np.int64)], np.eye(3)[y][:, :-1]], axis=1)
        moved = np.einsum("nta,ntb->ab", previous * real[..., None], seen)
        moments = [np.zeros_like(self.emit), np.zeros_like(self.move)], [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for step in range(1, steps + 1):
            tags, moves = self._expected(x, real)
            slopes = (np.einsum("ntf,nta->fa", x, seen - tags) / len(runs) - decay * self.emit,
                      (moved - moves) / len(runs) - decay * self.move)
            for i, (weights, slope) in enumerate(zip((self.emit, self.move), slopes)):
                moments[0][i] = 0.9 * moments[0][i] + 0.1 * slope
                moments[1][i] = 0.99 * moments[1][i] + 0.01 * slope ** 2
                weights += rate * (moments[0][i] / (1 - 0.9 ** step)) / (np.sqrt(moments[1][i] / (1 - 0.99 ** step)) + 1e-8)

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities, and expected counts of tag pairs, by the forward and backward passes."""
        n, longest, _ = x.shape
        emit = np.exp(np.clip(x @ self.emit, -50, 50))
        emit[~real] = [1.0, 0.0, 0.0]  # what follows a run is outside
        move = np.exp(self.move + self.allowed)
        forward, backward = np.zeros((n, longest, 3)), np.ones((n, longest, 3))
        state = np.tile([1.0, 0.0, 0.0], (n, 1))
        for t in range(longest):
            state = state @ move * emit[:, t]
            state /= state.sum(axis=1, keepdims=True)
            forward[:, t] = state
        for t in range(longest - 2, -1, -1):
            back = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
            backward[:, t] = back / back.sum(axis=1, keepdims=True)
        tags = forward * backward
        tags /= tags.sum(axis=2, keepdims=True)
        before = np.concatenate([np.tile([1.0, 0.0, 0.0], (n, 1, 1)), forward[:, :-1]], axis=1)
        pairs = before[..., :, None] * move * (emit * backward)[..., None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        return tags * real[..., None], (pairs * real[..., None, None]).sum(axis=(0, 1))

    def tag(self, features: np.ndarray) -> list[int]:
        """The likeliest tags of one run, by Viterbi."""
        scores, move = features @ self.emit, self.move + self.allowed
        best, came = move[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + move
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        best = best + move[:, OUTSIDE]  # the word after the run is outside
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


def may_be_secret(text: str, start: int, end: int) -> bool:
    """Whether a word that no pattern covers looks so much like a secret that it must not teach the opposite."""
    word = text[start:end]
    if "@" in word or "://" in word:
        return False
    body = max(BODY.findall(word), key=len, default="")
    assigned = text[max(0, start - 40):start].rstrip()[-1:] in ("=", ":") or "=" in word
    return (len(body) >= 12 and len(CHANGES.findall(body)) + len(CASE_CHANGES.findall(body)) >= 3
            or assigned and CREDENTIAL.search(text[max(0, start - 40):end].rpartition("\n")[2]) is not None)


def disguises(text: str, start: int, end: int) -> Iterator[tuple[str, str, str]]:
    """(before, word, after) of a found secret where the patterns would miss it: without keyword, in other letters, or both."""
    before, word, after = text[max(0, start - 40):start].rpartition("\n")[2], text[start:end], text[end:end + 20]
    bare = re.sub("[:=]", "", CREDENTIAL.sub("", before))
    yield bare, word.translate(MIXED), after
    yield before, word.translate(MIXED), after
    yield f"{bare} Bearer ", word.translate(LETTERS).strip("\"'"), after
    yield f"{bare} pwd: ", word.translate(LOWER), after


def lessons(text: str, longest: int) -> Iterator[tuple[list[list[float]], list[int]]]:
    """(features, tags) of runs that teach the field."""
    spans, in_file = pattern_spans(text), file_features(text)
    for words in candidate_runs(text):
        features: list[list[float]] = []
        tags: list[int] = []
        for start, end in words[:longest]:
            # A secret ends in the word that holds it; its keyword may stand in others.
            covered = any(start < s[2] <= end for s in spans)
            if covered or not may_be_secret(text, start, end):
                features.append(word_features(text, start, end, in_file))
                tags.append(BEGIN if covered else OUTSIDE)
            elif tags:
                yield features, tags
                features, tags = [], []
            if covered:
                for before, word, after in disguises(text, start, end):
                    yield [word_features(before + word + after, len(before), len(before + word), in_file)], [BEGIN]
        if tags:
            yield features, tags
    if plain := PLAIN_WORD.search(text):
        # Ordinary words follow credential words too.
        before = "the password "
        yield [word_features(before + plain[0] + text[plain.end():plain.end() + 20], len(before), len(before + plain[0]), in_file)], [OUTSIDE]


def learn_secrets(documents: DataFrame, max_runs: int = 20_000, longest: int = 8) -> SecretTagger | None:
    """Fit the field on words that the fixed patterns do or do not cover, of at most ``max_runs`` runs picked by a hash.

    Uncovered words that look like secrets are left out. For fitting only, runs
    are cut after ``longest`` words. None if no text has a word to learn from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, list] = [], []
            for text in filter(None, batch.column(0).to_pylist()):
                for features, tags in lessons(text, longest):
                    rows[0].append([v for word in features for v in word])
                    rows[1].append(tags)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.list_(pa.float64())), pa.array(rows[1], pa.list_(pa.int32()))],
                                             names=["features", "tags"])

    picked = (documents.select("text").mapInArrow(run, "features array<double>, tags array<int>")
              .orderBy(F.xxhash64("features")).limit(max_runs).collect())
    if not picked:
        return None
    tagger = SecretTagger(len(picked[0]["features"]) // len(picked[0]["tags"]))
    tagger.fit([(np.reshape(r["features"], (len(r["tags"]), -1)), np.array(r["tags"])) for r in picked])
    return tagger


def secret_spans(text: str, tagger: SecretTagger | None) -> list[tuple[int, int, int]]:
    """The patterns' spans, plus tagged ones that none of them touches."""
    spans = pattern_spans(text)
    found = []
    runs = candidate_runs(text) if tagger else []
    in_file = file_features(text) if runs else ()
    for words in runs:
        tags = tagger.tag(np.array([word_features(text, *w, in_file) for w in words]))
        for (start, end), tag in zip(words, tags):
            body = max(BODY.finditer(text, start, end), key=lambda m: len(m[0]), default=None)
            if tag == INSIDE and found:
                found[-1] = (found[-1][0], 3, end)
            elif tag == BEGIN and body:
                found.append((body.start(), 3, body.end()))
    return sorted(spans + [f for f in found if not any(s[0] < f[2] and f[0] < s[2] for s in spans)])


def find_secrets(documents: DataFrame, tagger: SecretTagger | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and, per text, lists of the spans' kinds, starts and ends (code points, end exclusive).

    A null text counts as empty. Nothing is read across documents.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)  # a few hundred weights

    def make():
        def scan(texts: list) -> dict:
            spans = [secret_spans(t or "", shared.value) for t in texts]
            return {"kinds": pa.array([[KINDS[s[1]] for s in row] for row in spans], pa.list_(pa.string())),
                    "starts": pa.array([[s[0] for s in row] for row in spans], pa.list_(pa.int64())),
                    "ends": pa.array([[s[2] for s in row] for row in spans], pa.list_(pa.int64()))}
        return scan

    return map_texts(documents, make, "kinds array<string>, starts array<long>, ends array<long>", keep)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest of the patterns' spans, and all spans of every document."""
    documents = read_documents(spark, sf_dir)
    found = find_secrets(documents, learn_secrets(documents))
    listed = F.transform(F.arrays_zip("kinds", "starts", "ends"),
                         lambda s: F.concat_ws(":", s["kinds"], s["starts"].cast("string"), s["ends"].cast("string")))
    count = [(F.size("kinds") - F.size(F.array_remove("kinds", kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    plain = F.filter("spans", lambda s: ~s.startswith("tagged:"))
    return (found.withColumn("spans", listed)
            .select("doc_id", *count[:3], F.sha2(F.concat_ws(",", plain).cast("binary"), 256).alias("base_sha256"),
                    F.concat_ws(",", "spans").alias("spans"), count[3]))
