"""Ranked search against scoring every document, on stored tables and on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tests.helpers import data_dir
from tradelens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, size string"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(documents, items, top=10):
    """Every item's best documents by scoring all of them."""
    counted = [(d, Counter(terms(t))) for d, t in documents]
    counted = [(d, c, c.total()) for d, c in counted if c]
    n, length = len(counted), sum(size for *_, size in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in wanted.items():
        scores = []
        for doc, c, size in counted:
            m = 10 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if unnamed else doc, -score) for rank, (score, unnamed, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


def same(found, expected):
    def key(row):
        return tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_documents_equal_brute_force(spark, folder):
    tables = [[tuple(r) for r in spark.read.parquet(f"{data_dir(folder)}/{name}.parquet").select(*columns).collect()]
              for name, columns in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text")))]
    same(ranked_search.best_documents(spark, data_dir(folder)), brute_force(*tables))


def test_ties_repeats_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 2000)  # several segments in each task
    own = random.Random(3)
    words = ["Tor", "é", "x1", "baum", "sol", "鳥", "a", "b", "c", "d-e", "İ", "K"]
    texts = [" ".join(own.choices(words, range(1, 13), k=own.randint(1, 30))) for _ in range(400)]
    texts += [None, "", " -\n", "baum " * 200_000, *["sol sol"] * 40]
    documents = [(i, t) for i, t in enumerate(texts)] + [(None, "sol sol"), (7, "sol sol"), (7, "sol sol")]
    items = [(1, "TOR é"), (2, "sol"), (2, "x1 x1"), (3, None), (4, ""), (5, "absent"), (None, "baum a b"), (6, "k İ 鳥 d"), (7, "sol")]
    frame = spark.createDataFrame([(*d, "own", "own", "own") for d in documents], SCHEMA).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for block in (2, 500):
        same(ranked_search.search_documents(frame, wanted, block_items=block), brute_force(documents, items))
    assert ranked_search.search_documents(frame.limit(0), wanted).count() == 0
    assert ranked_search.search_documents(frame, wanted.limit(0)).count() == 0
