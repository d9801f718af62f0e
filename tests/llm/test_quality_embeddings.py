"""Quality scores from learned embeddings: held-out labels, and rows made up for the tests."""

import random

import numpy as np

from tests.helpers import data_dir
from tradelens.llm import quality_embeddings

SCHEMA = "doc_id long, text string, score string, predicted string, odds string"


def test_held_out_texts_are_told_apart(spark):
    folder = data_dir("sf0.1")
    scores = quality_embeddings.document_quality_scores(spark, folder)
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held_out = [r for r in rows if r["held_out"]]
    for quality in (0, 1):
        assert np.mean([r["predicted"] == quality for r in held_out if r["quality"] == quality]) > 0.95


def test_features_are_words_ngrams_and_steps_back():
    rows, owners = quality_embeddings.text_features([None, "ab", " ab\n", "ab ab", "ba", ""])
    by_text = [sorted(rows[owners == i].tolist()) for i in range(6)]
    # One word, one step back, the 3-grams " ab" and "ab ", and the 4-gram " ab ".
    assert [len(x) for x in by_text] == [0, 5, 5, 10, 5, 0]
    assert by_text[1] == by_text[2] != by_text[4]
    assert len(set(by_text[3])) == 6  # only the step back differs the second time
    (bare, _), (features, shares) = quality_embeddings.counted_features(["", "ab ab"])
    assert not len(bare) and len(features) == 6 and abs(shares.sum() - 1) < 1e-6


def test_odd_texts_get_scores(spark):
    own = random.Random(1)
    # Made-up texts: good ones hold words, bad ones hold signs.
    texts = [" ".join(own.choice(["stone", "river", "cloud", "field"] if i % 3 else ["#!$%", "@@||", "%%^"]) for _ in range(30)) for i in range(90)]
    texts += [None, "", " \n", "x" * 1_000_000, "river " * 200_000, "é　ü\x00"]
    frame = spark.createDataFrame([(i, t, "own", "own", "own") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)] + [(3, None), (None, 1), (90, 1), (500, 0)], "doc_id long, quality int")
    model = quality_embeddings.learn_quality(frame, labels)
    found = {r["doc_id"]: r for r in quality_embeddings.score_quality(frame, model).collect()}
    assert len(found) == len(texts) and all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["predicted"] for i in range(80, 90)] == [int(i % 3 > 0) for i in range(80, 90)]
    assert found[90]["score"] == found[91]["score"] == found[92]["score"]
    assert quality_embeddings.score_quality(frame.limit(0), model).count() == 0
    for known, expected in ((labels.where("quality = 1"), 1), (labels.where("quality = 0"), 0), (labels.limit(0), 1)):
        same = quality_embeddings.score_quality(frame, quality_embeddings.learn_quality(frame, known)).select("predicted").distinct().collect()
        assert [r["predicted"] for r in same] == [expected]
