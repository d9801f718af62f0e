"""What toxicity learning makes of repeated rows and of few toxic labels, on stored tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tradelens.llm import toxicity


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.read.parquet(f"{data_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels")]


def caught(documents, labels, model):
    """Share of toxic texts found, and of clean ones left alone."""
    rows = toxicity.score_toxicity(documents, model).join(labels, "doc_id").select("toxic", "predicted").collect()
    return tuple(np.mean([r["predicted"] == kind for r in rows if r["toxic"] == kind]) for kind in (1, 0))


def test_rows_given_twice_teach_the_same(spark, tables):
    documents, labels = tables
    twice = [t.union(t.withColumn("doc_id", F.col("doc_id") + 10 ** 9)) for t in tables]
    model = toxicity.learn_toxicity(*twice)
    toxic, clean = caught(documents, labels, model)
    assert toxic > 0.9 and clean > 0.98


def test_the_machine_is_fitted_in_a_task(spark, tables, monkeypatch):
    monkeypatch.setattr(toxicity, "word_scores", lambda *_: pytest.fail("fitted in the session's own process"))
    weights, slope, _ = toxicity.learn_toxicity(*tables)
    assert np.count_nonzero(weights) and slope > 0


def test_few_toxic_labels_still_teach_insults(spark, tables):
    documents, labels = tables
    few = labels.where("toxic = 0 OR pmod(xxhash64(doc_id), 6) = 0")
    toxic, clean = caught(documents, labels, toxicity.learn_toxicity(documents, few))
    assert toxic > 0.7 and clean > 0.98
