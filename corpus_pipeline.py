"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before it left, and returns those it keeps. ``run`` stores each result before
the next stage reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from tradelens.llm.texts import read_documents
from tradelens.session import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the stored labels predicts to be toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read_documents(spark, sf_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return jaccard_join.one_of_each_component(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_documents(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more, in random order."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix_sources(docs, mixing.tempered_weights(sizes), sizes).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the stored documents."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
