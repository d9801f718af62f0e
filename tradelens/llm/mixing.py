"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.texts import read_documents, stored

# A source with more than one in so many rows is joined in parts.
PARTS = 1000


def source_sizes(documents: DataFrame) -> DataFrame:
    """source, size (characters of text) and rows of each source."""
    return stored(documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long")).alias("size"),
                                                  F.count("*").alias("rows")), "sources")


def tempered_weights(sizes: DataFrame, power: float = 0.5) -> DataFrame:
    """source and target weight, in proportion to its size to a power: 1 keeps the mix, 0 makes it even."""
    return sizes.where("size > 0").select("source", F.pow("size", F.lit(power)).alias("weight"))


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for k = 0, 1, ...; a uniform number's count is how many of these it reaches."""
    k = np.arange(int(mean + 12 * math.sqrt(mean) + 40))
    log_p = k * math.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
    return np.minimum(np.cumsum(np.exp(log_p)), 1.0).tolist()


def _rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """mix_source, its Poisson steps and the number of parts that its rows are joined in."""
    wanted = (sizes.join(weights.withColumnRenamed("source", "mix_source"), F.col("source").eqNullSafe(F.col("mix_source")))
              .where("weight > 0 AND size > 0"))
    total, rows = sizes.agg(F.sum("size"), F.sum("rows")).first()
    weight = wanted.agg(F.sum("weight")).first()[0]
    mean = F.lit(float(total or 0)) * F.col("weight") / F.lit(float(weight or 1)) / F.col("size")
    parts = 1 + F.floor(F.col("rows") * F.lit(float(PARTS)) / F.lit(float(rows or 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = pa.array([poisson_steps(m) for m in batch.column(2).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), steps], names=["mix_source", "parts", "steps"])

    return stored(wanted.select("mix_source", parts.cast("int").alias("parts"), mean.alias("mean"))
                  .mapInArrow(run, "mix_source string, parts int, steps array<double>"), "rates")


def mix_sources(documents: DataFrame, weights: DataFrame | dict[str | None, float],
                sizes: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """Documents repeated so that each source's share of the characters meets its weight, in random order.

    A source's mean repetition rate is its target share of all characters over
    its present share. Each document's number of copies is drawn from the
    Poisson distribution with that mean by inverting it at a hash of the row's
    doc_id and text, so a rerun gives the same copies and the total keeps its
    expected size. Rows are then shuffled by a hash of document and copy.

    Adds ``copy`` (from 1); an input column of that name is replaced. Sources
    without a weight, or with weight 0, are left out; a null source may have a
    weight under None. Equal rows draw equal counts. Empty tables stay empty.
    There may be any number of sources; large ones are joined in several parts.
    """
    if isinstance(weights, dict):
        weights = documents.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    rates = _rates(source_sizes(documents) if sizes is None else sizes, weights)
    # At most PARTS sources are this large.
    large = F.broadcast(rates.where("parts > 1").select(F.col("mix_source").alias("large"), F.col("parts").alias("of_parts")))
    rates = rates.select("mix_source", "steps", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("mix_part"))
    columns = [documents[c] for c in documents.columns if c.lower() != "copy"]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0 ** -53)
    drawn = documents.select(F.struct(*columns).alias("row"), F.col("source").alias("of"), draw.alias("u"))
    part = F.pmod(F.xxhash64("u"), F.coalesce("of_parts", F.lit(1))).cast("int")
    counted = (drawn.join(large, F.col("of").eqNullSafe(F.col("large")), "left").withColumn("part", part)
               .join(rates, F.col("of").eqNullSafe(F.col("mix_source")) & (F.col("part") == F.col("mix_part")))
               .withColumn("copies", F.size(F.filter("steps", lambda step: step <= F.col("u"))))
               .where("copies > 0"))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    return (counted.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select("row.*", "copy"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more: shares follow the square root of size."""
    documents = read_documents(spark, sf_dir)
    sizes = source_sizes(documents)
    return mix_sources(documents, tempered_weights(sizes), sizes)
