"""Sharding by vector bin packing: bytes, words and rows are balanced together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import checkpointed, read_documents

# A text's copies are packed as a group of their own from this part of a shard on.
OWN_PART = 1 / 64
# Bins per shard for all smaller groups.
BINS = 256
MEASURES = ("size", "words", "rows")
# Bytes count most in a placement, since the shards' sizes must come out near equal.
IMPORTANCE = np.array([200.0, 1.0, 1.0])


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``items`` (one column per measure).

    Large items first, each goes where the dot product of its measures with the
    shard's residual capacity is highest; ties go to the first shard.
    """
    vectors = items * shards / np.maximum(items.sum(axis=0), 1)
    residual = np.ones((shards, items.shape[1]))
    placed = np.zeros(len(items), np.int32)
    for i in np.argsort(-vectors[:, 0], kind="stable"):
        placed[i] = shard = int(np.argmax(residual @ (vectors[i] * IMPORTANCE)))
        residual[shard] -= vectors[i]
    return placed


def assign_shards(documents: DataFrame, shards: int = 24, slices: int = 64) -> DataFrame:
    """All columns of the documents plus size, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none). Equal
    texts form a group and share a shard, unless the group exceeds a shard's
    share, when it is split into one part for every shard. Small groups are first
    gathered into a fixed number of bins, so the driver packs at most a few
    thousand items however many documents there are. ``slot`` numbers a
    shard's rows from 0 without gaps. Input columns with the added names are
    replaced; repeated rows are rows like any other.
    """
    added = {"size", "shard", "slot"}
    text = F.col("text")
    measured = documents.select(
        F.struct(*[documents[c] for c in documents.columns if c.lower() not in added]).alias("row"),
        F.xxhash64(text.isNull(), text).alias("group"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"))
    slim = checkpointed(measured.select(
        "group", "size", F.coalesce(F.regexp_count("row.text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("words"),
        F.xxhash64("row.doc_id").alias("id_hash")))
    total = slim.agg(F.sum("size"), F.sum("words"), F.count("*")).first()
    groups = slim.groupBy("group").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                       F.count("*").alias("rows"))
    share = F.greatest(*(F.col(m) * float(shards) / F.lit(float(t or 1)) for m, t in zip(MEASURES, total)))
    # At most shards / OWN_PART groups a measure can be this large.
    large = checkpointed(groups.withColumn("share", share).where(F.col("share") >= OWN_PART)
                         .select(F.col("group").alias("large"), F.when(F.col("share") > 1, shards).otherwise(1).alias("parts")))

    def items(frame: DataFrame, id_hash: str) -> DataFrame:
        """Adds the item of each row: a part of a large group, or a bin."""
        part = F.pmod(F.col(id_hash), F.col("parts"))
        return (frame.join(F.broadcast(large), F.col("group") == F.col("large"), "left")
                .withColumn("part", F.coalesce(part, F.lit(-1)).cast("int"))
                .withColumn("item", F.coalesce("large", F.pmod(F.col("group"), F.lit(shards * BINS)))))

    packed = (items(slim, "id_hash").groupBy("item", "part")
              .agg(F.sum("size"), F.sum("words"), F.count("*")).orderBy("item", "part").collect())
    places = pack(np.array([r[2:] for r in packed], float).reshape(-1, 3), shards)
    table = documents.sparkSession.createDataFrame(
        [(r[0], r[1], int(s)) for r, s in zip(packed, places)], "item long, part int, shard int")
    table = F.broadcast(table)

    piece = F.pmod(F.col("id_hash"), F.lit(slices)).cast("int")
    counts = (items(slim, "id_hash").join(table, ["item", "part"]).groupBy("shard", piece.alias("piece"))
              .agg(F.count("*").alias("rows")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    placed = (items(measured.withColumn("id_hash", F.xxhash64("row.doc_id")), "id_hash")
              .join(table, ["item", "part"]).select("row", "size", "shard", piece.alias("piece")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("row.doc_id"))
    return (placed.withColumn("nth", within).join(F.broadcast(starts), ["shard", "piece"])
            .select("row.*", "size", "shard", (F.col("start") + F.col("nth") - 1).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard of 24, with its size and checksum."""
    text = F.col("text")
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    return assign_shards(documents).select(
        "doc_id", "size", F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
