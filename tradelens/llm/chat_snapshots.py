"""Chat formatting: render each logged conversation once, without the shorter snapshots of it.

Chat services log the whole history again after every turn, so the log holds
many conversations that are prefixes of longer ones. Each prefix gets a hash;
a conversation whose full hash is some longer conversation's prefix hash is
dropped, and so are later copies of an equal conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import read_documents


def _content_hash(seed: int, *before: Column) -> Column:
    """Hash of a turn's role and text in which a null differs from any string."""
    role, text = F.col("role"), F.col("text")
    return F.xxhash64(F.lit(seed), *before, role.isNull(), role, text.isNull(), text)


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, n (turns so far) and the hash pair (h1, h2) of the first n turns.

    Only hashes are shuffled. A prefix's hash is the exclusive or of its
    turns' hashes, each salted with the turn's position.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", _content_hash(0).alias("content"))
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    same = (F.lag("content").over(order) == F.col("content")) & F.lag("turn").over(order).eqNullSafe(F.col("turn"))
    numbered = (turns.withColumn("again", F.coalesce(same, F.lit(False))).where("NOT again")
                .withColumn("n", F.row_number().over(order)))
    return numbered.select("conv_id", "n", *(
        F.bit_xor(F.xxhash64(F.lit(seed), "n", "content")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        .alias(f"h{seed}") for seed in (1, 2)))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that no other one contains as a prefix.

    Of equal conversations the smallest conv_id stays; ``n_copies`` counts them.
    """
    prefixes = turn_prefixes(conversations)
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("last"))
    whole = (last.groupBy("last").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
             .select("conv_id", "n_copies", "last.*"))
    is_last = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("n"))) == 1
    shorter = (prefixes.withColumn("is_last", is_last).where("NOT is_last")
               .groupBy("n", "h1", "h2").agg(F.count("*").alias("times")))
    return (whole.join(shorter, ["n", "h1", "h2"], "left_anti")
            .select("conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, n_copies, text.

    Each turn becomes ``<|role|>``, a newline, its text and ``<|end|>``; a
    ``<|`` inside a role or text is written ``< |``, so that no turn can forge a
    marker. Turns are in order of ``turn`` (null first); turns that share a
    number are all kept, in order of a hash of their content, and an exact
    repeat of a turn counts once. A null role or text is rendered empty. Rows
    without a conv_id belong to no conversation. Further columns are ignored.
    """
    safe = [F.replace(F.coalesce(F.col(c), F.lit("")), F.lit("<|"), F.lit("< |")) for c in ("role", "text")]
    turn = F.concat(F.lit("<|"), safe[0], F.lit("|>\n"), safe[1], F.lit("<|end|>\n"))
    rendered = conversations.select("conv_id", F.struct("turn", _content_hash(0).alias("content"),
                                                        turn.alias("rendered")).alias("turn"))
    return (rendered.join(maximal_conversations(conversations), "conv_id")
            .groupBy("conv_id").agg(F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
                                    F.sort_array(F.collect_set("turn")).alias("turns"))
            .select("conv_id", "n_turns", "n_copies",
                    F.concat_ws("", F.col("turns.rendered")).alias("text")))


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training texts of the logged conversations, snapshots collapsed."""
    return render_conversations(read_documents(spark, sf_dir, "conversations"))
