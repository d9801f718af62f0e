"""Streaming aggregations over arriving trade files.

Sources are Spark's file stream sources, which record the files each
micro-batch took in the query's checkpoint. Aggregation state is
checkpointed too, so a stopped query restarts where it left off: no line is
counted twice or missed.

Results go to a changelog folder in ``update`` mode: each micro-batch writes
only the groups it changed, into its own ``epoch=N`` folder, overwriting it
if the batch is replayed after a failure (so the write is idempotent).
``read_changelog`` takes each group's latest row. The result's size follows
the number of groups (years, flows, days), never the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators.aggregates import exact_mean
from tradelens.plans.reports import count_per_flow_year, count_per_year
from tradelens.sources.lines import parse_lines
from tradelens.sources.tables import table_path


# A file that arrives late keeps its old date; by default Spark ignores it for good after a week.
MAX_FILE_AGE = "36500d"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored Parquet table: its existing files, then any that arrive.

    A table stored as a single file is streamed through its folder with a
    file-name filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder.rstrip("/"))


def read_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files arriving in ``folder`` as ``(file_name, value)`` lines.

    Files are taken oldest first; lines end at ``\\n`` and one final
    ``\\r`` is removed by the parser.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")


def year_count_updates_from_lines(lines: DataFrame) -> DataFrame:
    """Running line counts per parsed year (a null year for unparseable ones), headers dropped."""
    return count_per_year(parse_lines(lines))


def flow_year_count_updates(records: DataFrame) -> DataFrame:
    """Running row counts per flow and year."""
    return count_per_flow_year(records)


def average_value_per_year_updates(records: DataFrame) -> DataFrame:
    """Running mean trade value per year, from a running count and exact total."""
    state = records.groupBy("year").agg(F.sum("trade_usd").alias("total"), F.count("trade_usd").alias("n"))
    return state.select("year", exact_mean(F.col("total"), F.col("n")).alias("avg_trade_usd"))


def daily_load_count_updates(records: DataFrame) -> DataFrame:
    """Running row counts per UTC day of loading, in one-day tumbling windows.

    There is no watermark: rows arriving late and out of order still count
    in their day. State holds one counter per day, so it grows with the
    calendar, not with the data.
    """
    counts = records.groupBy(F.window("loaded_at", "1 day")).agg(F.count(F.lit(1)).alias("n_transactions"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "n_transactions")


# State partitions for aggregations by year, flow or day. Their state does not
# grow with the data, so a small fixed number suits any input size.
STATE_PARTITIONS = 8


def run_to_changelog(updates: DataFrame, checkpoint_path: str, output_path: str,
                     available_now: bool = True, processing_time: str | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Run a streaming aggregation into a changelog folder, checkpointing its progress.

    With ``available_now`` the query processes everything that has arrived
    and stops (the call waits for it); otherwise it keeps running on the
    given processing-time trigger and the running query is returned.
    ``state_partitions``, by default the session's shuffle partitions, applies
    when the checkpoint is new; a restarted query keeps the count stored there.
    """
    out = output_path.rstrip("/")
    spark = updates.sparkSession
    # Gives the changelog its columns, also if nothing has arrived yet.
    spark.createDataFrame([], updates.schema).write.mode("ignore").parquet(f"{out}/epoch=-1")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or previous))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if available_now:
        query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, output_path: str, keys: Sequence[str]) -> DataFrame:
    """Each group's latest row in a changelog folder: the current result of the stream."""
    log = spark.read.parquet(output_path)
    values = [c for c in log.columns if c not in (*keys, "epoch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{v}").alias(v) for v in values])
