"""Report files: headerless, tab-separated text lines in key text order.

This is the output format of the trade jobs: one ``key<TAB>value`` line per
result row, keys ordered by their text (so ``999`` follows ``2020``).
Reports are grouped results, bounded by the number of distinct keys, so a
single output file is the default; ``single_file=False`` writes a range-
partitioned, globally ordered set of part files for large results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.text import key_text

_LINE = "line"
_ORDER = "__order"


def report_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str] | None = None) -> DataFrame:
    """Render rows as report lines plus their sort key.

    Each field is its text, a null as an empty field; fields are joined with a
    tab. Rows sort by the text of their keys.
    """
    values = [c for c in df.columns if c not in keys] if values is None else list(values)
    return df.select(
        F.concat_ws("\t", *[key_text(c) for c in [*keys, *values]]).alias(_LINE),
        F.concat_ws("\t", *[key_text(k) for k in keys]).alias(_ORDER),
    )


def write_report(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str] | None = None,
                 *, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as a tab-separated report at ``path``.

    An existing output folder is refused unless ``mode`` says otherwise. With
    ``single_file`` the rows meet in one writer task, so reserve it for
    grouped results.
    """
    lines = report_lines(df, keys, values)
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions(_ORDER, _LINE)
    else:
        ordered = lines.orderBy(_ORDER, _LINE)
    ordered.select(_LINE).write.mode(mode).text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as ``(line_no, line)``, ``line_no`` from 1 in file order.

    Position is recovered from the file name, the split's start offset and
    the row's place within its split, then numbered by one window over the
    (small) report.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias(_LINE),
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
    )
    order = Window.orderBy("__file", "__block", "__pos")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), _LINE)
