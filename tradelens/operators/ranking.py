"""Best-per-group and top-k rankings, and ordering by key text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def best_per_group(df: DataFrame, keys: Sequence[str], measure: str, tiebreak: str,
                   payload: Sequence[str] = ()) -> DataFrame:
    """The row with the largest ``measure`` in each group, as one aggregate.

    Ties go to the ``tiebreak`` value first in code-point order, a null
    tiebreak losing every tie; rows with a null measure rank last. The winner
    is the minimum of one ordered struct, so the work is a plain grouped
    aggregate: map tasks keep one candidate per group before the shuffle, and
    no task ever holds a whole group.
    """
    m, t = F.col(measure), F.col(tiebreak)
    carried = list(dict.fromkeys([tiebreak, measure, *payload]))
    best = F.min(F.struct(
        m.isNull().alias("__m_null"), (-m).alias("__m_neg"), t.isNull().alias("__t_null"),
        *[F.col(c).alias(c) for c in carried],
    )).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in carried])


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must make the ranking total (end it with a unique tiebreak).
    Spark plans the ``rank <= k`` filter as a WindowGroupLimit on both sides
    of the shuffle, so each map task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def order_by_key_text(df: DataFrame, keys: Sequence[str], position_col: str | None = None) -> DataFrame:
    """Order rows by the text of their keys in code-point order, as report files are ordered.

    So ``999`` follows ``2020``. With ``position_col`` the 1-based place is
    added as a column; that numbering is one window, meant for report-sized
    results.
    """
    text_keys = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    if position_col is None:
        return df.orderBy(*text_keys)
    w = Window.orderBy(*text_keys)
    return df.withColumn(position_col, F.row_number().over(w).cast("int"))


def number_in_order(df: DataFrame, order: Sequence[Column | str], path: str, position_col: str = "position") -> DataFrame:
    """Number all rows from 1 in sort order, though no task sees them all.

    Rows are dealt into ranges, sorted there and written to ``path``; a row's
    position is its place in its range plus the sizes of the ranges before.
    ``order`` must tell all rows apart, else equal ones get positions in any order.
    """
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumns({"__range": F.spark_partition_id(), "__place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
     .write.parquet(path))
    placed = df.sparkSession.read.parquet(path)
    # One row for each range.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
               .select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before")))
    return placed.join(offsets, "__range").select((F.col("__before") + F.col("__place") + 1).alias(position_col), *df.columns)
