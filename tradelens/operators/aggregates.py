"""Grouped aggregates.

Every aggregate here is algebraic (count, sum, max), so Spark runs it as a
partial aggregate before the shuffle and a final one after: each map task
sends one row per group, not one per record, which also absorbs hot keys.
Sums of decimals are exact; means are the exact sum cast to double and
divided by the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_mean(total: Column, n: Column) -> Column:
    """An exact total divided by a count, as double; null when the count is 0 or null."""
    return F.when(n > 0, total.cast("double") / n)


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n_transactions") -> DataFrame:
    """Rows per group, repeats counted."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str] | str, value: str, name: str) -> DataFrame:
    """Exact sum of the non-null values per group; null when a group has none."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(name))


def avg_by(df: DataFrame, keys: Sequence[str] | str, value: str, name: str) -> DataFrame:
    """Mean of the non-null values per group, as double; null when a group has none."""
    return (df.groupBy(*_keys(keys))
            .agg(F.sum(value).alias("__total"), F.count(value).alias("__n"))
            .select(*_keys(keys), exact_mean(F.col("__total"), F.col("__n")).alias(name)))


def max_by_key(df: DataFrame, keys: Sequence[str] | str, value: str | Column, name: str,
               floor=None) -> DataFrame:
    """Largest non-null value per group, raised to ``floor`` when one is given.

    With a floor, a group whose values are all null or below it reports the floor.
    """
    value = F.col(value) if isinstance(value, str) else value
    best = F.max(value)
    if floor is not None:
        best = F.greatest(best, F.lit(floor).cast(df.select(value).schema[0].dataType))
    return df.groupBy(*_keys(keys)).agg(best.alias(name))


def mean_state(df: DataFrame, keys: Sequence[str] | str, value: str) -> DataFrame:
    """Additive mean state per group: ``n`` non-null values and their exact ``total``.

    States of any split of the rows add up field by field, so a stored state
    table can be merged with new data without rescanning history.
    """
    return df.groupBy(*_keys(keys)).agg(F.count(value).alias("n"), F.sum(value).alias("total"))


def merge_means(states: DataFrame, keys: Sequence[str] | str, name: str = "avg_trade_usd") -> DataFrame:
    """Add mean states per group and divide: ``n``, ``total`` and the mean as double."""
    return (states.groupBy(*_keys(keys))
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .withColumn(name, exact_mean(F.col("total"), F.col("n"))))
