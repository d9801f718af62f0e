"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_by(df: DataFrame, keys: Sequence[str], value: str, path: str) -> DataFrame:
    """The keys, ``n`` and exact ``median`` (double) of every group's values, though no task sees a whole group.

    Of an even number of values it is the mean of the middle two. Null values
    do not count; rows with a null key belong to no group.

    Equal values are counted first. The counts are dealt into sorted ranges and
    written to ``path``, so that ranges stay the same when they are read twice:
    once for their sizes, and once for those few that hold a group's middle.
    """
    counted = df.dropna(subset=[*keys, value]).groupBy(*keys, F.col(value).cast("double").alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    counted.repartitionByRange(*keys, "__value").withColumn("__range", F.spark_partition_id()).write.parquet(path)
    dealt = df.sparkSession.read.parquet(path)
    group = Window.partitionBy(*keys)  # one row for each range
    before = F.sum("__size").over(group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = (dealt.groupBy(*keys, "__range").agg(F.sum("__n").alias("__size"))
             .select(*keys, "__range", "__size", F.coalesce(before, F.lit(0)).alias("__before"), F.sum("__size").over(group).alias("n"))
             .withColumns({"__low": F.expr("(n + 1) div 2"), "__high": F.expr("n div 2 + 1")})
             .where("__before < __high AND __before + __size >= __low").drop("__size"))
    last = F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys, "__range").orderBy("__value"))
    middle = (dealt.join(sizes, [*keys, "__range"]).withColumn("__last", last)
              .where("__last >= __low AND __last - __n < __high"))
    # The lower and the upper middle value are one and the same, or the smallest and largest row left.
    return middle.groupBy(*keys).agg(F.first("n").alias("n"), ((F.min("__value") + F.max("__value")) / 2).alias("median"))
