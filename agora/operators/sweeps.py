"""Running values along each key's rows, for keys that may hold a large share of all rows.

A window per key would put all rows of a key into one task.  Here the rows are dealt out by
ranges of key and order, so a hot key spans several tasks.  Each task runs over its part of
a key, and what the parts before it came to (one row per part) is handed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(df: DataFrame, key: str, order: list[str], values: dict[str, Column], partitions: int | None, total, join) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.withColumns(values).repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    upto_here = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = rows.groupBy("_range", key).agg(*(total(name).alias(f"_{name}") for name in values))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_range", key, *(total(f"_{name}").over(before).alias(f"_{name}") for name in values))
    return (
        rows.withColumns({name: total(name).over(upto_here) for name in values})
        .join(carried, ["_range", key])
        .withColumns({name: join(F.col(name), F.col(f"_{name}")) for name in values})
        .drop("_range", *(f"_{name}" for name in values))
    )


def running_max(df: DataFrame, key: str, order: list[str], values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """``df`` with a column for each of ``values``: the greatest value among the rows of the same
    key up to this one, in ``order``; null before the first value.  The order must be total."""
    return _running(df, key, order, values, partitions, F.max, F.greatest)


def running_sum(df: DataFrame, key: str, order: list[str], values: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Like :func:`running_max`, with the sum of the values (which aren't null) up to each row."""
    return _running(df, key, order, values, partitions, F.sum, lambda here, before: here + F.coalesce(before, F.lit(0)))
