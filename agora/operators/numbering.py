"""Dense 1..n numbering of a whole table in a given order, without one task.

A global ``row_number()`` with no partition moves every row to one task.
Instead the rows are range-partitioned on the order (Spark samples the keys for
balanced ranges), each range is pinned with a reliable checkpoint, the ranges
are counted (one row per range), the counts become running offsets, and each
row's number is its range offset plus its position within the range.
The order must be total (end it with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, counted: Column | None = None
) -> DataFrame:
    """``df`` with its numbers as column ``name``; only rows where ``counted`` holds get one."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_counted", F.lit(True) if counted is None else counted)
        .repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    counts = ranged.groupBy("_range").agg(F.count_if("_counted").alias("_n"))
    # One row per range: the running offset is computed over at most n rows.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_pos", F.count_if("_counted").over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, F.when(F.col("_counted"), F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_range", "_pos", "_offset", "_counted")
    )
