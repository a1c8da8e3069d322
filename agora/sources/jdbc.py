"""Relational database export and parallel read-back through JDBC.

Reads split the key range into ``partitions`` slices, one query per slice,
so a large table is fetched by many tasks at once.  The bounds come from one
aggregate query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 mode: str = "overwrite", batch_size: int = 10_000) -> None:
    (
        df.write.mode(mode)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def read_by_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``key``."""
    props = properties or {}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=partitions, properties=props,
    )
