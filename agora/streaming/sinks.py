"""Retry-safe micro-batch outputs.

A table written per micro-batch lives in ``<root>/batch_id=<n>`` folders; a
retried batch overwrites its own folder with the same rows, so nothing counts
twice.  Versioned tables record each finished version and its folder in a small
log.  A version is written to a folder of its own and logged afterwards, so a crash
in between, or a retry, never touches one that readers know.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

VERSION_LOG = StructType([StructField("version", LongType()), StructField("path", StringType())])


def write_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write ``df`` as the folder of ``batch_id`` (replacing a retried attempt)."""
    path = f"{root}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _logged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows below ``path``; none before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders of a table, with ``batch_id`` as a column."""
    return _logged(spark, root, StructType(schema.fields + [StructField("batch_id", LongType())]))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest finished version below ``before`` (any when None), or None."""
    log = _logged(spark, f"{root}/_versions", VERSION_LOG)
    if before is not None:
        log = log.where(F.col("version") < F.lit(before))
    return log.agg(F.max("version")).first()[0]


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``df`` as ``version`` and record it as finished."""
    spark = df.sparkSession
    path = f"{root}/v={version}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.createDataFrame([(version, path)], VERSION_LOG).coalesce(1).write.mode("append").parquet(
        f"{root}/_versions"
    )
    return spark.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, root: str, schema: StructType, version: int | None) -> DataFrame:
    """The rows of a finished version; none for the version None."""
    if version is None:
        return spark.createDataFrame([], schema)
    # A retried batch logs its version again, with the same rows in another folder.
    path = _logged(spark, f"{root}/_versions", VERSION_LOG).where(F.col("version") == version).agg(F.max("path")).first()[0]
    return spark.read.schema(schema).parquet(path)
