"""Session-level helpers shared by the jobs: the shared work folder and
written tables that cut lineage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Every job writes its tables below it, so they survive the loss of an executor
    and are visible to all of them.  Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/agora/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, so later steps read
    the stored rows instead of recomputing the lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The declared schema also types partition columns, which are not inferred.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ship_by_value(module_name: str) -> None:
    """Serialize the Python functions of ``module_name`` by value, so executors
    run them without having this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, without shuffling the rows
    whose key is null.

    Such rows can never match, and in a shuffle join every null key hashes to
    the same task, so a key that is mostly null (anonymous requests, logouts,
    erased authors) would pile into one task.  They bypass the join instead and
    get nulls for the right side's columns.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull())
    return matched.unionByName(unmatched, allowMissingColumns=True)
