"""Submissions validated as they stream in, and published with fresh ids.

Each micro-batch checks its rows against the static tables and numbers its accepted
rows by ``seq`` after the highest id on record.  One publication adds the accepted rows to
their table, the others to its quarantine, and moves the record of the highest id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agora.operators.ingest import accepted_and_rejected, assign_ids
from agora.runtime import write_table
from agora.sources import snapshots
from agora.sources.snapshots import Stored
from agora.streaming.publication import publish_batches

OUTCOME = ["seq", "status", "reason", "id", "created_at"]


def start_ingest(
    stream: DataFrame,
    check: Callable[[DataFrame], DataFrame],
    table: str,
    stored: Stored,
    home: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """``check`` adds the ``reason`` column to a batch of submissions for ``table``.

    ``stored`` is the table to begin with, where ``home`` has none yet.
    """
    spark = stream.sparkSession

    def build(batch: DataFrame, tables: dict[str, Stored], number: int) -> str:
        tables = {table: stored} | tables
        path = f"{home}/outcomes/{number}-{uuid.uuid4().hex}"
        outcomes = write_table(assign_ids(check(batch), tables[table].max_id or 0), path)
        added = accepted_and_rejected({table: outcomes}) | {f"{table}_outcomes": outcomes.select(*OUTCOME)}
        return snapshots.write_snapshot(spark, home, base=tables, appended=added)

    return publish_batches(stream, home, build, checkpoint, trigger)


def outcomes(spark: SparkSession, home: str, table: str) -> DataFrame:
    """Outcome of every submission read so far (``seq, status, reason, id, created_at``)."""
    return snapshots.read_snapshot(spark, snapshots.current_snapshot(spark, home))[f"{table}_outcomes"]
