"""Open sessions kept current from a stream of logins and logouts.

What a login or logout does depends on all rows of its token in ``seq`` order, and files
may arrive in any order.  So each micro-batch adds its rows to the stored log and replays the
log of the tokens that it touches, with the replay of the batch job, which spreads a
token with a very long log over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.sessions import open_sessions
from agora.sources import snapshots
from agora.sources.snapshots import Stored
from agora.streaming.publication import add_changes, current_rows, new_rows, publish_batches


def start_sessions(stream: DataFrame, users: DataFrame, home: str, checkpoint: str, trigger: dict | None = None):
    """Publish the session log read so far and the open session of each token in ``home``."""
    spark = stream.sparkSession

    def build(batch: DataFrame, tables: dict[str, Stored], number: int) -> str:
        logged = snapshots.listed_tables(
            spark, snapshots.write_snapshot(spark, home, base=tables, appended={"session_log": batch})
        )
        touched = new_rows(spark, "session_log", logged).select("token").distinct()
        log = snapshots.read_stored(spark, "session_log", logged["session_log"])
        replayed = open_sessions(log.join(touched, "token", "left_semi"), users)
        # A token without an open session gets a row of nulls, which replaces its earlier one.
        return add_changes(home, logged, "session_changes", touched.join(replayed, "token", "left"), "token", number)

    return publish_batches(stream, home, build, checkpoint, trigger)


def current_sessions(spark: SparkSession, home: str) -> DataFrame:
    return current_rows(spark, home, "session_changes", "token").where(F.col("opened_seq").isNotNull())
