"""Streamed requests attributed to users against one fixed snapshot of open
sessions, appended through the exactly-once file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agora.operators.sessions import attribute_requests


def start_attribution(stream: DataFrame, logged_in: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None):
    """``logged_in`` is a stored ``token, user_id, username`` snapshot."""
    return (
        attribute_requests(stream, logged_in)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
