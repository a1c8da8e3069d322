"""Sessions from login to logout, and the requests made while each was open.

A request belongs to the latest-started session of its token that was open at its time.
Clocks disagree with the order of arrival now and then, so sessions of a token can overlap.

One sweep over sessions and requests by time finds, for each request, the latest-started
session begun by then, and whether any session begun by then was still open.  That settles
all requests but those whose latest-started session had ended while an earlier-started one
had not.  Only these are joined to the sessions of their token, by day, so that neither a token
with very many sessions nor one with very many requests meets itself in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.sessions import session_events
from agora.operators.sweeps import running_max
from agora.runtime import write_table

SESSION_COLUMNS = ["opened_seq", "token", "user_id", "opened_at", "closed_at"]


def all_sessions(log: DataFrame, users: DataFrame) -> DataFrame:
    """Every session ever started, with the time of the logout that ended it (null while open)."""
    events = session_events(log, users).where(F.col("outcome").isin("started", "closed"))
    started = F.col("outcome") == "started"
    # A login at the same place in the log as a logout comes first.
    events = events.withColumn("turn", F.when(started, 0).otherwise(1))
    swept = running_max(events, "token", ["seq", "turn"], {"opened_seq": F.when(started, F.col("seq"))})
    ends = swept.where(~started).select("opened_seq", F.col("ts").alias("closed_at"))
    return (
        events.where(started)
        .select(F.col("seq").alias("opened_seq"), "token", "user_id", F.col("ts").alias("opened_at"))
        .join(ends, "opened_seq", "left")
        .select(*SESSION_COLUMNS)
    )


def _open_at(ts: str = "ts"):
    return (F.col("opened_at") <= F.col(ts)) & (F.col("closed_at").isNull() | (F.col(ts) < F.col("closed_at")))


def session_of_requests(sessions: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """``seq, ts, opened_seq`` of every request made in a session."""
    lasting = sessions.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))
    begun = lasting.select(
        "token", F.col("opened_at").alias("ts"), F.lit(0).alias("turn"), F.col("opened_seq").alias("seq"), "closed_at"
    )
    made = requests.where(F.col("token").isNotNull()).select("token", "ts", F.lit(1).alias("turn"), "seq")
    is_session, forever = F.col("turn") == 0, F.to_timestamp_ntz(F.lit("9999-12-31"))
    swept = write_table(
        running_max(
            begun.unionByName(made, allowMissingColumns=True),
            "token",
            ["ts", "turn", "seq"],
            {
                "latest": F.when(is_session, F.struct(F.col("seq").alias("opened_seq"), F.col("closed_at"))),
                "open_until": F.when(is_session, F.coalesce("closed_at", forever)),
            },
        ).where(~is_session & (F.col("open_until") > F.col("ts"))),
        f"{folder}/swept",
    )
    in_latest = F.col("latest.closed_at").isNull() | (F.col("ts") < F.col("latest.closed_at"))
    settled = swept.where(in_latest).select("seq", "ts", "latest.opened_seq")

    others = swept.where(~in_latest).select("seq", "ts", "token", F.to_date("ts").alias("day"))
    spans = others.groupBy("token").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    first = F.greatest(F.to_date("opened_at"), F.col("first_day"))
    last = F.least(F.coalesce(F.to_date("closed_at"), F.col("last_day")), F.col("last_day"))
    by_day = (
        lasting.join(spans, "token").where(first <= last)
        .select("token", "opened_seq", "opened_at", "closed_at", F.explode(F.sequence(first, last)).alias("day"))
    )
    found = others.join(by_day, ["token", "day"]).where(_open_at()).groupBy("seq", "ts").agg(F.max("opened_seq").alias("opened_seq"))
    return settled.unionByName(found)


def session_history(log: DataFrame, users: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Every session with the number of requests made in it and the time of the last one."""
    sessions = write_table(all_sessions(log, users), f"{folder}/sessions")
    use = session_of_requests(sessions, requests, folder).groupBy("opened_seq").agg(
        F.count(F.lit(1)).alias("requests"), F.max("ts").alias("last_request_at")
    )
    return sessions.join(use, "opened_seq", "left").select(
        *SESSION_COLUMNS, F.coalesce("requests", F.lit(0).cast("long")).alias("requests"), "last_request_at"
    )
