"""Sessions from the login log, and requests attributed to logged-in users.

Per token (compared exactly) the log is a small state machine, read in ``seq``
order with ``open`` before ``close`` at equal ``seq``: a valid ``open`` (its user
exists) starts a session when none is open and is ignored while one is; a
``close`` ends the open session and otherwise does nothing.  Because every
close leaves the token closed, an open starts a session exactly when it is the
first valid open after the latest close before it.  One window per token
carries that latest close forward, so the whole log is processed with one
shuffle by token and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.runtime import left_join_on_key

# Request kinds that need a logged-in user: (method, path), compared exactly.
GUARDED_ACTIONS = [
    ("POST", "/vote"),
    ("GET", "/createPost"),
    ("POST", "/createPost"),
    ("POST", "/createComment"),
]
LOGIN_PATH = "/auth/login"


def session_events(log: DataFrame, users: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every distinct row with its ``outcome``: started, in_use (an open while a
    session is open), unknown_user, closed (a close that ended a session) or noop
    (a close with nothing open); ``open_at_end`` marks a start never closed.

    The log is range-partitioned by ``(token, seq)`` and pinned, so a token with
    a huge log spans several partitions instead of one task.  Each segment (one
    token inside one partition) is replayed locally with running counts; a
    segment's summary says whether it closes and which open it leaves running,
    and a small window over those summaries hands each segment the session open
    when it begins.  Every close leaves the token closed, so an open starts a
    session exactly when nothing is open before it.
    """
    spark = log.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("user_known"))
    is_open = F.col("action") == F.lit("open")
    is_close = F.col("action") == F.lit("close")
    rows = (
        left_join_on_key(log.dropDuplicates(["seq"]), known, "user_id")
        .withColumn("valid_open", is_open & F.col("user_known").isNotNull())
        .withColumn("is_close", is_close)
        # open sorts before close at equal seq
        .withColumn("close_last", F.when(is_open, 0).otherwise(1))
        .repartitionByRange(n, "token", "seq", "close_last")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    segment = Window.partitionBy("_range", "token").orderBy("seq", "close_last")
    upto_here = segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = segment.rowsBetween(Window.unboundedPreceding, -1)
    after = segment.rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("valid_so_far", F.sum(F.col("valid_open").cast("long")).over(upto_here))
    at_last_close = F.max(F.when(F.col("is_close"), F.col("valid_so_far"))).over(before)
    rows = (
        rows.withColumn("closed_before", at_last_close.isNotNull())
        .withColumn("since_close", F.col("valid_so_far") - F.coalesce(at_last_close, F.lit(0).cast("long")))
        .withColumn("closed_after", F.coalesce(F.max(F.col("is_close").cast("int")).over(after), F.lit(0)) == 1)
    )
    # First valid open since the segment's last close (or its start), still open at its end.
    leaves_open = F.col("valid_open") & (F.col("since_close") == 1) & ~F.col("closed_after")
    summaries = rows.groupBy("_range", "token").agg(
        F.max(F.col("is_close").cast("int")).alias("closes"),
        F.max(F.when(leaves_open, F.struct("seq", "user_id", "ts"))).alias("left_open"),
    )
    by_range = Window.partitionBy("token").orderBy("_range")
    epoch = F.sum("closes").over(by_range.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summaries = summaries.withColumn("epoch", epoch)
    in_epoch = Window.partitionBy("token", "epoch").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summaries = summaries.withColumn("running", F.first("left_open", ignorenulls=True).over(in_epoch))
    carried = summaries.select(
        "_range", "token",
        F.lag("running").over(by_range).alias("open_before"),
        F.coalesce(
            F.max("closes").over(by_range.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)
        ).alias("closes_later"),
    )
    rows = rows.join(carried, ["_range", "token"])
    nothing_open = F.col("closed_before") | F.col("open_before").isNull()
    outcome = (
        F.when(is_open & ~F.col("valid_open"), F.lit("unknown_user"))
        .when(F.col("valid_open") & (F.col("since_close") == 1) & nothing_open, F.lit("started"))
        .when(F.col("valid_open"), F.lit("in_use"))
        .when((F.col("since_close") > 0) | ~nothing_open, F.lit("closed"))
        .otherwise(F.lit("noop"))
    )
    return rows.withColumn("outcome", outcome).select(
        "seq", "ts", "action", "user_id", "token", "outcome",
        (
            (F.col("outcome") == "started") & ~F.col("closed_after") & (F.col("closes_later") == 0)
        ).alias("open_at_end"),
    )


def open_sessions(log: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions open after the whole log: ``token, user_id, opened_seq, opened_at``."""
    return (
        session_events(log, users)
        .where(F.col("open_at_end"))
        .select("token", "user_id", F.col("seq").alias("opened_seq"), F.col("ts").alias("opened_at"))
    )


def rejected_opens(log: DataFrame, users: DataFrame) -> DataFrame:
    """Opens that start no session, with reason ``unknown_user`` or ``token_in_use``."""
    return (
        session_events(log, users)
        .where(F.col("outcome").isin("unknown_user", "in_use"))
        .select(
            "seq", "token", "user_id",
            F.when(F.col("outcome") == "unknown_user", F.lit("unknown_user"))
            .otherwise(F.lit("token_in_use"))
            .alias("reason"),
        )
    )


def session_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Open sessions whose user exists, with the user's public columns."""
    return sessions.join(
        users.select(
            F.col("id").alias("user_id"),
            "username",
            F.col("created_at").alias("user_created_at"),
            F.col("updated_at").alias("user_updated_at"),
        ),
        "user_id",
    ).select("token", "user_id", "username", "user_created_at", "user_updated_at")


def attribute_requests(requests: DataFrame, logged_in: DataFrame) -> DataFrame:
    """Every request with the user of its token (exact match), else nulls."""
    return left_join_on_key(
        requests.select("seq", "ts", "method", "path", "token"),
        logged_in.select("token", "user_id", "username"),
        "token",
    ).select("seq", "ts", "method", "path", "user_id", "username")


def guarded(requests: DataFrame) -> DataFrame:
    """Requests whose (method, path) is one that needs a login."""
    cond = F.lit(False)
    for method, path in GUARDED_ACTIONS:
        cond = cond | ((F.col("method") == F.lit(method)) & (F.col("path") == F.lit(path)))
    return requests.where(cond)


def authorized_actions(attributed: DataFrame) -> DataFrame:
    """Guarded requests with their user id and whether they are allowed."""
    return guarded(attributed).select(
        "seq", "path", "user_id", F.col("user_id").isNotNull().alias("allowed")
    )


def name_index(table: DataFrame, name_col: str) -> DataFrame:
    """``name_key, id``: the smallest id per case-insensitive name."""
    return table.groupBy(name_key(F.col(name_col)).alias("name_key")).agg(
        F.min("id").alias("id")
    )


def resolve_usernames(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Login attempts with the account their username names, ignoring case."""
    attempts = requests.where(
        (F.col("method") == F.lit("POST")) & (F.col("path") == F.lit(LOGIN_PATH))
    ).withColumn("name_key", name_key(F.col("username")))
    return left_join_on_key(attempts, name_index(users, "username"), "name_key").select(
        "seq", "username", F.col("id").alias("user_id"), F.col("id").isNotNull().alias("found")
    )
