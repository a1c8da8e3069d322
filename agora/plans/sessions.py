"""Session jobs: open sessions from the login log, logins resolved to accounts,
and requests attributed to the user of their session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.paths import requested_community_name
from agora.operators import sessions
from agora.operators.feeds import top_per_community
from agora.plans.common import cards, load, run_dir
from agora.plans.feeds import CARDS_SQL
from agora.runtime import left_join_on_key, write_table

# Per token, rows in (seq, open before close) order; the running count of valid
# opens at the latest earlier close tells whether an open starts a session.
SESSION_EVENTS_SQL = r"""
events AS (
  SELECT *, valid_so_far - coalesce(max(CASE WHEN action = 'close' THEN valid_so_far END) OVER (
              PARTITION BY token ORDER BY seq, close_last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS since_close,
         coalesce(max(CASE WHEN action = 'close' THEN 1 ELSE 0 END) OVER (
              PARTITION BY token ORDER BY seq, close_last ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
            AS closed_later
  FROM (
    SELECT *, sum(CASE WHEN valid_open THEN 1 ELSE 0 END) OVER (
                PARTITION BY token ORDER BY seq, close_last ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS valid_so_far
    FROM (
      SELECT s.*, (s.action = 'open' AND s.user_id IN (SELECT id FROM users)) AS valid_open,
             CASE WHEN s.action = 'open' THEN 0 ELSE 1 END AS close_last
      FROM (SELECT DISTINCT * FROM session_log) s))
)
"""

OPEN_SESSIONS_SQL = "WITH " + SESSION_EVENTS_SQL + r"""
SELECT token, user_id, seq AS opened_seq, ts AS opened_at FROM events
WHERE valid_open AND since_close = 1 AND closed_later = 0
"""

REJECTED_SESSION_OPENS_SQL = "WITH " + SESSION_EVENTS_SQL + r"""
SELECT seq, token, user_id,
       CASE WHEN NOT coalesce(valid_open, false) THEN 'unknown_user' ELSE 'token_in_use' END AS reason
FROM events
WHERE action = 'open' AND (NOT coalesce(valid_open, false) OR since_close > 1)
"""

SESSION_USERS_SQL = "WITH " + SESSION_EVENTS_SQL + r""",
session_users AS (
  SELECT e.token, u.id AS user_id, u.username, u.created_at AS user_created_at,
         u.updated_at AS user_updated_at
  FROM events e JOIN users u ON e.user_id = u.id
  WHERE e.valid_open AND e.since_close = 1 AND e.closed_later = 0
)
"""

ATTRIBUTE_REQUESTS_SQL = SESSION_USERS_SQL + r"""
SELECT r.seq, r.ts, r.method, r.path, s.user_id, s.username
FROM requests r LEFT JOIN session_users s ON r.token = s.token
"""

AUTHORIZED_ACTIONS_SQL = SESSION_USERS_SQL + r"""
SELECT r.seq, r.path, s.user_id, s.user_id IS NOT NULL AS allowed
FROM requests r LEFT JOIN session_users s ON r.token = s.token
WHERE (r.method, r.path) IN (('POST', '/vote'), ('GET', '/createPost'), ('POST', '/createPost'),
                             ('POST', '/createComment'))
"""

RESOLVE_USERNAMES_SQL = r"""
SELECT r.seq, r.username, k.id AS user_id, k.id IS NOT NULL AS found
FROM requests r
LEFT JOIN (SELECT lower(username) AS name_key, min(id) AS id FROM users GROUP BY 1) k
  ON lower(r.username) = k.name_key
WHERE r.method = 'POST' AND r.path = '/auth/login'
"""

RESOLVE_COMMUNITY_NAMES_SQL = r"""
SELECT name, (SELECT min(c.id) FROM communities c WHERE lower(c.name) = lower(q.name)) AS community_id,
       count(*) AS requests
FROM (SELECT substr(path, 4) AS name FROM requests WHERE starts_with(path, '/r/')) q
GROUP BY name
"""


REQUESTED_COMMUNITY_FEEDS_SQL = CARDS_SQL + r""",
resolved AS (
  SELECT q.name, (SELECT min(c.id) FROM communities c WHERE lower(c.name) = lower(q.name)) AS community_id
  FROM (SELECT DISTINCT substr(path, 4) AS name FROM requests WHERE starts_with(path, '/r/')) q
)
SELECT name, CAST(rank AS INTEGER) AS rank, post_id, vote_score FROM (
  SELECT r.name, k.id AS post_id, k.vote_score,
         row_number() OVER (PARTITION BY r.name ORDER BY k.created_at DESC, k.id) AS rank
  FROM resolved r JOIN cards k ON k.community_id = r.community_id)
WHERE rank <= 25
"""


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions still open after the whole login log; writes the sessions table
    and the quarantine of ignored opens."""
    t = load(spark, root, "session_log", "users")
    run = run_dir(spark, "open_sessions")
    events = write_table(sessions.session_events(t["session_log"], t["users"]), f"{run}/events")
    write_table(
        events.where(F.col("outcome").isin("unknown_user", "in_use")).select(
            "seq", "token", "user_id",
            F.when(F.col("outcome") == "unknown_user", "unknown_user").otherwise("token_in_use").alias("reason"),
        ),
        f"{run}/rejected_opens",
    )
    return write_table(
        events.where(F.col("open_at_end")).select(
            "token", "user_id", F.col("seq").alias("opened_seq"), F.col("ts").alias("opened_at")
        ),
        f"{run}/sessions",
    )


def rejected_session_opens(spark: SparkSession, root: str) -> DataFrame:
    """Login records that open no session: unknown users or tokens in use."""
    t = load(spark, root, "session_log", "users")
    return sessions.rejected_opens(t["session_log"], t["users"])


def logged_in(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions with their existing users, written once so every request
    join reads a small stored table."""
    t = load(spark, root, "session_log", "users")
    opened = sessions.open_sessions(t["session_log"], t["users"])
    return write_table(sessions.session_users(opened, t["users"]), f"{run_dir(spark, 'session_users')}/session_users")


def session_users(spark: SparkSession, root: str) -> DataFrame:
    """Each open session token with its user."""
    t = load(spark, root, "session_log", "users")
    return sessions.session_users(sessions.open_sessions(t["session_log"], t["users"]), t["users"])


def attribute_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the logged-in user of its token, else anonymous."""
    requests = load(spark, root, "requests")["requests"]
    return sessions.attribute_requests(requests, logged_in(spark, root))


def authorized_actions(spark: SparkSession, root: str) -> DataFrame:
    """Guarded actions with their user; allowed ones and refused ones are written
    to separate tables."""
    requests = load(spark, root, "requests")["requests"]
    attributed = sessions.attribute_requests(
        sessions.guarded(requests), logged_in(spark, root)
    )
    result = write_table(sessions.authorized_actions(attributed), f"{run_dir(spark, 'authorized_actions')}/actions")
    run = run_dir(spark, "authorized_actions_split")
    write_table(result.where(F.col("allowed")), f"{run}/allowed")
    write_table(result.where(~F.col("allowed")), f"{run}/refused")
    return result


def resolve_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Every login attempt with the account its username names."""
    t = load(spark, root, "requests", "users")
    return sessions.resolve_usernames(t["requests"], t["users"])


def community_requests(spark: SparkSession, root: str) -> DataFrame:
    """``name, community_id, requests`` for every community name requested."""
    t = load(spark, root, "requests", "communities")
    names = (
        t["requests"].select(requested_community_name(F.col("path")).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name").agg(F.count(F.lit(1)).alias("requests"))
        .withColumn("name_key", F.lower("name"))
    )
    index = sessions.name_index(t["communities"], "name")
    return left_join_on_key(names, index, "name_key").select(
        "name", F.col("id").alias("community_id"), "requests"
    )


def resolve_community_names(spark: SparkSession, root: str) -> DataFrame:
    """Every requested community name resolved to a community id (or null)."""
    return community_requests(spark, root)


def requested_community_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The newest 25 cards of every community requested by name."""
    resolved = community_requests(spark, root).where(F.col("community_id").isNotNull())
    wanted = resolved.select("community_id").distinct()
    # Only posts of requested communities, and only their votes, are tallied.
    post_ids = load(spark, root, "posts")["posts"].join(wanted, "community_id", "left_semi").select("id")
    newest = top_per_community(cards(spark, root, post_ids=post_ids), "new")
    return resolved.join(newest, "community_id").select(
        "name", "rank", F.col("id").alias("post_id"), "vote_score"
    )
