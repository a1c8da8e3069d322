"""Reports over the whole history of the forum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import history, reports
from agora.plans.common import load, run_dir
from agora.plans.sessions import SESSION_EVENTS_SQL
from agora.plans.votes import VALID_VOTES_SQL

SESSION_HISTORY_SQL = "WITH " + SESSION_EVENTS_SQL + r""",
history AS (
  SELECT *, first_value(CASE WHEN action = 'close' THEN ts END IGNORE NULLS) OVER (
              PARTITION BY token ORDER BY seq, close_last ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
  FROM events
),
started AS (
  SELECT seq AS opened_seq, token, user_id, ts AS opened_at, closed_at FROM history WHERE valid_open AND since_close = 1
),
placed AS (
  SELECT r.seq, r.ts, max(s.opened_seq) AS opened_seq FROM requests r JOIN started s
    ON r.token = s.token AND s.opened_at <= r.ts AND (s.closed_at IS NULL OR r.ts < s.closed_at)
  GROUP BY r.seq, r.ts
)
SELECT s.*, count(p.seq) AS requests, max(p.ts) AS last_request_at
FROM started s LEFT JOIN placed p USING (opened_seq) GROUP BY ALL
"""

MONTHLY_TOP_FEEDS_SQL = "WITH " + VALID_VOTES_SQL + r""",
months AS (SELECT DISTINCT date_trunc('month', ts) AS month FROM valid),
stood AS (
  SELECT m.month, v.post_id, v.value,
         row_number() OVER (PARTITION BY m.month, v.user_id, v.post_id ORDER BY v.ts DESC, v.seq DESC) AS rn
  FROM months m JOIN valid v ON v.ts < m.month + INTERVAL 1 MONTH
),
scores AS (SELECT month, post_id, sum(value) AS score FROM stood WHERE rn = 1 GROUP BY ALL),
ranked AS (
  SELECT m.month, p.id AS post_id, CAST(coalesce(s.score, 0) AS BIGINT) AS vote_score,
         row_number() OVER (PARTITION BY m.month ORDER BY coalesce(s.score, 0) DESC, p.id) AS rank
  FROM months m JOIN posts p ON p.created_at < m.month + INTERVAL 1 MONTH
  JOIN users u ON p.user_id = u.id JOIN communities c ON p.community_id = c.id
  LEFT JOIN scores s ON s.month = m.month AND s.post_id = p.id
)
SELECT CAST(month AS DATE) AS month, CAST(rank AS INTEGER) AS rank, post_id, vote_score FROM ranked WHERE rank <= 25
"""

COMMUNITY_ACTIVITY_SQL = "WITH " + VALID_VOTES_SQL + r""",
actions AS (
  SELECT 'post' AS kind, id AS post_id, user_id, created_at AS ts FROM posts
  UNION ALL SELECT 'comment', post_id, user_id, created_at FROM comments
  UNION ALL SELECT 'vote', post_id, user_id, ts FROM valid
)
SELECT c.id AS community_id, CAST(date_trunc('month', a.ts) AS DATE) AS month,
       count(*) FILTER (WHERE kind = 'post') AS posts, count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'vote') AS votes, count(DISTINCT u.id) AS active_users
FROM actions a JOIN posts p ON a.post_id = p.id JOIN communities c ON p.community_id = c.id
LEFT JOIN users u ON a.user_id = u.id
GROUP BY 1, 2
"""


def session_history(spark: SparkSession, root: str) -> DataFrame:
    """Every session from login to logout, with the requests made while it was open."""
    t = load(spark, root, "session_log", "users", "requests")
    return history.session_history(t["session_log"], t["users"], t["requests"], run_dir(spark, "session_history"))


def monthly_top_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The top feed as it stood at the end of every month."""
    t = load(spark, root, "vote_log", "users", "posts", "communities")
    return reports.monthly_top_feeds(
        t["vote_log"], t["users"], t["posts"], t["communities"], run_dir(spark, "monthly_top_feeds")
    )


def community_activity(spark: SparkSession, root: str) -> DataFrame:
    """How much was posted, commented and voted in every community and month, and by how many people."""
    t = load(spark, root, "communities", "posts", "comments", "vote_log", "users")
    return reports.community_activity(t["communities"], t["posts"], t["comments"], t["vote_log"], t["users"])
