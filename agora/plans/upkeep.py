"""Jobs that keep the stored tables and logs clean: repair of dangling references, and removal of
what was erased from the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import purge, repair
from agora.plans.common import load, run_dir, store_votes
from agora.plans.ingest import Forum
from agora.plans.votes import VALID_VOTES_SQL
from agora.runtime import write_table
from agora.sources import snapshots

_NONE = "CAST(NULL AS BIGINT)"

REPAIR_REFERENCES_SQL = "WITH " + VALID_VOTES_SQL + f""",
marked_posts AS (
  SELECT id, user_id, CASE WHEN community_id NOT IN (SELECT id FROM communities) THEN 'deleted'
                           WHEN user_id NOT IN (SELECT id FROM users) THEN 'author_cleared' END AS action FROM posts
),
kept_posts AS (SELECT id FROM marked_posts WHERE action IS DISTINCT FROM 'deleted'),
marked_comments AS (
  SELECT id, user_id, post_id, CASE WHEN post_id NOT IN (SELECT id FROM kept_posts) THEN 'deleted'
                                    WHEN user_id NOT IN (SELECT id FROM users) THEN 'author_cleared' END AS action FROM comments
)
SELECT 'posts' AS table_name, id, user_id, {_NONE} AS post_id, action FROM marked_posts WHERE action IS NOT NULL
UNION ALL SELECT 'comments', id, user_id, post_id, action FROM marked_comments WHERE action IS NOT NULL
UNION ALL SELECT 'votes', {_NONE}, user_id, post_id, 'deleted' FROM state WHERE post_id NOT IN (SELECT id FROM kept_posts)
"""

PURGE_LOGS_SQL = r"""
WITH gone_users AS (SELECT DISTINCT user_id AS id FROM erasure_requests WHERE user_id IS NOT NULL),
gone_communities AS (SELECT DISTINCT community_id AS id FROM erasure_requests WHERE community_id IS NOT NULL),
gone_posts AS (
  SELECT post_id AS id FROM erasure_requests WHERE post_id IS NOT NULL
  UNION SELECT id FROM posts WHERE community_id IN (SELECT id FROM gone_communities)
),
tokens AS (SELECT token FROM session_log WHERE action = 'open' AND user_id IN (SELECT id FROM gone_users)),
names AS (SELECT lower(username) AS name FROM users WHERE id IN (SELECT id FROM gone_users))
SELECT DISTINCT 'vote_log' AS table_name, seq, 'deleted' AS action FROM vote_log
WHERE user_id IN (SELECT id FROM gone_users) OR post_id IN (SELECT id FROM gone_posts)
UNION ALL SELECT DISTINCT 'session_log', seq, 'deleted' FROM session_log WHERE token IN (SELECT token FROM tokens)
UNION ALL SELECT DISTINCT 'post_submissions', seq, 'deleted' FROM post_submissions
WHERE user_id IN (SELECT id FROM gone_users) OR community_id IN (SELECT id FROM gone_communities)
UNION ALL SELECT DISTINCT 'comment_submissions', seq, 'deleted' FROM comment_submissions
WHERE user_id IN (SELECT id FROM gone_users) OR post_id IN (SELECT id FROM gone_posts)
UNION ALL SELECT DISTINCT 'requests', seq, 'cleared' FROM requests
WHERE token IN (SELECT token FROM tokens) OR lower(username) IN (SELECT name FROM names)
"""


def repair_references(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Mend references that name no row, and publish tables in which all of them hold.

    Posts of missing communities go, with their votes and comments, and so do comments on
    missing posts.  Missing authors are cleared.  One row per changed row.
    """
    run = run_dir(spark, "repair_references")
    forum = Forum.open(spark, root, home, run, ["users", "communities", "posts", "comments"])
    t = {name: forum.read(name) for name in ("users", "communities", "posts", "comments")}
    if "votes" in forum.tables:
        t["votes"] = forum.read("votes")
    else:
        log = load(spark, root, "vote_log")["vote_log"]
        t["votes"], _ = store_votes(log, t["users"], t["posts"], run, keep_rejected=False)
    changes, left = repair.repair_references(t, f"{run}/repair")
    changes = write_table(changes, f"{run}/changes")
    folder = snapshots.write_snapshot(spark, forum.home, left, base=forum.tables)
    snapshots.publish(spark, forum.home, folder, after=forum.published)
    return changes


def purge_logs(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Remove what was asked to be erased from the logs and waiting submissions too, and
    publish the purged tables together.  One row per changed row."""
    run = run_dir(spark, "purge_logs")
    t = load(spark, root, *purge.DELETED_BY, "requests", "users", "posts", "erasure_requests")
    changes, left = purge.purge_logs(t["erasure_requests"], t, run)
    changes = write_table(changes, f"{run}/changes")
    snapshots.publish(spark, home or run, snapshots.write_snapshot(spark, home or run, left))
    return changes
