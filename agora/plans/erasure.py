"""Erasure jobs: delete users, communities or posts with their cascades and
publish the changed tables together as one snapshot.

The sets to erase are arguments.  Without one, each job derives its set from
the tables by a cleanup rule: users who sent votes for posts that do not exist,
communities holding under 1% of all posts, and posts whose community does not
exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import erasure, feeds, sessions
from agora.operators.cards import FEED_COLUMNS, cards_from_votes
from agora.operators.ingest import max_id
from agora.plans.common import load, reduced_votes, run_dir
from agora.plans.sessions import SESSION_EVENTS_SQL
from agora.plans.votes import VALID_VOTES_SQL
from agora.runtime import work_root, write_table
from agora.sources import snapshots

SMALL_COMMUNITY_SHARE = 0.01

_NULLS = "CAST(NULL AS BIGINT)"
_NO_TOKEN = "CAST(NULL AS VARCHAR)"

# Users with a vote write for a post id that names no post.
_GONE_USERS_SQL = r"""
gone AS (
  SELECT DISTINCT user_id AS id FROM vote_log
  WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND post_id NOT IN (SELECT id FROM posts)
    AND user_id IN (SELECT id FROM users)
)
"""

DELETE_USERS_SQL = "WITH " + VALID_VOTES_SQL + ", " + SESSION_EVENTS_SQL + ", " + _GONE_USERS_SQL + f""",
open_now AS (SELECT token, user_id FROM events WHERE valid_open AND since_close = 1 AND closed_later = 0)
SELECT 'users' AS table_name, id, {_NULLS} AS user_id, {_NULLS} AS post_id, {_NO_TOKEN} AS token,
       'deleted' AS action FROM users WHERE id IN (SELECT id FROM gone)
UNION ALL SELECT 'sessions', {_NULLS}, user_id, {_NULLS}, token, 'deleted'
  FROM open_now WHERE user_id IN (SELECT id FROM gone)
UNION ALL SELECT 'votes', {_NULLS}, user_id, post_id, {_NO_TOKEN}, 'deleted'
  FROM state WHERE user_id IN (SELECT id FROM gone)
UNION ALL SELECT 'posts', id, user_id, {_NULLS}, {_NO_TOKEN}, 'author_cleared'
  FROM posts WHERE user_id IN (SELECT id FROM gone)
UNION ALL SELECT 'comments', id, user_id, post_id, {_NO_TOKEN}, 'author_cleared'
  FROM comments WHERE user_id IN (SELECT id FROM gone)
"""


def _delete_posts_sql(gone_posts: str) -> str:
    return f"""
SELECT 'posts' AS table_name, id, user_id, {_NULLS} AS post_id, {_NO_TOKEN} AS token, 'deleted' AS action
  FROM posts WHERE id IN (SELECT id FROM {gone_posts})
UNION ALL SELECT 'votes', {_NULLS}, user_id, post_id, {_NO_TOKEN}, 'deleted'
  FROM state WHERE post_id IN (SELECT id FROM {gone_posts})
UNION ALL SELECT 'comments', id, user_id, post_id, {_NO_TOKEN}, 'deleted'
  FROM comments WHERE post_id IN (SELECT id FROM {gone_posts})
"""


DELETE_POSTS_SQL = "WITH " + VALID_VOTES_SQL + r""",
gone AS (
  SELECT id FROM posts WHERE community_id IS NOT NULL AND community_id NOT IN (SELECT id FROM communities)
)
""" + _delete_posts_sql("gone")

DELETE_COMMUNITIES_SQL = "WITH " + VALID_VOTES_SQL + r""",
gone_communities AS (
  SELECT c.id FROM communities c
  WHERE (SELECT count(*) FROM posts p WHERE p.community_id = c.id) < (SELECT count(*) FROM posts) * 0.01
),
gone AS (SELECT id FROM posts WHERE community_id IN (SELECT id FROM gone_communities))
""" + f"""SELECT 'communities' AS table_name, id, {_NULLS} AS user_id, {_NULLS} AS post_id,
       {_NO_TOKEN} AS token, 'deleted' AS action FROM gone_communities
UNION ALL
""" + _delete_posts_sql("gone")

FEED_TOP_AFTER_USER_DELETION_SQL = "WITH " + VALID_VOTES_SQL + ", " + _GONE_USERS_SQL + r""",
cards AS (
  SELECT p.id, p.title, p.url, p.created_at,
         CAST(coalesce(sum(s.direction), 0) AS BIGINT) AS vote_score,
         CAST(count(*) FILTER (WHERE s.direction = 1) AS BIGINT) AS num_upvotes,
         CAST(count(*) FILTER (WHERE s.direction = -1) AS BIGINT) AS num_downvotes,
         u.id AS user_id, u.username, c.id AS community_id, c.name AS community_name
  FROM posts p
  JOIN users u ON p.user_id = u.id AND u.id NOT IN (SELECT id FROM gone)
  JOIN communities c ON p.community_id = c.id
  LEFT JOIN state s ON s.post_id = p.id AND s.user_id NOT IN (SELECT id FROM gone)
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY vote_score DESC, id) AS INTEGER) AS rank, *
FROM cards ORDER BY vote_score DESC, id LIMIT 25
"""


def users_voting_unknown_posts(spark: SparkSession, root: str) -> DataFrame:
    """``user_id`` of users with a vote write for a post id that names no post."""
    t = load(spark, root, "vote_log", "posts")
    return (
        t["vote_log"].where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
        .join(t["posts"].select(F.col("id").alias("post_id")), "post_id", "left_anti")
        .select("user_id").distinct()
    )


def small_communities(spark: SparkSession, root: str, share: float = SMALL_COMMUNITY_SHARE) -> DataFrame:
    """``community_id`` of communities holding fewer than ``share`` of all posts."""
    t = load(spark, root, "communities", "posts")
    per = t["posts"].groupBy("community_id").agg(F.count(F.lit(1)).alias("n"))
    total = t["posts"].count()
    return (
        t["communities"].select(F.col("id").alias("community_id"))
        .join(per, "community_id", "left")
        .where(F.coalesce(F.col("n"), F.lit(0)) < F.lit(total * share))
        .select("community_id")
    )


def posts_of_missing_communities(spark: SparkSession, root: str) -> DataFrame:
    """``post_id`` of posts whose community does not exist."""
    t = load(spark, root, "posts", "communities")
    return (
        t["posts"].where(F.col("community_id").isNotNull())
        .join(t["communities"].select(F.col("id").alias("community_id")), "community_id", "left_anti")
        .select(F.col("id").alias("post_id"))
    )


def _current(spark: SparkSession, root: str, run: str) -> dict[str, DataFrame]:
    t = load(spark, root, "users", "communities", "posts", "comments", "session_log")
    votes, _ = reduced_votes(spark, root, run, keep_rejected=False)
    t["votes"] = votes
    t["sessions"] = write_table(sessions.open_sessions(t["session_log"], t["users"]), f"{run}/sessions")
    return t


def _publish(spark: SparkSession, job: str, changes: DataFrame, tables: dict[str, DataFrame],
             run: str, before: dict[str, DataFrame]) -> DataFrame:
    """Publish the tables that are left; the highest ids ``before`` stay on record, so an
    erased id is never given out again."""
    written = write_table(changes, f"{run}/changes")
    highest = {
        name: snapshots.Stored(0, max_id(before[name]), ()) for name in tables if "id" in before[name].columns
    }
    folder = snapshots.write_snapshot(spark, f"{work_root(spark)}/agora/{job}", tables, base=highest)
    snapshots.publish(spark, f"{work_root(spark)}/agora/{job}", folder)
    return written


def delete_users(spark: SparkSession, root: str, user_ids: DataFrame | None = None) -> DataFrame:
    """Erase users: drop their sessions and votes, clear them as authors."""
    run = run_dir(spark, "delete_users")
    t = _current(spark, root, run)
    if user_ids is None:
        user_ids = users_voting_unknown_posts(spark, root)
    changes, tables = erasure.delete_users(
        user_ids, t["users"], t["sessions"], t["votes"], t["posts"], t["comments"]
    )
    return _publish(spark, "delete_users", changes, tables, run, t)


def delete_communities(spark: SparkSession, root: str, community_ids: DataFrame | None = None) -> DataFrame:
    """Erase communities with their posts and those posts' votes and comments."""
    run = run_dir(spark, "delete_communities")
    t = _current(spark, root, run)
    if community_ids is None:
        community_ids = small_communities(spark, root)
    changes, tables = erasure.delete_communities(
        community_ids, t["communities"], t["posts"], t["votes"], t["comments"]
    )
    return _publish(spark, "delete_communities", changes, tables, run, t)


def delete_posts(spark: SparkSession, root: str, post_ids: DataFrame | None = None) -> DataFrame:
    """Erase posts with their votes and comments."""
    run = run_dir(spark, "delete_posts")
    t = _current(spark, root, run)
    if post_ids is None:
        post_ids = posts_of_missing_communities(spark, root)
    changes, tables = erasure.delete_posts(post_ids, t["posts"], t["votes"], t["comments"])
    return _publish(spark, "delete_posts", changes, tables, run, t)


def feed_top_after_user_deletion(spark: SparkSession, root: str, user_ids: DataFrame | None = None) -> DataFrame:
    """The top feed as it stands after erasing a set of users."""
    run = run_dir(spark, "feed_top_after_user_deletion")
    t = _current(spark, root, run)
    if user_ids is None:
        user_ids = users_voting_unknown_posts(spark, root)
    _, tables = erasure.delete_users(
        user_ids, t["users"], t["sessions"], t["votes"], t["posts"], t["comments"]
    )
    cards = cards_from_votes(tables["posts"], tables["users"], t["communities"], tables["votes"])
    return feeds.feed(cards, "top", columns=FEED_COLUMNS)
