"""Jobs that take in what people submitted and show what readers see afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import erasure, pages, sessions
from agora.operators.cards import cards_from_votes
from agora.operators.ingest import accepted_and_rejected
from agora.operators.votes import votes_of_known_users
from agora.plans.common import load, run_dir, store_votes
from agora.plans.feeds import CARDS_SQL
from agora.plans.ingest import (
    INGEST_COMMENTS_SQL,
    INGEST_COMMUNITIES_SQL,
    INGEST_POSTS_SQL,
    INGEST_USERS_SQL,
    SUBMISSIONS,
    Forum,
    check_submissions,
    ingest_into,
)
from agora.runtime import write_table
from agora.sources import snapshots

PAGES_AFTER_SUBMISSIONS_SQL = (
    CARDS_SQL
    + f""",
new_posts AS (
  SELECT o.id, s.seq, s.title, s.user_id, s.community_id FROM ({INGEST_POSTS_SQL}) o
  JOIN post_submissions s USING (seq) WHERE o.status = 'accepted'
),
new_comments AS (
  SELECT o.id, s.post_id, s.user_id, o.created_at FROM ({INGEST_COMMENTS_SQL}) o
  JOIN comment_submissions s USING (seq) WHERE o.status = 'accepted'
),
all_comments AS (
  SELECT id, post_id, user_id, created_at FROM comments UNION ALL SELECT * FROM new_comments
),
ranked AS (
  SELECT c.post_id, c.id, row_number() OVER (PARTITION BY c.post_id ORDER BY c.created_at DESC, c.id) AS rank
  FROM all_comments c WHERE c.user_id IN (SELECT id FROM users)
)
SELECT k.id AS post_id, CAST(NULL AS BIGINT) AS submission_seq, k.title, k.vote_score, k.username, k.community_name,
       coalesce((SELECT list(r.id ORDER BY r.rank) FROM ranked r WHERE r.post_id = k.id AND r.rank <= 25), []) AS comment_ids
FROM cards k WHERE k.id IN (SELECT post_id FROM new_comments)
UNION ALL
SELECT p.id, p.seq, p.title, 0, u.username, c.name, []
FROM new_posts p JOIN users u ON p.user_id = u.id JOIN communities c ON p.community_id = c.id
"""
)


def pages_after_submissions(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Publish the submitted posts and comments, and serve the pages their submitters land on.

    One row per post that is new or newly commented on, if it is visible, with the ids of its
    newest comments.  ``submission_seq`` is null for posts that were there before.  Votes and
    comments are matched to posts that existed when they were written: what happens to name
    the id of a new post was about another one.
    """
    outcomes, snapshot = ingest_into(spark, root, "pages_after_submissions", ["posts", "comments"], home)
    published = snapshots.read_snapshot(spark, snapshot)
    t = load(spark, root, "vote_log")
    users, accepted = published["users"], F.col("status") == "accepted"
    new = outcomes["posts"].where(accepted).select(F.col("id").alias("post_id"), F.col("seq").alias("submission_seq"))
    commented = outcomes["comments"].where(accepted & F.col("post_id").isNotNull()).select("post_id").distinct()

    shown = commented.unionByName(new.select("post_id"))
    posts = published["posts"].join(shown.withColumnRenamed("post_id", "id"), "id", "left_semi")
    votes = votes_of_known_users(t["vote_log"].join(commented, "post_id", "left_semi"), users)
    comments = published["comments"].join(commented, "post_id", "left_semi")
    built = pages.post_pages(
        cards_from_votes(posts, users, published["communities"], votes), pages.latest_comments(comments, users, posts)
    )
    return built.join(new, "post_id", "left").select(
        "post_id", "submission_seq", "title", "vote_score", "username", "community_name",
        F.transform("comments", lambda c: c["id"]).alias("comment_ids"),
    )


_LEFT_SQL = """
gone_posts AS (
  SELECT id FROM stored_posts WHERE id IN (SELECT post_id FROM erasure_requests)
  OR community_id IN (SELECT community_id FROM erasure_requests)
),
users AS (SELECT * FROM stored_users WHERE id NOT IN (SELECT user_id FROM erasure_requests WHERE user_id IS NOT NULL)),
communities AS (
  SELECT * FROM stored_communities
  WHERE id NOT IN (SELECT community_id FROM erasure_requests WHERE community_id IS NOT NULL)
),
posts AS (SELECT * FROM stored_posts WHERE id NOT IN (SELECT id FROM gone_posts)),
comments AS (SELECT * FROM stored_comments WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM gone_posts))
"""


def _numbered_sql(table: str, outcomes: str) -> str:
    # The outcomes count up from the highest id that is left; the law is to count from the highest ever.
    return (
        f"SELECT '{table}' AS table_name, seq, status, reason,"
        f" id - (SELECT max(id) FROM {table}) + (SELECT max(id) FROM stored_{table}) AS id FROM ({outcomes})"
    )


INGEST_AFTER_ERASURE_SQL = (
    "WITH "
    + ", ".join(f"stored_{name} AS (SELECT * FROM main.{name})" for name in SUBMISSIONS)
    + ", "
    + _LEFT_SQL
    + "\nUNION ALL\n".join(
        _numbered_sql(table, sql)
        for table, sql in {
            "users": INGEST_USERS_SQL,
            "communities": INGEST_COMMUNITIES_SQL,
            "posts": INGEST_POSTS_SQL,
            "comments": INGEST_COMMENTS_SQL,
        }.items()
    )
)


def ingest_after_erasure(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Erase all that was asked for in one cascade, then take in the waiting submissions.

    Submissions are checked against what the erasure left: erased rows are unknown and their
    names free again, but an id once in use is never given out again.  The remaining tables, the
    accepted rows, the quarantines and the list of erased rows are published together.  One row
    per submission: ``table_name, seq, status, reason, id``.
    """
    run = run_dir(spark, "ingest_after_erasure")
    forum = Forum.open(spark, root, home, run, SUBMISSIONS)
    logs = load(spark, root, "erasure_requests", "vote_log", "session_log", *SUBMISSIONS.values())
    t = {name: forum.read(name) for name in SUBMISSIONS}
    t["votes"], _ = store_votes(logs["vote_log"], t["users"], t["posts"], run, keep_rejected=False)
    t["sessions"] = write_table(sessions.open_sessions(logs["session_log"], t["users"]), f"{run}/sessions")

    changes, left = erasure.erase(logs["erasure_requests"], t)
    erased = snapshots.write_snapshot(spark, run, left | {"erased_rows": changes}, base=forum.tables)
    remaining = snapshots.listed_tables(spark, erased)
    tables = {name: snapshots.read_stored(spark, name, remaining[name]) for name in SUBMISSIONS}
    highest = {name: remaining[name].max_id for name in SUBMISSIONS}
    outcomes = {
        name: check_submissions(name, logs[waiting], tables, highest, f"{run}/outcomes/{name}")
        for name, waiting in SUBMISSIONS.items()
    }
    # Only now do readers see any of it.
    folder = snapshots.write_snapshot(spark, forum.home, base=remaining, appended=accepted_and_rejected(outcomes))
    snapshots.publish(spark, forum.home, folder, after=forum.published)

    result = None
    for name, checked in outcomes.items():
        rows = checked.select(F.lit(name).alias("table_name"), "seq", "status", "reason", "id")
        result = rows if result is None else result.unionByName(rows)
    return result
