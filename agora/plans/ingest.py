"""Ingest jobs: validate a submission batch, number the accepted rows after the
highest id ever used, and publish them in their table; the rest goes to a quarantine.

The published tables are those that feeds and pages are read from.  A job that is
given their ``home`` continues from what was published there last; without one it
starts from the stored files and publishes in a folder of its own.  Only the new
rows are written (:mod:`agora.sources.snapshots`).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from agora.operators import ingest
from agora.plans.common import load, run_dir
from agora.runtime import write_table
from agora.sources import snapshots

OUTCOME = ["seq", "status", "reason", "id", "created_at"]

INGEST_USERS_SQL = r"""
WITH checked AS (
  SELECT *, CASE WHEN username IS NULL THEN 'missing'
                 WHEN length(username) > 50 THEN 'too_long' END AS pre
  FROM signups
),
flagged AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN lower(username) IN (SELECT lower(username) FROM users) THEN 'duplicate'
                 WHEN seq > min(seq) OVER (PARTITION BY lower(username)) THEN 'duplicate' END AS reason
  FROM checked WHERE pre IS NULL
  UNION ALL SELECT *, pre FROM checked WHERE pre IS NOT NULL
)
SELECT seq, username, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM users)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       CASE WHEN reason IS NULL THEN date_trunc('second', ts) END AS created_at
FROM flagged
"""

INGEST_COMMUNITIES_SQL = r"""
WITH checked AS (
  SELECT *, CASE WHEN name IS NULL THEN 'missing'
                 WHEN length(name) > 30 OR length(description) > 1000 THEN 'too_long' END AS pre
  FROM community_submissions
),
flagged AS (
  SELECT *, CASE WHEN lower(name) IN (SELECT lower(name) FROM communities) THEN 'duplicate'
                 WHEN seq > min(seq) OVER (PARTITION BY lower(name)) THEN 'duplicate' END AS reason
  FROM checked WHERE pre IS NULL
  UNION ALL SELECT *, pre FROM checked WHERE pre IS NOT NULL
)
SELECT seq, name, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM communities)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       CASE WHEN reason IS NULL THEN date_trunc('second', ts) END AS created_at
FROM flagged
"""

INGEST_POSTS_SQL = r"""
WITH flagged AS (
  SELECT *, CASE WHEN community_id IS NULL THEN 'missing_community'
                 WHEN community_id NOT IN (SELECT id FROM communities) THEN 'unknown_community'
                 WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                 WHEN length(title) > 300 OR length(url) > 2000 THEN 'too_long' END AS reason
  FROM post_submissions
)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM posts)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       CASE WHEN reason IS NULL THEN date_trunc('second', ts) END AS created_at
FROM flagged
"""

INGEST_COMMENTS_SQL = r"""
WITH flagged AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                 WHEN post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM posts) THEN 'unknown_post'
                 WHEN length(text) > 10000 THEN 'too_long' END AS reason
  FROM comment_submissions
)
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(id) FROM comments)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       CASE WHEN reason IS NULL THEN date_trunc('second', ts) END AS created_at
FROM flagged
"""


# For each table: where its submissions wait, and which tables they are checked against.
SUBMISSIONS = {
    "users": "signups",
    "communities": "community_submissions",
    "posts": "post_submissions",
    "comments": "comment_submissions",
}
CHECKED_AGAINST = {
    "users": ["users"],
    "communities": ["communities"],
    "posts": ["posts", "users", "communities"],
    "comments": ["comments", "users", "posts"],
}
CHECKS = {
    "users": ingest.ingest_users,
    "communities": ingest.ingest_communities,
    "posts": ingest.ingest_posts,
    "comments": ingest.ingest_comments,
}


@dataclass(frozen=True)
class Forum:
    """The tables that a job changes, as last published in ``home``.

    Before anything is published there, they are the files in the folder the job was given.
    """

    spark: SparkSession
    home: str
    published: snapshots.Publication
    tables: dict[str, snapshots.Stored]

    @classmethod
    def open(cls, spark: SparkSession, root: str, home: str | None, run: str, names: Iterable[str]) -> Forum:
        """Without a ``home``, the job publishes in the folder of its ``run``."""
        published = snapshots.latest_publication(spark, home) if home else snapshots.NOTHING
        tables = snapshots.listed_tables(spark, published.snapshot) if published != snapshots.NOTHING else {}
        missing = [name for name in names if name not in tables]
        return cls(spark, home or run, published, tables | snapshots.stored_tables(spark, root, missing))

    def read(self, name: str) -> DataFrame:
        return snapshots.read_stored(self.spark, name, self.tables[name])


def check_submissions(
    name: str, submissions: DataFrame, tables: dict[str, DataFrame], highest: dict[str, int | None], path: str
) -> DataFrame:
    """The outcomes of one table's submissions, written to ``path``.

    ``highest`` has the highest id that each table ever used; new ids follow it.
    """
    parents = [tables[x] for x in CHECKED_AGAINST[name]]
    return write_table(CHECKS[name](submissions, *parents, start_after=highest[name] or 0), path)


def ingest_into(spark: SparkSession, root: str, job: str, names: list[str], home: str | None = None) -> tuple[dict[str, DataFrame], str]:
    """Check the submissions that wait for the tables ``names``, and publish what they add.

    All tables and their quarantines change in one publication in ``home`` (by default a
    fresh folder).  Returns the outcomes by table, and the published snapshot.
    """
    run = run_dir(spark, job)
    needed = dict.fromkeys(x for name in names for x in CHECKED_AGAINST[name])
    forum = Forum.open(spark, root, home, run, needed)
    tables = {name: forum.read(name) for name in needed}
    highest = {name: forum.tables[name].max_id for name in needed}
    waiting = load(spark, root, *(SUBMISSIONS[name] for name in names))
    outcomes = {
        name: check_submissions(name, waiting[SUBMISSIONS[name]], tables, highest, f"{run}/outcomes/{name}") for name in names
    }
    folder = snapshots.write_snapshot(spark, forum.home, base=forum.tables, appended=ingest.accepted_and_rejected(outcomes))
    snapshots.publish(spark, forum.home, folder, after=forum.published)
    return outcomes, folder


def _ingest_one(spark: SparkSession, root: str, name: str, home: str | None) -> DataFrame:
    return ingest_into(spark, root, f"ingest_{name}", [name], home)[0][name]


def ingest_users(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Sign-ups validated and published in the users table with new ids."""
    return _ingest_one(spark, root, "users", home).select("seq", "username", *OUTCOME[1:])


def ingest_communities(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Community submissions validated and published in the communities table with new ids."""
    return _ingest_one(spark, root, "communities", home).select("seq", "name", *OUTCOME[1:])


def ingest_posts(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Post submissions validated against users and communities and published in the posts table."""
    return _ingest_one(spark, root, "posts", home).select(*OUTCOME)


def ingest_comments(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Comment submissions validated against users and posts and published in the comments table."""
    return _ingest_one(spark, root, "comments", home).select(*OUTCOME)
