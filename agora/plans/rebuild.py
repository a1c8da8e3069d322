"""The nightly batch run: ingest every submission batch, reduce votes and
sessions, build cards, feeds and pages, and publish all of it as one snapshot.

Batches are applied in dependency order (users and communities before the
posts that name them, posts before comments), each validated against the
tables as extended by the batches before it.  Every intermediate table is
written once and read back, so later stages read stored rows instead of
recomputing lineage, and a lost executor costs at most one stage.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import feeds, ingest, pages, sessions
from agora.operators.cards import FEED_COLUMNS, cards_from_votes
from agora.operators.votes import vote_tallies
from agora.plans.common import DEFAULT_AS_OF, load, run_dir, store_votes
from agora.runtime import work_root, write_table
from agora.schemas import COMMENTS, COMMUNITIES, POSTS, USERS
from agora.sources import snapshots


def _extend(stored: DataFrame, outcomes: DataFrame, columns: list[str], path: str) -> DataFrame:
    appended = write_table(ingest.accepted_rows(outcomes, columns), path)
    return stored.unionByName(appended)


def nightly_rebuild(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Run the whole batch and return the published manifest (``table_name, rows``)."""
    as_of = as_of or DEFAULT_AS_OF
    t = load(
        spark, root, "users", "communities", "posts", "comments", "vote_log", "session_log",
        "signups", "community_submissions", "post_submissions", "comment_submissions",
    )
    run = run_dir(spark, "nightly_rebuild")
    outcomes = {}

    outcomes["users"] = write_table(ingest.ingest_users(t["signups"], t["users"]), f"{run}/outcomes/users")
    users = _extend(t["users"], outcomes["users"], USERS.names, f"{run}/appended/users")

    outcomes["communities"] = write_table(
        ingest.ingest_communities(t["community_submissions"], t["communities"]), f"{run}/outcomes/communities"
    )
    communities = _extend(t["communities"], outcomes["communities"], COMMUNITIES.names, f"{run}/appended/communities")

    outcomes["posts"] = write_table(
        ingest.ingest_posts(t["post_submissions"], t["posts"], users, communities), f"{run}/outcomes/posts"
    )
    posts = _extend(t["posts"], outcomes["posts"], POSTS.names, f"{run}/appended/posts")

    outcomes["comments"] = write_table(
        ingest.ingest_comments(t["comment_submissions"], t["comments"], users, posts), f"{run}/outcomes/comments"
    )
    comments = _extend(t["comments"], outcomes["comments"], COMMENTS.names, f"{run}/appended/comments")

    votes, _ = store_votes(t["vote_log"], users, posts, run)
    open_now = write_table(sessions.open_sessions(t["session_log"], users), f"{run}/sessions")

    cards = write_table(cards_from_votes(posts, users, communities, votes), f"{run}/cards")
    front = reduce(DataFrame.unionByName, [
        feeds.feed(cards, sort, as_of, columns=FEED_COLUMNS).withColumn("sort", F.lit(sort))
        for sort in feeds.SORTS
    ])
    latest = pages.latest_comments(comments, users, posts)

    quarantine = reduce(DataFrame.unionByName, [
        ingest.rejected_rows(o).select("seq", "reason", F.lit(name).alias("table_name"))
        for name, o in outcomes.items()
    ])
    tables = {
        "users": users,
        "communities": communities,
        "posts": posts,
        "comments": comments,
        "votes": votes,
        "sessions": open_now,
        "tallies": vote_tallies(votes, posts),
        "front_page": front,
        "community_feeds": feeds.all_community_feeds(cards, as_of),
        "pages": pages.post_pages(cards, latest),
        "quarantine": quarantine,
    }
    home = f"{work_root(spark)}/agora/nightly"
    folder = snapshots.write_snapshot(spark, home, tables, partition_by={"community_feeds": ["community_id"]})
    snapshots.publish(spark, home, folder)
    return snapshots.manifest(spark, folder).select("table_name", "rows", "max_id")
