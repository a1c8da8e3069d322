"""Bulk erasure with cascades, returning the change list and the new tables.

Deleting users drops their sessions and votes and clears them as authors of
posts and comments (which hides that content).  Deleting communities deletes
their posts; deleting posts deletes their votes and comments.  Ids that name
no row are ignored.  Every step is an anti or semi join against the set to
erase; Spark broadcasts a set only when its measured size allows.

The change list has one row per changed row with columns
``table_name, id, user_id, post_id, token, action``; columns that do not apply
are null.  The new tables are returned unwritten, so a caller can write them
together as one snapshot (:func:`agora.sources.snapshots.publish`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.runtime import left_join_on_key

CHANGE_COLUMNS = ["table_name", "id", "user_id", "post_id", "token", "action"]


def _change(df: DataFrame, table: str, action: str, **cols: Column) -> DataFrame:
    out = []
    for name in CHANGE_COLUMNS:
        if name == "table_name":
            out.append(F.lit(table).alias(name))
        elif name == "action":
            out.append(F.lit(action).alias(name))
        elif name in cols:
            out.append(cols[name].alias(name))
        else:
            out.append(F.lit(None).cast("string" if name == "token" else "bigint").alias(name))
    return df.select(*out)


def _ids(ids: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Distinct erased ids that exist in ``table`` as column ``key``.

    The set feeds every change and every new table, so it is computed once and
    pinned with a reliable checkpoint instead of being recomputed per use.
    """
    existing = table.select(F.col("id").alias(key))
    chosen = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    return chosen.join(existing, key, "left_semi").checkpoint()


def _without_authors(df: DataFrame, gone: DataFrame) -> DataFrame:
    """``df`` with ``user_id`` cleared where it is in ``gone``."""
    return (
        left_join_on_key(df, gone.withColumn("_gone", F.lit(True)), "user_id")
        .withColumn("user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
        .select(*df.columns)
    )


def delete_users(
    user_ids: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    votes: DataFrame,
    posts: DataFrame,
    comments: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    gone = _ids(user_ids, users, "user_id")
    changes = [
        _change(users.join(gone, users["id"] == gone["user_id"], "left_semi"), "users", "deleted",
                id=F.col("id")),
        _change(sessions.join(gone, "user_id", "left_semi"), "sessions", "deleted",
                user_id=F.col("user_id"), token=F.col("token")),
        _change(votes.join(gone, "user_id", "left_semi"), "votes", "deleted",
                user_id=F.col("user_id"), post_id=F.col("post_id")),
        _change(posts.join(gone, "user_id", "left_semi"), "posts", "author_cleared",
                id=F.col("id"), user_id=F.col("user_id")),
        _change(comments.join(gone, "user_id", "left_semi"), "comments", "author_cleared",
                id=F.col("id"), user_id=F.col("user_id"), post_id=F.col("post_id")),
    ]

    tables = {
        "users": users.join(gone.withColumnRenamed("user_id", "id"), "id", "left_anti"),
        "sessions": sessions.join(gone, "user_id", "left_anti"),
        "votes": votes.join(gone, "user_id", "left_anti"),
        "posts": _without_authors(posts, gone),
        "comments": _without_authors(comments, gone),
    }
    return reduce(DataFrame.unionByName, changes), tables


def _delete_post_set(
    gone_posts: DataFrame, posts: DataFrame, votes: DataFrame, comments: DataFrame
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Changes and new tables for deleting the posts in ``gone_posts`` (``post_id``)."""
    as_id = gone_posts.withColumnRenamed("post_id", "id")
    changes = [
        _change(posts.join(as_id, "id", "left_semi"), "posts", "deleted",
                id=F.col("id"), user_id=F.col("user_id")),
        _change(votes.join(gone_posts, "post_id", "left_semi"), "votes", "deleted",
                user_id=F.col("user_id"), post_id=F.col("post_id")),
        _change(comments.join(gone_posts, "post_id", "left_semi"), "comments", "deleted",
                id=F.col("id"), user_id=F.col("user_id"), post_id=F.col("post_id")),
    ]
    tables = {
        "posts": posts.join(as_id, "id", "left_anti"),
        "votes": votes.join(gone_posts, "post_id", "left_anti"),
        "comments": comments.join(gone_posts, "post_id", "left_anti"),
    }
    return changes, tables


def delete_posts(
    post_ids: DataFrame, posts: DataFrame, votes: DataFrame, comments: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    gone = _ids(post_ids, posts, "post_id")
    changes, tables = _delete_post_set(gone, posts, votes, comments)
    return reduce(DataFrame.unionByName, changes), tables


def delete_communities(
    community_ids: DataFrame,
    communities: DataFrame,
    posts: DataFrame,
    votes: DataFrame,
    comments: DataFrame,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    gone = _ids(community_ids, communities, "community_id")
    gone_posts = posts.join(gone, "community_id", "left_semi").select(F.col("id").alias("post_id")).checkpoint()
    changes, tables = _delete_post_set(gone_posts, posts, votes, comments)
    changes.insert(0, _change(
        communities.join(gone.withColumnRenamed("community_id", "id"), "id", "left_semi"),
        "communities", "deleted", id=F.col("id"),
    ))
    tables["communities"] = communities.join(
        gone.withColumnRenamed("community_id", "id"), "id", "left_anti"
    )
    return reduce(DataFrame.unionByName, changes), tables


def erase(requests: DataFrame, t: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Everything that ``requests`` name (``user_id, community_id, post_id``), in one cascade.

    The changes are those of deleting the communities, then the posts, then the users: what
    goes with its post isn't cleared as well.  Each table is read once for what is left of it.
    ``t`` has users, communities, posts, comments, votes and sessions.
    """
    gone_users = _ids(requests.select("user_id"), t["users"], "user_id")
    gone_communities = _ids(requests.select("community_id"), t["communities"], "community_id")
    with_community = t["posts"].join(gone_communities, "community_id", "left_semi").select(F.col("id").alias("post_id"))
    gone_posts = _ids(requests.select("post_id").unionByName(with_community), t["posts"], "post_id")

    changes, left = _delete_post_set(gone_posts, t["posts"], t["votes"], t["comments"])
    user_changes, tables = delete_users(
        gone_users, t["users"], t["sessions"], left["votes"], left["posts"], left["comments"]
    )
    community_ids = gone_communities.withColumnRenamed("community_id", "id")
    tables["communities"] = t["communities"].join(community_ids, "id", "left_anti")
    changes += [
        _change(t["communities"].join(community_ids, "id", "left_semi"), "communities", "deleted", id=F.col("id")),
        user_changes,
    ]
    return reduce(DataFrame.unionByName, changes), tables
