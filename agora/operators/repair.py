"""Repair of references that name no row, as the delete rules of the tables would have it.

A post goes with its community, and a comment or vote with its post; what has lost only its
author stays without one.  The missing ids are gathered first: each id once, so the tables
themselves are only joined to what is missing, which is little in a forum that works.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.runtime import left_join_on_key, write_table

CHANGES = ["table_name", "id", "user_id", "post_id", "action"]


def missing_ids(tables: list[DataFrame], key: str, known: DataFrame) -> DataFrame:
    """The distinct values of ``key`` in ``tables`` that are no ``id`` of ``known``."""
    named = reduce(DataFrame.union, [df.select(key) for df in tables]).where(F.col(key).isNotNull()).distinct()
    return named.join(known.select(F.col("id").alias(key)), key, "left_anti")


def _marked(df: DataFrame, parent: str, lost: DataFrame, authors: DataFrame, path: str) -> DataFrame:
    """``df`` with what happens to each row as ``action`` (null: nothing), written by action."""
    rows = left_join_on_key(df, lost.withColumn("_lost", F.lit(True)), parent)
    rows = left_join_on_key(rows, authors.withColumn("_no_author", F.lit(True)), "user_id")
    action = F.when(F.col("_lost"), "deleted").when(F.col("_no_author"), "author_cleared")
    return write_table(rows.select(*df.columns, action.alias("action")), path, partition_by=["action"])


def _left(marked: DataFrame) -> DataFrame:
    kept = marked.where(F.col("action").isNull() | (F.col("action") != "deleted"))
    return kept.withColumn("user_id", F.when(F.col("action").isNull(), F.col("user_id"))).drop("action")


def repair_references(t: dict[str, DataFrame], folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The changed rows, and the posts, comments and votes in which every reference holds.

    ``t`` has users, communities, posts, comments and votes.  A row that is deleted is listed
    once, even if its author is missing too.  Null references are fine and stay.
    """
    communities = write_table(missing_ids([t["posts"]], "community_id", t["communities"]), f"{folder}/no_community")
    authors = write_table(missing_ids([t["posts"], t["comments"]], "user_id", t["users"]), f"{folder}/no_user")
    posts = _marked(t["posts"], "community_id", communities, authors, f"{folder}/posts")
    left = {"posts": _left(posts)}
    no_post = write_table(missing_ids([t["comments"]], "post_id", left["posts"]), f"{folder}/no_post")
    comments = _marked(t["comments"], "post_id", no_post, authors, f"{folder}/comments")
    deleted = posts.where(F.col("action") == "deleted").select(F.col("id").alias("post_id"))
    left |= {"comments": _left(comments), "votes": t["votes"].join(deleted, "post_id", "left_anti")}

    none = F.lit(None).cast("bigint")
    changes = [
        posts.select(F.lit("posts").alias("table_name"), "id", "user_id", none.alias("post_id"), "action"),
        comments.select(F.lit("comments").alias("table_name"), "id", "user_id", "post_id", "action"),
        t["votes"].join(deleted, "post_id", "left_semi").select(
            F.lit("votes").alias("table_name"), none.alias("id"), "user_id", "post_id", F.lit("deleted").alias("action")
        ),
    ]
    return reduce(DataFrame.unionByName, changes).where(F.col("action").isNotNull()).select(*CHANGES), left
