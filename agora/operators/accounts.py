"""Accounts that are used from the same browser, and the votes they give each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.operators.sessions import LOGIN_PATH, name_index
from agora.operators.votes import votes_of_known_users
from agora.runtime import write_table


def token_users(log: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ``token, user_id``: who opened a session, or tried to log in, with each token."""
    opened = log.where((F.col("action") == "open") & F.col("token").isNotNull()).select("token", "user_id")
    attempts = requests.where(
        (F.col("method") == "POST") & (F.col("path") == LOGIN_PATH) & F.col("token").isNotNull() & F.col("username").isNotNull()
    ).select("token", name_key(F.col("username")).alias("name_key")).distinct()
    tried = attempts.join(name_index(users, "username"), "name_key").select("token", F.col("id").alias("user_id"))
    known = users.select(F.col("id").alias("user_id"))
    return opened.distinct().join(known, "user_id", "left_semi").select("token", "user_id").union(tried).distinct()


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Ties the greater neighbours of every account to its least one."""
    both = links.union(links.select("low", "high")).toDF("near", "node")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
    return both.join(least, "node").where("near > node").select(F.col("near").alias("high"), "low").distinct()


def _to_least_of_lower(links: DataFrame) -> DataFrame:
    """Ties every account and its smaller neighbours to the least of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select("low", "least")
    return others.union(least).toDF("high", "low").distinct()


def groups(links: DataFrame, folder: str) -> DataFrame:
    """``user_id, group_id`` of all linked accounts; the smallest id of a group names it.

    ``links`` has pairs of a ``high`` and a ``low`` id.  Links are turned towards smaller ids
    until each group is a star around its smallest one.  No step adds links, so a group of
    any size costs no more than its first links.  Every step is a written table.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links, step, before = write_table(links.distinct(), f"{folder}/links-0"), 0, None
    while (now := state(links)) != before:
        before, step = now, step + 1
        turned = write_table(_to_least_neighbour(links), f"{folder}/turned-{step}")
        links = write_table(_to_least_of_lower(turned), f"{folder}/links-{step}")
    heads = links.select(F.col("low").alias("user_id"), F.col("low").alias("group_id")).distinct()
    return links.select(F.col("high").alias("user_id"), F.col("low").alias("group_id")).union(heads)


def linked_accounts(
    log: DataFrame, requests: DataFrame, users: DataFrame, posts: DataFrame, vote_log: DataFrame, folder: str
) -> DataFrame:
    """``user_id, group_id, group_size, upvotes_within`` of every account linked to another one."""
    tied = write_table(token_users(log, requests, users), f"{folder}/token_users")
    least = tied.groupBy("token").agg(F.min("user_id").alias("low"))
    links = tied.join(least, "token").where("user_id > low").select(F.col("user_id").alias("high"), "low")
    members = write_table(groups(links, folder), f"{folder}/groups")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))

    # Only votes of linked accounts on posts of linked accounts are reduced at all.
    theirs = posts.join(members, "user_id").select(
        F.col("id").alias("post_id"), F.col("user_id").alias("author"), F.col("group_id").alias("author_group")
    )
    writes = vote_log.join(members.select("user_id"), "user_id", "left_semi").join(theirs, "post_id", "left_semi")
    upvotes = (
        votes_of_known_users(writes, users).where(F.col("direction") == 1)
        .join(theirs, "post_id").join(members, "user_id")
        .where((F.col("author_group") == F.col("group_id")) & (F.col("author") != F.col("user_id")))
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("upvotes_within"))
    )
    return members.join(sizes, "group_id").join(upvotes, "user_id", "left").select(
        "user_id", "group_id", "group_size", F.coalesce("upvotes_within", F.lit(0).cast("long")).alias("upvotes_within")
    )
