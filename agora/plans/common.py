"""Loading and staging shared by the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.cards import cards_from_votes
from agora.operators.votes import accepted_votes, checked_pairs, rejected_writes, votes_of_known_users
from agora.runtime import new_run_dir, write_table
from agora.sources.tables import read_table

# Time at which hot ranks are taken unless a job is given another.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1)

# Up to so many chosen posts are sent to every task that reads the vote log.
FEW_POSTS = 10_000


def load(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def store_votes(
    log: DataFrame, users: DataFrame, posts: DataFrame, run: str, keep_rejected: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """The votes and the quarantine of a log, written to ``run``.

    The log is reduced once: its pairs are written apart by the reason why they are no
    votes, and both tables are read from there.
    """
    pairs = write_table(checked_pairs(log, users, posts), f"{run}/votes_by_reason", partition_by=["reason"])
    rejected = write_table(rejected_writes(log, pairs), f"{run}/rejected_votes") if keep_rejected else None
    return accepted_votes(pairs), rejected


def reduced_votes(
    spark: SparkSession, root: str, run: str, keep_rejected: bool = True
) -> tuple[DataFrame, DataFrame | None]:
    """Vote state and quarantine of the log under ``root``, written to ``run``."""
    t = load(spark, root, "vote_log", "users", "posts")
    return store_votes(t["vote_log"], t["users"], t["posts"], run, keep_rejected)


def cards(
    spark: SparkSession, root: str, votes: DataFrame | None = None, post_ids: DataFrame | None = None
) -> DataFrame:
    """Cards of all posts, or only of ``post_ids`` (column ``id``).

    With ids, only the chosen posts are joined to their tallies.  If they are few, votes on
    other posts are dropped as the log is read.  Otherwise the log is reduced whole: matching
    raw votes with many ids would gather those of a busy post in one task.
    """
    t = load(spark, root, "posts", "users", "communities", "vote_log")
    posts = t["posts"]
    if post_ids is not None:
        wanted = post_ids.select("id").where(F.col("id").isNotNull()).distinct()
        posts = posts.join(wanted, "id", "left_semi")
    if votes is None:
        log = t["vote_log"]
        if post_ids is not None and wanted.count() <= FEW_POSTS:
            log = log.join(F.broadcast(wanted.withColumnRenamed("id", "post_id")), "post_id", "left_semi")
        votes = votes_of_known_users(log, t["users"])
    return cards_from_votes(posts, t["users"], t["communities"], votes)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
