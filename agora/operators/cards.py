"""Post cards: each visible post with its author, community and tallies.

A post is visible when its author and its community exist (an erased author
leaves the post with a null ``user_id``, which hides it).  Tallies are
aggregated per post before any join, so the joins see one row per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.votes import tally_votes, zero_filled

CARD_COLUMNS = [
    "id", "title", "url", "created_at", "updated_at",
    "vote_score", "num_upvotes", "num_downvotes",
    "user_id", "username", "user_created_at", "user_updated_at",
    "community_id", "community_name", "community_description",
    "community_created_at", "community_updated_at",
]
FEED_COLUMNS = [
    "id", "title", "url", "created_at", "vote_score", "num_upvotes", "num_downvotes",
    "user_id", "username", "community_id", "community_name",
]


def authors(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"),
        "username",
        F.col("created_at").alias("user_created_at"),
        F.col("updated_at").alias("user_updated_at"),
    )


def community_dim(communities: DataFrame) -> DataFrame:
    return communities.select(
        F.col("id").alias("community_id"),
        F.col("name").alias("community_name"),
        F.col("description").alias("community_description"),
        F.col("created_at").alias("community_created_at"),
        F.col("updated_at").alias("community_updated_at"),
    )


def visible_posts(posts: DataFrame, users: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts whose author and community exist, with author and community columns."""
    return posts.join(authors(users), "user_id").join(
        community_dim(communities), "community_id"
    )


def post_cards(
    posts: DataFrame, users: DataFrame, communities: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Cards from posts and per-post ``tallies`` (posts without a tally row score 0)."""
    tallied = posts.join(
        tallies.withColumnRenamed("post_id", "id"), "id", "left"
    ).select(*posts.columns, *zero_filled(None))
    return (
        tallied.join(authors(users), "user_id")
        .join(community_dim(communities), "community_id")
        .select(*CARD_COLUMNS)
    )


def cards_from_votes(
    posts: DataFrame, users: DataFrame, communities: DataFrame, votes: DataFrame
) -> DataFrame:
    return post_cards(posts, users, communities, tally_votes(votes))
