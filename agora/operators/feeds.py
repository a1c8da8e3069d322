"""Feeds: the first k cards under one of the sorts ``new``, ``top``, ``hot`` and
``hot_literal`` (see :mod:`agora.functions.ranking`), overall, per community or
for communities named in requests.

A single feed is a top-k (``TakeOrderedAndProject``: each task keeps its own k
best, so nothing is sorted globally).  Per-community feeds use ``row_number``
bounded by k, which Spark trims to k rows per community on the map side
before the shuffle, so a community holding most posts costs no more than k
rows of shuffle per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.functions.ranking import (
    SORTS,
    as_of_literal,
    hot_key,
    hot_literal_key,
    sort_columns,
)
from agora.operators.numbering import number_rows

FEED_SIZE = 25


def check_sort(sort: str | None) -> str:
    sort = sort or "new"
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    return sort


def feed(
    cards: DataFrame,
    sort: str | None = "new",
    as_of: _dt.datetime | None = None,
    k: int = FEED_SIZE,
    columns: list[str] | None = None,
) -> DataFrame:
    """First ``k`` cards in the order of ``sort`` with ``rank`` 1..k."""
    order = sort_columns(check_sort(sort), as_of_literal(as_of))
    best = cards.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *(columns or [c for c in cards.columns]))


def community_feed(
    cards: DataFrame,
    communities: DataFrame,
    name: str,
    sort: str | None = "new",
    as_of: _dt.datetime | None = None,
    k: int = FEED_SIZE,
    columns: list[str] | None = None,
) -> DataFrame:
    """Feed of the communities whose name equals ``name`` ignoring case."""
    sort = check_sort(sort)
    wanted = communities.where(name_key(F.col("name")) == name_key(F.lit(name))).select(
        F.col("id").alias("community_id")
    )
    chosen = cards.join(wanted, "community_id", "left_semi")
    return feed(chosen, sort, as_of, k, columns)


def _sort_keys(as_of: _dt.datetime | None) -> list:
    at = as_of_literal(as_of)
    score, created = F.col("vote_score"), F.col("created_at")
    s = F.col("sort")
    return [
        F.when(s == "new", created).desc(),
        F.when(s == "top", score).desc(),
        F.when(s == "hot", hot_key(score, created, at)).desc(),
        F.when(s == "hot_literal", hot_literal_key(score, created, at)).desc(),
        F.col("id").asc(),
    ]


def all_community_feeds(
    cards: DataFrame, as_of: _dt.datetime | None = None, k: int = FEED_SIZE
) -> DataFrame:
    """First ``k`` cards of every community under every sort, in one pass.

    Each card is fanned out once per sort; one window partitioned by
    (community_id, sort) ranks them, with only that sort's key non-null.
    """
    fanned = cards.select(
        "community_id", "id", "created_at", "vote_score",
        F.explode(F.array(*[F.lit(s) for s in SORTS])).alias("sort"),
    )
    w = Window.partitionBy("community_id", "sort").orderBy(*_sort_keys(as_of))
    return (
        fanned.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "community_id", "sort", "rank", F.col("id").alias("post_id"),
            "created_at", "vote_score",
        )
    )


def top_per_community(
    cards: DataFrame, sort: str, as_of: _dt.datetime | None = None, k: int = FEED_SIZE
) -> DataFrame:
    """First ``k`` cards of each community under one sort, with ``rank``."""
    w = Window.partitionBy("community_id").orderBy(*sort_columns(check_sort(sort), as_of_literal(as_of)))
    return cards.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def community_directory(communities: DataFrame) -> DataFrame:
    """All communities, newest first (ties by id), with ``rank`` 1..n."""
    ranked = number_rows(communities, [F.col("created_at").desc(), F.col("id").asc()])
    return ranked.select("rank", "id", "name", "description", "created_at", "updated_at")
