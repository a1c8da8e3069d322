"""How often each post was shown in the newest-first feeds, and how often it was opened.

A page shows the newest cards there were at the time of the request.  So a card is shown from
its creation until enough newer ones exist, and the requests in between are a difference of two
running counts.  Cards and requests are swept once, in the order of time, and no request is
ever paired with the cards that it showed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.functions.paths import requested_community_name, requested_post_id
from agora.operators.cards import visible_posts
from agora.operators.feeds import FEED_SIZE
from agora.operators.sessions import name_index
from agora.operators.sweeps import running_sum
from agora.runtime import write_table

HOME = "home"  # other pages are named by the id of their community


def page_views(requests: DataFrame, communities: DataFrame) -> DataFrame:
    """``page, ts, seq`` of every request for the home page or an existing community's page."""
    read = requests.where(F.col("method") == "GET")
    home = read.where(F.col("path") == "/").select(F.lit(HOME).alias("page"), "ts", "seq")
    named = read.withColumn("name_key", name_key(requested_community_name(F.col("path")))).where(F.col("name_key").isNotNull())
    return home.union(
        named.join(name_index(communities, "name"), "name_key").select(F.col("id").cast("string").alias("page"), "ts", "seq")
    )


def times_shown(cards: DataFrame, views: DataFrame, folder: str, k: int = FEED_SIZE) -> DataFrame:
    """``page, post_id, shown``: how many of the ``views`` of each page had the card among the first ``k``.

    ``cards`` has a row for each page and post, with ``created_at``.
    """
    # At equal times, a card is there before the request, and smaller ids are shown first.
    events = cards.select("page", F.col("created_at").alias("ts"), F.lit(0).alias("turn"), (-F.col("post_id")).alias("tie")).union(
        views.select("page", "ts", F.lit(1), "seq")
    )
    is_card = F.col("turn") == 0
    swept = write_table(
        running_sum(
            events, "page", ["ts", "turn", "tie"], {"place": is_card.cast("long"), "seen": (~is_card).cast("long")}
        ),
        f"{folder}/views",
    )
    placed = swept.where(is_card).select("page", "place", (-F.col("tie")).alias("post_id"), "seen")
    replaced = placed.select("page", (F.col("place") - k).alias("place"), F.col("seen").alias("until"))
    in_all = swept.groupBy("page").agg(F.max("seen").alias("in_all"))
    return placed.join(replaced, ["page", "place"], "left").join(in_all, "page").select(
        "page", "post_id", (F.coalesce("until", "in_all") - F.col("seen")).alias("shown")
    )


def post_reach(posts: DataFrame, users: DataFrame, communities: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """``post_id, home_views, community_views, opens`` of every visible post."""
    shown = write_table(
        visible_posts(posts, users, communities).select(F.col("id").alias("post_id"), "community_id", "created_at"),
        f"{folder}/cards",
    )
    pages = F.explode(F.array(F.lit(HOME), F.col("community_id").cast("string"))).alias("page")
    views = times_shown(shown.select("post_id", "created_at", pages), page_views(requests, communities), folder)
    opens = (
        requests.select(requested_post_id(F.col("method"), F.col("path")).alias("post_id"), "ts")
        .where(F.col("post_id").isNotNull())
        .join(shown, "post_id").where(F.col("ts") >= F.col("created_at"))
    )
    at_home, none = F.col("page") == HOME, F.lit(0).cast("long")
    counted = views.select(
        "post_id", F.when(at_home, F.col("shown")).otherwise(none).alias("home_views"),
        F.when(at_home, none).otherwise(F.col("shown")).alias("community_views"), none.alias("opens"),
    ).union(opens.select("post_id", none, none, F.lit(1).cast("long")))
    return counted.groupBy("post_id").agg(*(F.sum(c).alias(c) for c in ("home_views", "community_views", "opens")))
