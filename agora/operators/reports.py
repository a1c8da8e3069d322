"""Looks back over the logs: feeds as they stood, and how active communities were."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ranking import write_order
from agora.operators.cards import visible_posts
from agora.operators.votes import PAIR, valid_writes, well_formed_writes
from agora.runtime import left_join_on_key, write_table

FEED_SIZE = 25


def month_number(ts: str) -> Column:
    """Months since the year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def first_day(number: str) -> Column:
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


def month_blocks(first: str, end: str, levels: int) -> Column:
    """The blocks of 1, 2, 4... months that together make up the months from ``first`` to before ``end``.

    Block b of level k covers the months from b * 2**k on.  No level gives more than two blocks.
    """

    def at(level: int) -> Column:
        low = F.shiftright(F.col(first) + ((1 << level) - 1), level)
        high = F.shiftright(F.col(end), level)
        # A block at an even place is covered by one of the next level, unless it is the odd one out.
        ends = [F.when((low < high) & (low % 2 == 1), low), F.when((low < high) & (high % 2 == 1), high - 1)]
        return F.transform(F.array_compact(F.array(*ends)), lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    return F.flatten(F.array(*(at(level) for level in range(levels))))


def monthly_votes(log: DataFrame, users: DataFrame) -> DataFrame:
    """The vote of each pair as it stood at the end of the months in which it changed.

    Users are looked up after the reduction, and posts, which may not exist, not at all, so
    the raw votes of a busy post are never gathered in one task.
    """
    writes = well_formed_writes(log).select(
        *PAIR, month_number("ts").alias("month"), "vote", write_order(F.col("ts"), F.col("seq")).alias("order")
    )
    reduced = writes.groupBy(*PAIR, "month").agg(F.max_by("vote", "order").alias("vote"))
    return reduced.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def monthly_top_feeds(
    log: DataFrame, users: DataFrame, posts: DataFrame, communities: DataFrame, folder: str, k: int = FEED_SIZE
) -> DataFrame:
    """The ``k`` best-scored visible posts at the end of every month with a valid vote.

    A post's score is a step function of time.  Each step is cut into blocks of months, and of
    each block only its ``k`` best steps are kept.  A month's feed is then among the few
    blocks that cover it, so no post is repeated for every month that it lasts.
    """
    stood = write_table(monthly_votes(log, users), f"{folder}/monthly_votes")
    # Only votes on existing posts make a month count.
    voted = stood.select("post_id", "month").distinct().join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    months = write_table(voted.select("month").distinct(), f"{folder}/months")
    least, last = months.agg(F.min("month"), F.max("month")).first()
    least, last = least or 0, last or 0
    before = F.lag("vote", 1, 0).over(Window.partitionBy(*PAIR).orderBy("month"))
    changes = stood.select("post_id", "month", (F.col("vote") - before).cast("long").alias("change"))

    created = F.greatest(month_number("created_at"), F.lit(least))
    shown = visible_posts(posts, users, communities).select(
        F.col("id").alias("post_id"), created.alias("month"), created.alias("since"), F.lit(0).cast("long").alias("change")
    )
    by_month = Window.partitionBy("post_id").orderBy("month")
    steps = (
        changes.unionByName(shown, allowMissingColumns=True)
        .groupBy("post_id", "month").agg(F.sum("change").alias("change"), F.max("since").alias("since"))
        .select(
            "post_id",
            (F.col("month") - least).alias("first"),
            (F.lead("month", 1, last + 1).over(by_month) - least).alias("end"),
            F.sum("change").over(by_month).alias("vote_score"),
            (F.max("since").over(Window.partitionBy("post_id")) - least).alias("since"),
        )
        .where(F.col("first") >= F.col("since"))  # hidden posts have no such month
    )
    levels = (last - least + 1).bit_length()
    best = [F.desc("vote_score"), F.asc("post_id")]
    blocks = (
        steps.select("post_id", "vote_score", F.inline(month_blocks("first", "end", levels)))
        .withColumn("place", F.row_number().over(Window.partitionBy("level", "block").orderBy(*best)))
        .where(F.col("place") <= k)
    )
    # One row for each month and level.
    covering = months.select("month", F.explode(F.lit(list(range(levels)))).alias("level")).withColumn("block", F.expr(f"shiftright(month - {least}, level)"))
    return (
        blocks.join(covering, ["level", "block"])
        .withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*best)))
        .where(F.col("rank") <= k)
        .select(first_day("month").alias("month"), "rank", "post_id", "vote_score")
    )


ACTIONS = ["posts", "comments", "votes"]


def community_activity(
    communities: DataFrame, posts: DataFrame, comments: DataFrame, log: DataFrame, users: DataFrame
) -> DataFrame:
    """Posts, comments and votes of every community and month, and how many different people made them.

    The people are counted exactly, by a bit for each user id.  Bitmaps of a range of ids merge
    before the shuffle, so a community with a large share of all actions costs each task a few of them.
    """
    placed = posts.join(communities.select(F.col("id").alias("community_id")), "community_id", "left_semi")
    of_post = placed.select(F.col("id").alias("post_id"), "community_id")
    votes = valid_writes(log.dropDuplicates(["seq"]), users, posts)
    made = {
        "posts": placed.select("community_id", "user_id", month_number("created_at").alias("month")),
        "comments": comments.join(of_post, "post_id").select("community_id", "user_id", month_number("created_at").alias("month")),
        "votes": votes.join(of_post, "post_id").select("community_id", "user_id", month_number("ts").alias("month")),
    }
    actions = reduce(
        DataFrame.unionByName,
        [df.select("*", *(F.lit(int(name == kind)).alias(name) for name in ACTIONS)) for kind, df in made.items()],
    )
    known = users.select(F.col("id").alias("user_id"), F.col("id").alias("known_id"))
    by_ids = (
        left_join_on_key(actions, known, "user_id")
        .groupBy("community_id", "month", F.bitmap_bucket_number("known_id").alias("ids"))
        .agg(*(F.sum(name).alias(name) for name in ACTIONS), F.bitmap_construct_agg(F.bitmap_bit_position("known_id")).alias("people"))
    )
    return by_ids.groupBy("community_id", "month").agg(
        *(F.sum(name).alias(name) for name in ACTIONS), F.sum(F.bitmap_count("people")).alias("active_users")
    ).select("community_id", first_day("month").alias("month"), *ACTIONS, "active_users")
