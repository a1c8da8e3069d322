"""The best posts published since each user's last visit.

All posts and all last visits are walked through once, from the newest to the oldest.  The few
best posts so far are then what somebody who was last here at that time has missed.  Tasks walk
through ranges of time; what the ranges before theirs came to is handed on, a few posts
for each range.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ranking import timestamp_micros
from agora.operators.feeds import FEED_SIZE
from agora.runtime import write_table

BEST = "asked long, best array<struct<post_id: long, vote_score: long>>"


def _best_so_far(k: int):
    """Answers rows without a post with the ``k`` best posts since the part began."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, best = None, []
        for batch in batches:
            asked, answers = [], []
            columns = (batch.column(name).to_pylist() for name in ("part", "asked", "post_id", "vote_score"))
            for of, question, post, score in zip(*columns, strict=True):
                if of != part:
                    part, best = of, []
                if post is None:
                    asked.append(question)
                    answers.append([{"post_id": p, "vote_score": -s} for s, p in best])
                elif len(best) < k or (-score, post) < best[-1]:
                    insort(best, (-score, post))
                    del best[k:]
            posts = pa.array(answers, pa.list_(pa.struct([("post_id", pa.int64()), ("vote_score", pa.int64())])))
            yield pa.record_batch([pa.array(asked, pa.int64()), posts], ["asked", "best"])

    return walk


def best_since(cards: DataFrame, times: DataFrame, k: int = FEED_SIZE, partitions: int | None = None) -> DataFrame:
    """For each of ``times`` (column ``asked``), the ``k`` best-scored cards created after it.

    ``cards`` has ``created``, in the same unit, ``post_id`` and ``vote_score``.
    """
    n = partitions or int(cards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    no_post = F.lit(None).cast("long")
    # Going back in time, a question comes before the posts of its own moment.
    rows = (
        cards.select((-F.col("created")).alias("back"), F.lit(1).alias("turn"), no_post.alias("asked"), "post_id", "vote_score")
        .union(times.select(-F.col("asked"), F.lit(0), "asked", no_post, no_post))
        .repartitionByRange(n, "back", "turn", "post_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    best_first = Window.partitionBy("part").orderBy(F.desc("vote_score"), "post_id")
    best = rows.where(F.col("post_id").isNotNull()).withColumn("_n", F.row_number().over(best_first)).where(F.col("_n") <= k)
    # What all earlier parts came to: k rows for each part, walked through in the same way.
    summaries = best.select("part", F.lit(1).alias("turn"), no_post.alias("asked"), "post_id", "vote_score").union(
        rows.select("part").distinct().select("part", F.lit(0), F.col("part").cast("long"), no_post, no_post)
    )
    before = (
        summaries.coalesce(1).sortWithinPartitions("part", "turn").withColumn("part", F.lit(0))
        .mapInArrow(_best_so_far(k), BEST)
        .select(F.col("asked").cast("int").alias("part"), F.inline("best"))
    )
    handed_on = before.select(no_post.alias("back"), F.lit(1).alias("turn"), no_post.alias("asked"), "post_id", "vote_score", "part")
    return (
        rows.union(handed_on).repartition(n, "part")
        .sortWithinPartitions("part", F.asc_nulls_first("back"), "turn")
        .mapInArrow(_best_so_far(k), BEST)
    )


def last_visits(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """``user_id, since``: when each user last logged in, asked for a page or logged out, or else joined."""
    seen = sessions.groupBy("user_id").agg(F.max(F.greatest("opened_at", "last_request_at", "closed_at")).alias("seen"))
    return users.select(F.col("id").alias("user_id"), "created_at").join(seen, "user_id", "left").select(
        "user_id", F.coalesce("seen", "created_at").alias("since")
    )


def missed_posts(cards: DataFrame, visits: DataFrame, folder: str, k: int = FEED_SIZE) -> DataFrame:
    """``user_id, rank, post_id, vote_score, since`` of the ``k`` best posts that each user missed."""
    visits = write_table(visits.withColumn("asked", timestamp_micros(F.col("since"))), f"{folder}/visits")
    created = cards.select(timestamp_micros(F.col("created_at")).alias("created"), F.col("id").alias("post_id"), "vote_score")
    best = best_since(created, visits.select("asked").distinct(), k)
    return visits.join(best, "asked").select("user_id", "since", F.posexplode("best").alias("place", "post")).select(
        "user_id", (F.col("place") + 1).alias("rank"), "post.post_id", "post.vote_score", "since"
    )
