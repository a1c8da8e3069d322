"""Vote logs to current votes and tallies.

A vote write is valid when its direction parses to -1, 0 or 1 and both keys
name an existing user and post.  Per (user, post) the valid write with the
greatest ``(ts, seq)`` wins; 0 is a retraction that keeps its row but counts in
no tally.  The reduction is order-free (max and min), so replaying the log,
delivering it in any order or repeating rows gives the same votes.

Plan shape: rows are checked for form first (no join), aggregated per pair with
a map-side partial aggregate, and only then checked against users and posts, so
the raw log is shuffled once.  Only pairs with an unknown key are joined back to
their rows to list them in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from agora.functions.directions import direction_value, direction_valid, direction_vote
from agora.functions.ranking import write_order

PAIR = ["user_id", "post_id"]
VOTE_COLUMNS = ["user_id", "post_id", "direction", "created_at", "updated_at", "seq"]
REJECT_COLUMNS = ["seq", "ts", "user_id", "post_id", "direction", "reason"]


def _row_reason() -> Column:
    return (
        F.when(~direction_valid(F.col("direction")), F.lit("bad_direction"))
        .when(F.col("user_id").isNull() | F.col("post_id").isNull(), F.lit("missing_key"))
    )


def _key_flags(users: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    known_users = users.select(F.col("id").alias("user_id"), F.lit(True).alias("user_known"))
    known_posts = posts.select(F.col("id").alias("post_id"), F.lit(True).alias("post_known"))
    return known_users, known_posts


def _pair_reason() -> Column:
    return (
        F.when(F.col("user_known").isNull(), F.lit("unknown_user"))
        .when(F.col("post_known").isNull(), F.lit("unknown_post"))
    )


def reduce_pairs(writes: DataFrame, first: str = "ts") -> DataFrame:
    """Per pair: the vote and seq of the greatest ``(ts, seq)`` write, its ts
    (the greatest ts), the earliest ``first`` and the winning order key."""
    return (
        writes.withColumn("_order", write_order(F.col("ts"), F.col("seq")))
        .groupBy(*PAIR)
        .agg(
            F.max_by("vote", "_order").alias("vote"),
            F.max_by("seq", "_order").alias("seq"),
            F.max("ts").alias("updated_at"),
            F.min(first).alias("created_at"),
            F.max("_order").alias("_order"),
        )
    )


def pairs_to_votes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "user_id", "post_id", F.col("vote").alias("direction"), "created_at", "updated_at", "seq"
    )


def _rows(log: DataFrame) -> DataFrame:
    return log.select(
        "seq", "ts", "user_id", "post_id", "direction",
        direction_vote(F.col("direction")).alias("vote"),
        _row_reason().alias("row_reason"),
    )


def checked_pairs(log: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per (user_id, post_id) with a well-formed write, and the ``reason`` why its
    writes can't be votes (null when they are)."""
    known_users, known_posts = _key_flags(users, posts)
    return (
        reduce_pairs(_rows(log).where(F.col("row_reason").isNull()))
        .join(known_users, "user_id", "left")
        .join(known_posts, "post_id", "left")
        .select(*PAIR, "vote", "seq", "updated_at", "created_at", _pair_reason().alias("reason"))
    )


def accepted_votes(pairs: DataFrame) -> DataFrame:
    return pairs_to_votes(pairs.where(F.col("reason").isNull()))


def rejected_writes(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` that is ill-formed or of a rejected pair."""
    rows = _rows(log)
    bad_pairs = pairs.where(F.col("reason").isNotNull()).select(*PAIR, "reason")
    return (
        rows.where(F.col("row_reason").isNotNull())
        .withColumnRenamed("row_reason", "reason")
        .select(*REJECT_COLUMNS)
        .unionByName(rows.where(F.col("row_reason").isNull()).join(bad_pairs, PAIR).select(*REJECT_COLUMNS))
        .dropDuplicates(["seq"])
    )


def reduce_votes(log: DataFrame, users: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce a vote log to ``(votes, rejected)``.

    ``votes`` has one row per (user_id, post_id) with a valid write; ``rejected``
    has one row per distinct ``seq`` of an invalid write, with the first reason
    that applies: bad_direction, missing_key, unknown_user, unknown_post.
    """
    pairs = checked_pairs(log, users, posts)
    return accepted_votes(pairs), rejected_writes(log, pairs)


def well_formed_writes(log: DataFrame) -> DataFrame:
    """Writes with an accepted direction and both keys, which may name nothing, as
    ``(user_id, post_id, ts, seq, vote)``."""
    return _rows(log).where(F.col("row_reason").isNull()).select(*PAIR, "ts", "seq", "vote")


def votes_of_known_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """The current votes of existing users, on posts that may not exist.

    For tallies that are joined to posts afterwards: unknown posts drop out there, and
    the votes need no shuffle by post before they are summed.
    """
    pairs = reduce_pairs(well_formed_writes(log))
    return pairs_to_votes(pairs.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))


def valid_writes(log: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """Valid vote writes as ``(user_id, post_id, ts, seq, vote)``, checked row by row."""
    return (
        well_formed_writes(log)
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
        .select(*PAIR, "ts", "seq", "vote")
    )


def tally_votes(votes: DataFrame) -> DataFrame:
    """``post_id, vote_score, num_upvotes, num_downvotes`` for posts with votes."""
    return votes.groupBy("post_id").agg(
        F.coalesce(F.sum("direction"), F.lit(0)).cast(LongType()).alias("vote_score"),
        F.count_if(F.col("direction") == 1).alias("num_upvotes"),
        F.count_if(F.col("direction") == -1).alias("num_downvotes"),
    )


TALLY_COLUMNS = ["vote_score", "num_upvotes", "num_downvotes"]


def zero_filled(tallies: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0).cast(LongType())).alias(c) for c in TALLY_COLUMNS]


def vote_tallies(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """Tallies of every post, zero when it has no current vote."""
    return (
        posts.select(F.col("id").alias("post_id"))
        .join(tally_votes(votes), "post_id", "left")
        .select("post_id", *zero_filled(None))
    )


def merge_votes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge valid ``writes`` (user_id, post_id, ts, seq, vote) into ``stored`` votes.

    Per pair the greatest ``(ts, seq)`` among the stored winner and the writes
    wins, and ``created_at`` is the earliest ts seen.  Merging the same writes
    again changes nothing.
    """
    as_writes = stored.select(
        *PAIR,
        F.col("updated_at").alias("ts"),
        "seq",
        F.col("direction").alias("vote"),
        F.col("created_at").alias("first_ts"),
    )
    batch = writes.select(*PAIR, "ts", "seq", "vote", F.col("ts").alias("first_ts"))
    return pairs_to_votes(reduce_pairs(as_writes.unionByName(batch), first="first_ts"))


def _contribution(direction: Column) -> list[Column]:
    d = F.coalesce(direction.cast(LongType()), F.lit(0).cast(LongType()))
    return [
        d,
        F.when(direction == 1, 1).otherwise(0).cast(LongType()),
        F.when(direction == -1, 1).otherwise(0).cast(LongType()),
    ]


def merge_with_deltas(stored: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge valid ``writes`` into ``stored`` votes and return ``(changed, deltas)``.

    ``changed`` holds the new winners of the pairs the writes touch; ``deltas``
    holds per post the change of score and counts they cause: a flip moves the
    score by two, a retraction removes its vote from the counts, and a write
    older than the stored winner changes nothing.  The batch is reduced per pair
    first, and only those pairs are matched against the stored votes; the raw
    log is never read again.
    """
    batch_pairs = reduce_pairs(writes).select(
        *PAIR, F.struct("vote", "seq", "updated_at", "_order").alias("bw"),
        F.col("created_at").alias("b_first"),
    )
    old = stored.select(
        *PAIR,
        F.struct(
            F.col("direction").alias("vote"), "seq", "updated_at",
            write_order(F.col("updated_at"), F.col("seq")).alias("_order"),
        ).alias("ow"),
        F.col("created_at").alias("o_first"),
    )
    newer = F.col("ow").isNull() | (F.col("bw._order") > F.col("ow._order"))
    touched = batch_pairs.join(old, PAIR, "left").select(
        *PAIR,
        F.col("ow"),
        F.when(newer, F.col("bw")).otherwise(F.col("ow")).alias("w"),
        F.least("b_first", "o_first").alias("created_at"),
    ).select(*PAIR, "ow", "created_at", "w.vote", "w.seq", "w.updated_at")
    changed = pairs_to_votes(touched)
    old_c = _contribution(F.col("ow.vote"))
    new_c = _contribution(F.col("vote"))
    deltas = touched.groupBy("post_id").agg(
        F.sum(new_c[0] - old_c[0]).alias("d_score"),
        F.sum(new_c[1] - old_c[1]).alias("d_up"),
        F.sum(new_c[2] - old_c[2]).alias("d_down"),
    )
    return changed, deltas


def apply_deltas(tallies: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-post deltas to stored tallies (posts missing from the store start at 0)."""
    return (
        tallies.join(deltas, "post_id", "full")
        .select(
            "post_id",
            (F.coalesce("vote_score", F.lit(0)) + F.coalesce("d_score", F.lit(0)))
            .cast(LongType()).alias("vote_score"),
            (F.coalesce("num_upvotes", F.lit(0)) + F.coalesce("d_up", F.lit(0)))
            .cast(LongType()).alias("num_upvotes"),
            (F.coalesce("num_downvotes", F.lit(0)) + F.coalesce("d_down", F.lit(0)))
            .cast(LongType()).alias("num_downvotes"),
        )
    )


def replace_votes(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Stored votes with the ``changed`` pairs replaced."""
    return stored.join(changed.select(*PAIR), PAIR, "left_anti").unionByName(
        changed.select(*VOTE_COLUMNS)
    )


def direction_report(log: DataFrame) -> DataFrame:
    """One row per distinct raw direction (null included): value, valid, rows."""
    return (
        log.groupBy("direction")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "direction",
            direction_value(F.col("direction")).alias("value"),
            direction_valid(F.col("direction")).alias("valid"),
            "rows",
        )
    )
