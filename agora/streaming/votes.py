"""Live vote state, tallies and top feed from a stream of vote writes.

Valid writes (direction parsed, keys present in the static users and posts)
feed a native streaming aggregate per (user, post): the greatest
``(ts, seq, vote)`` and the earliest ``ts``.  In update mode each micro-batch
emits only the pairs whose winner changed, and ``foreachBatch``:

* writes those rows to the folder of its batch id (the vote state is, per
  pair, the row of its latest batch);
* looks up the previous winner of just those pairs in the earlier batches, so
  ``new - old`` contributions summed per post are the tally deltas: a flip
  moves a score by two, a retraction removes its vote from the counts, and a
  write older than the winner emits nothing;
* writes the deltas to the folder of its batch id too.  A post's tally is the sum of its
  deltas, so a batch costs no more than what it changed, and republishes the top
  feed from them.

A retried batch recomputes the same rows from the same inputs and overwrites
its own folders.  No Python runs per row or per pair.

The quarantine is a second query: rows failing a check, deduplicated on
``seq`` in the state store and appended through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from agora.functions.directions import direction_valid, direction_vote
from agora.operators.cards import FEED_COLUMNS, post_cards
from agora.operators.feeds import feed
from agora.operators.votes import PAIR, REJECT_COLUMNS, TALLY_COLUMNS, pairs_to_votes, reduce_pairs
from agora.schemas import VOTES
from agora.streaming import sinks

VOTE_SCHEMA = VOTES
FEED_SCHEMA = (
    "rank int, id long, title string, url string, created_at timestamp_ntz, vote_score long, num_upvotes long, "
    "num_downvotes long, user_id long, username string, community_id long, community_name string"
)
TALLY_SCHEMA = StructType(
    [StructField(c, LongType()) for c in ("post_id", "vote_score", "num_upvotes", "num_downvotes")]
)


def valid_vote_writes(stream: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """Valid writes as ``user_id, post_id, ts, seq, vote``."""
    formed = stream.where(
        direction_valid(F.col("direction"))
        & F.col("user_id").isNotNull()
        & F.col("post_id").isNotNull()
    )
    return (
        formed.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
        .select(
            *PAIR, "ts", "seq",
            direction_vote(F.col("direction")).alias("vote"),
        )
    )


def pair_winners(stream: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """Streaming vote state: per pair the winning write and the earliest ``ts``."""
    return pairs_to_votes(reduce_pairs(valid_vote_writes(stream, users, posts)))


def votes_so_far(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Vote change rows (with ``batch_id``) of all batches below ``before``: the
    newest compacted base below it plus the batch folders after that base."""
    base = sinks.latest_version(spark, f"{out}/vote_base", before=before)
    changes = sinks.read_batches(spark, f"{out}/vote_changes", VOTE_SCHEMA)
    if before is not None:
        changes = changes.where(F.col("batch_id") < F.lit(before))
    if base is None:
        return changes
    folded = sinks.read_version(spark, f"{out}/vote_base", VOTE_SCHEMA, base).withColumn(
        "batch_id", F.lit(base).cast(LongType())
    )
    return folded.unionByName(changes.where(F.col("batch_id") > F.lit(base)))


def latest_per_pair(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*PAIR).agg(
        F.max_by(F.struct(*[c for c in VOTE_SCHEMA.names if c not in PAIR]), "batch_id").alias("v")
    )
    return latest.select(*PAIR, "v.*")


def previous_winners(spark: SparkSession, out: str, changed: DataFrame, batch_id: int) -> DataFrame:
    """``user_id, post_id, old_vote`` of the changed pairs before ``batch_id``."""
    earlier = votes_so_far(spark, out, before=batch_id)
    return (
        earlier.join(changed.select(*PAIR), PAIR, "left_semi")
        .groupBy(*PAIR)
        .agg(F.max_by("direction", "batch_id").alias("old_vote"))
    )


def tallies_so_far(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Tallies after all batches below ``before``: the newest folded base and the deltas since."""
    base = sinks.latest_version(spark, f"{out}/tally_base", before=before)
    deltas = sinks.read_batches(spark, f"{out}/tally_changes", TALLY_SCHEMA)
    if before is not None:
        deltas = deltas.where(F.col("batch_id") < F.lit(before))
    if base is not None:
        folded = sinks.read_version(spark, f"{out}/tally_base", TALLY_SCHEMA, base)
        deltas = folded.unionByName(deltas.where(F.col("batch_id") > F.lit(base)).drop("batch_id"))
    return deltas.groupBy("post_id").agg(*(F.sum(c).alias(c) for c in TALLY_COLUMNS))


def compact_vote_changes(spark: SparkSession, out: str, through_batch: int) -> DataFrame:
    """Fold every change batch up to ``through_batch`` (already committed) into
    one base version holding the latest row per pair, and the deltas into one row per
    post, so later lookups and readers scan the base plus the few batches after it."""
    sinks.write_version(tallies_so_far(spark, out, before=through_batch + 1), f"{out}/tally_base", through_batch)
    folded = latest_per_pair(votes_so_far(spark, out, before=through_batch + 1))
    return sinks.write_version(folded, f"{out}/vote_base", through_batch)


def _contribution(vote: Column) -> list[Column]:
    v = F.coalesce(vote, F.lit(0)).cast(LongType())
    return [v, (v == 1).cast(LongType()), (v == -1).cast(LongType())]


def tally_deltas(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """Per post, the change of score and counts from old to new winners."""
    changes = changed.join(previous, PAIR, "left")
    new, old = _contribution(F.col("direction")), _contribution(F.col("old_vote"))
    return changes.groupBy("post_id").agg(
        *[F.sum(n - o).alias(c) for n, o, c in zip(new, old, TALLY_COLUMNS)]
    )


def current_votes(spark: SparkSession, out: str) -> DataFrame:
    """Vote state: per pair, the row of its latest batch of changes."""
    return latest_per_pair(votes_so_far(spark, out))


def current_tallies(spark: SparkSession, out: str) -> DataFrame:
    return tallies_so_far(spark, out)


def current_feed(spark: SparkSession, out: str) -> DataFrame:
    """The feed as last republished; empty before the first micro-batch."""
    return sinks.read_version(spark, f"{out}/feed", FEED_SCHEMA, sinks.latest_version(spark, f"{out}/feed"))


def start_vote_state(
    stream: DataFrame,
    users: DataFrame,
    posts: DataFrame,
    out: str,
    checkpoint: str,
    communities: DataFrame | None = None,
    trigger: dict | None = None,
    compact_every: int | None = 100,
):
    """Run the live vote job with tallies; with ``communities`` it also
    republishes the top feed after every micro-batch.  Every ``compact_every``
    batches the committed change batches are folded into a base version.
    Returns the query."""
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_vote_changes(spark, out, batch_id - 1)
        changed = sinks.write_batch(batch, f"{out}/vote_changes", batch_id)
        deltas = tally_deltas(changed, previous_winners(spark, out, changed, batch_id))
        sinks.write_batch(deltas, f"{out}/tally_changes", batch_id)
        if communities is not None:
            cards = post_cards(posts, users, communities, tallies_so_far(spark, out, before=batch_id + 1))
            sinks.write_version(feed(cards, "top", columns=FEED_COLUMNS), f"{out}/feed", batch_id)

    return (
        pair_winners(stream, users, posts)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_vote_table(
    stream: DataFrame, users: DataFrame, posts: DataFrame, out: str, checkpoint: str,
    trigger: dict | None = None,
):
    """Vote state alone, without tallies: each micro-batch writes the pairs
    whose winner changed to its own folder."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out}/vote_changes", batch_id)

    return (
        pair_winners(stream, users, posts).writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def rejected_vote_stream(stream: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """Invalid writes with the first failing reason, each ``seq`` once."""
    known_users = users.select(F.col("id").alias("_user"), F.lit(True).alias("_u"))
    known_posts = posts.select(F.col("id").alias("_post"), F.lit(True).alias("_p"))
    # A write without a key is settled without the joins; a number of its own keeps all of
    # these from meeting in one task.
    apart = -1 - F.col("seq")
    reason = (
        F.when(~direction_valid(F.col("direction")), F.lit("bad_direction"))
        .when(F.col("user_id").isNull() | F.col("post_id").isNull(), F.lit("missing_key"))
        .when(F.col("_u").isNull(), F.lit("unknown_user"))
        .when(F.col("_p").isNull(), F.lit("unknown_post"))
    )
    return (
        stream.withColumns({"_user": F.coalesce("user_id", apart), "_post": F.coalesce("post_id", apart)})
        .join(known_users, "_user", "left")
        .join(known_posts, "_post", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
        .dropDuplicates(["seq"])
    )


def start_quarantine(stream: DataFrame, users: DataFrame, posts: DataFrame, out: str,
                     checkpoint: str, trigger: dict | None = None):
    return (
        rejected_vote_stream(stream, users, posts)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
