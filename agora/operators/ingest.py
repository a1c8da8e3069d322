"""Validated ingest of submission batches with fresh increasing ids.

Each batch row (with its arrival ``seq``) gets one outcome: accepted, with a new
id and creation stamp, or rejected with the first reason that applies.  Rules
are ordered column conditions; foreign keys become left joins with flags; a
case-insensitive unique name is taken when it equals a stored name or an
accepted row with a smaller ``seq``.

The first arrival per name is found with ``min(seq)`` per name (map-side
partial aggregation, safe for a name a third of the batch repeats) and a join
on ``(name, seq)``, whose hash spreads the repeats of a hot name.  New ids are
the highest id ever used plus the row's rank by ``seq`` among accepted rows, numbered
by range partitions rather than in one task (:mod:`agora.operators.numbering`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.operators.numbering import number_rows
from agora.runtime import left_join_on_key
from agora.schemas import TABLES

OUTCOME_COLUMNS = ["seq", "status", "reason", "id", "created_at"]


def first_reason(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else null."""
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def too_long(col: str, limit: int) -> Column:
    """Longer than ``limit`` Unicode code points (null is never too long)."""
    return F.char_length(F.col(col)) > F.lit(limit)


def flag_known(df: DataFrame, parents: DataFrame, fk: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``fk`` names a row of ``parents`` (column ``id``)."""
    keys = parents.select(F.col("id").alias(fk), F.lit(True).alias(flag)).dropDuplicates([fk])
    return left_join_on_key(df, keys, fk).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_taken_names(
    batch: DataFrame, stored: DataFrame, batch_name: str, stored_name: str, ready: Column
) -> DataFrame:
    """Add ``duplicate``: for rows where ``ready`` holds, true when the name equals
    (ignoring case) a stored name or a ready row with a smaller ``seq``."""
    keyed = batch.withColumn("_key", name_key(F.col(batch_name))).withColumn("_ready", ready)
    stored_keys = stored.select(name_key(F.col(stored_name)).alias("_key")).distinct()
    arrivals = keyed.where(F.col("_ready")).groupBy("_key").agg(F.min("seq").alias("seq"))
    firsts = arrivals.join(stored_keys, "_key", "left_anti").withColumn("_first", F.lit(True))
    return (
        keyed.join(firsts, ["_key", "seq"], "left")
        .withColumn("duplicate", F.col("_ready") & F.col("_first").isNull())
        .drop("_key", "_ready", "_first")
    )


def whole_second(ts: str) -> Column:
    """A time without its fraction; ``date_trunc`` would go through the session's time zone."""
    return F.expr(f"`{ts}` - make_dt_interval(0, 0, 0, extract(SECOND FROM `{ts}`) % 1)")


def assign_ids(outcomes: DataFrame, start_after: int) -> DataFrame:
    """Number accepted rows by ``seq`` after ``start_after``; stamp their times.

    ``start_after`` is the highest id that the table ever used (0 for a new table).
    """
    accepted = F.col("reason").isNull()
    numbered = number_rows(outcomes, [F.col("seq").asc()], name="_n", counted=accepted)
    return (
        numbered.withColumn("id", F.col("_n") + start_after)
        .withColumn("status", F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")))
        .withColumn("created_at", F.when(accepted, whole_second("ts")))
        .drop("_n")
    )


def max_id(table: DataFrame) -> int:
    """The table's largest id, 0 when empty (one aggregated row)."""
    return table.agg(F.max("id")).first()[0] or 0


def ingest_users(
    signups: DataFrame, users: DataFrame, max_username: int = 50, start_after: int | None = None
) -> DataFrame:
    """Outcomes of sign-ups: missing, too_long, duplicate (case-insensitive).

    New ids follow ``start_after``, by default the largest id in ``users``; so do the other tables'.
    """
    checks = first_reason([
        ("missing", F.col("username").isNull()),
        ("too_long", too_long("username", max_username)),
    ])
    staged = signups.withColumn("_pre", checks)
    flagged = flag_taken_names(staged, users, "username", "username", F.col("_pre").isNull())
    outcomes = flagged.withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(F.col("duplicate"), F.lit("duplicate")))
    )
    return assign_ids(outcomes, max_id(users) if start_after is None else start_after).select(
        "seq", "ts", "username", "status", "reason", "id", "created_at"
    )


def ingest_communities(
    submissions: DataFrame, communities: DataFrame, max_name: int = 30, max_description: int = 1000,
    start_after: int | None = None,
) -> DataFrame:
    """Outcomes of community submissions: missing, too_long, duplicate."""
    checks = first_reason([
        ("missing", F.col("name").isNull()),
        ("too_long", too_long("name", max_name) | too_long("description", max_description)),
    ])
    staged = submissions.withColumn("_pre", checks)
    flagged = flag_taken_names(staged, communities, "name", "name", F.col("_pre").isNull())
    outcomes = flagged.withColumn(
        "reason", F.coalesce(F.col("_pre"), F.when(F.col("duplicate"), F.lit("duplicate")))
    )
    return assign_ids(outcomes, max_id(communities) if start_after is None else start_after).select(
        "seq", "ts", "name", "description", "status", "reason", "id", "created_at"
    )


def post_reasons(
    submissions: DataFrame, users: DataFrame, communities: DataFrame,
    max_title: int = 300, max_url: int = 2000,
) -> DataFrame:
    """Submissions with the first failing rule: missing_community,
    unknown_community, unknown_user, too_long (null when valid)."""
    flagged = flag_known(submissions, communities, "community_id", "_community_known")
    flagged = flag_known(flagged, users, "user_id", "_user_known")
    return flagged.withColumn("reason", first_reason([
        ("missing_community", F.col("community_id").isNull()),
        ("unknown_community", ~F.col("_community_known")),
        ("unknown_user", F.col("user_id").isNotNull() & ~F.col("_user_known")),
        ("too_long", too_long("title", max_title) | too_long("url", max_url)),
    ])).drop("_community_known", "_user_known")


def comment_reasons(
    submissions: DataFrame, users: DataFrame, posts: DataFrame, max_text: int = 10000
) -> DataFrame:
    """Submissions with the first failing rule: unknown_user, unknown_post,
    too_long (null when valid)."""
    flagged = flag_known(submissions, users, "user_id", "_user_known")
    flagged = flag_known(flagged, posts, "post_id", "_post_known")
    return flagged.withColumn("reason", first_reason([
        ("unknown_user", F.col("user_id").isNotNull() & ~F.col("_user_known")),
        ("unknown_post", F.col("post_id").isNotNull() & ~F.col("_post_known")),
        ("too_long", too_long("text", max_text)),
    ])).drop("_user_known", "_post_known")


def ingest_posts(
    submissions: DataFrame, posts: DataFrame, users: DataFrame, communities: DataFrame, start_after: int | None = None
) -> DataFrame:
    checked = post_reasons(submissions, users, communities)
    return assign_ids(checked, max_id(posts) if start_after is None else start_after).select(
        "seq", "ts", "user_id", "title", "url", "community_id",
        "status", "reason", "id", "created_at",
    )


def ingest_comments(
    submissions: DataFrame, comments: DataFrame, users: DataFrame, posts: DataFrame, start_after: int | None = None
) -> DataFrame:
    checked = comment_reasons(submissions, users, posts)
    return assign_ids(checked, max_id(comments) if start_after is None else start_after).select(
        "seq", "ts", "user_id", "post_id", "text",
        "status", "reason", "id", "created_at",
    )


def accepted_rows(outcomes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Accepted outcomes as rows of the target table (``updated_at = created_at``)."""
    return (
        outcomes.where(F.col("status") == "accepted")
        .withColumn("updated_at", F.col("created_at"))
        .select(*columns)
    )


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Rejected outcomes with every submitted column and the reason."""
    return outcomes.where(F.col("status") == "rejected").drop("status", "id", "created_at")


def accepted_and_rejected(outcomes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that outcomes add: accepted ones to their table, others to its quarantine."""
    rows = {}
    for name, checked in outcomes.items():
        rows[name] = accepted_rows(checked, TABLES[name].names)
        rows[f"rejected_{name}"] = rejected_rows(checked)
    return rows
