"""Removal of erased people, communities and posts from the raw logs.

Erasing rows of the stored tables leaves their traces in the logs that the tables are built
from, and the next rebuild would bring them back.  Here the logs and the waiting submissions
lose them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.runtime import left_join_on_key, write_table

# What is purged, with the ids that make a row go.
DELETED_BY = {
    "vote_log": ["user_id", "post_id"],
    "session_log": ["token"],
    "post_submissions": ["user_id", "community_id"],
    "comment_submissions": ["user_id", "post_id"],
}


def erased_ids(erasures: DataFrame, t: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Distinct ``user_id``, ``community_id``, ``post_id``, ``token`` and ``name_key`` to purge.

    Ids count whether their rows are still stored or not.  A community takes its posts with
    it, and a user every token they ever logged in with.
    """

    def stored(ids: DataFrame) -> DataFrame:
        key = ids.columns[0]
        return write_table(ids.where(F.col(key).isNotNull()).distinct(), f"{folder}/erased/{key}")

    users, communities = stored(erasures.select("user_id")), stored(erasures.select("community_id"))
    of_communities = t["posts"].join(communities, "community_id", "left_semi").select(F.col("id").alias("post_id"))
    logins = t["session_log"].where(F.col("action") == "open").join(users, "user_id", "left_semi")
    names = t["users"].join(users.withColumnRenamed("user_id", "id"), "id", "left_semi")
    return {
        "user_id": users,
        "community_id": communities,
        "post_id": stored(erasures.select("post_id").union(of_communities)),
        "token": stored(logins.select("token")),
        "name_key": stored(names.select(name_key(F.col("username")).alias("name_key"))),
    }


def _found(df: DataFrame, keys: list[str], erased: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """``df`` with a mark for each key that is erased, and the marks as conditions."""
    for key in keys:
        df = left_join_on_key(df, erased[key].withColumn(f"_{key}", F.lit(True)), key)
    return df, [F.col(f"_{key}").isNotNull() for key in keys]


def purge_logs(erasures: DataFrame, t: dict[str, DataFrame], folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One row per changed row (``table_name, seq, action``), and the purged tables.

    ``t`` has the tables of ``DELETED_BY``, requests, users and posts.  Requests are kept for
    counting, but lose the tokens and names of the erased.
    """
    erased = erased_ids(erasures, t, folder)
    marked = {}
    for name, keys in DELETED_BY.items():
        rows, found = _found(t[name], keys, erased)
        action = F.when(reduce(Column.__or__, found), "deleted")
        marked[name] = rows.select(*t[name].columns, action.alias("_change"))
    rows, (token, username) = _found(
        t["requests"].withColumn("name_key", name_key(F.col("username"))), ["token", "name_key"], erased
    )
    marked["requests"] = rows.withColumns({
        "token": F.when(~token, F.col("token")),
        "username": F.when(~username, F.col("username")),
        "_change": F.when(token | username, "cleared"),
    }).select(*t["requests"].columns, "_change")

    # Each log is joined once; its purged table and its changes are read from there.
    marked = {name: write_table(df, f"{folder}/marked/{name}", partition_by=["_change"]) for name, df in marked.items()}
    changes = [
        df.where(F.col("_change").isNotNull()).select(F.lit(name).alias("table_name"), "seq", F.col("_change").alias("action")).distinct()
        for name, df in marked.items()
    ]
    left = {
        name: df.where(F.col("_change").isNull() | (F.col("_change") != "deleted")).drop("_change") for name, df in marked.items()
    }
    return reduce(DataFrame.unionByName, changes), left
