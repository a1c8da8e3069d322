"""Storage jobs: typed loads, snapshots and a relational round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.plans.common import load, reduced_votes, run_dir
from agora.operators import sessions
from agora.runtime import work_root, write_table
from agora.sources import jdbc, snapshots
from agora.sources.tables import load_report

LOADED_TABLES = ["users", "communities", "posts", "comments", "vote_log", "session_log"]

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in LOADED_TABLES
)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read from each stored table and log, refusing a mismatched schema."""
    return load_report(spark, root, LOADED_TABLES)


def create_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write users, communities, posts, comments, votes and sessions as one
    snapshot, publish it, and return its manifest (``table_name, rows``)."""
    t = load(spark, root, "users", "communities", "posts", "comments", "session_log")
    run = run_dir(spark, "create_snapshot")
    votes, _ = reduced_votes(spark, root, run)
    tables = {
        "users": t["users"],
        "communities": t["communities"],
        "posts": t["posts"],
        "comments": t["comments"],
        "votes": votes,
        "sessions": sessions.open_sessions(t["session_log"], t["users"]),
    }
    home = f"{work_root(spark)}/agora/snapshots"
    folder = snapshots.write_snapshot(spark, home, tables)
    snapshots.publish(spark, home, folder)
    return snapshots.manifest(spark, folder).select("table_name", "rows")


def jdbc_round_trip(spark: SparkSession, root: str, url: str, table: str = "posts",
                    partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Export posts to the database at ``url`` and read them back by id ranges."""
    posts = load(spark, root, "posts")["posts"]
    jdbc.export_table(posts, url, table, properties)
    back = jdbc.read_by_ranges(spark, url, table, "id", partitions, properties)
    return write_table(back.select(*posts.columns), f"{run_dir(spark, 'jdbc_round_trip')}/posts")
