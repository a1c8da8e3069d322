"""Integrity report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import checks
from agora.plans.common import load

ORPHAN_ROWS_SQL = r"""
SELECT 'posts' AS table_name, id AS row_id, 'user_id' AS column_name, user_id AS value
FROM posts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'posts', id, 'community_id', community_id
FROM posts WHERE community_id IS NOT NULL AND community_id NOT IN (SELECT id FROM communities)
UNION ALL
SELECT 'comments', id, 'user_id', user_id
FROM comments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'comments', id, 'post_id', post_id
FROM comments WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM posts)
"""


def _rule_sql(table: str, column: str, rule: str, limit: int | None) -> str:
    if rule == "required":
        return f"SELECT '{table}' AS table_name, id AS row_id, '{column}' AS column_name, 'null' AS problem FROM {table} WHERE {column} IS NULL"
    return f"SELECT '{table}', id, '{column}', 'too_long' FROM {table} WHERE length({column}) > {limit}"


INVALID_ROWS_SQL = "\nUNION ALL\n".join(_rule_sql(*r) for r in checks.COLUMN_RULES)

DUPLICATE_NAMES_SQL = r"""
SELECT 'users' AS table_name, lower(username) AS name_key, list(id ORDER BY id) AS ids
FROM users WHERE username IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'communities', lower(name), list(id ORDER BY id)
FROM communities WHERE name IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
"""


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments whose references point to no row."""
    return checks.orphan_rows(load(spark, root, "posts", "comments", "users", "communities"))


def invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Required columns that are null and text longer than allowed."""
    return checks.invalid_rows(load(spark, root, "users", "communities", "posts", "comments"))


def duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Usernames and community names that collide when case is ignored."""
    t = load(spark, root, "users", "communities")
    return checks.duplicate_names(t["users"], t["communities"])
