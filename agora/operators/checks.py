"""Integrity reports over the stored tables: orphaned references, broken column
rules and case-insensitive name collisions.

Each check is a join or aggregate over a whole table and yields one row per
violation, so an empty result means the tables are consistent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schemas
from agora.functions.names import name_key

# (child table, foreign key column, parent table) references that are checked.
REFERENCES = [
    ("posts", "user_id", "users"),
    ("posts", "community_id", "communities"),
    ("comments", "user_id", "users"),
    ("comments", "post_id", "posts"),
]

# (table, column, rule, limit): required columns and text limits in code points.
COLUMN_RULES = [
    ("users", "username", "required", None),
    ("users", "username", "max_length", schemas.MAX_USERNAME),
    ("communities", "name", "required", None),
    ("communities", "name", "max_length", schemas.MAX_COMMUNITY_NAME),
    ("communities", "description", "max_length", schemas.MAX_DESCRIPTION),
    ("posts", "title", "max_length", schemas.MAX_TITLE),
    ("posts", "url", "max_length", schemas.MAX_URL),
    ("comments", "text", "max_length", schemas.MAX_COMMENT),
] + [
    (table, column, "required", None)
    for table in ("users", "communities", "posts", "comments")
    for column in ("created_at", "updated_at")
]


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name, value`` for each non-null reference
    that matches no parent row."""
    parts = []
    for child, fk, parent in REFERENCES:
        parent_ids = tables[parent].select(F.col("id").alias(fk))
        parts.append(
            tables[child]
            .where(F.col(fk).isNotNull())
            .join(parent_ids, fk, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.col("id").alias("row_id"),
                F.lit(fk).alias("column_name"),
                F.col(fk).alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_id, column_name, problem`` ('null' or 'too_long') for
    each broken rule; one scan per table with all its rules as array entries."""
    parts = []
    for table in ("users", "communities", "posts", "comments"):
        checks = []
        for t, column, rule, limit in COLUMN_RULES:
            if t != table:
                continue
            if rule == "required":
                broken = F.col(column).isNull()
                problem = "null"
            else:
                broken = F.coalesce(F.char_length(F.col(column)) > F.lit(limit), F.lit(False))
                problem = "too_long"
            checks.append(
                F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(problem).alias("problem")))
            )
        found = tables[table].select(
            F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*checks))).alias("p")
        )
        parts.append(
            found.select(
                F.lit(table).alias("table_name"), "row_id",
                F.col("p.column_name").alias("column_name"), F.col("p.problem").alias("problem"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_names(users: DataFrame, communities: DataFrame) -> DataFrame:
    """``table_name, name_key, ids`` for lower-cased names held by two or more rows."""
    parts = []
    for table, df, column in (("users", users, "username"), ("communities", communities, "name")):
        named = df.where(F.col(column).isNotNull()).select(name_key(F.col(column)).alias("name_key"), "id")
        # Counts are summed before the shuffle; only ids of names that collide are gathered.
        shared = named.groupBy("name_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        parts.append(
            named.join(shared, "name_key", "left_semi")
            .groupBy("name_key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
            .select(F.lit(table).alias("table_name"), "name_key", "ids")
        )
    return reduce(DataFrame.unionByName, parts)
