"""Text jobs: shortcode expansion and Markdown rendering of titles and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import markdown_html, with_expanded
from agora.plans.common import load, run_dir
from agora.runtime import write_table


def _expansion_sql(table: str, column: str, out: str) -> str:
    """Shortcode expansion stated in SQL: split the text between matches, look
    each code up, and join the pieces back in order."""
    return rf"""
WITH parts AS (
  SELECT id, {column} AS body,
         string_split_regex({column}, ':[A-Za-z0-9_+\-]+:') AS pieces,
         regexp_extract_all({column}, ':([A-Za-z0-9_+\-]+):', 1) AS codes
  FROM {table}
),
found AS (
  SELECT id, unnest(codes) AS code, generate_subscripts(codes, 1) AS i FROM parts
),
replaced AS (
  SELECT f.id, string_agg(coalesce(s.glyph, ':' || f.code || ':') || p.pieces[f.i + 1], '' ORDER BY f.i) AS tail
  FROM found f JOIN parts p ON p.id = f.id LEFT JOIN shortcodes s ON s.code = f.code
  GROUP BY f.id
)
SELECT p.id, CASE WHEN p.body IS NULL THEN NULL ELSE p.pieces[1] || coalesce(r.tail, '') END AS {out}
FROM parts p LEFT JOIN replaced r ON r.id = p.id
"""


EXPAND_TITLE_SHORTCODES_SQL = _expansion_sql("posts", "title", "title_expanded")
EXPAND_COMMENT_SHORTCODES_SQL = _expansion_sql("comments", "text", "text_expanded")


def _shortcodes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "shortcodes")["shortcodes"]


def expand_title_shortcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every post title with known ``:code:`` names replaced by their glyph."""
    posts = load(spark, root, "posts")["posts"].select("id", "title")
    out = with_expanded(posts, "id", F.col("title"), _shortcodes(spark, root), "title_expanded")
    return out.select("id", "title_expanded")


def expand_comment_shortcodes(spark: SparkSession, root: str) -> DataFrame:
    """Every comment text with known ``:code:`` names replaced by their glyph."""
    comments = load(spark, root, "comments")["comments"].select("id", "text")
    out = with_expanded(comments, "id", F.col("text"), _shortcodes(spark, root), "text_expanded")
    return out.select("id", "text_expanded")


def _rendered(spark: SparkSession, root: str, table: str, column: str, out: str) -> DataFrame:
    texts = load(spark, root, table)[table].select("id", column, markdown_html(F.col(column)).alias(out))
    # Written once, as the expansion reads its input several times.
    written = write_table(texts, f"{run_dir(spark, f'render_{table}')}/rendered")
    return with_expanded(written, "id", F.col(out), _shortcodes(spark, root), out).select("id", column, out)


def render_title_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every post title rendered to HTML (escaped, Markdown, then shortcodes)."""
    return _rendered(spark, root, "posts", "title", "title_html")


def render_comment_markup(spark: SparkSession, root: str) -> DataFrame:
    """Every comment text rendered to HTML (escaped, Markdown, then shortcodes)."""
    return _rendered(spark, root, "comments", "text", "text_html")
