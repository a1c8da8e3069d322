"""Card and feed jobs: cards, the four front-page sorts, community feeds and the
community directory."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.names import name_key
from agora.functions.paths import requested_community_name
from agora.functions.text import markdown_html, with_expanded
from agora.operators import feeds
from agora.operators.cards import CARD_COLUMNS, FEED_COLUMNS, visible_posts
from agora.plans.common import DEFAULT_AS_OF, cards, load, run_dir
from agora.plans.votes import VALID_VOTES_SQL
from agora.runtime import write_table

# Cards stated directly: join every current vote, then group (the job itself
# aggregates votes per post before joining).
CARDS_SQL = "WITH " + VALID_VOTES_SQL + r""",
cards AS (
  SELECT p.id, p.title, p.url, p.created_at, p.updated_at,
         CAST(coalesce(sum(s.direction), 0) AS BIGINT) AS vote_score,
         CAST(count(*) FILTER (WHERE s.direction = 1) AS BIGINT) AS num_upvotes,
         CAST(count(*) FILTER (WHERE s.direction = -1) AS BIGINT) AS num_downvotes,
         u.id AS user_id, u.username, u.created_at AS user_created_at, u.updated_at AS user_updated_at,
         c.id AS community_id, c.name AS community_name, c.description AS community_description,
         c.created_at AS community_created_at, c.updated_at AS community_updated_at
  FROM posts p
  JOIN users u ON p.user_id = u.id
  JOIN communities c ON p.community_id = c.id
  LEFT JOIN state s ON s.post_id = p.id
  GROUP BY ALL
),
keyed AS (
  SELECT *,
         CAST(vote_score AS DOUBLE) / greatest(date_diff('second', created_at, TIMESTAMP '2026-01-01 00:00:00'), 1) AS hot,
         round(vote_score / 20260101000000, 4) - CAST(strftime(created_at, '%Y%m%d%H%M%S') AS BIGINT) AS hot_literal
  FROM cards
)
"""

POST_CARDS_SQL = CARDS_SQL + "SELECT " + ", ".join(CARD_COLUMNS) + " FROM cards"


def _feed_sql(order: str) -> str:
    cols = ", ".join(FEED_COLUMNS)
    return (
        CARDS_SQL
        + f"SELECT CAST(row_number() OVER (ORDER BY {order}, id) AS INTEGER) AS rank, {cols} "
        + f"FROM keyed ORDER BY {order}, id LIMIT 25"
    )


FEED_NEW_SQL = _feed_sql("created_at DESC")
FEED_TOP_SQL = _feed_sql("vote_score DESC")
FEED_HOT_SQL = _feed_sql("hot DESC")
FEED_HOT_LITERAL_SQL = _feed_sql("hot_literal DESC")

ALL_COMMUNITY_FEEDS_SQL = CARDS_SQL + r"""
SELECT community_id, sort, CAST(rank AS INTEGER) AS rank, id AS post_id, created_at, vote_score FROM (
  SELECT *, 'new' AS sort, row_number() OVER (PARTITION BY community_id ORDER BY created_at DESC, id) AS rank FROM keyed
  UNION ALL
  SELECT *, 'top', row_number() OVER (PARTITION BY community_id ORDER BY vote_score DESC, id) FROM keyed
  UNION ALL
  SELECT *, 'hot', row_number() OVER (PARTITION BY community_id ORDER BY hot DESC, id) FROM keyed
  UNION ALL
  SELECT *, 'hot_literal', row_number() OVER (PARTITION BY community_id ORDER BY hot_literal DESC, id) FROM keyed
) WHERE rank <= 25
"""

COMMUNITY_DIRECTORY_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank,
       id, name, description, created_at, updated_at
FROM communities
"""

# The community page requested most often (ties: the smaller name), as a feed.
COMMUNITY_FEED_SQL = CARDS_SQL + r""",
wanted AS (
  SELECT substr(path, 4) AS name FROM requests WHERE starts_with(path, '/r/')
  GROUP BY 1 ORDER BY count(*) DESC, name LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank,
       """ + ", ".join(FEED_COLUMNS) + r"""
FROM keyed
WHERE community_id IN (SELECT id FROM communities WHERE lower(name) IN (SELECT lower(name) FROM wanted))
ORDER BY created_at DESC, id LIMIT 25
"""


def post_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every visible post with its author, community and tallies."""
    return cards(spark, root)


def _front_page(spark: SparkSession, root: str, sort: str, as_of: _dt.datetime | None) -> DataFrame:
    return feeds.feed(cards(spark, root), sort, as_of or DEFAULT_AS_OF, columns=FEED_COLUMNS)


def feed_new(spark: SparkSession, root: str) -> DataFrame:
    """The 25 newest visible posts."""
    t = load(spark, root, "posts", "users", "communities")
    visible = visible_posts(t["posts"], t["users"], t["communities"])
    # Chosen by date alone, so only their votes need tallying.
    newest = visible.orderBy(F.desc("created_at"), "id").limit(feeds.FEED_SIZE).select("id").checkpoint()
    return feeds.feed(cards(spark, root, post_ids=newest), "new", DEFAULT_AS_OF, columns=FEED_COLUMNS)


def feed_top(spark: SparkSession, root: str) -> DataFrame:
    """The 25 visible posts with the highest net score."""
    return _front_page(spark, root, "top", None)


def feed_hot(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The 25 visible posts with the most score per second of age at ``as_of``."""
    return _front_page(spark, root, "hot", as_of)


def feed_hot_literal(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The 25 posts by the hot formula taken literally (oldest first in effect)."""
    return _front_page(spark, root, "hot_literal", as_of)


def most_requested_community(spark: SparkSession, root: str) -> str | None:
    """The community page name requested most often in the request log."""
    requests = load(spark, root, "requests")["requests"]
    top = (
        requests.select(requested_community_name(F.col("path")).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name").count()
        .orderBy(F.col("count").desc(), F.col("name"))
        .first()
    )
    return top["name"] if top else None


def community_feed(
    spark: SparkSession,
    root: str,
    name: str | None = None,
    sort: str = "new",
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Feed of the community called ``name`` (ignoring case) under ``sort``.

    Without a name, serves the community page requested most often.
    """
    sort = feeds.check_sort(sort)
    if name is None:
        name = most_requested_community(spark, root)
    t = load(spark, root, "communities", "posts")
    chosen = t["communities"].where(name_key(F.col("name")) == name_key(F.lit(name)))
    # Only posts of the chosen communities, and only their votes, are tallied.
    post_ids = t["posts"].join(
        chosen.select(F.col("id").alias("community_id")), "community_id", "left_semi"
    ).select("id")
    return feeds.community_feed(
        cards(spark, root, post_ids=post_ids), t["communities"], name, sort,
        as_of or DEFAULT_AS_OF, columns=FEED_COLUMNS,
    )


def all_community_feeds(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Feeds of every community under all four sorts, written partitioned by community."""
    result = feeds.all_community_feeds(cards(spark, root), as_of or DEFAULT_AS_OF)
    return write_table(
        result, f"{run_dir(spark, 'all_community_feeds')}/feeds", partition_by=["community_id"]
    )


def community_directory(spark: SparkSession, root: str) -> DataFrame:
    """All communities, newest first."""
    ranked = feeds.community_directory(load(spark, root, "communities")["communities"])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def rendered_feed(spark: SparkSession, root: str) -> DataFrame:
    """The top feed with titles rendered to HTML, as displayed; rendering runs
    only on the 25 rows kept."""
    top = _front_page(spark, root, "top", None)
    shortcodes = load(spark, root, "shortcodes")["shortcodes"]
    rendered = with_expanded(top, "id", markdown_html(F.col("title")), shortcodes, "title_html")
    return rendered.select(
        "rank", "id", "title", "title_html",
        "url", "vote_score", "num_upvotes", "num_downvotes", "username", "community_name",
    )
