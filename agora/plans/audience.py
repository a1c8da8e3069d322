"""Jobs about readers: what they missed, saw and can search for, and which accounts belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import accounts, history, missed, reach, word_index
from agora.plans.common import cards, load, run_dir
from agora.plans.feeds import CARDS_SQL
from agora.plans.reports import SESSION_HISTORY_SQL
from agora.plans.votes import VALID_VOTES_SQL
from agora.runtime import write_table

MISSED_POSTS_SQL = CARDS_SQL + f""",
past_sessions AS ({SESSION_HISTORY_SQL}),
visits AS (
  SELECT u.id AS user_id, coalesce(max(greatest(s.opened_at, s.last_request_at, s.closed_at)), u.created_at) AS since
  FROM users u LEFT JOIN past_sessions s ON s.user_id = u.id GROUP BY u.id, u.created_at
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, post_id, vote_score, since FROM (
  SELECT v.user_id, v.since, c.id AS post_id, c.vote_score,
         row_number() OVER (PARTITION BY v.user_id ORDER BY c.vote_score DESC, c.id) AS rank
  FROM visits v JOIN cards c ON c.created_at > v.since)
WHERE rank <= 25
"""

POST_REACH_SQL = r"""
WITH shown AS (
  SELECT p.id, p.created_at, CAST(p.community_id AS VARCHAR) AS community
  FROM posts p JOIN users u ON p.user_id = u.id JOIN communities c ON p.community_id = c.id
),
spans AS (
  SELECT *, lead(created_at, 25) OVER (PARTITION BY page ORDER BY created_at, id DESC) AS until
  FROM (SELECT id, created_at, 'home' AS page FROM shown UNION ALL SELECT id, created_at, community FROM shown)
),
views AS (
  SELECT ts, 'home' AS page FROM requests WHERE method = 'GET' AND path = '/'
  UNION ALL
  SELECT ts, (SELECT CAST(min(c.id) AS VARCHAR) FROM communities c WHERE lower(c.name) = lower(substr(path, 4)))
  FROM requests WHERE method = 'GET' AND starts_with(path, '/r/')
),
seen AS (
  SELECT s.id, s.page = 'home' AS at_home FROM spans s JOIN views v
    ON v.page = s.page AND v.ts >= s.created_at AND (s.until IS NULL OR v.ts < s.until)
),
opened AS (
  SELECT s.id FROM requests r JOIN shown s ON r.ts >= s.created_at
   AND s.id = CASE WHEN regexp_full_match(r.path, '/post/[0-9]+') THEN TRY_CAST(substr(r.path, 7) AS BIGINT) END
  WHERE r.method = 'GET'
)
SELECT s.id AS post_id, coalesce(v.home_views, 0) AS home_views, coalesce(v.community_views, 0) AS community_views,
       coalesce(o.opens, 0) AS opens
FROM shown s
LEFT JOIN (SELECT id, count(*) FILTER (WHERE at_home) AS home_views, count(*) FILTER (WHERE NOT at_home) AS community_views
           FROM seen GROUP BY id) v USING (id)
LEFT JOIN (SELECT id, count(*) AS opens FROM opened GROUP BY id) o USING (id)
"""

LINKED_ACCOUNTS_SQL = "WITH RECURSIVE " + VALID_VOTES_SQL + r""",
tied AS (
  SELECT token, user_id FROM session_log WHERE action = 'open' AND user_id IN (SELECT id FROM users)
  UNION
  SELECT r.token, k.id FROM requests r JOIN (SELECT lower(username) AS name, min(id) AS id FROM users GROUP BY 1) k
    ON lower(r.username) = k.name WHERE r.method = 'POST' AND r.path = '/auth/login'
),
pairs AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM tied x JOIN tied y ON x.token = y.token),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a),
members AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1),
within_group AS (
  SELECT s.user_id, count(*) AS n FROM state s JOIN posts p ON s.post_id = p.id
  JOIN members m ON m.user_id = s.user_id JOIN members o ON o.user_id = p.user_id
  WHERE s.direction = 1 AND o.group_id = m.group_id AND o.user_id <> m.user_id GROUP BY s.user_id
)
SELECT m.*, coalesce(w.n, 0) AS upvotes_within FROM members m LEFT JOIN within_group w USING (user_id)
"""

SEARCH_INDEX_SQL = r"""
WITH shown AS (
  SELECT p.id, p.title FROM posts p JOIN users u ON p.user_id = u.id JOIN communities c ON p.community_id = c.id
),
texts AS (
  SELECT id AS post_id, title AS text, 1 AS in_title FROM shown
  UNION ALL SELECT post_id, text, 0 FROM comments
  WHERE post_id IN (SELECT id FROM shown) AND user_id IN (SELECT id FROM users)
),
hits AS (
  SELECT post_id, in_title, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*'))) AS word FROM texts
)
SELECT word, post_id, CAST(sum(in_title) AS BIGINT) AS title_hits, CAST(sum(1 - in_title) AS BIGINT) AS comment_hits
FROM hits GROUP BY word, post_id
"""


def missed_posts(spark: SparkSession, root: str) -> DataFrame:
    """The 25 best posts published since each user's last visit."""
    run = run_dir(spark, "missed_posts")
    t = load(spark, root, "session_log", "users", "requests")
    sessions = history.session_history(t["session_log"], t["users"], t["requests"], run)
    return missed.missed_posts(cards(spark, root), missed.last_visits(t["users"], sessions), run)


def post_reach(spark: SparkSession, root: str) -> DataFrame:
    """How often every post was shown on the home page and its community's page, and then opened."""
    t = load(spark, root, "posts", "users", "communities", "requests")
    return reach.post_reach(t["posts"], t["users"], t["communities"], t["requests"], run_dir(spark, "post_reach"))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts used from the same browsers, and the upvotes they give each other."""
    t = load(spark, root, "session_log", "requests", "users", "posts", "vote_log")
    return accounts.linked_accounts(
        t["session_log"], t["requests"], t["users"], t["posts"], t["vote_log"], run_dir(spark, "linked_accounts")
    )


def search_index(spark: SparkSession, root: str) -> DataFrame:
    """The words of post titles and comments with the posts that hold them, written in the order of words."""
    t = load(spark, root, "posts", "users", "communities", "comments")
    index = word_index.word_index(t["posts"], t["users"], t["communities"], t["comments"])
    return write_table(word_index.by_word(index), f"{run_dir(spark, 'search_index')}/words")
