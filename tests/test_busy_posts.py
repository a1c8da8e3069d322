"""A post with most votes and comments must not gather them in one task, and gives the same rows."""

import datetime as dt

import pytest

from agora.operators import reports, word_index
from agora.plans import common, sessions
from agora.plans.reports import monthly_top_feeds
from agora.schemas import TABLES

from helpers import rows_of

JAN, FEB, MARCH = (dt.datetime(2024, month, 5) for month in (1, 2, 3))
ROWS = {
    "users": [(i, f"u{i}", JAN, JAN) for i in range(1, 9)],
    "communities": [(1, "Main", None, JAN, JAN)],
    "posts": [(i, f"Post {i}", None, i, 1, JAN, JAN) for i in (1, 2, 3)],
    "comments": [(i, 1 + i % 8, 1 if i < 30 else 2, "word", FEB, FEB) for i in range(40)],
    # Post 99 and user 99 don't exist.
    "vote_log": [(i, JAN, i, 1, "1") for i in range(1, 9)]
    + [(10, FEB, 1, 1, "-1"), (11, FEB, 2, 2, "1"), (12, FEB, 99, 2, "1"), (13, MARCH, 1, 99, "1")],
    "requests": [(1, FEB, None, "GET", "/post/1", None), (2, FEB, None, "GET", "/post/1", None),
                 (3, FEB, None, "GET", "/post/3", None), (4, FEB, None, "GET", "/r/main", None)],
}


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("forum"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture
def many(spark, monkeypatch):
    """Tables and sets of ids count as too large to be sent to every task."""
    monkeypatch.setattr(common, "FEW_POSTS", 0, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def first_shuffle(df, column: str) -> str:
    """How the rows of the scan that reads ``column`` are first dealt out."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and f"{column}#" in line)
    return next(line for line in reversed(lines[:scan]) if "Exchange" in line)


def test_requested_feeds_reduce_votes_before_they_meet_posts(spark, forum, many):
    found = sessions.requested_community_feeds(spark, forum)
    assert "hashpartitioning(user_id" in first_shuffle(found, "direction")
    assert rows_of(found.collect()) == [("main", 1, 1, 6), ("main", 2, 2, 1), ("main", 3, 3, 0)]


def test_monthly_feeds_reduce_votes_before_they_meet_posts(spark, forum, many):
    log, users = (common.load(spark, forum, name)[name] for name in ("vote_log", "users"))
    assert "hashpartitioning(user_id#" in (shuffle := first_shuffle(reports.monthly_votes(log, users), "direction"))
    assert "post_id#" in shuffle and "month#" in shuffle
    # March has votes on an unknown post only.
    january, february = JAN.date().replace(day=1), FEB.date().replace(day=1)
    assert rows_of(monthly_top_feeds(spark, forum).collect()) == rows_of(
        [(january, 1, 1, 8), (january, 2, 2, 0), (january, 3, 3, 0), (february, 1, 1, 6), (february, 2, 2, 1), (february, 3, 3, 0)]
    )


def test_comments_are_dealt_out_before_they_are_taken_apart(spark, forum):
    t = common.load(spark, forum, "posts", "users", "communities", "comments")
    index = word_index.word_index(t["posts"], t["users"], t["communities"], t["comments"])
    assert "hashpartitioning(id#" in first_shuffle(index, "text")
    assert rows_of(index.where("word = 'word'").collect()) == [("word", 1, 0, 30), ("word", 2, 0, 10)]
