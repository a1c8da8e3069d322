"""Declared schemas of the forum's stored tables, logs and submission batches.

Reads always use these schemas; nothing is inferred.  Timestamps carry no zone.
"""

from pyspark.sql.types import (
    ByteType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ID = LongType()
TS = TimestampNTZType()
TEXT = StringType()

COMMUNITIES = _schema(
    ("id", ID), ("name", TEXT), ("description", TEXT), ("created_at", TS), ("updated_at", TS)
)
SHORTCODES = _schema(("code", TEXT), ("glyph", TEXT))
USERS = _schema(("id", ID), ("username", TEXT), ("created_at", TS), ("updated_at", TS))
POSTS = _schema(
    ("id", ID),
    ("title", TEXT),
    ("url", TEXT),
    ("user_id", ID),
    ("community_id", ID),
    ("created_at", TS),
    ("updated_at", TS),
)
COMMENTS = _schema(
    ("id", ID),
    ("user_id", ID),
    ("post_id", ID),
    ("text", TEXT),
    ("created_at", TS),
    ("updated_at", TS),
)
VOTE_LOG = _schema(
    ("seq", ID), ("ts", TS), ("user_id", ID), ("post_id", ID), ("direction", TEXT)
)
SESSION_LOG = _schema(
    ("seq", ID), ("ts", TS), ("action", TEXT), ("user_id", ID), ("token", TEXT)
)
REQUESTS = _schema(
    ("seq", ID),
    ("ts", TS),
    ("token", TEXT),
    ("method", TEXT),
    ("path", TEXT),
    ("username", TEXT),
)
SIGNUPS = _schema(("seq", ID), ("ts", TS), ("username", TEXT))
COMMUNITY_SUBMISSIONS = _schema(("seq", ID), ("ts", TS), ("name", TEXT), ("description", TEXT))
POST_SUBMISSIONS = _schema(
    ("seq", ID),
    ("ts", TS),
    ("user_id", ID),
    ("title", TEXT),
    ("url", TEXT),
    ("community_id", ID),
)
COMMENT_SUBMISSIONS = _schema(
    ("seq", ID), ("ts", TS), ("user_id", ID), ("post_id", ID), ("text", TEXT)
)
# What people asked to have erased: mostly one of the three ids is set.
ERASURE_REQUESTS = _schema(
    ("seq", ID), ("ts", TS), ("user_id", ID), ("community_id", ID), ("post_id", ID)
)

# Reduced tables the jobs write.
VOTES = _schema(
    ("user_id", ID),
    ("post_id", ID),
    ("direction", ByteType()),
    ("created_at", TS),
    ("updated_at", TS),
    ("seq", ID),
)
SESSIONS = _schema(("token", TEXT), ("user_id", ID), ("opened_seq", ID), ("opened_at", TS))

TABLES: dict[str, StructType] = {
    "communities": COMMUNITIES,
    "shortcodes": SHORTCODES,
    "users": USERS,
    "posts": POSTS,
    "comments": COMMENTS,
    "vote_log": VOTE_LOG,
    "session_log": SESSION_LOG,
    "requests": REQUESTS,
    "signups": SIGNUPS,
    "community_submissions": COMMUNITY_SUBMISSIONS,
    "post_submissions": POST_SUBMISSIONS,
    "comment_submissions": COMMENT_SUBMISSIONS,
    "erasure_requests": ERASURE_REQUESTS,
}

# Column limits of the stored tables, in Unicode code points.
MAX_USERNAME = 50
MAX_COMMUNITY_NAME = 30
MAX_DESCRIPTION = 1000
MAX_TITLE = 300
MAX_URL = 2000
MAX_COMMENT = 10000
