"""Request paths: post ids and community names asked for in the request log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '/post/' followed by one or more ASCII digits and nothing else.
POST_PATH = r"^/post/([0-9]+)\z"
COMMUNITY_PREFIX = "/r/"


def requested_post_id(method: Column, path: Column) -> Column:
    """The post id of a ``GET /post/<digits>`` request, else null."""
    digits = F.regexp_extract(path, POST_PATH, 1)
    return F.when(
        (method == F.lit("GET")) & path.rlike(POST_PATH), digits.try_cast("bigint")
    )


def requested_community_name(path: Column) -> Column:
    """The rest of a path after ``/r/``, verbatim, else null."""
    return F.when(
        path.startswith(COMMUNITY_PREFIX), F.substring(path, len(COMMUNITY_PREFIX) + 1, 1 << 30)
    )
