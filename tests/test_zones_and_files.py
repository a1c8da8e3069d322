"""Results must not depend on the session's time zone or on how a table's files are cut."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.functions.directions import direction_valid
from agora.functions.paths import requested_post_id
from agora.functions.ranking import as_of_literal
from agora.operators.ingest import whole_second


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_times_keep_their_hour_in_any_zone(new_york):
    # This hour is skipped in New York when summer time starts.
    late = dt.datetime(2025, 3, 9, 2, 30, 5)
    rows = new_york.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:05.75' AS ts")
    found = rows.select(whole_second("ts").cast("string"), as_of_literal(late).cast("string")).first()
    assert tuple(found) == ("2025-03-09 02:30:05",) * 2


def test_patterns_end_at_the_end_of_the_text(spark):
    odd = spark.createDataFrame([("1\u2028", "/post/17\n"), ("1\u0085", "/post/17\u2028"), ("1", "/post/17")], "d string, p string")
    found = odd.select(direction_valid(F.col("d")), requested_post_id(F.lit("GET"), F.col("p"))).collect()
    assert [tuple(x) for x in found] == [(False, None), (False, None), (True, 17)]
