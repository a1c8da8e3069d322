"""Vote direction parsing: accepted spellings, refused ones and their values."""

import pytest
from pyspark.sql import functions as F

from agora.functions.directions import direction_valid, direction_value, direction_vote

ACCEPTED = {" 1 ": 1, "+1": 1, "01": 1, "1.0": 1, "1.": 1, "-0": 0, "0": 0, "-1": -1,
            "\t-1\n": -1, ".0": 0, "-1.000": -1, "\r0\r\n": 0, "+.0": 0, "001.00": 1}
REFUSED_WITH_VALUE = {"2": 2.0, "-2": -2.0, "1.5": 1.5, "10": 10.0, "0.5": 0.5}
REFUSED = ["up", "", " ", "1e0", "0x1", "−1", "１", " 1", "1 1", "+", "-", ".",
           "++1", "1-", None]


@pytest.fixture(scope="module")
def parsed(spark):
    texts = list(ACCEPTED) + list(REFUSED_WITH_VALUE) + REFUSED
    df = spark.createDataFrame([(t,) for t in texts], "direction string")
    rows = df.select(
        "direction",
        direction_value(F.col("direction")).alias("value"),
        direction_valid(F.col("direction")).alias("valid"),
        direction_vote(F.col("direction")).alias("vote"),
    ).collect()
    return {r["direction"]: r for r in rows}


def test_accepted_spellings(parsed):
    for text, vote in ACCEPTED.items():
        assert parsed[text]["valid"] is True, text
        assert parsed[text]["vote"] == vote, text


def test_decimal_text_outside_the_votes_has_a_value_but_is_refused(parsed):
    for text, value in REFUSED_WITH_VALUE.items():
        assert parsed[text]["valid"] is False, text
        assert parsed[text]["value"] == value, text
        assert parsed[text]["vote"] is None


def test_non_decimal_text_has_no_value(parsed):
    for text in REFUSED:
        assert parsed[text]["valid"] is False, repr(text)
        assert parsed[text]["value"] is None, repr(text)
