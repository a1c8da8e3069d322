"""Parsing of raw vote directions as sent by the vote form.

The form value is text.  After trimming spaces, tabs, CR and LF at both ends it
must be plain decimal text: an optional sign, then digits with an optional
fraction, or a point followed by digits.  Only the values -1, 0 and 1 are
votes; 0 is a retraction.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DoubleType

# Characters trimmed from both ends before parsing.
TRIMMED = " \t\r\n"
# The patterns end in \z, since $ would also match before a final line separator.
# Plain decimal text: optional sign, digits with optional fraction, or point and digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Decimal text whose value is exactly -1, 0 or 1 (any zero padding).
UNIT_TEXT = r"^[+-]?(0*1(\.0*)?|0+(\.0*)?|\.0+)\z"


def trimmed(raw: Column) -> Column:
    return F.trim(raw, F.lit(TRIMMED))


def direction_value(raw: Column) -> Column:
    """Numeric value of decimal direction text, else null."""
    text = trimmed(raw)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(DoubleType()))


def direction_valid(raw: Column) -> Column:
    """True exactly when the text is a vote: -1, 0 or 1 (never null)."""
    return F.coalesce(trimmed(raw).rlike(UNIT_TEXT), F.lit(False))


def direction_vote(raw: Column) -> Column:
    """The vote as a tinyint (-1, 0, 1) for valid text, else null."""
    return F.when(direction_valid(raw), direction_value(raw).cast(ByteType()))
