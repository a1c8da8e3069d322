"""Sort keys of the feeds.

``hot`` ranks by net score per second of age at ``as_of``.  The quotient is
computed as an exact decimal: score as decimal(25,13) over age as decimal(12,0)
gives decimal(38,26), fine enough that two different quotients (ages below
10^12 seconds) never round to the same key, so ties are exact ties.

``hot_literal`` is the hot formula taken literally:
``round(score / N(as_of), 4) - N(created_at)`` where ``N`` reads a time as the
14-digit number yyyyMMddHHmmss.  It effectively ranks oldest first.
"""

from __future__ import annotations

import datetime as _dt
import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SORTS = ("new", "top", "hot", "hot_literal")
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1)


def as_of_literal(as_of: _dt.datetime | None) -> Column:
    # As text: a datetime literal would be read in the session's time zone.
    return F.lit((as_of or DEFAULT_AS_OF).isoformat(sep=" ")).cast("timestamp_ntz")


def age_seconds(created_at: Column, as_of: Column) -> Column:
    """Whole seconds from ``created_at`` to ``as_of``, at least 1."""
    return F.greatest(F.timestamp_diff("SECOND", created_at, as_of), F.lit(1))


def hot_key(score: Column, created_at: Column, as_of: Column) -> Column:
    return score.cast(DecimalType(25, 13)) / age_seconds(created_at, as_of).cast(
        DecimalType(12, 0)
    )


def datetime_number(ts: Column) -> Column:
    """``ts`` as the 14-digit decimal yyyyMMddHHmmss."""
    digits = (
        F.year(ts).cast("long") * 10_000_000_000
        + F.month(ts).cast("long") * 100_000_000
        + F.dayofmonth(ts).cast("long") * 1_000_000
        + F.hour(ts).cast("long") * 10_000
        + F.minute(ts).cast("long") * 100
        + F.second(ts).cast("long")
    )
    return digits.cast(DecimalType(14, 0))


def hot_literal_key(score: Column, created_at: Column, as_of: Column) -> Column:
    quotient = score.cast(DecimalType(20, 0)) / datetime_number(as_of)
    return F.round(quotient, 4) - datetime_number(created_at)


def sort_columns(sort: str, as_of: Column) -> list[Column]:
    """Ordering of cards for one sort, ending with ``id`` ascending."""
    if sort == "new":
        key = F.col("created_at").desc()
    elif sort == "top":
        key = F.col("vote_score").desc()
    elif sort == "hot":
        key = hot_key(F.col("vote_score"), F.col("created_at"), as_of).desc()
    elif sort == "hot_literal":
        key = hot_literal_key(F.col("vote_score"), F.col("created_at"), as_of).desc()
    else:
        raise ValueError(f"unknown sort {sort!r}; expected one of {', '.join(SORTS)}")
    return [key, F.col("id").asc()]


def timestamp_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, computed from its
    fields so that no time zone is involved."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


_ORDER = DecimalType(38, 0)
# Room for any bigint seq once shifted to be non-negative.
_SEQ_SPAN = decimal.Decimal(10) ** 20
_SEQ_SHIFT = decimal.Decimal(2) ** 63


def write_order(ts: Column, seq: Column) -> Column:
    """One exact decimal that orders writes by ``(ts, seq)``.

    A single fixed-width key lets ``max``/``max_by`` run as a hash aggregate
    (a struct key forces a sort-based aggregate of the whole log).
    """
    micros = timestamp_micros(ts).cast(_ORDER)
    shifted = seq.cast(_ORDER) + F.lit(_SEQ_SHIFT)
    return (micros * F.lit(_SEQ_SPAN) + shifted).cast(_ORDER)
