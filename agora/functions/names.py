"""Case-insensitive name keys.

Names (usernames, community names) compare equal when their lower-cased forms
are equal.  Spaces, accents and Unicode normal form stay significant, so a
decomposed copy of an accented name is a different name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    return F.lower(name)
