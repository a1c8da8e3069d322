"""agora: forum analytics as Spark jobs.

Vote logs become current votes and tallies, posts become cards, cards become
``new``/``top``/``hot`` feeds and post pages, raw submissions are validated and
appended with fresh ids, sessions are reduced from their login log, and bulk
erasures cascade through every table.  Every function takes and returns
DataFrames; nothing is collected to the driver except bounded lookups.
"""

__version__ = "0.1.0"
