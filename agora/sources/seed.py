"""The communities the forum ships with, as a typed DataFrame, and their
ingest into an existing communities table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.ingest import ingest_communities
from agora.schemas import COMMUNITIES, COMMUNITY_SUBMISSIONS

SEEDED_AT = _dt.datetime(2018, 9, 3, 8, 15, 35)

# The seven communities the forum is created with: id, name, description.
SEED_COMMUNITIES = [
    (1, "beats4u", "A place for sharing the music that drives you"),
    (2, "AskAway", "A place for asking for opinions, answers, or advice"),
    (3, "TechCentral", "A place for tech, hardware, and software"),
    (4, "GamersParadise", "A place for sharing the love of gaming"),
    (5, "TheShowcase", "A place for sharing your proects, art, or curious endeavours"),
    (6, "SocialClub", "Eastside talk it out, Westside talk it out"),
    (7, "WHOA", "For that stuff that makes you say whoa, obviously"),
]


def seed_communities(spark: SparkSession) -> DataFrame:
    """The shipped communities with the declared schema."""
    rows = [(i, name, text, SEEDED_AT, SEEDED_AT) for i, name, text in SEED_COMMUNITIES]
    return spark.createDataFrame(rows, COMMUNITIES)


def ingest_seed(spark: SparkSession, communities: DataFrame) -> DataFrame:
    """Submit the shipped communities to an existing table in id order; names
    already taken (ignoring case) are rejected like any other submission."""
    seeds = seed_communities(spark).select(
        F.col("id").alias("seq"), F.col("created_at").alias("ts"), "name", "description"
    )
    return ingest_communities(seeds.select(*COMMUNITY_SUBMISSIONS.names), communities)
