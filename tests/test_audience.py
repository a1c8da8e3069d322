"""Reader reports compared with plain recounts, on rows with ties and on more tasks than rows need."""

import random

import pytest
from pyspark.sql import functions as F

from agora.operators import accounts, missed, reach, word_index
from agora.plans import audience
from agora.runtime import new_run_dir

from helpers import rows_of


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_best_since_equals_a_recount_for_each_time(spark, partitions):
    rng = random.Random(partitions)
    cards = [(rng.randrange(60), i, rng.randrange(6)) for i in range(300)]  # many ties of time and score
    times = [-1, *range(0, 62, 3), 59, 60]
    found = missed.best_since(
        spark.createDataFrame(cards, "created long, post_id long, vote_score long"),
        spark.createDataFrame([(t,) for t in set(times)], "asked long"), 7, partitions,
    ).collect()
    assert len(found) == len(set(times))
    for row in found:
        expected = sorted((-score, post) for created, post, score in cards if created > row["asked"])[:7]
        assert [(-p["vote_score"], p["post_id"]) for p in row["best"]] == expected


def test_best_since_without_cards(spark):
    none = spark.createDataFrame([], "created long, post_id long, vote_score long")
    assert rows_of(missed.best_since(none, spark.createDataFrame([(1,)], "asked long")).collect()) == [(1, ())]


def test_times_shown_equals_a_replay_of_every_view(spark):
    rng = random.Random(3)
    cards = [(page, i, rng.randrange(40)) for i in range(80) for page in ("home", "a" if i % 5 else "b")]
    views = [(rng.choice(["home", "home", "a", "empty"]), rng.randrange(-5, 45), i) for i in range(200)]
    day = F.to_timestamp_ntz(F.lit("2024-01-01"))

    def at(df, name):
        return df.withColumn(name, day + F.make_dt_interval(mins=F.col(name)))

    found = reach.times_shown(
        at(spark.createDataFrame(cards, "page string, post_id long, created_at int"), "created_at"),
        at(spark.createDataFrame(views, "page string, ts int, seq long"), "ts"), new_run_dir(spark, "test"), k=6,
    )
    expected = {(page, post): 0 for page, post, _ in cards}
    for page, ts, _ in views:
        there = sorted((-created, post) for p, post, created in cards if p == page and created <= ts)
        for _, post in there[:6]:
            expected[page, post] += 1
    assert {(r["page"], r["post_id"]): r["shown"] for r in found.collect()} == expected


def test_groups_follow_long_chains_and_hubs(spark):
    chain = list(range(100, 160))
    random.Random(1).shuffle(chain)
    links = [(max(a, b), min(a, b)) for a, b in zip(chain, chain[1:])] + [(i, 7) for i in range(8, 60)] + [(301, 300)]
    found = accounts.groups(spark.createDataFrame(links * 2, "high long, low long"), new_run_dir(spark, "test")).collect()
    expected = {i: 100 for i in chain} | {i: 7 for i in range(7, 60)} | {300: 300, 301: 300}
    assert len(found) == len(expected) and {r["user_id"]: r["group_id"] for r in found} == expected


def test_no_links_no_groups(spark):
    none = spark.createDataFrame([], "high long, low long")
    assert accounts.groups(none, new_run_dir(spark, "test")).count() == 0


def test_words_of_any_script(spark):
    texts = {
        "Don't STOP :+1: 2nd": ["don", "t", "stop", "1", "2nd"],
        "Café café": ["café", "café"],  # accents as typed
        "́́ ́a": ["a"],  # marks don't begin words
        "हिन्दी_x": ["हिन्दी", "x"],
        "": [], None: [],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_index.words(F.col("text")).alias("words"))
    assert {r["text"]: r["words"] or [] for r in rows.collect()} == texts


def test_a_word_stands_in_few_files_of_the_index(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        index = audience.search_index(spark, f"{data_dir}/sf0.001")
        files = index.select("word", F.input_file_name().alias("file")).distinct()
        assert files.select("file").distinct().count() > 2
        assert files.groupBy("word").count().agg(F.max("count")).first()[0] <= 2
        assert "PushedFilters: [IsNotNull(word), EqualTo(word,the)]" in index.where("word = 'the'")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
