"""Rendered feeds and pages show the same rows as the plain ones; whole-table jobs publish what they should."""

from pyspark.sql import functions as F

from agora.plans import feeds, rebuild, storage, text
from agora.runtime import work_root
from agora.sources import snapshots
from agora.sources.tables import read_table

from helpers import rows_of


def test_rendered_feed_shows_the_top_feed(spark, data_dir):
    folder = f"{data_dir}/odd"
    titles = {r["id"]: r["title_html"] for r in text.render_title_markup(spark, folder).collect()}
    plain = {r["rank"]: r for r in feeds.feed_top(spark, folder).collect()}
    shown = feeds.rendered_feed(spark, folder).collect()
    assert len(shown) == len(plain) == 25
    for row in shown:
        card = plain[row["rank"]]
        assert (row["id"], row["title"], row["vote_score"]) == (card["id"], card["title"], card["vote_score"])
        assert row["title_html"] == titles[row["id"]]


def test_snapshot_holds_the_six_current_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    listed = {r["table_name"]: r["rows"] for r in storage.create_snapshot(spark, folder).collect()}
    tables = snapshots.read_snapshot(spark, snapshots.current_snapshot(spark, f"{work_root(spark)}/agora/snapshots"))
    assert listed == {name: table.count() for name, table in tables.items()} and len(listed) == 6
    for name in ("users", "communities", "posts", "comments"):
        assert rows_of(tables[name].collect()) == rows_of(read_table(spark, folder, name).collect())


def test_nightly_rebuild_publishes_consistent_tables(spark, data_dir):
    listed = {r["table_name"]: r for r in rebuild.nightly_rebuild(spark, f"{data_dir}/odd").collect()}
    tables = snapshots.read_snapshot(spark, snapshots.current_snapshot(spark, f"{work_root(spark)}/agora/nightly"))
    assert {name: row["rows"] for name, row in listed.items()} == {name: table.count() for name, table in tables.items()}
    stored = read_table(spark, f"{data_dir}/odd", "posts")
    added = tables["posts"].join(stored, "id", "left_anti")
    refused = tables["quarantine"].where("table_name = 'posts'").count()
    assert added.count() + refused == read_table(spark, f"{data_dir}/odd", "post_submissions").count()
    # Scores on cards, in tallies and in the votes agree.
    votes = tables["votes"].groupBy("post_id").agg(F.sum("direction").alias("score"))
    scores = tables["tallies"].join(votes, "post_id", "left")
    assert scores.where("vote_score != coalesce(score, 0)").count() == 0
    cards = tables["pages"].join(tables["tallies"].withColumnRenamed("vote_score", "tallied"), "post_id")
    assert cards.count() == tables["pages"].count() and cards.where("vote_score != tallied").count() == 0
    top = tables["front_page"].where("sort = 'top'").orderBy("rank").collect()
    best = tables["pages"].orderBy(F.desc("vote_score"), "post_id").limit(25).collect()
    assert [r["id"] for r in top] == [r["post_id"] for r in best]
